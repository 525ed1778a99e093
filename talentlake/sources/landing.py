"""Flatten bronze documents and uploads into the typed raw tables.

Readers use declared schemas (no inference), pick nested fields by path and
derive the posting's requirement list from its description with a skill
dictionary. Everything is one narrow projection per document: no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions.dims import SKILL_DICTIONARY
from talentlake.sources import schemas
from talentlake.sources.sinks import TableStore, written
from talentlake.tables import read_table, spread
from talentlake.session import prepare


def read_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a landing folder of documents with a declared schema (parquet or JSON lines)."""
    prepare(spark)
    reader = spark.read.schema(schema)
    return spread(reader.json(path) if fmt == "json" else reader.parquet(path))


def parse_posting_time(c: Column) -> Column:
    """Posting time text in 'YYYY-MM-DDTHH:MM:SSZ' or 'YYYY-MM-DD HH:MM:SS' (UTC); else null."""
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss")),
    )


def dictionary_matches(text: Column, dictionary: Sequence[str]) -> Column:
    """Entries of ``dictionary`` whose lower-case form is a substring of lower(text), in order.

    The dictionary is a fixed literal array, so the match is one higher-order
    expression per row inside generated code; a null text gives an empty array.
    """
    if not dictionary:
        return F.array().cast("array<string>")
    entries = F.array(*[F.struct(F.lit(d).alias("name"), F.lit(d.lower()).alias("key")) for d in dictionary])
    # The one-element outer array binds lower(text) to a lambda variable, so the
    # lower-casing runs once per row rather than once per dictionary entry.
    bound = F.array(F.lower(F.coalesce(text, F.lit(""))))
    return F.transform(
        bound,
        lambda low: F.transform(F.filter(entries, lambda e: low.contains(e["key"])), lambda e: e["name"]),
    )[0]


def requirements_of(text: Column, dictionary: Sequence[str]) -> Column:
    """Matched dictionary entries joined by ', ' ('' when none)."""
    return F.array_join(dictionary_matches(text, dictionary), ", ")


def not_null_key(c: Column, name: str) -> Column:
    """The key, declared non-null; a null one fails the job."""
    known = F.when(c.isNull(), F.raise_error(F.lit(f"{name} must not be null")).cast("string")).otherwise(c)
    return F.coalesce(known, F.lit(""))


def flatten_job_documents(docs: DataFrame, dictionary: Sequence[str] = SKILL_DICTIONARY) -> DataFrame:
    """Bronze job documents → raw postings (one row per document)."""
    d = F.col("data")
    return docs.select(
        not_null_key(F.col("doc_id"), "job_id").alias("job_id"),
        d["id"].alias("external_id"),
        F.col("metadata.source").alias("source"),
        d["title"].alias("title"),
        F.coalesce(d["company"]["display_name"], F.lit("")).alias("company"),
        F.coalesce(d["location"]["display_name"], F.lit("")).alias("location"),
        d["description"].alias("description"),
        requirements_of(d["description"], dictionary).alias("requirements"),
        d["salary_min"].cast("double").alias("salary_min"),
        d["salary_max"].cast("double").alias("salary_max"),
        F.coalesce(d["currency"], F.lit("INR")).alias("currency"),
        F.coalesce(d["category"]["label"], F.lit("")).alias("category"),
        parse_posting_time(d["created"]).alias("posted_date"),
        F.col("inserted_at").alias("scraped_at"),
        d["redirect_url"].alias("url"),
        d["contract_time"].alias("employment_type"),
        F.lit(None).cast("string").alias("experience_level"),
    )


def typed_value(doc: Column, path: str, kind: str) -> Column:
    """The value at ``path`` of a parsed JSON document; null where it is missing or no text or number as ``kind`` asks."""
    part = F.try_variant_get(doc, path, "variant")
    fits = F.schema_of_variant(part).rlike("^STRING" if kind == "string" else "^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(fits, F.try_variant_get(doc, path, kind))


def job_document_of(doc: Column) -> Column:
    """A parsed JSON job document as a struct like the rows of the bronze table.

    Company and location may be objects with a ``display_name`` or plain names. A value of the wrong
    type becomes null and costs no other value.
    """
    def text(path: str) -> Column:
        return typed_value(doc, f"$.{path}", "string")

    def named(path: str) -> Column:
        return F.struct(F.coalesce(text(f"{path}.display_name"), text(path)).alias("display_name")).alias(path.split(".")[-1])

    plain = ("id", "title", "description", "redirect_url", "created", "currency", "contract_time")
    return F.struct(
        text("doc_id").alias("doc_id"),
        F.struct(*[text(f"data.{c}").alias(c) for c in plain], named("data.company"), named("data.location"),
                 F.struct(text("data.category.label").alias("label")).alias("category"),
                 *[typed_value(doc, f"$.data.{c}", "double").alias(c) for c in ("salary_min", "salary_max")]).alias("data"),
        F.struct(text("metadata.source").alias("source")).alias("metadata"),
        F.try_to_timestamp(text("inserted_at")).alias("inserted_at"))


def land_json_texts(texts: DataFrame, store: TableStore, dictionary: Sequence[str] = SKILL_DICTIONARY) -> DataFrame:
    """Land JSON job documents, one per row of column ``value``, as table ``raw_jobs``; returns that table.

    Texts that are no complete JSON object, or name no document id, go unchanged to table
    ``raw_jobs_quarantine`` with a reason. None of them stops the load, and every text is in one of both.
    """
    parsed = texts.select("value", F.try_parse_json("value").alias("doc"))
    # The parser stops after the first value, so what follows it is found by counting values.
    one = F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1
    whole = F.coalesce(one & F.schema_of_variant("doc").startswith("OBJECT"), F.lit(False))
    reason = F.when(~whole, "no complete JSON object").when(typed_value(F.col("doc"), "$.doc_id", "string").isNull(), "no doc_id")
    judged = parsed.withColumn("reason", reason)
    written(texts.sparkSession, "raw_jobs_quarantine", judged.where("reason is not null").select("value", "reason"), store)
    docs = judged.where("reason is null").select(job_document_of(F.col("doc")).alias("row")).select("row.*")
    return written(texts.sparkSession, "raw_jobs", flatten_job_documents(docs, dictionary), store)


def flatten_skill_documents(docs: DataFrame) -> DataFrame:
    """Bronze skill documents → raw skills (one row per document, blanks and repeats kept)."""
    d = F.col("data")
    return docs.select(
        not_null_key(F.col("doc_id"), "skill_id").alias("skill_id"),
        d["id"].alias("external_id"),
        d["name"].alias("skill_name"),
        F.coalesce(d["category"], F.lit("Other")).alias("skill_category"),
        F.col("metadata.source").alias("source"),
        F.col("inserted_at").alias("extracted_at"),
    )


def resumes_with_status(uploads: DataFrame) -> DataFrame:
    """Uploaded resumes → raw resumes; a missing processing status becomes 'pending'."""
    return uploads.select(
        not_null_key(F.col("resume_id"), "resume_id").alias("resume_id"),
        "user_id", "raw_text", "file_name",
        F.col("file_size").cast("long").alias("file_size"),
        "uploaded_at",
        F.coalesce(F.col("processing_status"), F.lit("pending")).alias("processing_status"),
    )


def job_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, f"{data_dir.rstrip('/')}/job_docs.parquet", schemas.JOB_DOCUMENT_SCHEMA)


def skill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, f"{data_dir.rstrip('/')}/skill_docs.parquet", schemas.SKILL_DOCUMENT_SCHEMA)


def land_job_documents(spark: SparkSession, data_dir: str, dictionary: Sequence[str] = SKILL_DICTIONARY) -> DataFrame:
    """Typed raw postings table from the bronze job documents of ``data_dir``."""
    return flatten_job_documents(job_documents(spark, data_dir), dictionary)


def land_skill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw skills table from the bronze skill documents of ``data_dir``."""
    return flatten_skill_documents(skill_documents(spark, data_dir))


def land_resume_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw resumes table from the resume uploads of ``data_dir``."""
    return resumes_with_status(read_table(spark, data_dir, "resume_uploads", text_heavy=True))


def default_as_of(spark: SparkSession, data_dir: str):
    """Default ``as_of`` of posting queries: the newest posting time already known at its landing.

    Postings whose stated time lies after their own landing time (future or
    garbage dates) are ignored, so late arrivals and bad clocks do not push the
    reporting date past the data.
    """
    docs = job_documents(spark, data_dir)
    posted = parse_posting_time(F.col("data.created"))
    value = docs.where(posted <= F.col("inserted_at")).agg(F.max(posted)).first()[0]
    if value is None:
        value = docs.agg(F.max("inserted_at")).first()[0]
    if value is None:
        raise ValueError("no job documents to derive as_of from")
    return value


def live_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live posting polls as a batch table (the streaming jobs read the same folder as a stream)."""
    return read_documents(spark, f"{data_dir.rstrip('/')}/live_postings.parquet", schemas.LIVE_POSTING_SCHEMA)


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

def _sql_text_list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


# Raw postings in DuckDB SQL over the ``job_docs`` table; timestamps as naive UTC.
RAW_JOBS_SQL = f"""
SELECT doc_id AS job_id, data.id AS external_id, metadata.source AS source, data.title AS title,
       coalesce(data.company.display_name, '') AS company,
       coalesce(data.location.display_name, '') AS location,
       data.description AS description,
       array_to_string(list_filter({_sql_text_list(SKILL_DICTIONARY)},
                       lambda d: contains(lower(coalesce(data.description, '')), lower(d))), ', ') AS requirements,
       data.salary_min AS salary_min, data.salary_max AS salary_max,
       coalesce(data.currency, 'INR') AS currency,
       coalesce(data.category.label, '') AS category,
       coalesce(try_strptime(data.created, '%Y-%m-%dT%H:%M:%SZ'),
                try_strptime(data.created, '%Y-%m-%d %H:%M:%S')) AS posted_date,
       timezone('UTC', inserted_at) AS scraped_at,
       data.redirect_url AS url, data.contract_time AS employment_type,
       CAST(NULL AS VARCHAR) AS experience_level
FROM job_docs
"""

RAW_SKILLS_SQL = """
SELECT doc_id AS skill_id, data.id AS external_id, data.name AS skill_name,
       coalesce(data.category, 'Other') AS skill_category, metadata.source AS source,
       timezone('UTC', inserted_at) AS extracted_at
FROM skill_docs
"""

RAW_RESUMES_SQL = """
SELECT resume_id, user_id, raw_text, file_name, file_size, timezone('UTC', uploaded_at) AS uploaded_at,
       coalesce(processing_status, 'pending') AS processing_status
FROM resume_uploads
"""

# Default as_of of posting queries: newest posting time not after its own landing time.
AS_OF_SQL = """(SELECT max(t) FROM (
  SELECT coalesce(try_strptime(data.created, '%Y-%m-%dT%H:%M:%SZ'),
                  try_strptime(data.created, '%Y-%m-%d %H:%M:%S')) AS t, timezone('UTC', inserted_at) AS i
  FROM job_docs) WHERE t <= i)"""
