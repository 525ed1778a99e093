"""From raw documents to packed training sequences.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over all documents that the stage
before kept. :func:`run` writes every stage's result as a table and hands it to the next one, so a
lost executor never sends the work back past the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.lines import drop_repeated_lines
from talentlake.llm.packing import pack, vocabulary
from talentlake.llm.pii import personal_data, redacted
from talentlake.llm.quality import quality_verdicts
from talentlake.llm.similar import similar_documents
from talentlake.llm.tables import documents, stored
from talentlake.tables import read_table


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the listed ids. Documents without an id stay, since none can name them."""
    return docs.join(stored(gone.select("doc_id").distinct(), "gone"), "doc_id", "left_anti").select(docs.columns)


def with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with the character count of the text as it now is."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return without(docs, quality_verdicts(docs, read_table(spark, data_dir, "labels")).where("not kept"))


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds."""
    return with_text(drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word runs."""
    return without(docs, similar_documents(docs).where("doc_id != component_id"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the kind of personal data in place of the data."""
    found = personal_data(docs)
    return with_text(found.withColumn("text", redacted(F.col("text"), F.col("personal_data"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 2048; one row per piece, with its token ids."""
    return pack(docs, vocabulary(), with_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", clean_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
