"""Data-quality reports, profiles, load validation and training-set checks.

Every report is one aggregate pass over its table (counts built with
``count_if``), so its cost is a single scan with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentlake.functions.dims import SKILL_DICTIONARY
from talentlake.functions.text import is_blank, ws_trim
from talentlake.operators import quantiles
from talentlake.plans.salaries import ROLE_CATEGORY_SQL, with_role_category
from talentlake.session import scratch_path
from talentlake.sources import landing, schemas
from talentlake.sources.sinks import TableStore, written
from talentlake.tables import read_table

_JOB_TEXT_FIELDS = ("title", "company", "location", "description", "requirements", "category")


def quality_of_jobs(raw: DataFrame) -> DataFrame:
    valid = (F.col("salary_min") > 0) & (F.col("salary_max") > 0)
    missing = [F.count_if(is_blank(F.col(c))).alias(f"missing_{c}") for c in _JOB_TEXT_FIELDS]
    missing += [F.count_if(F.col(c).isNull() | (F.col(c) == 0)).alias(f"missing_{c}")
                for c in ("salary_min", "salary_max")]
    vmin = F.when(valid, F.col("salary_min"))
    vmax = F.when(valid, F.col("salary_max"))
    return raw.withColumns({"_vmin": vmin, "_vmax": vmax}).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("job_id").alias("unique_jobs"),
        *missing,
        F.count_if(valid).alias("valid_salary_count"),
        F.avg("_vmin").alias("avg_salary_min"),
        F.avg("_vmax").alias("avg_salary_max"),
        quantiles.lower_median("_vmin").alias("median_salary_min"),
        quantiles.lower_median("_vmax").alias("median_salary_max"),
    )


def jobs_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of raw postings (one row)."""
    return quality_of_jobs(landing.land_job_documents(spark, data_dir))


def quality_of_skills(raw: DataFrame) -> DataFrame:
    present = ~is_blank(F.col("skill_name"))
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.when(present, F.lower(ws_trim(F.col("skill_name"))))).alias("unique_names"),
        F.count_if(~present).alias("missing_name"),
        F.count_if(F.col("skill_category") == "Other").alias("other_category"),
        F.count_if(present).alias("_present"),
        F.count_distinct("source").alias("sources"),
    ).select("total_rows", "unique_names", "missing_name", "other_category",
             (F.col("_present") - F.col("unique_names")).alias("repeated_name_rows"), "sources")


def skills_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of raw skills (one row)."""
    return quality_of_skills(landing.land_skill_documents(spark, data_dir))


def quality_of_resumes(raw: DataFrame) -> DataFrame:
    present = ~is_blank(F.col("raw_text"))
    length = F.length("raw_text")
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_if(~present).alias("missing_text"),
        F.count_if(present & (length < 200)).alias("short_text"),
        F.count_if(length > 50000).alias("long_text"),
        F.count_if(present).alias("_present"),
        F.count_distinct(F.when(present, F.col("raw_text"))).alias("_distinct"),
        F.avg(F.when(present, length)).alias("avg_length"),
    ).select("total_rows", "unique_users", "missing_text", "short_text", "long_text",
             (F.col("_present") - F.col("_distinct")).alias("repeated_text_rows"), "avg_length")


def resumes_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of raw resumes (one row)."""
    return quality_of_resumes(landing.land_resume_documents(spark, data_dir))


def profile_nulls(df: DataFrame, table_name: str) -> DataFrame:
    """Null / blank / zero counts of every column of ``df``: one aggregate pass, then unpivoted."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    cells = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & (ws_trim(c) == "")).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"b{i}"))
        if isinstance(field.dataType, T.NumericType):
            aggs.append(F.count_if(c == 0).alias(f"z{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"z{i}"))
        cells.append(F.struct(F.lit(field.name).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                              F.col(f"b{i}").alias("blank_count"), F.col(f"z{i}").alias("zero_count")))
    one = df.agg(*aggs)
    return one.select(F.lit(table_name).alias("table_name"), F.col("_total").alias("total_rows"),
                      F.explode(F.array(*cells)).alias("c")).select(
        "table_name", "c.column_name", "total_rows", "c.null_count", "c.blank_count", "c.zero_count",
        (F.col("total_rows") - F.col("c.null_count") - F.col("c.blank_count") - F.col("c.zero_count")).alias(
            "filled"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null, blank and zero counts for every column of the three raw tables, as one union."""
    return (
        profile_nulls(landing.land_job_documents(spark, data_dir), "raw_jobs")
        .unionByName(profile_nulls(landing.land_skill_documents(spark, data_dir), "raw_skills"))
        .unionByName(profile_nulls(landing.land_resume_documents(spark, data_dir), "raw_resumes"))
    )


def duplicate_keys(df: DataFrame, key: str, ts: str = "scraped_at") -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max(ts).alias("latest"))
        .where(F.col("rows") > 1)
    )


def duplicate_census(spark: SparkSession, data_dir: str, key: str = "external_id") -> DataFrame:
    """Posting keys that occur more than once (default: the board's id, repeated by re-collection)."""
    return duplicate_keys(landing.land_job_documents(spark, data_dir), key)


def recommendations_from(jobs_report: DataFrame, skills_report: DataFrame, resumes_report: DataFrame) -> DataFrame:
    """Cleaning recommendations (priority, issue, action, impact) from the three one-row reports.

    Rules: any blank requirements → CRITICAL delete; more than 30 % missing
    minimum salaries → HIGH impute; duplicate posting ids → MEDIUM dedupe; more
    than 20 % of skills in category 'Other' → MEDIUM standardise; resumes with
    missing or repeated texts → MEDIUM / LOW.
    """
    j = jobs_report.select(
        (F.col("missing_requirements") * 100.0 / F.col("total_rows")).alias("req_pct"),
        (F.col("missing_salary_min") * 100.0 / F.col("total_rows")).alias("sal_pct"),
        (F.col("total_rows") - F.col("unique_jobs")).alias("dups"),
    )
    s = skills_report.select((F.col("other_category") * 100.0 / F.col("total_rows")).alias("other_pct"))
    r = resumes_report.select("missing_text", "repeated_text_rows")

    def rec(priority, order, issue, action, impact, when):
        return F.when(when, F.struct(F.lit(order).alias("rank"), F.lit(priority).alias("priority"),
                                     issue.alias("issue"), F.lit(action).alias("action"),
                                     F.lit(impact).alias("impact")))

    row = j.withColumns({
        "other_pct": s.select("other_pct").scalar(),
        "missing_text": r.select("missing_text").scalar(),
        "repeated_text_rows": r.select("repeated_text_rows").scalar(),
    })
    def fmt(c):
        return F.format_number(F.col(c), 2)

    items = F.array(
        rec("CRITICAL", 1, F.concat(F.lit("Empty requirements: "), fmt("req_pct"), F.lit("%")),
            "Delete postings without requirements", "Postings without skills cannot train skill models",
            F.col("req_pct") > 0),
        rec("HIGH", 2, F.concat(F.lit("Missing salaries: "), fmt("sal_pct"), F.lit("%")),
            "Impute salaries with role medians", "Improves salary model accuracy", F.col("sal_pct") > 30),
        rec("MEDIUM", 3, F.concat(F.lit("Duplicate jobs: "), F.col("dups").cast("string")),
            "Keep the newest row per posting", "Reduces model overfitting", F.col("dups") > 0),
        rec("MEDIUM", 4, F.concat(F.lit("Uncategorised skills: "), fmt("other_pct"), F.lit("%")),
            "Standardise skill categories", "Better skill classification", F.col("other_pct") > 20),
        rec("MEDIUM", 5, F.concat(F.lit("Resumes without text: "), F.col("missing_text").cast("string")),
            "Re-request or drop empty uploads", "Parsing and matching need text", F.col("missing_text") > 0),
        rec("LOW", 6, F.concat(F.lit("Repeated resume texts: "), F.col("repeated_text_rows").cast("string")),
            "Keep one upload per text", "Avoids double counting of candidates", F.col("repeated_text_rows") > 0),
    )
    return row.select(F.explode(F.filter(items, lambda x: x.isNotNull())).alias("r")).select("r.*")


def cleaning_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritised cleaning recommendations derived from the three quality reports."""
    return recommendations_from(jobs_quality_report(spark, data_dir), skills_quality_report(spark, data_dir),
                                resumes_quality_report(spark, data_dir))


def validate_training(raw: DataFrame, label_col: str = "role_category") -> DataFrame:
    """Rows, share and missing descriptions per class label; classes under 1 % flagged as rare."""
    per = raw.groupBy(F.col(label_col).alias("label")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_blank(F.col("description"))).alias("missing_description"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    return per.select("label", "rows", (F.col("rows") / total).alias("share"), "missing_description",
                      ((F.col("rows") / total) < 0.01).alias("rare"))


def training_data_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the salary-valid postings labelled by role category; fails with fewer than two labels."""
    raw = landing.land_job_documents(spark, data_dir).where(
        (F.col("salary_min") > 0) & (F.col("salary_max") > 0) & (F.col("salary_min") <= F.col("salary_max")))
    report = written(spark, "training_validation", validate_training(with_role_category(raw)))
    require_labels(report)
    return report


def require_labels(report: DataFrame, minimum: int = 2) -> None:
    """Stop a training run when fewer than ``minimum`` labels remain."""
    n = report.count()
    if n < minimum:
        raise RuntimeError(f"training set has {n} class label(s); at least {minimum} are needed")


def _summary(df: DataFrame, name: str, id_col: str, name_col: str, with_salary=None) -> DataFrame:
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(id_col).alias("distinct_ids"),
        F.count_distinct(name_col).alias("distinct_names"),
        (F.count_if(with_salary) if with_salary is not None else F.lit(0).cast("long")).alias("with_salary"),
    )


def market_totals_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and distinct ids / names per raw table, as one union."""
    jobs = landing.land_job_documents(spark, data_dir)
    return (
        _summary(jobs, "raw_jobs", "job_id", "title", (F.col("salary_min") > 0) & (F.col("salary_max") > 0))
        .unionByName(_summary(landing.land_skill_documents(spark, data_dir), "raw_skills", "skill_id", "skill_name"))
        .unionByName(_summary(landing.land_resume_documents(spark, data_dir), "raw_resumes", "resume_id", "user_id"))
    )


def compare_counts(pairs) -> DataFrame:
    """(table_name, source_rows, target_rows, status) for (name, source_df, target_df) triples."""
    out = None
    for name, source, target in pairs:
        row = source.agg(F.count(F.lit(1)).alias("source_rows")).select(
            F.lit(name).alias("table_name"), "source_rows",
            target.agg(F.count(F.lit(1))).scalar().alias("target_rows"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("status", F.when((F.col("source_rows") > 0) & (F.col("target_rows") == 0), "failed")
                          .otherwise("ok"))


def load_count_validation(spark: SparkSession, data_dir: str, store: TableStore | None = None,
                          dictionary: Sequence[str] = SKILL_DICTIONARY) -> DataFrame:
    """Load the three raw tables and compare the rows of each source with those of the written table.

    A table is 'failed' when its source has rows and nothing was loaded.
    """
    store = store or TableStore(spark, scratch_path(spark, "load"))
    return compare_counts([(name, read_table(spark, data_dir, source), written(spark, name, rows, store))
                           for name, source, rows in (
        ("raw_jobs", "job_docs", landing.land_job_documents(spark, data_dir, dictionary)),
        ("raw_skills", "skill_docs", landing.land_skill_documents(spark, data_dir)),
        ("raw_resumes", "resume_uploads", landing.land_resume_documents(spark, data_dir)))])


def require_loaded(validation: DataFrame) -> None:
    """Raise when any table failed its load validation (stops the run before silver models)."""
    failed = [r.table_name for r in validation.where(F.col("status") == "failed").select("table_name").collect()]
    if failed:
        raise RuntimeError(f"load validation failed for: {', '.join(sorted(failed))}")


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

def _blank_sql(x: str) -> str:
    return f"({x} IS NULL OR regexp_replace({x}, '\\s', '', 'g') = '')"


def _null_profile_sql(name: str, schema: T.StructType, source: str) -> str:
    def column(field: T.StructField) -> str:
        c = field.name
        blank = f"{c} IS NOT NULL AND {_blank_sql(c)}" if field.dataType == T.StringType() else "false"
        zero = f"{c} = 0" if isinstance(field.dataType, T.NumericType) else "false"
        return (f"SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) FILTER (WHERE {blank}) AS blank_count, "
                f"count(*) FILTER (WHERE {zero}) AS zero_count, "
                f"count(*) FILTER (WHERE NOT ({c} IS NULL OR {blank} OR {zero})) AS filled FROM ({source})")

    return " UNION ALL ".join(map(column, schema.fields))


NULL_PROFILE_SQL = " UNION ALL ".join([
    _null_profile_sql("raw_jobs", schemas.RAW_JOBS_SCHEMA, landing.RAW_JOBS_SQL),
    _null_profile_sql("raw_skills", schemas.RAW_SKILLS_SCHEMA, landing.RAW_SKILLS_SQL),
    _null_profile_sql("raw_resumes", schemas.RAW_RESUMES_SCHEMA, landing.RAW_RESUMES_SQL)])

JOBS_QUALITY_REPORT_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL})
SELECT count(*) AS total_rows, count(DISTINCT job_id) AS unique_jobs,
       {", ".join(f"count(*) FILTER (WHERE {_blank_sql(c)}) AS missing_{c}" for c in _JOB_TEXT_FIELDS)},
       count(*) FILTER (WHERE salary_min IS NULL OR salary_min = 0) AS missing_salary_min,
       count(*) FILTER (WHERE salary_max IS NULL OR salary_max = 0) AS missing_salary_max,
       count(*) FILTER (WHERE salary_min > 0 AND salary_max > 0) AS valid_salary_count,
       avg(salary_min) FILTER (WHERE salary_min > 0 AND salary_max > 0) AS avg_salary_min,
       avg(salary_max) FILTER (WHERE salary_min > 0 AND salary_max > 0) AS avg_salary_max,
       quantile_disc(salary_min, 0.5) FILTER (WHERE salary_min > 0 AND salary_max > 0) AS median_salary_min,
       quantile_disc(salary_max, 0.5) FILTER (WHERE salary_min > 0 AND salary_max > 0) AS median_salary_max
FROM raw
"""

SKILLS_QUALITY_REPORT_SQL = f"""
WITH raw AS ({landing.RAW_SKILLS_SQL})
SELECT count(*) AS total_rows,
       count(DISTINCT lower(regexp_replace(skill_name, '^\\s+|\\s+$', '', 'g'))) FILTER (WHERE NOT {_blank_sql("skill_name")})
         AS unique_names,
       count(*) FILTER (WHERE {_blank_sql("skill_name")}) AS missing_name,
       count(*) FILTER (WHERE skill_category = 'Other') AS other_category,
       count(*) FILTER (WHERE NOT {_blank_sql("skill_name")})
         - count(DISTINCT lower(regexp_replace(skill_name, '^\\s+|\\s+$', '', 'g'))) FILTER (WHERE NOT {_blank_sql("skill_name")})
         AS repeated_name_rows,
       count(DISTINCT source) AS sources
FROM raw
"""

RESUMES_QUALITY_REPORT_SQL = f"""
WITH raw AS ({landing.RAW_RESUMES_SQL})
SELECT count(*) AS total_rows, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE {_blank_sql("raw_text")}) AS missing_text,
       count(*) FILTER (WHERE NOT {_blank_sql("raw_text")} AND length(raw_text) < 200) AS short_text,
       count(*) FILTER (WHERE length(raw_text) > 50000) AS long_text,
       count(*) FILTER (WHERE NOT {_blank_sql("raw_text")})
         - count(DISTINCT raw_text) FILTER (WHERE NOT {_blank_sql("raw_text")}) AS repeated_text_rows,
       avg(length(raw_text)) FILTER (WHERE NOT {_blank_sql("raw_text")}) AS avg_length
FROM raw
"""

DUPLICATE_CENSUS_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL})
SELECT CAST(external_id AS VARCHAR) AS key_value, count(*) AS rows, max(scraped_at) AS latest
FROM raw WHERE external_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

TRAINING_DATA_VALIDATION_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}),
k AS (SELECT {ROLE_CATEGORY_SQL} AS label, description FROM raw
      WHERE salary_min > 0 AND salary_max > 0 AND salary_min <= salary_max),
t AS (SELECT count(*) AS n FROM k)
SELECT label, count(*) AS rows, count(*) / any_value(t.n) AS share,
       count(*) FILTER (WHERE {_blank_sql("description")}) AS missing_description,
       count(*) / any_value(t.n) < 0.01 AS rare
FROM k, t GROUP BY label
"""

MARKET_TOTALS_SUMMARY_SQL = f"""
SELECT 'raw_jobs' AS table_name, count(*) AS total_rows, count(DISTINCT job_id) AS distinct_ids,
       count(DISTINCT title) AS distinct_names,
       count(*) FILTER (WHERE salary_min > 0 AND salary_max > 0) AS with_salary
FROM ({landing.RAW_JOBS_SQL})
UNION ALL
SELECT 'raw_skills', count(*), count(DISTINCT skill_id), count(DISTINCT skill_name), 0 FROM ({landing.RAW_SKILLS_SQL})
UNION ALL
SELECT 'raw_resumes', count(*), count(DISTINCT resume_id), count(DISTINCT user_id), 0 FROM ({landing.RAW_RESUMES_SQL})
"""

LOAD_COUNT_VALIDATION_SQL = f"""
SELECT table_name, source_rows, target_rows,
       CASE WHEN source_rows > 0 AND target_rows = 0 THEN 'failed' ELSE 'ok' END AS status
FROM (
  SELECT 'raw_jobs' AS table_name, (SELECT count(*) FROM job_docs) AS source_rows,
         (SELECT count(*) FROM ({landing.RAW_JOBS_SQL})) AS target_rows
  UNION ALL SELECT 'raw_skills', (SELECT count(*) FROM skill_docs), (SELECT count(*) FROM ({landing.RAW_SKILLS_SQL}))
  UNION ALL SELECT 'raw_resumes', (SELECT count(*) FROM resume_uploads),
                   (SELECT count(*) FROM ({landing.RAW_RESUMES_SQL})))
"""
