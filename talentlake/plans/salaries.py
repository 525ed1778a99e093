"""Salary statistics, imputation, deduplication and outlier removal over raw postings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import dims
from talentlake.functions.rules import first_match
from talentlake.functions.text import contains_ci, is_blank
from talentlake.operators import quantiles
from talentlake.operators.dedupe import newest_per_key
from talentlake.sources import landing
from talentlake.sources.sinks import TableStore, written

DEFAULT_ROLE = "Data Engineer"
DEFAULT_COMPANY = "Kestrel"


def role_category(title) -> F.Column:
    """Role category of a posting title by the ordered role rules ('Other' when none holds)."""
    return first_match(title, dims.ROLE_CATEGORY_RULES, "Other")


def with_role_category(raw: DataFrame, title_col: str = "title") -> DataFrame:
    return raw.withColumn("role_category", role_category(F.col(title_col)))


def valid_salaries(raw: DataFrame) -> DataFrame:
    return raw.where((F.col("salary_min") > 0) & (F.col("salary_max") > 0))


def salary_stats_by_role(raw: DataFrame) -> DataFrame:
    """Count, rounded averages and lower medians of min and max salary per role category."""
    return with_role_category(valid_salaries(raw)).groupBy("role_category").agg(
        F.count(F.lit(1)).alias("count"),
        F.round(F.avg("salary_min")).cast("long").alias("avg_min"),
        quantiles.lower_median("salary_min").alias("median_min"),
        F.round(F.avg("salary_max")).cast("long").alias("avg_max"),
        quantiles.lower_median("salary_max").alias("median_max"),
    )


def role_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary table per role category."""
    return salary_stats_by_role(landing.land_job_documents(spark, data_dir))


def approx_role_salary_median(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median min / max salary per role category (sketch-based, any table size)."""
    raw = valid_salaries(landing.land_job_documents(spark, data_dir))
    return with_role_category(raw).groupBy("role_category").agg(
        F.count(F.lit(1)).alias("count"),
        quantiles.approx("salary_min", 0.5, accuracy).alias("median_min"),
        quantiles.approx("salary_max", 0.5, accuracy).alias("median_max"),
    )


def impute_salaries(raw: DataFrame) -> DataFrame:
    """Replace both salaries of rows with a null or zero salary by the role median, else the global median.

    Medians come from postings with both salaries > 0. The per-role table has
    one row per role category, so it is broadcast.
    """
    with_role = with_role_category(raw)
    valid = valid_salaries(with_role)
    by_role = valid.groupBy("role_category").agg(
        quantiles.lower_median("salary_min").alias("role_min"),
        quantiles.lower_median("salary_max").alias("role_max"),
    )
    overall = valid.agg(
        quantiles.lower_median("salary_min").alias("all_min"),
        quantiles.lower_median("salary_max").alias("all_max"),
    )
    needs = (F.col("salary_min").isNull() | F.col("salary_max").isNull()
             | (F.col("salary_min") == 0) | (F.col("salary_max") == 0))
    # One row per role category (bounded by the rule table): broadcast.
    joined = with_role.join(F.broadcast(by_role), "role_category", "left").withColumns({
        "all_min": overall.select("all_min").scalar(), "all_max": overall.select("all_max").scalar()})
    cols = [c for c in raw.columns if c not in ("salary_min", "salary_max")]
    return joined.select(
        *cols,
        "role_category",
        F.when(needs, F.coalesce("role_min", "all_min")).otherwise(F.col("salary_min")).alias("salary_min"),
        F.when(needs, F.coalesce("role_max", "all_max")).otherwise(F.col("salary_max")).alias("salary_max"),
        needs.alias("imputed"),
    )


def salary_imputation(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rewrite the raw postings with missing or zero salaries filled from role / global medians."""
    out = written(spark, "raw_jobs", impute_salaries(landing.land_job_documents(spark, data_dir)), store)
    return out.select("job_id", "title", "role_category", "salary_min", "salary_max", "imputed")


def dedupe_newest(raw: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Newest row per key (latest scraped_at, ties by largest job_id); rows with a null key kept."""
    return newest_per_key(raw, keys, ["scraped_at", "job_id"])


def dedupe_postings(spark: SparkSession, data_dir: str, keys: Sequence[str] = ("external_id",),
                    store: TableStore | None = None) -> DataFrame:
    """Rewrite the raw postings with the newest one per key.

    The default key is the board's posting id, which repeats on re-collection.
    """
    raw = landing.land_job_documents(spark, data_dir)
    out = written(spark, "raw_jobs", dedupe_newest(raw, list(keys)), store)
    first = ["job_id", "external_id", "title", "scraped_at"]
    return out.select(*first, *[c for c in raw.columns if c not in first])


def outlier_bounds(df: DataFrame, x: str, k: float = 3.0) -> DataFrame:
    q = quantiles.by_rank(df, [], x, [0.25, 0.75], interpolate=True).withColumnRenamed("quantiles", "q")
    return q.select(
        (F.col("q")[0] - k * (F.col("q")[1] - F.col("q")[0])).alias("lo"),
        (F.col("q")[1] + k * (F.col("q")[1] - F.col("q")[0])).alias("hi"),
    )


def drop_outliers(raw: DataFrame, k: float = 3.0) -> DataFrame:
    valid = raw.where((F.col("salary_min") > 0) & (F.col("salary_max") > 0)
                      & (F.col("salary_min") <= F.col("salary_max")))
    valid = valid.withColumn("salary_mid", (F.col("salary_min") + F.col("salary_max")) / 2)
    bounds = outlier_bounds(valid, "salary_mid", k)
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    return valid.where((F.col("salary_mid") >= lo) & (F.col("salary_mid") <= hi))


def drop_salary_outliers(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Valid-salary postings without midpoints beyond ``k`` interquartile ranges."""
    out = drop_outliers(landing.land_job_documents(spark, data_dir), k)
    return out.select("job_id", "salary_min", "salary_max", "salary_mid")


def clean_postings(raw: DataFrame) -> DataFrame:
    """Drop blank requirements → impute salaries → newest per job_id → role category."""
    kept = raw.where(~is_blank(F.col("requirements")))
    imputed = impute_salaries(kept).drop("role_category", "imputed")
    deduped = dedupe_newest(imputed, ["job_id"])
    return with_role_category(deduped)


def clean_all_jobs(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rewrite the raw postings after the ordered cleaning."""
    out = written(spark, "raw_jobs", clean_postings(landing.land_job_documents(spark, data_dir)), store)
    return out.select("job_id", "title", "requirements", "salary_min", "salary_max", "role_category")


def clean_all_jobs_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped or changed by each cleaning step, without writing anything."""
    raw = landing.land_job_documents(spark, data_dir)
    kept = raw.where(~is_blank(F.col("requirements")))
    imputed = impute_salaries(kept)
    deduped = dedupe_newest(imputed.drop("role_category", "imputed"), ["job_id"])
    counts = raw.agg(F.count(F.lit(1)).alias("n")).withColumns({
        "kept": kept.agg(F.count(F.lit(1))).scalar(),
        "imputed": imputed.agg(F.count_if("imputed")).scalar(),
        "deduped": deduped.agg(F.count(F.lit(1))).scalar(),
    })
    return counts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("step"), F.lit("drop_blank_requirements").alias("name"),
                 (F.col("n") - F.col("kept")).alias("rows")),
        F.struct(F.lit(2).alias("step"), F.lit("impute_salaries").alias("name"), F.col("imputed").alias("rows")),
        F.struct(F.lit(3).alias("step"), F.lit("dedupe_newest").alias("name"),
                 (F.col("kept") - F.col("deduped")).alias("rows")),
    )).alias("s")).select("s.*")


def salary_by_role(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Market salary range of a role, or the fixed fallback figures when no posting states one."""
    raw = landing.land_job_documents(spark, data_dir)
    posts = valid_salaries(raw.where(contains_ci(F.col("title"), role)))
    agg = posts.agg(
        F.min("salary_min").alias("mn"), F.max("salary_max").alias("mx"),
        ((F.avg("salary_min") + F.avg("salary_max")) / 2).alias("md"), F.count(F.lit(1)).alias("postings"))
    fb = dims.SALARY_FALLBACKS.get(role, dims.DEFAULT_SALARY_FALLBACK)
    has = F.col("postings") > 0
    return agg.select(
        F.lit(role).alias("role"),
        F.when(has, F.col("mn")).otherwise(F.lit(fb[0])).alias("min_salary"),
        F.when(has, F.col("md")).otherwise(F.lit(fb[1])).alias("median_salary"),
        F.when(has, F.col("mx")).otherwise(F.lit(fb[2])).alias("max_salary"),
        "postings",
        F.when(has, F.lit("market")).otherwise(F.lit("fallback")).alias("source"),
        F.lit("INR").alias("currency"),
    )


def salary_by_company(spark: SparkSession, data_dir: str, company: str = DEFAULT_COMPANY,
                      role: str | None = None) -> DataFrame:
    """Salary range a company offers (optionally for one role); no row when it has no such posting."""
    raw = landing.land_job_documents(spark, data_dir)
    cond = contains_ci(F.col("company"), company) & (F.col("salary_min") > 10000)
    if role is not None:
        cond = cond & contains_ci(F.col("title"), role)
    agg = raw.where(cond).agg(
        F.avg("salary_min").alias("a_min"), F.avg("salary_max").alias("a_max"), F.count(F.lit(1)).alias("postings"))
    return agg.where(F.col("postings") > 0).select(
        F.lit(company).alias("company"),
        F.col("a_min").cast("long").alias("min"),
        F.coalesce(F.col("a_max"), F.col("a_min") * 1.2).cast("long").alias("max"),
        "postings",
    )


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

def role_category_sql(x: str) -> str:
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains(lower({x}), '{n}')" for n in needles) + f" THEN '{label}'"
        for label, needles in dims.ROLE_CATEGORY_RULES)
    return f"CASE {whens} ELSE 'Other' END"


ROLE_CATEGORY_SQL = role_category_sql("title")

ROLE_SALARY_STATS_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL})
SELECT {ROLE_CATEGORY_SQL} AS role_category, count(*) AS count, CAST(round(avg(salary_min)) AS BIGINT) AS avg_min,
       quantile_disc(salary_min, 0.5) AS median_min, CAST(round(avg(salary_max)) AS BIGINT) AS avg_max,
       quantile_disc(salary_max, 0.5) AS median_max
FROM raw WHERE salary_min > 0 AND salary_max > 0 GROUP BY 1
"""

_IMPUTED_SQL = """
WITH r AS (SELECT *, {role} AS role_category FROM ({source})),
v AS (SELECT * FROM r WHERE salary_min > 0 AND salary_max > 0),
br AS (SELECT role_category, quantile_disc(salary_min, 0.5) AS role_min, quantile_disc(salary_max, 0.5) AS role_max
       FROM v GROUP BY 1),
al AS (SELECT quantile_disc(salary_min, 0.5) AS all_min, quantile_disc(salary_max, 0.5) AS all_max FROM v)
SELECT r.* EXCLUDE (salary_min, salary_max),
       CASE WHEN needs THEN coalesce(role_min, all_min) ELSE salary_min END AS salary_min,
       CASE WHEN needs THEN coalesce(role_max, all_max) ELSE salary_max END AS salary_max, needs AS imputed
FROM (SELECT *, (salary_min IS NULL OR salary_max IS NULL OR salary_min = 0 OR salary_max = 0) AS needs FROM r) r
LEFT JOIN br USING (role_category), al
"""

SALARY_IMPUTATION_SQL = f"""
SELECT job_id, title, role_category, salary_min, salary_max, imputed
FROM ({_IMPUTED_SQL.format(role=ROLE_CATEGORY_SQL, source=landing.RAW_JOBS_SQL)})
"""

DEDUPE_POSTINGS_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL})
SELECT job_id, external_id, title, scraped_at, source, company, location, description, requirements, salary_min,
       salary_max, currency, category, posted_date, url, employment_type, experience_level
FROM (SELECT *, row_number() OVER (PARTITION BY external_id ORDER BY scraped_at DESC, job_id DESC) AS rn
      FROM raw WHERE external_id IS NOT NULL) WHERE rn = 1
UNION ALL
SELECT job_id, external_id, title, scraped_at, source, company, location, description, requirements, salary_min,
       salary_max, currency, category, posted_date, url, employment_type, experience_level
FROM raw WHERE external_id IS NULL
"""

DROP_SALARY_OUTLIERS_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}),
v AS (SELECT job_id, salary_min, salary_max, (salary_min + salary_max) / 2 AS salary_mid FROM raw
      WHERE salary_min > 0 AND salary_max > 0 AND salary_min <= salary_max),
q AS (SELECT quantile_cont(salary_mid, 0.25) AS q1, quantile_cont(salary_mid, 0.75) AS q3 FROM v)
SELECT v.* FROM v, q WHERE salary_mid >= q1 - 3 * (q3 - q1) AND salary_mid <= q3 + 3 * (q3 - q1)
"""

CLEAN_ALL_JOBS_SQL = f"""
WITH kept AS (SELECT * FROM ({landing.RAW_JOBS_SQL})
              WHERE requirements IS NOT NULL AND regexp_replace(requirements, '\\s', '', 'g') <> ''),
imp AS ({_IMPUTED_SQL.format(role=ROLE_CATEGORY_SQL, source="SELECT * FROM kept")}),
d AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY scraped_at DESC, job_id DESC) AS rn FROM imp)
SELECT job_id, title, requirements, salary_min, salary_max, role_category FROM d WHERE rn = 1
"""

SALARY_BY_ROLE_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}),
a AS (SELECT min(salary_min) AS mn, max(salary_max) AS mx, (avg(salary_min) + avg(salary_max)) / 2 AS md,
             count(*) AS postings FROM raw
      WHERE contains(lower(title), lower('{DEFAULT_ROLE}')) AND salary_min > 0 AND salary_max > 0)
SELECT '{DEFAULT_ROLE}' AS role,
       CASE WHEN postings > 0 THEN mn ELSE {dims.SALARY_FALLBACKS.get(DEFAULT_ROLE, dims.DEFAULT_SALARY_FALLBACK)[0]} END
         AS min_salary,
       CASE WHEN postings > 0 THEN md ELSE {dims.SALARY_FALLBACKS.get(DEFAULT_ROLE, dims.DEFAULT_SALARY_FALLBACK)[1]} END
         AS median_salary,
       CASE WHEN postings > 0 THEN mx ELSE {dims.SALARY_FALLBACKS.get(DEFAULT_ROLE, dims.DEFAULT_SALARY_FALLBACK)[2]} END
         AS max_salary,
       postings, CASE WHEN postings > 0 THEN 'market' ELSE 'fallback' END AS source, 'INR' AS currency
FROM a
"""

SALARY_BY_COMPANY_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}),
a AS (SELECT avg(salary_min) AS a_min, avg(salary_max) AS a_max, count(*) AS postings FROM raw
      WHERE contains(lower(company), lower('{DEFAULT_COMPANY}')) AND salary_min > 10000)
SELECT '{DEFAULT_COMPANY}' AS company, CAST(trunc(a_min) AS BIGINT) AS min,
       CAST(trunc(coalesce(a_max, a_min * 1.2)) AS BIGINT) AS max, postings
FROM a WHERE postings > 0
"""
