"""Gold tables: monthly market trends, skill demand forecast, skill frequency, role × skill matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions import dims
from talentlake.functions.mathx import clamp, growth_pct
from talentlake.functions.rules import first_match
from talentlake.functions.text import split_entries
from talentlake.operators.dictionary import match_substrings
from talentlake.operators.joins import join_dimension
from talentlake.plans import silver
from talentlake.session import checkpoint_root
from talentlake.sources import landing
from talentlake.sources.sinks import TableStore, written
from talentlake.tables import as_of_column


def last_twelve_months(jobs: DataFrame, as_of) -> DataFrame:
    """Postings whose date lies on or after the date of ``as_of`` minus 12 months."""
    start = F.add_months(F.to_date(as_of_column(as_of)), -12)
    return jobs.where(F.to_date("posted_date") >= start)


def market_trends(cleaned: DataFrame, as_of) -> DataFrame:
    """Monthly counts and salaries per (role, location, level) with growth against the previous month.

    The grouped aggregate runs partial-then-final, so a hot group (one company
    or 'Remote') is pre-aggregated on every task before the shuffle; the LAG
    window then runs on the aggregated rows only.
    """
    grouped = (
        last_twelve_months(cleaned, as_of)
        .groupBy(
            F.date_trunc("month", "posted_date").alias("month"),
            F.col("title_clean").alias("role"),
            F.col("location_standardized").alias("location"),
            F.col("experience_level_standardized").alias("experience_level"),
        )
        .agg(
            F.count(F.lit(1)).alias("job_count"),
            F.avg("salary_min_usd").alias("avg_salary_min"),
            F.avg("salary_max_usd").alias("avg_salary_max"),
            F.avg((F.col("salary_min_usd") + F.col("salary_max_usd")) / 2).alias("avg_salary_mid"),
            F.count_distinct("company").alias("unique_companies"),
            F.count_distinct("source").alias("data_sources"),
        )
    )
    w = Window.partitionBy("role", "location", "experience_level").orderBy("month")
    with_prev = grouped.withColumn("prev_month_count", F.lag("job_count").over(w))
    growth = growth_pct(F.col("job_count"), F.col("prev_month_count"))
    with_growth = with_prev.withColumn("month_over_month_growth", growth)
    g = F.col("month_over_month_growth")
    trend = (
        F.when(g > 10, "High Growth").when(g > 0, "Growing").when(g < -10, "Declining")
        .when(g < 0, "Slight Decline").otherwise("Stable")
    )
    mid = F.col("avg_salary_mid")
    raw_score = (
        F.col("job_count") / 100.0 * 30
        + (F.coalesce(g, F.lit(0.0)) + 20)
        + F.col("unique_companies") / 10.0 * 25
        + F.when(mid > 50000, F.lit(25.0)).otherwise(mid / 2000.0)
    )
    return with_growth.select(
        "month", "role", "location", "experience_level", "job_count", "prev_month_count",
        "month_over_month_growth", "avg_salary_min", "avg_salary_max", "avg_salary_mid",
        "unique_companies", "data_sources",
        trend.alias("trend_indicator"),
        F.when(mid.isNull(), F.lit(None).cast("double")).otherwise(clamp(raw_score, 0.0, 100.0)).alias(
            "market_health_score"),
    )


def job_market_trends(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Gold monthly market table by role, location and experience level."""
    raw, as_of = silver.postings_as_of(spark, data_dir, as_of)
    return market_trends(silver.clean_jobs(raw, as_of), as_of)


def posting_skill_mentions(jobs: DataFrame, skills: DataFrame, carry=("job_id",)) -> DataFrame:
    """(carry..., skill_name, skill_category) for every skill whose lower name occurs in the
    posting's cleaned description or requirements (literal substring, not a regex).

    The skills table is a bounded dimension: its distinct lower-case names are
    matched in one pass over each posting (see ``operators.dictionary``), then
    joined back to the skills rows on the lower-case name.
    """
    text = F.concat_ws("\u0000", F.coalesce("description_clean", F.lit("")), F.coalesce("requirements", F.lit("")))
    carry = list(carry)
    found = match_substrings(jobs.select(*carry, text.alias("_text")), "_text", skills, "skill_name", carry)
    dim = skills.select(F.lower("skill_name").alias("key"), "skill_name", "skill_category").distinct()
    return join_dimension(found, dim, "key").select(*carry, "skill_name", "skill_category")


def demand_forecast(cleaned: DataFrame, skills: DataFrame, as_of) -> DataFrame:
    """Monthly skill demand with lagged growth and moving averages; latest month kept."""
    recent = last_twelve_months(cleaned, as_of).select(
        "job_id",
        F.date_trunc("month", "posted_date").alias("month"),
        F.col("title_clean").alias("role"),
        F.col("location_standardized").alias("location"),
        "description_clean",
        "requirements",
    )
    month_totals = recent.groupBy("month").agg(F.count_distinct("job_id").alias("month_jobs"))
    keyed = posting_skill_mentions(recent, skills, ("job_id", "month", "role", "location"))
    # The grouped mentions are small next to the postings; checkpointing them cuts the lineage so
    # the text matching runs once even though the latest month and the windows both read them.
    checkpoint_root(cleaned.sparkSession)
    grouped = keyed.groupBy("month", "skill_name", "skill_category", "role", "location").agg(
        F.count_distinct("job_id").alias("job_mentions")
    ).checkpoint()
    # At most 13 months in the window: the month totals are broadcast.
    d = (grouped.join(F.broadcast(month_totals), "month")
         .withColumn("demand_percentage", F.col("job_mentions") / F.col("month_jobs") * 100.0))
    key = ["skill_name", "skill_category", "role", "location"]
    w = Window.partitionBy(*key).orderBy("month")
    d = d.select(
        "*",
        F.lag("demand_percentage", 1).over(w).alias("lag1"),
        F.lag("demand_percentage", 3).over(w).alias("lag3"),
        F.lag("demand_percentage", 6).over(w).alias("lag6"),
        F.avg("demand_percentage").over(w.rowsBetween(-2, 0)).alias("moving_avg_3month"),
        F.avg("demand_percentage").over(w.rowsBetween(-5, 0)).alias("moving_avg_6month"),
    )
    dp = F.col("demand_percentage")
    six = F.col("six_month_growth")
    d = d.select(
        "*",
        growth_pct(dp, F.col("lag1")).alias("mom_growth"),
        growth_pct(dp, F.col("lag3")).alias("three_month_growth"),
        growth_pct(dp, F.col("lag6")).alias("six_month_growth"),
    )
    ma3, ma6 = F.col("moving_avg_3month"), F.col("moving_avg_6month")
    latest = grouped.agg(F.max("month")).scalar()
    out = d.where(F.col("month") == latest).select(
        "month", "skill_name", "skill_category", "role", "location", "job_mentions", "demand_percentage",
        "moving_avg_3month", "moving_avg_6month", "mom_growth", "three_month_growth", "six_month_growth",
        F.when(ma3 > ma6, "Accelerating").when(ma3 < ma6, "Decelerating").otherwise("Stable").alias(
            "trend_direction"),
        F.when(six > 50, "Emerging").when(six > 20, "Growing").when(six > -10, "Stable")
        .when(six > -30, "Declining").otherwise("Obsolete").alias("skill_status"),
        F.when(dp > 50, "Very High").when(dp > 30, "High").when(dp > 15, "Medium").when(dp > 5, "Low")
        .otherwise("Very Low").alias("demand_level"),
        clamp(dp * 0.4 + F.coalesce(six, F.lit(0.0)) * 0.3 + F.col("job_mentions") / 10.0 * 0.3, 0.0, 100.0).alias(
            "learning_priority_score"),
    )
    return out


def skill_demand_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Gold skill demand for the latest month with lagged growth, moving averages and labels."""
    raw, as_of = silver.postings_as_of(spark, data_dir, as_of)
    skills_raw = landing.land_skill_documents(spark, data_dir)
    return demand_forecast(silver.clean_jobs(raw, as_of), silver.standardize_skills(skills_raw, as_of), as_of)


# ---------------------------------------------------------------- skill frequency / role matrix

def posting_entries(raw_jobs: DataFrame, *cols: str) -> DataFrame:
    """One row per (posting, requirements entry): entries split on ',', trimmed, blanks dropped."""
    return raw_jobs.select(*cols, F.explode(split_entries(F.col("requirements"))).alias("entry"))


def frequency_of_skills(raw_jobs: DataFrame) -> DataFrame:
    """Mentions, share of postings and average salary of postings naming each skill."""
    total = raw_jobs.agg(F.count(F.lit(1)).alias("postings"))
    mid_ok = (F.col("salary_min").isNotNull() & F.col("salary_max").isNotNull()
              & (F.col("salary_min") != 0) & (F.col("salary_max") != 0))
    pairs = posting_entries(raw_jobs, "job_id", "salary_min", "salary_max").withColumn(
        "mid", F.when(mid_ok, (F.col("salary_min") + F.col("salary_max")) / 2))
    agg = pairs.groupBy(F.col("entry").alias("skill_name")).agg(
        F.count(F.lit(1)).alias("frequency"), F.avg("mid").alias("avg_mid"))
    return agg.withColumn("postings", total.scalar()).select(
        "skill_name", "frequency", F.col("frequency").alias("job_count"),
        F.when(F.col("postings") > 0, F.col("frequency") / F.col("postings")).otherwise(F.lit(0.0)).alias(
            "demand_weight"),
        F.coalesce(F.col("avg_mid"), F.lit(0.0)).alias("avg_salary"),
    )


def skill_frequency(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Upsert the skill frequencies of the raw postings into the gold table and return it."""
    rows = frequency_of_skills(landing.land_job_documents(spark, data_dir))
    return written(spark, "skill_frequency", rows, store, keys=["skill_name"])


def role_skill_cooccurrence(raw_jobs: DataFrame, rules=dims.MATRIX_ROLE_RULES) -> DataFrame:
    """(role, skill) co-occurrence and the skill's share of the role's skill mentions."""
    pairs = posting_entries(raw_jobs, first_match(F.col("title"), rules, "Other").alias("role"))
    counts = pairs.groupBy("role", F.col("entry").alias("skill")).agg(F.count(F.lit(1)).alias("co_occurrence"))
    w = Window.partitionBy("role")
    return counts.select(
        "role", "skill", "co_occurrence",
        (F.col("co_occurrence") / F.sum("co_occurrence").over(w)).alias("skill_importance"),
    )


def role_skill_matrix(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the gold role-by-skill co-occurrence matrix and return it."""
    rows = role_skill_cooccurrence(landing.land_job_documents(spark, data_dir))
    return written(spark, "role_skill_matrix", rows, store)


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

JOB_MARKET_TRENDS_SQL = f"""
WITH j AS ({silver.JOBS_CLEANED_SQL}), p AS (SELECT {landing.AS_OF_SQL} AS as_of),
g AS (
  SELECT date_trunc('month', posted_date) AS month, title_clean AS role, location_standardized AS location,
         experience_level_standardized AS experience_level, count(*) AS job_count,
         avg(salary_min_usd) AS avg_salary_min, avg(salary_max_usd) AS avg_salary_max,
         avg((salary_min_usd + salary_max_usd) / 2) AS avg_salary_mid,
         count(DISTINCT company) AS unique_companies, count(DISTINCT source) AS data_sources
  FROM j, p WHERE CAST(posted_date AS DATE) >= CAST(p.as_of AS DATE) - INTERVAL 12 MONTH
  GROUP BY ALL),
l AS (
  SELECT *, lag(job_count) OVER (PARTITION BY role, location, experience_level ORDER BY month) AS prev_month_count
  FROM g),
r AS (
  SELECT *, CASE WHEN prev_month_count > 0 THEN (job_count - prev_month_count) * 100.0 / prev_month_count END
              AS month_over_month_growth
  FROM l)
SELECT month, role, location, experience_level, job_count, prev_month_count, month_over_month_growth,
       avg_salary_min, avg_salary_max, avg_salary_mid, unique_companies, data_sources,
       CASE WHEN month_over_month_growth > 10 THEN 'High Growth' WHEN month_over_month_growth > 0 THEN 'Growing'
            WHEN month_over_month_growth < -10 THEN 'Declining' WHEN month_over_month_growth < 0 THEN 'Slight Decline'
            ELSE 'Stable' END AS trend_indicator,
       CASE WHEN avg_salary_mid IS NULL THEN NULL ELSE
         least(greatest(job_count / 100.0 * 30 + (coalesce(month_over_month_growth, 0) + 20)
                        + unique_companies / 10.0 * 25
                        + CASE WHEN avg_salary_mid > 50000 THEN 25 ELSE avg_salary_mid / 2000.0 END, 0), 100) END
         AS market_health_score
FROM r
"""

SKILL_DEMAND_FORECAST_SQL = f"""
WITH j AS ({silver.JOBS_CLEANED_SQL}), k AS ({silver.SKILLS_STANDARDIZED_SQL}), p AS (SELECT {landing.AS_OF_SQL} AS as_of),
recent AS (
  SELECT job_id, date_trunc('month', posted_date) AS month, title_clean AS role, location_standardized AS location,
         lower(coalesce(description_clean, '')) AS d, lower(coalesce(requirements, '')) AS r
  FROM j, p WHERE CAST(posted_date AS DATE) >= CAST(p.as_of AS DATE) - INTERVAL 12 MONTH),
totals AS (SELECT month, count(DISTINCT job_id) AS month_jobs FROM recent GROUP BY month),
g AS (
  SELECT month, skill_name, skill_category, role, location, count(DISTINCT job_id) AS job_mentions
  FROM recent JOIN k ON contains(recent.d, lower(k.skill_name)) OR contains(recent.r, lower(k.skill_name))
  GROUP BY ALL),
dd AS (SELECT g.*, job_mentions * 100.0 / month_jobs AS demand_percentage FROM g JOIN totals USING (month)),
w AS (
  SELECT *,
    lag(demand_percentage, 1) OVER win AS l1, lag(demand_percentage, 3) OVER win AS l3,
    lag(demand_percentage, 6) OVER win AS l6,
    avg(demand_percentage) OVER (win ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3month,
    avg(demand_percentage) OVER (win ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_avg_6month
  FROM dd WINDOW win AS (PARTITION BY skill_name, skill_category, role, location ORDER BY month)),
x AS (
  SELECT *, CASE WHEN l1 > 0 THEN (demand_percentage - l1) * 100.0 / l1 END AS mom_growth,
            CASE WHEN l3 > 0 THEN (demand_percentage - l3) * 100.0 / l3 END AS three_month_growth,
            CASE WHEN l6 > 0 THEN (demand_percentage - l6) * 100.0 / l6 END AS six_month_growth
  FROM w)
SELECT month, skill_name, skill_category, role, location, job_mentions, demand_percentage,
       moving_avg_3month, moving_avg_6month, mom_growth, three_month_growth, six_month_growth,
       CASE WHEN moving_avg_3month > moving_avg_6month THEN 'Accelerating'
            WHEN moving_avg_3month < moving_avg_6month THEN 'Decelerating' ELSE 'Stable' END AS trend_direction,
       CASE WHEN six_month_growth > 50 THEN 'Emerging' WHEN six_month_growth > 20 THEN 'Growing'
            WHEN six_month_growth > -10 THEN 'Stable' WHEN six_month_growth > -30 THEN 'Declining'
            ELSE 'Obsolete' END AS skill_status,
       CASE WHEN demand_percentage > 50 THEN 'Very High' WHEN demand_percentage > 30 THEN 'High'
            WHEN demand_percentage > 15 THEN 'Medium' WHEN demand_percentage > 5 THEN 'Low' ELSE 'Very Low' END
         AS demand_level,
       least(greatest(demand_percentage * 0.4 + coalesce(six_month_growth, 0) * 0.3 + job_mentions / 10.0 * 0.3, 0), 100)
         AS learning_priority_score
FROM x WHERE month = (SELECT max(month) FROM x)
"""

_ENTRIES_SQL = """
  SELECT j.*, e.entry FROM raw j,
  LATERAL (SELECT regexp_replace(unnest(string_split(j.requirements, ',')), '^\\s+|\\s+$', '', 'g') AS entry) e
  WHERE e.entry <> ''
"""

SKILL_FREQUENCY_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}), pairs AS ({_ENTRIES_SQL}),
n AS (SELECT count(*) AS postings FROM raw)
SELECT entry AS skill_name, count(*) AS frequency, count(*) AS job_count,
       CASE WHEN any_value(n.postings) > 0 THEN count(*) / any_value(n.postings) ELSE 0 END AS demand_weight,
       coalesce(avg(CASE WHEN salary_min IS NOT NULL AND salary_max IS NOT NULL AND salary_min <> 0
                          AND salary_max <> 0 THEN (salary_min + salary_max) / 2 END), 0) AS avg_salary
FROM pairs, n GROUP BY entry
"""

ROLE_SKILL_MATRIX_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}), pairs AS ({_ENTRIES_SQL}),
c AS (
  SELECT {silver._rules_sql("title", dims.MATRIX_ROLE_RULES, "'Other'")} AS role, entry AS skill, count(*) AS co_occurrence
  FROM pairs GROUP BY ALL)
SELECT role, skill, co_occurrence, co_occurrence / sum(co_occurrence) OVER (PARTITION BY role) AS skill_importance
FROM c
"""
