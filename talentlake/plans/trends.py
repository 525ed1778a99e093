"""Skill trend analytics over raw postings: trending, emerging, growth, salary, timelines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.text import contains_ci, split_entries, ws_trim
from talentlake.operators.joins import join_dimension
from talentlake.operators.topk import top_k
from talentlake.sources import landing
from talentlake.tables import as_of_column

DEFAULT_ROLE = "data engineer"
DEFAULT_SKILL = "python"


def _as_of(spark, data_dir, as_of):
    if as_of is None:
        as_of = landing.default_as_of(spark, data_dir)
    return as_of


def scraped_between(raw: DataFrame, as_of, days: int, older: bool = False) -> DataFrame:
    """Postings scraped in [as_of - days, as_of] (or [as_of - 2 days, as_of - days) with ``older``)."""
    end = as_of_column(as_of)
    start = end - F.make_interval(days=F.lit(days))
    if older:
        return raw.where((F.col("scraped_at") >= start - F.make_interval(days=F.lit(days))) & (F.col("scraped_at") < start))
    return raw.where((F.col("scraped_at") >= start) & (F.col("scraped_at") <= end))


def category_by_key(raw_skills: DataFrame) -> DataFrame:
    """Smallest category per lower(trim(skill name)) of the raw skills table (a small dimension)."""
    return (
        raw_skills.where(F.col("skill_name").isNotNull())
        .groupBy(F.lower(ws_trim(F.col("skill_name"))).alias("key"))
        .agg(F.min("skill_category").alias("skill_category"))
    )


def skill_pairs(postings: DataFrame, *cols: str) -> DataFrame:
    """(cols..., entry, key) per posting requirements entry (trimmed, blanks dropped)."""
    return postings.select(*cols, F.explode(split_entries(F.col("requirements"))).alias("entry")).withColumn(
        "key", F.lower("entry"))


def rank_trending(window_posts: DataFrame, raw_skills: DataFrame, n: int, min_count: int) -> DataFrame:
    total = window_posts.agg(F.count_distinct("job_id").alias("total"))
    per_key = skill_pairs(window_posts, "job_id", "company").groupBy("key").agg(
        F.min("entry").alias("skill_name"),
        F.count_distinct("job_id").alias("demand_count"),
        F.count_distinct("company").alias("company_count"),
    ).where(F.col("demand_count") >= min_count)
    enriched = (
        join_dimension(per_key, category_by_key(raw_skills), "key", "left")
        .withColumn("total", total.scalar())
        .select(
            "key", "skill_name",
            F.coalesce("skill_category", F.lit("Other")).alias("skill_category"),
            "demand_count", "company_count",
            F.when(F.col("total") > 0, F.round(F.col("demand_count") * 100.0 / F.col("total"), 2)).alias(
                "demand_percentage"),
        )
    )
    ranked = top_k(enriched, [F.desc("demand_count"), F.desc("company_count"), F.asc("key")], n)
    return ranked.drop("key")


def trending_skills(spark: SparkSession, data_dir: str, as_of=None, days: int = 30, n: int = 20) -> DataFrame:
    """Most demanded skills among postings scraped in the last ``days`` days."""
    as_of = _as_of(spark, data_dir, as_of)
    posts = scraped_between(landing.land_job_documents(spark, data_dir), as_of, days)
    return rank_trending(posts, landing.land_skill_documents(spark, data_dir), n, 2)


def trending_skills_for_role(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE, as_of=None,
                             days: int = 30, n: int = 20) -> DataFrame:
    """Most demanded skills in recent postings whose title contains ``role`` (literal, case-insensitive)."""
    as_of = _as_of(spark, data_dir, as_of)
    posts = scraped_between(landing.land_job_documents(spark, data_dir), as_of, days)
    posts = posts.where(contains_ci(F.col("title"), role))
    return rank_trending(posts, landing.land_skill_documents(spark, data_dir), n, 1)


def emerging_skills(spark: SparkSession, data_dir: str, as_of=None, days: int = 30, role: str | None = None,
                    n: int = 20) -> DataFrame:
    """Skills new in the recent period or growing against the period before it."""
    as_of = _as_of(spark, data_dir, as_of)
    raw = landing.land_job_documents(spark, data_dir)
    if role is not None:
        raw = raw.where(contains_ci(F.col("title"), role))
    end = as_of_column(as_of)
    start = end - F.make_interval(days=F.lit(days))
    older_start = start - F.make_interval(days=F.lit(days))
    ts = F.col("scraped_at")
    posts = raw.where((ts >= older_start) & (ts <= end)).withColumn("is_recent", ts >= start)
    pairs = skill_pairs(posts, "job_id", "scraped_at", "is_recent")
    rec = F.col("is_recent")
    per_key = pairs.groupBy("key").agg(
        F.min(F.when(rec, F.col("entry"))).alias("skill_name"),
        F.count_distinct(F.when(rec, F.col("job_id"))).alias("recent_count"),
        F.count_distinct(F.when(~rec, F.col("job_id"))).alias("old_count"),
        F.min(F.when(rec, ts)).alias("first_seen"),
        F.max(F.when(rec, ts)).alias("last_seen"),
    )
    r, o = F.col("recent_count"), F.col("old_count")
    scored = per_key.select(
        "key", "skill_name", "recent_count", "old_count", "first_seen", "last_seen",
        F.when(o > 0, F.round((r - o) * 100.0 / o, 2)).alias("growth_rate"),
        (o == 0).alias("is_new"),
        F.round(r / float(days), 2).alias("emergence_score"),
    ).where((r >= 2) & ((o == 0) | (r > o)))
    cats = category_by_key(landing.land_skill_documents(spark, data_dir))
    enriched = join_dimension(scored, cats, "key", "left").select(
        "key", "skill_name", F.coalesce("skill_category", F.lit("Other")).alias("skill_category"),
        "recent_count", "old_count", "first_seen", "last_seen", "growth_rate", "is_new", "emergence_score",
    )
    order = [F.desc("is_new"), F.desc_nulls_last("growth_rate"), F.desc("recent_count"), F.asc("key")]
    return top_k(enriched, order, n).drop("key")


def skill_growth(spark: SparkSession, data_dir: str, skill: str = DEFAULT_SKILL, as_of=None,
                 days: int = 30) -> DataFrame:
    """Daily demand statistics of one skill over the last ``days`` days, with a growth status."""
    as_of = _as_of(spark, data_dir, as_of)
    posts = scraped_between(landing.land_job_documents(spark, data_dir), as_of, days)
    daily = posts.where(contains_ci(F.col("requirements"), skill)).groupBy(
        F.to_date("scraped_at").alias("day")).agg(F.count(F.lit(1)).alias("jobs"))
    stats = daily.agg(
        F.min("jobs").alias("min_jobs"),
        F.max("jobs").alias("max_jobs"),
        F.round(F.avg("jobs"), 2).alias("avg_jobs"),
        F.stddev_samp("jobs").alias("stddev_jobs"),
        F.count(F.lit(1)).alias("days_with_data"),
        F.min_by("jobs", "day").alias("first_day_jobs"),
        F.max_by("jobs", "day").alias("last_day_jobs"),
    )
    mn, mx = F.col("min_jobs"), F.col("max_jobs")
    range_growth = F.when(F.col("days_with_data") == 0, F.lit(0.0)).otherwise(F.round((mx - mn) * 100.0 / mn, 2))
    first, last = F.col("first_day_jobs"), F.col("last_day_jobs")
    out = stats.select(
        F.lit(skill).alias("skill"), "min_jobs", "max_jobs", "avg_jobs", "stddev_jobs", "days_with_data",
        range_growth.alias("range_growth"),
        F.round((last - first) * 100.0 / first, 2).alias("first_last_growth"),
    )
    rg = F.col("range_growth")
    status = (F.when(F.col("days_with_data") == 0, "no_data").when(rg > 10, "rising").when(rg > -10, "stable")
              .otherwise("declining"))
    return out.withColumn("status", status)


def skill_salary(spark: SparkSession, data_dir: str, skill: str = DEFAULT_SKILL) -> DataFrame:
    """Salary profile of all postings whose requirements name ``skill`` (both salaries stated)."""
    raw = landing.land_job_documents(spark, data_dir)
    posts = raw.where(contains_ci(F.col("requirements"), skill) & (F.col("salary_min") > 0)
                      & (F.col("salary_max") > 0))
    return posts.agg(
        F.round(F.avg("salary_min"), 2).alias("avg_min_salary"),
        F.round(F.avg("salary_max"), 2).alias("avg_max_salary"),
        F.round(F.avg((F.col("salary_min") + F.col("salary_max")) / 2), 2).alias("avg_salary"),
        F.min("salary_min").alias("min_salary"),
        F.max("salary_max").alias("max_salary"),
        F.count(F.lit(1)).alias("job_count"),
    ).select(F.lit(skill).alias("skill"), "*")


def skills_by_category(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    """Skill names per category with their frequency in the raw skills table."""
    raw = landing.land_skill_documents(spark, data_dir).where(F.col("skill_name").isNotNull())
    if category is not None:
        raw = raw.where(F.col("skill_category") == category)
    counts = raw.groupBy(F.coalesce("skill_category", F.lit("Other")).alias("skill_category"), "skill_name").agg(
        F.count(F.lit(1)).alias("frequency"))
    return counts.orderBy(F.asc("skill_category"), F.desc("frequency"), F.asc("skill_name"))


def role_skill_demand(raw: DataFrame, role: str, n: int = 15) -> DataFrame:
    posts = raw.where(contains_ci(F.col("title"), role))
    pieces = posts.select(F.explode(F.split(F.col("requirements"), ",")).alias("piece"))
    counts = pieces.groupBy(F.lower(ws_trim(F.col("piece"))).alias("skill")).agg(
        F.count(F.lit(1)).alias("demand_count"))
    ranked = top_k(counts, [F.desc("demand_count"), F.asc("skill")], n)
    return ranked.select("rank", "skill", "demand_count",
                         F.sum("demand_count").over(Window.partitionBy()).alias("total_jobs"))


def skill_demand_by_role(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE) -> DataFrame:
    """Top fifteen skills of postings whose title contains ``role``, with the total of those counts."""
    return role_skill_demand(landing.land_job_documents(spark, data_dir), role, 15)


def skill_timeline(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE, as_of=None,
                   days: int = 30) -> DataFrame:
    """Daily posting counts over the last ``days`` days for the five top skills of ``role``."""
    as_of = _as_of(spark, data_dir, as_of)
    raw = landing.land_job_documents(spark, data_dir)
    top = [r.skill for r in role_skill_demand(raw, role, 5).select("skill").collect()]
    posts = scraped_between(raw, as_of, days).where(contains_ci(F.col("title"), role))
    if not top:
        return posts.select(F.lit(None).cast("string").alias("skill"), F.to_date("scraped_at").alias("date"),
                            F.lit(0).cast("long").alias("job_count")).where(F.lit(False))
    skills = F.array(*[F.lit(s) for s in top])
    low = F.lower(F.col("requirements"))
    hits = posts.where(F.col("requirements").isNotNull()).select(
        F.explode(F.filter(skills, lambda k: low.contains(k))).alias("skill"),
        F.to_date("scraped_at").alias("date"))
    return hits.groupBy("skill", "date").agg(F.count(F.lit(1)).alias("job_count"))


def role_salary_trend(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE, as_of=None,
                      days: int = 30) -> DataFrame:
    """Daily salary averages over recent postings of ``role`` with the overall mean of daily averages."""
    as_of = _as_of(spark, data_dir, as_of)
    raw = landing.land_job_documents(spark, data_dir)
    posts = scraped_between(raw, as_of, days).where(
        contains_ci(F.col("title"), role) & (F.col("salary_min") > 0) & (F.col("salary_max") > 0))
    daily = posts.groupBy(F.to_date("scraped_at").alias("date")).agg(
        F.avg("salary_min").alias("avg_min_salary"),
        F.avg("salary_max").alias("avg_max_salary"),
        F.avg((F.col("salary_min") + F.col("salary_max")) / 2).alias("avg_salary"),
        F.count(F.lit(1)).alias("job_count"),
    )
    # At most ``days`` + 1 daily rows: a global window over them is cheap.
    w = Window.partitionBy()
    return daily.select(
        "*",
        F.avg("avg_salary").over(w).alias("overall_avg_salary"),
        F.min("avg_salary").over(w).alias("min_daily_avg"),
        F.max("avg_salary").over(w).alias("max_daily_avg"),
    )


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

_RAW = landing.RAW_JOBS_SQL
_SKILLS = landing.RAW_SKILLS_SQL
_AS_OF = landing.AS_OF_SQL
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _pairs_sql(source: str, cols: str) -> str:
    return f"""
  SELECT {cols}, e.entry, lower(e.entry) AS key FROM {source} j,
  LATERAL (SELECT {_TRIM.format(x="unnest(string_split(j.requirements, ','))")} AS entry) e
  WHERE e.entry <> ''"""


def _trending_sql(role_filter: str, min_count: int) -> str:
    return f"""
WITH raw AS ({_RAW}), sk AS ({_SKILLS}), p AS (SELECT {_AS_OF} AS as_of),
w AS (SELECT raw.* FROM raw, p WHERE scraped_at >= p.as_of - INTERVAL 30 DAY AND scraped_at <= p.as_of {role_filter}),
tot AS (SELECT count(DISTINCT job_id) AS total FROM w),
pairs AS ({_pairs_sql("w", "j.job_id, j.company")}),
cat AS (SELECT lower({_TRIM.format(x="skill_name")}) AS key, min(skill_category) AS skill_category
        FROM sk WHERE skill_name IS NOT NULL GROUP BY 1),
k AS (SELECT key, min(entry) AS skill_name, count(DISTINCT job_id) AS demand_count,
             count(DISTINCT company) AS company_count FROM pairs GROUP BY key HAVING count(DISTINCT job_id) >= {min_count})
SELECT CAST(row_number() OVER (ORDER BY demand_count DESC, company_count DESC, k.key) AS INTEGER) AS rank,
       skill_name, coalesce(cat.skill_category, 'Other') AS skill_category, demand_count, company_count,
       CASE WHEN tot.total > 0 THEN round(demand_count * 100.0 / tot.total, 2) END AS demand_percentage
FROM k LEFT JOIN cat USING (key), tot
ORDER BY rank LIMIT 20
"""


TRENDING_SKILLS_SQL = _trending_sql("", 2)
TRENDING_SKILLS_FOR_ROLE_SQL = _trending_sql(f"AND contains(lower(title), '{DEFAULT_ROLE}')", 1)

EMERGING_SKILLS_SQL = f"""
WITH raw AS ({_RAW}), sk AS ({_SKILLS}), p AS (SELECT {_AS_OF} AS as_of),
w AS (SELECT raw.*, scraped_at >= p.as_of - INTERVAL 30 DAY AS is_recent FROM raw, p
      WHERE scraped_at >= p.as_of - INTERVAL 60 DAY AND scraped_at <= p.as_of),
pairs AS ({_pairs_sql("w", "j.job_id, j.scraped_at, j.is_recent")}),
cat AS (SELECT lower({_TRIM.format(x="skill_name")}) AS key, min(skill_category) AS skill_category
        FROM sk WHERE skill_name IS NOT NULL GROUP BY 1),
k AS (SELECT key, min(entry) FILTER (WHERE is_recent) AS skill_name,
             count(DISTINCT job_id) FILTER (WHERE is_recent) AS recent_count,
             count(DISTINCT job_id) FILTER (WHERE NOT is_recent) AS old_count,
             min(scraped_at) FILTER (WHERE is_recent) AS first_seen,
             max(scraped_at) FILTER (WHERE is_recent) AS last_seen
      FROM pairs GROUP BY key),
s AS (SELECT *, CASE WHEN old_count > 0 THEN round((recent_count - old_count) * 100.0 / old_count, 2) END AS growth_rate,
             old_count = 0 AS is_new, round(recent_count / 30.0, 2) AS emergence_score
      FROM k WHERE recent_count >= 2 AND (old_count = 0 OR recent_count > old_count))
SELECT CAST(row_number() OVER (ORDER BY is_new DESC, growth_rate DESC NULLS LAST, recent_count DESC, s.key) AS INTEGER)
         AS rank, skill_name, coalesce(cat.skill_category, 'Other') AS skill_category, recent_count, old_count,
       first_seen, last_seen, growth_rate, is_new, emergence_score
FROM s LEFT JOIN cat USING (key) ORDER BY rank LIMIT 20
"""

SKILL_GROWTH_SQL = f"""
WITH raw AS ({_RAW}), p AS (SELECT {_AS_OF} AS as_of),
d AS (SELECT CAST(scraped_at AS DATE) AS day, count(*) AS jobs FROM raw, p
      WHERE scraped_at >= p.as_of - INTERVAL 30 DAY AND scraped_at <= p.as_of
        AND contains(lower(requirements), '{DEFAULT_SKILL}') GROUP BY 1),
s AS (SELECT min(jobs) AS min_jobs, max(jobs) AS max_jobs, round(avg(jobs), 2) AS avg_jobs,
             stddev_samp(jobs) AS stddev_jobs, count(*) AS days_with_data,
             arg_min(jobs, day) AS f, arg_max(jobs, day) AS l FROM d)
SELECT '{DEFAULT_SKILL}' AS skill, min_jobs, max_jobs, avg_jobs, stddev_jobs, days_with_data,
       CASE WHEN days_with_data = 0 THEN 0.0 ELSE round((max_jobs - min_jobs) * 100.0 / min_jobs, 2) END AS range_growth,
       round((l - f) * 100.0 / f, 2) AS first_last_growth,
       CASE WHEN days_with_data = 0 THEN 'no_data'
            WHEN round((max_jobs - min_jobs) * 100.0 / min_jobs, 2) > 10 THEN 'rising'
            WHEN round((max_jobs - min_jobs) * 100.0 / min_jobs, 2) > -10 THEN 'stable' ELSE 'declining' END AS status
FROM s
"""

SKILL_SALARY_SQL = f"""
WITH raw AS ({_RAW})
SELECT '{DEFAULT_SKILL}' AS skill, round(avg(salary_min), 2) AS avg_min_salary, round(avg(salary_max), 2) AS avg_max_salary,
       round(avg((salary_min + salary_max) / 2), 2) AS avg_salary, min(salary_min) AS min_salary,
       max(salary_max) AS max_salary, count(*) AS job_count
FROM raw WHERE contains(lower(requirements), '{DEFAULT_SKILL}') AND salary_min > 0 AND salary_max > 0
"""

SKILLS_BY_CATEGORY_SQL = f"""
WITH sk AS ({_SKILLS})
SELECT skill_category, skill_name, count(*) AS frequency FROM sk WHERE skill_name IS NOT NULL GROUP BY ALL
"""

SKILL_DEMAND_BY_ROLE_SQL = f"""
WITH raw AS ({_RAW}),
pieces AS (SELECT lower({_TRIM.format(x="unnest(string_split(requirements, ','))")}) AS skill FROM raw
           WHERE contains(lower(title), '{DEFAULT_ROLE}') AND requirements IS NOT NULL),
c AS (SELECT skill, count(*) AS demand_count FROM pieces GROUP BY skill ORDER BY demand_count DESC, skill LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY demand_count DESC, skill) AS INTEGER) AS rank, skill, demand_count,
       sum(demand_count) OVER () AS total_jobs FROM c
"""

SKILL_TIMELINE_SQL = f"""
WITH raw AS ({_RAW}), p AS (SELECT {_AS_OF} AS as_of),
top AS (SELECT skill FROM ({SKILL_DEMAND_BY_ROLE_SQL}) WHERE rank <= 5),
w AS (SELECT raw.* FROM raw, p WHERE scraped_at >= p.as_of - INTERVAL 30 DAY AND scraped_at <= p.as_of
        AND contains(lower(title), '{DEFAULT_ROLE}'))
SELECT top.skill, CAST(scraped_at AS DATE) AS date, count(*) AS job_count
FROM w JOIN top ON contains(lower(w.requirements), top.skill) GROUP BY ALL
"""

ROLE_SALARY_TREND_SQL = f"""
WITH raw AS ({_RAW}), p AS (SELECT {_AS_OF} AS as_of),
d AS (SELECT CAST(scraped_at AS DATE) AS date, avg(salary_min) AS avg_min_salary, avg(salary_max) AS avg_max_salary,
             avg((salary_min + salary_max) / 2) AS avg_salary, count(*) AS job_count
      FROM raw, p WHERE scraped_at >= p.as_of - INTERVAL 30 DAY AND scraped_at <= p.as_of
        AND contains(lower(title), '{DEFAULT_ROLE}') AND salary_min > 0 AND salary_max > 0 GROUP BY 1)
SELECT *, avg(avg_salary) OVER () AS overall_avg_salary, min(avg_salary) OVER () AS min_daily_avg,
       max(avg_salary) OVER () AS max_daily_avg FROM d
"""
