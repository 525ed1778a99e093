"""Dashboard and BI data sets computed from the real postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.text import split_entries
from talentlake.operators import quantiles
from talentlake.operators.topk import top_k
from talentlake.plans import silver
from talentlake.plans.salaries import role_category_sql, role_category
from talentlake.session import checkpoint_root
from talentlake.sources import landing


def _cleaned(spark, data_dir, as_of):
    raw, as_of = silver.postings_as_of(spark, data_dir, as_of)
    return silver.clean_jobs(raw, as_of)


def weekly_volume(cleaned: DataFrame) -> DataFrame:
    posts = cleaned.where(F.col("posted_date").isNotNull())
    return posts.groupBy(
        F.date_trunc("week", "posted_date").alias("week_start"),
        role_category(F.col("title_original")).alias("role_category"),
    ).agg(F.count(F.lit(1)).alias("postings"), F.count_distinct("company").alias("companies"))


def weekly_posting_volume(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Postings and hiring companies per week (Monday start, UTC) and role category."""
    return weekly_volume(_cleaned(spark, data_dir, as_of))


PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def salary_distribution(cleaned: DataFrame) -> DataFrame:
    posts = cleaned.where((F.col("salary_min_usd") > 0) & (F.col("salary_max_usd") > 0)).select(
        role_category(F.col("title_original")).alias("role_category"),
        ((F.col("salary_min_usd") + F.col("salary_max_usd")) / 2).alias("mid"))
    agg = posts.groupBy("role_category").agg(
        F.count(F.lit(1)).alias("postings"), quantiles.interpolated("mid", list(PERCENTILES)).alias("p"))
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("role_category", "postings", *[F.col("p")[i].alias(n) for i, n in enumerate(names)])


def salary_distribution_by_role(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Percentiles (10/25/50/75/90, interpolated) of the USD midpoint salary per role category."""
    return salary_distribution(_cleaned(spark, data_dir, as_of))


def skill_heatmap(raw: DataFrame, k: int = 10) -> DataFrame:
    """Share of each role category's postings listing each of the k most requested skills.

    One pass over the postings builds (role, skill) posting counts; each posting has one role,
    so a skill's overall posting count is the sum over roles. That small aggregate is
    checkpointed, the k top skills (a bounded list) are read from it, and every role gets a
    count for every top skill, zeros included.
    """
    posts = raw.select("job_id", role_category(F.col("title")).alias("role_category"),
                       F.array_distinct(split_entries(F.col("requirements"), lower=True)).alias("skills"))
    pairs = posts.select("role_category", F.explode_outer("skills").alias("skill"))
    counts = pairs.groupBy("role_category", "skill").agg(F.count(F.lit(1)).alias("postings"))
    role_posts = posts.groupBy("role_category").agg(F.count(F.lit(1)).alias("role_posts"))
    checkpoint_root(raw.sparkSession)
    small = counts.join(role_posts, "role_category").checkpoint()
    top = [r.skill for r in top_k(small.where(F.col("skill").isNotNull()).groupBy("skill").agg(
        F.sum("postings").alias("n")), [F.desc("n"), F.asc("skill")], k).select("skill").collect()]
    if not top:
        return small.select("role_category", "skill", F.col("postings").cast("long"),
                            F.lit(None).cast("double").alias("pct")).where(F.lit(False))
    per_role = small.groupBy("role_category").agg(
        F.max("role_posts").alias("role_posts"),
        F.map_from_entries(F.collect_list(F.struct(F.coalesce("skill", F.lit("")), "postings"))).alias("m"))
    cells = F.array(*[F.lit(s) for s in top])
    return per_role.select("role_category", "role_posts", F.explode(cells).alias("skill"), "m").select(
        "role_category", "skill", F.coalesce(F.try_element_at("m", F.col("skill")), F.lit(0)).alias("postings"),
        (F.coalesce(F.try_element_at("m", F.col("skill")), F.lit(0)) * 100.0 / F.col("role_posts")).alias("pct"))


def role_skill_heatmap(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Share of each role category's postings listing each of the k most requested skills."""
    return skill_heatmap(landing.land_job_documents(spark, data_dir), k)


def monthly_distinct_companies(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    posts = cleaned.where(F.col("posted_date").isNotNull())
    return posts.groupBy(F.date_trunc("month", "posted_date").alias("month")).agg(
        F.count(F.lit(1)).alias("postings"), F.approx_count_distinct("company", rsd).alias("companies"))


def approx_monthly_distinct_companies(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Postings (exact) and hiring companies (HyperLogLog++ estimate) per posting month."""
    return monthly_distinct_companies(_cleaned(spark, data_dir, as_of))


# Location salary multipliers (first contained keyword of lower(location)) and experience
# bands in years used by the BI salary-band export.
LOCATION_MULTIPLIERS: tuple[tuple[str, float], ...] = (
    ("bangalore", 1.2), ("bengaluru", 1.2), ("mumbai", 1.15), ("delhi", 1.1), ("hyderabad", 1.1),
    ("pune", 1.05), ("chennai", 1.0), ("remote", 1.0),
)
EXPERIENCE_BANDS: tuple[tuple[str, int, int], ...] = (
    ("Entry", 0, 2), ("Mid", 3, 5), ("Senior", 6, 10), ("Lead", 11, 40),
)


def bands(raw: DataFrame) -> DataFrame:
    """Salary min / median / max per (role category, location, experience band).

    Years of experience come from the posting title ('N years', 'N+ years'),
    else its seniority words (senior 6, lead / principal 8, junior / intern 1,
    else 3); the band's salary is scaled by the location multiplier.
    """
    low_title = F.lower(F.col("title"))
    years_txt = F.regexp_extract(low_title, r"(\d+)\+?\s*(?:-\s*\d+\s*)?years?", 1)
    years = (F.when(years_txt != "", F.least(years_txt.try_cast("decimal(38,0)"), F.lit(99)).cast("int"))
             .when(low_title.rlike("lead|principal|head"), 8).when(low_title.contains("senior"), 6)
             .when(low_title.rlike("junior|intern|entry"), 1).otherwise(3))
    level = None
    for name, lo, hi in EXPERIENCE_BANDS:
        cond = (years >= lo) & (years <= hi)
        level = F.when(cond, name) if level is None else level.when(cond, name)
    level = level.otherwise("Lead")
    low_loc = F.lower(F.col("location"))
    mult = None
    for key, m in LOCATION_MULTIPLIERS:
        mult = F.when(low_loc.contains(key), m) if mult is None else mult.when(low_loc.contains(key), m)
    mult = mult.otherwise(1.0)
    posts = raw.where((F.col("salary_min") > 0) & (F.col("salary_max") > 0)).select(
        role_category(F.col("title")).alias("role"), level.alias("experience_level"),
        F.coalesce(F.nullif(F.col("location"), F.lit("")), F.lit("Unknown")).alias("location"),
        mult.alias("location_multiplier"), "salary_min", "salary_max", "currency")
    return posts.groupBy("role", "experience_level", "location", "currency").agg(
        F.count(F.lit(1)).alias("postings"),
        F.first("location_multiplier").alias("location_multiplier"),
        F.min("salary_min").alias("min_salary"),
        quantiles.interpolated((F.col("salary_min") + F.col("salary_max")) / 2, 0.5).alias("median_salary"),
        F.max("salary_max").alias("max_salary"),
    ).withColumns({
        "adjusted_median": F.col("median_salary") * F.col("location_multiplier"),
        "experience_min": F.element_at(F.create_map(*[x for n, lo, _ in EXPERIENCE_BANDS
                                                      for x in (F.lit(n), F.lit(lo))]), F.col("experience_level")),
        "experience_max": F.element_at(F.create_map(*[x for n, _, hi in EXPERIENCE_BANDS
                                                      for x in (F.lit(n), F.lit(hi))]), F.col("experience_level")),
    })


def salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary bands by role, location and experience level for the BI export."""
    return bands(landing.land_job_documents(spark, data_dir))


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks



WEEKLY_POSTING_VOLUME_SQL = f"""
WITH j AS ({silver.JOBS_CLEANED_SQL})
SELECT date_trunc('week', posted_date) AS week_start, {role_category_sql("title_original")} AS role_category,
       count(*) AS postings, count(DISTINCT company) AS companies
FROM j WHERE posted_date IS NOT NULL GROUP BY ALL
"""

SALARY_DISTRIBUTION_BY_ROLE_SQL = f"""
WITH j AS ({silver.JOBS_CLEANED_SQL}),
m AS (SELECT {role_category_sql("title_original")} AS role_category, (salary_min_usd + salary_max_usd) / 2 AS mid
      FROM j WHERE salary_min_usd > 0 AND salary_max_usd > 0)
SELECT role_category, count(*) AS postings, quantile_cont(mid, 0.1) AS p10, quantile_cont(mid, 0.25) AS p25,
       quantile_cont(mid, 0.5) AS p50, quantile_cont(mid, 0.75) AS p75, quantile_cont(mid, 0.9) AS p90
FROM m GROUP BY 1
"""

ROLE_SKILL_HEATMAP_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}),
p AS (SELECT job_id, {role_category_sql("title")} AS role_category,
             list_distinct(list_filter(list_transform(string_split(requirements, ','),
                 lambda e: lower(regexp_replace(e, '^\\s+|\\s+$', '', 'g'))), lambda e: e <> '')) AS skills
      FROM raw),
top AS (SELECT skill FROM (SELECT unnest(skills) AS skill, job_id FROM p) GROUP BY skill
        ORDER BY count(DISTINCT job_id) DESC, skill LIMIT 10),
roles AS (SELECT role_category, count(*) AS n FROM p GROUP BY 1)
SELECT roles.role_category, top.skill,
       (SELECT count(*) FROM p WHERE p.role_category = roles.role_category AND list_contains(p.skills, top.skill))
         AS postings,
       (SELECT count(*) FROM p WHERE p.role_category = roles.role_category AND list_contains(p.skills, top.skill))
         * 100.0 / roles.n AS pct
FROM roles, top
"""
