"""Market lookups: role skill sets, requirement profiles, job search and suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.text import contains_ci, split_entries
from talentlake.operators.topk import top_k
from talentlake.plans import silver
from talentlake.plans.salaries import ROLE_CATEGORY_SQL, with_role_category
from talentlake.sources import landing

DEFAULT_QUERY = "data engineer"
DEFAULT_ROLE = "Data Engineer"
DEFAULT_TITLE = "data engineer"


def skill_sets_by_role(raw: DataFrame, min_skills: int = 3) -> DataFrame:
    posts = with_role_category(raw.where(F.col("requirements").isNotNull()))
    pairs = posts.select("role_category", F.explode(split_entries(F.col("requirements"), lower=True)).alias("s"))
    # Distinct (role, skill) first: a hot role then contributes one row per skill, not per posting.
    sets = pairs.distinct().groupBy(F.col("role_category").alias("role")).agg(
        F.sort_array(F.collect_list("s")).alias("skills"))
    return sets.select("role", "skills", F.size("skills").alias("skill_count")).where(
        F.col("skill_count") >= min_skills)


def role_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requirement skills per role category (roles with at least three skills)."""
    return skill_sets_by_role(landing.land_job_documents(spark, data_dir))


def requirements_profile(cleaned: DataFrame, title: str, location: str | None = None) -> DataFrame:
    posts = cleaned.where(contains_ci(F.col("title_original"), title))
    if location is not None:
        posts = posts.where(contains_ci(F.col("location_standardized"), location))
    skills = posts.select("job_id", F.explode(split_entries(F.col("requirements"), lower=True)).alias("value"))
    skill_rows = top_k(
        skills.groupBy("value").agg(F.count_distinct("job_id").alias("postings")),
        [F.desc("postings"), F.asc("value")], 15,
    ).select(F.lit("skill").alias("facet"), "value", "postings", F.lit(None).cast("double").alias("amount"))

    def facet(col: str, name: str) -> DataFrame:
        return posts.groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("postings")).select(
            F.lit(name).alias("facet"), "value", "postings", F.lit(None).cast("double").alias("amount"))

    salaries = posts.agg(
        F.count("salary_min_usd").alias("n_min"), F.avg("salary_min_usd").alias("a_min"),
        F.count("salary_max_usd").alias("n_max"), F.avg("salary_max_usd").alias("a_max"),
    ).select(F.explode(F.array(
        F.struct(F.lit("avg_salary_min_usd").alias("facet"), F.lit(None).cast("string").alias("value"),
                 F.col("n_min").alias("postings"), F.col("a_min").alias("amount")),
        F.struct(F.lit("avg_salary_max_usd").alias("facet"), F.lit(None).cast("string").alias("value"),
                 F.col("n_max").alias("postings"), F.col("a_max").alias("amount")),
    )).alias("r")).select("r.*")
    return (skill_rows.unionByName(facet("experience_level_standardized", "experience_level"))
            .unionByName(facet("employment_type_standardized", "employment_type")).unionByName(salaries))


def job_requirements_profile(spark: SparkSession, data_dir: str, title: str = DEFAULT_TITLE,
                             location: str | None = None, as_of=None) -> DataFrame:
    """Most requested skills, average salaries and level / type counts of postings matching a title."""
    raw, as_of = silver.postings_as_of(spark, data_dir, as_of)
    return requirements_profile(silver.clean_jobs(raw, as_of), title, location)


def display_name(c) -> F.Column:
    """Value of a stringified ``{'display_name': '...'}`` object, else the text itself."""
    return F.when(c.contains("display_name"),
                  F.regexp_extract(c, r"display_name'\s*:\s*'([^']*)'", 1)).otherwise(c)


def search_postings(raw: DataFrame, query: str, n: int) -> DataFrame:
    hits = raw.where(F.col("title").isNotNull() & F.col("company").isNotNull()
                     & (contains_ci(F.col("title"), query) | contains_ci(F.col("description"), query)))
    shaped = hits.select(
        "job_id", "title", display_name(F.col("company")).alias("company"),
        display_name(F.col("location")).alias("location"),
        F.substring("description", 1, 200).alias("preview"),
        F.round("salary_min").cast("long").alias("salary_min"),
        F.round("salary_max").cast("long").alias("salary_max"),
        F.when(F.col("currency").isNull() | (F.col("currency") == ""), F.lit("INR")).otherwise(
            F.col("currency")).alias("currency"),
        "url", "scraped_at",
    )
    return top_k(shaped, [F.desc("scraped_at"), F.asc("job_id")], n).drop("scraped_at")


def search_jobs(spark: SparkSession, data_dir: str, query: str = DEFAULT_QUERY, n: int = 20) -> DataFrame:
    """Newest raw postings whose title or description contains ``query`` (literal, case-insensitive)."""
    return search_postings(landing.land_job_documents(spark, data_dir), query, n)


def suggest_postings(raw: DataFrame, role: str, n: int) -> DataFrame:
    phrase = role.strip().lower()
    first_word = phrase.split(" ")[0] if phrase else ""
    low = F.lower(F.col("title"))
    branch = F.when(low.contains(phrase), 1).when(low.contains(first_word), 2)
    cand = raw.select("job_id", "title", "company", "location", "scraped_at", branch.alias("branch")).where(
        F.col("branch").isNotNull())
    ranked = top_k(cand, [F.asc("branch"), F.desc("scraped_at"), F.asc("job_id")], n)
    return ranked.select("rank", "branch", "job_id", "title", "company", "location", "scraped_at")


def suggest_jobs(spark: SparkSession, data_dir: str, role: str = DEFAULT_ROLE, n: int = 10) -> DataFrame:
    """Postings for a role: full-phrase title matches first, then matches of the role's first word."""
    return suggest_postings(landing.land_job_documents(spark, data_dir), role, n)


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks



_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"

ROLE_SKILL_SETS_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}),
p AS (SELECT DISTINCT {ROLE_CATEGORY_SQL} AS role,
             lower({_TRIM.format(x="unnest(string_split(requirements, ','))")}) AS s
      FROM raw WHERE requirements IS NOT NULL)
SELECT role, list_sort(list(s)) AS skills, CAST(count(*) AS INTEGER) AS skill_count
FROM p WHERE s <> '' GROUP BY role HAVING count(*) >= 3
"""

JOB_REQUIREMENTS_PROFILE_SQL = f"""
WITH j AS ({silver.JOBS_CLEANED_SQL}),
m AS (SELECT * FROM j WHERE contains(lower(title_original), '{DEFAULT_TITLE}')),
sk AS (SELECT value, count(DISTINCT job_id) AS postings FROM (
         SELECT job_id, lower({_TRIM.format(x="unnest(string_split(requirements, ','))")}) AS value FROM m)
       WHERE value <> '' GROUP BY value ORDER BY postings DESC, value LIMIT 15)
SELECT 'skill' AS facet, value, postings, CAST(NULL AS DOUBLE) AS amount FROM sk
UNION ALL SELECT 'experience_level', experience_level_standardized, count(*), NULL FROM m GROUP BY 2
UNION ALL SELECT 'employment_type', employment_type_standardized, count(*), NULL FROM m GROUP BY 2
UNION ALL SELECT 'avg_salary_min_usd', NULL, count(salary_min_usd), avg(salary_min_usd) FROM m
UNION ALL SELECT 'avg_salary_max_usd', NULL, count(salary_max_usd), avg(salary_max_usd) FROM m
"""

SEARCH_JOBS_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}),
h AS (SELECT * FROM raw WHERE title IS NOT NULL AND company IS NOT NULL
        AND (contains(lower(title), '{DEFAULT_QUERY}') OR contains(lower(description), '{DEFAULT_QUERY}')))
SELECT CAST(row_number() OVER (ORDER BY scraped_at DESC, job_id) AS INTEGER) AS rank, job_id, title,
       CASE WHEN contains(company, 'display_name')
            THEN regexp_extract(company, 'display_name''\\s*:\\s*''([^'']*)''', 1) ELSE company END AS company,
       CASE WHEN contains(location, 'display_name')
            THEN regexp_extract(location, 'display_name''\\s*:\\s*''([^'']*)''', 1) ELSE location END AS location,
       left(description, 200) AS preview, CAST(round(salary_min) AS BIGINT) AS salary_min,
       CAST(round(salary_max) AS BIGINT) AS salary_max,
       CASE WHEN currency IS NULL OR currency = '' THEN 'INR' ELSE currency END AS currency, url
FROM h ORDER BY rank LIMIT 20
"""

SUGGEST_JOBS_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}),
b AS (SELECT *, CASE WHEN contains(lower(title), lower(trim('{DEFAULT_ROLE}'))) THEN 1
                     WHEN contains(lower(title), split_part(lower(trim('{DEFAULT_ROLE}')), ' ', 1)) THEN 2 END AS branch
      FROM raw)
SELECT CAST(row_number() OVER (ORDER BY branch, scraped_at DESC, job_id) AS INTEGER) AS rank, branch, job_id, title,
       company, location, scraped_at
FROM b WHERE branch IS NOT NULL ORDER BY rank LIMIT 10
"""
