"""Silver models: cleaned postings, standardised skills, parsed resumes.

Each model is a single narrow projection over its raw table (plus one grouped
aggregate for skills), so it scales with the number of input files and never
shuffles postings or resumes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import dims
from talentlake.functions.rules import first_match, lookup
from talentlake.functions.text import strip_tags, ws_trim
from talentlake.sources import landing
from talentlake.tables import as_of_column


# ---------------------------------------------------------------- postings

def clean_title(c: Column) -> Column:
    """Drop every character but ASCII letters, digits, '_' and white space; upper-case; trim."""
    return ws_trim(F.upper(F.regexp_replace(c, r"[^A-Za-z0-9_\s]", "")))


def standardize_location(c: Column) -> Column:
    return first_match(c, dims.LOCATION_RULES, ws_trim(c))


def to_usd(amount: Column, currency: Column) -> Column:
    """INR divided by 83, GBP times 1.27, any other currency unchanged."""
    return (
        F.when(currency == "INR", amount / dims.INR_PER_USD)
        .when(currency == "GBP", amount * dims.USD_PER_GBP)
        .otherwise(amount)
    )


def standardize_employment(c: Column) -> Column:
    low = F.lower(c)
    return (
        F.when(low.like("%full%time%"), "Full-time")
        .when(low.like("%part%time%"), "Part-time")
        .when(low.contains("contract"), "Contract")
        .when(low.contains("intern"), "Internship")
        .otherwise("Other")
    )


def standardize_experience(c: Column) -> Column:
    return first_match(c, dims.EXPERIENCE_RULES, "Not Specified")


def clean_jobs(raw_jobs: DataFrame, as_of, carry=()) -> DataFrame:
    """Raw postings → silver postings; rows dated after ``as_of`` are removed (null dates kept).

    ``carry`` names extra raw columns passed through unchanged (e.g. for model features).
    """
    limit = as_of_column(as_of)
    return (
        raw_jobs.filter(F.col("job_id").isNotNull())
        .filter(F.col("posted_date").isNull() | (F.col("posted_date") <= limit))
        .select(
            "job_id",
            "source",
            clean_title(F.col("title")).alias("title_clean"),
            F.col("title").alias("title_original"),
            ws_trim(F.col("company")).alias("company"),
            standardize_location(F.col("location")).alias("location_standardized"),
            strip_tags(F.col("description")).alias("description_clean"),
            "requirements",
            to_usd(F.col("salary_min"), F.col("currency")).alias("salary_min_usd"),
            to_usd(F.col("salary_max"), F.col("currency")).alias("salary_max_usd"),
            standardize_employment(F.col("employment_type")).alias("employment_type_standardized"),
            standardize_experience(F.col("experience_level")).alias("experience_level_standardized"),
            "posted_date",
            "scraped_at",
            "url",
            (F.col("salary_min").isNull() | F.col("salary_max").isNull()).alias("missing_salary"),
            F.coalesce(F.length("description") < 100, F.lit(False)).alias("short_description"),
            F.coalesce(F.col("posted_date") > limit, F.lit(False)).alias("invalid_date"),
            *carry,
        )
    )


def postings_as_of(spark: SparkSession, data_dir: str, as_of=None) -> tuple[DataFrame, object]:
    """Raw postings of ``data_dir`` and the ``as_of`` to use (default: newest landing time)."""
    raw = landing.land_job_documents(spark, data_dir)
    if as_of is None:
        as_of = landing.default_as_of(spark, data_dir)
    return raw, as_of


def jobs_cleaned(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Silver postings: standardised title, location, salary in USD, employment type and level."""
    raw, as_of = postings_as_of(spark, data_dir, as_of)
    return clean_jobs(raw, as_of)


# ---------------------------------------------------------------- skills

def canonical_skill(raw_name: Column, aliases: dict[str, str] = dims.SKILL_ALIASES) -> Column:
    """Alias of lower(raw name) when listed, else the trimmed name with each space-separated word capitalised."""
    return F.coalesce(lookup(F.lower(raw_name), aliases), F.initcap(ws_trim(raw_name)))


def skill_category(raw_name: Column, categories: dict[str, str] | None = None) -> Column:
    """Category of lower(raw name) (untrimmed) from the category lists, else 'Other'."""
    return lookup(F.lower(raw_name), categories if categories is not None else dims.skill_category_map(), "Other")


def standardize_skills(raw_skills: DataFrame, as_of, aliases=dims.SKILL_ALIASES, categories=None) -> DataFrame:
    """One row per (canonical name, category) with source count and first / last sighting.

    The grouping is a partial + final hash aggregate: per-task partial rows are
    at most (distinct names × categories), so even a very hot skill name costs
    one row per task before the shuffle. ``skill_id`` is a hash of the key, the
    same on every rerun.
    """
    mapped = raw_skills.filter(F.col("skill_name").isNotNull()).select(
        canonical_skill(F.col("skill_name"), aliases).alias("skill_name"),
        skill_category(F.col("skill_name"), categories).alias("skill_category"),
        "source",
        "extracted_at",
    )
    grouped = mapped.groupBy("skill_name", "skill_category").agg(
        F.count_distinct("source").alias("source_count"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
    )
    return grouped.select(
        F.sha2(F.concat_ws("\u0001", "skill_name", "skill_category"), 256).alias("skill_id"),
        "skill_name",
        "skill_category",
        "source_count",
        "first_seen",
        "last_seen",
        F.datediff(F.to_date(as_of_column(as_of)), F.to_date("last_seen")).alias("days_since_last_seen"),
    )


def skills_as_of(spark: SparkSession, data_dir: str, as_of=None):
    raw = landing.land_skill_documents(spark, data_dir)
    if as_of is None:
        as_of = landing.default_as_of(spark, data_dir)
    return raw, as_of


def skills_standardized(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Silver skills: canonical names, categories, sources and first / last sighting."""
    raw, as_of = skills_as_of(spark, data_dir, as_of)
    return standardize_skills(raw, as_of)


# ---------------------------------------------------------------- resumes

EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"
PHONE_PATTERN = r"\+?[\d\s\-\(\)]{10,}"
YEARS_PATTERN = r"(\d+)\+?\s*years?\s*(of)?\s*experience"

# Degree words by level, tried in order on lower-case text with ASCII word boundaries.
EDUCATION_LEVELS: tuple[tuple[str, str], ...] = (
    ("PhD", r"\b(phd|ph\.d|doctorate)\b"),
    ("Masters", r"\b(master|msc|m\.sc|mba|m\.b\.a)\b"),
    ("Bachelors", r"\b(bachelor|bsc|b\.sc|btech|b\.tech|be|b\.e)\b"),
    ("Diploma", r"\b(diploma|associate)\b"),
)


def first_match_or_null(text: Column, pattern: str, group: int = 0) -> Column:
    """First regex match (or group), null when there is none."""
    return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, group))


def ascii_bounded(pattern: str) -> str:
    r"""``pattern`` with each ``\b`` at its ends as a bound of ASCII words: Java's own also counts accented letters."""
    return "(?<![A-Za-z0-9_])" + pattern.removeprefix(r"\b").removesuffix(r"\b") + "(?![A-Za-z0-9_])"


def education_level(text: Column) -> Column:
    low = F.lower(text)
    expr = None
    for level, pattern in ((level, ascii_bounded(pattern)) for level, pattern in EDUCATION_LEVELS):
        expr = F.when(low.rlike(pattern), level) if expr is None else expr.when(low.rlike(pattern), level)
    return expr.otherwise("Not Specified")


def years_of_experience(text: Column) -> Column:
    return first_match_or_null(text, YEARS_PATTERN, 1).try_cast("int")


def parse_resumes(raw_resumes: DataFrame) -> DataFrame:
    """Raw resumes → parsed resumes; texts under 200 or over 50,000 characters are removed."""
    text = F.col("raw_text")
    length = F.length(text)
    parsed = raw_resumes.select(
        "resume_id",
        "user_id",
        first_match_or_null(text, EMAIL_PATTERN).alias("email"),
        first_match_or_null(text, PHONE_PATTERN).alias("phone"),
        education_level(text).alias("education_level"),
        years_of_experience(text).alias("years_of_experience"),
        F.regexp_replace(F.regexp_replace(text, r"[^A-Za-z0-9_\s.,\-]", ""), r"\s+", " ").alias("text_cleaned"),
        "file_name",
        "file_size",
        "uploaded_at",
        "processing_status",
        length.alias("text_length"),
        F.coalesce(length < 200, F.lit(False)).alias("too_short"),
        F.coalesce(length > 50000, F.lit(False)).alias("too_long"),
    )
    return parsed.filter(~F.col("too_short") & ~F.col("too_long"))


def resumes_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver resumes: contact details, education, years of experience, cleaned text."""
    return parse_resumes(landing.land_resume_documents(spark, data_dir))


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

def _ws_trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _rules_sql(x: str, rules, default: str) -> str:
    whens = " ".join(
        "WHEN " + " OR ".join(f"contains(lower({x}), '{n}')" for n in needles) + f" THEN '{label}'"
        for label, needles in rules
    )
    return f"CASE {whens} ELSE {default} END"


JOBS_CLEANED_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}), p AS (SELECT {landing.AS_OF_SQL} AS as_of)
SELECT job_id, source,
       {_ws_trim_sql("upper(regexp_replace(title, '[^A-Za-z0-9_\\s]', '', 'g'))")} AS title_clean,
       title AS title_original,
       {_ws_trim_sql("company")} AS company,
       {_rules_sql("location", dims.LOCATION_RULES, _ws_trim_sql("location"))} AS location_standardized,
       regexp_replace(description, '<[^>]+>', '', 'g') AS description_clean,
       requirements,
       CASE WHEN currency = 'INR' THEN salary_min / 83.0 WHEN currency = 'GBP' THEN salary_min * 1.27
            ELSE salary_min END AS salary_min_usd,
       CASE WHEN currency = 'INR' THEN salary_max / 83.0 WHEN currency = 'GBP' THEN salary_max * 1.27
            ELSE salary_max END AS salary_max_usd,
       CASE WHEN lower(employment_type) LIKE '%full%time%' THEN 'Full-time'
            WHEN lower(employment_type) LIKE '%part%time%' THEN 'Part-time'
            WHEN contains(lower(employment_type), 'contract') THEN 'Contract'
            WHEN contains(lower(employment_type), 'intern') THEN 'Internship' ELSE 'Other' END
         AS employment_type_standardized,
       {_rules_sql("experience_level", dims.EXPERIENCE_RULES, "'Not Specified'")} AS experience_level_standardized,
       posted_date, scraped_at, url,
       (salary_min IS NULL OR salary_max IS NULL) AS missing_salary,
       coalesce(length(description) < 100, false) AS short_description,
       false AS invalid_date
FROM raw, p
WHERE job_id IS NOT NULL AND (posted_date IS NULL OR posted_date <= p.as_of)
"""


def _map_sql(mapping: dict) -> str:
    return "MAP {" + ", ".join(f"'{k}': '{v}'" for k, v in mapping.items()) + "}"


SKILLS_STANDARDIZED_SQL = f"""
WITH raw AS ({landing.RAW_SKILLS_SQL}), p AS (SELECT {landing.AS_OF_SQL} AS as_of),
mapped AS (
  SELECT coalesce({_map_sql(dims.SKILL_ALIASES)}[lower(skill_name)],
                  array_to_string(list_transform(string_split({_ws_trim_sql("skill_name")}, ' '),
                      lambda w: upper(w[1]) || lower(w[2:])), ' ')) AS skill_name,
         coalesce({_map_sql(dims.skill_category_map())}[lower(skill_name)], 'Other') AS skill_category,
         source, extracted_at
  FROM raw WHERE skill_name IS NOT NULL)
SELECT skill_name, skill_category, count(DISTINCT source) AS source_count,
       min(extracted_at) AS first_seen, max(extracted_at) AS last_seen,
       CAST(date_diff('day', CAST(max(extracted_at) AS DATE), CAST(any_value(p.as_of) AS DATE)) AS INTEGER)
         AS days_since_last_seen
FROM mapped, p GROUP BY skill_name, skill_category
"""

RESUMES_PARSED_SQL = f"""
WITH raw AS ({landing.RAW_RESUMES_SQL}),
x AS (
  SELECT *, CAST(length(raw_text) AS INTEGER) AS text_length,
         coalesce(length(raw_text) < 200, false) AS too_short,
         coalesce(length(raw_text) > 50000, false) AS too_long
  FROM raw)
SELECT resume_id, user_id,
       nullif(regexp_extract(raw_text, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{{2,}}'), '') AS email,
       nullif(regexp_extract(raw_text, '\\+?[0-9\\s\\-\\(\\)]{{10,}}'), '') AS phone,
       CASE WHEN regexp_matches(lower(raw_text), '\\b(phd|ph\\.d|doctorate)\\b') THEN 'PhD'
            WHEN regexp_matches(lower(raw_text), '\\b(master|msc|m\\.sc|mba|m\\.b\\.a)\\b') THEN 'Masters'
            WHEN regexp_matches(lower(raw_text), '\\b(bachelor|bsc|b\\.sc|btech|b\\.tech|be|b\\.e)\\b') THEN 'Bachelors'
            WHEN regexp_matches(lower(raw_text), '\\b(diploma|associate)\\b') THEN 'Diploma'
            ELSE 'Not Specified' END AS education_level,
       CAST(nullif(regexp_extract(raw_text, '(\\d+)\\+?\\s*years?\\s*(of)?\\s*experience', 1), '') AS INTEGER)
         AS years_of_experience,
       regexp_replace(regexp_replace(raw_text, '[^A-Za-z0-9_\\s.,\\-]', '', 'g'), '\\s+', ' ', 'g') AS text_cleaned,
       file_name, file_size, uploaded_at, processing_status, text_length, too_short, too_long
FROM x WHERE NOT too_short AND NOT too_long
"""
