"""Posting feature sets for models: diversity, rarity, base features and the wide 42/78-column sets."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.rules import lookup_by_sets
from talentlake.functions.text import bind, occurrences, split_entries
from talentlake.operators.dictionary import contained_keys, match_substrings
from talentlake.operators.joins import join_dimension
from talentlake.plans import silver
from talentlake.plans.trends import category_by_key
from talentlake.session import checkpoint_root
from talentlake.sources import landing


MAP_LIMIT = 100_000


def _small_map(df: DataFrame, key: str, value: str, limit: int = MAP_LIMIT) -> dict | None:
    """A two-column dimension as a Python dict when it has at most ``limit`` rows, else None."""
    rows = df.select(key, value).limit(limit + 1).collect()
    return None if len(rows) > limit else {r[0]: r[1] for r in rows}


def _entropy(cats: Column) -> Column:
    """Normalised Shannon entropy of an array of category labels (0 for one category)."""
    n = F.size(cats)
    distinct = F.array_distinct(cats)
    k = F.size(distinct)
    h = F.aggregate(distinct, F.lit(0.0), lambda acc, c: acc - bind(
        F.size(F.filter(cats, lambda x: x == c)) / n, lambda p: p * F.log2(p)))
    return F.when(n == 0, F.lit(None).cast("double")).when(k >= 2, h / F.log2(k)).otherwise(F.lit(0.0))


def diversity_of(raw: DataFrame, raw_skills: DataFrame) -> DataFrame:
    """Normalised Shannon entropy of the categories of each posting's requirement entries.

    With a category dimension of bounded size the lookup is a set of names per category and every
    posting is scored in its own row (no shuffle); otherwise entries are exploded and joined.
    """
    categories = _small_map(category_by_key(raw_skills), "key", "skill_category")
    if categories is not None:
        keys = split_entries(F.col("requirements"), lower=True)
        scored = bind(F.transform(keys, lambda k: lookup_by_sets(k, categories, "Other")), lambda c: F.struct(
            F.size(c).alias("entries"), F.size(F.array_distinct(c)).alias("categories"),
            _entropy(c).alias("diversity")))
        return raw.select("job_id", scored.alias("d")).select("job_id", "d.*")
    entries = raw.select("job_id", F.explode(split_entries(F.col("requirements"))).alias("entry")).withColumn(
        "key", F.lower("entry"))
    cats = join_dimension(entries, category_by_key(raw_skills), "key", "left").select(
        "job_id", F.coalesce("skill_category", F.lit("Other")).alias("cat"))
    per_cat = cats.groupBy("job_id", "cat").agg(F.count(F.lit(1)).alias("c"))
    per_job = per_cat.groupBy("job_id").agg(
        F.sum("c").alias("entries"), F.count(F.lit(1)).alias("categories"),
        F.collect_list("c").alias("counts"))
    n, k = F.col("entries"), F.col("categories")
    h = F.aggregate("counts", F.lit(0.0), lambda acc, c: acc - (c / n) * F.log2(c / n))
    scored = per_job.select("job_id", n.cast("int").alias("entries"), k.cast("int").alias("categories"),
                            F.when(k >= 2, h / F.log2(k)).otherwise(F.lit(0.0)).alias("diversity"))
    # Postings without entries keep a row with a null diversity.
    empty = raw.where(F.size(split_entries(F.col("requirements"))) == 0).select(
        "job_id", F.lit(0).alias("entries"), F.lit(0).alias("categories"), F.lit(None).cast("double").alias("diversity"))
    return scored.unionByName(empty)


def skill_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill diversity per posting: normalised entropy of its skills' categories."""
    return diversity_of(landing.land_job_documents(spark, data_dir), landing.land_skill_documents(spark, data_dir))


def rarity_of(raw: DataFrame) -> DataFrame:
    """Mean over a posting's distinct skills of 1 - (postings with the skill / all postings).

    Skill frequencies are one partial-then-final aggregate; when the skill vocabulary is of
    bounded size it is shipped as a literal map and each posting is scored in its own row,
    otherwise the (posting, skill) pairs are joined to it.
    """
    total = raw.agg(F.count(F.lit(1))).scalar()
    skills = F.array_distinct(split_entries(F.col("requirements"), lower=True))
    pairs = raw.select("job_id", F.explode(skills).alias("skill"))
    freq = pairs.groupBy("skill").agg(F.count(F.lit(1)).alias("freq"))
    checkpoint_root(raw.sparkSession)
    freq = freq.checkpoint()
    by_skill = _small_map(freq, "skill", "freq")
    if by_skill is not None:
        counts = F.create_map(*[F.lit(x) for kv in by_skill.items() for x in kv]) if by_skill else None

        def score(sk: Column) -> Column:
            summed = (F.aggregate(sk, F.lit(0).cast("long"), lambda a, x: a + F.try_element_at(counts, x))
                      if counts is not None else F.lit(0).cast("long"))
            return F.struct(F.size(sk).alias("skills"), summed.alias("summed"))

        per_row = raw.select("job_id", bind(skills, score).alias("r")).select("job_id", "r.*")
        # mean of 1 - c/N over the k skills = 1 - (sum of c) / (k * N); N is a scalar subquery.
        return per_row.select("job_id", F.col("skills").cast("int").alias("skills"), F.when(
            F.col("skills") > 0, 1 - F.col("summed") / (F.col("skills") * total)).alias("rarity"))
    scored = join_dimension(pairs, freq, "skill").groupBy("job_id").agg(
        F.count(F.lit(1)).cast("int").alias("skills"), F.avg(1 - F.col("freq") / total).alias("rarity"))
    empty = raw.where(F.size(split_entries(F.col("requirements"))) == 0).select(
        "job_id", F.lit(0).alias("skills"), F.lit(None).cast("double").alias("rarity"))
    return scored.unionByName(empty)


def skill_rarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill rarity per posting."""
    return rarity_of(landing.land_job_documents(spark, data_dir))


EXPERIENCE_CODES = {"Entry": 1.0, "Mid": 2.0, "Senior": 3.0, "Lead": 4.0}
EMPLOYMENT_CODES = {"Full-time": 1.0, "Part-time": 0.5, "Contract": 0.75, "Internship": 0.25}


def _code(c: Column, codes: dict) -> Column:
    expr = None
    for k, v in codes.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(0.0)


def base_features(cleaned: DataFrame, skills: DataFrame) -> DataFrame:
    """Lengths, salary range / midpoint / ratio, location flags, level and type codes, skill count."""
    text = F.concat(F.coalesce("description_clean", F.lit("")), F.lit(" "), F.coalesce("requirements", F.lit("")))
    # skills_standardized may hold one name under several categories: each row counts.
    per_name = skills.groupBy(F.lower("skill_name").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
    rows_by_key = _small_map(per_name, "key", "rows")
    if rows_by_key is not None:
        # Bounded taxonomy: match and count in the posting's own row, no shuffle of postings.
        found = contained_keys(text, list(rows_by_key), cleaned.sparkSession)
        count = F.aggregate(found, F.lit(0).cast("long"), lambda a, k: a + lookup_by_sets(k, rows_by_key, 1))
        counts = None
    else:
        matched = match_substrings(cleaned.select("job_id", text.alias("_t")), "_t", skills, "skill_name",
                                   ["job_id"])
        counts = join_dimension(matched, per_name, "key").groupBy("job_id").agg(
            F.sum("rows").cast("int").alias("skill_count"))
    mn, mx = F.col("salary_min_usd"), F.col("salary_max_usd")
    loc = F.lower(F.col("location_standardized"))
    exprs = [
        F.col("job_id"),
        F.length("title_clean").alias("title_length"),
        F.length("description_clean").alias("description_length"),
        F.length(F.coalesce("requirements", F.lit(""))).alias("requirements_length"),
        (mx - mn).alias("salary_range"),
        ((mn + mx) / 2).alias("salary_midpoint"),
        (mx / (mn + 1)).alias("salary_ratio"),
        F.coalesce(loc.contains("remote").cast("int"), F.lit(0)).alias("is_remote"),
        F.coalesce(loc.contains("india").cast("int"), F.lit(0)).alias("is_india"),
        _code(F.col("experience_level_standardized"), EXPERIENCE_CODES).alias("experience_level_encoded"),
        _code(F.col("employment_type_standardized"), EMPLOYMENT_CODES).alias("employment_type_encoded"),
    ]
    feats = cleaned.select(*exprs)
    if counts is None:
        return cleaned.select(*exprs, count.cast("int").alias("skill_count"))
    return feats.join(counts, "job_id", "left").withColumn("skill_count", F.coalesce("skill_count", F.lit(0)))


def posting_features(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Model feature row per cleaned posting."""
    raw, as_of = silver.postings_as_of(spark, data_dir, as_of)
    skills = silver.standardize_skills(landing.land_skill_documents(spark, data_dir), as_of)
    return base_features(silver.clean_jobs(raw, as_of), skills)


# What a posting says about the job beyond its skills, each a pattern over the lower-case title and description.
POSTING_SIGNALS: dict[str, str] = {
    "hybrid_work": r"\bhybrid\b",
    "relocation": r"\brelocat",
    "visa_support": r"\bvisas?\b",
    "travel": r"\btravel",
    "on_call": r"\bon[- ]call\b",
    "bonus": r"\bbonus",
    "equity": r"\b(equity|stock options?)\b",
    "degree_asked": r"\bdegree\b",
    "certificate_asked": r"\bcertifi",
    "mentoring": r"\bmentor",
    "client_contact": r"\b(clients?|customers?)\b",
    "team_work": r"\bteams?\b",
    "deadlines": r"\bdeadlines?\b",
}
# Every match of a signal's pattern holds one of these words. Looking for them first is far quicker than
# trying the pattern's word boundary at each character of a text.
SIGNAL_WORDS: dict[str, tuple[str, ...]] = {
    "hybrid_work": ("hybrid",), "relocation": ("relocat",), "visa_support": ("visa",), "travel": ("travel",),
    "on_call": ("on call", "on-call"), "bonus": ("bonus",), "equity": ("equity", "stock option"), "degree_asked": ("degree",),
    "certificate_asked": ("certifi",), "mentoring": ("mentor",), "client_contact": ("client", "customer"),
    "team_work": ("team",), "deadlines": ("deadline",),
}
CITY_FLAGS = ("bangalore", "bengaluru", "mumbai", "delhi", "hyderabad", "pune", "chennai")
TITLE_FLAGS = ("senior", "junior", "lead", "manager", "intern")


def has_signal(low: Column, name: str) -> Column:
    """Whether a lower-case text holds a signal of ``POSTING_SIGNALS``."""
    named = reduce(or_, [low.contains(word) for word in SIGNAL_WORDS[name]])
    return named & low.rlike(POSTING_SIGNALS[name])


def _words(c: Column) -> Column:
    return F.filter(F.split(F.coalesce(c, F.lit("")), r"\s+"), lambda w: w != "")


def _avg_len(words: Column) -> Column:
    return F.when(F.size(words) > 0, F.aggregate(words, F.lit(0), lambda a, w: a + F.length(w)) / F.size(words)
                  ).otherwise(F.lit(0.0))


def wide_features(base: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Base features plus word statistics, logs, salary quartile, keyword / skill / city / title flags
    and interactions (the 42- and 78-column sets in one row per posting)."""
    text_cols = cleaned.select("job_id", "title_clean", "description_clean", "requirements", "location_standardized",
                               "salary_min_usd", "salary_max_usd")
    df = base.join(text_cols, "job_id")
    q = df.agg(F.percentile("salary_midpoint", [0.25, 0.5, 0.75]).alias("q"))
    q1, q2, q3 = (q.select(F.col("q")[i]).scalar() for i in range(3))
    mid = F.col("salary_midpoint")
    quartile = F.when(mid.isNull() | (mid <= 0), F.lit(None)).when(mid <= q1, 1).when(mid <= q2, 2).when(
        mid <= q3, 3).otherwise(4)
    tw, dw, rw = _words(F.col("title_clean")), _words(F.col("description_clean")), _words(F.col("requirements"))
    low_td = F.lower(F.concat_ws(" ", F.col("title_clean"), F.col("description_clean")))
    low_all = F.lower(F.concat_ws(" ", F.col("description_clean"), F.col("requirements")))
    loc = F.lower(F.coalesce("location_standardized", F.lit("")))
    title = F.lower(F.coalesce("title_clean", F.lit("")))
    cols = [F.col(c) for c in base.columns]
    cols += [
        F.size(tw).alias("title_word_count"), F.size(dw).alias("description_word_count"),
        F.size(rw).alias("requirements_word_count"), _avg_len(tw).alias("title_avg_word_length"),
        _avg_len(dw).alias("description_avg_word_length"),
        F.log1p("salary_min_usd").alias("salary_log_min"), F.log1p("salary_max_usd").alias("salary_log_max"),
        F.log1p("salary_midpoint").alias("salary_log_mid"), quartile.alias("salary_quartile"),
        F.coalesce(loc.rlike("usa|united states").cast("int"), F.lit(0)).alias("is_usa"),
        F.coalesce(loc.rlike("uk|united kingdom").cast("int"), F.lit(0)).alias("is_uk"),
        F.length("location_standardized").alias("location_length"),
        (F.col("skill_count") / (F.size(_words(low_all)) + 1)).alias("skill_density"),
    ]
    cols += [has_signal(low_td, name).cast("int").alias(f"has_{name}") for name in POSTING_SIGNALS]
    for skill in SKILL_FLAGS:
        words = skill.lower().replace("+", "p").replace("#", "sharp")
        safe = "".join(ch if ch.isalnum() else "_" for ch in words).strip("_")
        cols.append(low_all.contains(skill.lower()).cast("int").alias(f"skill_{safe}"))
    cols += [loc.contains(c).cast("int").alias(f"city_{c}") for c in CITY_FLAGS]
    cols += [title.contains(t).cast("int").alias(f"title_{t}") for t in TITLE_FLAGS]
    cols += [
        (F.col("experience_level_encoded") * F.col("skill_count")).alias("experience_x_skills"),
        (F.col("is_remote") * F.coalesce("salary_midpoint", F.lit(0.0))).alias("remote_x_salary"),
        (F.col("employment_type_encoded") * F.col("experience_level_encoded")).alias("employment_x_experience"),
    ]
    return df.select(*cols)


SKILL_FLAGS = (
    "Python", "Java", "JavaScript", "TypeScript", "C++", "C#", "Go", "Rust", "React", "Angular", "Vue", "Node.js",
    "Django", "Flask", "Spring", "SQL", "MySQL", "PostgreSQL", "MongoDB", "Redis", "AWS", "Azure", "GCP", "Docker",
    "Kubernetes", "Jenkins", "Git", "Machine Learning", "Deep Learning", "TensorFlow", "PyTorch", "Scikit-learn",
    "GraphQL", "Microservices", "Agile", "HTML", "CSS", "Linux", "Pandas", "NumPy", "Spark", "Hadoop", "Kafka",
    "Airflow", "Tableau", "Power BI", "Excel", "Android", "iOS", "Flutter",
)


def posting_features_wide(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Wide posting feature set (about 90 columns) for the career and salary models."""
    raw, as_of = silver.postings_as_of(spark, data_dir, as_of)
    cleaned = silver.clean_jobs(raw, as_of)
    skills = silver.standardize_skills(landing.land_skill_documents(spark, data_dir), as_of)
    return wide_features(base_features(cleaned, skills), cleaned)


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

SKILL_RARITY_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}),
n AS (SELECT count(*) AS n FROM raw),
p AS (SELECT DISTINCT job_id, lower(regexp_replace(unnest(string_split(requirements, ',')), '^\\s+|\\s+$', '', 'g')) AS s
      FROM raw),
q AS (SELECT * FROM p WHERE s <> ''),
f AS (SELECT s, count(*) AS freq FROM q GROUP BY s)
SELECT raw.job_id, CAST(count(q.s) AS INTEGER) AS skills, avg(1 - f.freq / n.n) AS rarity
FROM raw LEFT JOIN q USING (job_id) LEFT JOIN f USING (s), n GROUP BY raw.job_id
"""

SKILL_DIVERSITY_SQL = f"""
WITH raw AS ({landing.RAW_JOBS_SQL}), sk AS ({landing.RAW_SKILLS_SQL}),
cat AS (SELECT lower(regexp_replace(skill_name, '^\\s+|\\s+$', '', 'g')) AS key, min(skill_category) AS c
        FROM sk WHERE skill_name IS NOT NULL GROUP BY 1),
e AS (SELECT job_id, lower(entry) AS key FROM (
        SELECT job_id, regexp_replace(unnest(string_split(requirements, ',')), '^\\s+|\\s+$', '', 'g') AS entry FROM raw)
      WHERE entry <> ''),
pc AS (SELECT job_id, coalesce(cat.c, 'Other') AS c, count(*) AS k FROM e LEFT JOIN cat USING (key) GROUP BY ALL),
pj AS (SELECT job_id, sum(k) AS n, count(*) AS cats, list(k) AS ks FROM pc GROUP BY job_id)
SELECT raw.job_id, CAST(coalesce(n, 0) AS INTEGER) AS entries, CAST(coalesce(cats, 0) AS INTEGER) AS categories,
       CASE WHEN n IS NULL THEN NULL WHEN cats >= 2
            THEN -list_sum(list_transform(ks, lambda k: (k / n) * log2(k / n))) / log2(cats) ELSE 0.0 END AS diversity
FROM raw LEFT JOIN pj USING (job_id)
"""

POSTING_FEATURES_SQL = f"""
WITH j AS ({silver.JOBS_CLEANED_SQL}), k AS ({silver.SKILLS_STANDARDIZED_SQL})
SELECT job_id, CAST(length(title_clean) AS INTEGER) AS title_length,
       CAST(length(description_clean) AS INTEGER) AS description_length,
       CAST(length(coalesce(requirements, '')) AS INTEGER) AS requirements_length,
       salary_max_usd - salary_min_usd AS salary_range, (salary_min_usd + salary_max_usd) / 2 AS salary_midpoint,
       salary_max_usd / (salary_min_usd + 1) AS salary_ratio,
       CAST(coalesce(contains(lower(location_standardized), 'remote'), false) AS INTEGER) AS is_remote,
       CAST(coalesce(contains(lower(location_standardized), 'india'), false) AS INTEGER) AS is_india,
       CASE experience_level_standardized WHEN 'Entry' THEN 1.0 WHEN 'Mid' THEN 2.0 WHEN 'Senior' THEN 3.0
            WHEN 'Lead' THEN 4.0 ELSE 0.0 END AS experience_level_encoded,
       CASE employment_type_standardized WHEN 'Full-time' THEN 1.0 WHEN 'Part-time' THEN 0.5
            WHEN 'Contract' THEN 0.75 WHEN 'Internship' THEN 0.25 ELSE 0.0 END AS employment_type_encoded,
       CAST((SELECT count(*) FROM k WHERE contains(lower(coalesce(j.description_clean, '') || ' ' ||
                                                        coalesce(j.requirements, '')), lower(k.skill_name)))
            AS INTEGER) AS skill_count
FROM j
"""


# ---------------------------------------------------------------- title and text rules

# Seniority words of a title and the years they imply, first match (two tables in use).
TITLE_YEARS: tuple[tuple[str, int], ...] = (
    ("principal", 10), ("lead", 8), ("senior", 5), ("sr", 5), ("mid", 3), ("junior", 1), ("jr", 1), ("intern", 0),
)
TITLE_YEARS_SENIOR_SIX: tuple[tuple[str, int], ...] = (
    ("principal", 10), ("lead", 8), ("senior", 6), ("sr", 6), ("mid", 3), ("junior", 1), ("jr", 1), ("intern", 0),
)


def years_from_title(title: Column, table=TITLE_YEARS, default: int = 2) -> Column:
    """Years from 'N years' / 'N+ years' in the title, else the first seniority word, else ``default``."""
    low = F.lower(F.coalesce(title, F.lit("")))
    stated = F.regexp_extract(low, r"(\d+)\+?\s*years?", 1)
    expr = None
    for word, years in table:
        cond = low.rlike(rf"\b{word}\b")
        expr = F.when(cond, years) if expr is None else expr.when(cond, years)
    return F.when(stated != "", stated.try_cast("int")).otherwise(expr.otherwise(default))


# Experience phrases looked for in a description, first found wins.
EXPERIENCE_PHRASES: tuple[str, ...] = (
    "0-1 years", "1-2 years", "1-3 years", "2-4 years", "2-5 years", "3-5 years", "5+ years", "5-7 years",
    "7+ years", "8+ years", "10+ years", "entry level", "fresher", "mid-level", "senior",
)


def experience_phrase(text: Column, phrases: Sequence[str] = EXPERIENCE_PHRASES) -> Column:
    """First listed experience phrase contained in lower(text), null when none."""
    low = F.lower(text)
    return F.coalesce(*[F.when(low.contains(p), F.lit(p)) for p in phrases])


def score_skills(title: Column, text: Column, dictionary: Sequence[str], k: int = 25) -> Column:
    """Dictionary skills ranked by occurrences in the text, times three when named in the title; top k."""
    low_t, low_x = F.lower(F.coalesce(title, F.lit(""))), F.lower(F.coalesce(text, F.lit("")))
    entries = F.array(*[F.lit(d.lower()) for d in dictionary])
    scored = F.transform(entries, lambda s: F.struct(
        (occurrences(low_x, s) * F.when(low_t.contains(s), 3).otherwise(1)).alias("score"), s.alias("skill")))
    kept = F.filter(scored, lambda x: x["score"] > 0)
    ranked = F.array_sort(kept, lambda a, b: F.when(a["score"] > b["score"], -1).when(a["score"] < b["score"], 1)
                          .when(a["skill"] < b["skill"], -1).when(a["skill"] > b["skill"], 1).otherwise(0))
    return F.transform(F.slice(ranked, 1, k), lambda x: x["skill"])
