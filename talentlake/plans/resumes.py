"""Resume analytics as batch jobs over the resume table.

Per-resume measures are column expressions over the resume text; matching a
resume against a skill taxonomy or the role profiles works on literal arrays of
the (size-checked) dimension, so each resume is scored in its own row with no
join and no shuffle of resumes.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import dims
from talentlake.functions.rules import lookup
from talentlake.functions.text import bind, squeeze_ws, title_letter_runs, ws_trim
from talentlake.operators.dictionary import collect_keys, contained_keys, word_boundary_pattern
from talentlake.operators.dedupe import newest_per_key
from talentlake.operators.joins import is_small, join_dimension
from talentlake.operators.ranks import numbered
from talentlake.plans import silver
from talentlake.session import checkpoint_root, scratch_path
from talentlake.sources import landing
from talentlake.sources.sinks import TableStore
from talentlake.tables import read_table

DEFAULT_TARGET_ROLE = "Data Engineer"
# Hosts of professional profiles and code hosting; the example hosts are those of sample data.
PROFILE_HOSTS: tuple[str, ...] = ("linkedin.com", "www.linkedin.com", "profiles.example.net")
CODE_HOSTS: tuple[str, ...] = ("github.com", "www.github.com", "code.example.org")
EXCLUDED_HOSTS: tuple[str, ...] = ("google.com", "www.google.com", "gmail.com")


# ---------------------------------------------------------------- text statistics / n-grams

def words_of(text: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.filter(F.split(text, r"\s+"), lambda w: w != "")


def text_stats(resumes: DataFrame) -> DataFrame:
    with_words = resumes.where(F.col("raw_text").isNotNull()).select(
        "resume_id", "raw_text", words_of(F.col("raw_text")).alias("words"))
    n = F.size("words")
    return with_words.select(
        "resume_id",
        F.length("raw_text").alias("char_count"),
        n.alias("word_count"),
        (F.regexp_count(F.col("raw_text"), F.lit(r"[.!?]+")) + 1).cast("int").alias("sentence_count"),
        F.when(n > 0, F.aggregate("words", F.lit(0), lambda a, w: a + F.length(w)) / n).otherwise(F.lit(0.0)).alias(
            "avg_word_length"),
    )


def resume_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters, words, sentences and mean word length per resume."""
    return text_stats(landing.land_resume_documents(spark, data_dir))


def skill_ngrams(resumes: DataFrame, keywords: Sequence[str] = dims.NGRAM_KEYWORDS, n: int = 3) -> DataFrame:
    kw = F.array(*[F.lit(k) for k in keywords])

    def trigrams(words: Column) -> Column:
        starts = F.when(F.size(words) >= n, F.sequence(F.lit(0), F.size(words) - n)).otherwise(
            F.array().cast("array<int>"))
        grams = F.transform(starts, lambda i: F.slice(words, i + 1, n))
        kept = F.filter(grams, lambda g: (F.size(g) == n) & F.exists(g, lambda w: F.array_contains(kw, w)))
        return F.transform(kept, lambda g: F.array_join(g, " "))

    rows = resumes.where(F.col("raw_text").isNotNull()).select(
        "resume_id", F.explode(bind(words_of(F.lower(F.col("raw_text"))), trigrams)).alias("ngram"))
    return rows.groupBy("resume_id", "ngram").agg(F.count(F.lit(1)).cast("int").alias("occurrences"))


def resume_skill_ngrams(spark: SparkSession, data_dir: str, keywords: Sequence[str] = dims.NGRAM_KEYWORDS
                        ) -> DataFrame:
    """Word trigrams of resumes that contain a skill keyword, with their counts."""
    return skill_ngrams(landing.land_resume_documents(spark, data_dir), keywords)


# ---------------------------------------------------------------- structure as a tracking system reads it

# Sections of a resume and the words that tell of them.
SECTION_WORDS: dict[str, tuple[str, ...]] = {
    "contact": ("email", "phone", "linkedin", "github", "@"),
    "summary": ("summary", "objective", "profile", "about"),
    "experience": ("experience", "work history", "employment"),
    "education": ("education", "academic", "degree", "university", "college"),
    "skills": ("skills", "competencies", "expertise"),
    "projects": ("projects", "portfolio", "work samples"),
    "certifications": ("certifications", "certificates", "licenses"),
    "achievements": ("achievements", "awards", "accomplishments", "honors"),
}
# Verbs that tell of something done.
ACTION_VERBS = (
    "achieved", "administered", "analyzed", "architected", "automated", "built", "collaborated", "created", "delivered",
    "designed", "developed", "directed", "drove", "enhanced", "established", "executed", "generated", "implemented",
    "improved", "increased", "initiated", "launched", "led", "managed", "optimized", "orchestrated", "organized",
    "pioneered", "planned", "produced", "reduced", "redesigned", "resolved", "spearheaded", "streamlined", "transformed",
    "upgraded")
# Results in numbers: shares, money, spans of time, people, factors, large numbers, changes.
METRIC_PATTERNS = (
    r"\d+%", r"\$\d+[kmb]?", r"\d+\+?\s*(years?|months?|weeks?)", r"\d+\+?\s*(users?|customers?|clients?)", r"\d+x",
    r"\d+\s*(million|thousand|billion)", r"(increased?|reduced?|improved?)\s+by\s+\d+")


def structure_of(text: Column) -> Column:
    """Struct of a lower-case text's sections, number of different action verbs, and number of metrics."""
    def measured(low: Column) -> Column:
        sections = F.array(*[F.when(functools.reduce(operator.or_, [low.contains(w) for w in words]), name)
                             for name, words in SECTION_WORDS.items()])
        verbs = rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(ACTION_VERBS)})(?![\p{{L}}\p{{N}}_])"
        return F.struct(
            F.array_compact(sections).alias("sections_found"),
            F.size(F.array_distinct(F.regexp_extract_all(low, F.lit(verbs), 0))).alias("action_verbs"),
            functools.reduce(operator.add, [F.regexp_count(low, F.lit(p)) for p in METRIC_PATTERNS]).alias("metrics"))

    return bind(text, measured)


def resume_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a tracking system sees in each resume: sections, action verbs, metrics, length and contact data."""
    text = F.col("raw_text")
    rows = landing.land_resume_documents(spark, data_dir).where(text.isNotNull())
    return rows.select("resume_id", structure_of(F.lower(text)).alias("s"), F.size(words_of(text)).alias("word_count"),
                       text.rlike(silver.EMAIL_PATTERN).alias("has_email"), text.rlike(silver.PHONE_PATTERN).alias("has_phone")
                       ).select("resume_id", "s.sections_found", F.size("s.sections_found").alias("sections"), "s.action_verbs",
                                "s.metrics", "word_count", "has_email", "has_phone")


# ---------------------------------------------------------------- skill extraction against the taxonomy

def taxonomy_of(skills: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank skill names with their smallest category and lower-case key."""
    named = skills.select(ws_trim(F.col("skill_name")).alias("skill_name"), "skill_category").where(
        F.col("skill_name") != "")
    return named.groupBy("skill_name").agg(F.min("skill_category").alias("skill_category")).withColumn(
        "key", F.lower("skill_name"))


def matched_keys(text: Column, keys: list[str], spark) -> Column:
    """Taxonomy keys found in the text on ASCII word boundaries, ignoring case."""
    # The candidate keys may come from a vectorized UDF, which must stay outside any lambda.
    pair = F.struct(F.lower(text).alias("low"), contained_keys(text, keys, spark).alias("cand"))
    return bind(pair, lambda x: F.filter(x["cand"], lambda k: F.regexp_like(x["low"], word_boundary_pattern(k))))


def extract_skills(parsed: DataFrame, taxonomy: DataFrame) -> DataFrame:
    keys = collect_keys(taxonomy, "key")
    if keys is None:
        raise ValueError("skill taxonomy too large to match per row")
    found = parsed.select("resume_id", F.explode(matched_keys(F.col("raw_text"), keys, parsed.sparkSession)).alias(
        "key"))
    return join_dimension(found, taxonomy, "key").select("resume_id", "skill_name", "skill_category")


def _parsed_with_text(spark, data_dir):
    """Resumes kept by the silver parser (length 200..50,000 or null text), with their original text."""
    raw = landing.land_resume_documents(spark, data_dir)
    length = F.length("raw_text")
    return raw.where(~F.coalesce(length < 200, F.lit(False)) & ~F.coalesce(length > 50000, F.lit(False))).select(
        "resume_id", "raw_text")


def _taxonomy(spark, data_dir, as_of=None):
    raw, as_of = silver.skills_as_of(spark, data_dir, as_of)
    return taxonomy_of(silver.standardize_skills(raw, as_of))


def resume_skill_extraction(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Known skills of each parsed resume by whole-word, case-insensitive match against the taxonomy."""
    return extract_skills(_parsed_with_text(spark, data_dir), _taxonomy(spark, data_dir, as_of))


# ---------------------------------------------------------------- social links

LINK_PATTERN = r"https?://[^\s)>\]\"']+"


def links_of(text: Column) -> Column:
    """Links in text order, one trailing '.', ',' or ';' dropped."""
    return F.transform(F.regexp_extract_all(text, F.lit(LINK_PATTERN), 0),
                       lambda u: F.regexp_replace(u, r"[.,;]$", ""))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^https?://([^/:]*)", 1))


def social_links(resumes: DataFrame, profile_hosts=PROFILE_HOSTS, code_hosts=CODE_HOSTS,
                 excluded_hosts=EXCLUDED_HOSTS) -> DataFrame:
    links = links_of(F.col("raw_text"))
    p = F.array(*[F.lit(h) for h in profile_hosts])
    c = F.array(*[F.lit(h) for h in code_hosts])
    x = F.array(*[F.lit(h) for h in (*profile_hosts, *code_hosts, *excluded_hosts)])

    def first(pred):
        return F.try_element_at(F.filter(links, pred), F.lit(1))

    return resumes.where(F.col("raw_text").isNotNull()).select(
        "resume_id",
        first(lambda u: F.array_contains(p, host_of(u))).alias("profile_url"),
        first(lambda u: F.array_contains(c, host_of(u))).alias("code_url"),
        first(lambda u: ~F.array_contains(x, host_of(u))).alias("portfolio_url"),
    )


def resume_social_links(spark: SparkSession, data_dir: str, profile_hosts=PROFILE_HOSTS, code_hosts=CODE_HOSTS,
                        excluded_hosts=EXCLUDED_HOSTS) -> DataFrame:
    """Each resume's professional profile, code-host and portfolio links."""
    return social_links(landing.land_resume_documents(spark, data_dir), profile_hosts, code_hosts, excluded_hosts)


# ---------------------------------------------------------------- role match / missing skills

def normalize_skill(c: Column, synonyms: dict = dims.SKILL_SYNONYMS) -> Column:
    base = F.lower(ws_trim(c))
    return F.coalesce(lookup(base, synonyms), base)


def _norm_py(s: str, synonyms: dict) -> str:
    base = s.strip().lower()
    return synonyms.get(base, base)


def role_profiles(spark: SparkSession, data_dir: str, max_roles: int = 10_000) -> list:
    """The role profiles dimension as rows (a bounded table, size-checked)."""
    profiles = read_table(spark, data_dir, "role_profiles")
    if not is_small(profiles, max_roles):
        raise ValueError(f"more than {max_roles} role profiles")
    return sorted(profiles.collect(), key=lambda r: r.role)


def present(user: Column, p) -> Column:
    """Profile skill ``p`` (normalised) matches some non-blank user skill: equal or contained either way."""
    pl = F.lit(p) if isinstance(p, str) else p
    return F.exists(user, lambda u: (u != "") & ((u == pl) | u.contains(pl) | pl.contains(u)))


def _text_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def profiles_literal(profiles: list, synonyms: dict = dims.SKILL_SYNONYMS) -> Column:
    """The role profiles as one literal array of structs, skills already normalised."""
    return F.array(*[F.struct(
        F.lit(r.role).alias("role"),
        _text_array([_norm_py(x, synonyms) for x in r.core_skills or []]).alias("core"),
        _text_array([_norm_py(x, synonyms) for x in r.important_skills or []]).alias("important"),
        _text_array([_norm_py(x, synonyms) for x in r.nice_to_have or []]).alias("nice"),
        _text_array(r.keywords or []).alias("keywords"),
    ) for r in profiles])


def role_scores(user: Column, text: Column, profiles: list, synonyms: dict = dims.SKILL_SYNONYMS) -> Column:
    """Array of (role, ratio) for every profile: weights 5 / 2 / 1 per present skill, +3 per keyword in the text."""
    def points(skills: Column, weight: float) -> Column:
        return F.aggregate(skills, F.lit(0.0), lambda acc, p: acc + F.when(present(user, p), weight).otherwise(0.0))

    def score(low: Column) -> Column:
        def one(r: Column) -> Column:
            total = (points(r["core"], 5.0) + points(r["important"], 2.0) + points(r["nice"], 1.0)
                     + F.aggregate(r["keywords"], F.lit(0.0),
                                   lambda acc, k: acc + F.when(low.contains(k), 3.0).otherwise(0.0)))
            mx = 5.0 * F.size(r["core"]) + 2.0 * F.size(r["important"]) + F.size(r["nice"])
            return F.struct(r["role"].alias("role"), F.when(mx > 0, total / mx).otherwise(0.0).alias("ratio"))
        return F.transform(profiles_literal(profiles, synonyms), one)

    return bind(F.lower(F.coalesce(text, F.lit(""))), score)


def _user_skills(spark, data_dir, as_of=None, texts=None):
    """Parsed resumes, or those in ``texts``, with their normalised skills as an array (one row per resume)."""
    parsed = _parsed_with_text(spark, data_dir) if texts is None else texts
    taxonomy = _taxonomy(spark, data_dir, as_of)
    keys = collect_keys(taxonomy, "key")
    found = matched_keys(F.col("raw_text"), keys, spark)
    return parsed.select("resume_id", "raw_text", F.transform(found, lambda k: normalize_skill(k)).alias("user"))


def ranked_roles(user: Column, text: Column, profiles: list) -> Column:
    """Array of (role, ratio), best role first. ``user`` is evaluated once, not for every skill of every profile."""
    scores = bind(user, lambda skills: role_scores(skills, text, profiles))
    return F.array_sort(scores, lambda a, b: F.when(a["ratio"] > b["ratio"], -1)
                        .when(a["ratio"] < b["ratio"], 1).when(a["role"] < b["role"], -1).when(a["role"] > b["role"], 1).otherwise(0))


def match_roles(users: DataFrame, profiles: list, k: int = 5) -> DataFrame:
    ordered = ranked_roles(F.col("user"), F.col("raw_text"), profiles)
    top = users.select("resume_id", F.posexplode(F.slice(ordered, 1, k)).alias("i", "r"))
    return top.select("resume_id", (F.col("i") + 1).alias("rank"), F.col("r.role").alias("role"),
                      F.col("r.ratio").alias("ratio"),
                      F.least(F.greatest(F.col("r.ratio"), F.lit(0.1)), F.lit(0.99)).alias("probability"))


def role_match(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Every resume scored against every role profile; each resume's five best roles."""
    return match_roles(_user_skills(spark, data_dir), role_profiles(spark, data_dir), k)


def missing_for_role(users: DataFrame, profile, k: int = 10, synonyms: dict = dims.SKILL_SYNONYMS) -> DataFrame:
    cands = []
    for prio, skills in ((0.95, profile.core_skills or []), (0.80, profile.important_skills or []),
                         (0.60, (profile.nice_to_have or [])[:5])):
        for s in skills:
            cands.append(F.when(~present(F.col("user"), _norm_py(s, synonyms)),
                                F.struct(title_letter_runs(F.lit(s)).alias("skill"), F.lit(prio).alias("priority"))))
    missing = F.filter(F.array(*cands), lambda x: x.isNotNull()) if cands else F.array()
    rows = users.select("resume_id", F.posexplode(F.slice(missing, 1, k)).alias("i", "m"))
    return rows.select("resume_id", (F.col("i") + 1).alias("rank"), F.col("m.skill").alias("skill"),
                       F.col("m.priority").alias("priority"))


def missing_skills(spark: SparkSession, data_dir: str, role: str = DEFAULT_TARGET_ROLE, k: int = 10) -> DataFrame:
    """Skills of target role ``role`` each resume lacks: core, then important, then nice to have; top ten."""
    profiles = [p for p in role_profiles(spark, data_dir) if p.role == role]
    users = _user_skills(spark, data_dir)
    if not profiles:
        return users.select("resume_id", F.lit(0).alias("rank"), F.lit("").alias("skill"),
                            F.lit(0.0).alias("priority")).where(F.lit(False))
    return missing_for_role(users, profiles[0], k)


# ---------------------------------------------------------------- history of analyses

def analysed(uploads: DataFrame, taxonomy: DataFrame, profiles: list) -> DataFrame:
    """Each upload with the skills, education, experience and best role found in its text; null texts have none."""
    keys = collect_keys(taxonomy, "key")
    if keys is None:
        raise ValueError("skill taxonomy too large to match per row")
    known = F.col("raw_text").isNotNull()
    found = uploads.withColumn("keys", matched_keys(F.col("raw_text"), keys, uploads.sparkSession))
    best = ranked_roles(F.transform("keys", lambda k: normalize_skill(k)), F.col("raw_text"), profiles)
    read = found.select(
        "resume_id", F.coalesce("user_id", F.lit("guest_default")).alias("user_id"),
        F.coalesce("file_name", F.lit("unknown")).alias("file_name"), "uploaded_at",
        F.when(known, silver.education_level(F.col("raw_text"))).alias("education_level"),
        silver.years_of_experience(F.col("raw_text")).alias("years_of_experience"),
        F.when(known, F.try_element_at(best, F.lit(1))["role"]).alias("best_role"), F.when(known, F.col("keys")).alias("keys"))
    checkpoint_root(uploads.sparkSession)
    read = read.checkpoint()
    names = join_dimension(read.select("resume_id", F.explode("keys").alias("key")), taxonomy, "key").groupBy("resume_id").agg(
        F.sort_array(F.collect_set("skill_name")).alias("skills"))
    return read.join(names, "resume_id", "left").select(
        "user_id", "resume_id", "file_name", "uploaded_at",
        F.coalesce("skills", F.array().cast("array<string>")).alias("skills"), "education_level", "years_of_experience", "best_role")


def resume_history(spark: SparkSession, data_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """All analysed resumes of each guest, newest upload first.

    Analyses are kept in table ``resume_history``. A run analyses only resumes that the table does not
    hold yet and adds each once; earlier analyses stay as they were. Positions follow from the whole table.
    """
    store = store or TableStore(spark, scratch_path(spark, "history"))
    uploads = landing.land_resume_documents(spark, data_dir)
    if store.exists("resume_history"):
        uploads = uploads.join(store.read("resume_history").select("resume_id"), "resume_id", "left_anti")
    new = analysed(uploads, _taxonomy(spark, data_dir, as_of), role_profiles(spark, data_dir))
    store.merge("resume_history", new, ["resume_id"], ["resume_id"], lambda rows: newest_per_key(rows, ["resume_id"], ["uploaded_at"]))
    rows = numbered(store.read("resume_history"), "user_id", [F.desc("uploaded_at"), F.asc("resume_id")], "position")
    return rows.select("user_id", "position", "resume_id", "file_name", "uploaded_at", "skills", "education_level",
                       "years_of_experience", "best_role")


# ---------------------------------------------------------------- certificates

def certificate_key(name: Column) -> Column:
    return F.regexp_replace(F.lower(squeeze_ws(name)), r" certification$", "")


def reconcile_certificates(certs: DataFrame) -> DataFrame:
    grouped = certs.groupBy("resume_id", certificate_key(F.col("name")).alias("name_key")).agg(
        F.count_if(F.col("listed_on") == "resume").cast("int").alias("resume_rows"),
        F.count_if(F.col("listed_on") == "profile").cast("int").alias("profile_rows"),
        F.min("issuer").alias("issuer"),
    )
    status = (F.when((F.col("resume_rows") > 0) & (F.col("profile_rows") > 0), "both")
              .when(F.col("resume_rows") > 0, "resume_only").otherwise("profile_only"))
    return grouped.select("resume_id", "name_key", status.alias("status"), "resume_rows", "profile_rows", "issuer")


def certificate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Certificates found on both resume and profile, on the resume only, or on the profile only."""
    return reconcile_certificates(read_table(spark, data_dir, "certifications"))


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

_KEPT_RESUMES_SQL = f"""
SELECT resume_id, raw_text FROM ({landing.RAW_RESUMES_SQL})
WHERE NOT coalesce(length(raw_text) < 200, false) AND NOT coalesce(length(raw_text) > 50000, false)
"""

RESUME_TEXT_STATS_SQL = f"""
WITH r AS (SELECT resume_id, raw_text, list_filter(regexp_split_to_array(raw_text, '\\s+'), lambda w: w <> '') AS w
           FROM ({landing.RAW_RESUMES_SQL}) WHERE raw_text IS NOT NULL)
SELECT resume_id, CAST(length(raw_text) AS INTEGER) AS char_count, CAST(len(w) AS INTEGER) AS word_count,
       CAST(len(regexp_extract_all(raw_text, '[.!?]+')) + 1 AS INTEGER) AS sentence_count,
       CASE WHEN len(w) > 0 THEN list_sum(list_transform(w, lambda x: length(x))) / len(w) ELSE 0.0 END
         AS avg_word_length
FROM r
"""

RESUME_SKILL_NGRAMS_SQL = f"""
WITH r AS (SELECT resume_id, list_filter(regexp_split_to_array(lower(raw_text), '\\s+'), lambda w: w <> '') AS w
           FROM ({landing.RAW_RESUMES_SQL}) WHERE raw_text IS NOT NULL),
g AS (SELECT resume_id, w[i:i + 2] AS g FROM r, range(1, 100000) t(i) WHERE i + 2 <= len(w))
SELECT resume_id, array_to_string(g, ' ') AS ngram, CAST(count(*) AS INTEGER) AS occurrences
FROM g WHERE len(list_filter(g, lambda x: list_contains({landing._sql_text_list(dims.NGRAM_KEYWORDS)}, x))) > 0
GROUP BY ALL
"""

_TAXONOMY_SQL = f"""
SELECT skill_name, min(skill_category) AS skill_category, lower(skill_name) AS key FROM (
  SELECT regexp_replace(skill_name, '^\\s+|\\s+$', '', 'g') AS skill_name, skill_category
  FROM ({silver.SKILLS_STANDARDIZED_SQL})) WHERE skill_name <> '' GROUP BY skill_name
"""

_BOUNDED_SQL = """
regexp_matches(lower(r.raw_text),
  CASE WHEN regexp_matches(left(t.key, 1), '[A-Za-z0-9_]') THEN '(^|[^A-Za-z0-9_])' ELSE '[A-Za-z0-9_]' END
  || regexp_escape(t.key) ||
  CASE WHEN regexp_matches(right(t.key, 1), '[A-Za-z0-9_]') THEN '($|[^A-Za-z0-9_])' ELSE '[A-Za-z0-9_]' END)
"""

RESUME_SKILL_EXTRACTION_SQL = f"""
SELECT r.resume_id, t.skill_name, t.skill_category
FROM ({_KEPT_RESUMES_SQL}) r JOIN ({_TAXONOMY_SQL}) t ON contains(lower(r.raw_text), t.key) AND {_BOUNDED_SQL}
"""

_LINKS_SQL = f"""
SELECT resume_id, list_transform(regexp_extract_all(raw_text, 'https?://[^\\s)>\\]"'']+'),
                                 lambda u: regexp_replace(u, '[.,;]$', '')) AS links
FROM ({landing.RAW_RESUMES_SQL}) WHERE raw_text IS NOT NULL
"""


def _host_in(hosts) -> str:
    return "list_contains(" + landing._sql_text_list(hosts) + ", lower(regexp_extract(u, '^https?://([^/:]*)', 1)))"


RESUME_SOCIAL_LINKS_SQL = f"""
SELECT resume_id, list_filter(links, lambda u: {_host_in(PROFILE_HOSTS)})[1] AS profile_url,
       list_filter(links, lambda u: {_host_in(CODE_HOSTS)})[1] AS code_url,
       list_filter(links, lambda u: NOT {_host_in(PROFILE_HOSTS + CODE_HOSTS + EXCLUDED_HOSTS)})[1] AS portfolio_url
FROM ({_LINKS_SQL})
"""


def _syn_sql(x: str) -> str:
    m = "MAP {" + ", ".join(f"'{k}': '{v}'" for k, v in dims.SKILL_SYNONYMS.items()) + "}"
    base = f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"
    return f"coalesce({m}[{base}], {base})"


_USERS_SQL = f"""
SELECT r.resume_id, any_value(r.raw_text) AS raw_text,
       coalesce(list({_syn_sql("e.skill_name")}) FILTER (WHERE e.skill_name IS NOT NULL), []) AS u
FROM ({_KEPT_RESUMES_SQL}) r LEFT JOIN ({RESUME_SKILL_EXTRACTION_SQL}) e USING (resume_id) GROUP BY r.resume_id
"""


def _present_sql(p: str) -> str:
    return (f"len(list_filter(users.u, lambda uu: uu <> '' AND (uu = {p} OR contains(uu, {p}) "
            f"OR contains({p}, uu)))) > 0")


ROLE_MATCH_SQL = f"""
WITH users AS ({_USERS_SQL}),
rp AS (SELECT role, list_transform(core_skills, lambda s: {_syn_sql("s")}) AS c,
              list_transform(important_skills, lambda s: {_syn_sql("s")}) AS i,
              list_transform(nice_to_have, lambda s: {_syn_sql("s")}) AS n, keywords FROM role_profiles),
sc AS (SELECT users.resume_id, rp.role,
         (5.0 * len(list_filter(rp.c, lambda p: {_present_sql("p")}))
          + 2.0 * len(list_filter(rp.i, lambda p: {_present_sql("p")}))
          + 1.0 * len(list_filter(rp.n, lambda p: {_present_sql("p")}))
          + 3.0 * len(list_filter(rp.keywords, lambda k: contains(lower(coalesce(users.raw_text, '')), k)))) AS score,
         5.0 * len(rp.c) + 2.0 * len(rp.i) + len(rp.n) AS mx
       FROM users, rp),
r AS (SELECT resume_id, role, CASE WHEN mx > 0 THEN score / mx ELSE 0.0 END AS ratio FROM sc)
SELECT resume_id, CAST(row_number() OVER (PARTITION BY resume_id ORDER BY ratio DESC, role) AS INTEGER) AS rank, role,
       ratio, least(greatest(ratio, 0.1), 0.99) AS probability
FROM r QUALIFY rank <= 5
"""

_TITLE_RUNS_SQL = ("array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|[^\\p{{L}}]+)'), "
                   "lambda w: upper(w[1]) || lower(w[2:])), '')")

MISSING_SKILLS_SQL = f"""
WITH users AS ({_USERS_SQL}),
rp AS (SELECT * FROM role_profiles WHERE role = '{DEFAULT_TARGET_ROLE}'),
c AS (SELECT users.resume_id, list_filter(
        list_transform(rp.core_skills, lambda s: {{'s': s, 'p': 0.95}})
        || list_transform(rp.important_skills, lambda s: {{'s': s, 'p': 0.80}})
        || list_transform(rp.nice_to_have[1:5], lambda s: {{'s': s, 'p': 0.60}}),
        lambda x: NOT {_present_sql(_syn_sql("x.s"))}) AS m
      FROM users, rp)
SELECT resume_id, CAST(i AS INTEGER) AS rank, {_TITLE_RUNS_SQL.format(x="m[i].s")} AS skill, m[i].p AS priority
FROM c, range(1, 11) t(i) WHERE i <= len(m)
"""

RESUME_HISTORY_SQL = f"""
WITH raw AS (SELECT * FROM ({landing.RAW_RESUMES_SQL})),
long AS (SELECT resume_id, list_sort(list(DISTINCT t.skill_name)) AS skills
         FROM raw r JOIN ({_TAXONOMY_SQL}) t ON contains(lower(r.raw_text), t.key) AND {_BOUNDED_SQL} GROUP BY resume_id)
SELECT coalesce(user_id, 'guest_default') AS user_id, resume_id, coalesce(file_name, 'unknown') AS file_name, uploaded_at,
       CAST(row_number() OVER (PARTITION BY coalesce(user_id, 'guest_default') ORDER BY uploaded_at DESC, resume_id) AS INTEGER)
         AS position,
       coalesce(skills, []) AS skills
FROM raw LEFT JOIN long USING (resume_id)
"""

CERTIFICATE_RECONCILIATION_SQL = """
WITH k AS (SELECT resume_id, regexp_replace(lower(regexp_replace(regexp_replace(name, '\\s+', ' ', 'g'),
                  '^\\s+|\\s+$', '', 'g')), ' certification$', '') AS name_key, listed_on, issuer FROM certifications),
g AS (SELECT resume_id, name_key, CAST(count(*) FILTER (WHERE listed_on = 'resume') AS INTEGER) AS resume_rows,
             CAST(count(*) FILTER (WHERE listed_on = 'profile') AS INTEGER) AS profile_rows, min(issuer) AS issuer
      FROM k GROUP BY ALL)
SELECT resume_id, name_key,
       CASE WHEN resume_rows > 0 AND profile_rows > 0 THEN 'both' WHEN resume_rows > 0 THEN 'resume_only'
            ELSE 'profile_only' END AS status, resume_rows, profile_rows, issuer
FROM g
"""
