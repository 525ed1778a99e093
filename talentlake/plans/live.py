"""Live posting analytics: the streaming jobs' entry points and batch reports over the live store.

The batch reports read the merged live postings, i.e. the latest poll per
(feed, posting id). By the merge job's law that table equals the same rule
applied to all polls as a batch, which is how it is computed here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions import dims
from talentlake.functions.rules import first_match
from talentlake.functions.text import contains_ci, ws_trim
from talentlake.operators.dictionary import contained_keys
from talentlake.operators.topk import top_k
from talentlake.plans import salaries
from talentlake.session import checkpoint_root, scratch_path
from talentlake.sources import landing
from talentlake.sources.sinks import TableStore, written
from talentlake.streaming import live
from talentlake.tables import as_of_column, latest_time, read_table


def _landing(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/live_postings.parquet"


def distinct_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All polls with exact replays removed."""
    return landing.live_postings(spark, data_dir).dropDuplicates(live.POLL)


def merged_live_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.latest_polls(distinct_polls(spark, data_dir))


def live_as_of(spark: SparkSession, data_dir: str):
    """Default ``as_of`` of live reports: the newest poll time."""
    return latest_time(landing.live_postings(spark, data_dir), "ingested_at")


def _as_of(spark, data_dir, as_of):
    return live_as_of(spark, data_dir) if as_of is None else as_of


def _since(as_of, **interval) -> F.Column:
    return as_of_column(as_of) - F.make_interval(**{k: F.lit(v) for k, v in interval.items()})


# ---------------------------------------------------------------- streaming jobs

def live_jobs_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live polls into the keyed live jobs table (latest poll wins) and return it."""
    return live.live_jobs_merge_table(spark, _landing(data_dir))


def live_skill_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live polls into running per-skill counters and return them."""
    return live.live_skill_counters_table(spark, _landing(data_dir))


def hourly_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live polls into per-skill counts of one-hour tumbling windows."""
    return live.hourly_skill_counts_table(spark, _landing(data_dir))


def trailing_posting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the live polls into seven-day sliding counts per feed."""
    return live.trailing_posting_counts_table(spark, _landing(data_dir))


def late_posting_quarantine(spark: SparkSession, data_dir: str, late_after_days: int = 30) -> DataFrame:
    """Stream the live polls, sending late ones to quarantine; returns every distinct poll with its flag."""
    return live.late_posting_quarantine_table(spark, _landing(data_dir), late_after_days=late_after_days)


# ---------------------------------------------------------------- batch reports over the live store

def skill_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the live skill counters."""
    return live.counters_from_hours(live.hour_counts(distinct_polls(spark, data_dir), lower=False))


def live_retention_cleanup(spark: SparkSession, data_dir: str, as_of=None, keep_days: int = 30,
                           store: TableStore | None = None) -> DataFrame:
    """Rewrite the live postings and the stage records without expired rows; returns the postings kept."""
    as_of = _as_of(spark, data_dir, as_of)
    kept = merged_live_postings(spark, data_dir).where(F.col("ingested_at") >= _since(as_of, days=keep_days))
    written(spark, "stage_runs", retained_stage_runs(spark, data_dir, as_of), store)
    return written(spark, "live_jobs", kept, store).select("source", "source_id", "ingested_at")


def retained_stage_runs(spark: SparkSession, data_dir: str, as_of=None, keep_failed_days: int = 7) -> DataFrame:
    """Stage records without failures older than ``keep_failed_days``."""
    as_of = _as_of(spark, data_dir, as_of)
    runs = read_table(spark, data_dir, "stage_runs")
    expired = (F.col("status") == "failed") & (F.col("started_at") < _since(as_of, days=keep_failed_days))
    return runs.where(~F.coalesce(expired, F.lit(False)))


def _stage_as_of(spark, data_dir, as_of):
    return latest_time(read_table(spark, data_dir, "stage_runs"), "started_at") if as_of is None else as_of


def feed_health_status(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Hours since the last successful fetch, errors and runs in the last day, and a status band."""
    as_of = _stage_as_of(spark, data_dir, as_of)
    t = as_of_column(as_of)
    runs = read_table(spark, data_dir, "stage_runs").where(F.col("started_at") <= t)
    day_ago = t - F.make_interval(hours=F.lit(24))
    agg = runs.agg(
        F.max(F.when((F.col("stage") == "fetch_jobs") & (F.col("status") == "success"), F.col("ended_at"))).alias(
            "last_fetch"),
        F.count_if((F.col("status") == "failed") & (F.col("started_at") > day_ago)).alias("errors_24h"),
        F.count_if(F.col("started_at") > day_ago).alias("runs_24h"),
    )
    hours = (F.unix_micros(t) - F.unix_micros(F.col("last_fetch"))) / 3.6e9
    status = F.when(F.col("freshness_hours") < 2, "healthy").when(F.col("freshness_hours") < 6, "warning").otherwise(
        "error")
    return agg.select("last_fetch", hours.alias("freshness_hours"), "errors_24h", "runs_24h").select(
        "last_fetch", "freshness_hours", status.alias("status"), "errors_24h", "runs_24h")


def retrain_due_check(spark: SparkSession, data_dir: str, as_of=None, min_new_rows: int = 500,
                      max_age_days: int = 7) -> DataFrame:
    """Whether models must be retrained: no model, model too old, or enough new live rows."""
    as_of = _stage_as_of(spark, data_dir, as_of)
    t = as_of_column(as_of)
    runs = read_table(spark, data_dir, "stage_runs")
    last_train = runs.where((F.col("stage") == "train_models") & (F.col("status") == "success")
                            & (F.col("started_at") <= t)).agg(F.max("ended_at").alias("last_train"))
    lt = last_train.select("last_train").scalar()
    polls = distinct_polls(spark, data_dir)
    new_rows = polls.where((F.col("ingested_at") <= t) & (lt.isNull() | (F.col("ingested_at") > lt))).agg(
        F.count(F.lit(1))).scalar()
    out = last_train.select("last_train", new_rows.alias("new_rows"))
    reason = (F.when(F.col("last_train").isNull(), "no_model")
              .when(t - F.make_interval(days=F.lit(max_age_days)) >= F.col("last_train"), "stale")
              .when(F.col("new_rows") >= min_new_rows, "new_data").otherwise("not_due"))
    return out.select("last_train", "new_rows", reason.alias("reason")).withColumn("due", F.col("reason") != "not_due")


def ingestion_stats(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Total, active and last-day postings overall and per feed, plus skill counts on the overall row."""
    as_of = _as_of(spark, data_dir, as_of)
    merged = merged_live_postings(spark, data_dir)
    day_ago = _since(as_of, hours=24)
    aggs = [F.count(F.lit(1)).alias("total_jobs"), F.count_if(F.col("is_active")).alias("active_jobs"),
            F.count_if(F.col("ingested_at") >= day_ago).alias("recent_jobs_24h")]
    counters = skill_counters(spark, data_dir)
    overall = merged.agg(*aggs).select(
        F.lit("all").alias("scope"), F.lit(None).cast("string").alias("source"), "total_jobs", "active_jobs",
        "recent_jobs_24h", counters.agg(F.count(F.lit(1))).scalar().alias("total_skills"),
        counters.agg(F.count_if("is_trending")).scalar().alias("trending_skills"))
    per_source = merged.groupBy("source").agg(*aggs).select(
        F.lit("source").alias("scope"), "source", "total_jobs", "active_jobs", "recent_jobs_24h",
        F.lit(None).cast("long").alias("total_skills"), F.lit(None).cast("long").alias("trending_skills"))
    return overall.unionByName(per_source)


def recent_live_jobs(spark: SparkSession, data_dir: str, as_of=None, hours: int = 24, n: int = 50) -> DataFrame:
    """Newest live postings ingested in the last ``hours`` hours, at most ``n``."""
    as_of = _as_of(spark, data_dir, as_of)
    t = as_of_column(as_of)
    recent = merged_live_postings(spark, data_dir).where(
        (F.col("ingested_at") >= _since(as_of, hours=hours)) & (F.col("ingested_at") <= t)).select(
        "source", "source_id", "title", "company", "location", "ingested_at")
    return top_k(recent, [F.desc("ingested_at"), F.asc("source"), F.asc("source_id")], n)


def _active_week(spark, data_dir, as_of):
    as_of = _as_of(spark, data_dir, as_of)
    return merged_live_postings(spark, data_dir).where(
        F.col("is_active") & (F.col("ingested_at") >= _since(as_of, days=7)))


def top_hiring_companies(spark: SparkSession, data_dir: str, as_of=None, n: int = 10,
                         store: TableStore | None = None) -> DataFrame:
    """Top locations and companies by active live postings over the last seven days.

    The dashboard reads a table that is computed once per hour of ``as_of``; later calls return it.
    """
    as_of = _as_of(spark, data_dir, as_of)
    store = store or TableStore(spark, scratch_path(spark, "dashboard"))
    hour = spark.range(1).select(F.unix_seconds(as_of_column(as_of))).first()[0] // 3600
    name = f"top_{n}_hiring_companies"
    store.replace(name, hiring_ranks(spark, data_dir, as_of, n), version=hour)
    return store.read(name, hour)


def hiring_ranks(spark: SparkSession, data_dir: str, as_of, n: int) -> DataFrame:
    week = _active_week(spark, data_dir, as_of)
    out = None
    for dim in ("location", "company"):
        counts = week.groupBy(F.col(dim).alias("value")).agg(F.count(F.lit(1)).alias("postings"))
        ranked = top_k(counts, [F.desc("postings"), F.asc_nulls_first("value")], n).select(
            F.lit(dim).alias("dimension"), "rank", "value", "postings")
        out = ranked if out is None else out.unionByName(ranked)
    return out


def recent_salary_insight(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Average live salaries of active postings stating a salary over the last seven days."""
    week = _active_week(spark, data_dir, as_of).where(F.col("salary_min") > 0)
    return week.agg(F.avg("salary_min").alias("avg_salary_min"), F.avg("salary_max").alias("avg_salary_max"),
                    F.count(F.lit(1)).alias("postings"))


def live_jobs_weekly_load(spark: SparkSession, data_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Load the active live postings of the last seven days into the warehouse's live postings table."""
    week = _active_week(spark, data_dir, as_of)
    return written(spark, "raw_jobs_live", week.select(
        F.concat_ws(":", "source", "source_id").alias("job_id"),
        F.col("source_id").alias("external_id"), "source", "title", "company", "location", "description",
        F.coalesce(F.array_join("skills", ", "), F.lit("")).alias("requirements"),
        F.col("salary_min").cast("double").alias("salary_min"),
        F.col("salary_max").cast("double").alias("salary_max"),
        F.coalesce("currency", F.lit("INR")).alias("currency"),
        first_match(F.col("title"), dims.LIVE_JOB_CATEGORY_RULES, "Other").alias("category"),
        "posted_date", F.col("ingested_at").alias("scraped_at"), "url",
        F.coalesce("job_type", F.lit("full_time")).alias("job_type"),
        F.coalesce("experience_required", F.lit("")).alias("experience_level"),
    ), store)


def live_skills_weekly_load(spark: SparkSession, data_dir: str, as_of=None, store: TableStore | None = None) -> DataFrame:
    """Load the live skill counters seen in the last seven days, with a rule-based category, into the warehouse."""
    as_of = _as_of(spark, data_dir, as_of)
    counters = skill_counters(spark, data_dir).where(F.col("last_seen") >= _since(as_of, days=7))
    return written(spark, "raw_skills_live", counters.select(
        "skill_name", first_match(F.col("skill_name"), dims.LIVE_SKILL_CATEGORY_RULES, "Other").alias("skill_category"),
        "demand_count", "total_mentions", "last_seen", "is_trending"), store)


def salary_levels(history: DataFrame) -> DataFrame:
    """Mean salaries of past postings per role category and company, and (company null) per role category.

    Both levels come from one pass. The company level counts minimum salaries above 10,000, the role level
    postings with both salaries.
    """
    named = F.nullif(F.lower(ws_trim(F.col("company"))), F.lit(""))
    posts = salaries.with_role_category(history).select("role_category", named.alias("_company"), "salary_min", "salary_max")
    meaningful, both = F.col("salary_min") > 10_000, (F.col("salary_min") > 0) & (F.col("salary_max") > 0)
    levels = posts.where(meaningful | both).withColumn("by_company", F.explode(F.array(F.lit(True), F.lit(False)))).where(
        F.when(F.col("by_company"), meaningful & F.col("_company").isNotNull()).otherwise(both))
    return levels.groupBy("role_category", "by_company", F.when(F.col("by_company"), F.col("_company")).alias("_company")).agg(
        F.avg("salary_min").alias("low"), F.avg("salary_max").alias("high"))


def with_salary(live_posts: DataFrame, history: DataFrame, default: tuple[float, float] = (500_000.0, 900_000.0)) -> DataFrame:
    """Each live posting with its own salary range, else its company's for the role, else the role's, else ``default``."""
    checkpoint_root(history.sparkSession)
    levels = salary_levels(history).checkpoint()
    company = levels.where("by_company").select("role_category", "_company", F.col("low").alias("company_low"),
                                                F.coalesce("high", F.col("low") * 1.2).alias("company_high"))
    role = levels.where("not by_company").select("role_category", F.col("low").alias("role_low"), F.col("high").alias("role_high"))
    rows = (salaries.with_role_category(live_posts).withColumn("_company", F.lower(ws_trim(F.col("company"))))
            .join(company, ["role_category", "_company"], "left").join(role, "role_category", "left"))
    posted = F.coalesce(F.col("salary_min") != 0, F.lit(False))

    def first(own, company_, role_, other):
        return (F.when(posted, own).when(F.col("company_low").isNotNull(), company_)
                .when(F.col("role_low").isNotNull(), role_).otherwise(other))

    return rows.select(
        "source", "source_id", "role_category",
        first(F.col("salary_min").cast("double"), F.col("company_low"), F.col("role_low"), F.lit(default[0])).alias("salary_min"),
        first(F.col("salary_max").cast("double"), F.col("company_high"), F.col("role_high"), F.lit(default[1])).alias("salary_max"),
        first(F.lit("posted"), F.lit("company"), F.lit("role"), F.lit("default")).alias("salary_source"))


def live_salary_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """A salary range for every active live posting, and where it comes from."""
    active = merged_live_postings(spark, data_dir).where("is_active")
    return with_salary(active, landing.land_job_documents(spark, data_dir))


def blended_feed(live_posts: DataFrame, raw_jobs: DataFrame, role: str, n: int) -> DataFrame:
    words = [w for w in role.lower().split(" ") if len(w) > 2]
    low = F.lower(F.col("title"))
    cond = F.lit(False)
    for w in words:
        cond = cond | low.contains(w)
    first = live_posts.where(F.col("is_active") & cond).select(
        F.lit(1).alias("src"), F.lit("live").alias("origin"), F.col("source_id").alias("id"), "title", "company",
        "location", F.col("ingested_at").alias("ts"))
    second = raw_jobs.where(contains_ci(F.col("title"), role)).select(
        F.lit(2).alias("src"), F.lit("warehouse").alias("origin"), F.col("job_id").alias("id"), "title", "company",
        "location", F.col("scraped_at").alias("ts"))
    both = first.unionByName(second).withColumn(
        "_dkey", F.struct(F.lower(ws_trim(F.col("title"))).alias("t"), F.lower(ws_trim(F.col("company"))).alias("c")))
    # The first row of each (title, company) in walk order wins: min over (src, -ts, id) per key, computed as a
    # partial aggregate so a repeated pair costs one row per task.
    order = F.struct(F.col("src"), (-F.unix_micros("ts")).alias("nts"), F.col("id"))
    firsts = both.groupBy("_dkey").agg(F.min_by(F.struct(*[c for c in both.columns if c != "_dkey"]), order).alias("r"))
    picked = firsts.select("r.*")
    ranked = top_k(picked, [F.asc("src"), F.desc("ts"), F.asc("id")], n)
    return ranked.select("rank", "origin", "id", "title", "company", "location")


def blended_job_feed(spark: SparkSession, data_dir: str, role: str = "data engineer", n: int = 10) -> DataFrame:
    """Up to n postings for a role: active live postings first, then warehouse postings, no repeats."""
    return blended_feed(merged_live_postings(spark, data_dir), landing.land_job_documents(spark, data_dir), role, n)


def extraction_metrics(merged: DataFrame, dictionary: Sequence[str]) -> DataFrame:
    predicted = F.array_distinct(contained_keys(F.col("description"), dictionary))
    truth = F.array_distinct(F.filter(F.transform(F.coalesce(F.col("skills"), F.array().cast("array<string>")),
                                                  lambda s: F.lower(ws_trim(s))), lambda s: s != ""))
    sets = merged.select("source", "source_id", predicted.alias("p"), truth.alias("t")).where(
        (F.size("p") > 0) | (F.size("t") > 0))
    tp = F.size(F.array_intersect("p", "t"))
    prec = F.when(F.size("p") > 0, tp / F.size("p"))
    rec = F.when(F.size("t") > 0, tp / F.size("t"))
    out = sets.select("source", "source_id", tp.alias("tp"), prec.alias("precision"), rec.alias("recall"))
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.when(p.isNotNull() & r.isNotNull() & ((p + r) > 0), 2 * p * r / (p + r)))


def skill_extraction_metrics(spark: SparkSession, data_dir: str,
                             dictionary: Sequence[str] = dims.SKILL_DICTIONARY) -> DataFrame:
    """Precision, recall and F1 of dictionary extraction from descriptions against the feeds' skill lists."""
    return extraction_metrics(merged_live_postings(spark, data_dir), dictionary)


def stage_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, failures, success rate, mean duration and rows moved per scheduled stage."""
    runs = read_table(spark, data_dir, "stage_runs")
    secs = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6
    return runs.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "failed").alias("failures"),
        F.count_if(F.col("status").isNull()).alias("unknown"),
        (F.count_if(F.col("status") == "success") / F.count(F.lit(1))).alias("success_rate"),
        F.avg(secs).alias("avg_seconds"),
        F.coalesce(F.sum("rows_in"), F.lit(0)).alias("rows_in"),
        F.coalesce(F.sum("rows_out"), F.lit(0)).alias("rows_out"),
        F.max(F.when(F.col("status") == "success", F.col("ended_at"))).alias("last_success"),
    )


# ---------------------------------------------------------------- life of a posting

def lifecycles(polls: DataFrame) -> DataFrame:
    """One row per (source, source_id): sightings, closing time, reopenings, days listed and salary changes.

    ``polls`` holds each poll once, in any order. A poll that does not say whether the posting is active
    counts as inactive. A posting has few polls, so the window over them stays small.
    """
    order = Window.partitionBy(*live.KEY).orderBy("ingested_at")
    active = F.coalesce("is_active", F.lit(False))
    salary = F.struct("salary_min", "salary_max")
    steps = polls.select(*live.KEY, "ingested_at", active.alias("active"), F.lag(active).over(order).alias("before"),
                         (~F.lag(salary).over(order).eqNullSafe(salary) & (F.row_number().over(order) > 1)).alias("repriced"))
    began_to_rest = ~F.col("active") & F.coalesce("before", F.lit(True))
    lives = steps.groupBy(*live.KEY).agg(
        F.count("*").cast("int").alias("polls"), F.min("ingested_at").alias("first_seen"),
        F.max("ingested_at").alias("last_seen"), F.max_by("active", "ingested_at").alias("is_open"),
        F.max(F.when(began_to_rest, F.col("ingested_at"))).alias("rested"),
        F.count_if(F.col("active") & ~F.col("before")).cast("int").alias("reopenings"),
        F.count_if("repriced").cast("int").alias("salary_changes"))
    closed = F.when(~F.col("is_open"), F.col("rested"))
    days = (F.unix_micros(F.coalesce(closed, "last_seen")) - F.unix_micros("first_seen")) / 86.4e9
    return lives.select(*live.KEY, "polls", "first_seen", "last_seen", "is_open", closed.alias("closed_at"), "reopenings",
                        days.alias("days_listed"), "salary_changes")


def posting_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each live posting was listed, when it closed, and how often it reopened or changed its salary."""
    return lifecycles(distinct_polls(spark, data_dir))


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

_POLLS_SQL = """
SELECT DISTINCT source, source_id, title, company, location, salary_min, salary_max, currency, description, skills,
       experience_required, job_type, timezone('UTC', posted_date) AS posted_date,
       timezone('UTC', ingested_at) AS ingested_at, is_active, url
FROM live_postings
"""
_MERGED_SQL = f"""
SELECT * FROM ({_POLLS_SQL}) QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY ingested_at DESC) = 1
"""
_LIVE_AS_OF = "(SELECT timezone('UTC', max(ingested_at)) FROM live_postings)"
_STAGE_AS_OF = "(SELECT timezone('UTC', max(started_at)) FROM stage_runs)"
_STAGES_SQL = """
SELECT run_id, run_type, stage, timezone('UTC', started_at) AS started_at, timezone('UTC', ended_at) AS ended_at,
       status, rows_in, rows_out FROM stage_runs
"""


def _hours_sql(lower: bool) -> str:
    e = "lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))" if lower else "regexp_replace(x, '^\\s+|\\s+$', '', 'g')"
    return f"""
SELECT skill, date_trunc('hour', ingested_at) AS hour, count(*) AS rows, max(ingested_at) AS last_seen
FROM (SELECT unnest(list_distinct(list_filter(list_transform(skills, lambda x: {e}), lambda x: x <> ''))) AS skill,
             ingested_at FROM ({_POLLS_SQL}))
GROUP BY ALL
"""


_COUNTERS_SQL = f"""
SELECT skill AS skill_name, sum(rows) AS total_mentions, arg_max(rows, hour) AS demand_count,
       max(last_seen) AS last_seen, arg_max(rows, hour) > 5 AS is_trending
FROM ({_hours_sql(False)}) GROUP BY skill
"""

LIVE_JOBS_MERGE_SQL = _MERGED_SQL
POSTING_LIFECYCLE_SQL = f"""
WITH p AS (SELECT *, coalesce(is_active, false) AS active,
                  row_number() OVER (PARTITION BY source, source_id ORDER BY ingested_at) AS i FROM ({_POLLS_SQL})),
s AS (SELECT a.*, b.active AS before, b.i IS NOT NULL AND (a.salary_min IS DISTINCT FROM b.salary_min
                                                           OR a.salary_max IS DISTINCT FROM b.salary_max) AS repriced
      FROM p a LEFT JOIN p b ON a.source = b.source AND a.source_id = b.source_id AND a.i = b.i + 1),
g AS (SELECT source, source_id, count(*) AS polls, min(ingested_at) AS first_seen, max(ingested_at) AS last_seen,
             arg_max(active, i) AS is_open, max(CASE WHEN active THEN i ELSE 0 END) AS last_active,
             count(*) FILTER (WHERE active AND NOT before) AS reopenings,
             count(*) FILTER (WHERE repriced) AS salary_changes FROM s GROUP BY source, source_id)
SELECT g.source, g.source_id, g.polls, first_seen, last_seen, is_open, p.ingested_at AS closed_at, reopenings,
       date_diff('microsecond', first_seen, coalesce(p.ingested_at, last_seen)) / 86.4e9 AS days_listed, salary_changes
FROM g LEFT JOIN p ON p.source = g.source AND p.source_id = g.source_id AND p.i = g.last_active + 1
"""
LIVE_SKILL_COUNTERS_SQL = _COUNTERS_SQL
HOURLY_SKILL_COUNTS_SQL = f"""
SELECT hour AS window_start, hour + INTERVAL 1 HOUR AS window_end, skill, rows AS postings FROM ({_hours_sql(True)})
"""
TRAILING_POSTING_COUNTS_SQL = f"""
WITH d AS (SELECT date_trunc('day', ingested_at) AS day, source, source_id, count(*) AS polls,
                  max(CAST(is_active AS INTEGER)) AS any_active FROM ({_POLLS_SQL}) GROUP BY ALL),
w AS (SELECT day - k * INTERVAL 1 DAY AS window_start, source, source_id, polls, any_active
      FROM d, range(0, 7) t(k)),
p AS (SELECT window_start, source, source_id, sum(polls) AS polls, max(any_active) AS any_active FROM w GROUP BY ALL)
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, source, sum(polls) AS polls, count(*) AS postings,
       count(*) FILTER (WHERE any_active = 1) AS active_postings
FROM p GROUP BY window_start, source
"""
LATE_POSTING_QUARANTINE_SQL = f"""
SELECT DISTINCT source, source_id, ingested_at, posted_date,
       (posted_date IS NULL OR ingested_at > posted_date + INTERVAL 30 DAY) AS late
FROM ({_POLLS_SQL})
"""
LIVE_RETENTION_CLEANUP_SQL = f"""
SELECT source, source_id, ingested_at FROM ({_MERGED_SQL}) WHERE ingested_at >= {_LIVE_AS_OF} - INTERVAL 30 DAY
"""
FEED_HEALTH_STATUS_SQL = f"""
WITH p AS (SELECT {_STAGE_AS_OF} AS t),
a AS (SELECT max(ended_at) FILTER (WHERE stage = 'fetch_jobs' AND status = 'success') AS last_fetch,
             count(*) FILTER (WHERE status = 'failed' AND started_at > p.t - INTERVAL 24 HOUR) AS errors_24h,
             count(*) FILTER (WHERE started_at > p.t - INTERVAL 24 HOUR) AS runs_24h, any_value(p.t) AS t
      FROM ({_STAGES_SQL}) s, p WHERE started_at <= p.t)
SELECT last_fetch, (epoch_us(t) - epoch_us(last_fetch)) / 3.6e9 AS freshness_hours,
       CASE WHEN (epoch_us(t) - epoch_us(last_fetch)) / 3.6e9 < 2 THEN 'healthy'
            WHEN (epoch_us(t) - epoch_us(last_fetch)) / 3.6e9 < 6 THEN 'warning' ELSE 'error' END AS status,
       errors_24h, runs_24h
FROM a
"""
RETRAIN_DUE_CHECK_SQL = f"""
WITH p AS (SELECT {_STAGE_AS_OF} AS t),
lt AS (SELECT max(ended_at) AS last_train FROM ({_STAGES_SQL}) s, p
       WHERE stage = 'train_models' AND status = 'success' AND started_at <= p.t),
n AS (SELECT count(*) AS new_rows FROM ({_POLLS_SQL}) x, lt, p
      WHERE ingested_at <= p.t AND (lt.last_train IS NULL OR ingested_at > lt.last_train))
SELECT last_train, new_rows,
       CASE WHEN last_train IS NULL THEN 'no_model' WHEN p.t - INTERVAL 7 DAY >= last_train THEN 'stale'
            WHEN new_rows >= 500 THEN 'new_data' ELSE 'not_due' END AS reason,
       CASE WHEN last_train IS NULL THEN 'no_model' WHEN p.t - INTERVAL 7 DAY >= last_train THEN 'stale'
            WHEN new_rows >= 500 THEN 'new_data' ELSE 'not_due' END <> 'not_due' AS due
FROM lt, n, p
"""
INGESTION_STATS_SQL = f"""
WITH m AS ({_MERGED_SQL}), k AS ({_COUNTERS_SQL}), p AS (SELECT {_LIVE_AS_OF} AS t)
SELECT 'all' AS scope, CAST(NULL AS VARCHAR) AS source, count(*) AS total_jobs,
       count(*) FILTER (WHERE is_active) AS active_jobs,
       count(*) FILTER (WHERE ingested_at >= p.t - INTERVAL 24 HOUR) AS recent_jobs_24h,
       (SELECT count(*) FROM k) AS total_skills, (SELECT count(*) FILTER (WHERE is_trending) FROM k) AS trending_skills
FROM m, p
UNION ALL
SELECT 'source', source, count(*), count(*) FILTER (WHERE is_active),
       count(*) FILTER (WHERE ingested_at >= p.t - INTERVAL 24 HOUR), NULL, NULL
FROM m, p GROUP BY source
"""
RECENT_LIVE_JOBS_SQL = f"""
WITH m AS ({_MERGED_SQL}), p AS (SELECT {_LIVE_AS_OF} AS t)
SELECT CAST(row_number() OVER (ORDER BY ingested_at DESC, source, source_id) AS INTEGER) AS rank, source, source_id,
       title, company, location, ingested_at
FROM m, p WHERE ingested_at >= p.t - INTERVAL 24 HOUR AND ingested_at <= p.t ORDER BY rank LIMIT 50
"""
_WEEK_SQL = f"""
SELECT m.* FROM ({_MERGED_SQL}) m, (SELECT {_LIVE_AS_OF} AS t) p WHERE is_active AND ingested_at >= p.t - INTERVAL 7 DAY
"""
TOP_HIRING_COMPANIES_SQL = f"""
WITH w AS ({_WEEK_SQL}),
c AS (SELECT 'location' AS dimension, location AS value, count(*) AS postings FROM w GROUP BY 2
      UNION ALL SELECT 'company', company, count(*) FROM w GROUP BY 2)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY postings DESC, value ASC NULLS FIRST)
       AS INTEGER) AS rank, value, postings
FROM c QUALIFY rank <= 10
"""
RECENT_SALARY_INSIGHT_SQL = f"""
SELECT avg(salary_min) AS avg_salary_min, avg(salary_max) AS avg_salary_max, count(*) AS postings
FROM ({_WEEK_SQL}) WHERE salary_min > 0
"""


def _rules_sql(x: str, rules) -> str:
    whens = " ".join("WHEN " + " OR ".join(f"contains(lower({x}), '{n}')" for n in ns) + f" THEN '{label}'"
                     for label, ns in rules)
    return f"CASE {whens} ELSE 'Other' END"


LIVE_JOBS_WEEKLY_LOAD_SQL = f"""
SELECT source || ':' || source_id AS job_id, source_id AS external_id, source, title, company, location, description,
       coalesce(array_to_string(skills, ', '), '') AS requirements, CAST(salary_min AS DOUBLE) AS salary_min,
       CAST(salary_max AS DOUBLE) AS salary_max, coalesce(currency, 'INR') AS currency,
       {_rules_sql("title", dims.LIVE_JOB_CATEGORY_RULES)} AS category, posted_date, ingested_at AS scraped_at, url,
       coalesce(job_type, 'full_time') AS job_type, coalesce(experience_required, '') AS experience_level
FROM ({_WEEK_SQL})
"""
LIVE_SKILLS_WEEKLY_LOAD_SQL = f"""
SELECT skill_name, {_rules_sql("skill_name", dims.LIVE_SKILL_CATEGORY_RULES)} AS skill_category, demand_count,
       total_mentions, last_seen, is_trending
FROM ({_COUNTERS_SQL}) WHERE last_seen >= {_LIVE_AS_OF} - INTERVAL 7 DAY
"""
SKILL_EXTRACTION_METRICS_SQL = f"""
WITH s AS (
  SELECT source, source_id,
         list_distinct(list_filter({landing._sql_text_list(sorted({d.lower() for d in dims.SKILL_DICTIONARY}))},
                       lambda d: contains(lower(coalesce(description, '')), d))) AS p,
         list_distinct(list_filter(list_transform(coalesce(skills, []),
                       lambda x: lower(regexp_replace(x, '^\\s+|\\s+$', '', 'g'))), lambda x: x <> '')) AS t
  FROM ({_MERGED_SQL})),
m AS (SELECT source, source_id, CAST(len(list_intersect(p, t)) AS INTEGER) AS tp,
             CASE WHEN len(p) > 0 THEN len(list_intersect(p, t)) / len(p) END AS precision,
             CASE WHEN len(t) > 0 THEN len(list_intersect(p, t)) / len(t) END AS recall
      FROM s WHERE len(p) > 0 OR len(t) > 0)
SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM m
"""
STAGE_RUN_SUMMARY_SQL = f"""
SELECT stage, count(*) AS runs, count(*) FILTER (WHERE status = 'failed') AS failures,
       count(*) FILTER (WHERE status IS NULL) AS unknown,
       count(*) FILTER (WHERE status = 'success') / count(*) AS success_rate,
       avg((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS avg_seconds,
       coalesce(sum(rows_in), 0) AS rows_in, coalesce(sum(rows_out), 0) AS rows_out,
       max(ended_at) FILTER (WHERE status = 'success') AS last_success
FROM ({_STAGES_SQL}) GROUP BY stage
"""
BLENDED_JOB_FEED_SQL = f"""
WITH a AS (
  SELECT 1 AS src, 'live' AS origin, source_id AS id, title, company, location, ingested_at AS ts
  FROM ({_MERGED_SQL}) WHERE is_active AND (contains(lower(title), 'data') OR contains(lower(title), 'engineer'))
  UNION ALL
  SELECT 2, 'warehouse', job_id, title, company, location, scraped_at FROM ({landing.RAW_JOBS_SQL})
  WHERE contains(lower(title), 'data engineer')),
b AS (SELECT * FROM a QUALIFY row_number() OVER (
        PARTITION BY lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')),
                     lower(regexp_replace(company, '^\\s+|\\s+$', '', 'g'))
        ORDER BY src, ts DESC, id) = 1)
SELECT CAST(row_number() OVER (ORDER BY src, ts DESC, id) AS INTEGER) AS rank, origin, id, title, company, location
FROM b ORDER BY rank LIMIT 10
"""

LIVE_SALARY_FALLBACK_SQL = f"""
WITH history AS (SELECT *, {salaries.ROLE_CATEGORY_SQL} AS role, nullif(lower(regexp_replace(company, '^\\s+|\\s+$', '', 'g')), '') AS firm
                 FROM ({landing.RAW_JOBS_SQL})),
company AS (SELECT role, firm, avg(salary_min) AS low, coalesce(avg(salary_max), 1.2 * avg(salary_min)) AS high
            FROM history WHERE salary_min > 10000 AND firm IS NOT NULL GROUP BY ALL),
roles AS (SELECT role, avg(salary_min) AS low, avg(salary_max) AS high FROM history
          WHERE salary_min > 0 AND salary_max > 0 GROUP BY ALL),
live AS (SELECT *, {salaries.ROLE_CATEGORY_SQL} AS role, lower(regexp_replace(company, '^\\s+|\\s+$', '', 'g')) AS firm,
                coalesce(salary_min, 0) != 0 AS posted FROM ({_MERGED_SQL}) WHERE is_active)
SELECT source, source_id, live.role AS role_category,
       CASE WHEN posted THEN salary_min ELSE coalesce(company.low, roles.low, 500000) END AS salary_min,
       CASE WHEN posted THEN salary_max WHEN company.low IS NOT NULL THEN company.high ELSE coalesce(roles.high, 900000) END
         AS salary_max,
       CASE WHEN posted THEN 'posted' WHEN company.low IS NOT NULL THEN 'company' WHEN roles.low IS NOT NULL THEN 'role'
            ELSE 'default' END AS salary_source
FROM live LEFT JOIN company ON live.role = company.role AND live.firm = company.firm LEFT JOIN roles ON live.role = roles.role
"""
