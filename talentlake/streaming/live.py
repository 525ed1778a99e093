"""Live posting polls as Structured Streaming jobs.

Every job reads the landing folder as a file stream with a declared schema and
hands each micro-batch to ``foreachBatch``, which merges it into a bucketed
table (see ``sources.sinks.TableStore``). Polls may land in any order of
``ingested_at``, late by any time, and every one of them counts once.

A poll is known by its feed, posting id and poll time, and merging it again
changes nothing. So a batch may be replayed at any point: after a stop between
table and checkpoint, or by a new checkpoint over old tables. No state is held in
the stream itself; what must be remembered is the table, which retention jobs
keep short.

Counts are derived from the distinct polls bucket by bucket, and only for the
buckets that a batch changed. Every job's result equals the same rule applied to
the whole table as a batch.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.text import ws_trim
from talentlake.operators.dedupe import newest_per_key
from talentlake.session import checkpoint_root, prepare
from talentlake.sources.schemas import LIVE_POSTING_SCHEMA
from talentlake.sources.sinks import TableStore, written

KEY = ["source", "source_id"]
POLL = ["source", "source_id", "ingested_at"]


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def poll_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of live polls from a landing folder (or a single landed file) with the declared schema."""
    prepare(spark)
    reader = spark.readStream.schema(LIVE_POSTING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, landing):
        return reader.parquet(landing)
    parent, leaf = os.path.split(landing.rstrip("/"))
    return reader.option("basePath", parent).parquet(f"{parent}/{leaf[:-1]}[{leaf[-1]}]")


@dataclass
class LiveRun:
    """Where one deployment of the live jobs keeps its tables and checkpoints."""

    store: TableStore
    checkpoints: str

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "LiveRun":
        root = root or os.path.join(checkpoint_root(spark), f"live-{uuid.uuid4().hex}")
        return cls(TableStore(spark, os.path.join(root, "tables")), os.path.join(root, "checkpoints"))


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def _read(spark: SparkSession, run: LiveRun, table: str, shape) -> DataFrame:
    """The job's table, or the shape of an empty one when no batch has landed yet."""
    if run.store.exists(table):
        return run.store.read(table)
    return shape(spark.createDataFrame([], LIVE_POSTING_SCHEMA))


# ---------------------------------------------------------------- merge: latest poll per posting

def latest_polls(polls: DataFrame) -> DataFrame:
    """One row per (source, source_id): the poll with the latest ingested_at (all its columns)."""
    return newest_per_key(polls, KEY, ["ingested_at"], keep_null_keys=False)


def merge_batch(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge the batch into the table of latest polls."""
    store.merge(table, latest_polls(batch), KEY, POLL, latest_polls)


def add_polls(store: TableStore, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge the batch into the table of all distinct polls."""
    store.merge(table, batch, KEY, POLL, lambda polls: polls.dropDuplicates(POLL))


def run_live_jobs_merge(spark: SparkSession, landing: str, run: LiveRun, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    stream = poll_stream(spark, landing, max_files_per_trigger)
    handler = functools.partial(merge_batch, run.store, "live_jobs")
    return _run(stream, handler, os.path.join(run.checkpoints, "live_jobs"), available_now)


def live_jobs_merge_table(spark: SparkSession, landing: str, run: LiveRun | None = None, **kw) -> DataFrame:
    """Run the keyed merge over everything landed so far and return the live jobs table."""
    run = run or LiveRun.create(spark)
    run_live_jobs_merge(spark, landing, run, **kw)
    return _read(spark, run, "live_jobs", latest_polls)


# ---------------------------------------------------------------- per-skill hourly counts

def run_polls(spark: SparkSession, landing: str, run: LiveRun, max_files_per_trigger: int | None = None,
              available_now: bool = True):
    """Keep the table of distinct polls, from which all counts are derived, up to date."""
    polls = poll_stream(spark, landing, max_files_per_trigger).select(*POLL, "skills", "is_active")
    return _run(polls, functools.partial(add_polls, run.store, "polls"), os.path.join(run.checkpoints, "polls"), available_now)


def derived(spark: SparkSession, run: LiveRun, table: str, summarise) -> DataFrame:
    """The partial counts of all polls so far, or an empty table when none has landed yet."""
    if run.store.exists("polls"):
        return run.store.derive(table, "polls", summarise)
    return summarise(spark.createDataFrame([], LIVE_POSTING_SCHEMA), [])


def skill_entries(polls: DataFrame, lower: bool, by: Sequence[str] = ()) -> DataFrame:
    """(skill, ingested_at) per poll and distinct trimmed, non-blank list entry."""
    entries = F.transform(F.col("skills"), lambda x: ws_trim(x))
    if lower:
        entries = F.transform(entries, lambda x: F.lower(x))
    entries = F.array_distinct(F.filter(entries, lambda x: x != ""))
    return polls.select(*by, F.explode(entries).alias("skill"), "ingested_at")


def hour_counts(polls: DataFrame, lower: bool, by: Sequence[str] = ()) -> DataFrame:
    return skill_entries(polls, lower, by).groupBy(*by, "skill", F.date_trunc("hour", "ingested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("ingested_at").alias("last_seen"))


def skill_hours(spark: SparkSession, landing: str, run: LiveRun, lower: bool, **kw) -> DataFrame:
    """(skill, hour) counts of all polls landed so far."""
    run_polls(spark, landing, run, **kw)
    parts = derived(spark, run, "skill_hours_lower" if lower else "skill_hours", lambda p, by: hour_counts(p, lower, by))
    return parts.groupBy("skill", "hour").agg(F.sum("rows").alias("rows"), F.max("last_seen").alias("last_seen"))


def counters_from_hours(hours: DataFrame, trending_above: int = 5) -> DataFrame:
    """Running per-skill counters from (skill, hour) counts."""
    agg = hours.groupBy(F.col("skill").alias("skill_name")).agg(
        F.sum("rows").alias("total_mentions"),
        F.max_by("rows", "hour").alias("demand_count"),
        F.max("last_seen").alias("last_seen"),
    )
    return agg.select("skill_name", "total_mentions", "demand_count", "last_seen",
                      (F.col("demand_count") > trending_above).alias("is_trending"))


def live_skill_counters_table(spark: SparkSession, landing: str, run: LiveRun | None = None, **kw) -> DataFrame:
    run = run or LiveRun.create(spark)
    counters = counters_from_hours(skill_hours(spark, landing, run, lower=False, **kw))
    return written(spark, "live_skills", counters, run.store, keys=["skill_name"])


def hourly_counts_from_hours(hours: DataFrame) -> DataFrame:
    return hours.select(F.col("hour").alias("window_start"),
                        (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "skill", F.col("rows").alias("postings"))


def hourly_skill_counts_table(spark: SparkSession, landing: str, run: LiveRun | None = None, **kw) -> DataFrame:
    run = run or LiveRun.create(spark)
    return hourly_counts_from_hours(skill_hours(spark, landing, run, lower=True, **kw))


# ---------------------------------------------------------------- trailing seven-day windows per feed

def feed_days(polls: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(day, source, source_id) → polls and whether any poll was active. All polls of a posting lie in one bucket."""
    return polls.groupBy(*by, F.date_trunc("day", "ingested_at").alias("day"), "source", "source_id").agg(
        F.count(F.lit(1)).alias("polls"), F.max(F.col("is_active").cast("int")).alias("any_active"))


def trailing_from_days(days: DataFrame, size_days: int = 7) -> DataFrame:
    """Windows [d, d + size) for every midnight d: each day row joins the ``size`` windows containing it."""
    offsets = F.sequence(F.lit(0), F.lit(size_days - 1))
    spread = days.select("*", F.explode(offsets).alias("k")).withColumn(
        "window_start", F.col("day") - F.make_interval(days=F.col("k")))
    per = spread.groupBy("window_start", "source", "source_id").agg(
        F.sum("polls").alias("polls"), F.max("any_active").alias("any_active"))
    return per.groupBy("window_start", "source").agg(
        F.sum("polls").alias("polls"), F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("any_active") == 1).alias("active_postings"),
    ).select("window_start", (F.col("window_start") + F.make_interval(days=F.lit(size_days))).alias("window_end"),
             "source", "polls", "postings", "active_postings")


def trailing_posting_counts_table(spark: SparkSession, landing: str, run: LiveRun | None = None, **kw) -> DataFrame:
    run = run or LiveRun.create(spark)
    run_polls(spark, landing, run, **kw)
    return trailing_from_days(derived(spark, run, "feed_days", feed_days))


# ---------------------------------------------------------------- late polls to quarantine

def flag_late(polls: DataFrame, late_after_days: int = 30) -> DataFrame:
    limit = F.col("posted_date") + F.make_interval(days=F.lit(late_after_days))
    return polls.withColumn("late", F.col("posted_date").isNull() | (F.col("ingested_at") > limit))


def route_batch(store: TableStore, late_after_days: int, batch: DataFrame, batch_id: int) -> None:
    """Late polls → the quarantine table; on-time polls → their own table and the on-time live jobs."""
    flagged = flag_late(batch, late_after_days)
    add_polls(store, "quarantine", flagged.where("late"), batch_id)
    add_polls(store, "on_time", flagged.where("NOT late"), batch_id)
    merge_batch(store, "live_jobs_on_time", flagged.where("NOT late").drop("late"), batch_id)


def late_posting_quarantine_table(spark: SparkSession, landing: str, run: LiveRun | None = None,
                                  late_after_days: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    run = run or LiveRun.create(spark)
    _run(poll_stream(spark, landing, max_files_per_trigger), functools.partial(route_batch, run.store, late_after_days),
         os.path.join(run.checkpoints, "quarantine"))
    late, on_time = (_read(spark, run, t, flag_late).select("source", "source_id", "ingested_at", "posted_date", "late")
                     for t in ("quarantine", "on_time"))
    return late.unionByName(on_time)
