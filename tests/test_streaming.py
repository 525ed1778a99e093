"""Streaming jobs give the batch answer regardless of file order, restarts and replays."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from talentlake.plans import live as live_plans
from talentlake.streaming import live
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The sf0.01 polls split into five files written in shuffled order, plus the batch answer's input."""
    polls = spark.read.parquet(os.path.join(sf001, "live_postings.parquet"))
    folder = tempfile.mkdtemp(prefix="landing-")
    parts = polls.withColumn("_p", (F.abs(F.xxhash64("source_id", "ingested_at")) % 5).cast("int"))
    staging = tempfile.mkdtemp(prefix="landing-parts-")
    for i in (3, 0, 4, 1, 2):
        parts.where(F.col("_p") == i).drop("_p").coalesce(1).write.parquet(os.path.join(staging, f"part{i}"))
    _stage(folder, _files(staging))
    return folder, polls


def _files(folder):
    out = []
    for root, _, names in os.walk(folder):
        out += [os.path.join(root, n) for n in names if n.endswith(".parquet")]
    return sorted(out)


def _stage(folder, files):
    """A landing folder holding hard links to ``files`` (so later files can be added)."""
    for i, f in enumerate(files):
        os.link(f, os.path.join(folder, f"f{i:03d}-{os.path.basename(f)}"))


def test_merge_equals_batch_across_restart_and_replay(spark, landing):
    src, polls = landing
    files = _files(src)
    land = tempfile.mkdtemp(prefix="stream-in-")
    run = live.LiveRun.create(spark, tempfile.mkdtemp(prefix="live-run-"))
    _stage(land, files[:2])
    live.run_live_jobs_merge(spark, land, run, max_files_per_trigger=1)
    first = run.store.current("live_jobs")
    # restart on the same checkpoint after more files landed, one of them a replay of an earlier file
    for i, f in enumerate(files[2:] + files[:1]):
        os.link(f, os.path.join(land, f"g{i:03d}-{os.path.basename(f)}"))
    live.run_live_jobs_merge(spark, land, run, max_files_per_trigger=1)
    assert run.store.current("live_jobs") > first
    expected = live.latest_polls(polls.dropDuplicates(live.POLL))
    assert rows_of_spark(run.store.read("live_jobs").select(*expected.columns)) == rows_of_spark(expected)


def test_replayed_batch_is_a_no_op(spark, landing):
    src, polls = landing
    run = live.LiveRun.create(spark, tempfile.mkdtemp(prefix="live-run-"))
    batch = polls.limit(50)
    live.merge_batch(run.store, "live_jobs", batch, 0)
    v = run.store.current("live_jobs")
    live.merge_batch(run.store, "live_jobs", batch, 0)
    assert run.store.current("live_jobs") == v


def test_counters_and_windows_equal_batch(spark, landing, sf001):
    src, polls = landing
    kw = {"max_files_per_trigger": 2}
    got = live.live_skill_counters_table(spark, src, **kw)
    assert rows_of_spark(got) == rows_of_spark(live_plans.skill_counters(spark, sf001).select(*got.columns))
    hourly = live.hourly_skill_counts_table(spark, src, **kw)
    batch_hours = live.hourly_counts_from_hours(live.hour_counts(polls.dropDuplicates(live.POLL), lower=True))
    assert rows_of_spark(hourly) == rows_of_spark(batch_hours)
    trailing = live.trailing_posting_counts_table(spark, src, **kw)
    batch_trailing = live.trailing_from_days(live.feed_days(polls.dropDuplicates(live.POLL)))
    assert rows_of_spark(trailing) == rows_of_spark(batch_trailing)


def _forget_last_batch(checkpoint):
    """A copy of a checkpoint as a stop between the table's commit and the checkpoint's would have left it."""
    copy = tempfile.mkdtemp(prefix="stopped-")
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    shutil.copytree(checkpoint, copy, dirs_exist_ok=True, ignore=lambda folder, names: [
        n for n in names if folder == commits and n.strip(".").split(".")[0] == str(last)])
    return copy


@pytest.mark.parametrize("job", ["live_skill_counters_table", "hourly_skill_counts_table", "trailing_posting_counts_table",
                                 "late_posting_quarantine_table", "live_jobs_merge_table"])
def test_restart_after_a_stop_between_table_and_checkpoint(spark, landing, job):
    src, _ = landing
    files = _files(src)
    land = tempfile.mkdtemp(prefix="stream-in-")
    _stage(land, files[:3])
    run = live.LiveRun.create(spark, tempfile.mkdtemp(prefix="live-run-"))
    getattr(live, job)(spark, land, run, max_files_per_trigger=1)
    name, = os.listdir(run.checkpoints)
    stopped = live.LiveRun(run.store, tempfile.mkdtemp(prefix="checkpoints-"))
    os.rename(_forget_last_batch(os.path.join(run.checkpoints, name)), os.path.join(stopped.checkpoints, name))
    for i, f in enumerate(files[3:]):
        os.link(f, os.path.join(land, f"g{i:03d}-{os.path.basename(f)}"))
    again = getattr(live, job)(spark, land, stopped, max_files_per_trigger=1)
    want = getattr(live, job)(spark, src)
    assert rows_of_spark(again.select(*want.columns)) == rows_of_spark(want)
    # A new checkpoint over the old tables reads every poll again and changes nothing.
    fresh = live.LiveRun(run.store, tempfile.mkdtemp(prefix="checkpoints-"))
    assert rows_of_spark(getattr(live, job)(spark, land, fresh).select(*want.columns)) == rows_of_spark(want)


def test_a_merge_leaves_other_buckets_in_place(spark, landing):
    _, polls = landing
    store = live.LiveRun.create(spark, tempfile.mkdtemp(prefix="live-run-")).store
    live.add_polls(store, "polls", polls, 0)
    before, _ = store._parts("polls")
    one = polls.limit(1).withColumn("ingested_at", F.lit("2030-01-01").cast("timestamp"))
    touched = store.merge("polls", one, live.KEY, live.POLL, lambda p: p.dropDuplicates(live.POLL))
    after, _ = store._parts("polls")
    assert len(touched) == 1 and {b for b in after if after[b] != before[b]} == set(touched)
    assert store.read("polls").count() == polls.dropDuplicates(live.POLL).count() + 1
