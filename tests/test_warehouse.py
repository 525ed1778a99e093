"""Laws of the warehouse pipelines: incremental sync = full load, idempotent reruns, validation stops."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from talentlake.plans import quality, warehouse
from talentlake.sources import landing
from talentlake.sources.sinks import TableStore
from tests.oracle import rows_of_spark


@pytest.mark.parametrize("hw", [None, dt.datetime(2000, 1, 1), dt.datetime(2100, 1, 1), "median"])
def test_sync_equals_full_load_for_any_high_water(spark, sf001, hw):
    docs = landing.job_documents(spark, sf001)
    if hw == "median":
        hw = docs.agg(F.percentile_approx("inserted_at", 0.3)).first()[0]
    got = warehouse.incremental_job_sync(spark, sf001, high_water=hw)
    assert rows_of_spark(got) == rows_of_spark(landing.land_job_documents(spark, sf001))


def test_rerun_changes_nothing(spark, sf001):
    store = TableStore(spark, tempfile.mkdtemp(prefix="sync-"))
    docs = landing.job_documents(spark, sf001)
    first = warehouse.sync_postings(store, docs)
    version = store.current("raw_jobs")
    again = warehouse.sync_postings(store, docs)
    assert store.current("raw_jobs") == version
    assert again["high_water"] == first["high_water"]


def test_upsert_replaces_by_key(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="upsert-"))
    store.replace("t", spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int"))
    store.upsert("t", spark.createDataFrame([("b", 20), ("c", 3)], "k string, v int"), ["k"])
    assert sorted(map(tuple, store.read("t").collect())) == [("a", 1), ("b", 20), ("c", 3)]


def test_validation_fails_when_nothing_loaded(spark):
    src = spark.createDataFrame([(1,)], "x int")
    empty = spark.createDataFrame([], "x int")
    report = quality.compare_counts([("raw_jobs", src, empty), ("raw_skills", src, src)])
    rows = {r.table_name: r.status for r in report.collect()}
    assert rows == {"raw_jobs": "failed", "raw_skills": "ok"}
    with pytest.raises(RuntimeError):
        quality.require_loaded(report)
