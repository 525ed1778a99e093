"""Queries that maintain a table or a file leave it behind, and running them again changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentlake.plans import gold, live, quality, salaries
from talentlake.sources import landing
from talentlake.sources.sinks import TableStore
from talentlake.streaming.live import LiveRun, live_jobs_merge_table
from tests.oracle import rows_of_spark

WRITERS = [
    (gold.skill_frequency, "skill_frequency"), (gold.role_skill_matrix, "role_skill_matrix"),
    (salaries.salary_imputation, "raw_jobs"), (salaries.dedupe_postings, "raw_jobs"),
    (salaries.clean_all_jobs, "raw_jobs"), (live.live_jobs_weekly_load, "raw_jobs_live"),
    (live.live_skills_weekly_load, "raw_skills_live"), (live.live_retention_cleanup, "live_jobs"),
]


@pytest.mark.parametrize("query,table", WRITERS, ids=[q.__name__ for q, _ in WRITERS])
def test_tables_are_written_and_reruns_change_nothing(spark, tiny, tmp_path, query, table):
    store = TableStore(spark, str(tmp_path))
    first = query(spark, tiny, store=store)
    assert rows_of_spark(store.read(table).select(first.columns)) == rows_of_spark(first)
    assert rows_of_spark(query(spark, tiny, store=store)) == rows_of_spark(first)
    assert store.versions(table) == [0, 1]


def test_retention_rewrites_the_stage_records(spark, tiny, tmp_path):
    store = TableStore(spark, str(tmp_path))
    live.live_retention_cleanup(spark, tiny, store=store)
    assert store.read("stage_runs").count() == live.retained_stage_runs(spark, tiny).count()


def test_dashboard_is_computed_once_an_hour(spark, tiny, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for as_of, tables in (("2026-01-01 10:05:00", 1), ("2026-01-01 10:55:00", 1), ("2026-01-01 11:00:00", 2)):
        live.top_hiring_companies(spark, tiny, as_of=as_of, store=store)
        assert len(store.versions("top_10_hiring_companies")) == tables


def test_training_stops_without_two_labels(spark):
    with pytest.raises(RuntimeError):
        quality.require_labels(spark.createDataFrame([("one",)], "label string"))


def test_landed_keys_are_declared_non_null(spark, tiny):
    assert not landing.land_job_documents(spark, tiny).schema["job_id"].nullable


def test_new_checkpoint_on_an_old_table_loses_no_postings(spark, tiny, tmp_path):
    polls = landing.live_postings(spark, tiny)
    middle = polls.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    parts = [polls.where(F.col("ingested_at") <= middle), polls.where(F.col("ingested_at") > middle)]
    store = TableStore(spark, str(tmp_path / "tables"))
    for i, part in enumerate(parts):
        part.write.parquet(str(tmp_path / f"landing{i}"))
        merged = live_jobs_merge_table(spark, str(tmp_path / f"landing{i}"), LiveRun(store, str(tmp_path / f"checkpoint{i}")))
    assert merged.count() == live.merged_live_postings(spark, tiny).count()
