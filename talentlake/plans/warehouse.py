"""Warehouse pipelines: the daily bronze → silver → gold refresh and the incremental posting sync.

Each stage writes its table as a new committed version in a ``TableStore``
(whole or not at all) and the next stage reads the written table, so the
lineage of every stage is cut at a durable table in the shared checkpoint
folder: a lost executor recomputes one stage, never the whole chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions.dims import SKILL_DICTIONARY
from talentlake.plans import gold, quality, silver
from talentlake.session import scratch_path
from talentlake.sources import landing
from talentlake.sources.sinks import TableStore

RAW_TABLES = ("raw_jobs", "raw_skills", "raw_resumes")


# ---------------------------------------------------------------- incremental sync

def sync_postings(store: TableStore, docs: DataFrame, dictionary: Sequence[str] = SKILL_DICTIONARY) -> dict:
    """Upsert job documents landed after the stored high-water mark into ``raw_jobs`` by job_id.

    Returns the new state. A sync that finds nothing new writes nothing, so
    running it again changes nothing; a sync that dies mid-write leaves the
    previous version and high-water mark in place and is simply rerun.
    """
    spark = docs.sparkSession
    hw = None
    if store.exists("sync_state"):
        hw = store.read("sync_state").agg(F.max("high_water")).first()[0]
    new_docs = docs if hw is None else docs.where(F.col("inserted_at") > F.lit(hw))
    top = new_docs.agg(F.max("inserted_at")).first()[0]
    if top is None:
        return {"high_water": hw, "version": store.current("raw_jobs")}
    version = store.upsert("raw_jobs", landing.flatten_job_documents(new_docs, dictionary), ["job_id"])
    store.replace("sync_state", spark.createDataFrame([(top, version)], "high_water timestamp, raw_jobs_version int"))
    return {"high_water": top, "version": version}


def incremental_job_sync(spark: SparkSession, data_dir: str, high_water=None,
                         dictionary: Sequence[str] = SKILL_DICTIONARY, store: TableStore | None = None) -> DataFrame:
    """Raw postings after an initial load up to ``high_water`` and one incremental sync of the rest.

    ``high_water`` defaults to the approximate median landing time, so both the
    initial load and the sync have work to do.
    """
    docs = landing.job_documents(spark, data_dir)
    if high_water is None:
        high_water = docs.agg(F.percentile_approx("inserted_at", 0.5)).first()[0]
    store = store or TableStore(spark, scratch_path(spark, "incremental-sync"))
    initial = docs.where(F.col("inserted_at") <= F.lit(high_water))
    store.replace("raw_jobs", landing.flatten_job_documents(initial, dictionary))
    store.replace("sync_state", spark.createDataFrame([(high_water, store.current("raw_jobs"))],
                                                      "high_water timestamp, raw_jobs_version int"))
    sync_postings(store, docs, dictionary)
    return store.read("raw_jobs")


# ---------------------------------------------------------------- daily refresh

class LoadValidationError(RuntimeError):
    pass


def daily_refresh(spark: SparkSession, data_dir: str, store: TableStore, as_of=None,
                  dictionary: Sequence[str] = SKILL_DICTIONARY) -> DataFrame:
    """Land → validate → silver → gold; returns (table_name, row_count) of every written table."""
    if as_of is None:
        as_of = landing.default_as_of(spark, data_dir)
    try:
        quality.require_loaded(quality.load_count_validation(spark, data_dir, store, dictionary))
    except RuntimeError as exc:
        raise LoadValidationError(str(exc)) from exc
    store.replace("jobs_cleaned", silver.clean_jobs(store.read("raw_jobs"), as_of))
    store.replace("skills_standardized", silver.standardize_skills(store.read("raw_skills"), as_of))
    store.replace("resumes_parsed", silver.parse_resumes(store.read("raw_resumes")))
    store.replace("job_market_trends", gold.market_trends(store.read("jobs_cleaned"), as_of))
    store.replace("skill_demand_forecast", gold.demand_forecast(
        store.read("jobs_cleaned"), store.read("skills_standardized"), as_of))
    names = list(RAW_TABLES) + ["jobs_cleaned", "skills_standardized", "resumes_parsed", "job_market_trends",
                                "skill_demand_forecast"]
    counts = [(n, store.read(n).count()) for n in names]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def daily_warehouse_refresh(spark: SparkSession, data_dir: str, as_of=None,
                            dictionary: Sequence[str] = SKILL_DICTIONARY, store: TableStore | None = None
                            ) -> DataFrame:
    """Run the daily batch into a fresh table store and report what each written table holds."""
    store = store or TableStore(spark, scratch_path(spark, "warehouse"))
    return daily_refresh(spark, data_dir, store, as_of, dictionary)


# ---------------------------------------------------------------- the same queries in DuckDB SQL, used as checks

INCREMENTAL_JOB_SYNC_SQL = landing.RAW_JOBS_SQL

DAILY_WAREHOUSE_REFRESH_SQL = f"""
SELECT 'raw_jobs' AS table_name, (SELECT count(*) FROM ({landing.RAW_JOBS_SQL})) AS row_count
UNION ALL SELECT 'raw_skills', (SELECT count(*) FROM ({landing.RAW_SKILLS_SQL}))
UNION ALL SELECT 'raw_resumes', (SELECT count(*) FROM ({landing.RAW_RESUMES_SQL}))
UNION ALL SELECT 'jobs_cleaned', (SELECT count(*) FROM ({silver.JOBS_CLEANED_SQL}))
UNION ALL SELECT 'skills_standardized', (SELECT count(*) FROM ({silver.SKILLS_STANDARDIZED_SQL}))
UNION ALL SELECT 'resumes_parsed', (SELECT count(*) FROM ({silver.RESUMES_PARSED_SQL}))
UNION ALL SELECT 'job_market_trends', (SELECT count(*) FROM ({gold.JOB_MARKET_TRENDS_SQL}))
UNION ALL SELECT 'skill_demand_forecast', (SELECT count(*) FROM ({gold.SKILL_DEMAND_FORECAST_SQL}))
"""
