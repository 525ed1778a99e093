"""Access to the input tables of a data folder (one parquet file or folder per table)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.session import prepare


def read_table(spark: SparkSession, data_dir: str, name: str, text_heavy: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    ``text_heavy`` tables (long documents processed row by row) are spread over all cores.
    """
    prepare(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if text_heavy else df


SPREAD_MAX_BYTES = 1 << 30


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a DataFrame (file sizes for a scan); no job runs."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread(df: DataFrame, max_bytes: int = SPREAD_MAX_BYTES) -> DataFrame:
    """Give a small, under-partitioned input one partition per core before per-row work.

    A table stored as a single file with one row group is scanned by one task,
    so regex and text work on it would run on one core. Only inputs smaller than
    ``max_bytes`` are redistributed: a large table already arrives in many splits,
    and shuffling it just to add tasks would cost more than it saves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores and estimated_bytes(df) <= max_bytes:
        return df.repartition(cores)
    return df


def latest_time(df: DataFrame, column: str) -> _dt.datetime:
    """Largest value of a timestamp column, as a literal for later filters.

    Queries that take an ``as_of`` default it to the newest timestamp of their
    main table, so reruns over the same data give the same answer. A literal
    (rather than a scalar subquery) keeps the later time filters pushable to
    the parquet scan and to partition pruning.
    """
    value = df.agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError(f"column {column} has no values to derive as_of from")
    return value


def as_of_column(as_of) -> Column:
    """``as_of`` (datetime or ISO text) as a timestamp literal column."""
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of).cast("timestamp")
