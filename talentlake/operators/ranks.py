"""Exact row numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.session import checkpoint_root


def numbered(rows: DataFrame, group: str, order: Sequence[Column], name: str) -> DataFrame:
    """``rows`` with column ``name``: 1, 2, ... in ``order`` within each value of ``group``.

    Rows are dealt out by range and numbered by task, so a group may span many tasks. A window sees
    one row per group and task only. ``group`` holds no nulls.
    """
    checkpoint_root(rows.sparkSession)
    ordered = rows.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    placed = ordered.withColumn("_row", F.monotonically_increasing_id()).checkpoint().withColumn(
        "_task", F.shiftright("_row", 33))
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_n")).select(
        group, "_task", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return placed.join(tasks, [group, "_task"]).select(
        *rows.columns, (F.col("_row") + F.col("_shift")).cast("int").alias(name))
