"""Numbering of rows in a total order, without a task that sees a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentlake.llm.tables import stored


def numbered(rows: DataFrame, group: str, order: list[str | Column], name: str) -> DataFrame:
    """``rows`` with ``position``, from 0 without gaps within ``group``, and ``size``, the group's rows.

    Rows are dealt out by range of the whole order, so one large group spreads over many tasks. Each
    task's rows follow each other; only the number of a group's rows per task is summed up. ``group``
    holds no nulls. Rows that are equal in the whole order may trade places.
    """
    ordered = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    placed = stored(ordered.withColumn("_row", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("_task", F.shiftright("_row", 33))
    parts = placed.groupBy(group, "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(group)
    before = F.coalesce(F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(group, "_task", (before - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("size"))
    return (placed.join(parts, [group, "_task"]).withColumn("position", F.col("_row") + F.col("_shift"))
            .drop("_row", "_task", "_shift"))
