"""Exact and approximate quantiles per group.

* ``lower_median``: the smallest value m with at least half of the values <= m
  (``percentile_disc(0.5)``).
* ``interpolated``: linear interpolation at position p*(n-1) (``percentile``).
* ``approx``: ``percentile_approx`` (a mergeable sketch; any group size).

The exact aggregates keep a count per distinct value and merge partial buffers
map-side, so a hot group costs its number of distinct values, not its rows. For
groups with an unbounded number of distinct values use ``by_rank``, which is exact
at any size, or ``approx``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.session import checkpoint_root


def lower_median(c: str) -> Column:
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)")


def interpolated(c, p) -> Column:
    return F.percentile(F.col(c) if isinstance(c, str) else c, p)


def approx(c, p, accuracy: int = 10000) -> Column:
    return F.percentile_approx(F.col(c) if isinstance(c, str) else c, p, accuracy)


def by_rank(rows: DataFrame, groups: Sequence[str], value: str, fractions: Sequence[float],
            interpolate: bool = False) -> DataFrame:
    """(groups..., size, quantiles): exact quantiles of each group's non-null values, in the order of ``fractions``.

    Like :func:`lower_median` (the smallest value with at least that share of all values up to it) or,
    with ``interpolate``, like :func:`interpolated`. Counts of distinct values are dealt out by range and
    summed up per task, so no group has to fit in one. Groups have no null keys.
    """
    checkpoint_root(rows.sparkSession)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("_n"))
    ordered = counts.repartitionByRange(*groups, value).sortWithinPartitions(*groups, value)
    placed = ordered.withColumn("_row", F.monotonically_increasing_id()).checkpoint().withColumn(
        "_task", F.shiftright("_row", 33))
    whole = Window.partitionBy(*groups)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy(*groups, "_task").agg(F.sum("_n").alias("_sum")).select(
        *groups, "_task", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"),
        F.sum("_sum").over(whole).alias("size"))
    upto = F.col("_before") + F.sum("_n").over(Window.partitionBy(*groups, "_task").orderBy(value))
    ranked = placed.join(tasks, [*groups, "_task"]).withColumn("_upto", upto)

    def at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.col(value)))

    picks = []
    for p in fractions:
        place = (F.col("size") - 1) * p if interpolate else F.greatest(F.ceil(F.col("size") * p) - 1, F.lit(0))
        picks.append(F.struct(at(F.floor(place)).alias("low"), at(F.ceil(place)).alias("high"),
                              F.first(place - F.floor(place)).alias("part")))
    found = ranked.groupBy(*groups).agg(F.first("size").alias("size"), F.array(*picks).alias("_picks"))
    return found.select(*groups, "size", F.transform(
        "_picks", lambda x: x["low"] + (x["high"] - x["low"]) * x["part"]).alias("quantiles"))
