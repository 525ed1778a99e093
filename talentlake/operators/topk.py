"""Ranked top-k reports.

``top_k`` orders by a total order and keeps the first k rows: Spark plans it as
TakeOrderedAndProject (each task keeps its own k best rows, one task merges
them), so no full sort and no single-partition shuffle of the input. The rank is
numbered on the at most k surviving rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    limited = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return limited.select(F.row_number().over(w).alias(rank_col), *df.columns)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First k rows per group by a total order (row_number within the group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
