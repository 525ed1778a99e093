"""Joins against dimension tables whose size is checked before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentlake.session import checkpoint_root

MAX_BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (the count stops after ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_dimension(facts: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = MAX_BROADCAST_ROWS, derived: bool = False) -> DataFrame:
    """Join a fact table to a dimension: broadcast when the dimension is proven small,
    otherwise a regular shuffled join (which AQE may still convert at run time).

    A ``derived`` dimension (an aggregate of a large table) is checkpointed first, so
    measuring its size and joining it do not compute it twice.
    """
    if derived:
        checkpoint_root(dim.sparkSession)
        dim = dim.checkpoint()
    side = F.broadcast(dim) if is_small(dim, max_rows) else dim
    return facts.join(side, on, how)
