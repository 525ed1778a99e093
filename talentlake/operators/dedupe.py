"""Keep one row per key.

``newest_per_key`` uses ``max_by`` in a grouped aggregate instead of a
``row_number`` window: the aggregate is computed partially on every task before
the shuffle, so a key repeated millions of times (a hot company or feed) costs
one row per task, never a whole partition sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep_null_keys: bool = True) -> DataFrame:
    """One row per non-null key: the row with the largest ``order`` tuple (ties broken by later fields).

    Rows with a null key column are kept as they are when ``keep_null_keys``.
    """
    cols = df.columns
    any_null = None
    for k in keys:
        cond = F.col(k).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    keyed = df.where(~any_null)
    winners = keyed.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_row")
    ).select("_row.*")
    if keep_null_keys:
        return winners.unionByName(df.where(any_null))
    return winners
