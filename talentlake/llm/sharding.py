"""Stable placement of documents into shards by jump consistent hashing.

The key and the number of shards alone decide where a row goes: there is no ring
table to keep, and appending a shard moves rows only into the new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from talentlake.llm.tables import documents, stored

CELL_ROWS = 1_000_000


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each unsigned 64-bit key: jump ahead until the next jump leaves the range.

    A row's jumps do not depend on ``shards``, so one more shard only adds a last jump.
    """
    state, shard, ahead = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        ahead[moving] = np.minimum((shard[moving] + 1) * (2.0**31 / chance), shards).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number from 0 for a key column; every null key goes to one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def shard(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for h in hashes:
            yield pd.Series(jump_shards(h.to_numpy(np.int64).view(np.uint64), shards), dtype="int32")

    return shard(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                  cell_rows: int = CELL_ROWS) -> DataFrame:
    """Place every row: (doc_id, size, text_crc32, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 bytes plus 16 for the record's head (null text: 16, and the
    checksum of no bytes, 0). ``slot`` numbers a shard's rows from 0 without gaps. ``grown_shard``
    is the placement after one more shard is appended. Repeated rows each get a slot of their own;
    equal and null keys share a shard. Other columns are not read.

    Slots need no task that sees a whole shard: rows are numbered within cells of about
    ``cell_rows`` rows, and the cells' counts give where each cell begins.
    """
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 16
    rows = docs.select(F.col(key).alias("doc_id"), size.alias("size"),
                       F.coalesce(F.crc32(F.col(text).cast("binary")), F.lit(0)).cast("long").alias("text_crc32"))
    cells = docs.count() // (cell_rows * shards) + 4
    placed = stored(rows.select("*", shard_of(F.col("doc_id"), shards).alias("shard"),
                         shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
                         F.pmod(F.xxhash64("text_crc32", "doc_id", "size"), F.lit(cells)).alias("_cell")), "shards")
    counts = placed.groupBy("shard", "_cell").count()
    before = Window.partitionBy("shard").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("shard", "_cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))
    order = Window.partitionBy("shard", "_cell").orderBy("doc_id", "text_crc32", "size")
    return (placed.withColumn("_place", F.row_number().over(order) - 1).join(begins, ["shard", "_cell"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_begin") + F.col("_place")).alias("slot"),
                    "grown_shard"))


def sharded_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards, ready to be written shard by shard in slot order."""
    return assign_shards(documents(spark, data_dir), shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
