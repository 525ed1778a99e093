"""Find content that a smaller document id already holds, without gathering equal content in one task."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.llm.tables import stored

_LATER, _UNSURE, _LAST = 0, 1, 2


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass over rows sorted by (key, doc_id, place) and compare each document with its key's first one.

    The partition's first key may have begun in the partition before, so its first document is
    marked unsure; the last key is reported for the partition after.
    """
    key = first = None
    head = True
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, docs, places = (c.to_numpy() for c in batch.columns)
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        new[0] = key is None or keys[0] != key
        run = np.cumsum(new)
        firsts = np.concatenate([[0 if first is None else first], docs[new]])[run]
        in_head = (run == 0) | ((run == 1) & (key is None)) if head else np.zeros(len(keys), bool)
        head = bool(in_head[-1])
        key, first = keys[-1], firsts[-1]
        state = np.where(docs > firsts, _LATER, np.where(in_head, _UNSURE, -1)).astype(np.int32)
        told = state >= 0
        yield pa.RecordBatch.from_arrays([pa.array(x[told]) for x in (keys, docs, places, firsts, state)],
                                         ["key", "doc_id", "place", "first", "state"])
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": np.array([key]), "doc_id": np.array([first]), "place": np.array([0]),
                                          "first": np.array([first]), "state": np.array([_LAST], np.int32)})


def later_copies(rows: DataFrame, name: str) -> DataFrame:
    """The rows (key, doc_id, place) whose key also occurs under a smaller doc_id, and the ``first`` such id.

    Keys are dealt out by range with document and place, so the rows of one common key spread over
    as many tasks as their number asks for. All three columns are longs without nulls.
    """
    ordered = rows.select("key", "doc_id", "place").repartitionByRange("key", "doc_id", "place")
    told = stored(ordered.sortWithinPartitions("key", "doc_id", "place").mapInArrow(
        _stream, "key long, doc_id long, place long, first long, state int"), name)
    begun = told.where(F.col("state") != _LATER).groupBy("key").agg(F.min("doc_id").alias("begun"))
    # At most two keys of each task are in question: the one it began with and the one it ended with.
    return (told.where(F.col("state") != _LAST).join(F.broadcast(begun), "key", "left")
            .withColumn("first", F.least("first", "begun")).where(F.col("doc_id") > F.col("first"))
            .select("key", "doc_id", "place", "first"))


def text_check() -> Column:
    """31 bits that tell texts under one repeated doc_id apart."""
    check = F.crc32(F.col("text").cast("binary")).bitwiseAND(0x7FFFFFFF)
    return F.coalesce(check, F.lit(0)).cast("long").alias("_check")


def packed(places: np.ndarray) -> bytes:
    """Places as a compressed bitmap."""
    bits = np.zeros(int(places.max()) + 1, bool)
    bits[places] = True
    return zlib.compress(np.packbits(bits).tobytes())


def unpacked(bitmap: bytes | None, n: int) -> np.ndarray:
    """True for each of ``n`` places in the bitmap."""
    bits = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8)) if bitmap else np.empty(0, np.uint8)
    out = np.zeros(n, bool)
    out[:min(n, len(bits))] = bits[:n]
    return out


def bitmaps(later: DataFrame) -> DataFrame:
    """(doc_id, _check, marks): per text a bitmap of the places that :func:`later_copies` found.

    The upper 32 bits of ``place`` are the text's :func:`text_check`, the lower ones the place.
    """

    @F.pandas_udf("binary")
    def bitmap(places: pd.Series) -> pd.Series:
        return places.map(lambda x: packed(np.asarray(x)))

    places = F.collect_list(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int"))
    return (later.groupBy("doc_id", F.shiftright("place", 32).alias("_check")).agg(places.alias("places"))
            .select("doc_id", "_check", bitmap("places").alias("marks")))
