"""Removal of lines that an earlier document already holds.

Only hashes of lines are sorted, never texts. They are dealt out by range of (hash, document,
position), so even a line that a third of all documents share is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.firsts import bitmaps, later_copies, text_check, unpacked
from talentlake.llm.tables import documents, stored
from talentlake.llm.texts import NEWLINE, SPACES, byte_table, hash_runs, lower_ascii, slices

MIN_CHARS = 10


def line_keys(column: pa.Array, min_chars: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, line number, hash) of the lines long enough to count, slice by slice.

    A line's key is the line without white space at its ends, A-Z in lower case.
    """
    for first, last, data, bounds in slices(column):
        solid = np.flatnonzero(~byte_table(SPACES)[data])
        breaks = np.flatnonzero(data == NEWLINE[0])
        begins = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
        ends = np.sort(np.concatenate([bounds[1:], breaks]))
        row = np.searchsorted(bounds[1:], ends, "left")
        low, high = np.searchsorted(solid, begins), np.searchsorted(solid, ends)
        full = high > low
        begins, ends, row = solid[low[full]], solid[high[full] - 1] + 1, None
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        long = chars[ends] - chars[begins] >= min_chars
        begins, ends = begins[long], ends[long]
        row = np.searchsorted(bounds, begins, "right") - 1
        before = np.searchsorted(breaks, begins)
        yield first + row, before - np.searchsorted(breaks, bounds[:-1])[row], hash_runs(lower_ascii(data), begins, ends)


def hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(key, doc_id, place) per line that counts; ``place`` is the text's checksum, then the line number."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, checks = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            for row, line, key in line_keys(batch.column(2), min_chars):
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    key.view(np.int64), ids[row], (checks[row] << 32) | line)], ["key", "doc_id", "place"])

    return docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), text_check(), "text").mapInArrow(hashed, "key long, doc_id long, place long")


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, _check, marks): the compressed bitmap of the lines that a document loses, where it loses any."""
    return bitmaps(later_copies(stored(hashed_lines(docs, min_chars), "lines"), "line-copies"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that a document with a smaller id holds, and with n_lines and n_dropped.

    Lines are compared without white space at their ends and with A-Z in lower case; keys under
    ``min_chars`` code points never count. Repeats within one document stay. The other lines are
    joined by newlines again. Null texts stay null and count as one empty line. Documents without
    an id stay whole and clear no lines elsewhere; rows that repeat an id count as one document.
    Columns already named n_lines or n_dropped are replaced.
    """
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marked = docs.select(*columns, text_check())
    found = marked.join(keep_bitmaps(docs, min_chars), ["doc_id", "_check"], "left")
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema]
                       + ["n_lines long", "n_dropped long"])
    at = columns.index("text")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, bitmap in zip(batch.column(at), batch.column(len(columns))):
                lines, bitmap = (text.as_py() or "").split("\n"), bitmap.as_py()
                gone = unpacked(bitmap, len(lines)) if bitmap else ()
                texts.append("\n".join(x for x, g in zip(lines, gone) if not g) if bitmap else text.as_py())
                counts.append((len(lines), int(sum(gone))))
            arrays = list(batch.columns[:len(columns)])
            arrays[at] = pa.array(texts, pa.string())
            counts = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(counts[:, 0]), pa.array(counts[:, 1])],
                                             [*columns, "n_lines", "n_dropped"])

    return found.select(*columns, "marks").mapInArrow(cleaned, schema)


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines, lines dropped, and a digest of what stays."""
    cleaned = drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
