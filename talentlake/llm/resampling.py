"""Choice of documents whose words resemble those of a target text collection.

Documents are drawn without replacement, with odds that follow how much more common their word and
word-pair features are in the target than in the corpus. Features are counted in hashed buckets. An
Aho-Corasick automaton holds the distinct words, each between delimiters and with the checksum and
length of its bytes as payload. The scan of a text yields the payloads in order, and two adjacent ones
give the checksum of the word pair by composition, so no pair is ever written out. The texts are
scanned once: their bucket numbers are kept, counted over the whole corpus, and then weighed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.order import numbered
from talentlake.llm.tables import documents, stored
from talentlake.llm.texts import lower_ascii, slices
from talentlake.tables import read_table

BUCKETS = 10_000
#: Bytes of text that share an automaton: few enough that it stays in a processor's cache.
SLICE = 1 << 18


class Composer:
    """CRC-32 of joined byte strings from the parts' checksums and lengths."""

    def __init__(self) -> None:
        basis = np.array([[b << (8 * i) for b in range(256)] for i in range(4)], np.uint32)
        silent = zlib.crc32(b"\0")
        #: Lookup tables that append 1, 2, 4 ... zero bytes to a checksum.
        self.tables = [np.array([[zlib.crc32(b"\0", int(x)) ^ silent for x in row] for row in basis], np.uint32)]

    @staticmethod
    def _moved(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
        return table[0][sums & 255] ^ table[1][(sums >> 8) & 255] ^ table[2][(sums >> 16) & 255] ^ table[3][sums >> 24]

    def joined(self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Checksums of left + right, where ``lengths`` are those of the right parts in bytes."""
        out, power = left.copy(), 0
        while len(lengths) and int(lengths.max()) >> power:
            if power == len(self.tables):
                self.tables.append(self._moved(self.tables[-1], self.tables[-1]))
            at = np.flatnonzero((lengths >> power) & 1)
            out[at] = self._moved(self.tables[power], out[at])
            power += 1
        return out ^ right


#: Every byte that parts words as a space; letters, digits and bytes beyond ASCII stay.
DELIMITED = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)


def word_payloads(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Payload (byte length << 32 | checksum) of every word in order, and the number of words in each text."""
    import ahocorasick

    # One delimiter before each text and after the last one; bytes become characters one to one.
    letters = np.insert(DELIMITED[lower_ascii(data)], bounds, 32)
    begins = np.flatnonzero((letters[1:] != 32) & (letters[:-1] == 32))
    counts = np.diff(np.searchsorted(begins, bounds + np.arange(len(bounds))))
    if not len(begins):
        return np.empty(0, np.int64), counts
    text = letters.tobytes()
    automaton = ahocorasick.Automaton()
    for word in set(text.split()):
        automaton.add_word(f" {word.decode('latin-1')} ", len(word) << 32 | zlib.crc32(word))
    automaton.make_automaton()
    return np.array([payload for _, payload in automaton.iter(text.decode("latin-1"))], np.int64), counts


def feature_buckets(data: np.ndarray, bounds: np.ndarray, buckets: int, composer: Composer) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words and adjacent pairs, text by text, and each text's word count."""
    payloads, counts = word_payloads(data, bounds)
    sums, lengths = (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.flatnonzero(owner[1:] == owner[:-1])
    space = np.full(len(first), zlib.crc32(b" "), np.uint32)
    pairs = composer.joined(composer.joined(sums[first], space, np.ones(len(first), np.int64)), sums[first + 1],
                            lengths[first + 1])
    order = np.argsort(np.concatenate([owner, owner[first]]), kind="stable")
    return (np.concatenate([sums, pairs]) % buckets)[order], counts


def featured(texts: DataFrame, buckets: int, name: str) -> DataFrame:
    """(doc_id, n_words, buckets): the bucket numbers of all features of each text, end to end in bytes."""
    kind = np.min_scalar_type(buckets - 1)

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        composer = Composer()
        for batch in batches:
            for first, last, data, bounds in slices(batch.column(1), SLICE):
                found, counts = feature_buckets(data, bounds, buckets, composer)
                ends = np.concatenate([[0], np.cumsum(counts + np.maximum(counts - 1, 0))]) * kind.itemsize
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(counts), [
                    None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(found.astype(kind))])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(counts),
                                                  column.cast(pa.binary())], ["doc_id", "n_words", "buckets"])

    return stored(texts.mapInArrow(scanned, "doc_id long, n_words long, buckets binary"), name)


def unpacked(column: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket numbers of a batch end to end, and where each text's begin (one more bound at the end)."""
    kind = np.min_scalar_type(buckets - 1)
    _, offsets, data = column.cast(pa.large_binary()).buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // kind.itemsize
    data = np.frombuffer(data, kind) if data is not None and data.size else np.empty(0, kind)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; only one sum per bucket reaches the driver."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(unpacked(batch.column(0), buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    rows = features.select("buckets").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in rows.collect():
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, a thousand times the log of how much more common it is in the target; rounded down."""
    whole, wanted, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array([math.floor(1000 * math.log((t + 1) * (whole + buckets) / ((s + 1) * (wanted + buckets))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
              buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank): the draw of ``percent`` of all documents long enough.

    ``weight`` is the mean gain of a document's features, and ``score`` adds Gumbel noise that the seed
    and the doc_id fix: the highest scores are a draw without replacement with odds of exp(weight / 1000).
    ``rank`` counts the drawn documents from 1, ties by smaller doc_id, and is null for the others.
    Null, empty and wordless texts have no features and weight 0. Repeated rows are drawn each on their
    own; a null doc_id has noise of its own and comes first among ties. Other columns are not read.
    """
    features = featured(docs.select(F.col("doc_id").cast("long"), "text"), buckets, "features")
    wanted = featured(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets, "target-features")
    gain = gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found, bounds = unpacked(batch.column(2), buckets)
                total, counts = np.diff(np.concatenate([[0], np.cumsum(gain[found])])[bounds]), np.diff(bounds)
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(counts), pa.array(total // np.maximum(counts, 1))],
                                                 ["doc_id", "n_words", "n_features", "weight"])

    rows = features.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    rows = stored(rows.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weights")
    able = F.col("n_words") >= min_words
    count = rows.where(able).count() * percent // 100
    rows = numbered(rows.withColumn("short", ~able), "short", [F.desc("score"), F.asc("doc_id")], "ranks")
    rank = F.when(able & (F.col("position") < count), F.col("position") + 1)
    return rows.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn by their likeness to the benchmark texts."""
    return resampled(documents(spark, data_dir), read_table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
