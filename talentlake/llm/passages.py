"""Removal of long passages that an earlier document already holds.

Every window of 50 words is stood for by one phrase of 25 words inside it: the one with the
smallest hash. Equal windows choose equal phrases, so only phrases that recur across documents can
lie in a repeated window. Aho-Corasick automata of these phrases find all their occurrences in the
documents that hold them, and the windows around are then compared exactly by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.firsts import bitmaps, later_copies, text_check, unpacked
from talentlake.llm.tables import documents, stored
from talentlake.llm.texts import hash_runs, hash_windows, runs, slices


def smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:]) if len(values) > reach else values[:0]
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest and len(values) > rest else values if not rest else values[:0]


def window_phrases(docs: DataFrame, window: int) -> DataFrame:
    """(key, doc_id, place) for the phrase that stands for each window; ``place`` is 0."""
    phrase = window // 2

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, bounds in slices(batch.column(1)):
                begins, ends, firsts = runs(data, bounds)
                hashes, _ = hash_windows(hash_runs(data, begins, ends), firsts, phrase)
                counts = np.diff(firsts)
                at = np.concatenate([[0], np.cumsum(np.maximum(counts - phrase + 1, 0))])
                for row in np.flatnonzero(counts >= window):
                    keys = np.unique(smallest_ahead(hashes[at[row]:at[row + 1]], window - phrase + 1)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(np.full(len(keys), ids[first + row])), pa.array(np.zeros(len(keys), int))],
                        ["key", "doc_id", "place"])

    return docs.select("doc_id", "text").mapInArrow(chosen, "key long, doc_id long, place long")


def located_windows(docs: DataFrame, window: int) -> DataFrame:
    """(key, doc_id, place) of every window around an occurrence of a recurring phrase.

    ``docs`` has (doc_id, _check, text, phrases). Each slice of documents is a shard with an
    automaton of its own, built from the phrases of its documents, so an automaton's size follows
    the slice and each document passes one automaton only.
    """
    phrase = window // 2

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        for batch in batches:
            ids, checks = (batch.column(i).to_numpy() for i in range(2))
            for first, last, data, bounds in slices(batch.column(2)):
                begins, ends, firsts = runs(data, bounds)
                words = hash_runs(data, begins, ends)
                hashes, starts = hash_windows(words, firsts, phrase)
                known = pa.compute.list_flatten(batch.column(3).slice(first, last - first)).to_numpy().view(np.uint64)
                _, numbers = np.unique(words, return_inverse=True)
                _, samples = np.unique(hashes, return_index=True)
                samples = starts[samples[np.isin(hashes[samples], known)]]
                if not len(samples):
                    continue
                automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
                for at in samples:
                    automaton.add_word(tuple(numbers[at:at + phrase].tolist()))
                automaton.make_automaton()
                keys, at = hash_windows(words, firsts, window)
                near = np.zeros(len(words) + 1, int)
                for begin, end in zip(firsts, firsts[1:]):
                    found = np.array([i for i, _ in automaton.iter(tuple(numbers[begin:end].tolist()))], int) + begin + 1
                    np.add.at(near, np.maximum(found - window, begin), 1)
                    np.add.at(near, found - phrase + 1, -1)
                some = np.cumsum(near)[at] > 0
                keys, at = keys[some], at[some]
                row = np.searchsorted(firsts, at, "right") - 1
                place = (checks[first + row] << 32) | (at - firsts[row])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[first + row]),
                                                  pa.array(place)], ["key", "doc_id", "place"])

    return docs.select("doc_id", "_check", "text", "phrases").mapInArrow(located, "key long, doc_id long, place long")


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, text, n_words, n_removed): every document without the passages of earlier ones.

    A word goes when it lies in ``window`` consecutive words that also stand, unchanged, in a
    document with a smaller doc_id. All windows are judged on the input. The words that stay are
    joined by single spaces. Null texts have no words and come out empty. Documents without an id
    stay whole and clear nothing elsewhere; rows that repeat an id count as one document. Other
    columns are not read.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_check(), "text")
    named = texts.where("doc_id is not null and text is not null")
    recurring = later_copies(stored(window_phrases(named, window), "phrases"), "phrase-copies")
    holders = recurring.select("doc_id", "key").unionByName(recurring.select(F.col("first").alias("doc_id"), "key"))
    phrases = holders.groupBy("doc_id").agg(F.collect_set("key").alias("phrases"))
    windows = stored(located_windows(named.join(phrases, "doc_id"), window), "windows")
    found = texts.join(bitmaps(later_copies(windows, "window-copies")), ["doc_id", "_check"], "left")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for text, marks in zip(batch.column(1), batch.column(2)):
                words, marks = (text.as_py() or "").encode().split(), marks.as_py()
                gone = 0
                if marks:
                    begun = np.concatenate([[0], np.cumsum(unpacked(marks, len(words)))])
                    after = np.arange(1, len(words) + 1)
                    covered = begun[after] > begun[np.maximum(after - window, 0)]
                    gone = int(covered.sum())
                    words = [w for w, c in zip(words, covered) if not c]
                kept.append(b" ".join(words).decode())
                counts.append((len(words) + gone, gone))
            counts = np.array(counts, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), *map(pa.array, counts.T)],
                                             ["doc_id", "text", "n_words", "n_removed"])

    return found.select("doc_id", "text", "marks").mapInArrow(
        cleaned, "doc_id long, text string, n_words long, n_removed long")


def passage_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words removed, and a digest of what stays."""
    return drop_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
