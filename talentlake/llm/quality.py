"""Quality rules for documents, with cutoffs that are proven on labelled documents.

A document's statistics are binned and scored against labelled good and bad documents. The
cutoff of each stratum comes from a labelled holdout: it is the strictest one for which an exact
binomial bound guarantees that few good documents are rejected.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.tables import documents, stored
from talentlake.llm.texts import NEWLINE, byte_table, hash_runs, hash_windows, runs, slices
from talentlake.tables import read_table

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")


def repeated(values: np.ndarray) -> np.ndarray:
    """For each value, its group's number in order of value, and the size of the group."""
    _, group, size = np.unique(values, return_inverse=True, return_counts=True)
    return size[group]


def text_counts(column: pa.Array) -> np.ndarray:
    """One row of COUNTS for each text of an Arrow column."""
    out = np.zeros((len(column), len(COUNTS)), np.int64)
    for first, last, data, bounds in slices(column):
        at = bounds[:-1]

        def per_text(flags: np.ndarray) -> np.ndarray:
            total = np.concatenate([[0], np.cumsum(flags)])
            return total[bounds[1:]] - total[at]

        begins, ends, firsts = runs(data, bounds)
        words = hash_runs(data, begins, ends)
        solid = np.zeros(len(data) + 1, np.int8)
        solid[begins] += 1
        solid[ends] -= 1
        letters = (np.cumsum(solid[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)
        texts = np.arange(last - first, dtype=np.uint64)

        windows, at_word = hash_windows(words, firsts, 3)
        owner = np.repeat(texts, np.maximum(np.diff(firsts) - 2, 0))
        again = at_word[repeated(windows + owner * np.uint64(0x9E3779B97F4A7C15)) > 1]
        covered = np.zeros(len(words), bool)
        for offset in range(3):
            covered[again + offset] = True

        lines, line_ends, first_line = runs(data, bounds, NEWLINE)
        worded = np.searchsorted(begins, line_ends) > np.searchsorted(begins, lines)
        keys = (hash_runs(data, lines, line_ends)
                + np.repeat(texts, np.diff(first_line)) * np.uint64(0x9E3779B97F4A7C15))[worded]
        line_text = np.repeat(texts, np.diff(first_line))[worded].astype(np.int64)
        _, earliest = np.unique(keys, return_index=True)
        copies = np.ones(len(keys), bool)
        copies[earliest] = False

        total = np.concatenate([[0], np.cumsum(covered)])
        out[first:last] = np.stack([
            np.diff(firsts), per_text(letters), per_text(byte_table(SYMBOLS)[data]),
            np.bincount(line_text[copies], minlength=last - first), total[firsts[1:]] - total[firsts[:-1]],
            per_text((data >= 65) & (data <= 90)), per_text(byte_table(b"!?")[data])], axis=1)
    return out


def text_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` with COUNTS of each whole text; a null text counts as empty."""
    kept = docs.select(*keep).schema
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"{c} long" for c in COUNTS])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = text_counts(batch.column(len(keep)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *map(pa.array, counts.T)],
                                             [*keep, *COUNTS])

    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(counted, schema)


def share(part: Column, whole: Column) -> Column:
    return part / F.greatest(whole, F.lit(1))


#: Bins of each feature, wide enough that a few hundred labelled documents fill the common ones.
BINS = 24
FEATURES = {
    "word_length": lambda: share(F.col("word_chars"), F.col("n_words")) * 3,
    "symbols": lambda: share(F.col("n_symbols"), F.col("n_words")) * 40,
    "repeats": lambda: share(F.col("n_repeat_words"), F.col("n_words")) * 20,
    "capitals": lambda: share(F.col("n_capitals"), F.col("word_chars")) * 40,
    "marks": lambda: share(F.col("n_marks"), F.col("n_words")) * 40,
}


def binned(feature: str) -> Column:
    return F.least(F.floor(FEATURES[feature]()), F.lit(BINS - 1)).cast("int")


def evidence(labelled: DataFrame) -> dict[str, list[float]]:
    """For each feature and bin, the log odds that a document there is bad rather than good.

    The counts over all labelled rows are made in Spark; at most 2 x BINS rows a feature return.
    """
    points = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), binned(f).alias("bin")) for f in FEATURES]))
    counts = defaultdict(lambda: np.ones((BINS, 2)))
    for r in labelled.select("good", points.alias("p")).groupBy("p", "good").count().collect():
        counts[r.p.feature][r.p.bin, int(r.good)] += r["count"]
    return {f: np.log(counts[f][:, 0] / counts[f][:, 0].sum() * counts[f][:, 1].sum() / counts[f][:, 1]).tolist()
            for f in FEATURES}


def badness(odds: dict[str, list[float]]) -> Column:
    """Sum of the evidence, in steps of a half."""
    total = sum((F.element_at(F.array(*map(F.lit, odds[f])), binned(f) + 1) for f in FEATURES), F.lit(0.0))
    return F.round(total * 2).cast("int")


def rejection_bound(errors: int, trials: int, risk: float) -> float:
    """Upper bound of an error rate after ``errors`` in ``trials``, wrong with chance ``risk`` at most.

    The exact binomial (Clopper-Pearson) bound: the rate at which so few errors have chance ``risk``.
    """
    if errors >= trials:
        return 1.0

    def chance(rate: float) -> float:
        logs = [math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
                + k * math.log(rate) + (trials - k) * math.log1p(-rate) for k in range(errors + 1)]
        top = max(logs)
        return math.exp(top) * sum(math.exp(x - top) for x in logs)

    low, high = errors / trials, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if chance(middle) > risk else (low, middle)
    return high


def cutoffs(good_scores: dict[object, dict[int, int]], false_rejections: float, risk: float) -> dict[object, int]:
    """For each stratum, the lowest score to reject at; a stratum without enough good documents has none.

    ``good_scores`` counts the holdout's good documents by stratum and score. Cutoffs are tested
    from the most lenient on, up to the first that fails, so each stratum spends its risk once; the
    risk is divided by the number of strata (Bonferroni), so all bounds hold together.
    """
    found = {}
    for stratum, scores in good_scores.items():
        total, errors = sum(scores.values()), 0
        for score in range(max(max(scores), 0) + 1, 0, -1):
            errors += scores.get(score, 0)
            if rejection_bound(errors, total, risk / len(good_scores)) > false_rejections:
                break
            found[stratum] = score
    return found


def quality_verdicts(docs: DataFrame, labels: DataFrame, stratum: str = "lang", false_rejections: float = 0.02,
                     risk: float = 0.05) -> DataFrame:
    """One row per document: (doc_id, COUNTS, score, base_failed, kept).

    ``labels`` (doc_id, quality 0 or 1) covers some documents; half of them, by hash, give the
    evidence and the other half the cutoffs. With chance ``1 - risk`` no stratum loses more than
    the share ``false_rejections`` of its good documents to its cutoff. Without labels, or in a
    stratum too small for a guarantee, only the base rule rejects: under 50 words, or over half of
    them in repeated three-word windows. Null strata form one of their own. Repeated documents are
    judged alike; labels with null ids or qualities are ignored.
    """
    keep = tuple(dict.fromkeys(("doc_id", stratum)))
    counts = stored(text_statistics(docs, keep), "quality")
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.select("doc_id", (F.col("quality") > 0).alias("good"),
                         (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("holdout"))
    labelled = counts.join(known, "doc_id")
    score = badness(evidence(labelled.where(~F.col("holdout"))))
    held = defaultdict(dict)
    for r in (labelled.where("holdout and good").groupBy(F.col(stratum).alias("stratum"), score.alias("score"))
              .count().collect()):
        held[r.stratum][r.score] = r["count"]
    limits = cutoffs(held, false_rejections, risk)
    rejected = F.lit(False)
    for value, limit in limits.items():
        rejected = rejected | (F.col(stratum).eqNullSafe(F.lit(value)) & (F.col("score") >= limit))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counts.withColumn("score", score).withColumn("base_failed", failed)
            .select("doc_id", *COUNTS, "score", "base_failed", (~failed & ~rejected).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs proven per language."""
    return quality_verdicts(documents(spark, data_dir), read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")
