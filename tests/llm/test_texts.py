"""Hashes of words, lines and passages: equal for equal content only."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from talentlake.llm import lines, passages, quality, similar, texts

#: Made-up lines of 1,024 letters whose pattern makes hashes by polynomials modulo a power of two collide.
MORSE = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
TWIN = MORSE.translate(str.maketrans("ab", "ba"))


def test_hashes_follow_content():
    rng = np.random.default_rng(3)
    words = ["a", "b", "aa", "a\0", "12345678", "123456789", "é" * 9, MORSE, TWIN, "x" * 100, "x" * 101]
    rows = [" ".join(rng.choice(words, int(rng.integers(0, 70)))) for _ in range(60)]
    data, bounds = texts.utf8(pa.array(rows))
    begins, ends, firsts = texts.runs(data, bounds)
    hashes, flat = texts.hash_runs(data, begins, ends), [w for r in rows for w in r.split()]
    assert len(set(hashes.tolist())) == len(set(flat)) == len(set(zip(flat, hashes.tolist())))
    for width in (1, 2, 3, 4, 5, 7, 25, 50):
        found, at = texts.hash_windows(hashes, firsts, width)
        windows = [tuple(r.split()[i:i + width]) for r in rows for i in range(len(r.split()) - width + 1)]
        assert [tuple(flat[i:i + width]) for i in at] == windows
        assert len(set(found.tolist())) == len(set(windows)) == len(set(zip(windows, found.tolist())))


def test_no_operator_takes_different_patterns_for_copies(spark):
    rows = [(1, f"{MORSE}\n{MORSE} one"), (2, f"{TWIN}\n{TWIN} one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_dropped for r in lines.drop_repeated_lines(docs).collect()] == [0, 0]
    assert {r.component_id for r in similar.similar_documents(docs).collect()} == {1, 2}
    long = spark.createDataFrame([(1, f"{MORSE} " * 60), (2, f"{TWIN} " * 60)], "doc_id long, text string")
    assert [r.n_removed for r in passages.drop_repeated_passages(long).collect()] == [0, 0]
    both = spark.createDataFrame([(1, f"{MORSE}\n{TWIN}")], "doc_id long, text string")
    assert quality.text_statistics(both).first().n_dup_lines == 0
