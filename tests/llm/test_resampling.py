"""Draws of target-like documents against brute force, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from talentlake.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text: str | None) -> tuple[int, list[int]]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs, target) -> dict:
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([d[1] for d in docs], target))
    whole, wanted = sum(s.values()), sum(t.values())
    out, able = {}, []
    for doc_id, text in docs:
        n, buckets = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (whole + 10_000) / ((s[b] + 1) * (wanted + 10_000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(buckets), weight, score, None]
        able += [(-score, doc_id)] if n >= 20 else []
    for rank, (_, doc_id) in enumerate(sorted(able)[:25 * len(able) // 100], 1):
        out[doc_id][3] = rank
    return out


def test_draw_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    words = ["Data", "lake", "ÀB", "z9", "x", "ß q", "long" * 40, "日本", "s\x7ft", "a-b", "\u0085e"]
    docs = [(i, " ,".join(rng.choice(words, int(rng.integers(0, 90))))) for i in range(150)]
    docs += [(150, None), (151, ""), (152, " .\n"), (153, "lake " * 40_000), (154, docs[3][1]), (155, "y" * 100_000)]
    target = ["lake data " * 30, None, "z9 x z9"]
    frame = spark.createDataFrame([(*d, "clash", 1) for d in docs], "doc_id long, text string, score string, rank int")
    wanted = spark.createDataFrame([(x,) for x in target], "text string")
    rows = resampling.resampled(frame.repartition(4), wanted).collect()
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in rows} == expected(docs, target)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    text = "one two three four five " * 5
    frame = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text)], "doc_id long, text string")
    empty = frame.limit(0)
    rows = resampling.resampled(frame, empty, percent=50).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert resampling.resampled(empty, frame).count() == 0
    assert resampling.resampled(frame, frame, percent=100).where("rank is null").count() == 0


def test_checksums_compose():
    parts = [(b"", b""), (b"a", b"xyz"), (b"data ", b"lake" * 1000), (b"\x00\xff", b"\x00" * 7)]
    sums = [np.array([zlib.crc32(p[i]) for p in parts], np.uint32) for i in range(2)]
    joined = resampling.Composer().joined(*sums, np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]
