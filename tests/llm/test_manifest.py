"""Dataset manifests against a plain recursive tree, on rows made up for these tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from talentlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string, position int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    values = (None if v is None else str(v) for v in row[:5])
    return digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root and, for each leaf, its siblings from the bottom up."""
    proofs, level, under = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        pairs = [range(i, min(i + 2, len(level))) for i in range(0, len(level), 2)]
        for pair in pairs:
            for i in pair:
                for j in under[i]:
                    proofs[j] += [level[k] for k in pair if k != i]
        level, under = [digest(*(level[i] for i in p)) for p in pairs], [sum((under[i] for i in p), []) for p in pairs]
    return level[0], proofs


def expected(rows) -> dict:
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append((row[0] is not None, row[0] or 0, leaf(row)))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: tree([h for *_, h in sorted(by_lang[x])]) for x in langs}
    root, tops = tree([trees[x][0] for x in langs])
    out = {}
    for lang, top in zip(langs, tops):
        for (known, key, h), proof in zip(sorted(by_lang[lang]), trees[lang][1]):
            out[key if known else None, h] = (trees[lang][0], root, "".join(proof + top))
    return out


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [(i, None if i % 5 == 0 else f"s{i % 3}", (None, "", "en", "é", "zz")[min(i % 11, 4)], i if i % 4 else None,
             None if i % 13 == 0 else "long " * 5000 if i == 17 else f"texté {i}", "clash", 1) for i in range(77)]
    rows += [(200, "a", "alone", 1, "x", "clash", 1), (None, "a", "en", 1, "no id", "clash", 1), (5, "b", "zz", 2, "same id", "clash", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.manifest(docs).withColumn("proof", F.lower(F.hex("siblings")))
    want = expected(rows)
    got = manifest.audited(found, "leaf").collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot, r.root, r.proof) == want[r.doc_id, r.leaf]
        assert r.verified and r.folded_root == r.root


def test_changed_rows_fail_the_audit(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"),
                                  F.col("id").alias("n_chars"), F.lit("text").alias("text"))
    n_chars = F.when(F.col("doc_id") == 7, 8).otherwise(F.col("n_chars"))
    now = docs.withColumn("now", manifest.leaf_digest("doc_id", "source", "lang", n_chars, "text"))
    found = manifest.audited(manifest.manifest(now, keep=("now",)), "now").collect()
    assert [r.doc_id for r in found if not r.verified] == [7]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "s", "en", 1, "same", "r", 0)] * 3, SCHEMA)
    found = manifest.audited(manifest.manifest(docs), "leaf").collect()
    assert len(found) == 3 and all(r.verified for r in found)
    assert manifest.manifest(docs.limit(0)).count() == 0
