"""Corpus operators against brute force on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from talentlake.llm import (chat, components, embeddings, lines, packing, passages, pieces, pii, quality, sharding,
                            similar)
from talentlake.session import prepare

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"w{i}" for i in range(120))
LONG = " ".join(f"x{i % 997}" for i in range(30_000))
TEXTS = [
    (1, BASE), (2, BASE), (3, BASE.replace("w60 ", "other ")), (4, "start " + BASE[:400] + " end"), (5, None), (6, ""),
    (7, "  \n\t "), (8, "One short line\nA common line of text\nlast"), (9, " a common LINE of text \r\nmore\n"), (10, LONG),
    (11, "short"), (12, "SHORT"), (13, "é🙂 " * 30), (None, BASE), (14, "Same row twice"), (14, "Same row twice"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0, "clash", 7) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines int, key string, n_dropped int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def groups(links, nodes):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_shards_are_gapless_and_move_only_into_a_new_one(spark, docs, no_docs):
    rows = sharding.assign_shards(docs, 3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert len(rows) == len(TEXTS) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    many = sharding.assign_shards(spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")), 10)
    counts = [r["count"] for r in many.groupBy("shard").count().collect()]
    assert len(counts) == 10 and max(counts) < 1.15 * min(counts)
    assert sharding.assign_shards(no_docs, 3).count() == 0


def test_packing_places_every_token_once(docs, no_docs):
    ranks = packing.vocabulary()
    coder = packing.encoding(ranks)
    rows = packing.pack(docs, ranks, size=64, open_windows=2, with_ids=True).collect()
    windows, found = defaultdict(list), defaultdict(list)
    for r in rows:
        windows[r.sequence_id].append((r.offset, r.length))
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        found[r.doc_id].append((r.start, r.ids))
    for spans in windows.values():
        ends = [0] + [o + n for o, n in sorted(spans)]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64
    for doc_id, text in TEXTS:
        if doc_id != 14:
            assert sum((ids for _, ids in sorted(found[doc_id])), []) == [*coder.encode_ordinary(text or ""), 1]
    assert packing.pack(no_docs, ranks).count() == 0


def test_tasks_hold_long_texts_in_small_batches_and_one_tokenizer(spark):
    texts = prepare(spark).range(0, 40, 1, 1).select(F.repeat(F.lit("text "), 100_000).alias("text"))
    sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [b.nbytes]}) for b in batches), "n long")
    assert max(r.n for r in sizes.collect()) < 6_000_000
    assert packing.encoding(packing.vocabulary()) is packing.encoding(packing.vocabulary())


def test_rank_file_gives_the_ids_of_the_full_tokenizer(docs):
    tokenizers = pytest.importorskip("tokenizers")
    full = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder = packing.encoding(packing.vocabulary())
    for text in [t for _, t in TEXTS if t] + ["it's  two\n\n spaces ", "naïve 12345 !?", "end <|endoftext|>\n<|endoftext|>"]:
        assert coder.encode(text, allowed_special="all") == full.encode(text, add_special_tokens=False).ids


def test_pieces_cover_the_original_bytes_and_decode_to_the_text(docs, no_docs):
    import sentencepiece

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = pieces.encode_documents(docs, model).collect()
    texts = dict(TEXTS)
    assert len(rows) == len(TEXTS)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert r.ids == library.encode(text) and library.decode(r.ids) == text
        assert b"".join(text.encode()[b:e] for b, e in zip(r.begins, r.ends)) == text.encode()
    assert pieces.encode_documents(no_docs, model).count() == 0


@pytest.mark.parametrize("rule", ["nfkc", "nmt_nfkc_cf"])
def test_compiled_character_maps_normalise_like_the_library(rule):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    encoder = object.__new__(pieces.Encoder)
    encoder.rules = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    encoder.suffix, encoder.map = False, pieces.CharacterMap(encoder.rules.precompiled_charsmap)
    for text in ("ＡＢ①ﬁ é ㍿ x", "  a   b  ", "　x\ty", "", "Straße"):
        out, source = encoder.normalised(text.encode())
        assert out.decode() == library.Normalize(text) and len(source) == len(out) + 1
        assert (np.diff(source) >= 0).all()


def jaccard_links(rows, width, percent):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = set(zip(*[words[k:] for k in range(width)])) or ({tuple(words)} if words else set())
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    return sets, links


def test_similar_documents_equal_all_pairs(spark, docs, no_docs):
    rng = np.random.default_rng(5)
    rows = [(i, t) for i, t in TEXTS if i is not None]
    for i in range(100, 220):  # families of near copies around the threshold
        words = [f"f{i % 3}w{k}" for k in range(80)]
        for k in rng.integers(0, 80, rng.integers(0, 4)):
            words[k] = f"new{rng.integers(1000)}"
        rows.append((i, " ".join(words)))
    sets, links = jaccard_links(rows, 4, 85)
    expected = groups(links, sets)
    found = similar.similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 4, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == {
        i: (len(sets[i]), expected[i]) for i in sets}
    assert similar.similar_documents(docs).where("doc_id is null and component_id is null").count() == 1
    assert similar.similar_documents(no_docs).count() == 0


def test_a_few_bits_tell_unlike_sets_apart_and_keep_all_similar_ones(spark):
    rng = np.random.default_rng(9)
    sets = []
    for size in (1, 3, 40, 190, 200, 230, 900):
        base = rng.integers(0, 2**63, size, np.uint64)
        for changed in (0, 1, size // 20, size // 12, size // 2):
            sets.append(np.unique(np.concatenate([base[changed:], rng.integers(0, 2**63, changed, np.uint64)])))
            sets.append(np.unique(np.concatenate([base, rng.integers(0, 2**63, changed, np.uint64)])))
    for percent in (50, 85):
        marks = [similar.parities(s, percent) for s in sets]
        rows = np.array([range(len(sets)), [len(s) for s in sets], range(len(sets)), [len(m) for m in marks]], np.int64)
        tile = similar.Tile({"rows_a": rows.tobytes(), "marks_a": np.concatenate(marks).tobytes()}, "a")
        found = {(a, b) for a, b in zip(*(x.tolist() for x in similar.promising_pairs(tile, tile, percent)))}
        pairs = [(a, b) for b in range(len(sets)) for a in range(b)]
        shared = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in pairs}
        alike = {(a, b): shared[a, b] / (len(sets[a]) + len(sets[b]) - shared[a, b]) for a, b in pairs}
        assert {p for p in pairs if 100 * alike[p] >= percent} <= found
        assert not [p for p in found if alike[p] < 0.2 and len(sets[p[0]]) > 3]
        table = spark.createDataFrame([(a, b, len(sets[a]), len(sets[b]), marks[a].tolist(), marks[b].tolist()) for a, b in pairs],
                                      "a int, b int, n_a long, n_b long, marks_a array<long>, marks_b array<long>")
        kept = {(r.a, r.b) for r in table.where(similar.could_link(percent)).collect()}
        assert {p for p in pairs if 100 * alike[p] >= percent} <= kept
        assert not [p for p in kept if alike[p] < 0.2 and len(sets[p[0]]) > 3]
    # A prefix of the largest sets takes 8 bytes for each of 15 % of their elements.
    assert 5 * max(m.nbytes for m in marks) < 8 * 0.15 * 900


def test_documents_link_to_every_member_of_a_group_with_equal_prefixes(spark):
    rows = []
    for k in range(60):  # the first text is like the third only, and the last two mostly have equal prefixes
        words = [f"m{k}w{i}" for i in range(26)]
        rows += [(3 * k, " ".join(words)), (3 * k + 1, " ".join(words[:22] + ["x"])), (3 * k + 2, " ".join(words[:23]))]
    # Members of one family lie in different partitions, where their common runs do not count as frequent.
    rows.sort(key=lambda row: row[0] % 3)
    for turned in (rows, [(179 - i, text) for i, text in rows]):
        sets, links = jaccard_links(turned, 4, 85)
        found = similar.similar_documents(spark.createDataFrame(turned, "doc_id long, text string"), 4, 85)
        assert {r.doc_id: r.component_id for r in found.collect()} == groups(links, sets)


def test_embeddings_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(size=16) * 0.25).tolist(), i % 2) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, rows[0][1], None), (303, [float("nan")] * 16, 0),
             (304, [None] + [1.0] * 15, 0), (305, rows[0][1], 0), (305, rows[0][1], 0), (None, rows[0][1], 0)]
    units = {i: (label, np.array(v) / np.linalg.norm(v)) for i, v, label in rows[:300]} | {
        305: (0, np.array(rows[0][1]) / np.linalg.norm(rows[0][1]))}
    links = [(a, b) for a in units for b in units if a < b and units[a][0] == units[b][0]
             and units[a][1] @ units[b][1] >= 0.93]
    counts, expected = defaultdict(int), groups(links, range(306))
    for pair in links:
        for i in pair:
            counts[i] += 1
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = embeddings.near_duplicates(vectors).collect()
    assert links and {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (counts[i], expected[i]) for i in expected}
    assert embeddings.near_duplicates(vectors.limit(0)).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(200, 200), (None, 3), (7, 6)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 150)}


def test_repeated_lines_go_but_for_the_first_document(docs, no_docs):
    found = {(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in lines.drop_repeated_lines(docs).collect()}
    assert (8, TEXTS[7][1], 3, 0) in found and (9, "more\n", 3, 1) in found
    assert (2, "", 1, 1) in found and (1, BASE, 1, 0) in found and (None, BASE, 1, 0) in found
    assert (5, None, 1, 0) in found and (14, "Same row twice", 1, 0) in found
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_repeated_passages_equal_brute_force(docs, no_docs):
    words = {i: WORD.findall(t or "") for i, t in TEXTS if i is not None}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k:k + 50]), i)
    for r in passages.drop_repeated_passages(docs).collect():
        if r.doc_id is None:
            assert r.n_removed == 0
            continue
        own, gone = words[r.doc_id], set()
        for k in range(len(own) - 49):
            if first[tuple(own[k:k + 50])] < r.doc_id:
                gone |= set(range(k, k + 50))
        assert (r.n_words, r.n_removed) == (len(own), len(gone))
        assert r.text == " ".join(w for k, w in enumerate(own) if k not in gone)
    assert passages.drop_repeated_passages(no_docs).count() == 0


def test_chat_windows_read_back_exactly(spark):
    odd = "<|end|>\n\\<|x|> <\\| |>\n"  # made up: control strings inside a text
    rows = [(1, 0, "system", "be kind"), *[(1, k, ("user", "assistant")[k % 2 == 0], f"{k} " * 40) for k in range(1, 60)],
            (2, 0, "user", odd), (2, 1, "assistant", odd), (3, None, None, None), (4, 0, "assistant", "x" * 9000),
            (5, 0, "user", "again"), (5, 0, "user", "again")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(turns, budget=400, history=60)
    assert windows.where("conv_id = 1").count() > 3
    assert windows.where("conv_id = 1 and tokens > 400").count() == 0
    assert windows.where("conv_id = 1 and not startswith(text, '<|system|>')").count() == 0
    found = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    for conv in range(1, 6):
        said = sorted(((t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        whole = "".join(f"{r}\n{x}\n" for _, r, x in said)
        learn = "".join(x for _, r, x in said if r == "assistant")
        digests = spark.range(1).select(F.sha2(F.lit(whole), 256), F.sha2(F.lit(learn), 256)).first()
        assert (found[conv].n_turns, found[conv].turns_sha256) == (len(said), digests[0])
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learn), digests[1])
    assert chat.chat_windows(turns.limit(0)).count() == 0


def test_quality_cutoffs_hold_their_bound_and_find_junk(spark, docs, no_docs):
    rng = np.random.default_rng(1)
    good = [(i, " ".join(rng.choice(5000, 80).astype(str)) + " word", "en") for i in range(1200)]
    bad = [(i, " ".join(f"{x}#$%" for x in rng.choice(5000, 80)), "en") for i in range(2000, 2600)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 2000)) for i, _, _ in good + bad] + [(None, 1), (3, None)],
                                   "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(table, labels).collect()}
    assert sum(not kept[i] for i, _, _ in good) <= 0.02 * len(good)
    assert not any(kept[i] for i, _, _ in bad)
    odd = quality.quality_verdicts(docs, labels.limit(0), stratum="key").collect()
    assert len(odd) == len(TEXTS) and {r.doc_id for r in odd if r.kept} == {1, 2, 3, 4, None}
    assert quality.quality_verdicts(no_docs, labels, stratum="key").count() == 0


def test_exact_binomial_bound():
    assert quality.rejection_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** 0.01, abs=1e-9)
    assert quality.rejection_bound(5, 5, 0.05) == 1.0


def test_personal_data_is_found_validated_and_redacted(spark):
    # All data in these rows are made up for the test.
    rows = [(1, "é mail a.b@x.example.org_c@y.example.org now"), (2, "ip 10.0.0.256 and 10.0.0.25"),
            (3, "card 4111 1111 1111 1111 or 4111 1111 1111 1112"), (4, "call +1 (988) 555-2485."),
            (5, "GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33"), (6, "phone: 555-123-4567"),
            (7, "order 555-123-4567"), (8, None), (9, ""), (10, "9" * 50_000 + " " + "a" * 50_000),
            (11, "1.2.3.4 " * 3000)]
    found = pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r.doc_id: r for r in found.select("*", pii.span_text(F.col("personal_data")).alias("spans"),
                                             pii.redacted(F.col("text"), F.col("personal_data")).alias("clean")).collect()}
    assert got[1].clean == "é mail <email><email> now" and got[2].clean == "ip 10.0.0.256 and <ip>"
    assert got[4].clean == "call <phone>." and got[6].clean == "phone: <local_phone>"
    assert got[5].clean == "<iban> and GB82 WEST 1234 5698 7654 33"
    assert got[3].spans == "card:5:24" and [got[i].spans for i in (7, 8, 9, 10)] == [""] * 4 and got[8].clean is None
    assert len(got[11].personal_data) == 3000 and got[11].personal_data[-1].start == 8 * 2999
