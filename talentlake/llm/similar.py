"""Exact near-duplicate groups of documents by the Jaccard similarity of their word n-grams.

Two similar sets must share one of their first few elements in any common order (their prefixes).
Documents with equal sets are one class, and classes with equal prefixes and size are one group,
so copies are compared once. Groups that share a prefix element are compared in two rounds: first
each with the smallest group that holds the element, which already joins large families of near
copies; then all those that are still apart. Pairs inside a joined family are never listed.

Before whole sets are compared, each is known by a few bits that tell how far two sets differ at least.
They take a tenth of a prefix, so many unlike sets that share a chance n-gram cost little to tell apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.components import components
from talentlake.llm.firsts import later_copies
from talentlake.llm.tables import documents, stored
from talentlake.llm.texts import hash_runs, hash_spans, hash_windows, lower_ascii, mixed, runs, slices
from talentlake.operators.joins import join_dimension

#: Size of the list of the most common n-grams. It only orders elements, so it never changes results.
COMMON_NGRAMS = 1 << 18
COUNTED_AT_ONCE = 1 << 22


def ngram_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of each text; fewer words than ``width`` make one n-gram."""
    for first, last, data, bounds in slices(column):
        begins, ends, firsts = runs(data, bounds)
        words = hash_runs(lower_ascii(data), begins, ends)
        grams, _ = hash_windows(words, firsts, width)
        counts = np.diff(firsts)
        short = np.flatnonzero((counts > 0) & (counts < width))
        whole = dict(zip(short.tolist(), hash_spans(words, firsts[short], firsts[short + 1])))
        at = np.concatenate([[0], np.cumsum(np.maximum(counts - width + 1, 0))])
        for i in range(last - first):
            yield first + i, np.array([whole[i]], np.uint64) if i in whole else np.unique(grams[at[i]:at[i + 1]])


def common_ngrams(docs: DataFrame, width: int) -> np.ndarray:
    """The n-grams found in most documents, most common last.

    Tasks report those that recur among their own documents; only these small counts are shuffled.
    """

    def recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0

        def counts() -> pa.RecordBatch:
            grams, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(grams[n > 2].view(np.int64)), pa.array(n[n > 2])], ["gram", "n"])

        for batch in batches:
            for _, grams in ngram_sets(batch.column(0), width):
                waiting.append(grams)
                size += len(grams)
                if size > COUNTED_AT_ONCE:
                    yield counts()
                    size = 0
        if waiting:
            yield counts()

    rows = (docs.select("text").mapInArrow(recurring, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "gram").limit(COMMON_NGRAMS).toPandas())
    return rows["gram"].to_numpy(np.int64)[::-1].copy()


def in_order(grams: np.ndarray, common: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The n-grams as sorted numbers whose order all documents share: by hash, then the common ones by rank."""
    values = (grams >> np.uint64(2)).astype(np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, grams.view(np.int64)), len(common) - 1)
        known = common[at] == grams.view(np.int64)
        values[known] = (1 << 62) + (ranks[at[known]] << 44)
    return np.sort(values)


def parities(grams: np.ndarray, percent: int) -> np.ndarray:
    """Bits that tell whether an odd number of the n-grams falls into each of some buckets, in words of 64.

    Every bit in which two sets differ stands for an n-gram that only one of them holds. There are at least
    four buckets for each n-gram in which similar sets of this size may differ, and a power of two of words,
    so half of the words laid over the other half are the bits for half as many buckets.
    """
    apart = 2 * len(grams) * (100 - percent) / (100 + percent)
    buckets = 64 << max(0, math.ceil(math.log2(max(apart, 1) / 16)))
    odd = np.bincount((grams & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def lists(parts: list[np.ndarray]) -> pa.ListArray:
    """One list of longs for each part."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(p) for p in parts]), pa.int32()),
                                    pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64)))


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, n, check_a, check_b, prefix, marks): set size, two checksums that tell sets apart, first elements, parities."""
    listed = common_ngrams(docs, width)
    order = np.argsort(listed)
    shipped = docs.sparkSession.sparkContext.broadcast((listed[order], order))

    def begun(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, ranks = shipped.value
        for batch in batches:
            n, checks, parts, marks = [], [], [], []
            for _, grams in ngram_sets(batch.column(1), width):
                n.append(len(grams))
                checks.append((grams.sum(dtype=np.uint64), mixed(grams).sum(dtype=np.uint64)))
                least = -(-percent * len(grams) // 100)
                parts.append(in_order(grams, common, ranks)[:len(grams) - least + 1 if len(grams) else 0])
                marks.append(parities(grams, percent))
            checks = np.array(checks, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(checks[:, 0]), pa.array(checks[:, 1]), lists(parts),
                 lists(marks)], ["doc_id", "n", "check_a", "check_b", "prefix", "marks"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        begun, "doc_id long, n long, check_a long, check_b long, prefix array<long>, marks array<long>")


def whole_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, grams) of the documents whose ids are listed; of repeated ids, every text."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, grams in ngram_sets(batch.column(1), width):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, 1), pa.array([grams.view(np.int64)], pa.list_(pa.int64()))], ["id", "grams"])

    wanted = join_dimension(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), ids, "id", "left_semi")
    return wanted.mapInArrow(listed, "id long, grams array<long>")


def enough(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """True where ``shared`` common elements of sets of sizes ``a`` and ``b`` make them similar."""
    return 100 * shared >= percent * (a + b - shared)


def halved(marks: str) -> Column:
    """The parities for half as many buckets."""
    half = (F.size(marks) / 2).cast("int")
    return F.zip_with(F.slice(marks, 1, half), F.slice(marks, half + 1, half), lambda x, y: x.bitwiseXOR(y))


def could_link(percent: int) -> Column:
    """True where sets may be similar by their sizes and parities.

    Sets of sizes ``a`` and ``b`` that differ in at least ``d`` elements share at most half of ``a + b - d``.
    Parities of more than twice as many buckets are not compared; such pairs may be similar.
    """
    a, b = (F.when(F.size(f"marks_{s}") > F.size(f"marks_{t}"), halved(f"marks_{s}")).otherwise(F.col(f"marks_{s}"))
            for s, t in ("ab", "ba"))
    apart = F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    shared = F.floor((F.col("n_a") + F.col("n_b") - F.coalesce(apart, F.lit(0))) / 2)
    return enough(F.least(shared, "n_a", "n_b"), F.col("n_a"), F.col("n_b"), percent)


TILE_ROWS, TILE_WORDS = 512, 1 << 16
TILE = ("family long, tile long, low long, high long, rows binary, marks binary, "
        "pairs array<struct<a: long, b: long>>")


class Tile:
    """Ids, set sizes, components and parities of some classes."""

    def __init__(self, row: dict, side: str) -> None:
        self.ids, self.n, self.components, self.lengths = np.frombuffer(row[f"rows_{side}"], np.int64).reshape(4, -1)
        self.marks = np.frombuffer(row[f"marks_{side}"], np.int64)

    def bits(self, length: int, words: int) -> np.ndarray:
        """0 or 1 for each bucket of the rows with parities of ``length`` words, laid over each other to ``words``."""
        marks = self.marks[np.repeat(self.lengths == length, self.lengths)].reshape(-1, length // words, words)
        return np.unpackbits(np.bitwise_xor.reduce(marks, axis=1).view(np.uint8), axis=1).astype(np.float32)


def differing(a: Tile, b: Tile) -> np.ndarray:
    """Rows of ``a`` by rows of ``b``: how many elements only one of the two sets holds, at least."""
    least = np.zeros((len(a.ids), len(b.ids)), np.int64)
    for i in np.unique(a.lengths):
        for j in np.unique(b.lengths):
            x, y = a.bits(i, min(i, j)), b.bits(j, min(i, j))
            least[np.ix_(a.lengths == i, b.lengths == j)] = x.sum(1)[:, None] + y.sum(1) - 2 * (x @ y.T)
    return least


def promising_pairs(a: Tile, b: Tile, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids in different components that may be similar by :func:`could_link`'s bound."""
    total = a.n[:, None] + b.n
    most = np.minimum((total - differing(a, b)) // 2, np.minimum(a.n[:, None], b.n))
    i, j = np.nonzero((100 * most >= percent * (total - most)) & (a.components[:, None] != b.components))
    return np.minimum(a.ids[i], b.ids[j]), np.maximum(a.ids[i], b.ids[j])


def compared_tiles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Gather rows sorted by (family, n, id) into tiles of one family and list each tile's promising pairs.

    Tiles are bounded in rows and words of parities. A tile keeps its own content only where its family
    may have others: in this partition, or in the one before or after.
    """
    waiting: list[tuple] = []
    size = 0
    head = before = None

    def tile(after: int | None) -> Iterator[pa.RecordBatch]:
        families, n, ids, components, parts = zip(*waiting)
        waiting.clear()
        rows = np.array([ids, n, components, [len(p) for p in parts]], np.int64).tobytes()
        marks = np.concatenate(parts).astype(np.int64).tobytes()
        whole = families[0] not in (head, before, after) and after is not None
        inside = Tile({"rows_a": rows, "marks_a": marks}, "a")
        pairs = np.unique(np.stack(promising_pairs(inside, inside, percent)), axis=1)
        if pairs.size or not whole:
            found = pa.StructArray.from_arrays([pa.array(x) for x in pairs], ["a", "b"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([families[0]]), pa.array([ids[0]]), pa.array([n[0]]), pa.array([n[-1]]),
                 pa.array([None if whole else rows], pa.binary()), pa.array([None if whole else marks], pa.binary()),
                 pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found)],
                ["family", "tile", "low", "high", "rows", "marks", "pairs"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns[:4]), batch.column(4)):
            row = (*row[:4], row[4].values.to_numpy())
            head = row[0] if head is None else head
            if waiting and (waiting[0][0] != row[0] or len(waiting) == TILE_ROWS or size > TILE_WORDS):
                family = waiting[0][0]
                yield from tile(row[0])
                before, size = family, 0
            waiting.append(row)
            size += len(row[4])
    if waiting:
        yield from tile(None)


class Join:
    """The stored steps of one similarity join. Prefixes and parities stay in one table and are moved only for classes that need them."""

    def __init__(self, docs: DataFrame, width: int, percent: int) -> None:
        self.docs, self.width, self.percent = docs, width, percent
        sets = stored(prefixes(docs, width, percent).withColumn("begin", F.xxhash64("prefix")), "sets")
        full = sets.where("n > 0 and doc_id is not null")
        same = ["n", "check_a", "check_b"]
        small = full.select("doc_id", "begin", *same)
        classes = small.join(small.groupBy(*same).agg(F.min("doc_id").alias("id")), same)
        self.documents = sets.select("doc_id", "n")
        self.copies = classes.where("doc_id != id").select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
        kept = classes.where("doc_id = id").select("id", "n", "begin")
        groups = kept.groupBy("begin", "n").agg(F.min("id").alias("group"))
        #: (id, n, group) of each class; a group is named by its smallest id.
        self.classes = stored(kept.join(groups, ["begin", "n"]).select("id", "n", "group"), "classes")
        self.sets = full.select(F.col("doc_id").alias("id"), "n", "prefix", "marks")

    def sets_of(self, ids: DataFrame) -> DataFrame:
        """(id, n, prefix, marks) of the classes whose ids are listed once each."""
        return join_dimension(self.sets, ids, "id", "left_semi")

    def shared_elements(self) -> DataFrame:
        """(key, group, first): groups holding a prefix element that ``first``, a smaller group, holds too."""
        held = self.sets_of(self.classes.where("id = group").select("id")).select(
            F.explode("prefix").alias("key"), F.col("id").alias("doc_id"), F.lit(0).cast("long").alias("place"))
        return later_copies(held, "shared").select("key", F.col("doc_id").alias("group"), "first")

    def promising(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of classes that may be similar by their sizes and, of those left, by their parities."""
        for side in "ab":
            pairs = pairs.join(self.classes.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}")), side)
        fit = enough(F.least("n_a", "n_b"), F.col("n_a"), F.col("n_b"), self.percent)
        pairs = stored(pairs.where(fit).select("a", "b"), "sized-pairs")
        begun = pairs
        # The smaller ids recur in many pairs, so they come last: each of their parities then moves once.
        for side in "ba":
            begun = begun.join(self.sets_of(pairs.select(F.col(side).alias("id")).distinct()).select(
                F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("marks").alias(f"marks_{side}")), side)
        return begun.where(could_link(self.percent)).select("a", "b")

    def links(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of classes that are similar."""
        near = stored(pairs.distinct(), "near-pairs")
        ids = stored(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "near-ids")
        sets = stored(whole_sets(self.docs, ids, self.width), "near-sets")
        both = near
        for side in "ba":
            of_side = sets.select(F.col("id").alias(side), F.col("grams").alias(f"grams_{side}"))
            both = both.join(join_dimension(of_side, near.select(side).distinct(), side, "left_semi"), side)
        return stored(both.where(enough(F.size(F.array_intersect("grams_a", "grams_b")), F.size("grams_a"),
                                        F.size("grams_b"), self.percent)).select("a", "b"), "near-links")

    def first_pairs(self, shared: DataFrame) -> DataFrame:
        """Each group with the smallest one that shares an element, and each class with its group's smallest."""
        inside = self.classes.where("id != group").select(F.col("group").alias("a"), F.col("id").alias("b"))
        return shared.select(F.col("first").alias("a"), F.col("group").alias("b")).distinct().unionByName(inside)

    def other_pairs(self, shared: DataFrame, joined: DataFrame) -> DataFrame:
        """Pairs of classes in components still apart that may link, other than those of :meth:`first_pairs`.

        Two groups that share an element also share its first group. All groups of like size with one
        first group form a family, which is compared tile by tile inside tasks; only promising pairs come out.
        """
        named = joined.withColumnRenamed("node", "id")
        members = self.classes.select("id", "group", "n").join(named, "id", "left")
        members = stored(members.withColumn("component", F.coalesce("component", "id")), "members")
        groups = members.groupBy("group").agg(F.first("n").alias("n"), F.min("component").alias("low"),
                                              F.max("component").alias("high"), F.count("*").alias("size"))
        # A first group has met only the smallest class of each other group, so it enters its own family
        # where either of the two has more classes.
        several = stored(groups.where("size > 1").select("group"), "large-groups")
        met = [join_dimension(shared, several.select(F.col("group").alias(side)), side, "left_semi").select("key", "first")
               for side in ("first", "group")]
        heads = met[0].unionByName(met[1]).distinct().select("key", F.col("first").alias("group"), "first")
        # Most elements are held within one component, so they are left out before rows are doubled for their bands.
        held = shared.unionByName(heads).join(groups.select("group", "n", "low", "high"), "group")
        mixed = held.groupBy("key").agg(F.min("low").alias("least"), F.max("high").alias("most")).where("least < most")
        held = stored(held.join(mixed.select("key"), "key", "left_semi"), "apart")
        # Similar sets lie in the same band of sizes or in neighbouring ones, so each row enters its own band's
        # family and the next one's. A family without rows of its own band repeats the one before it.
        band = F.floor(F.log("n") / math.log(100 / self.percent) * 0.999)
        holders = held.select("*", F.posexplode(F.array(F.xxhash64("first", band), F.xxhash64("first", band + 1)))
                              .alias("step", "family"))
        apart = holders.groupBy("key", "family").agg(F.min("low").alias("least"), F.max("high").alias("most"),
                                                     F.min("step").alias("step"))
        apart = apart.where("least < most and step = 0").select("key", "family")
        families = holders.join(apart, ["key", "family"]).select("family", "group").distinct()
        alike = groups.where("low < high and size > 2").select(F.col("group").alias("family"), "group")
        rows = stored(families.unionByName(alike).join(members, "group").select("family", "id", "component"),
                      "family-members")
        rows = rows.join(self.sets_of(rows.select("id").distinct()), "id")
        percent = self.percent
        tiles = stored(rows.select("family", "n", "id", "component", "marks").repartitionByRange("family", "n", "id")
                       .sortWithinPartitions("family", "n", "id")
                       .mapInArrow(lambda batches: compared_tiles(batches, percent), TILE), "families")
        inside = tiles.select(F.explode("pairs").alias("pair")).select("pair.*")
        kept = tiles.where("rows is not null").drop("pairs")
        large = join_dimension(kept, kept.groupBy("family").count().where("count > 1").select("family"), "family",
                               "left_semi")
        a, b = (large.select("family", *[F.col(c).alias(f"{c}_{s}") for c in kept.columns[1:]]) for s in "ab")

        def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    pairs = promising_pairs(*[Tile(row, side) for side in "ab"], percent)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], ["a", "b"])

        sizes = enough(F.least("high_a", "high_b"), F.greatest("low_a", "low_b"), F.least("high_a", "high_b"), percent)
        meet = (F.col("tile_a") < F.col("tile_b")) & (sizes | (F.greatest("low_a", "low_b") <= F.least("high_a", "high_b")))
        return inside.unionByName(a.join(b, "family").where(meet).mapInArrow(promising, "a long, b long")).distinct()


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by similar sets of word n-grams.

    Two documents link when their sets' Jaccard similarity is at least ``percent`` of a hundred. A
    set holds the distinct runs of ``width`` words, A-Z in lower case; a text with fewer words has
    them all as its one element. ``component_id`` is the smallest doc_id reachable by links. Null
    and wordless texts link with nothing. Documents without an id have no component; rows that
    repeat an id count as one document with several texts. Other columns are not read.
    """
    join = Join(docs, width, percent)
    shared = join.shared_elements()
    first = stored(join.first_pairs(shared), "first-pairs")
    links = join.links(join.promising(first))
    others = join.links(join.other_pairs(shared, components(links)).join(first, ["a", "b"], "left_anti"))
    found = components(links.unionByName(others).unionByName(join.copies)).withColumnRenamed("node", "doc_id")
    return join.documents.join(found, "doc_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word runs are at least 85 % alike."""
    return similar_documents(documents(spark, data_dir), width=4, percent=85)
