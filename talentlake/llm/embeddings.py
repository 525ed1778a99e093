"""Near-duplicate vectors by cosine, compared tile by tile in the order of their principal components.

The leading components carry most of a product, so they are summed first. What the others can
still add is bounded by the norms of the two remainders, and a pair is dropped as soon as it can
no longer reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.llm.components import components, roots
from talentlake.llm.tables import stored
from talentlake.tables import read_table

TILE_ROWS = 1024
STRIP_ROWS = 128
#: Rounding that the pruning bound allows for; the decision itself uses the full product.
SLACK = 1e-9


def unit_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows' unit vectors in double precision, and the indices of the rows that have one.

    Null and zero vectors and those with null or non-finite components have none.
    """
    rows = [None if v is None else np.array([np.nan if x is None else x for x in v], float)
            for v in column.to_pylist()]
    norms = [0.0 if v is None or not np.isfinite(v).all() else np.abs(v).max(initial=0.0) for v in rows]
    valid = np.array([i for i, n in enumerate(norms) if n > 0], int)
    if not len(valid):
        return np.empty((0, 0)), valid
    scaled = np.stack([rows[i] / norms[i] for i in valid])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True), valid


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Axes (as columns) by falling share of all vectors' squares. Tasks return one small matrix each."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            units, _ = unit_rows(batch.column(0))
            total += units.T @ units if len(units) else 0.0
        yield pa.RecordBatch.from_pydict({"place": np.arange(width * width), "value": total.ravel()})

    sums = (vectors.select("embedding").mapInArrow(moments, "place long, value double")
            .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect())
    total = np.array([r.value for r in sums]).reshape(width, width)
    return np.linalg.eigh(total)[1][:, ::-1]


def tiles_of(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """(label, tile, low, high, ids, units): unit vectors in tiles of one label and like first components.

    Rows are dealt out by range of label and first component, so a label that holds most rows
    fills many tiles in many tasks.
    """
    width = len(axes)

    def rotated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, valid = unit_rows(batch.column(2))
            turned = units @ axes if len(valid) else np.empty((0, width))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(valid)), batch.column(1).take(pa.array(valid)), pa.array(turned[:, 0]),
                pa.array([v.tobytes() for v in turned], pa.binary())], ["vec_id", "label", "first", "unit"])

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []

        def tile() -> pa.RecordBatch:
            ids, labels, firsts, units = zip(*waiting)
            waiting.clear()
            return pa.RecordBatch.from_pydict({
                "label": [labels[0]], "tile": [min(ids)], "low": [min(firsts)], "high": [max(firsts)],
                "ids": [np.array(ids, np.int64).tobytes()], "units": [b"".join(units)]})

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if waiting and (waiting[0][1] != row[1] or len(waiting) == TILE_ROWS):
                    yield tile()
                waiting.append(row)
        if waiting:
            yield tile()

    turned = vectors.select("vec_id", "label", "embedding").mapInArrow(
        rotated, "vec_id long, label long, first double, unit binary")
    return (turned.repartitionByRange("label", "first", "vec_id").sortWithinPartitions("label", "first", "vec_id")
            .mapInArrow(tiled, "label long, tile long, low double, high double, ids binary, units binary"))


def close_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the pairs of unit rows whose product reaches ``threshold``."""
    steps = [k for k in (8, 16, 32) if k < a.shape[1]] + [a.shape[1]]
    rest_a, rest_b = (np.sqrt(np.maximum(0.0, np.cumsum((x * x)[:, ::-1], axis=1)[:, ::-1])) for x in (a, b))
    rest_a, rest_b = (np.pad(x, ((0, 0), (0, 1))) for x in (rest_a, rest_b))
    found = []
    for top in range(0, len(a), STRIP_ROWS):
        strip, k = a[top:top + STRIP_ROWS], steps[0]
        partial = strip[:, :k] @ b[:, :k].T
        i, j = np.nonzero(partial + np.outer(rest_a[top:top + STRIP_ROWS, k], rest_b[:, k]) >= threshold - SLACK)
        total = partial[i, j]
        for k, end in zip(steps, steps[1:]):
            total = total + np.einsum("ij,ij->i", strip[i, k:end], b[j, k:end])
            alive = total + rest_a[top + i, end] * rest_b[j, end] >= threshold - SLACK
            i, j, total = i[alive], j[alive], total[alive]
        found.append((top + i[total >= threshold], j[total >= threshold]))
    return tuple(np.concatenate(x) for x in zip(*found))


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id) for vectors (vec_id, embedding, label) linked within their label.

    Two vectors link when their labels are equal and their cosine, in double precision, reaches
    ``threshold``. ``component_id`` is the smallest id reachable by links. Vectors without a label
    or a direction link with nothing. Rows that repeat an id count as one vector, the smallest by
    label and components; rows without an id are left out. All vectors must be of one length.

    Tasks return each row's number of links and a forest of links that connects the same rows,
    never the pairs themselves.
    """
    own = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("v"))
    own = stored(own.select("vec_id", "v.label", "v.embedding"), "vectors")
    labelled = own.where("label is not null and size(embedding) > 0")
    width = labelled.agg(F.max(F.size("embedding"))).first()[0]
    alone = own.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    if width is None:
        return alone
    tiles = stored(tiles_of(labelled, principal_axes(labelled, width)), "tiles")
    reach = float(np.sqrt(2 - 2 * threshold)) + SLACK
    a, b = (tiles.select("label", *[F.col(c).alias(f"{c}_{side}") for c in ("tile", "low", "high")]) for side in "ab")
    meet = (F.col("tile_a") <= F.col("tile_b")) & (F.col("low_a") <= F.col("high_b") + reach) & (
        F.col("low_b") <= F.col("high_a") + reach)
    pairs = a.join(b, "label").where(meet).select("tile_a", "tile_b")
    for side in "ab":
        pairs = pairs.join(tiles.select(*[F.col(c).alias(f"{c}_{side}") for c in ("tile", "ids", "units")]), f"tile_{side}")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_a, tile_b, *blobs in zip(*(c.to_pylist() for c in batch.columns)):
                ids = [np.frombuffer(x, np.int64) for x in blobs[::2]]
                units = [np.frombuffer(x, float).reshape(-1, width) for x in blobs[1::2]]
                i, j = close_pairs(*units, threshold)
                if tile_a == tile_b:
                    i, j = i[i < j], j[i < j]
                    both = ids[0]
                else:
                    j, both = j + len(ids[0]), np.concatenate(ids)
                order = np.argsort(both)
                rank = np.argsort(order)
                counts = np.bincount(i, minlength=len(both)) + np.bincount(j, minlength=len(both))
                root = both[order][roots(rank[i], rank[j], len(both))][rank]
                some = counts > 0
                yield pa.RecordBatch.from_pydict({"vec_id": both[some], "n": counts[some], "root": root[some]})

    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(pairs.select("tile_a", "tile_b", "ids_a", "units_a", "ids_b", "units_b").repartition(tasks)
                   .mapInArrow(linked, "vec_id long, n long, root long"), "links")
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n"))
    reached = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (alone.join(counts, "vec_id", "left").join(reached.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n", "n_links").alias("n_links"),
                    F.coalesce("component", "component_id").alias("component_id")))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings; the smallest id of each group is kept."""
    found = near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
