"""Table sinks: whole-table replacement, keyed upserts and CSV exports.

Parquet has no MERGE, so a table is kept as a sequence of immutable versions
under ``<root>/<name>/v=<n>``. A version counts only once Spark's committer has
written its ``_SUCCESS`` marker, so a table is replaced whole or not at all: a
job that dies mid-write leaves an incomplete folder that readers ignore, and a
restart writes the same version again. Writing version ``n`` is a no-op when it
is already committed. Old versions are left in place for time travel; nothing
is deleted here.

Tables that streams feed are kept in hash buckets: a version is then a small
manifest that names the folder of each bucket, and a merge rewrites only the
buckets with new rows. Merges are idempotent, so a replayed batch changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from talentlake.session import scratch_path

BUCKET = "bucket_no"


class Part(NamedTuple):
    """Where one bucket's rows lie (nowhere if it has none), and the folder that they were derived from."""

    path: str | None
    source: str | None


MANIFEST = f"{BUCKET} int, path string, source string, layout string"


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FileSystem, works on HDFS / object stores / local)
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return bool(fs.exists(p))

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_path(name)}/v={version}"

    def versions(self, name: str) -> list[int]:
        """Committed versions of a table, ascending."""
        p, fs = self._fs(self.table_path(name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            leaf = st.getPath().getName()
            if st.isDirectory() and leaf.startswith("v=") and leaf[2:].isdigit():
                if self._exists(f"{self.version_path(name, int(leaf[2:]))}/_SUCCESS"):
                    out.append(int(leaf[2:]))
        return sorted(out)

    def current(self, name: str) -> int | None:
        v = self.versions(name)
        return v[-1] if v else None

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str, version: int | None = None) -> DataFrame:
        version = self.current(name) if version is None else version
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        table = self.spark.read.parquet(self.version_path(name, version))
        if BUCKET not in table.columns:
            return table
        rows = table.collect()
        return self._rows_of([r.path for r in rows], rows[0].layout).drop(BUCKET)

    def replace(self, name: str, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next (or the given) version; a committed version is never rewritten."""
        if version is None:
            cur = self.current(name)
            version = 0 if cur is None else cur + 1
        if self._exists(f"{self.version_path(name, version)}/_SUCCESS"):
            return version
        df.write.mode("overwrite").parquet(self.version_path(name, version))
        return version

    def upsert(self, name: str, updates: DataFrame, keys: Sequence[str], version: int | None = None) -> int:
        """New version = stored rows whose key is not in ``updates``, plus ``updates``.

        ``updates`` must hold one row per key. The anti join and the union are
        shuffled on the key only; an empty store starts from ``updates``.
        """
        cur = self.current(name)
        if version is not None and self._exists(f"{self.version_path(name, version)}/_SUCCESS"):
            return version
        if cur is None:
            merged = updates
        else:
            base = self.read(name, cur)
            merged = base.join(updates.select(*keys), list(keys), "left_anti").unionByName(
                updates.select(*base.columns))
        return self.replace(name, merged, version if version is not None else (0 if cur is None else cur + 1))


    # -- tables in hash buckets
    def _parts(self, name: str) -> tuple[dict[int, Part], str | None]:
        """The buckets of the current version and the schema of their rows; none for a table without buckets."""
        if not self.exists(name):
            return {}, None
        table = self.spark.read.parquet(self.version_path(name, self.current(name)))
        rows = table.collect() if BUCKET in table.columns else []
        return {r[BUCKET]: Part(r.path, r.source) for r in rows}, rows[0].layout if rows else None

    def _rows_of(self, paths: Sequence[str | None], layout: str) -> DataFrame:
        schema, paths = StructType.fromJson(json.loads(layout)), [p for p in paths if p]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write_parts(self, name: str, rows: DataFrame, parts: dict[int, Part], sources: dict[int, str | None]) -> None:
        """Write the buckets named in ``sources`` anew and commit a manifest of them and the other ``parts``."""
        path, layout = f"{self.table_path(name)}/parts/{uuid.uuid4().hex}", json.dumps(rows.schema.jsonValue())
        rows.repartition(BUCKET).withColumn("part", F.col(BUCKET)).write.partitionBy("part").parquet(path)
        folder, fs = self._fs(path)
        filled = {int(f.getPath().getName()[5:]) for f in fs.listStatus(folder) if f.getPath().getName().startswith("part=")}
        parts = parts | {b: Part(f"{path}/part={b}" if b in filled else None, source) for b, source in sources.items()}
        self.replace(name, self.spark.createDataFrame([(b, *p, layout) for b, p in sorted(parts.items())], MANIFEST).coalesce(1))

    def merge(self, name: str, rows: DataFrame, keys: Sequence[str], identity: Sequence[str],
              combine: Callable[[DataFrame], DataFrame], buckets: int = 16) -> list[int]:
        """Merge ``rows`` into a bucketed table and return the buckets that were rewritten.

        ``identity`` names the columns that tell a row from all others: rows already stored change
        nothing. ``combine`` turns stored and new rows of some ``keys`` into those to keep; its result
        must not depend on their order or repeats. The number of buckets is fixed by the first merge.
        """
        parts, layout = self._parts(name)
        if self.exists(name) and not parts:
            rows = self.read(name).unionByName(rows)
        buckets = max(parts) + 1 if parts else buckets
        rows = batch = rows.withColumn(BUCKET, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).persist()
        touched = range(buckets) if not parts else [r[0] for r in rows.select(BUCKET).distinct().collect()]
        if parts:
            stored = self._rows_of([parts[b].path for b in touched], layout)
            new = rows.join(stored.select(*identity), list(identity), "left_anti")
            touched = [r[0] for r in new.select(BUCKET).distinct().collect()]
            stored = self._rows_of([parts[b].path for b in touched], layout)
            rows = stored.unionByName(rows.where(F.col(BUCKET).isin(touched)))
        if touched:
            self._write_parts(name, combine(rows), parts, dict.fromkeys(touched))
        batch.unpersist()
        return sorted(touched)

    def derive(self, name: str, source: str, summarise: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
        """A bucketed summary of the bucketed table ``source``, made anew only for buckets that changed since.

        ``summarise`` gets rows and the columns to group by besides its own. Its results per bucket are
        partial: readers add them up.
        """
        parts, layout = self._parts(source)
        known, _ = self._parts(name)
        stale = {b: p.path for b, p in parts.items() if b not in known or known[b].source != p.path}
        if stale:
            self._write_parts(name, summarise(self._rows_of(list(stale.values()), layout), [BUCKET]), known, stale)
        return self.read(name)


def written(spark: SparkSession, name: str, df: DataFrame, store: TableStore | None = None,
            keys: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as table ``name`` and return the table as it then is.

    All contents are replaced or, where ``keys`` are given, only the rows of the keys in ``df``.
    Without a ``store`` the table gets a fresh folder below the shared checkpoint folder.
    """
    store = store or TableStore(spark, scratch_path(spark, name))
    if keys:
        store.upsert(name, df, keys)
    else:
        store.replace(name, df)
    return store.read(name)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as a CSV folder with a header row and doubled quotes. The folder must not exist yet."""
    df.write.mode("errorifexists").options(header=True, escape='"').csv(path)
    return path


def with_audit(df: DataFrame, layer: str, column: str = "transformed_at") -> DataFrame:
    """Add the layer name and a processing timestamp (silver / gold records)."""
    return df.withColumns({column: F.current_timestamp(), "layer": F.lit(layer)})
