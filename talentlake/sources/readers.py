"""Generic readers: first available table, layer reads, skill dictionary files, incremental reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.session import prepare


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def read_first(spark: SparkSession, paths: Sequence[str], fmt: str = "parquet") -> DataFrame:
    """The first of several candidate sources that exists (e.g. a collector's folder, then a backup)."""
    prepare(spark)
    for path in paths:
        if _exists(spark, path):
            return spark.read.format(fmt).load(path)
    raise FileNotFoundError(f"none of the sources exists: {', '.join(paths)}")


def read_layer(spark: SparkSession, path: str, where: str | None = None, limit: int | None = None,
               order_by: Sequence[str] = ()) -> DataFrame:
    """A layer table with an optional filter and an optional row limit over a total order."""
    df = spark.read.parquet(path)
    if where:
        df = df.where(where)
    if limit is not None:
        df = df.orderBy(*(order_by or df.columns)).limit(limit)
    return df


def read_skill_dictionary(spark: SparkSession, path: str, column: str = "skill_name") -> DataFrame:
    """Distinct lower-case, trimmed, non-blank skill names of a CSV dictionary with a header row."""
    df = spark.read.option("header", True).csv(path)
    names = F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))
    return df.select(names.alias("skill")).where(F.col("skill") != "").distinct()


def read_since(df: DataFrame, column: str, high_water) -> DataFrame:
    """Rows changed after a high-water mark (everything when the mark is None)."""
    return df if high_water is None else df.where(F.col(column) > F.lit(high_water))


def retain(df: DataFrame, column: str, as_of, days: int) -> DataFrame:
    """Rows whose ``column`` lies within ``days`` days before ``as_of`` (the rest expire)."""
    limit = F.lit(as_of).cast("timestamp") - F.make_interval(days=F.lit(days))
    return df.where(F.col(column) >= limit)
