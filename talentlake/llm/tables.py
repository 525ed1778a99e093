"""Reading the corpus tables, and cutting lineage through tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.session import scratch_path
from talentlake.tables import read_table


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", text_heavy=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the folder that ``spark.checkpoint.dir`` names and read it back.

    Later steps then read one settled result, whatever executors are lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
