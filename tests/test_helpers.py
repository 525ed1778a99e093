"""Readers, title / text rules, ensembles and class weights on rows built by the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from talentlake.plans import features
from talentlake.sources import readers


def test_readers(spark, tmp_path):
    csv = tmp_path / "skills.csv"
    csv.write_text("skill_name,category\n Python ,Lang\npython,Lang\n\t,Other\nSQL,DB\n")
    got = sorted(r.skill for r in readers.read_skill_dictionary(spark, str(csv)).collect())
    assert got == ["python", "sql"]
    df = spark.createDataFrame([(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2025, 3, 1))], "id int, ts timestamp")
    assert [r.id for r in readers.read_since(df, "ts", dt.datetime(2025, 2, 1)).collect()] == [2]
    assert [r.id for r in readers.retain(df, "ts", dt.datetime(2025, 3, 15), 30).collect()] == [2]
    path = str(tmp_path / "layer")
    df.write.parquet(path)
    assert readers.read_first(spark, [str(tmp_path / "missing"), path]).count() == 2
    assert [r.id for r in readers.read_layer(spark, path, "id > 0", 1, ["id"]).collect()] == [1]


def test_title_years_phrases_and_scored_skills(spark):
    df = spark.createDataFrame([("Senior X", "uses python, python and sql"), ("3-5 years Y", None),
                                ("X", "entry level role")], "title string, text string")
    rows = df.select(features.years_from_title(F.col("title")).alias("y"),
                     features.years_from_title(F.col("title"), features.TITLE_YEARS_SENIOR_SIX).alias("y6"),
                     features.experience_phrase(F.col("text")).alias("p"),
                     features.score_skills(F.col("title"), F.col("text"), ["SQL", "Python", "Go"]).alias("s")).collect()
    assert [(r.y, r.y6) for r in rows] == [(5, 6), (5, 5), (2, 2)]
    assert [r.p for r in rows] == [None, None, "entry level"]
    assert rows[0].s == ["python", "sql"]
