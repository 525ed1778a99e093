"""Resume histories grow by new resumes only; training splits are stratified, repeatable and scaled by training rows."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from talentlake.operators.ranks import numbered
from talentlake.plans import resumes, silver, training
from talentlake.sources import landing
from talentlake.sources.sinks import TableStore
from tests.oracle import assert_same, rows_of_spark


def test_rows_are_numbered_within_groups_that_span_tasks(spark):
    rows = [("hot" if i % 10 else f"g{i % 40}", (i * 7919) % 500, i) for i in range(3000)]
    found = numbered(spark.createDataFrame(rows, "g string, v int, i int").repartition(7), "g", [F.desc("v"), F.asc("i")], "n")
    places = {}
    for g, v, i in sorted(rows, key=lambda r: (r[0], -r[1], r[2])):
        places.setdefault(g, []).append(i)
    assert {(r.g, r.i): r.n for r in found.collect()} == {(g, i): n + 1 for g, ids in places.items() for n, i in enumerate(ids)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_matches_the_single_analyses(spark, request, folder):
    data = request.getfixturevalue(folder)
    history = resumes.resume_history(spark, data).checkpoint()
    assert_same(history.drop("education_level", "years_of_experience", "best_role"), resumes.RESUME_HISTORY_SQL, data)
    parsed = silver.resumes_parsed(spark, data).where("text_length is not null")
    expected = parsed.join(resumes.role_match(spark, data).where("rank = 1"), "resume_id").select(
        "resume_id", "education_level", "years_of_experience", F.col("role").alias("best_role"))
    kept = history.join(parsed.select("resume_id"), "resume_id", "left_semi").select(expected.columns)
    assert rows_of_spark(kept) == rows_of_spark(expected)


def test_history_keeps_earlier_analyses_and_adds_new_resumes_once(spark, tmp_path):
    def folder(name, texts):
        path = tmp_path / name
        for table, rows, schema in (
                ("resume_uploads", [(f"r{i}", None, t, None, 1, None) for i, t in enumerate(texts)],
                 "resume_id string, user_id string, raw_text string, file_name string, file_size long, processing_status string"),
                ("role_profiles", [("Cook", "x", ["knives"], [], [], ["kitchen"]), ("Clerk", "x", ["files"], [], [], [])],
                 "role string, category string, core_skills array<string>, important_skills array<string>, "
                 "nice_to_have array<string>, keywords array<string>")):
            df = spark.createDataFrame(rows, schema)
            if table == "resume_uploads":
                df = df.withColumn("uploaded_at", F.timestamp_seconds(F.substring("resume_id", 2, 3).cast("int")))
            df.write.parquet(str(path / f"{table}.parquet"))
        skill = spark.createDataFrame([("s1", "Knives")], "doc_id string, name string")
        skill.select("doc_id", F.struct(F.lit("1").alias("id"), "name", F.lit("x").alias("category"), F.lit("").alias("description"))
                     .alias("data"), F.struct(F.lit("").alias("collected_at"), F.lit("a").alias("source"), F.lit("").alias("query"))
                     .alias("metadata"), F.timestamp_seconds(F.lit(0)).alias("inserted_at"), F.lit("bronze").alias("layer")
                     ).write.parquet(str(path / "skill_docs.parquet"))
        return str(path)

    store = TableStore(spark, str(tmp_path / "store"))
    first = resumes.resume_history(spark, folder("a", ["Sharp knives in a kitchen", None]), "2025-01-01", store).collect()
    assert {(r.resume_id, r.position, tuple(r.skills), r.best_role, r.education_level) for r in first} == {
        ("r1", 1, (), None, None), ("r0", 2, ("Knives",), "Cook", "Not Specified")}
    # The first text has changed, but its analysis is stored already.
    later = resumes.resume_history(spark, folder("b", ["other", None, "knives"]), "2025-01-01", store).collect()
    assert {(r.resume_id, r.position, tuple(r.skills)) for r in later} == {("r2", 1, ("Knives",)), ("r1", 2, ()), ("r0", 3, ("Knives",))}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_structure_equals_a_count_in_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    texts = {r.resume_id: r.raw_text for r in landing.land_resume_documents(spark, data).where("raw_text is not null").collect()}
    found = resumes.resume_structure(spark, data).collect()
    assert len(found) == len(texts)
    for r in found:
        low = texts[r.resume_id].lower()
        assert r.sections_found == [s for s, words in resumes.SECTION_WORDS.items() if any(w in low for w in words)]
        assert r.action_verbs == len(set(re.split(r"\W+", low)) & set(resumes.ACTION_VERBS))
        assert r.metrics == sum(len(re.findall(p, low, re.ASCII)) for p in resumes.METRIC_PATTERNS)
        assert (r.sections, r.word_count) == (len(r.sections_found), len(re.findall(r"[^ \t\n\x0b\f\r]+", low)))
    assert any(r.action_verbs for r in found) and any(r.metrics for r in found)


def test_split_has_equal_shares_and_ignores_order(spark):
    rows = spark.createDataFrame([(f"j{i}", "abc"[i % 3] if i < 300 else "d", float(i % 7), 5.0) for i in range(322)]
                                 + [("same", "rare", 1.0, 5.0)] * 19, "job_id string, label string, x double, y double")
    found = training.split_by_label(rows)
    counts = {(r.label, r.split): r["count"] for r in found.groupBy("label", "split").count().collect()}
    assert counts == {(c, s): n for c in "abc" for s, n in (("test", 20), ("train", 80))} | {("d", "test"): 4, ("d", "train"): 18}
    assert rows_of_spark(found) == rows_of_spark(training.split_by_label(rows.orderBy("x").repartition(5)))
    assert rows_of_spark(found) != rows_of_spark(training.split_by_label(rows, seed=1))


def test_features_are_scaled_by_the_training_rows(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    split = training.stratified_training_split(spark, sf001, store=store)
    train = split.where("split = 'train'")
    sizes = training.POSTING_SIZES
    means, deviations = (train.agg(*[f(c) for c in sizes]).first() for f in (F.avg, F.stddev_pop))
    assert list(means) == pytest.approx([0] * 4, abs=1e-9) and list(deviations) == pytest.approx([1] * 4)
    assert {r.feature for r in store.read("feature_scale").collect()} == set(sizes)


def test_json_texts_are_landed_or_kept_in_quarantine(spark, tmp_path):
    # Made-up job documents, some of them broken on purpose.
    whole = {"doc_id": "1", "data": {"title": "Cook", "company": {"display_name": "Inn"}, "location": "Rome", "salary_min": 5,
                                     "salary_max": "n/a", "category": None, "description": "python", "created": 7},
             "metadata": {"source": "board"}, "inserted_at": "2025-01-02T03:04:05.000006Z"}
    broken = [json.dumps(whole)[:60], "", None, "[1]", "5", json.dumps(whole) + " {\"x\"", json.dumps(whole) * 2, json.dumps({"data": whole["data"]})]
    texts = [json.dumps(whole), json.dumps({"doc_id": "2"}), json.dumps({"doc_id": "3", "data": "text", "inserted_at": "never"})]
    store = TableStore(spark, str(tmp_path))
    landed = {r.job_id: r for r in landing.land_json_texts(
        spark.createDataFrame([(t,) for t in texts + broken], "value string"), store, ["Python"]).collect()}
    row = landed["1"]
    assert (row.title, row.company, row.location, row.salary_min, row.salary_max, row.category, row.requirements, row.source) == (
        "Cook", "Inn", "Rome", 5.0, None, "", "Python", "board")
    assert row.posted_date is None and row.scraped_at.microsecond == 6 and row.currency == "INR"
    assert set(landed) == {"1", "2", "3"} and landed["3"].scraped_at is None
    kept = store.read("raw_jobs_quarantine").collect()
    assert sorted(str(r.value) for r in kept) == sorted(map(str, broken)) and all(r.reason for r in kept)
