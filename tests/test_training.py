"""Joined training sets equal SQL; retraining keeps versions; compared classifiers never saw whom they predict."""

from __future__ import annotations

import threading
from collections import Counter

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from talentlake.plans import training
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_training_set_equals_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(training.combined_training_set(spark, data), training.COMBINED_TRAINING_SET_SQL, data)


def test_every_person_is_predicted_by_models_that_never_saw_them(spark):
    # Roles follow the last title, but for one role that a single fold holds: no model can have learned it there.
    people = [(i, f"{'abc'[i % 3]} worker", f"role {'abc'[i % 3]}") for i in range(120)] + [(5, "d worker", "only in fold 0")]
    frame = spark.createDataFrame(people, "person_id long, last_title string, label_text string").select(
        "*", F.col("last_title").alias("all_titles"), F.array().cast("array<string>").alias("skills"),
        F.lit("none").alias("education"), F.lit(0.0).alias("graduation_year"))
    found, model, scores = training.compare_classifiers(frame)
    rows = found.collect()
    assert Counter(r.model for r in rows) == dict.fromkeys(("logistic_regression", "random_forest", "vote"), 121)
    assert all(r.predicted_role == r.actual_role for r in rows if r.model == "vote" and r.actual_role != "only in fold 0")
    assert not any(r.predicted_role == "only in fold 0" for r in rows if r.fold == 0)
    assert {r.model for r in rows if r.selected} == {scores["selected"]}
    assert model.transform(frame).count() == 121


def test_folds_are_fitted_at_the_same_time(spark, monkeypatch):
    both, waited = threading.Barrier(2), []

    class Meeting(LogisticRegression):
        def fit(self, dataset, params=None):
            if len(waited) < 2:
                waited.append(True)
                both.wait(timeout=60)
            return super().fit(dataset, params)

    monkeypatch.setattr(training, "career_classifiers", lambda: {"met": Meeting(
        maxIter=2, predictionCol="prediction_met", rawPredictionCol="raw_met", probabilityCol="probability_met")})
    frame = spark.range(20).selectExpr(
        "id AS person_id", "concat('worker ', id % 2) AS last_title", "concat('role ', id DIV 2 % 2) AS label_text",
        "'worker' AS all_titles", "array('sql') AS skills", "'none' AS education", "0D AS graduation_year")
    found, _, _ = training.compare_classifiers(frame, folds=2)
    assert found.count() == 40


def test_weighted_scores_by_hand():
    scores = training.weighted_scores(Counter({("a", "a"): 3, ("a", "b"): 1, ("b", "b"): 1, ("c", "a"): 1}))
    assert scores["accuracy"] == scores["recall"] == pytest.approx(4 / 6)
    assert scores["precision"] == pytest.approx((4 * 0.75 + 1 * 0.5) / 6)
    assert scores["f1"] == pytest.approx((4 * 0.75 + 2 / 3) / 6)
