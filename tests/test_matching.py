"""Dictionary matching and resume parsing on rows made up for these tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from talentlake.operators.dictionary import collect_keys, contained_keys, word_boundary_pattern
from talentlake.plans import features, resumes, silver


@pytest.mark.parametrize("more", [0, 1000])
def test_small_and_large_dictionaries_find_the_same_keys(spark, more):
    names = ["", "İstanbul", "C++", "go", None] + [f"unused{i}" for i in range(more)]
    keys = collect_keys(spark.createDataFrame([(n,) for n in names], "name string"), "name")
    texts = spark.createDataFrame([(1, "İstanbul c++"), (2, "GO"), (3, "")], "id int, text string")
    found = {r.id: sorted(r.k) for r in texts.select("id", contained_keys(F.col("text"), keys, spark).alias("k")).collect()}
    assert found == {1: ["", "c++", "i̇stanbul"], 2: ["", "go"], 3: [""]}


def test_degree_words_end_at_ascii_letters_and_long_numbers_do_not_fail(spark):
    rows = spark.createDataFrame([("cafébe",), ("A BE degree",), ("12345678901 years of experience",)], "t string")
    years = silver.first_match_or_null(F.col("t"), silver.YEARS_PATTERN, 1).try_cast("int")
    found = [(r[0], r[1]) for r in rows.select(silver.education_level(F.col("t")), years).collect()]
    assert found == [("Bachelors", None), ("Bachelors", None), ("Not Specified", None)]


def test_wide_features_have_unique_columns(spark, tiny, tmp_path):
    wide = features.posting_features_wide(spark, tiny)
    assert len(set(wide.columns)) == len(wide.columns)
    wide.write.parquet(str(tmp_path / "wide"))


def test_signals_are_found_as_their_patterns_say(spark):
    # Texts made up for this test: each signal once, then words that only look like one.
    texts = ["a hybrid role", "we relocate you", "visas paid", "some travel", "on-call weeks", "on call", "bonuses", "equity",
             "stock option", "a degree", "certified", "mentoring", "customers", "client", "one team", "deadlines", "hybrids", "steam", ""]
    low = spark.createDataFrame([(t,) for t in texts], "t string")
    for name, pattern in features.POSTING_SIGNALS.items():
        found = low.select(features.has_signal(F.col("t"), name), F.col("t").rlike(pattern)).collect()
        assert [r[0] for r in found] == [r[1] for r in found] and any(r[0] for r in found)


def test_skills_are_read_once_to_rank_all_roles(spark):
    # People, skills and roles made up for this test.
    role = Row("role", "core_skills", "important_skills", "nice_to_have", "keywords")
    profiles = [role("Cook", ["knives", "ovens"], ["menus"], None, ["kitchen"]), role("Clerk", ["files"], [], [], []), role("None", [], [], [], [])]
    people = spark.createDataFrame([(1, [" Knives ", "menus"], "a Kitchen"), (2, ["FILES", None], None), (3, [], ""), (4, None, "x"), (4, [""], "x")],
                                   "id int, skills array<string>, text string")
    user = F.transform("skills", lambda s: F.reverse(F.reverse(resumes.normalize_skill(s))))
    ranked = people.select("id", resumes.ranked_roles(user, F.col("text"), profiles).alias("roles"))
    assert [(r.id, [(x.role, x.ratio) for x in r.roles]) for r in ranked.collect()] == [
        (1, [("Cook", 10 / 12), ("Clerk", 0.0), ("None", 0.0)]), (2, [("Clerk", 1.0), ("Cook", 0.0), ("None", 0.0)]),
        *[(i, [("Clerk", 0.0), ("Cook", 0.0), ("None", 0.0)]) for i in (3, 4, 4)]]
    assert ranked._jdf.queryExecution().optimizedPlan().toString().count("reverse(reverse(") == 1


def test_whole_words_are_found_from_their_literal(spark):
    # Texts made up for this test: each key alone, inside a word, and both.
    keys = ["go", "c++", ".net", "r", r"a\eb", r"x\Ey", "naïve", "é", "", "a b", "$1", "日本"]
    texts = [before + k + after for k in keys for before in ("", " ", "x", "é", "_", "-", f"x{k} ") for after in ("", ".", "1", "é", f"x {k}")] + [None]
    rows = spark.createDataFrame([(t, k) for t in texts for k in keys], "t string, k string")
    pattern = word_boundary_pattern(F.col("k"))
    for r in rows.select("t", "k", F.regexp_like("t", pattern).alias("found"), pattern.alias("pattern")).collect():
        bounded = rf"(?a:\b){re.escape(r.k)}(?a:\b)" if r.k else r"(?a:\w\w)"
        expected = None if r.t is None else bool(re.search(bounded, r.t))
        assert (r.found, r.pattern[:2]) == (expected, r"\Q"), r


def test_each_category_of_a_skill_counts_without_searching_a_map(spark):
    # Postings and skills made up for this test; a blank skill name occurs in every text.
    skills = spark.createDataFrame([(f"Skill{i:02d}", c) for i in range(60) for c in "abc"[:1 + i % 3]] + [("", "a"), ("", "b")],
                                   "skill_name string, skill_category string")
    texts = [("1", "skill00 and SKILL01", "Skill02, Skill02"), ("2", None, "skill03"), ("2", None, None), (None, "skill5", "")]
    cleaned = spark.createDataFrame(texts, "job_id string, description_clean string, requirements string").withColumns(
        {c: F.lit(None).cast("string") for c in ("title_clean", "location_standardized", "experience_level_standardized",
                                                 "employment_type_standardized")}
        | {c: F.lit(None).cast("double") for c in ("salary_min_usd", "salary_max_usd")})
    found = features.base_features(cleaned, skills)
    assert [(r.job_id, r.skill_count) for r in found.collect()] == [("1", 8), ("2", 3), ("2", 2), (None, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan and "element_at" not in plan and "keys: [" not in plan


def test_categories_of_entries_are_found_without_searching_a_map(spark):
    # Postings and skills made up for this test; a name's smallest category counts.
    skills = spark.createDataFrame([(f" Skill{i}", c) for i in range(60) for c in ("b", "a", "c")[i % 3:]] + [("none", None), (None, "a")],
                                   "skill_name string, skill_category string")
    texts = [("1", "skill0, SKILL1 ,Skill2, skill5,"), ("2", "skill2"), ("2", "other, none"), ("3", " , "), (None, "Skill0,x"), ("4", None)]
    found = features.diversity_of(spark.createDataFrame(texts, "job_id string, requirements string"), skills)
    assert [tuple(r) for r in found.collect()] == [
        ("1", 4, 2, 1.0), ("2", 1, 1, 0.0), ("2", 2, 1, 0.0), ("3", 0, 0, None), (None, 2, 2, 1.0), ("4", None, None, 0.0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan and "element_at" not in plan and "keys: [" not in plan
