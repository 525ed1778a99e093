"""Edge rows of the cleaning rules, built by hand (odd values included)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from talentlake.functions.rules import lookup, lookup_by_sets
from talentlake.functions.text import split_entries, title_letter_runs, ws_trim
from talentlake.operators.dedupe import newest_per_key
from talentlake.plans import gold, silver
from talentlake.sources import landing


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_posting_time_forms(spark):
    got = _one(spark, landing.parse_posting_time,
               ["2024-01-02T03:04:05Z", "2024-01-02 03:04:05", "bad", None, " 2024-01-02 03:04:05"])
    assert got[:2] == [dt.datetime(2024, 1, 2, 3, 4, 5)] * 2 and got[2:] == [None, None, None]


def test_currency_and_location_rules(spark):
    df = spark.createDataFrame([(83.0, "INR"), (1.0, "GBP"), (5.0, "EUR"), (5.0, "inr")], "a double, c string")
    assert [r[0] for r in df.select(silver.to_usd(F.col("a"), F.col("c"))).collect()] == [1.0, 1.27, 5.0, 5.0]
    locs = _one(spark, silver.standardize_location, ["Remote, India", "  Pune  ", "usa", None, "Kukatpally, Hyderabad"])
    # 'uk' is a plain substring rule, so 'Kukatpally' maps to United Kingdom (rule parity).
    assert locs == ["Remote", "Pune", "United States", None, "United Kingdom"]


def test_employment_and_title_rules(spark):
    assert _one(spark, silver.standardize_employment, ["Full Time", "part_time", "contract", "Internship", None]) == [
        "Full-time", "Part-time", "Contract", "Internship", "Other"]
    assert _one(spark, silver.clean_title, ["  Sr. Data–Engineer (Ingénieur)\t", None]) == ["SR DATAENGINEER INGNIEUR", None]


def test_education_parity_and_length_bounds(spark):
    assert _one(spark, silver.education_level, ["to be or not", "MSc in CS", "Ph.D.", "none"]) == [
        "Bachelors", "Masters", "PhD", "Not Specified"]
    rows = [(f"r{n}", "u", "x" * n, None, None, dt.datetime(2025, 1, 1), None) for n in (199, 200, 50000, 50001)]
    raw = spark.createDataFrame(rows + [("rn", "u", None, None, None, dt.datetime(2025, 1, 1), None)],
                                "resume_id string, user_id string, raw_text string, file_name string, file_size long, "
                                "uploaded_at timestamp, processing_status string")
    kept = sorted(r.resume_id for r in silver.parse_resumes(raw).collect())
    assert kept == ["r200", "r50000", "rn"]


def test_entries_and_trims(spark):
    assert _one(spark, lambda c: split_entries(c), [None, "", "  ", "a,, b", "\tx ,y\n"]) == [
        None, [], [], ["a", "b"], ["x", "y"]]
    assert _one(spark, ws_trim, ["\t a \n", None]) == ["a", None]
    assert _one(spark, title_letter_runs, ["node.js", "ci/cd", "machine learning"]) == ["Node.Js", "Ci/Cd",
                                                                                       "Machine Learning"]


def test_lag_uses_full_grain_and_zero_previous(spark):
    rows = []
    for month, level, n in ((1, "Senior", 2), (2, "Senior", 4), (3, "Senior", 4), (2, "Entry", 3)):
        for i in range(n):
            rows.append((f"{month}{level}{i}", "DATA ENG", "Remote", level, dt.datetime(2025, month, 5), "c", "s",
                         100.0, 200.0))
    cleaned = spark.createDataFrame(rows, "job_id string, title_clean string, location_standardized string, "
                                          "experience_level_standardized string, posted_date timestamp, "
                                          "company string, source string, salary_min_usd double, "
                                          "salary_max_usd double")
    out = {(r.month.month, r.experience_level): r for r in gold.market_trends(cleaned, dt.datetime(2025, 6, 1)).collect()}
    assert out[(2, "Senior")].prev_month_count == 2 and out[(2, "Senior")].month_over_month_growth == 100.0
    assert out[(2, "Entry")].prev_month_count is None and out[(2, "Entry")].trend_indicator == "Stable"
    assert out[(3, "Senior")].trend_indicator == "Stable"


def test_newest_per_key_keeps_null_keys_and_breaks_ties(spark):
    t = dt.datetime(2025, 1, 1)
    df = spark.createDataFrame([("a", "k", t), ("b", "k", t), ("c", None, t), ("d", None, t)],
                               "job_id string, external_id string, scraped_at timestamp")
    got = sorted(r.job_id for r in newest_per_key(df, ["external_id"], ["scraped_at", "job_id"]).collect())
    assert got == ["b", "c", "d"]


def test_lookup_by_sets_equals_a_map(spark):
    few = {f"k{i}": (None, "a", "b", "x")[i % 4] for i in range(60)} | {"": "a"}
    many = {f"k{i}": f"v{i}" for i in range(60)}
    keys = [*few, "K1", "other", None]
    for mapping, most in ((few, 100), (many, 100), (many, 5), ({}, 100)):
        found = _one(spark, lambda c: lookup_by_sets(c, mapping, "x", most), keys)
        assert found == _one(spark, lambda c: lookup(c, mapping, "x"), keys)
