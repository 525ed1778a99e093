"""Composite reports equal the single queries that they join; salary levels and exact quantiles by example."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentlake.operators import quantiles
from talentlake.plans import live, reports, salaries, trends
from tests.oracle import assert_same, rows_of_spark


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("query, sql", [
    (reports.monthly_role_market, reports.MONTHLY_ROLE_MARKET_SQL),
    (reports.posting_salary_vs_market, reports.POSTING_SALARY_VS_MARKET_SQL),
    (reports.posting_focus_ratios, reports.POSTING_FOCUS_RATIOS_SQL),
    (live.live_salary_fallback, live.LIVE_SALARY_FALLBACK_SQL),
    (salaries.drop_salary_outliers, salaries.DROP_SALARY_OUTLIERS_SQL)])
def test_equals_sql(spark, request, query, sql, folder):
    data = request.getfixturevalue(folder)
    assert_same(query(spark, data), sql, data)


def test_market_trend_report_equals_its_parts(spark, sf001):
    report = reports.market_trend_report(spark, sf001).cache()

    def part(section):
        return rows_of_spark(report.where(F.col("section") == section).select("group_name", "position", "item", "amount"))

    assert part("trending") == rows_of_spark(trends.trending_skills(spark, sf001, n=10).select(
        "skill_category", "rank", "skill_name", "demand_count"))
    assert part("emerging") == rows_of_spark(trends.emerging_skills(spark, sf001).select(
        "skill_category", "rank", "skill_name", "recent_count"))
    assert len(part("category")) == trends.skills_by_category(spark, sf001).count()
    for role in reports.MARKET_ROLES:
        assert [r for r in part("role") if r[0] == role] == rows_of_spark(
            trends.skill_demand_by_role(spark, sf001, role).select(F.lit(role), "rank", "skill", "demand_count"))


def test_role_trend_report_equals_its_parts(spark, sf001):
    role = "Data Engineer"
    report = reports.role_trend_report(spark, sf001, roles=[role, "No such role"]).cache()

    def part(section, *columns):
        return rows_of_spark(report.where((F.col("section") == section) & (F.col("role") == role)).select(*columns))

    assert part("skill", "item", "amount") == rows_of_spark(
        trends.skill_demand_by_role(spark, sf001, role).select("skill", "demand_count"))
    assert part("timeline", "item", "day", "amount") == rows_of_spark(
        trends.skill_timeline(spark, sf001, role).select("skill", "date", "job_count"))
    trend = trends.role_salary_trend(spark, sf001, role).cache()
    assert part("salary", "day", "amount") == rows_of_spark(trend.select("date", "avg_salary"))
    overall = trend.first()
    assert dict(part("summary", "item", "amount"))["avg_salary"] == pytest.approx(overall and overall.overall_avg_salary, rel=1e-8)
    assert len(part("job", "item")) == 20
    none = report.where("role = 'No such role'").select("item", "amount").collect()
    assert {r.item: r.amount for r in none} == {"postings": 0, "avg_salary": None}


def test_each_salary_level_applies_in_turn(spark):
    history = spark.createDataFrame([
        ("Data Engineer", " Acme ", 20_000.0, None), ("data engineer", "ACME", 40_000.0, None),
        ("Data Engineer", "Other", 100.0, 300.0), ("Data Engineer", "", 50_000.0, 70_000.0)],
        "title string, company string, salary_min double, salary_max double")
    posts = [("own", "Data Engineer", "Acme", 5, None), ("company", "Data Engineer", "acme", 0, 9), ("role", "Data Engineer", "New", None, 9),
             ("blank", "Data Engineer", " ", None, None), ("default", "Plumber", "Acme", None, None)]
    rows = spark.createDataFrame([("feed", *p) for p in posts],
                                 "source string, source_id string, title string, company string, salary_min long, salary_max long")
    found = {r.source_id: (r.salary_source, r.salary_min, r.salary_max) for r in live.with_salary(rows, history).collect()}
    assert found == {"own": ("posted", 5, None), "company": ("company", 30_000, 36_000), "role": ("role", 25_050, 35_150),
                     "blank": ("role", 25_050, 35_150), "default": ("default", 500_000, 900_000)}


def test_quantiles_by_rank_equal_the_aggregates(spark):
    # Nine tenths of the rows belong to one group, many of them equal.
    rows = spark.range(5000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 7).otherwise(99).alias("g"),
                                    F.when(F.col("id") % 3 > 0, F.col("id") * 7919 % 1000 / 8).alias("v")).repartition(7)
    want = rows.groupBy("g").agg(F.count("v"), F.expr("array(percentile_disc(0.5) within group (order by v))"))
    assert rows_of_spark(quantiles.by_rank(rows, ["g"], "v", [0.5])) == rows_of_spark(want)
    want = rows.agg(F.count("v"), F.percentile("v", [0.0, 0.25, 0.9, 1.0]))
    assert rows_of_spark(quantiles.by_rank(rows, [], "v", [0.0, 0.25, 0.9, 1.0], interpolate=True)) == rows_of_spark(want)
