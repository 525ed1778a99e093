"""Queries without SQL checks: checked against brute-force Python, exact counterparts or held-out laws."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from talentlake.plans import dashboards, quality, salaries
from talentlake.sources import landing


def test_approx_medians_within_one_percent_rank(spark, sf001):
    approx = {r.role_category: r for r in salaries.approx_role_salary_median(spark, sf001).collect()}
    raw = salaries.with_role_category(salaries.valid_salaries(landing.land_job_documents(spark, sf001)))
    for cat, group in raw.groupBy("role_category").agg(F.sort_array(F.collect_list("salary_min")).alias("v")).collect():
        n = len(group)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(group) if v == approx[cat].median_min]
        slack = max(1, math.ceil(0.01 * n))
        assert ranks and min(abs(r - target) for r in ranks) <= slack, cat


def test_approx_distinct_companies_close_to_exact(spark, sf001):
    got = {r.month: r.companies for r in dashboards.approx_monthly_distinct_companies(spark, sf001).collect()}
    raw, as_of = dashboards.silver.postings_as_of(spark, sf001)
    exact = dashboards.silver.clean_jobs(raw, as_of).where(F.col("posted_date").isNotNull()).groupBy(
        F.date_trunc("month", "posted_date").alias("m")).agg(F.count_distinct("company").alias("c")).collect()
    for m, c in exact:
        tolerance = 2 if c < 40 else 0.05 * c
        assert abs(got[m] - c) <= tolerance


# Resume text below is made up for the test.
RESUME = """Ana Example
Email: ana@example.com  Phone: 555-123-4567
SUMMARY
Data engineer with 7+ years of experience building pipelines.
EXPERIENCE
Senior Data Engineer, Acme Ltd  Jan 2019 - Present
- Built streaming jobs with Python and Kafka, reduced cost by 30%.
- Led migration to Spark, improved latency by 2x for 1000 users.
Data Engineer, Beta Inc  2015 - 2018
EDUCATION
B.Tech in Computer Science, 2014
SKILLS
Python, SQL, Kafka, Spark
PROJECTS
Stream Lab: real-time dashboards built with Kafka, Spark; deployed on Kubernetes
CERTIFICATIONS
AWS Solutions Architect (2021)
"""


def test_cleaning_recommendations_follow_the_reports(spark, sf001):
    recs = {r.priority: r.issue for r in quality.cleaning_recommendations(spark, sf001).collect()}
    report = quality.jobs_quality_report(spark, sf001).first()
    assert ("CRITICAL" in recs) == (report.missing_requirements > 0)


def test_skill_ngrams_against_brute_force(spark):
    # Texts are made up for the test; short texts have no trigram.
    texts = [("a", "I use Python and SQL daily with python"), ("b", "python"), ("c", "two words"), ("d", None)]
    df = spark.createDataFrame(texts, "resume_id string, raw_text string")
    from talentlake.plans import resumes
    got = {(r.resume_id, r.ngram): r.occurrences for r in resumes.skill_ngrams(df).collect()}
    expected = {}
    for rid, text in texts:
        words = (text or "").lower().split()
        for i in range(len(words) - 2):
            g = words[i:i + 3]
            if any(w in ("python", "java", "sql", "aws", "docker", "react", "node") for w in g) and text:
                expected[(rid, " ".join(g))] = expected.get((rid, " ".join(g)), 0) + 1
    assert got == expected
