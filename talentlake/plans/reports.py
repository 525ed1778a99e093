"""Reports that join several market analyses, and each posting's place in its market."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.text import split_entries, ws_trim
from talentlake.operators import quantiles
from talentlake.operators.topk import top_k_per_group
from talentlake.plans import salaries, silver, trends
from talentlake.session import checkpoint_root
from talentlake.sources import landing
from talentlake.tables import read_table

MARKET_ROLES = ("Data Analyst", "Data Engineer", "Backend Developer", "Frontend Developer")


def settled_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw postings without their long texts, landed once for all parts of a report."""
    checkpoint_root(spark)
    raw = landing.land_job_documents(spark, data_dir)
    return raw.select("job_id", "title", "requirements", "salary_min", "salary_max", "scraped_at").checkpoint()


def per_role(postings: DataFrame, roles: Sequence[str]) -> DataFrame:
    """Each posting once for every role that its title contains, ignoring case."""
    title = F.lower("title")
    return postings.withColumn("role", F.explode(F.filter(F.array(*map(F.lit, roles)), lambda r: title.contains(F.lower(r)))))


def top_skills(postings: DataFrame, n: int) -> DataFrame:
    """(rank, role, skill, demand_count): the ``n`` skills that each role's postings list most."""
    skill = F.explode(F.split("requirements", ",")).alias("skill")
    counts = postings.select("role", skill).groupBy("role", F.lower(ws_trim(F.col("skill"))).alias("skill")).agg(
        F.count("*").alias("demand_count"))
    return top_k_per_group(counts, ["role"], [F.desc("demand_count"), F.asc("skill")], n)


def market_trend_report(spark: SparkSession, data_dir: str, as_of=None, roles: Sequence[str] = MARKET_ROLES) -> DataFrame:
    """Trending and emerging skills, the skills of each category, and the demand of ``roles``, in one table."""
    def entries(section: str, rows: DataFrame, group: str, item: str, amount: str, position: str = "rank") -> DataFrame:
        return rows.select(F.lit(section).alias("section"), F.col(group).alias("group_name"), F.col(position).cast("int").alias(
            "position"), F.col(item).alias("item"), F.col(amount).cast("long").alias("amount"))

    by_frequency = Window.partitionBy("skill_category").orderBy(F.desc("frequency"), F.asc("skill_name"))
    listed = trends.skills_by_category(spark, data_dir).withColumn("rank", F.row_number().over(by_frequency))
    demand = top_skills(per_role(settled_postings(spark, data_dir), roles), 15)
    return (entries("trending", trends.trending_skills(spark, data_dir, as_of, n=10), "skill_category", "skill_name", "demand_count")
            .unionByName(entries("emerging", trends.emerging_skills(spark, data_dir, as_of), "skill_category", "skill_name",
                                 "recent_count"))
            .unionByName(entries("category", listed, "skill_category", "skill_name", "frequency"))
            .unionByName(entries("role", demand, "role", "skill", "demand_count")))


def role_trend_report(spark: SparkSession, data_dir: str, as_of=None, days: int = 30,
                      roles: Sequence[str] | None = None) -> DataFrame:
    """Top skills, their daily timeline, daily salaries, newest postings and totals of every role, in one table.

    All roles are counted together, in one pass over the postings for each section. ``roles`` defaults to
    those of the role profiles.
    """
    as_of = landing.default_as_of(spark, data_dir) if as_of is None else as_of
    roles = roles or [r.role for r in read_table(spark, data_dir, "role_profiles").select("role").distinct().collect()]
    raw = settled_postings(spark, data_dir)
    posts, day = per_role(raw, roles), F.to_date("scraped_at")
    recent = trends.scraped_between(posts, as_of, days)

    def entries(section: str, rows: DataFrame, item: Column | str, amount: Column | str | None, day: Column | str | None = None):
        day, amount = (F.lit(None) if c is None else F.col(c) if isinstance(c, str) else c for c in (day, amount))
        return rows.select("role", F.lit(section).alias("section"), (F.col(item) if isinstance(item, str) else item).alias("item"),
                           day.cast("date").alias("day"), amount.cast("double").alias("amount"))

    skills = top_skills(posts, 15)
    # Five skills per role, next to each of its postings.
    first = skills.where("rank <= 5").groupBy("role").agg(F.collect_list("skill").alias("skills"))
    listed = F.lower("requirements")
    found = recent.join(F.broadcast(first), "role").select(
        "role", day.alias("day"), F.explode(F.filter("skills", lambda s: listed.contains(s))).alias("skill"))
    timeline = found.groupBy("role", "skill", "day").agg(F.count("*").alias("n"))
    daily = salaries.valid_salaries(recent).groupBy("role", day.alias("day")).agg(
        F.avg((F.col("salary_min") + F.col("salary_max")) / 2).alias("avg_salary"))
    newest = top_k_per_group(posts, ["role"], [F.desc("scraped_at"), F.asc("job_id")], 20)
    every = spark.createDataFrame([(r,) for r in roles], "role string")
    totals = every.join(posts.groupBy("role").agg(F.count("*").alias("n")), "role", "left").fillna(0, ["n"])
    means = every.join(daily.groupBy("role").agg(F.avg("avg_salary").alias("mean")), "role", "left")
    parts = [entries("skill", skills, "skill", "demand_count"), entries("timeline", timeline, "skill", "n", "day"),
             entries("salary", daily, F.lit("avg_salary"), "avg_salary", "day"), entries("job", newest, "job_id", None, day),
             entries("summary", totals, F.lit("postings"), "n"), entries("summary", means, F.lit("avg_salary"), "mean")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def monthly_role_market(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Postings, share and mean salary per month and role category, with the change against the month before."""
    posts = silver.jobs_cleaned(spark, data_dir, as_of).where(F.col("posted_date").isNotNull())
    paid = (F.col("salary_min_usd") > 0) & (F.col("salary_max_usd") > 0)
    series = posts.groupBy(F.trunc("posted_date", "month").alias("month"),
                           salaries.role_category(F.col("title_original")).alias("role_category")).agg(
        F.count("*").alias("postings"),
        F.avg(F.when(paid, (F.col("salary_min_usd") + F.col("salary_max_usd")) / 2)).alias("avg_salary_usd"))
    before = Window.partitionBy("role_category").orderBy("month")
    previous = F.when(F.lag("month").over(before) == F.add_months("month", -1), F.lag("avg_salary_usd").over(before))
    return series.select("month", "role_category", "postings",
                         (F.col("postings") / F.sum("postings").over(Window.partitionBy("month"))).alias("share"),
                         "avg_salary_usd", (F.col("avg_salary_usd") / previous - 1).alias("salary_change"))


def posting_salary_vs_market(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """How far each posting's salary lies from the exact median of its role category."""
    paid = (F.col("salary_min_usd") > 0) & (F.col("salary_max_usd") > 0)
    posts = silver.jobs_cleaned(spark, data_dir, as_of).select(
        "job_id", salaries.role_category(F.col("title_original")).alias("role_category"),
        F.when(paid, (F.col("salary_min_usd") + F.col("salary_max_usd")) / 2).alias("midpoint_usd"))
    market = quantiles.by_rank(posts, ["role_category"], "midpoint_usd", [0.5]).select(
        "role_category", F.col("size").alias("role_postings"), F.col("quantiles")[0].alias("role_median_usd"))
    # One row per role category, which the rules bound.
    return posts.join(F.broadcast(market), "role_category", "left").select(
        "job_id", "role_category", "midpoint_usd", F.coalesce("role_postings", F.lit(0)).alias("role_postings"), "role_median_usd",
        (100 * (F.col("midpoint_usd") - F.col("role_median_usd")) / F.col("role_median_usd")).alias("difference_pct"))


#: Words that place a posting in a line of work.
FOCUS_KEYWORDS = {
    "data_focus": ("data", "sql", "analysis", "statistics", "ml", "pandas", "tableau"),
    "dev_focus": ("software", "developer", "web", "javascript", "frontend", "backend", "api"),
    "mgmt_focus": ("product", "project", "management", "agile", "scrum", "roadmap", "strategy"),
    "sales_focus": ("sales", "crm", "client", "relationship", "negotiation", "marketing", "branding"),
    "finance_focus": ("finance", "accounting", "audit", "tax", "excel", "financial"),
    "hr_focus": ("hr", "recruitment", "talent", "human resources", "payroll", "onboarding"),
}


def posting_focus_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each line of work's and each role profile's keywords in a posting's skills, where above 0.

    Role profiles also count keywords in the title.
    """
    profiles = read_table(spark, data_dir, "role_profiles").select("role", "keywords").collect()
    posts = landing.land_job_documents(spark, data_dir).select(
        "job_id", F.coalesce(F.lower("title"), F.lit("")).alias("title"),
        F.coalesce(split_entries("requirements", lower=True), F.array().cast("array<string>")).alias("skills"))
    posts = posts.withColumn("text", F.array_join("skills", " "))

    def ratio(name: str, words: Sequence[str], *texts: str) -> Column:
        hits = [F.greatest(*[F.col(t).contains(w).cast("int") for t in texts], F.lit(0)) for w in sorted(words)]
        return F.struct(F.lit(name).alias("feature"), (sum(hits, F.lit(0)) / (F.size("skills") + 1)).alias("ratio"))

    features = [ratio(name, words, "text") for name, words in FOCUS_KEYWORDS.items()]
    features += [ratio(f"match:{p.role}", {k.lower() for k in p.keywords if k}, "text", "title") for p in profiles]
    return posts.select("job_id", F.inline(F.array(*features))).where("ratio > 0")


MONTHLY_ROLE_MARKET_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', posted_date) AS DATE) AS month, {salaries.role_category_sql("title_original")} AS role_category,
                  count(*) AS postings,
                  avg((salary_min_usd + salary_max_usd) / 2) FILTER (WHERE salary_min_usd > 0 AND salary_max_usd > 0) AS avg_salary_usd
           FROM ({silver.JOBS_CLEANED_SQL}) WHERE posted_date IS NOT NULL GROUP BY ALL)
SELECT m.*, m.postings / sum(m.postings) OVER (PARTITION BY m.month) AS share, m.avg_salary_usd / p.avg_salary_usd - 1 AS salary_change
FROM m LEFT JOIN m p ON p.role_category = m.role_category AND p.month = m.month - INTERVAL 1 MONTH
"""

POSTING_SALARY_VS_MARKET_SQL = f"""
WITH j AS (SELECT job_id, {salaries.role_category_sql("title_original")} AS role_category,
                  CASE WHEN salary_min_usd > 0 AND salary_max_usd > 0 THEN (salary_min_usd + salary_max_usd) / 2 END AS midpoint_usd
           FROM ({silver.JOBS_CLEANED_SQL})),
r AS (SELECT role_category, count(midpoint_usd) AS role_postings, quantile_disc(midpoint_usd, 0.5) AS role_median_usd FROM j GROUP BY 1)
SELECT j.*, role_postings, role_median_usd, 100 * (midpoint_usd - role_median_usd) / role_median_usd AS difference_pct
FROM j JOIN r USING (role_category)
"""

POSTING_FOCUS_RATIOS_SQL = f"""
WITH s AS (SELECT job_id, coalesce(lower(title), '') AS title,
                  list_filter(list_transform(coalesce(string_split(lower(requirements), ','), []), lambda x: trim(x)), lambda x: x != '') AS skills
           FROM ({landing.RAW_JOBS_SQL})),
f AS (SELECT unnest([{", ".join(f"'{n}'" for n, w in FOCUS_KEYWORDS.items() for _ in w)}]) AS feature,
             unnest([{", ".join(f"'{k}'" for w in FOCUS_KEYWORDS.values() for k in w)}]) AS word, false AS titles
      UNION ALL SELECT DISTINCT 'match:' || role, lower(unnest(keywords)), true FROM role_profiles)
SELECT job_id, feature, count(*) / (any_value(len(skills)) + 1) AS ratio FROM s, f
WHERE contains(array_to_string(skills, ' '), word) OR (titles AND contains(title, word)) GROUP BY job_id, feature
"""
