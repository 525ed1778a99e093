"""Training beyond one table and one model: joined training sets, versioned retraining, model comparison."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talentlake.functions.text import split_entries, ws_trim
from talentlake.operators.dedupe import newest_per_key
from talentlake.operators.joins import join_dimension
from talentlake.operators.quantiles import by_rank
from talentlake.plans import live, models, salaries, silver
from talentlake.session import checkpoint_root, scratch_path
from talentlake.sources import landing
from talentlake.sources.sinks import TableStore, written
from talentlake.tables import as_of_column, read_table

# ---------------------------------------------------------------- warehouse and live postings together


def joined_postings(warehouse: DataFrame, polls: DataFrame) -> DataFrame:
    """One training row per (title, company, location): the warehouse's before a live one, then the newest.

    Rows without a title are dropped. Salaries are in USD; an unknown currency counts as INR.
    """
    sides = (
        warehouse.select("title", "company", "location", F.col("job_id").alias("id"), F.lit("warehouse").alias("origin"),
                         split_entries("requirements").alias("skills"), "description", "currency", "salary_min", "salary_max",
                         F.col("employment_type").alias("job_type"), F.col("scraped_at").alias("seen")),
        polls.select("title", "company", "location", F.concat_ws(":", "source", "source_id").alias("id"),
                     F.lit("live").alias("origin"),
                     F.filter(F.transform("skills", lambda s: ws_trim(s)), lambda s: s != "").alias("skills"), "description",
                     "currency", F.col("salary_min").cast("double"), F.col("salary_max").cast("double"), "job_type",
                     F.col("ingested_at").alias("seen")))
    rows = sides[0].unionByName(sides[1]).where(F.col("title").isNotNull()).fillna(
        {"company": "", "location": "", "currency": "INR", "job_type": "full_time"})
    # 'warehouse' sorts after 'live', and the largest order wins.
    kept = newest_per_key(rows, ["title", "company", "location"], ["origin", "seen", "id"])
    skills = F.coalesce("skills", F.array().cast("array<string>"))
    return kept.select(
        "title", "company", "location", "id", "origin", salaries.role_category(F.col("title")).alias("career"),
        skills.alias("skills"), F.size(skills).alias("skills_count"),
        F.coalesce(F.length("description"), F.lit(0)).alias("description_length"), "currency",
        *[silver.to_usd(F.col(c), F.col("currency")).alias(f"{c}_usd") for c in ("salary_min", "salary_max")],
        F.coalesce((F.col("salary_min") > 0).cast("int"), F.lit(0)).alias("has_salary"), "job_type")


def combined_training_set(spark: SparkSession, data_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Warehouse postings and the active live ones of the last ``days`` days, without repeats of the same job."""
    end = as_of_column(live.live_as_of(spark, data_dir) if as_of is None else as_of)
    polls = live.merged_live_postings(spark, data_dir).where(
        F.col("is_active") & F.col("ingested_at").between(end - F.make_interval(days=F.lit(days)), end))
    return joined_postings(landing.land_job_documents(spark, data_dir), polls)


# ---------------------------------------------------------------- training and test rows with equal shares of each label

def split_by_label(rows: DataFrame, share: float = 0.2, seed: int = 42, least: int = 20) -> DataFrame:
    """``rows`` (job_id, label, ...) with a ``split``: ``share`` of each label's rows are 'test', the others 'train'.

    Shares are rounded half up, and labels with fewer than ``least`` rows are left out. Each row draws a
    number from its id and the seed, and the smallest numbers of a label are its test rows, so the split
    does not depend on order or partitions. Rows that repeat an id draw apart.
    """
    checkpoint_root(rows.sparkSession)
    copy = F.row_number().over(Window.partitionBy("job_id").orderBy(*[c for c in rows.columns if c != "job_id"]))
    # 52 bits, which a double holds exactly.
    drawn = rows.withColumn("_draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "job_id", copy), 12)).checkpoint()
    cuts = by_rank(drawn, ["label"], "_draw", [share]).where(F.col("size") >= least).select(
        "label", F.col("quantiles")[0].alias("_cut"),
        (F.floor(F.col("size") * share + 0.5) == F.ceil(F.col("size") * share)).alias("_with_cut"))
    test = (F.col("_draw") < F.col("_cut")) | ((F.col("_draw") == F.col("_cut")) & F.col("_with_cut"))
    return join_dimension(drawn, cuts, "label").select(*rows.columns, F.when(test, "test").otherwise("train").alias("split"))


def standardised(rows: DataFrame, features: list[str], store: TableStore) -> DataFrame:
    """``rows`` with their features less the mean, by the standard deviation, both of the 'train' rows alone.

    A feature that never differs becomes 0. Table ``feature_scale`` keeps both per feature for later scoring.
    """
    train = rows.where("split = 'train'")
    scale = train.agg(*[f(c).alias(f"{n}_{c}") for c in features for n, f in (("mean", F.avg), ("deviation", F.stddev_pop))])
    table = written(rows.sparkSession, "feature_scale", scale.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"mean_{c}").alias("mean"), F.col(f"deviation_{c}").alias("deviation"))
        for c in features]))), store)
    known = {r.feature: r for r in table.collect()}
    return rows.withColumns({c: F.when(F.lit(bool(known[c].deviation)), (F.col(c) - F.lit(known[c]["mean"])) / F.lit(known[c].deviation))
                             .otherwise(0.0) for c in features})


POSTING_SIZES = ["title_length", "description_length", "skill_count", "salary_midpoint"]


def stratified_training_split(spark: SparkSession, data_dir: str, seed: int = 42, store: TableStore | None = None) -> DataFrame:
    """Postings with a valid salary as training and test rows, with equal role shares and standardised features."""
    raw = salaries.with_role_category(landing.land_job_documents(spark, data_dir)).where(
        "salary_min > 0 and salary_max > 0 and salary_min <= salary_max")
    middle = (silver.to_usd(F.col("salary_min"), F.col("currency")) + silver.to_usd(F.col("salary_max"), F.col("currency"))) / 2
    rows = raw.select("job_id", F.col("role_category").alias("label"),
                      *[F.coalesce(F.length(c), F.lit(0)).cast("double").alias(f"{c}_length") for c in ("title", "description")],
                      F.size(split_entries("requirements")).cast("double").alias("skill_count"), middle.alias("salary_midpoint"))
    store = store or TableStore(spark, scratch_path(spark, "training-split"))
    return standardised(split_by_label(rows, seed=seed), POSTING_SIZES, store).select("job_id", "label", "split", *POSTING_SIZES)


# ---------------------------------------------------------------- salary model, retrained in versions

def retrain_pipeline() -> Pipeline:
    kinds = ["currency", "origin", "career", "job_type"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in kinds]
    stages.append(OneHotEncoder(inputCols=[f"{c}_idx" for c in kinds], outputCols=[f"{c}_vec" for c in kinds], handleInvalid="keep"))
    for c in ("title", "location"):
        stages += [RegexTokenizer(inputCol=c, outputCol=f"{c}_words", pattern=r"[^\p{L}\p{N}]+"),
                   HashingTF(inputCol=f"{c}_words", outputCol=f"{c}_vec", numFeatures=512, binary=True)]
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in (*kinds, "title", "location")] + ["skills_count", "description_length"],
                                  outputCol="features"))
    return Pipeline(stages=[*stages, GBTRegressor(featuresCol="features", labelCol="log_actual", maxIter=30, maxDepth=5, stepSize=0.2,
                                                  seed=models.SEED)])


def learned_rows(train: DataFrame) -> dict:
    """What tells one training set from another: its rows per origin and a checksum that any order gives."""
    row = F.xxhash64("id", "origin", "actual", "title", "location").cast("decimal(38,0)")
    found = train.groupBy("origin").agg(F.count("*").alias("n"), F.sum(row).cast("string").alias("sum")).collect()
    return {r.origin: [r.n, r["sum"]] for r in found}


def retrain_salaries(spark: SparkSession, rows: DataFrame, store: models.ModelStore) -> tuple[DataFrame, int]:
    """(predictions for the held-out rows, model version). Ids that end in 0, 1 or 2 are held out.

    A saved model records the rows that it learned from: with the same rows again it is used as it is,
    otherwise the next version is fitted and saved with its held-out errors.
    """
    valid = (F.col("salary_min_usd") > 0) & (F.col("salary_max_usd") > 0) & (F.col("salary_min_usd") <= F.col("salary_max_usd"))
    actual = (F.col("salary_min_usd") + F.col("salary_max_usd")) / 2
    checkpoint_root(spark)
    rows = rows.where(valid).withColumn("actual", actual).withColumn("log_actual", F.log1p("actual")).drop("skills").checkpoint()
    held_out = F.substring("id", -1, 1).isin("0", "1", "2")
    train, test = rows.where(~held_out), rows.where(held_out)
    learned = learned_rows(train)
    if not learned:
        raise ValueError("no posting with a valid salary to learn from")
    saved, meta = store.load("combined_salary") if store._versions("combined_salary") else (None, {"metrics": {}})
    if meta["metrics"].get("learned") == learned:
        return saved.transform(test).withColumn("predicted", F.expm1("prediction")), meta["version"]
    model = retrain_pipeline().fit(models.sized_for_training(train))
    scored = model.transform(test).withColumn("predicted", F.expm1("prediction"))
    errors = models.salary_metrics(scored) if not scored.isEmpty() else {}
    return scored, store.save("combined_salary", model, errors | {"learned": learned})


def incremental_salary_retrain(spark: SparkSession, data_dir: str, as_of=None, store: models.ModelStore | None = None) -> DataFrame:
    """Retrain the salary model on warehouse and live postings if there are new ones; held-out predictions."""
    scored, _ = retrain_salaries(spark, combined_training_set(spark, data_dir, as_of), store or models.ModelStore(spark))
    return scored.select("id", "origin", "actual", "predicted")


# ---------------------------------------------------------------- career classifiers compared

def career_classifiers() -> dict[str, object]:
    """The kinds of classifier that compete; each writes columns of its own, so one pass scores with all."""
    made = {"logistic_regression": LogisticRegression(maxIter=50, regParam=0.01, family="multinomial"),
            "random_forest": RandomForestClassifier(numTrees=60, maxDepth=12, featureSubsetStrategy="0.1", seed=models.SEED)}
    for name, classifier in made.items():
        classifier.setFeaturesCol("features").setLabelCol("label").setPredictionCol(f"prediction_{name}")
        classifier.setRawPredictionCol(f"raw_{name}").setProbabilityCol(f"probability_{name}")
    return made


def weighted_scores(counts: Counter) -> dict[str, float]:
    """Accuracy, and precision, recall and F1 weighted by role, from counts of (actual, predicted)."""
    total, actual, predicted = sum(counts.values()), Counter(), Counter()
    for (a, p), n in counts.items():
        actual[a] += n
        predicted[p] += n
    out = {"accuracy": sum(counts[r, r] for r in actual) / total, "precision": 0.0, "recall": 0.0, "f1": 0.0}
    for role, n in actual.items():
        hits = counts[role, role]
        precision, recall = hits / predicted[role] if predicted[role] else 0.0, hits / n
        out["precision"] += precision * n / total
        out["recall"] += recall * n / total
        out["f1"] += 2 * precision * recall / (precision + recall) * n / total if hits else 0.0
    return out


def compare_classifiers(people: DataFrame, folds: int = 5) -> tuple[DataFrame, PipelineModel, dict]:
    """(predictions, model fitted on all people, scores) of every classifier and their vote.

    ``people`` is a :func:`models.career_frame`. Everyone is predicted by models that learned from the
    other folds only. The vote takes the mean of the classifiers' probabilities. The best accuracy is
    selected, ties by name; the saved pipeline holds all classifiers, so the vote can be applied too.
    """
    spark = people.sparkSession
    checkpoint_root(spark)
    prepare = Pipeline(stages=models.career_pipeline().getStages()[:-1]).fit(people)
    # Text work is settled before training. The folds keep these partitions, so every fit runs on all of them.
    people = models.sized_for_training(people)
    rows = prepare.transform(people).select("person_id", "label_text", "label", "features").withColumn(
        "fold", F.pmod("person_id", F.lit(folds)).cast("int")).checkpoint()
    labels, kinds = prepare.stages[0].labels, career_classifiers()
    names = F.array(*map(F.lit, labels))

    def predicted(fold: int) -> DataFrame:
        train, scored = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        if train.isEmpty():
            raise ValueError("people of at least two folds are needed")
        for classifier in career_classifiers().values():
            scored = classifier.fit(train).transform(scored)
        chances = {name: vector_to_array(f"probability_{name}") for name in kinds}
        total = None
        for chance in chances.values():
            total = chance if total is None else F.zip_with(total, chance, lambda x, y: x + y)
        best = [F.struct(F.lit(name).alias("model"), F.element_at(names, F.array_position(c, F.array_max(c)).cast("int")).alias(
            "predicted_role")) for name, c in (chances | {"vote": total}).items()]
        return scored.select("person_id", "fold", F.col("label_text").alias("actual_role"), F.inline(F.array(*best))).checkpoint()

    # Folds do not depend on each other. One fit is a long row of short jobs, which alone leaves most cores idle.
    with ThreadPoolExecutor(folds) as pool:
        found = [r.fold for r in rows.select("fold").distinct().orderBy("fold").collect()]
        parts = [task.result() for task in [pool.submit(inheritable_thread_target(spark)(predicted), fold) for fold in found]]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    counts = {name: Counter() for name in (*kinds, "vote")}
    for r in out.groupBy("model", "actual_role", "predicted_role").count().collect():
        counts[r.model][r.actual_role, r.predicted_role] = r["count"]
    scores = {name: weighted_scores(c) for name, c in counts.items()}
    selected = min(scores, key=lambda name: (-scores[name]["accuracy"], name))
    members = [kinds[selected]] if selected in kinds else list(kinds.values())
    fitted = PipelineModel([*prepare.stages, *[c.fit(rows) for c in members]])
    return out.withColumn("selected", F.col("model") == selected), fitted, {"selected": selected, "scores": scores}


def career_model_comparison(spark: SparkSession, data_dir: str, store: models.ModelStore | None = None) -> DataFrame:
    """Out-of-fold role predictions of every career classifier; the best one is saved with all scores."""
    people = models.career_frame(read_table(spark, data_dir, "work_histories").where(F.col("target_role").isNotNull()))
    predictions, model, scores = compare_classifiers(people)
    (store or models.ModelStore(spark)).save("career_comparison", model, scores)
    return predictions.select("model", "person_id", "fold", "actual_role", "predicted_role", "selected")


COMBINED_TRAINING_SET_SQL = f"""
WITH live AS ({live.LIVE_JOBS_MERGE_SQL}),
w AS (SELECT title, company, location, job_id AS id, 'warehouse' AS origin, string_split(requirements, ',') AS listed, description,
             currency, salary_min, salary_max, employment_type AS job_type, scraped_at AS seen FROM ({landing.RAW_JOBS_SQL})
      UNION ALL
      SELECT title, company, location, source || ':' || source_id, 'live', skills, description, currency, salary_min, salary_max,
             job_type, ingested_at FROM live
      WHERE is_active AND ingested_at >= (SELECT max(ingested_at) FROM live_postings) - INTERVAL 30 DAY),
r AS (SELECT * REPLACE (coalesce(company, '') AS company, coalesce(location, '') AS location, coalesce(currency, 'INR') AS currency)
      FROM w WHERE title IS NOT NULL)
SELECT title, company, location, id, origin, {salaries.ROLE_CATEGORY_SQL} AS career,
       list_filter(list_transform(coalesce(listed, []), lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x != '') AS skills,
       len(skills) AS skills_count, coalesce(length(description), 0) AS description_length, currency,
       CASE currency WHEN 'INR' THEN salary_min / 83.0 WHEN 'GBP' THEN salary_min * 1.27 ELSE salary_min END AS salary_min_usd,
       CASE currency WHEN 'INR' THEN salary_max / 83.0 WHEN 'GBP' THEN salary_max * 1.27 ELSE salary_max END AS salary_max_usd,
       CASE WHEN salary_min > 0 THEN 1 ELSE 0 END AS has_salary, coalesce(job_type, 'full_time') AS job_type
FROM r QUALIFY row_number() OVER (PARTITION BY title, company, location ORDER BY origin DESC, seen DESC NULLS LAST, id DESC) = 1
"""
