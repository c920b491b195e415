"""Audience model: predict a visitor's gender and age band from visited domains.

Features are per-profile counts of visited domains (a learned vocabulary),
labels are indexed by frequency, and the classifier is a multinomial
logistic regression. Domains come from native column expressions, so
training and scoring (batch or streaming) share one featurisation and never
leave the JVM for it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window, functions as F

from shopmetrics.functions.binding import with_bound
from shopmetrics.functions.urls import compact, url_domain, visit_domains

LABEL = "gender_age"
UNKNOWN_LABEL = "-"
SEED = 42

# The tuning grid: elastic-net mixing, iteration cap and regularisation.
ELASTIC_NET_GRID = [0.1, 0.5, 0.9]
MAX_ITER_GRID = [5, 10]
REG_PARAM_GRID = [0.001, 0.01]


def is_labelled() -> Column:
    return F.col(LABEL).isNotNull() & (F.col(LABEL) != UNKNOWN_LABEL)


def is_held_out() -> Column:
    """Held-out users: uid ending in '0' or '1'."""
    return F.substring(F.col("uid"), -1, 1).isin("0", "1")


def compose_label(gender, age) -> Column:
    """'gender:age', null when either part is null."""
    g = F.col(gender) if isinstance(gender, str) else gender
    a = F.col(age) if isinstance(age, str) else age
    return F.concat(g, F.lit(":"), a)


def visit_urls(profiles: DataFrame) -> DataFrame:
    """URL of every visit, in visit order, repeats and nulls kept."""
    return profiles.select("uid", LABEL, F.col("visits.url").alias("urls"))


def distinct_url_domains(profiles: DataFrame) -> DataFrame:
    urls = profiles.select(F.explode("visits.url").alias("url")).filter(F.col("url").isNotNull()).distinct()
    return urls.select("url", url_domain("url").alias("domain"))


def profile_domains(profiles: DataFrame) -> DataFrame:
    """Domain of every visit, same length and order as the visits."""
    return profiles.select("uid", visit_domains("visits").alias("domains"))


def with_features_input(profiles: DataFrame) -> DataFrame:
    """The model's input column: visited domains without nulls (empty for no visits)."""
    return profiles.withColumn("domains", compact(visit_domains("visits")))


def domain_counts(profiles: DataFrame) -> DataFrame:
    """One row per profile and visited domain with its number of visits."""
    doms = with_features_input(profiles).select("uid", F.explode("domains").alias("domain"))
    return doms.groupBy("uid", "domain").agg(F.count(F.lit(1)).alias("n"))


def class_domain_affinity(labelled: DataFrame) -> DataFrame:
    """Per class and domain: profiles that visited it, their visits, and the lift over all classes.

    ``lift`` is the domain's share of the class's visits over its share of all visits. Sorting a
    profile's domains, once, marks the first visit to each, so profiles are counted without a distinct.
    """
    ordered = with_bound(labelled, [LABEL], domains=F.sort_array(compact(visit_domains("visits"))))
    visits = F.transform("domains", lambda d, i: F.struct(
        d.alias("domain"), ((i == 0) | (F.get("domains", i - 1) != d)).cast("bigint").alias("first")))
    seen = ordered.select(LABEL, F.explode(visits).alias("v"))
    counts = seen.groupBy(LABEL, "v.domain").agg(F.sum("v.first").alias("users"), F.count(F.lit(1)).alias("visits"))
    # The counts are used twice. Spark computes them once if both uses ask for the same columns and add no filter of
    # their own, so the totals ask for users too (never 0) and classes are joined null-safe.
    of_class = counts.where("users > 0").groupBy(F.col(LABEL).alias("class")).agg(F.sum("visits").alias("of_class"))
    of_class = of_class.withColumn("of_all", F.sum("of_class").over(Window.partitionBy()))  # one row per class
    lift = (F.col("visits") / F.col("of_class")) / (F.sum("visits").over(Window.partitionBy("domain")) / F.col("of_all"))
    return counts.join(of_class, F.col(LABEL).eqNullSafe(F.col("class"))).select(
        LABEL, "domain", "users", "visits", lift.alias("lift"))


def flat_visits(profiles: DataFrame) -> DataFrame:
    """One record per visit with every field known; times in whole seconds, rounded down."""
    visits = profiles.select("uid", LABEL, F.explode("visits").alias("v"))
    seconds = F.expr("(v.timestamp - pmod(v.timestamp, 1000)) div 1000")
    return visits.select("uid", LABEL, seconds.alias("timestamp_s"), "v.url").dropna()


def history_profiles(history: DataFrame) -> DataFrame:
    """A visit history (``uid, ts_ms, url``) as profiles with their number of visits.

    The history bounds the versions of a user, and so the size of a profile.
    """
    visit = F.struct(F.col("ts_ms").alias("timestamp"), "url")
    return history.groupBy("uid").agg(F.collect_list(visit).alias("visits"), F.count(F.lit(1)).alias("n_visits"))


def label_indexer() -> StringIndexer:
    return StringIndexer(inputCol=LABEL, outputCol="label", stringOrderType="frequencyDesc")


def feature_stage() -> CountVectorizer:
    """Counts of every domain seen in training; the vocabulary has no cap."""
    return CountVectorizer(inputCol="domains", outputCol="features", vocabSize=2**31 - 1)


def classifier(**params) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", **params)


def audience_pipeline(**params) -> Pipeline:
    """Domain counts, label index and logistic regression (defaults: 100 iterations, no penalty)."""
    return Pipeline(stages=[feature_stage(), label_indexer(), classifier(**params)])


def labels_of(model: PipelineModel) -> list[str]:
    """Class strings of a fitted pipeline, found by stage type."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("the model has no label index")


def fit(training: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline. The featurised rows are persisted for the duration:
    every stage and each optimiser iteration rereads them, and URL parsing
    would otherwise be repeated. Lost partitions recompute from lineage."""
    prepared = with_features_input(training).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return audience_pipeline(**params).fit(prepared)
    finally:
        prepared.unpersist()


def predict(model: PipelineModel, profiles: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``uid``, the columns to keep and the predicted class string; works on streaming DataFrames too.

    Any label column is dropped first: the label-index stage then steps
    aside, so unlabelled or unseen classes never fail scoring.
    """
    scored = model.transform(with_features_input(profiles.drop(LABEL)))
    named = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels_of(model)).transform(scored)
    return named.select("uid", *keep, F.col("predicted").alias(LABEL))


def predict_known(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """``uid``, the known class as ``truth`` and the predicted class."""
    return predict(model, labelled.withColumn("truth", F.col(LABEL)), ("truth",))


def label_index(training: DataFrame) -> DataFrame:
    """Class strings with their frequency and index (0 the most frequent)."""
    model = label_indexer().fit(training)
    index = training.sparkSession.createDataFrame(
        [(lbl, float(i)) for i, lbl in enumerate(model.labels)], f"{LABEL} string, label double")
    counts = training.groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(index), LABEL).select(LABEL, "n", "label")


def accuracy(predictions: DataFrame, truth: str = "truth", predicted: str = LABEL) -> DataFrame:
    """One row: n, correct, accuracy (null for no rows)."""
    hit = F.coalesce(F.col(truth) == F.col(predicted), F.lit(False)).cast("bigint")
    counts = predictions.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(hit), F.lit(0)).alias("correct"))
    share = F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double"))
    return counts.select("n", "correct", share.alias("accuracy"))


def scorecard(predictions: DataFrame, classes: DataFrame, truth: str = "truth") -> DataFrame:
    """Per class: profiles, predictions, hits, recall and precision (null where undefined).

    ``classes`` names the classes to report, also those that no profile has or that none is predicted as.
    """
    hit = F.coalesce(F.col(truth) == F.col(LABEL), F.lit(False)).cast("bigint")
    zero, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")

    def tally(name, profiles, predicted, correct) -> Column:
        return F.struct(name.alias(LABEL), profiles.alias("profiles"), predicted.alias("predicted"), correct.alias("correct"))

    tallies = predictions.select(F.explode(F.array(
        tally(F.col(truth), one, zero, hit), tally(F.col(LABEL), zero, one, zero))).alias("t")).select("t.*")
    rows = tallies.unionByName(classes.select(tally(F.col(LABEL), zero, zero, zero).alias("t")).select("t.*"))
    return rows.groupBy(LABEL).agg(*[F.sum(c).alias(c) for c in ("profiles", "predicted", "correct")]).select(
        "*", F.try_divide("correct", "profiles").alias("recall"), F.try_divide("correct", "predicted").alias("precision"))


def tune(training: DataFrame, folds: int = 3, seed: int = SEED, parallelism: int = 4):
    """Cross-validated grid search; returns (refitted best model, one row per setting).

    Labels are indexed on all training rows before folds are split, so every
    fold knows every class, and the domain vocabulary is learned once. The featurised rows are cached because each of
    the 12 settings x 3 folds rereads them.
    """
    indexer = label_indexer().fit(training)
    domains = indexer.transform(with_features_input(training))
    counter = feature_stage().fit(domains)
    prepared = counter.transform(domains).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    lr = classifier()
    grid = (ParamGridBuilder().addGrid(lr.elasticNetParam, ELASTIC_NET_GRID)
            .addGrid(lr.maxIter, MAX_ITER_GRID).addGrid(lr.regParam, REG_PARAM_GRID).build())
    cv = CrossValidator(estimator=lr, estimatorParamMaps=grid,
                        evaluator=MulticlassClassificationEvaluator(metricName="accuracy"),
                        numFolds=folds, seed=seed, parallelism=parallelism)
    cv_model = cv.fit(prepared)
    best = max(range(len(grid)), key=lambda i: cv_model.avgMetrics[i])
    rows = [(float(pm[lr.elasticNetParam]), int(pm[lr.maxIter]), float(pm[lr.regParam]),
             float(cv_model.avgMetrics[i]), i == best) for i, pm in enumerate(grid)]
    report = training.sparkSession.createDataFrame(
        rows, "elastic_net double, max_iter int, reg_param double, mean_accuracy double, is_best boolean")
    fitted = PipelineModel(stages=[counter, indexer, cv_model.bestModel])
    prepared.unpersist()
    return fitted, report
