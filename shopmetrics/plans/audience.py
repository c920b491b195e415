"""Audience model jobs over the profile table (``audience_profiles``).

Labelled profiles have a class other than '-'; users whose uid ends in '0'
or '1' are held out from training for evaluation.
"""

from __future__ import annotations

import logging
import sys

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, functions as F

from shopmetrics.operators import audience as au
from shopmetrics.session import new_work_dir
from shopmetrics.plans.visits import visit_history_all_shards
from shopmetrics.schemas import FLAT_VISIT_SCHEMA, SCORING_PROFILE_SCHEMA
from shopmetrics.sources.models import load_model, save_model
from shopmetrics.sources.profiles import read_profiles_json, write_profiles_json
from shopmetrics.sources.topic import as_messages, publish_segments, read_topic_stream
from shopmetrics.streaming.sinks import as_json_messages, read_folder_sink, start_folder_sink
from shopmetrics.sources.tables import AUDIENCE_PROFILES, read_spread, read_table

log = logging.getLogger(__name__)


PROFILE_COLUMNS = ["uid", "gender_age", "visits"]


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as stored. Model fitting runs ~100 distributed passes, which
    favour the table's own partitioning over a round-robin spread."""
    return read_table(spark, data_dir, AUDIENCE_PROFILES, PROFILE_COLUMNS)


def _profiles_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles for one-pass URL parsing jobs, spread over the cores (see ``spread``)."""
    return read_spread(spark, data_dir, AUDIENCE_PROFILES, PROFILE_COLUMNS)


def split(profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(training profiles, held-out profiles), both labelled."""
    labelled = profiles.filter(au.is_labelled())
    return labelled.filter(~au.is_held_out()), labelled.filter(au.is_held_out())


def replace_model(spark: SparkSession, model: PipelineModel, path: str) -> PipelineModel:
    """Save as the model every reader of ``path`` now gets, and load it back."""
    save_model(spark, model, path)
    return load_model(spark, path)


def report_accuracy(predictions: DataFrame) -> None:
    """Tell the user on standard error how many known classes were predicted."""
    score = au.accuracy(predictions).first()
    print(f"held-out accuracy {score.accuracy} over {score.n} profiles", file=sys.stderr)


def train_and_save(spark: SparkSession, data_dir: str, path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training profiles, save the model, return it with the held-out profiles."""
    training, held_out = split(_profiles(spark, data_dir))
    model = au.fit(training)
    save_model(spark, model, path)
    return model, held_out


def scan_profiles_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles exported as JSON lines and read back under the declared nested schema."""
    path = new_work_dir(spark, "profiles-json")
    write_profiles_json(_profiles(spark, data_dir), path)
    return read_profiles_json(spark, path)


def project_visit_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's visit URLs, in order, repeats and nulls kept."""
    return au.visit_urls(_profiles(spark, data_dir))


def extract_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct visited URL with its domain."""
    return au.distinct_url_domains(_profiles_spread(spark, data_dir))


def map_url_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each profile's visit domains, in visit order, null where a URL has none."""
    return au.profile_domains(_profiles_spread(spark, data_dir))


def domain_count_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile and visited domain, the number of visits: the model's features."""
    return au.domain_counts(_profiles_spread(spark, data_dir))


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training classes with their profile counts and frequency index (0 the most frequent)."""
    training, _ = split(_profiles(spark, data_dir))
    return au.label_index(training)


def train_audience_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit, save at ``model_path`` (default: a fresh folder) and predict the held-out users; prints the accuracy."""
    work = new_work_dir(spark, "audience-model")
    model, held_out = train_and_save(spark, data_dir, model_path or f"{work}/model")
    au.predict_known(model, held_out).write.parquet(f"{work}/predictions")
    predicted = spark.read.parquet(f"{work}/predictions")
    report_accuracy(predicted)
    return predicted.select("uid", "gender_age")


def score_saved_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Load the model saved at ``model_path`` and report per class how well it predicts the held-out profiles."""
    training, held_out = split(_profiles(spark, data_dir))
    path = new_work_dir(spark, "scorecard")
    au.predict_known(load_model(spark, model_path), held_out).write.parquet(path)
    predicted = spark.read.parquet(path)
    report_accuracy(predicted)
    return au.scorecard(predicted, training.select("gender_age").distinct())


def saved_model_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then score it per class from its path, as a later run would."""
    path = new_work_dir(spark, "audience-model")
    train_and_save(spark, data_dir, path)
    return score_saved_model(spark, data_dir, path)


def score_history(spark: SparkSession, history: DataFrame, model_path: str) -> DataFrame:
    """Number of visits and predicted class of every user of a visit history, by the model saved at ``model_path``."""
    scored = au.predict(load_model(spark, model_path), au.history_profiles(history), ("n_visits",))
    return scored.select("uid", F.col("n_visits").alias("visits"), "gender_age")


def score_log_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of every visitor of the raw log, from the visitor's stored history and the saved model."""
    path = new_work_dir(spark, "audience-model")
    train_and_save(spark, data_dir, path)
    return score_history(spark, visit_history_all_shards(spark, data_dir), path)


def class_domain_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, visits and lift of every domain in every labelled class."""
    return au.class_domain_affinity(_profiles_spread(spark, data_dir).filter(au.is_labelled()))


def flat_visit_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one JSON line per visit of the profiles and read the lines back."""
    path = new_work_dir(spark, "flat-visits")
    au.flat_visits(_profiles(spark, data_dir)).write.mode("errorifexists").json(path)
    return spark.read.schema(FLAT_VISIT_SCHEMA).json(path)


def tune_audience_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search by 3-fold cross-validation; saves the refitted best model."""
    training, _ = split(_profiles(spark, data_dir))
    model, report = au.tune(training)
    save_model(spark, model, new_work_dir(spark, "audience-model-tuned"))
    best = report.filter("is_best").first()
    log.info("best setting: elastic_net=%s max_iter=%s reg_param=%s accuracy=%s",
             best.elastic_net, best.max_iter, best.reg_param, best.mean_accuracy)
    return report


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the fitted model and of the same model saved and loaded."""
    path = new_work_dir(spark, "audience-model")
    model, held_out = train_and_save(spark, data_dir, path)
    loaded = replace_model(spark, model, path)
    before = au.predict(model, held_out).withColumnRenamed("gender_age", "before")
    after = au.predict(loaded, held_out).withColumnRenamed("gender_age", "after")
    return before.join(after, "uid")


def predict_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on every labelled profile and predict the unlabelled ones."""
    profiles = _profiles(spark, data_dir)
    model = au.fit(profiles.filter(au.is_labelled()))
    return au.predict(model, profiles.filter(F.col("gender_age").isNull()))


def score_profile_stream(spark: SparkSession, model_path: str, topic_dir: str, sink_dir: str,
                         checkpoint_dir: str, available_now: bool = True):
    """Score profile messages (uid, visits) with a saved model; publish uid and class as JSON."""
    model = load_model(spark, model_path)
    stream = read_topic_stream(spark, topic_dir)
    profiles = stream.select(F.from_json("value", SCORING_PROFILE_SCHEMA).alias("p")).select("p.*")
    return start_folder_sink(as_json_messages(au.predict(model, profiles)), sink_dir, checkpoint_dir,
                             "append", available_now)


def stream_score_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, stream the unlabelled profiles through it, read the published classes."""
    work = new_work_dir(spark, "profile-scoring")
    train_and_save(spark, data_dir, f"{work}/model")
    unlabelled = _profiles(spark, data_dir).filter(F.col("gender_age").isNull()).select("uid", "visits")
    publish_segments(as_messages(unlabelled), f"{work}/topic")
    score_profile_stream(spark, f"{work}/model", f"{work}/topic", f"{work}/sink",
                         f"{work}/checkpoint").awaitTermination()
    published = read_folder_sink(spark, f"{work}/sink")
    return published.select(F.from_json("value", "uid string, gender_age string").alias("m")).select("m.*")


# SQL stating the results (DuckDB) over a view named audience_profiles.
PROJECT_VISIT_URLS_SQL = """
SELECT uid, gender_age, list_transform(visits, lambda v: v.url) AS urls FROM audience_profiles
"""

SCAN_PROFILES_SQL = """
SELECT uid, gender_age, visits FROM audience_profiles
"""

INDEX_LABELS_SQL = """
SELECT gender_age, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, gender_age COLLATE "C") - 1 AS DOUBLE) AS label
FROM audience_profiles
WHERE gender_age IS NOT NULL AND gender_age <> '-' AND right(uid, 1) NOT IN ('0', '1')
GROUP BY gender_age
"""

_WS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"


def domain_sql(url: str) -> str:
    """The domain rule as a DuckDB expression: collapse schemes, strip, decode, take the authority."""
    collapsed = f"regexp_replace({url}, '(https*://)+', 'http://', 'g')"
    stripped = f"regexp_replace({collapsed}, '^{_WS}+|{_WS}+$', '', 'g')"
    protected = f"regexp_replace({stripped}, '%([0-9A-Fa-f]{{2}})', chr(1) || '\\1', 'g')"
    escaped = f"replace(replace(replace({protected}, '%', '%25'), chr(1), '%'), '+', '%2B')"
    host = f"regexp_extract(url_decode({escaped}), '^[Hh][Tt][Tt][Pp][Ss]?://(?:www\\.)?([^/?#]*)', 1)"
    return f"nullif({host}, '')"


EXTRACT_DOMAINS_SQL = f"""
SELECT url, {domain_sql('url')} AS domain
FROM (SELECT DISTINCT v.url AS url FROM (SELECT unnest(visits) AS v FROM audience_profiles) WHERE v.url IS NOT NULL)
"""

MAP_URL_ARRAYS_SQL = f"""
SELECT uid, list_transform(visits, lambda v: {domain_sql('v.url')}) AS domains FROM audience_profiles
"""

CLASS_DOMAIN_AFFINITY_SQL = f"""
WITH p AS (SELECT row_number() OVER () AS profile, gender_age, visits FROM audience_profiles
           WHERE gender_age IS NOT NULL AND gender_age <> '-'),
v AS (SELECT profile, gender_age, unnest(list_transform(visits, lambda v: {domain_sql('v.url')})) AS domain FROM p),
c AS (SELECT gender_age, domain, count(DISTINCT profile) AS users, count(*) AS visits
      FROM v WHERE domain IS NOT NULL GROUP BY gender_age, domain)
SELECT gender_age, domain, users, visits,
       (visits / sum(visits) OVER (PARTITION BY gender_age))
       / (sum(visits) OVER (PARTITION BY domain) / sum(visits) OVER ()) AS lift
FROM c
"""

FLAT_VISIT_EXPORT_SQL = """
SELECT uid, gender_age, CAST(floor(v.timestamp / 1000) AS BIGINT) AS timestamp_s, v.url AS url
FROM (SELECT uid, gender_age, unnest(visits) AS v FROM audience_profiles)
WHERE uid IS NOT NULL AND gender_age IS NOT NULL AND v.timestamp IS NOT NULL AND v.url IS NOT NULL
"""

DOMAIN_COUNT_FEATURES_SQL = f"""
SELECT uid, domain, count(*) AS n
FROM (SELECT uid, unnest(list_transform(visits, lambda v: {domain_sql('v.url')})) AS domain FROM audience_profiles)
WHERE domain IS NOT NULL
GROUP BY uid, domain
"""
