"""Audience model: held-out accuracy, saved-model round trip, stream equals batch."""

import tempfile
import time
from collections import Counter

from pyspark.sql import functions as F

from shopmetrics.operators import audience as au
from shopmetrics.operators.records import conform
from shopmetrics.plans import audience
from shopmetrics.plans.audience import split
from shopmetrics.sources.tables import read_table
from tests.compare import data_dir


def test_held_out_accuracy_beats_twice_the_majority_share(spark):
    d = data_dir("sf0.1")
    _, held_out = split(read_table(spark, d, "audience_profiles"))
    truth = {r.uid: r.gender_age for r in held_out.collect()}
    predicted = {r.uid: r.gender_age for r in audience.train_audience_model(spark, d).collect()}
    assert set(predicted) == set(truth)
    accuracy = sum(predicted[u] == t for u, t in truth.items()) / len(truth)
    majority = Counter(truth.values()).most_common(1)[0][1] / len(truth)
    assert accuracy >= 2 * majority


def test_saved_model_predicts_as_before(spark):
    rows = audience.model_round_trip(spark, data_dir("sf0.01")).collect()
    assert rows and all(r.before == r.after for r in rows)


def test_batch_scoring_covers_unlabelled_and_odd_profiles(spark):
    d = data_dir("odd")
    profiles = read_table(spark, d, "audience_profiles")
    got = audience.predict_audience(spark, d).collect()
    classes = {r.gender_age for r in profiles.filter(au.is_labelled()).select("gender_age").distinct().collect()}
    assert len(got) == profiles.filter(F.col("gender_age").isNull()).count()
    assert {r.gender_age for r in got} <= classes


def test_scorecard_of_the_saved_model_adds_up(spark, capsys):
    d = data_dir("odd")
    labelled = read_table(spark, d, "audience_profiles").filter(au.is_labelled())
    rows = audience.saved_model_scorecard(spark, d).collect()
    assert "held-out accuracy" in capsys.readouterr().err
    assert {r.gender_age for r in rows} == {r.gender_age for r in labelled.select("gender_age").distinct().collect()}
    n = labelled.filter(au.is_held_out()).count()
    assert sum(r.profiles for r in rows) == sum(r.predicted for r in rows) == n
    for r in rows:
        assert r.recall == (r.correct / r.profiles if r.profiles else None)
        assert r.precision == (r.correct / r.predicted if r.predicted else None)


def test_exported_visits_are_all_publishable(spark):
    path = tempfile.mkdtemp(prefix="flat-") + "/lines"
    au.flat_visits(read_table(spark, data_dir("odd"), "audience_profiles")).write.json(path)
    fields = [("uid", "string"), ("gender_age", "string"), ("timestamp_s", "long"), ("url", "string")]
    records, rejected = conform(spark.read.text(path), fields, "value")
    assert rejected.isEmpty()
    assert sorted(map(tuple, records.collect())) == sorted(map(tuple, audience.flat_visit_export(spark, data_dir("odd")).collect()))


def test_tuning_reports_every_setting_and_one_best(spark):
    report = audience.tune_audience_model(spark, data_dir("sf0.01")).collect()
    assert len(report) == 12 and sum(r.is_best for r in report) == 1
    best = next(r for r in report if r.is_best)
    assert best.mean_accuracy == max(r.mean_accuracy for r in report)
    assert all(0.0 <= r.mean_accuracy <= 1.0 for r in report)


def test_domain_counts_match_mapped_domains(spark):
    d = data_dir("odd")
    mapped = audience.map_url_arrays(spark, d).collect()
    expected = Counter()
    for r in mapped:
        for dom in r.domains or []:
            if dom is not None:
                expected[(r.uid, dom)] += 1
    got = {(r.uid, r.domain): r.n for r in audience.domain_count_features(spark, d).collect()}
    assert got == dict(expected)
    profiles = {r.uid: r.visits for r in read_table(spark, d, "audience_profiles").collect()}
    assert all((r.domains is None) == (profiles[r.uid] is None) for r in mapped)
    assert all(r.domains is None or len(r.domains) == len(profiles[r.uid]) for r in mapped)


def test_model_on_all_labels_beats_the_majority_share_on_them(spark):
    labelled = read_table(spark, data_dir("sf0.01"), "audience_profiles").filter(au.is_labelled())
    model = au.fit(labelled)
    truth = labelled.select("uid", F.col("gender_age").alias("truth"))
    score = au.accuracy(au.predict(model, labelled).join(truth, "uid")).first()
    majority = labelled.groupBy("gender_age").count().agg(F.max("count")).first()[0] / score.n
    assert score.accuracy > majority


def test_affinity_of_a_profile_with_many_visits(spark):
    # Made-up visits. The work must grow with a profile's visits, not with their square, which takes minutes here.
    many = F.transform(F.sequence(F.lit(1), F.lit(12_000)), lambda i: F.struct(
        i.cast("long").alias("timestamp"), F.concat(F.lit("http://www."), (i % 3).cast("string"), F.lit(".test/")).alias("url")))
    profiles = spark.range(2).select(F.col("id").cast("string").alias("uid"), F.lit("F:18-24").alias("gender_age"),
                                     F.when(F.col("id") == 0, many).otherwise(F.slice(many, 1, 1)).alias("visits"))
    start = time.monotonic()
    got = {r.domain: (r.users, r.visits, r.lift) for r in au.class_domain_affinity(profiles).collect()}
    assert got == {"0.test": (1, 4000, 1), "1.test": (2, 4001, 1), "2.test": (1, 4000, 1)}
    assert time.monotonic() - start < 30
