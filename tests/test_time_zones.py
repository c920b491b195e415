"""Results do not depend on the session time zone."""

import pytest

from shopmetrics.plans import click_topic, hourly, rollup
from tests.compare import assert_same_rows, data_dir

CASES = [
    (hourly.hourly_kpis, hourly.HOURLY_KPIS_SQL),
    (hourly.time_buckets, hourly.TIME_BUCKETS_SQL),
    (click_topic.window_kpis_exact, click_topic.WINDOW_KPIS_EXACT_SQL),
    (rollup.monthly_event_store, rollup.MONTHLY_EVENT_STORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_jobs_under_another_session_time_zone(spark, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(job(spark, data_dir("odd")), sql, data_dir("odd"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
