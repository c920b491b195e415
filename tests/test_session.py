"""Session helpers: the shared folder, raised settings and stream sessions."""

from shopmetrics.session import WINDOW_GROUP_LIMIT_KEY, ensure_min_conf, new_work_dir, shared_dir, stream_session


def test_work_folders_live_under_the_configured_shared_folder(spark):
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert shared_dir(spark) == base.rstrip("/")
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b and a.startswith(base)


def test_settings_are_raised_but_never_lowered(spark):
    ensure_min_conf(spark, WINDOW_GROUP_LIMIT_KEY, 4096)
    assert int(spark.conf.get(WINDOW_GROUP_LIMIT_KEY)) >= 4096
    ensure_min_conf(spark, WINDOW_GROUP_LIMIT_KEY, 10)
    assert int(spark.conf.get(WINDOW_GROUP_LIMIT_KEY)) >= 4096


def test_stream_session_leaves_the_callers_settings_alone(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    child = stream_session(spark, state_partitions=3)
    assert child.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
