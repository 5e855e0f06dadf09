"""Session settings and shared-folder helpers."""

from quarry.session import DEFAULT_CONF, fresh_path, shared_dir


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_shared_folder_and_fresh_paths(spark):
    root = shared_dir(spark)
    assert root and not root.endswith("/")
    a, b = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert a != b and a.startswith(root + "/job-")
    assert spark.sparkContext.getCheckpointDir() is not None
