"""Session construction and shared-folder helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock for timestamps and windows,
# adaptive execution for runtime re-planning (partition coalescing, skew-join
# splitting, broadcast conversion from measured shuffle sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files once the data that used them is gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "quarry",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    ``master`` and ``shuffle_partitions`` are left to the cluster's defaults
    when not given, so the same code runs on ``local[*]`` and on a cluster.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    return path or spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide shared folder: ``spark.checkpoint.dir`` (or the context's checkpoint folder).

    Jobs that need intermediate or output folders of their own put them
    here, never in a machine-local temporary folder.
    """
    path = _configured_dir(spark)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def ensure_shared_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder when it has one, else make ``fallback`` the checkpoint folder.

    Meant for tests and single-machine runs; on a cluster set ``spark.checkpoint.dir``.
    """
    if not _configured_dir(spark):
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
