"""Session helpers: the shared work folder and a local session for tests."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Written intermediate tables and checkpoints go there, so every executor
    can read them after the writer is lost.  A session without the setting
    gets a private folder only when it runs in local mode; on a cluster the
    setting is required.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if conf_dir and not current:
        sc.setCheckpointDir(conf_dir)
        current = sc.getCheckpointDir()
    if current:
        return conf_dir or _parent(current)
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="stockpulse-work-")
    sc.setCheckpointDir(folder)  # the setting itself is fixed once a session runs
    return folder


def _parent(path: str) -> str:
    # setCheckpointDir appends a random sub-folder; hand back the folder the user named
    return path.rstrip("/").rsplit("/", 1)[0]


# Settings the jobs are designed for.  Adaptive execution sizes shuffle partitions from
# the data and splits skewed join partitions; dates are UTC; large streaming state lives in
# RocksDB on local disk with its checkpoints in the shared folder.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(app_name: str = "stockpulse", partitions: int = 8) -> SparkSession:
    """Build a local session with the settings the library expects."""
    builder = SparkSession.builder.master("local[*]").appName(app_name)
    for key, value in RECOMMENDED_SETTINGS.items():
        builder = builder.config(key, value)
    return (
        builder.config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
