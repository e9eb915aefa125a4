"""Session helpers: a tuned local/cluster session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for the plans in this package. AQE re-plans joins and
# coalesces shuffle partitions at runtime; skew-join splitting handles a hot
# customer or country on a shuffled join. Scan splits and post-shuffle
# partitions aim at about 256 MB so that tasks stay few but fit in memory.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with this package's defaults.

    On a cluster, pass ``master=None`` and let ``spark-submit`` decide; the
    shuffle partition count should then be sized so that one partition of the
    largest shuffle (the line de-duplication) stays near 128-256 MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by all executors, taken from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints below it. When the setting
    is absent on a local session (tests, a laptop), a private folder is created
    and registered; on a cluster the setting is required, because a
    machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="tillroll-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable and return the checkpoint folder."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "warehouse")``."""
    return "/".join([shared_dir(spark), "tillroll", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared folder for one run."""
    return work_path(spark, *parts, uuid.uuid4().hex)
