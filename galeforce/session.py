"""Session helpers: building a session for local runs and finding shared working storage."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


# Settings for a large cluster reading extracts of tens of terabytes. Every heavy job here is a
# scan plus partial aggregation or broadcast joins, so the shuffles carry pre-aggregated rows:
# start with many shuffle partitions and let adaptive execution coalesce them to ~256 MB, split
# skewed partitions (one reason code or station may hold a large share of rows), and read Parquet
# in 512 MB splits so a 100 TB scan runs as ~200k tasks.
LARGE_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.files.maxPartitionBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "galeforce",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI.

    ``conf`` adds or overrides settings, e.g. :data:`LARGE_CLUSTER_CONF` on a cluster.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach, and jobs keep their
    intermediate tables, checkpoints and stream progress under it. Only when a session has no such
    setting (a local run or a test) is a fresh local folder created and registered.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
        raise ValueError(f"on a cluster, set {CHECKPOINT_CONF} to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="run-")
    spark.conf.set(CHECKPOINT_CONF, local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished work, for jobs that shuffle again and again.

    It deletes them once nothing refers to them, which it notices only when the driver's JVM collects garbage.
    """
    spark.sparkContext._jvm.System.gc()


ROWS_PER_TASK = 500_000  # of tables with a few numbers a row


def tasks_for(spark: SparkSession, rows: int) -> int:
    """Tasks for a narrow table of so many rows: one a core, or more where that is too many rows each.

    Jobs that shuffle small tables again and again pass it to ``coalesce``. Otherwise every shuffle has as many tasks, and files, as the session
    has shuffle partitions, which are meant for the large tables.
    """
    return max(spark.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))


def compact(table: DataFrame) -> DataFrame:
    """A narrow table, stored, in partitions by its number of rows."""
    stored = table.checkpoint()
    return stored.coalesce(tasks_for(table.sparkSession, stored.count()))


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder."""
    return os.path.join(shared_work_dir(spark), *parts)


def job_output_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder in shared storage for one job's output over one input folder.

    The library version is part of the key, so output written by another version of the jobs is
    never mistaken for a finished table of this one.
    """
    from galeforce import __version__

    key = hashlib.sha1(f"{__version__}:{os.path.abspath(data_dir)}".encode()).hexdigest()[:12]
    return work_path(spark, "outputs", job, key)
