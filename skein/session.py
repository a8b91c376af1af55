"""Spark session settings and shared-folder helpers.

Every job in this package is a plain DataFrame plan; the session settings
below are the ones the plans are tuned for: adaptive execution with skew-join
splitting on, UTC session time, and no web UI.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(
    master: str | None = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "skein",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the settings the plans assume; with ``master`` None, the launcher's own choice stands."""
    builder = SparkSession.builder.master(master) if master else SparkSession.builder
    builder = (
        builder.appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reliable checkpoints and job outputs that must survive executor loss go
    here.  The setting is read from the session; it is never invented, so a
    cluster without one fails loudly instead of writing to a machine-local
    folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get(CHECKPOINT_SETTING, None)
    if not configured:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a shared folder "
            "(HDFS, S3, ...) that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Set ``folder`` as the checkpoint folder only when none is configured."""
    current = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get(
        CHECKPOINT_SETTING, None
    )
    if not current:
        spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_root(spark)


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def saved(table: DataFrame, purpose: str) -> DataFrame:
    """``table`` written to a new shared folder and read back.

    Unlike a checkpoint, it starts a plan that knows nothing of the earlier one, whose
    inferred constraints can double in every round of a loop.
    """
    folder = fresh_folder(table.sparkSession, purpose)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)
