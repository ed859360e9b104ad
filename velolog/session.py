"""Session settings the jobs rely on and the shared storage location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """All log times, ride times and report instants are UTC wall clock values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpointed(df):
    """``df.checkpoint()`` into the shared checkpoint folder: materialises the
    rows once and cuts the lineage, so later writes and reads of the same rows
    neither recompute them nor depend on tables the job is about to change."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs keep their tables and streaming checkpoints below it, so every
    executor and a restarted driver see the same files.
    """
    location = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not location:
        location = spark.sparkContext.getCheckpointDir()
    if not location:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; name a shared folder for job state"
        )
    return location.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared dir for one run of a job."""
    return f"{shared_dir(spark)}/velolog/{purpose}-{uuid.uuid4().hex[:12]}"


# Session settings every job relies on. Adaptive execution re-plans joins
# from measured sizes and splits skewed shuffle partitions (one showroom bike
# or one walk-in account can hold a large share of all rows). Both sizes are of
# compressed bytes: parsed log lines take up to twenty times as much memory, and
# several steps of a task each hold its rows. Shuffles start from many partitions,
# which are only ever joined up to that size, so that a larger log makes more of
# them and not larger ones.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    "spark.sql.files.maxPartitionBytes": "32m",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to a session, whoever created it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark
