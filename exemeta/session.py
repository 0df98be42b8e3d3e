"""Session settings the jobs rely on, and the shared working folder for checkpoints and tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir`` or the context.

    A cluster must name a folder every executor can reach. Only a single-machine ``local``
    session without the setting gets a fresh private folder of its own.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="exemeta-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under the shared folder and return that folder."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared working folder (not created yet)."""
    return f"{work_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def pin(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably so later actions see the same rows and ids.

    Uses a reliable checkpoint in the shared folder, which survives the loss of executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def tune(spark: SparkSession) -> SparkSession:
    """Settings every job here expects: adaptive execution with skew handling, UTC time."""
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark
