"""Session helpers shared by jobs and tests."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shelfspark") -> SparkSession:
    """A session for local runs: adaptive execution on, UI off, UTC time zone, Arrow batches of at most 64 MB."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Stored pages and cover images are large values: bound Arrow batches by bytes as well as rows.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 * 1024 * 1024))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    return found or spark.conf.get("spark.checkpoint.dir", None)


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder that driver and executors share.

    A local session without one gets a temporary folder; on a cluster that is an error.
    """
    found = checkpoint_dir(spark)
    if not found:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
        found = checkpoint_dir(spark)
    return found.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for the tables of one run under the shared folder; nothing is stored there yet."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate that several jobs reuse.

    Uses a reliable checkpoint in the session's checkpoint folder when one is
    configured (survives lost executors), else a memory-and-disk cache. The
    input is cached while the checkpoint is written, since writing a reliable
    checkpoint otherwise computes its input a second time.
    """
    if checkpoint_dir(df.sparkSession):
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist()
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)
