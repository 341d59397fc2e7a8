"""Session helpers: the shared work folder and a local session for scripts and tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_WORK_ROOT_CONF = "tidemark.work.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    On a cluster this must be set (a shared file system or object store). Only a local
    session without the setting gets a fresh folder of its own, which is then installed
    as the session's checkpoint directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    installed = spark.sparkContext.getCheckpointDir()
    if root and not installed:
        spark.sparkContext.setCheckpointDir(root)
    root = root or installed
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    root = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_root(spark: SparkSession) -> str:
    """Folder where jobs write their tables: ``tidemark.work.dir`` or below the checkpoint dir."""
    root = spark.conf.get(_WORK_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/tidemark"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path below the work root; reruns of a job write to the same place."""
    return "/".join([work_root(spark), *parts])


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the work root that no earlier run used."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tidemark") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("TIDEMARK_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def materialize(df: DataFrame, spark: SparkSession, *parts: str, fresh: bool = False) -> DataFrame:
    """Write ``df`` below the work folder and read it back: cuts the lineage and keeps an
    inspectable copy of an intermediate that several steps reuse.

    By default the path is stable and a rerun replaces it (for tables that are a job's output).
    ``fresh=True`` writes to a new folder on every call, for intermediates: a DataFrame already
    handed out then never sees its files replaced by a later call.
    """
    path = fresh_work_path(spark, *parts) if fresh else work_path(spark, *parts)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
