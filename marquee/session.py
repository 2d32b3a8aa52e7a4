"""Spark session helpers and the shared work folder.

Jobs that write tables or cut lineage put their files under the folder the
cluster names in ``spark.checkpoint.dir``. It is read from the running
session; ``ensure_work_dir`` sets one only when none is configured (as in
local runs and tests).
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_SUBDIR = "marquee-out"


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "marquee", driver_memory: str = "8g"
) -> SparkSession:
    """A session configured for these jobs: adaptive execution on, UI off, UTC, RocksDB streaming state."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def configured_work_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder of the session, or None when none is set."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a fresh local one only if unset."""
    d = configured_work_dir(spark)
    if d is None:
        d = tempfile.mkdtemp(prefix="marquee-ckpt-")
        spark.sparkContext.setCheckpointDir(d)
    return d


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the session's ``spark.checkpoint.dir``. Only a session running in
    local mode without one gets a fresh local folder; on a cluster a missing
    setting is an error, since a machine-local folder would not be shared.
    """
    d = configured_work_dir(spark)
    if d is None:
        if spark.sparkContext.master.startswith("local"):
            return ensure_work_dir(spark)
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir to a shared folder"
        )
    return d


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the shared work folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S")
    return f"{work_dir(spark).rstrip('/')}/{OUTPUT_SUBDIR}/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame reliably in the checkpoint folder and cut its lineage.

    Used before iterative loops so that a lost executor recomputes from the
    checkpoint, not from the start of the plan.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
