"""SparkSession helpers for session creation, checkpointing and concurrent actions."""

import os
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Performance tuning only; a caller-provided session without these gives the same results.
RECOMMENDED_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

MAX_CONCURRENT_ACTIONS = 8


def get_or_create_session() -> SparkSession:
    """Return the active session, or create one with the recommended settings as defaults."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark = (
        SparkSession.builder.appName("ebbtide")
        .config(map=_STARTUP_SETTINGS)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it on the SparkContext if it has none.

    Uses ``spark.checkpoint.dir``, then the context's checkpoint directory, then
    ``EBBTIDE_LOCAL_SCRATCH`` (local mode only). Falls back to a subdirectory of the Spark SQL
    warehouse, which is also accessible to all executors.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None and sc.master.partition("[")[0] == "local":
        checkpoint_dir = os.environ.get("EBBTIDE_LOCAL_SCRATCH")
    checkpoint_dir = (
        checkpoint_dir or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ebbtide-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
