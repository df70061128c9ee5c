"""Helpers for capturing Spark file scan and shuffle metrics."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

_MAX_METADATA_LENGTH_KEY = "spark.sql.maxMetadataStringLength"


def _scala_seq_to_list(seq) -> list:
    return [seq.apply(i) for i in range(seq.size())]


@contextmanager
def capture_file_scans(spark: SparkSession) -> Iterator[Callable[[str], list[int]]]:
    """Yield a function returning the file count of each Parquet scan matching a path substring."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id() -> int:
        spark.range(0).collect()
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    def get_file_counts(path_fragment: str) -> list[int]:
        counts = []
        for execution_id in range(start_execution_id, get_latest_execution_id()):
            values = store.executionMetrics(execution_id).toString()
            for node in _scala_seq_to_list(store.planGraph(execution_id).allNodes()):
                if (
                    node.name().startswith("Scan parquet")
                    and path_fragment in node.desc()
                ):
                    counts += [
                        int(count)
                        for metric in _scala_seq_to_list(node.metrics())
                        if metric.name() == "number of files read"
                        for count in re.findall(
                            rf"\b{metric.accumulatorId()} -> (\d+)", values
                        )
                    ]
        return counts

    start_execution_id = get_latest_execution_id()
    spark.conf.set(_MAX_METADATA_LENGTH_KEY, 10_000)
    try:
        yield get_file_counts
    finally:
        spark.conf.unset(_MAX_METADATA_LENGTH_KEY)


@contextmanager
def capture_stage_metrics(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    job_tag = uuid4().hex
    stage_metrics = []
    sc.addJobTag(job_tag)
    try:
        yield stage_metrics
    finally:
        sc.removeJobTag(job_tag)
    scala_sc = sc._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, scala_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    # In long-running sessions, Spark evicts skipped stages from the status store immediately.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    stage_metrics += [
        scala_sc.statusStore().lastStageAttempt(stage_id) for stage_id in retained_ids
    ]
