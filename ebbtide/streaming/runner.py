"""Start streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbtide.warehouse import Warehouse

# State has one row per customer, so use RocksDB to keep it on executor disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    process_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``process_batch``.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes all available data and stops, resuming from its checkpoint on the next run. State
    is stored in RocksDB unless the session or the checkpoint specifies another provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option(
            "checkpointLocation",
            warehouse.path(f"stream_checkpoints/{checkpoint_name}"),
        )
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    # The query copies the session config at startup, so the defaults can be unset afterwards.
    with _temporary_conf_defaults(stream_df.sparkSession, STATE_STORE_SETTINGS):
        return writer.start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
