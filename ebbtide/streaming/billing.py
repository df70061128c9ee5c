"""Streaming queries over staged billing records."""

from collections.abc import Callable, Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbtide import defaults
from ebbtide.jobs.deliveries import append_new_events
from ebbtide.operators import activity, cleaning
from ebbtide.session import run_concurrently
from ebbtide.sources.staged import stream_staged
from ebbtide.streaming.runner import start_stream
from ebbtide.warehouse import Warehouse


def read_billing_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read ``raw_transactions`` as a stream. The batch size limits reprocessing after a failure."""
    return stream_staged(spark, data_dir, "raw_transactions", files_per_batch)


def start_transactions_stream(
    raw_df: DataFrame,
    warehouse: Warehouse,
    downstream_jobs: Sequence[Callable[[Warehouse], object]] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each batch's new events to ``transactions`` and quarantine its rejected rows.

    ``downstream_jobs`` run after every batch; use those in ``ebbtide.jobs.derived`` to refresh
    monthly MRR, daily totals or features. Events are deduplicated against the table rather than in
    the state store, which without a watermark would grow into a second copy of the table.
    """
    rejected_table = warehouse.table("rejected_transactions")

    def quarantine_rejected_rows(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        commit_metadata = {"stream": query_id, "batch": batch_id}
        if rejected_table.notes() != commit_metadata:
            rejected_table.append(
                cleaning.rejected_transactions(batch_df), commit_metadata
            )

    def ingest_batch(batch_df: DataFrame) -> None:
        append_new_events(warehouse, batch_df)
        for job in downstream_jobs:
            job(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            warehouse.spark,
            lambda: ingest_batch(batch_df),
            lambda: quarantine_rejected_rows(batch_df, batch_id),
        )

    return start_stream(raw_df, warehouse, "transactions", process_batch, interval)


def start_subscription_state_stream(
    raw_df: DataFrame,
    warehouse: Warehouse,
    status_date: date = defaults.HISTORY_END,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the customers updated by each batch into ``subscription_state``.

    The state is one small row per customer and excludes events after the status date. A status
    date that differs from the table's therefore starts a new stream that reprocesses all input.
    """
    table = warehouse.table("subscription_state")
    state_df = activity.subscription_state(
        cleaning.cast_and_flag_transactions(raw_df), status_date
    )
    commit_metadata = table.notes()
    if commit_metadata.get("status_date") != str(status_date):
        commit_metadata = {
            "status_date": str(status_date),
            "stream": f"subscription_state-{uuid4().hex}",
        }

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        write = table.replace if batch_id == 0 else table.upsert
        write(updates_df, commit_metadata)

    return start_stream(
        state_df, warehouse, commit_metadata["stream"], process_batch, interval
    )


def start_cancellations_stream(
    raw_df: DataFrame,
    scores_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one alert per cancellation into ``cancellation_alerts``; the next purchase closes it.

    The state holds each customer's cancellation and purchase dates, as either may arrive first.
    """
    table = warehouse.table("cancellation_alerts")
    cancellations_df = activity.get_cancellations(
        cleaning.cast_and_flag_transactions(raw_df)
    )

    def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
        table.upsert(activity.cancellation_alerts(updates_df, scores_df))

    return start_stream(
        cancellations_df, warehouse, "cancellation_alerts", process_batch, interval
    )
