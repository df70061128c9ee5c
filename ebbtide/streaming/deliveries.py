"""Stage delivered files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ebbtide.jobs.deliveries import stage_deliveries
from ebbtide.streaming.runner import start_stream
from ebbtide.warehouse import Warehouse


def start_deliveries_stream(
    lines_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Audit each file in a stream of lines, then stage or quarantine it.

    Rejected files do not stop the stream. All lines of a file must arrive in the same batch. Rows
    are upserted by file name, so replaying a batch is idempotent.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        stage_deliveries(warehouse, batch_df)

    return start_stream(lines_df, warehouse, "deliveries", process_batch, interval)
