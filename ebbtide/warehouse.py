"""The warehouse directory that stores the tables shared between jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ebbtide.operators.subscriptions import subscription_value
from ebbtide.schemas import SOURCE_FILE
from ebbtide.session import new_scratch_path
from ebbtide.sources.tables import Table, VersionedFolder

# Key columns for each table that supports upserts.
TABLE_PRIMARY_KEYS = {
    "customers": ("msno",),
    "customer_features": ("msno",),
    "customer_risk_scores": ("msno",),
    "business_metrics": ("as_of_date",),
    "member_profiles": ("msno",),
    "feed_audit": ("file_name",),
    "feed_quarantine": ("file_name",),
    "feed_members": (SOURCE_FILE,),
    "feed_transactions": (SOURCE_FILE,),
    "rejected_feed_transactions": (SOURCE_FILE,),
    "daily_billing": ("transaction_date",),
    "billing_timeline": ("msno", "transaction_date"),
    "delivery_log": ("delivery_date",),
    "subscription_state": ("msno",),
    "cancellation_alerts": ("msno", "cancel_date"),
}

# Date column for each table that is partitioned by month.
TABLE_DATE_COLUMNS = {
    "transactions": "transaction_date",
    "billing_timeline": "latest_end",
}

# Internal column holding a job's per-row state for incremental updates. Hidden from other jobs.
JOB_STATE = "job_state"

# Views are read like tables, but computed from their source table, so they never go stale.
VIEWS = {"subscription_value": ("transactions", subscription_value)}


class Warehouse:
    """A collection of named tables under one root directory.

    ``inputs`` supplies external DataFrames as fallbacks until a job writes a table of that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = dict(inputs or {})

    @classmethod
    def scratch(cls, spark: SparkSession, **inputs: DataFrame) -> "Warehouse":
        """Create an empty warehouse under the session's checkpoint directory."""
        return cls(spark, new_scratch_path(spark), inputs)

    def with_inputs(self, **inputs: DataFrame) -> "Warehouse":
        """Return a warehouse with the same root and these fallback inputs added or overridden."""
        return Warehouse(self.spark, self.root, self.inputs | inputs)

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the warehouse root."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return the named table with its key and partitioning. It need not exist yet."""
        return Table(
            self.spark,
            self.path(name),
            TABLE_PRIMARY_KEYS.get(name, ()),
            TABLE_DATE_COLUMNS.get(name),
        )

    def folder(self, name: str) -> VersionedFolder:
        """Return a versioned directory for a non-table artifact replaced in full, e.g. a model."""
        return VersionedFolder(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table, view or fallback input."""
        if name in VIEWS:
            source_name, transform = VIEWS[name]
            return transform(self.read(source_name))
        table = self.table(name)
        if name in self.inputs and not table.exists():
            return self.inputs[name]
        return table.read().drop(JOB_STATE)
