"""Find the transactions that have not yet been applied to a derived table.

Each write to a derived table records the source version of ``transactions`` and the settings used
in the same commit. Every appended transaction is therefore applied exactly once, even if a job is
interrupted and rerun.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ebbtide.operators.accounts import per_account
from ebbtide.sources.tables import CommitMetadata
from ebbtide.warehouse import Warehouse


@dataclass(frozen=True)
class Backlog:
    """All ``transactions``, and the commit metadata (``notes``) to write with the derived table.

    ``added`` holds the unprocessed transactions, or None if the table needs a full rebuild.
    """

    transactions: DataFrame
    notes: CommitMetadata
    added: DataFrame | None = None
    is_empty: bool = False

    def per_account(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply ``transform`` to all transactions, evaluating an unversioned source only once."""
        return (
            per_account(self.transactions, transform)
            if self.notes
            else transform(self.transactions)
        )


def get_backlog(
    warehouse: Warehouse, table_name: str, rebuild: bool = False, **settings: object
) -> Backlog:
    """Return the backlog of the derived table ``table_name``, which is built with ``settings``."""
    source = warehouse.table("transactions")
    versions = [version.number for version in source.versions()]
    if not versions:
        return Backlog(warehouse.read("transactions"), {})
    latest_version = versions[-1]
    metadata = {
        "version": latest_version,
        "settings": {name: str(settings[name]) for name in settings},
    }
    stored_metadata = {} if rebuild else warehouse.table(table_name).notes()
    if (
        stored_metadata.get("settings") != metadata["settings"]
        or stored_metadata["version"] not in versions
    ):
        return Backlog(source.read(until=latest_version), metadata)
    return Backlog(
        source.read(until=latest_version),
        metadata,
        added=source.read_appended(stored_metadata["version"], latest_version),
        is_empty=stored_metadata["version"] == latest_version,
    )
