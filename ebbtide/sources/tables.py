"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet directory deletes the old data before the new data exists. Instead, each write
goes to a new version directory and is committed by adding an empty marker file. A failed job leaves
the table unchanged, and concurrent readers are unaffected. Only one writer per table is supported
at a time. Cleanup of old versions is left to the owner's retention policy; see ``superseded``.
"""

import json
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbtide.errors import DataError, MissingInputError
from ebbtide.functions.dates import date_literals, month_index
from ebbtide.sources.filesystem import FileSystem

CommitMetadata = Mapping[str, Any]

_VERSION_COLUMN = "table_version"
_MONTH_COLUMN = "table_month"
_TOMBSTONE_COLUMN = "_removed"


@dataclass(frozen=True, order=True)
class Version:
    """A committed write: either a full snapshot (``is_full``) or a delta."""

    number: int
    is_full: bool


class VersionedFolder:
    """A directory of numbered versions, each with its own commit metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def location(self, version_number: int) -> str:
        """Return the directory of the given version."""
        return f"{self.path}/{_VERSION_COLUMN}={version_number}"

    def versions(self) -> list[Version]:
        """Return the active versions: the latest full snapshot and all subsequent deltas."""
        markers = self._files.glob(f"{self.path}/{_VERSION_COLUMN}=*/_COMMITTED_*")
        committed = sorted(
            Version(_parse_version_number(marker), marker.endswith("FULL"))
            for marker in markers
        )
        base_version = max(
            (version.number for version in committed if version.is_full), default=0
        )
        return [version for version in committed if version.number >= base_version]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.versions())

    def existing_versions(self) -> list[Version]:
        """Return the active versions, raising ``MissingInputError`` if there are none."""
        if versions := self.versions():
            return versions
        raise MissingInputError(f"nothing has been written to {self.path} yet")

    def notes(self) -> CommitMetadata:
        """Return the latest commit's metadata, e.g. the input it processed, or ``{}`` if none."""
        versions = self.versions()
        return self._about(versions[-1].number)["notes"] if versions else {}

    def superseded(self) -> list[str]:
        """Return the directories older than the latest full snapshot, which new readers ignore."""
        base_version = self.existing_versions()[0].number
        return [
            self.location(number) for number in self._numbers() if number < base_version
        ]

    @contextmanager
    def new_version(
        self,
        is_full: bool = True,
        notes: CommitMetadata | None = None,
        **version_metadata: Any,
    ) -> Iterator[str]:
        """Yield a new version directory to write to, and commit it if the block succeeds."""
        version_dir = self.location(max(self._numbers(), default=0) + 1)
        try:
            yield version_dir
        except DataError:
            self._files.discard(version_dir)
            raise
        self._files.create(
            f"{version_dir}/_about.json",
            json.dumps({"notes": notes or {}, **version_metadata}),
        )
        self._files.create(
            f"{version_dir}/_COMMITTED_{'FULL' if is_full else 'CHANGE'}"
        )

    def record(self, notes: CommitMetadata) -> None:
        """Commit a metadata-only version."""
        with self.new_version(notes=notes):
            pass

    def _numbers(self) -> list[int]:
        return sorted(
            map(
                _parse_version_number,
                self._files.glob(f"{self.path}/{_VERSION_COLUMN}=*"),
            )
        )

    def _about(self, version_number: int) -> CommitMetadata:
        return json.loads(
            self._files.read_text(f"{self.location(version_number)}/_about.json")
        )


def _parse_version_number(path: str) -> int:
    return int(re.findall(rf"{_VERSION_COLUMN}=(\d+)", path)[-1])


class Table(VersionedFolder):
    """A versioned table that supports overwrites, plus upserts if it has a key or appends if not.

    Incremental writes store only the delta. Upserts are merged on read, and the table is compacted
    automatically after ``max_upserts`` of them.

    With ``dated_by``, the table is partitioned by the month of that column, so date-filtered reads
    can prune partitions. An upsert must then never move a key to an earlier date.
    Rows are shuffled by month before writing. If they are already evenly distributed, pass
    ``rebalance=False`` to skip the shuffle; each task then writes one file per month it holds.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        dated_by: str | None = None,
        max_upserts: int = 64,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.dated_by = dated_by
        self.max_upserts = max_upserts

    def read(
        self, until: int | None = None, flag_changes_as: str | None = None
    ) -> DataFrame:
        """Read the table at its latest version, or as of version ``until``.

        ``flag_changes_as`` names an extra column flagging rows written since the last snapshot.
        """
        return self._read(F.lit(True), until, flag_changes_as)

    def read_days(
        self, days: Collection[date | None], until: int | None = None
    ) -> DataFrame:
        """Read the rows for the given dates from a month-partitioned table without a key."""
        if (
            self._about(self.existing_versions()[0].number).get("dated_by")
            != self.dated_by
        ):
            raise DataError(
                f"{self.path} is not partitioned by month yet; compact it once"
            )
        non_null_days = [day for day in days if day is not None]
        months = {(day.year - 1970) * 12 + day.month - 1 for day in non_null_days}
        date_filter = F.expr(
            f"{self.dated_by} IN ({date_literals(non_null_days) or 'NULL'})"
        )
        # Avoid Parquet predicate pushdown, which shifts dates in the 1582 Julian-Gregorian gap.
        if any(day.year == 1582 for day in non_null_days):
            date_filter = F.expr(
                f"array_contains(array({date_literals(non_null_days)}), {self.dated_by})"
            )
        predicate = F.col(_MONTH_COLUMN).isin(months) & date_filter
        return self._read(
            predicate | F.isnull(_MONTH_COLUMN) if None in days else predicate, until
        )

    def read_from_month(self, month: date) -> DataFrame:
        """Read a month-partitioned table from the month of the given date onward."""
        return self._read(F.col(_MONTH_COLUMN) >= month_index(month))

    def read_appended(self, after: int, until: int) -> DataFrame:
        """Read the rows appended from version ``after`` (exclusive) to ``until`` (inclusive)."""
        version_numbers = [version.number for version in self.existing_versions()]
        appended_df = self._scan(version_numbers).filter(
            F.col(_VERSION_COLUMN).between(after + 1, until)
        )
        return appended_df.drop(_VERSION_COLUMN, _MONTH_COLUMN, _TOMBSTONE_COLUMN)

    @contextmanager
    def replacing(
        self, df: DataFrame, notes: CommitMetadata | None = None
    ) -> Iterator[DataFrame]:
        """Stage an overwrite and yield the written rows. Commit only if the block succeeds."""
        with self._writing(df, True, notes) as written_df:
            yield written_df

    def replace(
        self, df: DataFrame, notes: CommitMetadata | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        with self._writing(df, True, notes, rebalance) as written_df:
            return written_df

    def append(
        self, df: DataFrame, notes: CommitMetadata | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Append ``df`` to a table without a key and return the written rows."""
        if self.key:
            raise ValueError(f"{self.path} has a key; upsert into it")
        with self._writing(df, not self.exists(), notes, rebalance) as written_df:
            return written_df

    @contextmanager
    def upserting(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        clearing: DataFrame | None = None,
    ) -> Iterator[DataFrame]:
        """Like ``replacing``, but overwrite only the keys present in ``df`` or ``clearing``.

        Keys need not be unique; all existing rows for a matching key are replaced.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key; append to it")
        previous_versions = self.versions()
        if previous_versions and clearing is not None:
            tombstones_df = clearing.select(
                *self.key, F.lit(True).alias(_TOMBSTONE_COLUMN)
            )
            df = df.unionByName(tombstones_df, allowMissingColumns=True)
        with self._writing(df, not previous_versions, notes) as written_df:
            yield written_df
        if len(previous_versions) >= self.max_upserts:
            self.compact()

    def upsert(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        clearing: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, delete keys found only in ``clearing``, and return the upserted rows."""
        with self.upserting(df, notes, clearing) as written_df:
            return written_df

    def compact(self) -> None:
        """Rewrite the table as one full snapshot that supersedes all earlier versions."""
        self.replace(self.read(), self.notes())

    def _read(
        self,
        predicate: Column,
        until: int | None = None,
        flag_changes_as: str | None = None,
    ) -> DataFrame:
        version_numbers = [version.number for version in self.existing_versions()]
        base_version, *delta_versions = [
            number for number in version_numbers if until is None or number <= until
        ]
        if self.key and delta_versions:
            scans = (
                self._scan(versions).filter(predicate)
                for versions in ([base_version], delta_versions)
            )
            df = self._with_upserts(*scans)
        else:
            df = self._scan([base_version, *delta_versions]).filter(predicate)
        if flag_changes_as:
            df = df.withColumn(flag_changes_as, F.col(_VERSION_COLUMN) > base_version)
        return df.drop(_VERSION_COLUMN, _MONTH_COLUMN, _TOMBSTONE_COLUMN)

    @contextmanager
    def _writing(
        self,
        df: DataFrame,
        is_full: bool,
        notes: CommitMetadata | None,
        rebalance: bool = True,
    ) -> Iterator[DataFrame]:
        schema = StructType(
            [field for field in df.schema if field.name != _TOMBSTONE_COLUMN]
        )
        version_metadata = {"schema": schema.jsonValue(), "dated_by": self.dated_by}
        with self.new_version(is_full, notes, **version_metadata) as version_dir:
            self._write(df, version_dir, rebalance)
            written_df = (
                self.spark.read.schema(df.schema)
                .parquet(version_dir)
                .drop(_MONTH_COLUMN)
            )
            yield (
                _drop_tombstones(written_df)
                if _TOMBSTONE_COLUMN in df.columns
                else written_df
            )

    def _write(self, df: DataFrame, version_dir: str, rebalance: bool) -> None:
        # Sort by date and key so that Parquet statistics let lookups skip most of each file.
        sort_columns, partition_column = self.key, None
        if self.dated_by:
            df = df.withColumn(_MONTH_COLUMN, month_index(self.dated_by))
            if rebalance:
                # AQE splits skewed month partitions and coalesces small ones.
                df = df.hint("rebalance", _MONTH_COLUMN)
            sort_columns = [_MONTH_COLUMN, self.dated_by, *self.key]
            partition_column = _MONTH_COLUMN
        sorted_df = df.sortWithinPartitions(*sort_columns) if sort_columns else df
        # High-cardinality account IDs dominate table size and compress poorly with Snappy.
        sorted_df.write.parquet(
            version_dir, partitionBy=partition_column, compression="zstd"
        )

    def _scan(self, version_numbers: Sequence[int]) -> DataFrame:
        schema = StructType.fromJson(self._about(version_numbers[0])["schema"])
        schema = (
            schema.add(_TOMBSTONE_COLUMN, "boolean")
            .add(_VERSION_COLUMN, "integer")
            .add(_MONTH_COLUMN, "integer")
        )
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self.location, version_numbers))

    def _with_upserts(self, base_df: DataFrame, upserts_df: DataFrame) -> DataFrame:
        latest_versions_df = upserts_df.groupBy(*self.key).agg(
            F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
        unchanged_df = base_df.join(latest_versions_df, self.key, "left_anti")
        changed_df = upserts_df.join(
            latest_versions_df, [*self.key, _VERSION_COLUMN], "left_semi"
        )
        return _drop_tombstones(
            unchanged_df.unionByName(changed_df).select(*base_df.columns)
        )


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(F.col(_TOMBSTONE_COLUMN).isNull()).drop(_TOMBSTONE_COLUMN)
