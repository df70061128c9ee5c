"""Shared DataFrames for the queries, derived from a directory of staged data."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ebbtide.defaults import CUTOFF
from ebbtide.operators import cleaning, features, risk, subscriptions
from ebbtide.schemas import FEATURE_COLUMNS
from ebbtide.session import checkpoint
from ebbtide.sources.staged import read_staged
from ebbtide.warehouse import Warehouse


class Lineage:
    """Lazy DataFrames for the input tables and the tables derived from them. Nothing is persisted.

    If ``only_accounts`` is given, inputs are filtered to those IDs before any other transformation.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, only_accounts: DataFrame | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._only_accounts = only_accounts

    def read(self, name: str) -> DataFrame:
        """Read an input table, filtered to ``only_accounts`` if set."""
        df = read_staged(self.spark, self.data_dir, name)
        if self._only_accounts is None:
            return df
        return df.join(self._only_accounts, "msno", "left_semi")

    def inputs(self, *names: str) -> dict[str, DataFrame]:
        """Read the given input tables into a dict keyed by table name."""
        return {name: self.read(name) for name in names}

    def warehouse(self, *input_names: str, **derived_tables: DataFrame) -> Warehouse:
        """Create a scratch warehouse that exposes the given input tables and derived DataFrames."""
        return Warehouse.scratch(
            self.spark, **self.inputs(*input_names), **derived_tables
        )

    def events_running_on(self, as_of_dates: Sequence[date]) -> DataFrame:
        """Return the subset of ``events`` needed to find the plans active on ``as_of_dates``."""
        return cleaning.cast_and_flag_transactions(
            cleaning.prefilter_active_on(self.raw_transactions, as_of_dates)
        )

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return self.read("raw_transactions")

    @cached_property
    def raw_members(self) -> DataFrame:
        return self.read("raw_members")

    @cached_property
    def raw_train(self) -> DataFrame:
        return self.read("raw_train")

    @cached_property
    def prior_scores(self) -> DataFrame:
        return self.read("prior_scores")

    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.read("feed_lines")

    @cached_property
    def profiles(self) -> DataFrame:
        return cleaning.parse_member_profiles(self.raw_members)

    @cached_property
    def labels(self) -> DataFrame:
        return cleaning.get_churn_labels(self.raw_train)

    @cached_property
    def accounts(self) -> DataFrame:
        """Profile and label for every account that has either, including accounts never billed."""
        return cleaning.build_account_details(self.profiles, self.labels)

    @cached_property
    def customers(self) -> DataFrame:
        return cleaning.build_customers(
            self.raw_transactions, self.profiles, self.labels
        )

    @cached_property
    def customer_ids(self) -> DataFrame:
        """``customers`` without the joins, for checks that need only the IDs."""
        return cleaning.build_customers(self.raw_transactions)

    @cached_property
    def customer_labels(self) -> DataFrame:
        """``customers`` without the profile columns, which the churn rate does not need."""
        return cleaning.build_customers(self.raw_transactions, self.labels)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleaning.clean_transactions(self.raw_transactions)

    @cached_property
    def transactions_by_account(self) -> DataFrame:
        """``transactions``, partitioned to bound the size of each cleaning task."""
        return cleaning.transactions_by_account(self.raw_transactions)

    @cached_property
    def transactions_by_plan(self) -> DataFrame:
        """``transactions``, partitioned for aggregation by account."""
        return cleaning.transactions_by_plan(self.raw_transactions)

    @cached_property
    def events(self) -> DataFrame:
        """Transactions without deduplication, for queries that duplicates cannot affect."""
        return cleaning.cast_and_flag_transactions(self.raw_transactions)

    @cached_property
    def history(self) -> DataFrame:
        """Cleaned transactions up to the cutoff."""
        return cleaning.clean_transactions(
            cleaning.prefilter_billed_by(self.raw_transactions, CUTOFF)
        )

    @cached_property
    def history_by_plan(self) -> DataFrame:
        """``history``, partitioned for aggregation by account."""
        return cleaning.transactions_by_plan(
            cleaning.prefilter_billed_by(self.raw_transactions, CUTOFF)
        )

    @cached_property
    def event_history(self) -> DataFrame:
        """``history`` without deduplication."""
        return cleaning.cast_and_flag_transactions(
            cleaning.prefilter_billed_by(self.raw_transactions, CUTOFF)
        )

    @cached_property
    def value(self) -> DataFrame:
        """Valid transactions with their monthly subscription value."""
        return subscriptions.subscription_value(self.transactions)

    @cached_property
    def event_value(self) -> DataFrame:
        """``value`` including duplicates, which do not affect which subscription is active."""
        return subscriptions.subscription_value(self.events)

    @cached_property
    def active(self) -> DataFrame:
        """Each customer's active subscription as of the cutoff."""
        subscription_values = subscriptions.subscription_value(
            self.events_running_on([CUTOFF])
        )
        return subscriptions.get_active_subscriptions(subscription_values)

    @cached_property
    def scores(self) -> DataFrame:
        """Valid probabilities from ``prior_scores``, with their risk score and band."""
        return risk.assign_score_bands(self.prior_scores)

    @cached_property
    def feature_ids(self) -> DataFrame:
        """IDs of the customers in ``features``."""
        return cleaning.build_customers(self.event_history)

    @cached_property
    def features(self) -> DataFrame:
        model_inputs = features.build_model_inputs(
            self.profiles, self.history_by_plan, [CUTOFF]
        )
        return model_inputs.join(self.labels, "msno", "left").select(*FEATURE_COLUMNS)

    @cached_property
    def window_features(self) -> DataFrame:
        return features.window_features(
            self.profiles, self.raw_train, self.history_by_plan
        )


class CheckpointedLineage(Lineage):
    """Lineage that checkpoints the cleaned transactions, for queries that read them repeatedly."""

    def events_running_on(self, as_of_dates: Sequence[date]) -> DataFrame:
        return self.transactions

    @cached_property
    def transactions(self) -> DataFrame:
        return checkpoint(cleaning.clean_transactions(self.raw_transactions))

    @cached_property
    def events(self) -> DataFrame:
        return self.transactions

    @cached_property
    def history(self) -> DataFrame:
        return self.transactions.filter(self.transactions["transaction_date"] <= CUTOFF)

    @cached_property
    def history_by_plan(self) -> DataFrame:
        return self.history

    @cached_property
    def event_history(self) -> DataFrame:
        return self.history
