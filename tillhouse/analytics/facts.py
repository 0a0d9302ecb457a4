"""Transactions enriched with their account's customer and branch. Most reports are built on these facts."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import moments
from tillhouse.functions.calendar import timestamp_literal
from tillhouse.functions.columns import ColumnLike, as_column
from tillhouse.functions.money import ratio, total
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.folders import BankTables
from tillhouse.workspace import materialize, materialize_with_metrics

ACCOUNT_COLUMNS = ("account_id", "customer_id", "branch_id", "account_type")

# Partition column for stored transaction tables.
YEAR_PARTITION = "txn_year"

# Columns from `amount_profiles` that `amount_z` requires.
PROFILE_COLUMNS = ("txn_count", "total_volume", "std_ticket")


class Measure(NamedTuple):
    """A two-stage aggregation: a partial aggregate per account, then a merge across accounts."""

    per_account: Column
    merge: Callable[[str], Column]


def count_measure(condition: Column) -> Measure:
    return Measure(F.count_if(condition), F.sum)


def sum_measure(amount: ColumnLike) -> Measure:
    return Measure(F.sum(amount), total)


def min_measure(value: ColumnLike) -> Measure:
    return Measure(F.min(value), F.min)


def max_measure(value: ColumnLike) -> Measure:
    return Measure(F.max(value), F.max)


def _activity_measures() -> dict[str, Measure]:
    return {
        "txn_count": Measure(F.count("*"), F.sum),
        "total_volume": sum_measure("amount"),
        "first_txn_at": min_measure("transaction_date"),
        "last_txn_at": max_measure("transaction_date"),
    }


def variance_measures() -> dict[str, Measure]:
    """Return the measures that `amount_profiles` needs to compute the standard deviation."""
    squares = {
        name: Measure(F.sum(term), F.sum)
        for name, term in moments.sum_of_squares_terms("amount").items()
    }
    return {
        "min_amount": min_measure("amount"),
        "max_amount": max_measure("amount"),
        **squares,
    }


def amount_z(amount: ColumnLike = "amount") -> Column:
    """Return the amount's z-score for its customer, or 0 if there is no variance.

    The subtraction from the mean uses exact decimal arithmetic.
    """
    count = F.col("txn_count")
    stddev = F.col("std_ticket")
    diff_from_mean = (as_column(amount) * count - F.col("total_volume")).cast(
        "double"
    ) / count
    return F.when(stddev > 0, diff_from_mean / stddev).otherwise(0.0)


class TransactionStats(NamedTuple):
    """Row count and latest timestamp of all transactions, including those with no matching account."""

    row_count: int
    latest_micros: int | None


class AccountTotals(NamedTuple):
    """Precomputed partial aggregates for `measures`, with one row per account, customer and branch."""

    rows: DataFrame
    measures: Mapping[str, Measure]

    def covers(self, keys: Sequence[str], measures: Mapping[str, Measure]) -> bool:
        """Check whether the aggregation can be rolled up from these rows. Measures must match by name and expression."""
        requested, available = (
            {(name, str(m.per_account)) for name, m in defs.items()}
            for defs in (measures, self.measures)
        )
        return set(keys) <= set(ACCOUNT_COLUMNS) and requested <= available


@dataclass(frozen=True)
class Facts:
    """The `transactions` that have a matching row in `accounts`.

    The join is deferred so that reports can filter and aggregate first. A stored fact table
    already includes the account columns and does not need `accounts`.
    """

    transactions: DataFrame
    accounts: DataFrame | None = None
    extent: TransactionStats | None = None
    account_totals: AccountTotals | None = None

    @property
    def is_joined(self) -> bool:
        return self.accounts is None or self.extent is not None

    def loaded(self, *columns: str) -> Self:
        """Join transactions to accounts and materialize the result, for jobs that scan it repeatedly.

        Transactions are pruned to their IDs, amount and timestamp, plus any additional `columns`.
        """
        projected = self.transactions.select(
            "transaction_id", "account_id", "amount", "transaction_date", *columns
        )
        joined, metrics = materialize_with_metrics(
            projected.join(self.accounts, "account_id", "left"),
            row_count=F.count("*"),
            latest_micros=F.unix_micros(F.max("transaction_date")),
        )
        return self._changed(
            transactions=joined.dropna(subset="customer_id"),
            extent=TransactionStats(**metrics),
        )

    def with_account_totals(self, **extra_measures: Measure) -> Self:
        """Materialize per-account aggregates, for jobs that call `totals` repeatedly on the same facts.

        Grouping by a transaction column, or adding a measure not in `extra_measures`, still scans the transactions.
        """
        measures = _activity_measures() | extra_measures
        return replace(
            self,
            account_totals=AccountTotals(
                materialize(self._per_account((), measures)), measures
            ),
        )

    def size_estimate(self) -> int:
        return self.extent.row_count if self.extent else self.transactions.count()

    def latest_moment(self) -> Column:
        """Return the latest transaction timestamp as a literal, including transactions with no matching account."""
        if self.extent:
            return timestamp_literal(self.extent.latest_micros)
        return timestamp_literal(
            *self.transactions.agg(F.unix_micros(F.max("transaction_date"))).first()
        )

    def where(self, condition: Column) -> Self:
        """Filter by a condition on transaction columns."""
        return self._changed(transactions=self.transactions.where(condition))

    def between(self, start_date: date | None, end_date: date | None) -> Self:
        """Filter to an inclusive date range; None means unbounded. Prunes year partitions on stored tables."""
        facts, timestamp = self, F.col("transaction_date")
        year = (
            F.col(YEAR_PARTITION)
            if YEAR_PARTITION in self.transactions.columns
            else F.year(timestamp)
        )
        if start_date:
            facts = facts.where((timestamp >= start_date) & (year >= start_date.year))
        if end_date:
            facts = facts.where(
                (timestamp < F.date_add(F.lit(end_date), 1)) & (year <= end_date.year)
            )
        return facts

    def with_columns(self, **columns: Column) -> Self:
        """Add derived columns to the transactions."""
        return self._changed(transactions=self.transactions.withColumns(columns))

    def on_accounts(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a filter or lookup on account columns, before the join to transactions where possible."""
        if self.is_joined:
            return self._changed(transactions=transform(self.transactions))
        return self._changed(accounts=transform(self.accounts))

    def rows(self) -> DataFrame:
        """Return one row per transaction, with its `customer_id`, `branch_id` and `account_type`."""
        if self.is_joined:
            return self.transactions
        return self.transactions.join(self.accounts, "account_id")

    def totals(self, *keys: str, **extra_measures: Measure) -> DataFrame:
        """Aggregate activity and any extra measures, grouped by the given account or transaction columns.

        Returns `txn_count`, `total_volume`, `avg_ticket`, `first_txn_at`, `last_txn_at`, `account_count`,
        `customer_count` and `branch_count`; Spark prunes any that are unused. Transactions are pre-aggregated per
        account so that a hot account does not skew the join.
        """
        measures = _activity_measures() | extra_measures
        per_account = self._per_account(keys, measures)
        final_aggs = [
            measure.merge(name).alias(name) for name, measure in measures.items()
        ]
        # Stored facts retain the customer and branch as of load time, so one account may have several rows.
        counts = [
            (
                F.count_distinct("account_id")
                if self.accounts is None
                else F.count("*")
            ).alias("account_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("branch_id").alias("branch_count"),
        ]
        aggregated = per_account.groupBy(*keys).agg(*counts, *final_aggs)
        return aggregated.withColumn("avg_ticket", ratio("total_volume", "txn_count"))

    def amount_profiles(self, **extra_measures: Measure) -> DataFrame:
        """Return `totals` per customer with `std_ticket`, the sample standard deviation (0 if there is no variance).

        It uses sums that are exact for amounts of any size, so the result is bit-for-bit identical across task retries.
        """
        profiles = self.totals("customer_id", **variance_measures(), **extra_measures)
        variance = moments.sample_variance("txn_count", "total_volume", "min_amount")
        stddev = F.when(
            F.col("min_amount") < F.col("max_amount"), F.sqrt(variance)
        ).otherwise(0.0)
        return profiles.withColumn("std_ticket", stddev).drop(
            *moments.sum_of_squares_terms("amount")
        )

    def rows_with_z_scores(self, history: Self | None = None) -> DataFrame:
        """Return `rows` with each transaction's `amount_z` and its customer's `avg_ticket` and `PROFILE_COLUMNS`.

        Customer statistics are computed from `history`, which defaults to these facts.
        """
        profiles = (
            (history or self)
            .amount_profiles()
            .select("customer_id", "avg_ticket", *PROFILE_COLUMNS)
        )
        # Join the profiles to the accounts first, so the transactions are joined only once.
        enriched = self.on_accounts(
            lambda accounts: lookup_join(accounts, profiles, ["customer_id"])
        )
        return enriched.rows().withColumn("amount_z", amount_z())

    def _per_account(
        self, keys: Sequence[str], measures: Mapping[str, Measure]
    ) -> DataFrame:
        if self.account_totals and self.account_totals.covers(keys, measures):
            return self.account_totals.rows
        partial_aggs = [
            measure.per_account.alias(name) for name, measure in measures.items()
        ]
        grain = [
            name
            for name in dict.fromkeys([*ACCOUNT_COLUMNS, *keys])
            if name in self.transactions.columns
        ]
        return self._changed(
            transactions=self.transactions.groupBy(*grain).agg(*partial_aggs)
        ).rows()

    def _changed(self, **fields) -> Self:
        """Return a copy with `fields` replaced and the cached account totals invalidated."""
        return replace(self, account_totals=None, **fields)


def filter_valid_accounts(
    accounts: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Return the accounts whose customer and branch both exist."""
    return (
        accounts.join(customers, "customer_id", "left_semi")
        .join(branches, "branch_id", "left_semi")
        .select(*ACCOUNT_COLUMNS)
    )


def booked_facts(bank: BankTables) -> Facts:
    """Return the facts for reporting: transactions whose account, customer and branch all exist."""
    return Facts(
        bank["bank_transactions"],
        filter_valid_accounts(bank["accounts"], bank["customers"], bank["branches"]),
    )


def account_facts(bank: BankTables) -> Facts:
    """Return the facts for model training: transactions whose account exists, even if its customer or branch does not."""
    return Facts(bank["bank_transactions"], bank["accounts"].select(*ACCOUNT_COLUMNS))


def with_customer_name(df: DataFrame, customers: DataFrame) -> DataFrame:
    full_name = F.concat("first_name", F.lit(" "), "last_name")
    return df.join(
        customers.select("customer_id", full_name.alias("customer_name")), "customer_id"
    )
