"""Incremental warehouse refresh: calendar, dimensions, facts and aggregates, each loaded in an audited step."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import UNKNOWN_ID
from tillhouse.plans.runlog import RunLog
from tillhouse.plans.views import refresh_open_views
from tillhouse.session import map_concurrently, once
from tillhouse.sources.frames import create_small_dataframe, union_all
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import aggregates, dimensions, star
from tillhouse.warehouse.dimensions import insert_members_change

# Phases run sequentially. Steps within a phase, each named after its target table, run concurrently.
PHASES = (
    ("dim_date",),
    ("dim_branch", "dim_customer", "dim_account"),
    ("fact_transaction",),
    ("agg_branch_monthly", "agg_customer_annual"),
)


@dataclass(frozen=True)
class CloseSnapshot:
    """An end-of-day snapshot of the core system tables that feed the warehouse."""

    day: date
    branches: DataFrame
    customers: DataFrame
    accounts: DataFrame
    transactions: DataFrame


class _TransactionStats(NamedTuple):
    """The row count and the minimum and maximum `transaction_date` of the source transactions."""

    row_count: int
    first_and_last: DataFrame


def refresh_warehouse(store: TableStore, snapshot: CloseSnapshot) -> DataFrame:
    """Insert new rows and rebuild the aggregates. Return each step's status and its table's resulting row count.

    Each step is idempotent and commits independently, so an interrupted refresh can safely be rerun.
    """
    customers_df = dimensions.customer_members(snapshot.customers, snapshot.day)
    get_stats = once(lambda: _compute_transaction_stats(snapshot.transactions))
    change_builders = {
        "dim_date": lambda: dimensions.insert_dates_change(
            store, dimensions.build_date_dimension(get_stats().first_and_last)
        ),
        "dim_branch": lambda: insert_members_change(
            store, "branch", dimensions.branch_members(snapshot.branches)
        ),
        "dim_customer": lambda: insert_members_change(store, "customer", customers_df),
        "dim_account": lambda: insert_members_change(
            store, "account", dimensions.account_members(snapshot.accounts)
        ),
        "fact_transaction": lambda: star.insert_transactions_change(
            store, snapshot.transactions, snapshot.accounts, get_stats().row_count
        ),
        "agg_branch_monthly": lambda: aggregates.branch_monthly_change(
            star.read_transaction_facts(store)
        ),
        "agg_customer_annual": lambda: aggregates.customer_annual_change(
            star.read_transaction_facts(store)
        ),
    }
    run_log = RunLog(store.spark, store.files.root, "warehouse_refresh")

    def run_step(table: str) -> DataFrame:
        with run_log.step(table) as step:
            (step.rows_processed,) = store.commit(change_builders[table]())
        return _read_without_unknown_member(store, table).agg(
            F.lit(list(change_builders).index(table) + 1).alias("step_no"),
            F.lit(table).alias("step_name"),
            F.lit(step.status).alias("status"),
            F.count("*").alias("rows_total"),
        )

    reports = []
    for phase in PHASES:
        reports += map_concurrently(store.spark, run_step, phase)
    refresh_open_views(store)
    return union_all(reports)


def _compute_transaction_stats(transactions_df: DataFrame) -> _TransactionStats:
    bounds = (F.unix_micros(agg("transaction_date")) for agg in (F.min, F.max))
    row_count, min_micros, max_micros = transactions_df.agg(
        F.count("*"), *bounds
    ).first()
    bounds_df = create_small_dataframe(
        transactions_df.sparkSession, [(min_micros,), (max_micros,)], "micros long"
    )
    return _TransactionStats(
        row_count,
        bounds_df.select(F.timestamp_micros("micros").alias("transaction_date")),
    )


def _read_without_unknown_member(store: TableStore, table: str) -> DataFrame:
    df = store.read(table)
    return (
        df.where(F.col("customer_key") != UNKNOWN_ID) if table == "dim_customer" else df
    )
