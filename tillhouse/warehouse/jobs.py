"""Warehouse jobs. Each takes a SparkSession and a source data directory, and returns the loaded data or a report.

Warehouse tables are stored in `store_dir`. If it is omitted, the job creates an empty warehouse in the shared folder.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.facts import account_facts, booked_facts
from tillhouse.domain import HISTORY_START, REPORTING_DATE
from tillhouse.quality import cleansing
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import BUCKET, TableStore, overwrite_change
from tillhouse.warehouse import (
    aggregates,
    balances,
    customer_history,
    dimensions,
    flags,
    late_arrivals,
    ownership,
    reconciliation,
    star,
    visits,
)
from tillhouse.workspace import materialize_with_count


def dim_date_build(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Insert missing dates into `dim_date` so that it covers the booked transaction history."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    store.commit(
        dimensions.insert_dates_change(
            store,
            dimensions.build_date_dimension(
                bank["bank_transactions"], fallback_end=as_of
            ),
        )
    )
    return store.read("dim_date")


def dim_customer_scd2_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Merge customer changes into `dim_customer` as SCD Type 2, keeping prior versions with their validity dates."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    star.load_dimensions(store, bank, as_of, "customer")
    customer_history.merge_customer_edits(
        store, bank["customers"], bank["customer_changes"], as_of
    )
    return store.read("dim_customer").drop("date_of_birth", "age_group", BUCKET)


def transaction_flag_dimension(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Map transactions to the junk dimension of weekend, high-value and channel flags, and summarize flag usage."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    if not store.has("dim_transaction_flags"):
        store.commit(
            overwrite_change("dim_transaction_flags", flags.build_flag_dimension(spark))
        )
    dimension = store.read("dim_transaction_flags")
    store.commit(
        overwrite_change(
            "fact_transaction_flags",
            flags.lookup_flag_keys(bank["bank_transactions"], dimension),
        )
    )
    return flags.summarize_flag_usage(store.read("fact_transaction_flags"), dimension)


def fact_transaction_incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Idempotently append new feed transactions to `fact_transaction` and return the inserted rows.

    If the fact table does not exist, it is first backfilled from the booked transaction history.
    """
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    star.load_dimensions(store, bank, as_of, "branch", "customer", "account")
    if not store.has("fact_transaction"):
        star.load_transactions(store, bank["bank_transactions"], bank["accounts"])
    staged, row_count = materialize_with_count(
        cleansing.filter_loadable(bank["transaction_feed"]).select(
            *star.TRANSACTION_INPUT_COLUMNS
        )
    )
    return star.load_transactions(store, staged, bank["accounts"], row_count).select(
        "transaction_id",
        "date_key",
        "account_id",
        "customer_id",
        "branch_id",
        "transaction_type",
        "amount",
    )


def fact_customer_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each transaction to the customer's location as of its date, so later address changes do not affect it."""
    bank = BankTables(spark, data_dir)
    return customer_history.with_point_in_time_location(
        account_facts(bank), bank["customers"], bank["customer_changes"]
    )


def late_dimension_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load transactions against the prior account export, then replay those with late-arriving dimensions.

    The current export and the customer changes supply the missing accounts and customers. Returns every fact
    that was ever pending, with its current `customer_id` (-1 if still unresolved).
    """
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    star.load_dimensions(store, bank, as_of, "customer")
    late_arrivals.ensure_unknown_customer(store, as_of)
    late_arrivals.append_transactions(
        store, bank["bank_transactions"], bank["accounts_prior"]
    )

    customer_history.merge_customer_edits(
        store, bank["customers"], bank["customer_changes"], as_of
    )
    deleted_accounts = bank["accounts_prior"].join(
        bank["accounts"], "account_id", "left_anti"
    )
    late_arrivals.replay_pending_facts(
        store, bank["accounts"].unionByName(deleted_accounts)
    )
    early_arriving_facts = store.read(late_arrivals.FACT_TABLE).where(
        F.col("first_gap").isNotNull()
    )
    return early_arriving_facts.select(
        "transaction_id", "account_id", "amount", "first_gap", "customer_id"
    )


def fact_daily_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Write end-of-day balance snapshots per account for a date range, by default quarter-to-date at `as_of`."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    last_day = last_day or as_of
    first_day = first_day or date(last_day.year, (last_day.month - 1) // 3 * 3 + 1, 1)
    if not first_day <= last_day <= as_of:
        raise ValueError(
            f"{first_day} to {last_day} is not a period that ends by the export of {as_of}"
        )
    snapshot = balances.compute_daily_balances(
        bank["accounts"], bank["bank_transactions"], first_day, last_day, as_of
    )
    store.commit(
        balances.overwrite_snapshots_change(store, snapshot, first_day, last_day)
    )
    return balances.read_snapshots(store, first_day, last_day)


def monthly_balance_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: date = HISTORY_START,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Return the closing balance and average daily balance per branch and month."""
    bank = BankTables(spark, data_dir)
    return balances.compute_monthly_balances(
        bank["accounts"], bank["bank_transactions"], first_month, as_of
    )


def loan_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load the loan dimension and fact table, and return the portfolio with outstanding balances and risk flags."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    star.load_dimensions(store, bank, as_of, "branch", "customer", "loan")
    store.commit(star.loan_snapshot_change(store, bank["loans"], as_of))
    return star.loan_portfolio(store, as_of)


def branch_visit_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Rebuild `fact_branch_visit` and flag customers with no branch visits in the quarter to date."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    store.commit(
        overwrite_change(
            "fact_branch_visit", visits.build_branch_visits(booked_facts(bank))
        )
    )
    return visits.compute_visit_coverage(
        store.read("fact_branch_visit"), bank["customers"], as_of
    )


def joint_ownership_allocation(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the account-holder bridge table and allocate volume and balances by ownership share."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    with store.transaction():
        store.commit(
            overwrite_change(
                "bridge_account_holder",
                ownership.build_ownership_bridge(
                    bank["account_customers"], bank["accounts"]
                ),
            )
        )
        shares = store.read("bridge_account_holder")
        ownership.validate_share_totals(shares)
    return ownership.allocate_to_holders(
        shares, bank["accounts"], bank["bank_transactions"]
    )


def agg_branch_monthly_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the monthly branch aggregate table."""
    store = TableStore(spark, store_dir)
    store.commit(
        aggregates.branch_monthly_change(booked_facts(BankTables(spark, data_dir)))
    )
    return store.read("agg_branch_monthly")


def agg_customer_annual_refresh(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Rebuild the annual customer aggregate table."""
    store = TableStore(spark, store_dir)
    store.commit(
        aggregates.customer_annual_change(booked_facts(BankTables(spark, data_dir)))
    )
    return store.read("agg_customer_annual")


def warehouse_reconciliation(
    spark: SparkSession, data_dir: str, *, store_dir: str
) -> DataFrame:
    """Reconcile warehouse facts against source transactions by month to detect missing or modified rows."""
    source = booked_facts(BankTables(spark, data_dir))
    target = star.read_transaction_facts(TableStore(spark, store_dir))
    return reconciliation.reconcile(
        source.transactions, target.transactions, source.accounts
    )
