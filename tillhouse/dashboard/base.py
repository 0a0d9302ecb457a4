"""Denormalized dashboard tables, persisted so that each tab can avoid repeating the transaction joins."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.facts import ACCOUNT_COLUMNS, YEAR_PARTITION, Facts
from tillhouse.functions.calendar import (
    age_group_by_days,
    days_until,
    is_weekend,
    month_name,
    month_start,
)
from tillhouse.sources.folders import BankTables
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.store import TableStore, overwrite_change

REQUIRED_TABLES = ("bank_transactions", "accounts", "customers", "branches", "loans")


def build(bank: BankTables, store: TableStore, as_of: date) -> None:
    """Overwrite `wide_transactions` and `wide_loans`, and record the source path and as-of date in `source_used`."""
    loans = bank["loans"].withColumn("loan_age_days", days_until("start_date", as_of))
    store.commit(
        overwrite_change(
            "wide_transactions", build_wide_table(bank, as_of), YEAR_PARTITION
        ),
        overwrite_change(
            "wide_loans", loans.join(_places(bank["branches"]), "branch_id", "left")
        ),
        overwrite_change(
            "source_used",
            create_small_dataframe(
                store.spark, [(bank.files.root, as_of)], "source string, as_of date"
            ),
        ),
    )


def read_stored_facts(store: TableStore) -> Facts:
    """Read `wide_transactions` as facts, keeping rows whose account, customer and branch all exist."""
    txn_columns = (
        "transaction_id",
        "transaction_date",
        "transaction_type",
        "amount",
        YEAR_PARTITION,
    )
    return Facts(
        filter_complete_rows(store.read("wide_transactions")).select(
            *txn_columns, *ACCOUNT_COLUMNS
        )
    )


def _places(branches: DataFrame) -> DataFrame:
    return branches.select(
        "branch_id", "branch_name", F.col("state").alias("branch_state")
    )


def filter_complete_rows(wide_transactions: DataFrame) -> DataFrame:
    """Return the rows whose account, customer and branch all exist."""
    return wide_transactions.where(
        F.col("customer_state").isNotNull() & F.col("branch_state").isNotNull()
    )


def build_wide_table(bank: BankTables, as_of: date) -> DataFrame:
    """Enrich every transaction with account, customer, branch and date attributes. Unmatched lookups yield nulls."""
    customers = bank["customers"].select(
        "customer_id",
        F.col("state").alias("customer_state"),
        age_group_by_days("date_of_birth", as_of).alias("age_group"),
    )
    branches = _places(bank["branches"])
    enriched_accounts = (
        bank["accounts"]
        .join(customers, "customer_id", "left")
        .join(branches, "branch_id", "left")
    )
    timestamp = F.col("transaction_date")
    return (
        bank["bank_transactions"]
        .join(enriched_accounts, "account_id", "left")
        .select(
            "transaction_id",
            "transaction_date",
            "transaction_type",
            "amount",
            "account_id",
            "account_type",
            F.col("status").alias("account_status"),
            "customer_id",
            "branch_id",
            "customer_state",
            "age_group",
            "branch_name",
            "branch_state",
            F.year(timestamp).alias(YEAR_PARTITION),
            F.quarter(timestamp).alias("txn_quarter"),
            month_start(timestamp).alias("month_start"),
            month_name(timestamp).alias("month_name"),
            F.hour(timestamp).alias("txn_hour"),
            is_weekend(timestamp).alias("is_weekend"),
        )
    )
