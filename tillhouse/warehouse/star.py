"""Load the star schema's transaction and loan fact tables, and read them for reporting."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics import loans as loan_book
from tillhouse.analytics.facts import YEAR_PARTITION, Facts
from tillhouse.functions.calendar import date_key
from tillhouse.operators.joins import lookup_join
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import (
    TableChange,
    TableStore,
    append_change,
    overwrite_change,
)
from tillhouse.warehouse import dimensions
from tillhouse.warehouse.customer_history import remap_retired_keys
from tillhouse.warehouse.dimensions import read_current_members, with_current_keys

TRANSACTION_INPUT_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "transaction_date",
)


def load_dimensions(
    store: TableStore, bank: BankTables, as_of: date, *entities: str
) -> None:
    """Concurrently load new members into the given dimensions: `branch`, `customer`, `account` or `loan`."""
    member_builders = {
        "branch": lambda: dimensions.branch_members(bank["branches"]),
        "customer": lambda: dimensions.customer_members(bank["customers"], as_of),
        "account": lambda: dimensions.account_members(bank["accounts"]),
        "loan": lambda: dimensions.loan_members(bank["loans"]),
    }

    def build_insert_change(entity: str) -> TableChange:
        return dimensions.insert_members_change(
            store, entity, member_builders[entity]()
        )

    store.commit(*map_concurrently(store.spark, build_insert_change, entities))


def insert_transactions_change(
    store: TableStore,
    transactions: DataFrame,
    accounts: DataFrame,
    row_count: int | None = None,
) -> TableChange:
    """Build a change that appends new transactions with a known account, customer and branch to `fact_transaction`.

    `transactions` must be unique on `transaction_id`. Facts store natural keys alongside surrogate keys, so
    reports can skip dimension joins and track a customer across SCD2 versions.
    """
    new_transactions = store.absent(
        "fact_transaction",
        transactions.select(*TRANSACTION_INPUT_COLUMNS),
        ["transaction_id"],
        row_count,
    )
    with_keys = lookup_join(
        new_transactions,
        dimensions.with_account_dimension_keys(store, accounts),
        ["account_id"],
        "inner",
    )
    facts = with_keys.withColumns(
        {
            "date_key": date_key("transaction_date"),
            YEAR_PARTITION: F.year("transaction_date"),
        }
    )
    return append_change("fact_transaction", facts, YEAR_PARTITION)


def load_transactions(
    store: TableStore,
    transactions: DataFrame,
    accounts: DataFrame,
    row_count: int | None = None,
) -> DataFrame:
    """Atomically append new transactions and extend `dim_date` to cover them. Return the inserted facts."""
    with store.transaction():
        store.commit(
            insert_transactions_change(store, transactions, accounts, row_count)
        )
        inserted = store.last_written("fact_transaction")
        existing_dates = store.read_or_empty("dim_date", "full_date date").select(
            "full_date"
        )
        all_dates = inserted.select("transaction_date").union(existing_dates)
        store.commit(
            dimensions.insert_dates_change(
                store, dimensions.build_date_dimension(all_dates)
            )
        )
    return inserted


def read_transaction_facts(store: TableStore) -> Facts:
    """Read `fact_transaction`, remapping retired customer keys to versions that still exist."""
    return Facts(remap_retired_keys(store, store.read("fact_transaction")))


def loan_snapshot_change(
    store: TableStore, loans: DataFrame, as_of: date
) -> TableChange:
    """Build a `fact_loan` overwrite with the `as_of` position of each started loan with a known customer and branch."""
    with_keys = with_current_keys(
        store, loan_book.compute_positions(loans, as_of), ["branch", "customer", "loan"]
    )
    facts = with_keys.select(
        "loan_key",
        "customer_key",
        "branch_key",
        date_key("start_date").alias("start_date_key"),
        "customer_id",
        "branch_id",
        "status",
        "principal_amount",
        "outstanding_balance",
        "days_since_start",
        "is_delinquent",
        "is_defaulted",
    )
    return overwrite_change("fact_loan", facts)


def loan_portfolio(store: TableStore, as_of: date) -> DataFrame:
    """Return the loan facts enriched with loan terms, branch and borrower age group."""
    positions = store.read("fact_loan").join(store.read("dim_loan"), "loan_key")
    return loan_book.build_portfolio(
        positions,
        read_current_members(store, "customer"),
        read_current_members(store, "branch"),
        as_of,
    )
