"""Ledger jobs. Each takes a Spark session and the source table directory, and returns its results.

The ledger is stored in `store_dir`. If omitted, a job initializes a new ledger from the export in the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.ledger import admission, changes, legs, opening
from tillhouse.ledger.books import Ledger
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import TableStore


def account_status_guard(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    all_or_nothing: bool = False
) -> DataFrame:
    """Ingest the feed, rejecting postings to closed, suspended or unknown accounts at row or file level."""
    bank = BankTables(spark, data_dir)
    validated = admission.validate_feed(bank["transaction_feed"], bank["accounts"])
    admission.ingest_feed(
        TableStore(spark, store_dir), validated, all_or_nothing=all_or_nothing
    )
    return validated.select(
        "landing_id",
        "source_file",
        "account_id",
        "verdict",
        "batch_accepted",
        "batch_rejections",
    )


def post_requests(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Post requested deposits, withdrawals and payments in order, rejecting those with insufficient funds."""
    bank = BankTables(spark, data_dir)
    outcomes = Ledger(TableStore(spark, store_dir), bank["accounts"]).post(
        bank["service_requests"]
    )
    return outcomes.select(
        "request_id", "account_id", "request_type", "amount", "outcome", "balance_after"
    )


def transfer_settlement(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Settle requested transfers in order across all accounts, so that money received can fund later transfers."""
    bank = BankTables(spark, data_dir)
    outcomes = Ledger(TableStore(spark, store_dir), bank["accounts"]).transfer(
        bank["service_requests"]
    )
    sender_balance = F.col("balance_after").alias("sender_balance")
    return outcomes.select(
        "request_id",
        "account_id",
        "related_account_id",
        "amount",
        "outcome",
        sender_balance,
    )


def transfer_legs(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Split each valid posted transfer into debit and credit legs, and quarantine invalid transfers."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    legs.write_legs(store, bank["bank_transactions"], bank["accounts"])
    return store.read("transfer_legs")


def open_accounts(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Open an account with a new account number and its initial deposit for every valid request."""
    bank = BankTables(spark, data_dir)
    ledger = Ledger(TableStore(spark, store_dir), bank["accounts"])
    return opening.open_accounts(
        ledger, bank["service_requests"], bank["customers"], bank["branches"]
    ).select(
        "request_id",
        "customer_id",
        "branch_id",
        "account_type",
        "outcome",
        "new_account_id",
        "opening_balance",
        "open_date",
        "has_deposit",
    )


def account_change_audit(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Update accounts from the prior export to the current one, logging every balance or status change."""
    bank = BankTables(spark, data_dir)
    return changes.merge_export(
        Ledger(TableStore(spark, store_dir), bank["accounts_prior"]), bank["accounts"]
    )
