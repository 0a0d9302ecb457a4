"""Snapshot-based change data capture for accounts, with an audit trail."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import case_when
from tillhouse.ledger.books import Ledger
from tillhouse.sources.store import append_change, overwrite_change


def diff_accounts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per account that was inserted, deleted, or had its balance or status updated."""
    before, after = (
        accounts.select("account_id", F.struct("balance", "status").alias(name))
        for name, accounts in (("old", old_df), ("new", new_df))
    )
    old, new = F.col("old"), F.col("new")
    change_type = case_when(
        [(old.isNull(), "INSERT"), (new.isNull(), "DELETE"), (old != new, "UPDATE")]
    )
    return (
        before.join(after, "account_id", "full")
        .select(
            "account_id",
            change_type.alias("change_type"),
            old["balance"].alias("old_balance"),
            new["balance"].alias("new_balance"),
            old["status"].alias("old_status"),
            new["status"].alias("new_status"),
        )
        .dropna(subset="change_type")
    )


def merge_export(ledger: Ledger, export: DataFrame) -> DataFrame:
    """Overwrite `accounts` with a full export, append the changes to `account_audit`, and return them."""
    changes = diff_accounts(ledger.accounts(), export)
    audit_rows = changes.withColumns(
        {"changed_at": F.current_timestamp(), "changed_by": F.current_user()}
    )
    ledger.store.commit(
        overwrite_change("accounts", export), append_change("account_audit", audit_rows)
    )
    return ledger.store.last_written("account_audit").select(*changes.columns)
