"""Double-entry bookkeeping for posted transfers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import case_when
from tillhouse.operators.joins import with_parent_flag
from tillhouse.quality.validation import require_no_violations
from tillhouse.sources.store import TableStore, overwrite_change
from tillhouse.workspace import materialize


def write_legs(store: TableStore, transactions: DataFrame, accounts: DataFrame) -> None:
    """Overwrite `transfer_legs` and `transfer_quarantine`, aborting if debits and credits do not balance."""
    transfers = materialize(
        _with_rejection_reason(
            transactions.where(F.col("transaction_type") == "Transfer"), accounts
        )
    )
    is_valid = F.col("reason").isNull()
    with store.transaction():
        store.commit(
            overwrite_change("transfer_legs", _explode_legs(transfers.where(is_valid))),
            overwrite_change("transfer_quarantine", transfers.where(~is_valid)),
        )
        net_total = store.read("transfer_legs").agg(
            F.sum("signed_amount").alias("imbalance")
        )
        require_no_violations(
            net_total.where(F.col("imbalance") != 0),
            "Debits and credits don't cancel out",
        )


def _with_rejection_reason(transfers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a rejection `reason` column, which is null for valid transfers."""
    flagged = with_parent_flag(
        transfers, "account_id", accounts.select("account_id"), "has_sender"
    )
    flagged = with_parent_flag(
        flagged, "related_account_id", accounts.select("account_id"), "has_receiver"
    )
    reason = case_when(
        [
            (F.col("amount") <= 0, "invalid_amount"),
            (F.col("related_account_id").isNull(), "missing_receiver"),
            (F.col("related_account_id") == F.col("account_id"), "same_account"),
            (~F.col("has_sender"), "unknown_sender"),
            (~F.col("has_receiver"), "unknown_receiver"),
        ]
    )
    return flagged.select(*transfers.columns, reason.alias("reason"))


def _explode_legs(transfers: DataFrame) -> DataFrame:
    def build_leg(
        leg_type: str, account_col: str, counterparty_col: str, signed_amount: Column
    ) -> Column:
        return F.struct(
            F.lit(leg_type).alias("leg"),
            F.col(account_col).alias("account_id"),
            F.col(counterparty_col).alias("counterparty_id"),
            signed_amount.alias("signed_amount"),
        )

    debit = build_leg("debit", "account_id", "related_account_id", -F.col("amount"))
    credit = build_leg("credit", "related_account_id", "account_id", F.col("amount"))
    return transfers.select(
        "transaction_id", F.inline(F.array(debit, credit)), "transaction_date"
    )
