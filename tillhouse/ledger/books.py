"""Service request processing against the ledger's account and transaction tables.

Each job commits request outcomes atomically with their effects. Every balance change therefore has a matching
transaction, and reruns are idempotent: a request that has an outcome is never applied again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import case_when
from tillhouse.functions.money import MONEY_TOTAL, coalesce_zero
from tillhouse.ledger.replay import net_changes
from tillhouse.ledger.settlement import settle
from tillhouse.operators.joins import with_parent_flag
from tillhouse.sources.store import (
    TableChange,
    TableStore,
    append_change,
    overwrite_change,
)


class Ledger:
    """Ledger backed by a table store. Falls back to the core system's `export` until a job has written accounts."""

    def __init__(self, store: TableStore, export: DataFrame):
        self.store = store
        self._export = export

    def accounts(self) -> DataFrame:
        return (
            self.store.read("accounts") if self.store.has("accounts") else self._export
        )

    def unanswered(
        self, outcomes_table: str, requests: DataFrame, *request_types: str
    ) -> DataFrame:
        """Return requests of the given types that have no outcome yet, deduplicating retries."""
        deduplicated = requests.where(
            F.col("request_type").isin(*request_types)
        ).distinct()
        return self.store.absent(outcomes_table, deduplicated, ["request_id"])

    def post(self, requests: DataFrame) -> DataFrame:
        """Apply new deposits, withdrawals and payments, and return all outcomes to date."""
        pending = self._with_own_account(
            self.unanswered("postings", requests, "Deposit", "Withdrawal", "Payment")
        )
        rejection_reason = case_when(
            [
                (~F.col("is_active"), "not_active"),
                (_is_invalid_amount(), "invalid_amount"),
            ]
        )
        is_deposit = F.col("request_type") == "Deposit"
        account = F.when(rejection_reason.isNull(), F.col("account_id"))
        party_cols = {
            "payer": F.when(~is_deposit, account),
            "payee": F.when(is_deposit, account),
        }
        outcome = F.when(F.col("is_settled"), "posted").otherwise(
            F.coalesce(rejection_reason, F.lit("insufficient_funds"))
        )
        return self._book(
            "postings",
            settle(pending.withColumns(party_cols)).withColumn("outcome", outcome),
        )

    def transfer(self, requests: DataFrame) -> DataFrame:
        """Apply new transfers and return all outcomes to date. Received funds are available immediately."""
        pending = self._with_own_account(
            self.unanswered("transfers", requests, "Transfer")
        )
        pending = with_parent_flag(
            pending,
            "related_account_id",
            self.accounts().select("account_id"),
            "has_receiver",
        )
        sender = F.col("account_id")
        receiver = F.col("related_account_id")
        rejection_reason = case_when(
            [
                (_is_invalid_amount(), "invalid_amount"),
                (sender == receiver, "same_account"),
                (F.col("balance").isNull() | ~F.col("has_receiver"), "unknown_account"),
            ]
        )
        is_eligible = rejection_reason.isNull() & F.col("is_active")
        party_cols = {
            "payer": F.when(is_eligible, sender),
            "payee": F.when(is_eligible, receiver),
        }
        settlement_status = case_when(
            [
                (F.col("is_settled"), "settled"),
                (F.col("balance_after") < F.col("amount"), "insufficient_funds"),
            ],
            "not_active",
        )
        outcomes = settle(pending.withColumns(party_cols)).withColumn(
            "outcome", F.coalesce(rejection_reason, settlement_status)
        )
        return self._book("transfers", outcomes)

    def _with_own_account(self, requests: DataFrame) -> DataFrame:
        joined = requests.join(
            self.accounts().select("account_id", "balance", "status"),
            "account_id",
            "left",
        )
        is_active = F.col("status").eqNullSafe("Active")
        return joined.withColumn("is_active", is_active).drop(
            "status", "customer_id", "branch_id", "account_type"
        )

    def _book(self, outcomes_table: str, outcomes: DataFrame) -> DataFrame:
        with self.store.transaction():
            self.store.commit(append_change(outcomes_table, outcomes))
            settled = self.store.last_written(outcomes_table).where("is_settled")
            joined = self.accounts().join(net_changes(settled), "account_id", "left")
            accounts = joined.withColumn(
                "balance", (F.col("balance") + coalesce_zero("net")).cast(MONEY_TOTAL)
            ).drop("net")
            self.store.commit(
                overwrite_change("accounts", accounts), append_transactions(settled)
            )
        return self.store.read(outcomes_table)


def append_transactions(requests: DataFrame) -> TableChange:
    """Build a change that appends one transaction per request, using the core system's transaction columns."""
    transactions = requests.select(
        F.concat(F.lit("request-"), "request_id").alias("transaction_id"),
        "account_id",
        F.col("request_type").alias("transaction_type"),
        "amount",
        F.col("requested_at").alias("transaction_date"),
        "description",
        F.when(F.col("request_type") == "Transfer", F.col("related_account_id")).alias(
            "related_account_id"
        ),
        F.lit(None).cast("string").alias("channel"),
    )
    return append_change("transactions", transactions)


def _is_invalid_amount() -> Column:
    return coalesce_zero("amount") <= 0
