"""Bulk account opening."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import ACCOUNT_TYPES
from tillhouse.functions.calendar import as_date
from tillhouse.functions.columns import case_when
from tillhouse.functions.money import coalesce_zero
from tillhouse.ledger.books import Ledger, append_transactions
from tillhouse.operators.joins import with_parent_flag
from tillhouse.operators.windows import with_row_number
from tillhouse.sources.store import append_change
from tillhouse.workspace import materialize_with_metrics

# Account numbers have ten digits.
ACCOUNT_NUMBERS = range(1_000_000_000, 10_000_000_000)


def open_accounts(
    ledger: Ledger, requests: DataFrame, customers: DataFrame, branches: DataFrame
) -> DataFrame:
    """Open an active account with its initial deposit for each valid new request, and return all outcomes to date."""
    store = ledger.store
    outcomes = _evaluate_requests(
        ledger.unanswered("openings", requests, "OpenAccount"),
        customers,
        branches,
        ledger.accounts(),
    )
    with store.transaction():
        initial_load = (
            []
            if store.has("accounts")
            else [append_change("accounts", ledger.accounts())]
        )
        store.commit(append_change("openings", outcomes), *initial_load)
        opened = store.last_written("openings").where(F.col("outcome") == "opened")
        opened = opened.withColumnsRenamed(
            {"new_account_id": "account_id", "opening_balance": "balance"}
        )
        account_cols = [
            F.col(name).cast(data_type) for name, data_type in ledger.accounts().dtypes
        ]
        deposit_cols = {
            "request_type": F.lit("Deposit"),
            "description": F.lit("Initial deposit"),
        }
        store.commit(
            append_change(
                "accounts",
                opened.withColumn("status", F.lit("Active")).select(*account_cols),
            ),
            append_transactions(opened.where("has_deposit").withColumns(deposit_cols)),
        )
    return store.read("openings")


def _evaluate_requests(
    requests: DataFrame, customers: DataFrame, branches: DataFrame, accounts: DataFrame
) -> DataFrame:
    flagged = with_parent_flag(
        requests, "customer_id", customers.select("customer_id"), "is_customer"
    )
    flagged = with_parent_flag(
        flagged, "branch_id", branches.select("branch_id"), "is_branch"
    )
    outcome = case_when(
        [
            (~F.col("is_customer"), "unknown_customer"),
            (~F.col("is_branch"), "unknown_branch"),
            (F.col("account_type").isin(*ACCOUNT_TYPES), "opened"),
        ],
        "invalid_type",
    )
    is_opened = F.col("outcome") == "opened"
    validated, metrics = materialize_with_metrics(
        flagged.withColumn("outcome", outcome).drop(
            "account_id", "is_customer", "is_branch"
        ),
        opened=F.count_if(is_opened),
    )
    opened = _assign_account_ids(
        validated.where(is_opened), metrics["opened"], accounts
    ).withColumns(
        {
            "opening_balance": coalesce_zero("amount"),
            "open_date": as_date("requested_at"),
            "has_deposit": coalesce_zero("amount") > 0,
        }
    )
    return opened.unionByName(validated.where(~is_opened), allowMissingColumns=True)


def _assign_account_ids(
    requests: DataFrame, request_count: int, accounts: DataFrame
) -> DataFrame:
    """Assign a `new_account_id` to each request, in request ID order.

    The highest unused numbers are allocated first. The core system allocates in ascending order, so the numbers of
    its deleted accounts are the last to be reused.
    """
    in_use = accounts.where(
        F.col("account_id").between(ACCOUNT_NUMBERS[0], ACCOUNT_NUMBERS[-1])
    )
    candidate_count = in_use.count() + request_count
    if candidate_count > len(ACCOUNT_NUMBERS):
        raise OverflowError(f"There are not {request_count} account numbers left")

    candidates = accounts.sparkSession.range(candidate_count).withColumn(
        "account_id", ACCOUNT_NUMBERS[-1] - F.col("id")
    )
    unused = with_row_number(
        candidates.join(in_use, "account_id", "left_anti"),
        ["id"],
        "place",
        candidate_count,
    )
    new_ids = unused.select("place", F.col("account_id").alias("new_account_id"))
    return (
        with_row_number(requests, ["request_id"], "place", request_count)
        .join(new_ids, "place")
        .drop("place")
    )
