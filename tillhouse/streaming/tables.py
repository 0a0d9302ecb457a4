"""Tables updated incrementally from a stream: daily totals per branch and current customer details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import as_date
from tillhouse.functions.money import amount_of_type, total
from tillhouse.operators.dedup import keep_last
from tillhouse.sources.store import BUCKET, TableStore
from tillhouse.warehouse.customer_history import EDIT_ORDER, TRACKED_COLUMNS

VOLUME_COLUMNS = ("total_volume", "deposit_volume", "withdrawal_volume")


def add_to_daily_totals(
    store: TableStore, transactions: DataFrame, accounts: DataFrame
) -> None:
    """Add a batch of booked transactions to `branch_daily_volume` by transaction date, however late they arrive."""
    keys = ["branch_id", "txn_day"]

    def aggregate_totals(partial_totals: DataFrame) -> DataFrame:
        sums = [
            F.sum("txn_count").alias("txn_count"),
            *(total(name).alias(name) for name in VOLUME_COLUMNS),
        ]
        return (
            partial_totals.groupBy(*keys)
            .agg(*sums)
            .withColumn("txn_year", F.year("txn_day"))
        )

    increments = transactions.join(accounts, "account_id").select(
        "branch_id",
        as_date("transaction_date").alias("txn_day"),
        F.lit(1).alias("txn_count"),
        F.col("amount").alias("total_volume"),
        amount_of_type("Deposit").alias("deposit_volume"),
        amount_of_type("Withdrawal").alias("withdrawal_volume"),
    )
    store.commit(
        store.upserting(
            "branch_daily_volume",
            aggregate_totals(increments),
            keys,
            "txn_year",
            aggregate_totals,
        )
    )


def upsert_customer_edits(
    store: TableStore, edits: DataFrame, customer_count: int = 0
) -> None:
    """Upsert edits into `current_customers`. An edit is applied only if it is newer than the stored record.

    Only the edited customers' buckets are rewritten. For a new table, `customer_count` determines the bucket count.
    """

    def get_latest_records(versions: DataFrame) -> DataFrame:
        return keep_last(versions, ["customer_id"], EDIT_ORDER)

    rows = get_latest_records(edits).select(
        "customer_id", *TRACKED_COLUMNS, "change_id", "changed_at"
    )
    rows = store.bucketed("current_customers", rows, "customer_id", customer_count)
    store.commit(
        store.upserting(
            "current_customers", rows, ["customer_id"], BUCKET, get_latest_records
        )
    )


def insert_missing_customers(store: TableStore, customers: DataFrame) -> None:
    """Insert customers missing from `current_customers`, with null change metadata so any real edit supersedes them."""
    null_change_columns = {
        "change_id": F.lit(None).cast("long"),
        "changed_at": F.lit(None).cast("timestamp"),
    }
    missing_customers = store.absent("current_customers", customers, ["customer_id"])
    upsert_customer_edits(
        store, missing_customers.withColumns(null_change_columns), customers.count()
    )
