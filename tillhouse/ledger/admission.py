"""Transaction feed validation: reject postings to unknown or inactive accounts and log the accepted ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import case_when
from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.parsing import parse_amount
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.store import TableStore, append_change, overwrite_change
from tillhouse.workspace import materialize


def validate_feed(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add a row-level `verdict` and the source file's acceptance flag and rejection count to each feed row."""
    status = F.col("status")
    verdict = case_when(
        [(status.isNull(), "unknown_account"), (status != "Active", "not_active")],
        "accepted",
    )
    joined = feed.join(accounts.select("account_id", "status"), "account_id", "left")
    validated = materialize(joined.select(*feed.columns, verdict.alias("verdict")))
    rejection_counts = (
        validated.where(F.col("verdict") != "accepted").groupBy("source_file").count()
    )
    return lookup_join(validated, rejection_counts, ["source_file"]).select(
        *validated.columns,
        F.col("count").isNull().alias("batch_accepted"),
        coalesce_zero("count").alias("batch_rejections")
    )


def ingest_feed(
    store: TableStore, validated: DataFrame, *, all_or_nothing: bool
) -> None:
    """Append accepted rows to `transaction_log`, and write the rest to `rejected_postings` with a reason.

    With `all_or_nothing`, one invalid row rejects its entire file. Rows that are already logged are skipped.
    """
    reasons = [(F.col("verdict") != "accepted", F.col("verdict"))]
    if all_or_nothing:
        reasons.append((~F.col("batch_accepted"), "batch_rejected"))
    new_rows = store.absent("transaction_log", validated, ["landing_id"]).withColumn(
        "reason", case_when(reasons)
    )
    accepted = new_rows.where(F.col("reason").isNull()).select(
        "landing_id",
        "transaction_id",
        "account_id",
        "transaction_type",
        parse_amount("amount").alias("amount"),
        F.current_timestamp().alias("logged_at"),
    )
    rejected = new_rows.dropna(subset="reason").drop(
        "verdict", "batch_accepted", "batch_rejections"
    )
    store.commit(
        append_change("transaction_log", accepted),
        overwrite_change("rejected_postings", rejected),
    )
