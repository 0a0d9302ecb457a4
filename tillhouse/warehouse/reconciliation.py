"""Source-to-target reconciliation between core system transactions and warehouse facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import amount_if, total
from tillhouse.operators.joins import with_parent_flag
from tillhouse.warehouse.star import TRANSACTION_INPUT_COLUMNS


def reconcile(
    source: DataFrame, target: DataFrame, loadable_accounts: DataFrame
) -> DataFrame:
    """Compare row counts and volume by month, reporting unloaded orphan rows separately from other mismatches.

    Uses a checksum instead of a row-level join. Row hashes are XORed per account and month, so transactions
    that are identical in source and target cancel out.
    """
    is_source = F.col("is_booked")
    combined = source.select(
        *TRANSACTION_INPUT_COLUMNS, F.lit(True).alias("is_booked")
    ).unionByName(
        target.select(*TRANSACTION_INPUT_COLUMNS, F.lit(False).alias("is_booked"))
    )
    per_account = combined.groupBy(
        "account_id", month_start("transaction_date").alias("month_start")
    ).agg(
        F.count_if(is_source).alias("booked_rows"),
        F.count_if(~is_source).alias("stored_rows"),
        total(amount_if(is_source)).alias("booked_volume"),
        total(amount_if(~is_source)).alias("stored_volume"),
        F.bit_xor(F.xxhash64(*TRANSACTION_INPUT_COLUMNS)).alias("residue"),
    )
    row_count_diff = F.col("booked_rows") - F.col("stored_rows")
    has_unloaded_orphans = ~F.col("is_loadable") & (row_count_diff > 0)
    is_mismatch = ~has_unloaded_orphans & (
        (row_count_diff != 0) | (F.col("residue") != 0)
    )
    return (
        with_parent_flag(
            per_account,
            "account_id",
            loadable_accounts.select("account_id"),
            "is_loadable",
        )
        .groupBy("month_start")
        .agg(
            *(F.sum(name).alias(name) for name in ("booked_rows", "stored_rows")),
            *(total(name).alias(name) for name in ("booked_volume", "stored_volume")),
            F.sum(amount_if(has_unloaded_orphans, row_count_diff)).alias(
                "held_back_rows"
            ),
            F.count_if(is_mismatch).alias("differing_accounts"),
        )
        .withColumn("is_reconciled", F.col("differing_accounts") == 0)
    )
