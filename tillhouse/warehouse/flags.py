"""Junk dimension that maps a transaction's weekend flag, high-value flag and channel to a single surrogate key."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import CHANNELS
from tillhouse.functions.calendar import is_weekend
from tillhouse.functions.money import coalesce_zero, total
from tillhouse.sources.frames import create_small_dataframe

HIGH_VALUE_THRESHOLD = 10_000
FLAG_COLUMNS = ["is_weekend", "is_high_value", "channel"]


def build_flag_dimension(spark: SparkSession) -> DataFrame:
    """Return all sixteen flag combinations, with keys starting at 1."""
    rows = [
        (key, *flags)
        for key, flags in enumerate(
            product((False, True), (False, True), CHANNELS), start=1
        )
    ]
    return create_small_dataframe(
        spark,
        rows,
        "flag_key int, is_weekend boolean, is_high_value boolean, channel string",
    )


def lookup_flag_keys(transactions: DataFrame, dimension: DataFrame) -> DataFrame:
    """Look up each transaction's `flag_key` in the flag dimension. The key is null for an unknown channel."""
    flagged = transactions.withColumns(
        {
            "is_weekend": is_weekend("transaction_date"),
            "is_high_value": F.col("amount") >= HIGH_VALUE_THRESHOLD,
        }
    )
    return flagged.join(F.broadcast(dimension), FLAG_COLUMNS, "left").select(
        "transaction_id", "flag_key", "amount"
    )


def summarize_flag_usage(
    keyed_transactions: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Return the transaction count and volume for every flag combination, including unused ones."""
    usage_totals = keyed_transactions.groupBy("flag_key").agg(
        F.count("*").alias("txn_count"), total("amount").alias("total_volume")
    )
    joined = dimension.join(usage_totals, "flag_key", "left")
    return joined.withColumns(
        {name: coalesce_zero(name) for name in ("txn_count", "total_volume")}
    )
