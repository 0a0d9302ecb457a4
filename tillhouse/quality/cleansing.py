"""Convert raw feed rows into typed, deduplicated transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import case_when
from tillhouse.functions.parsing import parse_amount, parse_timestamp
from tillhouse.operators.dedup import keep_first


def cast_feed_types(feed: DataFrame) -> DataFrame:
    """Parse the amount and date columns, keeping all rows. Unparseable values become null."""
    return feed.withColumns(
        {
            "amount": parse_amount("amount"),
            "transaction_date": parse_timestamp("transaction_date"),
        }
    )


def is_parseable() -> Column:
    """Return a predicate on typed rows that is true when the account id, amount and date are all non-null."""
    return (
        F.col("account_id").isNotNull()
        & F.col("amount").isNotNull()
        & F.col("transaction_date").isNotNull()
    )


def filter_parseable(feed: DataFrame) -> DataFrame:
    return cast_feed_types(feed).where(is_parseable())


def deduplicate_transactions(df: DataFrame) -> DataFrame:
    """Keep the first ingested row for each transaction id. Null ids are treated as a single id."""
    return keep_first(df, ["transaction_id"], ["landing_id"])


def clean(feed: DataFrame) -> DataFrame:
    """Keep the first parseable row per transaction, so a resent row is used only if earlier ones are malformed."""
    return deduplicate_transactions(filter_parseable(feed))


def filter_loadable(feed: DataFrame) -> DataFrame:
    """Return clean transactions with a non-null id, which is needed to deduplicate resent facts."""
    return clean(feed.where(F.col("transaction_id").isNotNull()))


def rejection_reason() -> Column:
    """Return the reason a raw row cannot be loaded as a fact, or null if it is loadable."""
    return case_when(
        [
            (F.col("transaction_id").isNull(), "missing_transaction_id"),
            (F.col("account_id").isNull(), "missing_account_id"),
            (parse_timestamp("transaction_date").isNull(), "unreadable_date"),
            (parse_amount("amount").isNull(), "unreadable_amount"),
        ]
    )
