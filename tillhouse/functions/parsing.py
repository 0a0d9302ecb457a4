"""Strict parsing of raw string columns. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnLike, as_column
from tillhouse.functions.money import MONEY

# Accepted formats: a plain, optionally space-padded decimal(18,2), and yyyy-MM-dd HH:mm:ss with year >= 1.
AMOUNT_PATTERN = r"\A *-?[0-9]{1,16}([.][0-9]{1,2})? *\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# LIKE pattern for an email address: local@domain.tld, with each part non-empty.
EMAIL_PATTERN = "_%@_%._%"


def parse_amount(text: ColumnLike) -> Column:
    """Parse an amount more strictly than a cast: currency symbols, thousands separators, exponents, etc. yield null."""
    text = as_column(text)
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY))


def parse_timestamp(text: ColumnLike) -> Column:
    """Parse a timestamp, returning null for truncated, padded, day-first or invalid values."""
    text = as_column(text)
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def is_email(text: ColumnLike) -> Column:
    return as_column(text).like(EMAIL_PATTERN)
