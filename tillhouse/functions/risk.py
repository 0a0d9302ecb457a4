"""Transaction-level risk indicators for fraud surveillance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.calendar import is_weekend
from tillhouse.functions.columns import ColumnLike, as_column

# Inclusive range of amounts just under the 10,000 reporting limit.
NEAR_LIMIT_AMOUNTS = (9_000, 9_999)

# Point values for the rule-based score, and the high-risk threshold (inclusive).
POINTS_PER_DEVIATION = 8
MAX_DEVIATION_POINTS = 60
NEAR_LIMIT_POINTS = 25
WEEKEND_POINTS = 5
HIGH_RISK_SCORE = 70

# Start hour (inclusive) and end hour (exclusive) of the overnight period.
NIGHT_HOURS = (22, 6)


def is_near_limit(amount: ColumnLike) -> Column:
    return as_column(amount).between(*NEAR_LIMIT_AMOUNTS)


def is_after_hours(timestamp: ColumnLike) -> Column:
    start_hour, end_hour = NIGHT_HOURS
    return (F.hour(timestamp) >= start_hour) | (F.hour(timestamp) < end_hour)


def z_score(value: ColumnLike, mean: ColumnLike, stddev: ColumnLike) -> Column:
    """Return the z-score, or 0 if the standard deviation is zero or null."""
    stddev = as_column(stddev)
    return F.when(
        stddev > 0, (as_column(value).cast("double") - as_column(mean)) / stddev
    ).otherwise(0.0)


def rule_score(
    amount_z: ColumnLike, amount: ColumnLike, timestamp: ColumnLike
) -> Column:
    """Score risk from 0 to 90 using the per-customer z-score, proximity to the reporting limit and weekend timing."""
    return (
        F.least(F.abs(amount_z) * POINTS_PER_DEVIATION, F.lit(MAX_DEVIATION_POINTS))
        + is_near_limit(amount).cast("int") * NEAR_LIMIT_POINTS
        + is_weekend(timestamp).cast("int") * WEEKEND_POINTS
    )


def leading_digit(amount: ColumnLike) -> Column:
    """Return the first significant digit of a positive amount."""
    cents = (as_column(amount) * 100).cast("long")
    return F.substring(cents.cast("string"), 1, 1).cast("int")
