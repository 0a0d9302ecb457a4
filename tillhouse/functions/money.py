"""Exact monetary arithmetic. Sums use decimals, so results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnLike, as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def total(amount: ColumnLike) -> Column:
    """Sum the amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def coalesce_zero(value: ColumnLike) -> Column:
    return F.coalesce(value, F.lit(0))


def amount_if(condition: Column, amount: ColumnLike = "amount") -> Column:
    """Return the amount if the condition is true, otherwise 0."""
    return F.when(condition, as_column(amount)).otherwise(0)


def amount_of_type(transaction_type: str) -> Column:
    return amount_if(F.col("transaction_type") == transaction_type)


def ratio(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0.

    Both operands are scaled to cents first. Integers convert to doubles exactly, so equal fractions produce
    equal doubles and a ratio exactly at a threshold compares equal to it.
    """
    return F.try_divide(
        (as_column(numerator) * 100).cast("double"),
        (as_column(denominator) * 100).cast("double"),
    )


def percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    return ratio(as_column(numerator) * 100, denominator)


def growth_pct(current: ColumnLike, prior: ColumnLike) -> Column:
    """Return the percentage change from `prior` to `current`, or null if `prior` is null or 0."""
    return percent(as_column(current) - as_column(prior), prior)


def round_to_cents(value: ColumnLike) -> Column:
    """Round a decimal to the nearest cent using HALF_UP (ties round away from zero)."""
    return F.round(value, 2).cast(MONEY)
