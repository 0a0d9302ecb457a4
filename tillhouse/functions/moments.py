"""Variance of amounts, computed from exact, mergeable partial sums.

The square of the largest amount has 36 digits, so sums of squares would overflow Spark decimals, while doubles suffer
catastrophic cancellation. Amounts in cents are split into two base-10^9 digits, whose products are summed separately.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BASE = 10**9
_INTEGER_DECIMAL = "decimal(38,0)"


def sum_of_squares_terms(amount_col: str) -> dict[str, Column]:
    """Return the terms to sum, keyed by the column names that `sample_variance` expects."""
    cents = (F.col(amount_col) * 100).cast("long")
    high = F.call_function("div", cents, F.lit(_BASE))
    low = cents % _BASE
    terms = {
        "_high": high,
        "_high_high": high * high,
        "_high_low": high * low,
        "_low_low": low * low,
    }
    return {name: term.cast("decimal(28,0)") for name, term in terms.items()}


def sample_variance(count_col: str, sum_col: str, shift_col: str) -> Column:
    """Compute the sample variance of two or more amounts from their summed `sum_of_squares_terms`.

    `shift_col` holds any one of the amounts. Shifting by it in exact arithmetic limits floating-point cancellation.
    """
    n = F.col(count_col).cast(_INTEGER_DECIMAL)
    sum_cents = (F.col(sum_col) * 100).cast(_INTEGER_DECIMAL)
    shift = (F.col(shift_col) * 100).cast("long")
    shift_high = F.call_function("div", shift, F.lit(_BASE))
    shift_low = shift % _BASE
    sum_high = F.col("_high")
    sum_low = sum_cents - sum_high * _BASE
    high_term = (
        F.col("_high_high") - sum_high * shift_high * 2 + n * shift_high * shift_high
    )
    cross_term = (
        F.col("_high_low")
        - sum_high * shift_low
        - sum_low * shift_high
        + n * shift_high * shift_low
    ) * 2
    low_term = F.col("_low_low") - sum_low * shift_low * 2 + n * shift_low * shift_low

    upper_digits = (
        high_term * _BASE
        + cross_term
        + ((low_term - low_term % _BASE) / _BASE).cast(_INTEGER_DECIMAL)
    )
    shifted_sum_squares = upper_digits.cast("double") * _BASE + (low_term % _BASE).cast(
        "double"
    )
    sample_size = n.cast("double")
    shifted_sum = (sum_cents - n * shift).cast("double")
    return (
        (sample_size * shifted_sum_squares - shifted_sum * shifted_sum)
        / sample_size
        / (sample_size - 1)
        / 100**2
    )
