"""Calendar arithmetic on dates and UTC timestamps."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnLike, as_column, bucketize

MICROS_PER_DAY = 86_400_000_000

# Lower bound of each age group. The lake and dashboard use 365-day years and treat ages < 0 or >= 150 as
# unknown; the warehouse uses calendar years. The two sets of boundaries differ by one year.
AGE_GROUPS_BY_DAYS = {0: "18-24", 24: "25-35", 35: "36-50", 50: "51+", 150: None}
AGE_GROUPS_BY_YEAR = {float("-inf"): "18-24", 25: "25-35", 36: "36-50", 51: "51+"}


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from a collected `unix_micros` value, avoiding Python's local time zone conversion."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def as_date(timestamp: ColumnLike) -> Column:
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnLike) -> Column:
    return F.trunc(as_date(timestamp), "month")


def year_month(timestamp: ColumnLike) -> Column:
    """Return the month as a yyyymm integer."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def date_key(timestamp: ColumnLike) -> Column:
    """Return the date as a yyyymmdd integer."""
    return year_month(timestamp) * 100 + F.dayofmonth(timestamp)


def month_name(timestamp: ColumnLike) -> Column:
    return F.date_format(timestamp, "MMMM")


def day_name(timestamp: ColumnLike) -> Column:
    return F.date_format(timestamp, "EEEE")


def period_label(timestamp: ColumnLike, grain: str) -> Column:
    """Format a date or timestamp as a `year` (2025), `quarter` (2025-Q4) or `month` (2025-12) label."""
    return F.date_format(
        timestamp, {"year": "yyyy", "quarter": "yyyy-'Q'Q", "month": "yyyy-MM"}[grain]
    )


def is_weekend(timestamp: ColumnLike) -> Column:
    return F.weekday(timestamp) >= 5


def in_date_range(timestamp: ColumnLike, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp is in an inclusive date range, in a form that allows Parquet predicate pushdown."""
    return (as_column(timestamp) >= first_day) & (
        as_column(timestamp) < F.date_add(F.lit(last_day), 1)
    )


def days_until(timestamp: ColumnLike, as_of: date) -> Column:
    """Return the number of calendar days from `timestamp` to `as_of`, negative for dates after `as_of`."""
    return F.datediff(F.lit(as_of), timestamp)


def whole_days_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of 24-hour periods between two timestamps, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return ((micros - F.pmod(micros, MICROS_PER_DAY)) / MICROS_PER_DAY).cast("int")


def calendar_months_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Count the month boundaries between two dates. For example, January 31 to February 1 returns 1."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def explode_months(start_month: ColumnLike, end_month: ColumnLike) -> Column:
    """Generate one row per month in an inclusive range. Both bounds must be the first day of a month."""
    return F.explode(F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH")))


def age_in_years(birth_date: ColumnLike, as_of: ColumnLike) -> Column:
    """Return age in complete 365-day years."""
    return F.floor(F.datediff(as_of, birth_date) / 365).cast("int")


def age_group_by_days(birth_date: ColumnLike, as_of: date) -> Column:
    return bucketize(age_in_years(birth_date, F.lit(as_of)), AGE_GROUPS_BY_DAYS)


def age_group_by_year(birth_date: ColumnLike, as_of: date) -> Column:
    return bucketize(as_of.year - F.year(birth_date), AGE_GROUPS_BY_YEAR)
