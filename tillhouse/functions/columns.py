"""Helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Avoid a `type` statement: the alias would be pickled by name, so code using it would need this package on executors.
ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def unpivot_columns(columns: Mapping[str, Column]) -> Column:
    """Unpivot a mapping of columns into one (name, value) row per entry."""
    return F.explode(
        F.create_map(
            *(
                expr
                for name, column in columns.items()
                for expr in (F.lit(name), column)
            )
        )
    )


def case_when(cases: Iterable[tuple[Column, object]], default: object = None) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or `default`."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(default) if expr is None else expr.otherwise(default)


def bucketize(
    value: ColumnLike, lower_bounds: Mapping[float, object], default: object = None
) -> Column:
    """Return the label of the highest lower bound at or below `value`, or `default` if there is none."""
    value = as_column(value)
    return case_when(
        [
            (value >= bound, lower_bounds[bound])
            for bound in sorted(lower_bounds, reverse=True)
        ],
        default,
    )


def clamp(value: ColumnLike, low: object, high: object) -> Column:
    """Clamp `value` between two bounds. Unlike `least` and `greatest`, this preserves nulls."""
    value = as_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def hash_fraction(*columns: ColumnLike) -> Column:
    """Hash the columns to a pseudo-random number from 0 to 1 that is deterministic across runs."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return sum((condition.cast("int") for condition in conditions), F.lit(0))
