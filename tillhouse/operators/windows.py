"""Running and trailing window operators that scale to groups of any size.

In every operator, `order_by` is ascending and must include an id to break ties within a group. `row_count` is an
estimate of the input size that avoids a count. The input is scanned more than once.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnLike
from tillhouse.operators.slices import SLICE_COLUMN, plan_slices


class RunningAggregate(NamedTuple):
    """An aggregate that can be computed per slice; `resume` merges in the result of the preceding slices."""

    value: ColumnLike
    aggregate: Callable[[ColumnLike], Column]
    resume: Callable[[Column, Column], Column]


def running_sum(value: ColumnLike) -> RunningAggregate:
    """Define a cumulative sum that includes the current row. `value` must not be null."""
    return RunningAggregate(
        value, F.sum, lambda partial, carry: partial + F.coalesce(carry, F.lit(0))
    )


def running_min(value: ColumnLike) -> RunningAggregate:
    """Define a cumulative minimum that includes the current row and ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    row_count: int | None = None,
) -> DataFrame:
    """Add running aggregates partitioned by `keys`, or over the whole table if `keys` is empty."""
    slices = plan_slices(df, [*keys, *order_by], row_count, ids=order_by)
    sliced_df = slices.assign(df)
    window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partials = {
        name: agg.aggregate(agg.value).over(window) for name, agg in aggregates.items()
    }
    if not slices.cuts:
        return sliced_df.withColumns(partials).drop(SLICE_COLUMN)

    # The carry-over has at most one row per slice (the group crossing its boundary), so it is safe to broadcast.
    carry_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    carry_names = {name: f"_earlier_{name}" for name in aggregates}
    carry_df = (
        sliced_df.where(slices.runs_on(keys))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            F.struct(*keys, (F.col(SLICE_COLUMN) + 1).alias(SLICE_COLUMN)).alias(
                "_heir"
            ),
            *(
                agg.aggregate(name).over(carry_window).alias(carry_names[name])
                for name, agg in aggregates.items()
            ),
        )
    )
    merged_columns = {
        name: agg.resume(partials[name], F.col(carry_names[name]))
        for name, agg in aggregates.items()
    }
    return (
        sliced_df.join(
            F.broadcast(carry_df),
            F.struct(*keys, SLICE_COLUMN) == F.col("_heir"),
            "left",
        )
        .withColumns(merged_columns)
        .select(*dict.fromkeys([*df.columns, *aggregates]))
    )


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    row_count: int | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add consecutive row numbers from 1, like `row_number`, partitioned by `keys` or over the whole table."""
    return with_running_aggregates(
        df, keys, order_by, {output_column: running_sum(F.lit(1))}, row_count
    )


def with_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    row_count: int | None = None,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add window columns that depend on at most `lookback` preceding rows within a group.

    `build_columns` receives the ordered window. The tail of each slice is copied into the next as overlap and
    dropped afterwards, so the whole computation takes one shuffle. `keys_df` is an optional, cheaper source of the
    same rows' key and sort columns, used to plan the slices.
    """
    slices = plan_slices(
        keys_df or df, [*keys, *order_by], row_count, ids=order_by, lookback=lookback
    )
    slice_offsets = F.when(
        slices.runs_on(keys) & slices.in_tail(), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    return (
        slices.assign(df)
        .withColumn("_step", F.explode(slice_offsets))
        .withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN) + F.col("_step"))
        .withColumns(
            dict(
                build_columns(
                    Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_by)
                )
            )
        )
        .where(F.col("_step") == 0)
        .drop(SLICE_COLUMN, "_step")
    )
