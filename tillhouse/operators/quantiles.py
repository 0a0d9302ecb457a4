"""Exact order statistics, quantiles and equal-sized buckets without a global sort.

Each function requires the exact `row_count` and scans its input several times, so pass a materialized DataFrame.
"""

import math
from bisect import bisect_right
from collections.abc import Iterable, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import count_true
from tillhouse.operators.slices import SLICE_COLUMN, plan_slices


class Quantile(NamedTuple):
    """A linearly interpolated quantile `value` and its `floor`, the largest data value that doesn't exceed it.

    A data value exceeds the quantile if and only if it exceeds `floor`.
    """

    value: Fraction
    floor: object


def get_keys_at_positions(
    df: DataFrame, order_by: Sequence[str], positions: Iterable[int], row_count: int
) -> dict[int, tuple]:
    """Return the sort keys at the given zero-based positions, with rows sorted ascending by `order_by`.

    Row counts per slice identify the slices containing the positions. Only those are sorted, after grouping
    duplicate keys into one row.
    """
    positions = sorted({pos for pos in positions if 0 <= pos < row_count})
    if not positions:
        return {}
    slices = plan_slices(df, order_by, row_count)
    sliced = slices.assign(df.select(*order_by))
    sizes = dict(sliced.groupBy(SLICE_COLUMN).count().collect()) if slices.cuts else {}
    offsets = [0, *accumulate(sizes.get(i, 0) for i in range(len(slices.cuts)))]
    target_slices = sorted({bisect_right(offsets, pos) - 1 for pos in positions})

    offset_map = F.create_map(
        *(F.lit(item).cast("long") for i in target_slices for item in (i, offsets[i]))
    )
    end = offset_map[F.col(SLICE_COLUMN)] + F.sum("_copies").over(
        Window.partitionBy(SLICE_COLUMN).orderBy(*order_by)
    )
    in_range = F.filter(
        F.lit(positions),
        lambda pos: pos.between(F.col("_end") - F.col("_copies"), F.col("_end") - 1),
    )
    matches = (
        sliced.where(F.col(SLICE_COLUMN).isin(target_slices))
        .groupBy(SLICE_COLUMN, *order_by)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_end", end)
        .select(F.explode(in_range), *order_by)
    )
    return {pos: tuple(key) for pos, *key in matches.collect()}


def quantiles(
    df: DataFrame, column: str, probabilities: Sequence[Fraction], row_count: int
) -> list[Quantile]:
    """Return exact quantiles of a non-null numeric column, or an empty list if there are no rows."""
    positions = (
        [probability * (row_count - 1) for probability in probabilities]
        if row_count
        else []
    )
    keys = get_keys_at_positions(
        df,
        [column],
        [*map(math.floor, positions), *map(math.ceil, positions)],
        row_count,
    )

    def interpolate(pos: Fraction) -> Quantile:
        (low,), (high,) = keys[math.floor(pos)], keys[math.ceil(pos)]
        return Quantile(
            Fraction(low) + (pos % 1) * (Fraction(high) - Fraction(low)), low
        )

    return [interpolate(pos) for pos in positions]


def median(df: DataFrame, column: str, row_count: int) -> float | None:
    result = quantiles(df, column, [Fraction(1, 2)], row_count)
    return float(result[0].value) if result else None


def ntile(
    df: DataFrame, order_by: Sequence[str], bucket_count: int, row_count: int
) -> Column:
    """Compute SQL NTILE for a unique `order_by`. Bucket sizes differ by at most one, with larger buckets first."""
    bucket_size, remainder = divmod(row_count, bucket_count)
    end_positions = [
        i * bucket_size + min(i, remainder) - 1 for i in range(1, bucket_count)
    ]
    return _bucket_by_positions(df, order_by, end_positions, row_count)


def quantile_level(
    df: DataFrame, order_by: Sequence[str], levels: int, row_count: int
) -> Column:
    """Return 1 plus the number of the `levels - 1` evenly spaced quantiles strictly below each row's sort key."""
    return _bucket_by_positions(
        df,
        order_by,
        [i * (row_count - 1) // levels for i in range(1, levels)],
        row_count,
    )


def _bucket_by_positions(
    df: DataFrame, order_by: Sequence[str], positions: Sequence[int], row_count: int
) -> Column:
    keys = get_keys_at_positions(df, order_by, positions, row_count)
    key_type = df.select(*order_by).schema.simpleString()
    boundaries = [
        F.struct(*map(F.lit, keys[pos])).cast(key_type)
        for pos in positions
        if pos in keys
    ]
    return count_true(F.struct(*order_by) > boundary for boundary in boundaries) + 1
