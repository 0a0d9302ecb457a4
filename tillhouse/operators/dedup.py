"""Deduplication to one row per key.

Spark runs `row_number() = 1` as a window group limit on both sides of the shuffle. Each input task emits one row
per key, so a hot key's duplicates are not all shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, treating null keys as equal. Rows that tie on `order_by` must be identical."""
    return _deduplicate(df, keys, [F.asc(name) for name in order_by])


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the last row per key, with nulls sorting lowest. Rows that tie on `order_by` must be identical."""
    return _deduplicate(df, keys, [F.desc(name) for name in order_by])


def _deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).where(F.col("_place") == 1).drop("_place")
    )
