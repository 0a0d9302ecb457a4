"""Mergeable quantile sketches as DataFrames (DDSketch: Masson, Rim and Lee, VLDB 2019).

A sketch counts values in buckets of geometrically increasing width, one row per bucket. Sketches merge by summing
counts, so quantile estimates are unaffected by partitioning or task retries.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)

# Smaller values are clamped to this minimum, which bounds a sketch to 4,145 buckets for values up to 10^12.
MIN_INDEXABLE_VALUE = 1e-6


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per group from the non-null values. Returns the `keys` columns, `bucket` and `weight`."""
    bucket = F.ceil(
        F.log(F.greatest(value_col, F.lit(MIN_INDEXABLE_VALUE)))
        / math.log(BUCKET_GROWTH_FACTOR)
    )
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, bucket.alias("bucket"))
        .agg(F.count("*").alias("weight"))
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by `keys`, to roll up finer-grained groups or combine multiple batches."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("weight").alias("weight"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each sketch's total `weight` and one column per entry in `quantiles`, accurate to `RELATIVE_ERROR`."""
    window = Window.partitionBy(*keys)
    cdf = F.sum("weight").over(window.orderBy("bucket")) / F.sum("weight").over(window)
    bucket_value = (
        2 * F.pow(F.lit(BUCKET_GROWTH_FACTOR), "bucket") / (BUCKET_GROWTH_FACTOR + 1)
    )
    estimates = [
        F.min(F.when(F.col("reached") >= q, bucket_value)).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        sketches.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(F.sum("weight").alias("weight"), *estimates)
    )
