"""Shared DataFrame helpers for corpus operators: reading, deduplication, tokenization and hot key detection."""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import hash_fraction
from tillhouse.session import configure

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Python workers hold a small multiple of one Arrow batch, so this bounds their memory.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

# Hash sampling returns an approximate row count, so oversample by this factor to reach the requested size.
OVERSAMPLING_FACTOR = 2

# Maximum number of hot keys sent to each task (8 MB).
MAX_HOT_KEYS = 1 << 20


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(base_path).rstrip('/')}/{name}.parquet")


def configure_session(spark: SparkSession) -> SparkSession:
    """Configure the session for the corpus operators, preserving any user-defined Arrow batch size."""
    configure(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return spark


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return `key` and `columns` with one row per key, for operators that need a unique row ID.

    Rows with a null key are dropped. Among duplicates, the row that sorts highest by `columns` is kept.
    Maps and variants are not orderable, so they are compared as strings.
    """
    df = df.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias(key), *map(quoted, columns)
    )
    # Check the keys first to avoid shuffling the text when there are no duplicates.
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    unorderable = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    sort_key = F.struct(
        *(
            quoted(name).cast("string") if name in unorderable else quoted(name)
            for name in columns
        )
    )
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*map(quoted, columns)), sort_key).alias("row"))
        .select(key, "row.*")
    )


def quoted(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing any existing columns with the same names."""
    temp_col = "_" * (max(map(len, df.columns)) + 1)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def split_on_whitespace(text: Column) -> Column:
    """Split text on ASCII whitespace. Equivalent to matching `WORD_PATTERN`, but much faster than the regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def in_fold(key: str, fold_count: int, fold: int) -> Column:
    """Return whether a row belongs to `fold`. Uses the CRC32 of the ID's decimal string, so any tool can reproduce it."""
    return F.coalesce(
        F.crc32(F.col(key).cast("string")) % fold_count == fold, F.lit(False)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by a hash of `key`. Prefilters in the scan so few rows reach the final limit."""
    fraction = OVERSAMPLING_FACTOR * max_rows / max(df.count(), 1)
    return (
        df.where(hash_fraction(key) <= fraction)
        .orderBy(hash_fraction(key))
        .limit(max_rows)
    )


def shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the number of shards needed to keep each within `shard_size`, with at least one per core."""
    return max(
        math.ceil(total_size / shard_size), spark.sparkContext.defaultParallelism
    )


def find_hot_keys(keys_df: DataFrame, count_threshold: float) -> np.ndarray:
    """Return the sorted values of the bigint column `key` that occur more than `count_threshold` times.

    Only the `MAX_HOT_KEYS` most frequent are returned. Operators spread these keys across tasks, so a missed key
    can cause skew but never affects correctness.
    """
    counts_df = keys_df.groupBy("key").count().where(F.col("count") > count_threshold)
    return np.sort(
        counts_df.orderBy(F.desc("count"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()["key"]
        .to_numpy()
    )
