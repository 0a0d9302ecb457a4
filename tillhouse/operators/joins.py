"""Joins that never duplicate left-side rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of key hashes to broadcast (32 MB).
MAX_BROADCAST_HASHES = 4_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a computed lookup table with one row per key onto detail rows whose keys may be skewed.

    Spark splits a skewed partition across tasks only if both sides of the join come directly from a shuffle, which
    is not true of a table just aggregated or joined on the same keys. Adding a hash of the keys to the join
    condition forces a new shuffle on each side.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    keys_match = [
        F.col(left_key) == F.col(right_key)
        for left_key, right_key in right_keys.items()
    ]
    hashes_match = F.xxhash64(*keys) == F.xxhash64(*right_keys.values())
    return df.join(
        lookup_df.withColumnsRenamed(right_keys), [*keys_match, hashes_match], how
    ).drop(*right_keys.values())


def with_parent_flag(
    df: DataFrame, foreign_key: str, parent_ids: DataFrame, flag_column: str
) -> DataFrame:
    """Flag rows whose `foreign_key` exists in `parent_ids`, a single column of unique IDs. Nulls never match."""
    parents = parent_ids.toDF("_parent_id")
    return (
        df.join(parents, F.col(foreign_key) == F.col("_parent_id"), "left")
        .withColumn(flag_column, F.col("_parent_id").isNotNull())
        .drop("_parent_id")
    )


def prefilter_history(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    batch_count: int,
    history_count: int | None = None,
) -> DataFrame:
    """Prefilter `history` for a join with `batch`, keeping at least every row with a matching key.

    For a small batch, broadcast its key hashes so the history is scanned without a shuffle. Return the history
    unfiltered if the batch exceeds the broadcast limit or is at least as large as the history (e.g. a full export),
    since reading the batch twice and broadcasting it would cost more than it saves.
    """
    if batch_count > MAX_BROADCAST_HASHES or (
        history_count is not None and batch_count >= history_count
    ):
        return history
    batch_hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_wanted")))
    return history.join(
        batch_hashes, F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_column: str, struct_name: str
) -> DataFrame:
    """Add `struct_name` with the key's latest version on or before the row's date, or null if there is none.

    `versions` must be unique on (`key`, `date_column`); its other columns form the struct. Versions are
    forward-filled over each key's distinct dates, which bounds window partitions by the date range. Rows are then
    matched with an equi-join instead of being paired with every version of their key.
    """
    values = F.struct(
        *(column for column in versions.columns if column not in (key, date_column))
    )
    lookup_dates = (
        df.select(key, date_column)
        .join(versions.select(key), key, "left_semi")
        .distinct()
    )
    timeline = versions.select(
        key, date_column, values.alias(struct_name), F.lit(False).alias("_asked")
    ).unionByName(
        lookup_dates.withColumn("_asked", F.lit(True)), allowMissingColumns=True
    )
    window = (
        Window.partitionBy(key)
        .orderBy(date_column, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        struct_name, F.last(struct_name, ignorenulls=True).over(window)
    ).where("_asked")
    return df.join(filled.drop("_asked"), [key, date_column], "left")
