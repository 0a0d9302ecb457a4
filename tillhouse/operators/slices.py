"""Range partitioning of rows into slices of roughly equal size.

A plain window sends all rows of a key, or of the whole table, to one task. To avoid that skew, windows here are
also partitioned by slice. Slice boundaries are randomly sampled rows; they affect only task assignment, never
results. They are embedded in the plan as literals, so a retried task sees the same slices.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tillhouse.functions.columns import hash_fraction

SLICE_COLUMN = "_slice"

TASK_ROWS_SETTING = "spark.tillhouse.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000

# Slices are hash-partitioned across tasks, so use several per core to balance load. The minimum size limits overhead.
SLICES_PER_CORE = 8
MIN_SLICE_ROWS = 25_000

# Together these cap the sample size, the number of boundaries collected, and any per-slice state.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 64

# Slices per range partition when sorting the sampled keys. A slice spanning two partitions may be twice as large.
SLICES_PER_RANGE = 1024

# monotonically_increasing_id stores the row offset in the lower 33 bits and the partition id in the upper bits.
_IDS_PER_TASK = 1 << 33

_LOSSLESS_JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


@dataclass(frozen=True)
class Slices:
    """Slice boundaries. `cuts[n]` is the exclusive upper bound of slice n, and `tails[n]` is the start of its
    lookback overlap with slice n + 1. Both are JSON-encoded sort keys of actual rows, so no slice is empty.
    """

    key_type: StructType
    cuts: Sequence[str] = ()
    tails: Sequence[str] = ()

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice number by binary search over the boundaries, using one comparison per bit."""
        rows = rows.withColumns(
            {"_key": F.struct(*self.key_type.names), SLICE_COLUMN: F.lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            midpoints = self._literal(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            in_upper_half = F.when(
                F.get(midpoints, SLICE_COLUMN) <= F.col("_key"), 1
            ).otherwise(0)
            rows = rows.withColumn(
                SLICE_COLUMN, F.col(SLICE_COLUMN) * 2 + in_upper_half
            )
        # The explode stops the optimizer from inlining the search into every filter on the slice number.
        return rows.drop("_key").withColumn(
            SLICE_COLUMN, F.explode(F.array(SLICE_COLUMN))
        )

    def runs_on(self, keys: Sequence[str]) -> Column:
        """Test whether the row's group continues into the next slice (at most one per slice). Call `assign` first."""
        upper_bound = F.get(self._literal(self.cuts), SLICE_COLUMN)
        crosses_boundary = F.col(SLICE_COLUMN) < len(self.cuts)
        for key in keys:
            crosses_boundary &= upper_bound[key].eqNullSafe(F.col(key))
        return crosses_boundary

    def in_tail(self) -> Column:
        """Test whether the row is in the lookback overlap at the end of its slice. Call `assign` first."""
        return F.get(self._literal(self.tails), SLICE_COLUMN) <= F.struct(
            *self.key_type.names
        )

    def _literal(self, keys: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(keys)}]"), ArrayType(self.key_type), _LOSSLESS_JSON
        )


def plan_slices(
    rows: DataFrame,
    order_by: Sequence[str],
    row_count: int | None = None,
    *,
    ids: Sequence[str] = (),
    lookback: int = 0,
) -> Slices:
    """Choose slice boundaries for `rows` in ascending `order_by` order, with at least `lookback` rows in each tail.

    `row_count` only sizes the slices, so an estimate is enough. `ids` are near-unique columns. If given, rows are
    sampled by a hash of them, a filter that Spark can push down below any join that produces the rows.
    """
    spark = rows.sparkSession
    keys_df = rows.select(*order_by)
    row_count = rows.count() if row_count is None else row_count
    balanced_size = math.ceil(
        row_count / spark.sparkContext.defaultParallelism / SLICES_PER_CORE
    )
    slice_size = min(max(balanced_size, MIN_SLICE_ROWS), rows_per_task(spark))
    slice_size = max(slice_size, lookback + 1, math.ceil(row_count / MAX_SLICES))
    if row_count <= slice_size:
        return Slices(keys_df.schema)

    stride = min(max(SAMPLES_PER_SLICE, lookback + 1), slice_size)
    fraction = stride / slice_size
    sample_df = (
        keys_df.where(hash_fraction(*ids) <= fraction)
        if ids
        else keys_df.sample(fraction, seed=0)
    )
    keys_by_id = dict(
        sample_df.repartitionByRange(
            math.ceil(row_count / slice_size / SLICES_PER_RANGE), *order_by
        )
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
        .where((F.col("_place") % _IDS_PER_TASK % stride).isin(0, stride - lookback))
        .select("_place", F.to_json(F.struct(*order_by), _LOSSLESS_JSON))
        .collect()
    )
    boundary_ids = sorted(
        i for i in keys_by_id if i % _IDS_PER_TASK and i % _IDS_PER_TASK % stride == 0
    )
    return Slices(
        keys_df.schema,
        [keys_by_id[i] for i in boundary_ids],
        [keys_by_id[i - lookback] for i in boundary_ids],
    )
