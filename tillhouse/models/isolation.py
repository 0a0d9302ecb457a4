"""An isolation forest (Liu, Ting and Zhou, ICDM 2008), with training and scoring on the executors.

Each tree is fitted on a small sample of the whole input, so the model size is bounded regardless of row count.
Sampling uses a hash of the row ID, so reruns and task retries build the same trees.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import hash_fraction
from tillhouse.models.features import assemble_features
from tillhouse.session import repartition_across_cores

SEED = 42
TREE_COUNT = 200
TREE_DEPTH = 8
SAMPLE_ROWS = 2**TREE_DEPTH
NEUTRAL_SCORE = 0.5

# Sample sizes are approximate, so sample twice as many rows as a tree needs and then truncate.
OVERSAMPLING_FACTOR = 2

# Each leaf is a bounding box containing the points where lows < point <= highs.
LEAF_SCHEMA = (
    "tree int, leaf int, lows array<double>, highs array<double>, path_length double"
)

# Score rows in small batches so their bitmasks fit in the CPU cache.
SCORING_BATCH_SIZE = 512


class IsolationForest(NamedTuple):
    """The leaves of all trees and the input row count. The forest is empty if there are fewer than two rows."""

    leaves: pa.Table
    row_count: int

    @classmethod
    def grow(
        cls, df: DataFrame, id_column: str, features: Sequence[str], row_count: int
    ) -> Self:
        samples = repartition_across_cores(
            _draw_tree_samples(df, id_column, features, max(row_count, 1)), "tree"
        )
        leaves = (
            samples.where(F.lit(row_count > 1))
            .groupBy("tree")
            .applyInPandas(_grow_tree, LEAF_SCHEMA)
        )
        return cls(leaves.toArrow(), row_count)

    def score(self, features: Sequence[str]) -> Column:
        """Return an anomaly score from 0 to 1. Shorter paths score higher; normal rows score 0.5 or less."""
        leaves = self.leaves
        if not len(leaves):
            return F.lit(NEUTRAL_SCORE)

        @F.pandas_udf("double")
        def path_length(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            scorer = _build_path_length_scorer(
                leaves.to_pandas().sort_values(["tree", "leaf"])
            )
            for points in batches:
                chunks = np.split(
                    points.to_numpy(),
                    range(SCORING_BATCH_SIZE, len(points), SCORING_BATCH_SIZE),
                )
                yield pd.Series(np.concatenate([scorer(chunk) for chunk in chunks]))

        path_lengths = path_length(
            F.struct(*(F.col(name).cast("double").alias(name) for name in features))
        )
        return F.pow(
            2.0,
            -path_lengths
            / TREE_COUNT
            / _expected_path_length(min(self.row_count, SAMPLE_ROWS)),
        )


def anomaly_score(
    df: DataFrame, id_column: str, features: Sequence[str], row_count: int
) -> Column:
    """Fit a forest on `df` and return a score expression usable on any DataFrame with the same features."""
    return IsolationForest.grow(df, id_column, features, row_count).score(features)


def _draw_tree_samples(
    df: DataFrame, id_column: str, features: Sequence[str], row_count: int
) -> DataFrame:
    """Sample rows for all trees in one scan. Each sampled row goes to one tree, or several if the input is small."""
    sampling_rate = OVERSAMPLING_FACTOR * SAMPLE_ROWS * TREE_COUNT / row_count
    first_tree = F.pmod(F.hash(id_column), TREE_COUNT)
    last_tree = first_tree + min(math.ceil(sampling_rate), TREE_COUNT) - 1
    return (
        df.where(hash_fraction(id_column) <= sampling_rate)
        .withColumn("_tree", F.explode(F.sequence(first_tree, last_tree)))
        .select(
            (F.col("_tree") % TREE_COUNT).alias("tree"),
            hash_fraction(id_column, "_tree").alias("draw"),
            assemble_features(df, features).alias("point"),
        )
    )


def _grow_tree(sample: pd.DataFrame) -> pd.DataFrame:
    tree_id = int(sample["tree"].iloc[0])
    rng = np.random.default_rng([SEED, tree_id])
    sampled_points = np.stack(sample.nsmallest(SAMPLE_ROWS, "draw")["point"].to_numpy())
    unbounded = np.full(sampled_points.shape[1], np.inf)
    leaves = []
    node_stack = [(0, sampled_points, -unbounded, unbounded)]
    while node_stack:
        depth, points, lows, highs = node_stack.pop()
        splittable_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if depth == TREE_DEPTH or not len(splittable_features):
            leaves.append(
                (
                    tree_id,
                    len(leaves),
                    lows,
                    highs,
                    depth + _expected_path_length(len(points)),
                )
            )
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        values = points[:, feature]
        left_highs = highs.copy()
        right_lows = lows.copy()
        threshold = left_highs[feature] = right_lows[feature] = rng.uniform(
            values.min(), values.max()
        )
        node_stack.append((depth + 1, points[values <= threshold], lows, left_highs))
        node_stack.append((depth + 1, points[values > threshold], right_lows, highs))
    return pd.DataFrame(leaves)


def _build_path_length_scorer(
    leaves: pd.DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that sums each point's path lengths over all trees without traversing them.

    Each leaf is a bit in one of its tree's 64-bit words. A lookup table per feature maps a value to a bitmask of the
    leaves whose bounds include it. ANDing the masks yields one bit per tree: the leaf containing the point.
    """
    word_index = leaves.groupby(["tree", leaves["leaf"] // 64]).ngroup().to_numpy()
    bit_index = (leaves["leaf"] % 64).to_numpy(np.uint64)
    # A word with no bits set maps to index 64, whose path length stays 0.
    path_lengths = np.zeros((word_index.max() + 1, 65))
    path_lengths[word_index, bit_index] = leaves["path_length"]

    tables = []
    for lows, highs in zip(
        np.stack(leaves["lows"]).T, np.stack(leaves["highs"]).T, strict=True
    ):
        splits = np.unique(highs)
        toggle_masks = np.zeros((len(splits) + 1, len(path_lengths)), np.uint64)
        for bounds in (lows, highs):
            np.bitwise_xor.at(
                toggle_masks,
                (splits.searchsorted(bounds, "right"), word_index),
                1 << bit_index,
            )
        tables.append((splits, np.bitwise_xor.accumulate(toggle_masks)))

    def sum_path_lengths(points: np.ndarray) -> np.ndarray:
        masks = (
            table[splits.searchsorted(values)]
            for (splits, table), values in zip(tables, points.T, strict=True)
        )
        leaf_positions = np.bitwise_count(reduce(np.bitwise_and, masks) - 1)
        return path_lengths.take(
            leaf_positions + np.arange(0, path_lengths.size, 65)
        ).sum(axis=1)

    return sum_path_lengths


def _expected_path_length(row_count: int) -> float:
    """Return the expected number of random splits needed to isolate one of `row_count` rows."""
    if row_count <= 2:
        return max(row_count - 1.0, 0.0)
    return (
        2 * (math.log(row_count - 1) + np.euler_gamma) - 2 * (row_count - 1) / row_count
    )
