"""Tests that the generic operators match their single-task equivalents, even when split across many slices."""

import random
from datetime import date
from fractions import Fraction
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import collect_tuples
from tillhouse.operators import components, joins, slices
from tillhouse.operators.components import connected_components
from tillhouse.operators.dedup import keep_first, keep_last
from tillhouse.operators.quantiles import median, ntile, quantiles
from tillhouse.operators.slices import SLICE_COLUMN, plan_slices
from tillhouse.operators.windows import (
    running_min,
    running_sum,
    with_row_number,
    with_running_aggregates,
    with_trailing_window,
)
from tillhouse.sources.frames import create_small_dataframe

pytestmark = pytest.mark.usefixtures("small_tasks")

ROW_COUNT = 600


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with a hot key, a null key, many rare keys, tied times and repeated values."""
    rng = random.Random(5)
    keys = ["hot", "hot", None, "é", *(f"k{n}" for n in range(3))]
    records = [
        (
            rng.choice([*keys, f"rare{n}"]),
            rng.randrange(40),
            n,
            rng.choice([0, 0, 7, rng.randrange(-50, 50)]),
        )
        for n in range(ROW_COUNT)
    ]
    return create_small_dataframe(
        spark, records, "key string, time int, id long, value long"
    )


def test_slices_are_ordered_and_balanced_despite_key_skew(rows):
    sliced_rows = collect_tuples(
        plan_slices(rows, ["key", "id"], ids=["id"]).assign(rows),
        "key",
        "id",
        SLICE_COLUMN,
    )
    slice_ids = [slice_id for *_, slice_id in sliced_rows]
    assert slice_ids == sorted(slice_ids)
    assert set(np.bincount(slice_ids)) == {25}


def test_running_aggregates_match_native_window(rows):
    running_window = Window.partitionBy("key").orderBy("time", "id")
    sparse_value = F.when(F.col("value") > 40, -F.col("value"))
    expected_df = rows.withColumns(
        {
            "sum": F.sum("value").over(running_window),
            "min": F.min(sparse_value).over(running_window),
        }
    )
    actual_df = with_running_aggregates(
        rows,
        ["key"],
        ["time", "id"],
        {"sum": running_sum("value"), "min": running_min(sparse_value)},
    )
    assert collect_tuples(actual_df) == collect_tuples(expected_df)


@pytest.mark.parametrize("estimate", [None, 1, 100 * ROW_COUNT])
def test_row_numbers_are_consecutive_regardless_of_size_estimate(rows, estimate):
    expected_df = rows.withColumn(
        "place", F.row_number().over(Window.orderBy("value", "id"))
    )
    assert collect_tuples(
        with_row_number(rows, ["value", "id"], "place", estimate)
    ) == collect_tuples(expected_df)


@pytest.mark.parametrize(
    ("lookback", "task_rows"), [(1, 25), (4, 25), (30, 25), (4, 150)]
)
def test_trailing_window_matches_native_window(rows, settings, lookback, task_rows):
    def build_columns(window):
        return {"sum": F.sum("value").over(window.rowsBetween(-lookback, 0))}

    settings({"spark.tillhouse.rowsPerTask": task_rows})
    expected_df = rows.withColumns(
        build_columns(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert collect_tuples(
        with_trailing_window(rows, ["key"], ["time", "id"], lookback, build_columns)
    ) == collect_tuples(expected_df)


def test_distributed_sort_of_slice_boundaries_preserves_window_results(
    rows, monkeypatch
):
    def build_columns(window):
        return {"sum": F.sum("value").over(window.rowsBetween(-4, 0))}

    monkeypatch.setattr(slices, "SLICES_PER_RANGE", 5)
    slice_sizes = np.bincount(
        [
            slice_id
            for (slice_id,) in collect_tuples(
                plan_slices(rows, ["key", "id"]).assign(rows), SLICE_COLUMN
            )
        ]
    )
    assert 25 < slice_sizes.max() <= 50 and slice_sizes[:-1].min() == 25
    expected_df = rows.withColumns(
        build_columns(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert collect_tuples(
        with_trailing_window(rows, ["key"], ["time", "id"], 4, build_columns)
    ) == collect_tuples(expected_df)
    assert collect_tuples(with_row_number(rows, ["id"], "place"), "id", "place") == [
        (n, n + 1) for n in range(ROW_COUNT)
    ]


def test_quantiles_interpolate_like_numpy(rows):
    fractions = [Fraction(step, 13) for step in range(14)]
    expected = np.quantile(
        [value for (value,) in collect_tuples(rows, "value")],
        [float(fraction) for fraction in fractions],
    )
    assert [
        float(quantile.value)
        for quantile in quantiles(rows, "value", fractions, ROW_COUNT)
    ] == pytest.approx(expected)
    assert median(rows.limit(0), "value", 0) is None


@pytest.mark.parametrize("row_count", [1, 3, 10, 597])
def test_ntile_matches_native_ntile(rows, row_count):
    subset_df = rows.where(F.col("id") < row_count)
    expected_df = subset_df.withColumn(
        "tile", F.ntile(10).over(Window.orderBy("value", "id"))
    )
    assert collect_tuples(
        subset_df.withColumn("tile", ntile(subset_df, ["value", "id"], 10, row_count))
    ) == collect_tuples(expected_df)


def test_deduplication_keeps_one_row_per_key_including_null(spark):
    duplicates_df = create_small_dataframe(
        spark,
        [("a", 2), ("a", None), ("a", 1), (None, 4), (None, 3)],
        "key string, time int",
    )
    assert collect_tuples(keep_first(duplicates_df, ["key"], ["time"])) == [
        (None, 3),
        ("a", None),
    ]
    assert collect_tuples(keep_last(duplicates_df, ["key"], ["time"])) == [
        (None, 4),
        ("a", 2),
    ]


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    chain = random.Random(1).sample(range(1000, 2000), 300)
    star_edges = [(5000, 5001 + n) for n in range(200)]
    pairs = [(2**60 + 2 * n, 2**60 + 2 * n + 1) for n in range(20)]
    edges_df = create_small_dataframe(
        spark,
        [*zip(chain, chain[1:], strict=False), *star_edges, *pairs, *pairs],
        "a long, b long",
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
    )
    assert collect_tuples(components_df, "nodes") == [
        (sorted(chain),),
        (list(range(5000, 5201)),),
        *((list(p),) for p in pairs),
    ]


@pytest.mark.parametrize(("task_rows", "partitions"), [(3, 4), (1000, 3)])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, settings, task_rows, partitions
):
    rng = random.Random(2)
    edges = [(rng.randrange(-60, 60), rng.randrange(-60, 60)) for _ in range(80)] + [
        (99, 99)
    ]
    expected_components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = expected_components[src] | expected_components[dst]
        expected_components.update(dict.fromkeys(merged, merged))

    settings({"spark.tillhouse.rowsPerTask": task_rows})
    labels = dict(
        collect_tuples(
            connected_components(
                create_small_dataframe(spark, edges, "a long, b long").repartition(
                    partitions
                )
            )
        )
    )
    assert {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    } == expected_components


def test_chain_in_single_partition_is_contracted_in_one_pass(
    spark, settings, monkeypatch
):
    settings({"spark.tillhouse.rowsPerTask": 50_000})
    monkeypatch.setattr(
        components, "_contract", contract_spy := Mock(wraps=components._contract)
    )
    labels_df = connected_components(
        spark.range(30_000, numPartitions=1).select("id", F.col("id") + 1)
    )
    assert collect_tuples(labels_df.groupBy("component").count(), "count") == [
        (30_001,)
    ]
    assert contract_spy.call_count == 1


def test_as_of_join_selects_latest_version_on_or_before_date(spark):
    left_df = create_small_dataframe(
        spark, [(1, date(2025, 1, day)) for day in (1, 5, 7, 7, 9)], "key int, day date"
    )
    versions = [
        (1, date(2025, 1, 5), "first"),
        (1, date(2025, 1, 8), None),
        (2, date(2025, 1, 1), "other"),
    ]
    joined_df = joins.as_of_join(
        left_df,
        create_small_dataframe(spark, versions, "key int, day date, v string"),
        "key",
        "day",
        "then",
    )
    matched_versions = [
        row.then and row.then.asDict() for row in joined_df.orderBy("day").collect()
    ]
    assert matched_versions == [
        None,
        {"v": "first"},
        {"v": "first"},
        {"v": "first"},
        {"v": None},
    ]


def test_history_is_prefiltered_only_when_batch_fits_broadcast_limit(spark):
    history_df = spark.range(100)
    batch_df = spark.range(98, 103)
    assert collect_tuples(joins.prefilter_history(history_df, batch_df, ["id"], 5)) == [
        (98,),
        (99,),
    ]
    assert (
        joins.prefilter_history(
            history_df, batch_df, ["id"], joins.MAX_BROADCAST_HASHES + 1
        )
        is history_df
    )
