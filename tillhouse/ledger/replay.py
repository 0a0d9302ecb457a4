"""Sequential replay of payments whose outcome depends on earlier payments.

Payers that are not linked by transfers cannot affect each other, so each connected component of the payer graph is
replayed independently.
"""

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.slices import rows_per_task
from tillhouse.operators.windows import with_row_number
from tillhouse.workspace import materialize

REQUEST_ORDER = ("requested_at", "request_id")


def replay_earliest(
    moves: DataFrame, move_count: int, has_transfers: bool
) -> DataFrame:
    """Resolve `is_funded` for the earliest payments in each connected component, up to the per-task row limit.

    Later payments are returned unchanged. `funds` is the payer's balance at that point, excluding the effects of
    `moves`. Without transfers, each payer is its own component.
    """
    spark = moves.sparkSession
    max_task_rows = rows_per_task(moves.sparkSession)
    labeled = (
        _with_components(moves)
        if has_transfers
        else moves.withColumn("circle", F.col("payer"))
    )
    ranked = with_row_number(
        labeled, REQUEST_ORDER, "place", move_count, keys=["circle"]
    )

    # Hash components into buckets. Overprovision the buckets so that large components rarely collide.
    num_buckets = max(
        4 * math.ceil(move_count / max_task_rows), spark.sparkContext.defaultParallelism
    )
    replayed = (
        ranked.where(F.col("place") <= max_task_rows)
        .withColumns(
            {
                f"{name}_cents": (F.col(name) * 100).cast("decimal(30,0)")
                for name in ("amount", "funds")
            }
        )
        .groupBy(F.pmod(F.xxhash64("circle"), num_buckets))
        .applyInArrow(_replay_partition, moves.schema)
    )
    return replayed.unionByName(
        ranked.where(F.col("place") > max_task_rows).select(*moves.columns)
    )


def net_changes(moves: DataFrame) -> DataFrame:
    """Return the `net` balance change per `account_id`, given payments of `amount` from `payer` to `payee`."""
    legs = F.array(
        F.struct(F.col("payer").alias("account_id"), (-F.col("amount")).alias("net")),
        F.struct(F.col("payee").alias("account_id"), F.col("amount").alias("net")),
    )
    return (
        moves.select(F.inline(legs))
        .dropna()
        .groupBy("account_id")
        .agg(total("net").alias("net"))
    )


def _with_components(moves: DataFrame) -> DataFrame:
    payers = moves.select(F.col("payer").alias("payee")).distinct()
    edges = moves.select("payer", "payee").distinct().join(payers, "payee", "left_semi")
    labeled = lookup_join(
        moves, connected_components(edges).toDF("payer", "circle"), ["payer"]
    )
    return materialize(labeled.withColumn("circle", F.coalesce("circle", "payer")))


def _replay_partition(moves: pa.Table) -> pa.Table:
    moves = moves.sort_by("place")
    parties = (moves[name].to_pylist() for name in ("payer", "payee"))
    cents = (
        map(int, moves[name].cast(pa.string()).to_pylist())
        for name in ("amount_cents", "funds_cents")
    )
    balance_deltas, funded_flags = Counter(), []
    for payer, payee, amount, funds in zip(*parties, *cents, strict=True):
        funded_flags.append(funds + balance_deltas[payer] >= amount)
        if funded_flags[-1]:
            balance_deltas[payer] -= amount
            balance_deltas[payee] += amount
    cols_to_drop = ["circle", "place", "amount_cents", "funds_cents", "is_funded"]
    return moves.drop_columns(cols_to_drop).append_column(
        "is_funded", pa.array(funded_flags)
    )
