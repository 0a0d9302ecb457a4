"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Rows are hash-partitioned by id, so shards stay balanced regardless of how the vectors cluster. Each block of queries
is sent to every shard, and the beam search candidates are reranked by exact score and merged.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, ranges, find_runs
from tillhouse.llm.corpus import deduplicate_by_key, configure_session
from tillhouse.llm.graph import BATCH_SIZE, Graph, build_graph, negated_products
from tillhouse.workspace import materialize, materialize_with_count

QUERY_BLOCK_ROWS = 8192

_NODE_SCHEMA = (
    "shard long, dimensions int, vec_ids array<long>, embedding array<double>, "
    "node long, edges array<long>, is_entry boolean"
)


@dataclass(frozen=True)
class GraphIndex:
    """Sharded index. `nodes` has one row per distinct vector per shard; save it as Parquet and reload with `shards`."""

    nodes: DataFrame
    shards: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        shard_rows: int = 8192,
        degree: int = 32,
        width: int = 64,
        relaxation: float = 1.2,
    ) -> Self:
        """Build an index from `vec_id` and `embedding`. Duplicate vectors share a node so they cannot trap a search.

        Skips rows with a null id and vectors that are null, empty, all zero or contain a null or non-finite value.
        Rows are deduplicated by id, keeping the greatest vector. Other columns are ignored.
        """
        configure_session(vectors.sparkSession)
        shard_count = max(math.ceil(vectors.count() / shard_rows), 1)

        def build_shard(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id")
            _, first_indices, node_ids = np.unique(
                _to_matrix(rows["embedding"]),
                axis=0,
                return_index=True,
                return_inverse=True,
            )
            nodes = rows.take(first_indices)
            graph = build_graph(
                _apply_mobius_inversion(_to_matrix(nodes["embedding"])),
                degree,
                width,
                relaxation,
            )
            columns = {
                "vec_ids": to_list_array(
                    rows["vec_id"].to_numpy()[np.argsort(node_ids, kind="stable")],
                    np.bincount(node_ids),
                ),
                "node": np.arange(len(nodes)),
                "edges": to_list_array(
                    graph.edges.ravel(), np.full(len(nodes), degree)
                ),
                "is_entry": np.isin(np.arange(len(nodes)), graph.entries),
            }
            return pa.table(
                {name: nodes[name] for name in ("shard", "dimensions", "embedding")}
                | columns
            )

        sharded_df = _filter_valid_vectors(vectors).withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), F.lit(shard_count))
        )
        return cls(
            materialize(
                _repartition_and_group(sharded_df, shard_count, "shard").applyInArrow(
                    build_shard, _NODE_SCHEMA
                )
            ),
            shard_count,
        )

    def search(self, queries: DataFrame, k: int, *, width: int = 128) -> DataFrame:
        """Return `query_id`, 1-based `rank`, `vec_id` and `score` for the top `k` hits, excluding the query's own id.

        The score is the double-precision inner product of the original vectors, with ties broken by smallest id.
        Queries are filtered and deduplicated as in `build`, and only match vectors of the same dimension. A query
        with fewer than `k` candidates returns all of them. An empty index or query set returns no rows.
        """

        def make_beam_search(nodes: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
            entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
            vectors = _to_matrix(nodes["embedding"])
            scaled_vectors = (vectors / np.abs(vectors).max()).astype(np.float32)
            graph = Graph(
                scaled_vectors,
                _to_matrix(nodes["edges"]),
                entry_points,
                negated_products,
            )
            return lambda query_vectors: graph.search(
                _l2_normalize(query_vectors), max(width, k + 1)
            )[0]

        return self._ask_every_shard(queries, k, make_beam_search)

    def recall(self, queries: DataFrame, k: int, *, width: int = 128) -> float:
        """Compute the recall@k of `search` against exact brute-force results."""

        def make_exact_search(nodes: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
            vectors = _to_matrix(nodes["embedding"])
            return lambda query_vectors: np.argsort(-query_vectors @ vectors.T, axis=1)[
                :, : max(width, k + 1)
            ]

        approximate_df = self.search(queries, k, width=width).select(
            "query_id", "vec_id", F.lit(1).alias("hit")
        )
        exact_df = self._ask_every_shard(queries, k, make_exact_search).join(
            approximate_df, ["query_id", "vec_id"], "left"
        )
        return exact_df.agg(
            F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
        ).first()[0]

    def _ask_every_shard(
        self,
        queries: DataFrame,
        k: int,
        search_factory: Callable[[pa.Table], Callable[[np.ndarray], np.ndarray]],
    ) -> DataFrame:
        queries, query_count = materialize_with_count(_filter_valid_vectors(queries))
        block_count = max(math.ceil(query_count / QUERY_BLOCK_ROWS), 1)
        schema = pa.schema(
            [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
        )

        def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(nodes) or not len(query_block):
                return schema.empty_table()
            nodes = nodes.sort_by("node").combine_chunks()
            find_candidates = search_factory(nodes)
            batches = query_block.combine_chunks().to_batches(BATCH_SIZE)
            return pa.concat_tables(
                _rerank_top_k(
                    nodes, batch, find_candidates(_to_matrix(batch["embedding"])), k
                )
                for batch in batches
            )

        nodes = self.nodes.withColumn(
            "block",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(block_count - 1))),
        )
        query_blocks = queries.withColumn(
            "block", F.pmod(F.xxhash64("vec_id"), F.lit(block_count))
        )
        query_blocks = query_blocks.withColumn(
            "shard",
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.shards - 1))),
        )
        nodes, query_blocks = (
            _repartition_and_group(df, self.shards * block_count, "shard", "block")
            for df in (nodes, query_blocks)
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            nodes.cogroup(query_blocks)
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .where(F.col("rank") <= k)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        deduplicate_by_key(vectors, "vec_id", "embedding")
        .where(is_finite & F.exists("embedding", lambda value: value != 0))
        .select(
            "vec_id",
            F.col("embedding").cast("array<double>"),
            F.size("embedding").alias("dimensions"),
        )
    )


def _repartition_and_group(df: DataFrame, group_count: int, *keys: str) -> GroupedData:
    """Repartition before grouping so Spark does not coalesce small but compute-heavy groups into a few tasks."""
    partition_count = (
        max(group_count, 4 * df.sparkSession.sparkContext.defaultParallelism)
        if group_count > 1
        else 1
    )
    return df.repartition(partition_count, *keys, "dimensions").groupBy(
        *keys, "dimensions"
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _apply_mobius_inversion(vectors: np.ndarray) -> np.ndarray:
    """Apply the Mobius inversion, moving high-norm vectors to the centre so the graph suits inner product search
    (Zhou et al., NeurIPS 2019). Vectors are unchanged if they all have the same norm.
    """
    unit_vectors = _l2_normalize(vectors)
    norms = np.einsum("ij,ij->i", vectors, unit_vectors)
    return (
        unit_vectors
        * (np.median(norms) / norms).clip(1e-6, 1e6).astype(np.float32)[:, None]
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _rerank_top_k(
    nodes: pa.Table, query_batch: pa.RecordBatch, candidates: np.ndarray, k: int
) -> pa.Table:
    """Compute exact scores for the candidate nodes and keep the top `k` ids per query."""
    vectors = _to_matrix(nodes["embedding"])
    query_vectors = _to_matrix(query_batch["embedding"])
    query_indices = np.nonzero(candidates >= 0)[0]
    node_indices = candidates[candidates >= 0]
    # Sum strictly left to right so that identical vectors get identical scores in every shard.
    scores = np.zeros(len(node_indices))
    for dimension in range(vectors.shape[1]):
        scores += (
            query_vectors[query_indices, dimension] * vectors[node_indices, dimension]
        )

    ids_by_node = nodes["vec_ids"].combine_chunks()
    counts = np.minimum(ids_by_node.value_lengths().to_numpy()[node_indices], k + 1)
    vec_ids = ids_by_node.values.to_numpy()[
        ranges(ids_by_node.offsets.to_numpy()[node_indices], counts)
    ]
    query_ids = np.repeat(query_batch["vec_id"].to_numpy()[query_indices], counts)
    scores = np.repeat(scores, counts)
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[vec_ids[order] != query_ids[order]]
    order = order[ranges(0, find_runs(query_ids[order])[1]) < k]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": vec_ids[order], "score": scores[order]}
    )
