"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the minimum-hash node it is known to reach: its neighbours, and any node
reachable through the edges within one task. This shrinks any graph, including long chains, by a constant factor on
average, and by far more when related edges are co-located. A high-degree node's neighbours are never collected
into a single task.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.slices import rows_per_task
from tillhouse.workspace import materialize, materialize_with_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node in `edges`, an undirected edge list with two bigint columns.

    Each component is identified by the ID of one of its nodes.
    """
    edges = edges.toDF("node", "neighbour")
    leader_mappings = []
    while True:
        leader_mappings.append(
            materialize(_choose_leaders(edges, seed=len(leader_mappings)))
        )
        edges, edge_count = materialize_with_count(
            _contract(edges, leader_mappings[-1])
        )
        if not edge_count:
            break

    labels = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders in reversed(leader_mappings):
        labels = lookup_join(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"]
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return labels


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader. Before the shuffle, each batch emits one candidate per node, regardless of degree."""
    batch_size = rows_per_task(edges.sparkSession)

    def find_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_find_leader_candidates, _coalesce_batches(batches, batch_size))

    return (
        edges.withColumns(
            {
                f"{endpoint}_hash": F.xxhash64(F.lit(seed), endpoint)
                for endpoint in ("node", "neighbour")
            }
        )
        .mapInArrow(find_candidates, "node long, candidate long")
        .groupBy("node")
        .agg(
            F.min_by("candidate", F.xxhash64(F.lit(seed), "candidate")).alias("leader")
        )
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for chunk in (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    ):
        if sum(map(len, buffer)) + len(chunk) > size:
            yield pa.concat_batches(buffer)
            buffer = []
        buffer.append(chunk)
    if buffer:
        yield pa.concat_batches(buffer)


def _find_leader_candidates(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node to the minimum-hash node reachable within this batch. Hashes of distinct bigints never collide."""
    hashes = np.stack((edges["node_hash"], edges["neighbour_hash"]))
    _, first_indices, endpoints = np.unique(
        hashes.ravel(), return_index=True, return_inverse=True
    )
    parents = np.arange(len(first_indices))
    endpoints = endpoints.reshape(hashes.shape)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    nodes = pa.concat_arrays([edges["node"], edges["neighbour"]]).take(first_indices)
    return pa.record_batch({"node": nodes, "candidate": nodes.take(parents)})


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    partially_mapped = lookup_join(edges, leaders, ["node"]).select(
        F.col("leader").alias("other_leader"), F.col("neighbour").alias("node")
    )
    return (
        lookup_join(partially_mapped, leaders, ["node"])
        .where(F.col("leader") != F.col("other_leader"))
        .select(
            F.least("leader", "other_leader").alias("node"),
            F.greatest("leader", "other_leader").alias("neighbour"),
        )
        .distinct()
    )
