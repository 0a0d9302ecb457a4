"""Mix overlapping sources to target weights using minimum-cost flow.

A document may belong to several sources, and each copy counts towards one of them. Word counts are aggregated by
membership pattern (a document's set of sources), then routed from patterns to source quotas. Each epoch over a
pattern costs more than the last, so text is repeated only when less-used text cannot fill a quota. Finally, each
pattern's documents are sorted by a seeded hash and allocated cyclically until its flows are met. If a long document
straddles a flow boundary, one document copy is added or removed to reduce the rounding error.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_key,
    configure_session,
    quoted,
)
from tillhouse.llm.flow import FlowNetwork
from tillhouse.operators.slices import rows_per_task
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.workspace import materialize, materialize_with_count

type Source = str | None
type Pattern = tuple[Source, ...]

# Limit on (pattern, source) pairs, because the plan is computed on the driver and broadcast.
MAX_MEMBERSHIPS = 200_000

# Number of cost increments per epoch over a pattern.
COST_STEPS = 4

# Split each pattern's hash range into at least 2 ** MIN_SEGMENT_BITS segments, which are summed in parallel.
MIN_SEGMENT_BITS = 7


class Mix(NamedTuple):
    """`documents` has columns `doc_id`, `size`, `sources`, `copies` and `uses` (copies allocated to each source).

    `sources` has columns `source`, `weight`, `source_size`, `target` and `planned` (planned word count). `planned` is
    below `target` only when the combined demand of overlapping sources exceeds what `max_epochs` allows.
    """

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Mapping[Source, float] | Sequence[float],
    *,
    membership: str = "source",
    scale: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> Mix:
    """Compute document copy counts that split `scale` times the corpus word count across sources by `weights`.

    `membership` names a column holding a source or an array of sources. If `weights` is a mapping, missing sources
    get weight 0; a sequence is cycled over the sources in code point order, nulls last. Each document is used at most
    `max_epochs` times, and a source's shortfall is redistributed by weight. Documents are never split, so a source
    deviates from its plan by less than one document per pattern. The result is deterministic for a given seed.

    Null is treated as its own source, and an empty array means no source. Null or empty text has size 0 and no
    copies; text length is unlimited. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`,
    keeping the greatest text. Other columns are ignored. Empty input returns an empty mix.
    """
    spark = configure_session(docs.sparkSession)
    is_array = docs.schema[membership].dataType.typeName() == "array"
    sources = (quoted(membership) if is_array else F.array(quoted(membership))).cast(
        "array<string>"
    )
    doc_sizes_df, doc_count = materialize_with_count(
        deduplicate_by_key(docs, "doc_id", "text", membership).select(
            "doc_id",
            F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
            .cast("long")
            .alias("size"),
            F.coalesce(
                F.array_sort(F.array_distinct(sources)), F.array(F.lit(None))
            ).alias("sources"),
            F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        )
    )

    pattern_sizes = _collect_pattern_sizes(doc_sizes_df)
    source_sizes = Counter()
    for pattern, size in pattern_sizes.items():
        source_sizes.update(dict.fromkeys(pattern, size))
    names = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = (
        weights if isinstance(weights, Mapping) else dict(zip(names, cycle(weights)))
    )
    weights = {source: Fraction(weights.get(source, 0)) for source in names}
    limits = {source: max_epochs * source_sizes[source] for source in names}
    targets = allocate_capped_shares(
        Fraction(scale) * sum(pattern_sizes.values()), weights, limits
    )
    flows = solve_min_cost_flow(
        pattern_sizes,
        {source: round(target) for source, target in targets.items()},
        max_epochs,
    )

    planned = Counter()
    for flow in flows.values():
        planned.update(flow)
    summary = [
        (
            name,
            float(weights[name]),
            source_sizes[name],
            float(targets[name]),
            planned[name],
        )
        for name in names
    ]
    return Mix(
        _allocate_documents(doc_sizes_df, doc_count, pattern_sizes, flows),
        create_small_dataframe(
            spark,
            summary,
            "source string, weight double, source_size long, target double, planned long",
        ),
    )


def repeat_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Build the mixed corpus by repeating each document `copies` times, preserving all columns."""
    other_columns = [name for name in docs.columns if name not in ("doc_id", "text")]
    copies_df = mix.documents.select(
        F.explode(F.array_repeat("doc_id", F.col("copies").cast("int"))).alias("doc_id")
    )
    return deduplicate_by_key(docs, "doc_id", "text", *other_columns).join(
        copies_df, "doc_id"
    )


def allocate_capped_shares(
    total: Fraction, weights: Mapping[Source, Fraction], limits: Mapping[Source, int]
) -> dict[Source, Fraction]:
    """Split `total` by weight, capped at `limits`. Sorting by limit/weight redistributes the excess in one pass."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    shares = dict.fromkeys(weights, Fraction(0))
    remaining_weight = sum(weights.values())
    for source in sorted(
        filter(weights.get, weights),
        key=lambda source: limits[source] / weights[source],
    ):
        shares[source] = min(
            Fraction(limits[source]), total * weights[source] / remaining_weight
        )
        total = total - shares[source]
        remaining_weight = remaining_weight - weights[source]
    return shares


def solve_min_cost_flow(
    pattern_sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Return the word count each pattern supplies to each source, as a maximum flow with minimum repetition cost.

    Uses successive shortest paths. Only arcs into pattern nodes have a cost, with one arc per step of the convex
    cost function, so the shortest paths go through the cheapest step that still has an augmenting path. These paths
    may reroute previously allocated words to another source.
    """
    supply_node, demand_node = 0, 1
    network = FlowNetwork(2 + len(quotas) + len(pattern_sizes))
    source_nodes = {source: node for node, source in enumerate(quotas, 2)}
    pattern_nodes = {
        pattern: node for node, pattern in enumerate(pattern_sizes, 2 + len(quotas))
    }
    for source, node in source_nodes.items():
        network.connect(node, demand_node, quotas[source])
    arcs = {
        pattern: {
            source: network.connect(node, source_nodes[source], quotas[source])
            for source in pattern
        }
        for pattern, node in pattern_nodes.items()
    }
    for step in range(COST_STEPS * max_epochs):
        for pattern, size in pattern_sizes.items():
            network.connect(
                supply_node,
                pattern_nodes[pattern],
                size * (step + 1) // COST_STEPS - size * step // COST_STEPS,
            )
        network.saturate(supply_node, demand_node)
    return {
        pattern: {source: network.flow(arc) for source, arc in out_arcs.items()}
        for pattern, out_arcs in arcs.items()
    }


def _collect_pattern_sizes(doc_sizes_df: DataFrame) -> dict[Pattern, int]:
    pattern_sizes_df = doc_sizes_df.groupBy("sources").agg(F.sum("size"))
    memberships = pattern_sizes_df.agg(F.sum(F.size("sources"))).first()[0] or 0
    if memberships > MAX_MEMBERSHIPS:
        raise ValueError(
            f"The patterns name {memberships} sources in all; group them into {MAX_MEMBERSHIPS} or fewer"
        )
    return {
        tuple(sources): size
        for sources, size in sorted(pattern_sizes_df.collect(), key=json.dumps)
    }


def _with_cumulative_words(doc_sizes_df: DataFrame, doc_count: int) -> DataFrame:
    """Add `reached`, the inclusive running word count within each pattern, ordered by the `draw` hash.

    The hash is uniform, so segmenting on its leading bits avoids skew even if all documents share one pattern.
    """
    bits = max(
        MIN_SEGMENT_BITS,
        (doc_count // rows_per_task(doc_sizes_df.sparkSession)).bit_length(),
    )
    segmented_df = doc_sizes_df.withColumn("segment", F.shiftright("draw", 64 - bits))
    keys = ["sources", "segment"]
    preceding_words = F.sum("words").over(
        Window.partitionBy("sources").orderBy("segment")
    ) - F.col("words")
    offsets_df = (
        segmented_df.groupBy(*keys)
        .agg(F.sum("size").alias("words"))
        .select(*keys, preceding_words.alias("offset"))
    )
    running_total = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("draw", "doc_id")
    )
    return segmented_df.join(offsets_df, keys).withColumn(
        "reached", F.col("offset") + running_total
    )


def _allocate_documents(
    doc_sizes_df: DataFrame,
    doc_count: int,
    pattern_sizes: Mapping[Pattern, int],
    flows: Mapping[Pattern, Mapping[Source, int]],
) -> DataFrame:
    """Allocate documents by mapping each pattern's flows to consecutive word intervals, modulo the pattern size.

    A source gets one copy of a document each time its interval covers the document's midpoint.
    """

    def build_intervals(flow: Mapping[Source, int]) -> list[dict]:
        stops = zip(flow, accumulate(flow.values()), strict=True)
        return [
            {"source": source, "start": stop - flow[source], "stop": stop}
            for source, stop in stops
        ]

    def count_copies_before(offset: Column) -> Column:
        midpoint = F.col("reached") - F.ceil(F.col("size") / 2)
        pattern_size = F.col("circle")
        return F.call_function(
            "div", offset - midpoint + pattern_size - 1, pattern_size
        )

    def allocate_copies(interval: Column) -> Column:
        copies = F.when(
            F.col("size") > 0,
            count_copies_before(interval["stop"])
            - count_copies_before(interval["start"]),
        )
        return F.struct(
            interval["source"].alias("source"),
            F.coalesce(copies, F.lit(0)).alias("copies"),
        )

    plan_df = create_small_dataframe(
        doc_sizes_df.sparkSession,
        [
            (
                index,
                list(pattern),
                pattern_sizes[pattern],
                build_intervals(flows[pattern]),
            )
            for index, pattern in enumerate(flows)
        ],
        "pattern int, sources array<string>, circle long, "
        "stretches array<struct<source: string, start: long, stop: long>>",
    )
    allocated_df = materialize(
        _with_cumulative_words(doc_sizes_df, doc_count)
        .join(F.broadcast(plan_df), "sources")
        .withColumn("uses", F.transform("stretches", allocate_copies))
        .withColumn(
            "copies",
            F.aggregate(
                "uses.copies",
                F.lit(0).cast("long"),
                lambda total, copies: total + copies,
            ),
        )
        .select("doc_id", "size", "sources", "copies", "uses", "pattern", "draw")
    )

    def apply_correction(allocation: Column, index: Column) -> Column:
        return allocation.withField(
            "copies",
            allocation["copies"]
            + F.when(F.col("slot") == index, F.col("step")).otherwise(0),
        )

    return allocated_df.join(
        F.broadcast(_compute_rounding_corrections(allocated_df, plan_df)),
        "doc_id",
        "left",
    ).select(
        "doc_id",
        "size",
        "sources",
        (F.col("copies") + F.coalesce("step", F.lit(0))).alias("copies"),
        F.transform("uses", apply_correction).alias("uses"),
    )


def _compute_rounding_corrections(
    allocated_df: DataFrame, plan_df: DataFrame
) -> DataFrame:
    """For each pattern and source index (`slot`), find the `doc_id` whose one-copy `step` minimises rounding error.

    The result and `gaps_df` each have at most `MAX_MEMBERSHIPS` rows. Sources select from disjoint subsets of the
    documents, and copy counts within a pattern still differ by at most one.
    """
    size, slot, gap, step = map(F.col, ("size", "slot", "gap", "step"))
    exploded_df = allocated_df.select(
        "*", F.posexplode("uses.copies").alias("slot", "own_copies")
    )
    interval = F.get("stretches", slot)
    last_interval = F.try_element_at("stretches", F.lit(-1))
    gaps_df = (
        exploded_df.groupBy("pattern", "slot")
        .agg(F.sum(size * F.col("own_copies")).alias("taken"))
        .join(F.broadcast(plan_df), "pattern")
        .withColumn("gap", interval["stop"] - interval["start"] - F.col("taken"))
        .select(
            "pattern",
            "slot",
            "gap",
            F.try_divide(last_interval["stop"], "circle").alias("passes"),
        )
    )
    residual_error = F.abs(gap - step * size)
    return (
        exploded_df.where(F.pmod("draw", F.size("sources")) == slot)
        .join(F.broadcast(gaps_df), ["pattern", "slot"])
        .withColumn("step", F.signum(gap).cast("long"))
        .where((F.col("copies") + step).between(F.floor("passes"), F.ceil("passes")))
        .where((F.col("own_copies") + step >= 0) & (residual_error < F.abs(gap)))
        .groupBy("pattern", "slot", "step")
        .agg(F.min_by("doc_id", F.struct(residual_error, "draw")).alias("doc_id"))
        .drop("pattern")
    )
