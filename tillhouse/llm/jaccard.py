"""Exact Jaccard similarity self-join of documents on their word shingles.

1. Count shingles across the corpus. Each document keeps those it shares with another document, rarest first.
   Documents with too few shared shingles cannot match anything, which eliminates most of them.
2. Collapse documents with the same set size and shared shingles into one weighted set, since their results are
   identical. This covers exact duplicates and copies that differ only in words unique to them.
3. Apply prefix filtering: two sets can match only if their prefixes overlap. Each prefix token's posting list goes to
   the bucket of its smallest set ID, so a cluster of near-duplicates is joined once or twice rather than once per
   token. Large buckets are split into tiles.
4. Join each tile using set-relation skipping (`skipping.py`), emitting match counts and a spanning forest, not pairs.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import hash_fraction
from tillhouse.llm import arrays
from tillhouse.llm.corpus import (
    find_hot_keys,
    deduplicate_by_key,
    configure_session,
    shard_count,
)
from tillhouse.llm.skipping import TokenSets, find_similar_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.workspace import dropping_shuffles, materialize

# Bytes of text per shard. A task counts one shard's shingles in memory, using a few times this amount.
SHARD_BYTES = 8 << 20

# Tokens per side of a tile. Each set counts as at least MIN_SET_TOKENS, which also bounds the number of sets.
TILE_TOKENS = 1 << 19
MIN_SET_TOKENS = 512

# A shingle is hot if its count exceeds this fraction of the shard size in bytes. The detection sample is sized so
# that a shingle at the threshold is expected to appear HOT_SAMPLE_HITS times.
HOT_SHINGLE_FRACTION = 1 / 64
HOT_SAMPLE_HITS = 100

_CHUNK_BYTES = 1 << 18
_WORD_BYTE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))

# A token is a 56-bit shingle hash with a frequency grade in the high byte, so tokens sort rarest first.
# Grade 0 marks a token that carries a document's set size through the counting stage instead of a shingle.
_GRADE_SHIFT = 56
_UNCOUNTED, _HOT = 1, 127


def find_near_duplicates(
    docs_df: DataFrame,
    *,
    shingle_words: int = 5,
    similarity: float = 0.8,
    shard_bytes: int = SHARD_BYTES,
    tile_tokens: int = TILE_TOKENS,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `n_links` for each document.

    `component_id` is the smallest ID in the document's connected component, and `n_links` is its number of matches.

    Text is split on ASCII whitespace and only A-Z is lowercased. Each document becomes a set of distinct shingles,
    compared by 56-bit hash; a text shorter than `shingle_words` forms a single shingle. Documents match when their
    Jaccard similarity is at least `similarity`. `shard_bytes` and `tile_tokens` affect only partitioning.

    Null or blank texts have an empty set and match nothing. Text length is unlimited. Rows with a null `doc_id` are
    dropped, duplicate IDs keep the text that sorts highest, and other columns are ignored. Empty input produces
    empty output.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle must have a word"
        )
    configure_session(docs_df.sparkSession)
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    with dropping_shuffles(docs_df.sparkSession):
        shingles_df = _find_shared_shingles(
            deduplicate_by_key(docs_df, "doc_id", "text"),
            shingle_words,
            threshold,
            shard_bytes,
        )
        set_key = F.struct(
            *(
                F.xxhash64(F.lit(seed), "n_shingles", "tokens").alias(seed)
                for seed in ("low", "high")
            )
        )
        shingles_df = materialize(shingles_df.withColumn("set_key", set_key))

    candidates_df = shingles_df.where(F.size("tokens") > 0)
    sets_df = materialize(
        candidates_df.groupBy("set_key", "n_shingles").agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("weight"),
            F.first("tokens").alias("tokens"),
        )
    )
    components_df = _merge_tile_components(
        materialize(_join_tiles(sets_df, threshold, tile_tokens))
    )

    overlap = F.size("tokens").cast("long")
    set_size = F.col("n_shingles")
    matches_within_set = (
        overlap * threshold.denominator
        >= (2 * set_size - overlap) * threshold.numerator
    )
    match_count = F.coalesce("links", F.lit(0)) + F.when(
        matches_within_set, F.col("weight") - 1
    ).otherwise(0)
    set_results_df = sets_df.join(components_df, "set_id", "left").select(
        "set_key",
        F.coalesce("first_id", "set_id").alias("first_id"),
        match_count.alias("n_links"),
    )
    component_id = F.when(F.col("n_links") > 0, F.col("first_id")).otherwise(
        F.col("doc_id")
    )
    return (
        lookup_join(candidates_df.drop("tokens"), set_results_df, ["set_key"])
        .select("doc_id", "n_shingles", component_id.alias("component_id"), "n_links")
        .union(
            shingles_df.where(F.size("tokens") == 0).select(
                "doc_id", "n_shingles", "doc_id", F.lit(0)
            )
        )
    )


def drop_near_duplicates(docs_df: DataFrame, **options: float) -> DataFrame:
    """Keep the document with the smallest ID in each `find_near_duplicates` component, preserving all columns."""
    canonical_ids_df = (
        find_near_duplicates(docs_df, **options)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    other_cols = [name for name in docs_df.columns if name not in ("doc_id", "text")]
    return deduplicate_by_key(docs_df, "doc_id", "text", *other_cols).join(
        canonical_ids_df, "doc_id", "left_semi"
    )


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one flat array, along with the count per text."""
    data, byte_offsets = arrays.flatten_bytes(texts)
    words = arrays.split_words(data.lower(), byte_offsets, _WORD_BYTE_MASK)
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that short texts form one shingle and no shingle crosses into the next text.
    padded_offsets = arrays.offsets_from_counts(word_counts + shingle_words - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_words - 1, np.uint64)
    padded_hashes[arrays.ranges(padded_offsets[:-1], word_counts)] = words.hashes()
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_words):
        rolling_hashes = (
            rolling_hashes * arrays.GOLDEN_GAMMA
            + padded_hashes[i : i + padded_offsets[-1]]
        )

    counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    hashes = (
        arrays.mix64(rolling_hashes[arrays.ranges(padded_offsets[:-1], counts)]) >> 8
    ).view(np.int64)
    shingle_offsets = arrays.offsets_from_counts(counts)
    for start, stop in pairwise(shingle_offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.diff(hashes, prepend=-1) != 0
    is_first[shingle_offsets[:-1][counts > 0]] = True
    return hashes[is_first], np.diff(
        arrays.offsets_from_counts(is_first)[shingle_offsets]
    )


def _compute_batch_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    chunk_results = [
        _compute_shingle_sets(texts[chunk], shingle_words)
        for chunk in arrays.chunks(texts, _CHUNK_BYTES)
    ]
    return tuple(
        np.concatenate(columns) for columns in zip(*chunk_results, strict=True)
    )


def _find_shared_shingles(
    df: DataFrame, shingle_words: int, threshold: Fraction, shard_bytes: int
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and the sorted `tokens` shared with other documents (empty if too few to match)."""
    num_shards = shard_count(
        df.sparkSession,
        df.agg(F.sum(F.octet_length("text"))).first()[0] or 0,
        shard_bytes,
    )

    def emit_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"key": _compute_batch_shingle_sets(batch["text"], shingle_words)[0]}
            )

    hot_threshold = shard_bytes * HOT_SHINGLE_FRACTION
    fraction = min(HOT_SAMPLE_HITS / hot_threshold, 1)
    hot_keys = find_hot_keys(
        df.where(hash_fraction("doc_id") <= fraction).mapInArrow(
            emit_shingles, "key long"
        ),
        fraction * hot_threshold,
    )

    def emit_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition postings by token. Hot shingles and set sizes need no count, so use the document ID to avoid skew."""
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            hashes, sizes = _compute_batch_shingle_sets(batch["text"], shingle_words)
            grades = np.where(
                arrays.find_sorted(hot_keys, hashes) >= 0, _HOT, _UNCOUNTED
            )
            tokens = np.concatenate((hashes | grades << _GRADE_SHIFT, sizes))
            doc_ids = np.concatenate((np.repeat(ids, sizes), ids))
            partition_keys = np.where(
                tokens >> _GRADE_SHIFT == _UNCOUNTED, tokens, doc_ids
            )
            yield arrays.partition_by_hash(
                arrays.mix64(partition_keys), num_shards, tokens=tokens, owners=doc_ids
            )

    def grade_by_frequency(blocks: pa.Table) -> pa.Table:
        tokens, doc_ids = (
            arrays.unpack_blocks(blocks[name], np.int64)
            for name in ("tokens", "owners")
        )
        _, token_idx, counts = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        needs_count = tokens >> _GRADE_SHIFT == _UNCOUNTED
        keep = ~needs_count | (counts[token_idx] > 1)
        grade_delta = (
            np.minimum(4 * np.log2(counts[token_idx[keep]]), _HOT - 2).astype(np.int64)
            * needs_count[keep]
        )
        tokens = tokens[keep] + (grade_delta << _GRADE_SHIFT)
        doc_ids = doc_ids[keep]
        return pa.table(
            arrays.partition_by_hash(
                arrays.mix64(doc_ids), num_shards, tokens=tokens, owners=doc_ids
            )
        )

    def collect_tokens(blocks: pa.Table) -> pa.Table:
        tokens, doc_ids = (
            arrays.unpack_blocks(blocks[name], np.int64)
            for name in ("tokens", "owners")
        )
        order = np.argsort(doc_ids)
        tokens, (starts, counts) = tokens[order], arrays.find_runs(doc_ids[order])
        sizes = np.minimum.reduceat(tokens, starts)
        counts = counts - 1
        counts[counts * threshold.denominator < sizes * threshold.numerator] = 0
        for start, count in zip(starts[counts > 0], counts[counts > 0], strict=True):
            tokens[start : start + count + 1].sort()
        shared_tokens = arrays.to_list_array(
            tokens[arrays.ranges(starts + 1, counts)], counts
        )
        return pa.table(
            {
                "doc_id": doc_ids[order[starts]],
                "n_shingles": sizes,
                "tokens": shared_tokens,
            }
        )

    schema = "shard int, tokens binary, owners binary"
    graded_df = (
        df.mapInArrow(emit_postings, schema)
        .groupBy("shard")
        .applyInArrow(grade_by_frequency, schema)
    )
    return graded_df.groupBy("shard").applyInArrow(
        collect_tokens, "doc_id long, n_shingles long, tokens array<long>"
    )


def _join_tiles(sets_df: DataFrame, threshold: Fraction, tile_tokens: int) -> DataFrame:
    """Return `set_id`, spanning tree `root` and matching document count (`links`) for each matched set in each tile."""
    numerator, denominator = threshold.as_integer_ratio()
    prefix_length = (
        F.size("tokens")
        - F.expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")
        + 1
    )
    prefixes_df = sets_df.select(
        "set_id",
        F.greatest(F.size("tokens"), F.lit(MIN_SET_TOKENS)).alias("load"),
        F.posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
            "place", "token"
        ),
    )
    token_buckets_df = prefixes_df.groupBy("token").agg(
        F.min("set_id").alias("host"), F.count("*").alias("holders")
    )
    bucket_members_df = materialize(
        lookup_join(
            prefixes_df, token_buckets_df.where("holders > 1"), ["token"], "inner"
        )
        .groupBy("host", "set_id", "load")
        .agg(F.collect_list("place").alias("owned"))
    )
    bucket_splits_df = bucket_members_df.groupBy("host").agg(
        F.ceil(F.sum("load") / tile_tokens).alias("parts")
    )
    tiles_df = (
        lookup_join(
            lookup_join(bucket_members_df, bucket_splits_df, ["host"]),
            sets_df.drop("set_key"),
            ["set_id"],
        )
        .withColumn("part", F.pmod(F.xxhash64("set_id"), "parts"))
        .withColumn("other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {
                "row": F.least("part", "other_part"),
                "column": F.greatest("part", "other_part"),
            }
        )
        .select(
            "host",
            "row",
            "column",
            "part",
            "set_id",
            "n_shingles",
            "weight",
            "tokens",
            "owned",
        )
    )

    def join_tile(key: tuple, tile: pa.Table) -> pa.Table:
        (tile,) = (
            tile.sort_by([("n_shingles", "ascending"), ("set_id", "ascending")])
            .combine_chunks()
            .to_batches()
        )
        ids, weights, parts, sizes = (
            tile[name].to_numpy() for name in ("set_id", "weight", "part", "n_shingles")
        )
        tokens = tile["tokens"]
        tile_sets = TokenSets(
            sizes,
            tokens.value_lengths().to_numpy(),
            tokens.flatten().to_numpy(),
            threshold,
        )
        probe_side, build_side = (
            np.flatnonzero(parts == side.as_py()) for side in key[1:]
        )
        prefix_positions = [positions.values.to_numpy() for positions in tile["owned"]]

        roots = ids.copy()
        n_matches = np.zeros(len(ids), np.int64)
        for probe, matches in find_similar_sets(
            tile_sets, probe_side, build_side, prefix_positions
        ):
            n_matches[probe] += weights[matches].sum()
            n_matches[matches] += weights[probe]
            if (roots[matches] != roots[probe]).any():
                roots[np.isin(roots, roots[matches])] = roots[probe]
        return pa.table(
            {
                "set_id": ids[n_matches > 0],
                "root": roots[n_matches > 0],
                "links": n_matches[n_matches > 0],
            }
        )

    return tiles_df.groupBy("host", "row", "column").applyInArrow(
        join_tile, "set_id long, root long, links long"
    )


def _merge_tile_components(forests_df: DataFrame) -> DataFrame:
    """Return each matched set's `set_id`, total `links` across tiles, and the smallest ID in its component (`first_id`)."""
    components_df = materialize(
        connected_components(
            forests_df.where("set_id != root").select("set_id", "root")
        )
    )
    min_ids_df = components_df.groupBy("component").agg(F.min("node").alias("first_id"))
    labels_df = lookup_join(components_df, min_ids_df, ["component"]).select(
        F.col("node").alias("set_id"), "first_id"
    )
    return (
        forests_df.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(labels_df, "set_id")
    )
