"""Exact substring deduplication across documents, using a log-structured index of suffix arrays.

Documents arrive in batches of increasing `doc_id`. Each batch's suffix array is merge-scanned against the stored
levels to find long matches. The batch then becomes a new level, and equal-sized levels merge like carries in a binary
counter (Bentley and Saxe): n batches produce at most log2(n) + 1 levels and write each suffix at most that many times.

All levels use the same sharding and are stored as bucketed tables, so a scan shuffles only the new batch.
"""

import json
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.functions.columns import hash_fraction
from tillhouse.llm.arrays import (
    partition_by_hash,
    to_list_array,
    pack_blocks,
    unpack_blocks,
)
from tillhouse.llm.corpus import (
    find_hot_keys,
    deduplicate_by_key,
    configure_session,
    shard_count,
)
from tillhouse.llm.suffixes import (
    MARK_DTYPE,
    TextChunk,
    SuffixSampler,
    compute_covered_spans,
)
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.files import FileStore
from tillhouse.sources.frames import create_small_dataframe, union_all
from tillhouse.workspace import dropping_shuffles, resolve_output_folder

MATCH_BYTES = 50

# Bytes of input text per shard. A task needs about five times this much memory to hold the shard's suffixes.
SHARD_BYTES = 1 << 20
SHARDS_PER_BUCKET = 12
MAX_BUCKETS = 100_000

# A task samples CHUNK_BYTES of text at a time and sorts once it has buffered RUN_ENTRIES suffixes.
CHUNK_BYTES = 1 << 18
RUN_ENTRIES = 1 << 16

# Keep stored blocks small, because Spark reads Parquet in batches of a few thousand rows regardless of row size.
STORED_BLOCK_ENTRIES = 64
STORAGE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

# Expected number of hits in the hot key detection sample for an anchor frequent enough to fill a whole shard.
HOT_SAMPLE_HITS = 100

SPANS_TYPE = "array<struct<start: int, stop: int>>"

# A row holds either a block of a shard's suffixes or one mark.
_ROW_SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.binary()),
        *((name, pa.from_numpy_dtype(MARK_DTYPE[name])) for name in MARK_DTYPE.names),
    ]
)


def remove_repeats(
    docs: DataFrame,
    *,
    match_bytes: int = MATCH_BYTES,
    batches: int = 4,
    passes: int = 2,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove every substring of at least `match_bytes` bytes that also occurs in a document with a smaller `doc_id`.

    Matching is exact and uses the UTF-8 bytes of the original input. Matches never span documents, and repeats within
    one document are ignored. See `remove_marked_spans` for the output columns. The other options don't affect the
    result. Each of the `passes` indexes and then frees its own subset of the suffixes, which reduces peak storage.

    Null, empty and short texts are unchanged, and there is no maximum text length. Rows with a null `doc_id` are
    dropped, duplicate ids keep the row with the greatest text, and empty input returns an empty DataFrame.
    """
    other_cols = [name for name in docs.columns if name not in ("doc_id", "text")]
    docs = deduplicate_by_key(docs, "doc_id", "text", *other_cols)
    batch_bounds = F.percentile_approx(
        "doc_id", [batch / batches for batch in range(1, batches + 1)]
    )
    text_bytes, last_ids = docs.agg(F.sum(F.octet_length("text")), batch_bounds).first()
    id_filters = [
        F.lit(True),
        *(F.col("doc_id") > last_id for last_id in sorted(set((last_ids or [])[:-1]))),
    ]

    layout = IndexLayout.plan(
        docs, (text_bytes or 0) // passes, match_bytes, shard_bytes
    )
    marks = []
    for part in range(passes):
        index = SuffixIndex.create(
            docs.sparkSession, replace(layout, part=part, parts=passes)
        )
        marks += [
            index.add(docs.where(gt_lower & ~gt_upper), checked=True)
            for gt_lower, gt_upper in pairwise(id_filters)
        ]
        marks.append(index.scan(docs.where(id_filters[-1]), checked=True))
        index.drop_own_levels()
    return remove_marked_spans(docs, union_all(marks), match_bytes)


def remove_marked_spans(
    docs: DataFrame, marks: DataFrame, match_bytes: int = MATCH_BYTES
) -> DataFrame:
    """Remove the spans marked by `SuffixIndex.add` or `SuffixIndex.scan`.

    Adds or overwrites `spans` (the removed byte ranges), `kept_bytes` (the exact remaining bytes) and `text` (the
    remaining text, without partial UTF-8 characters at span boundaries).
    """

    def iter_kept_parts(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
        for data, removed_spans in zip(
            texts.fill_null(b"").to_pylist(), spans.to_pylist(), strict=True
        ):
            bounds = [
                0,
                *(bound for span in removed_spans for bound in span.values()),
                len(data),
            ]
            yield [
                data[start:stop]
                for start, stop in zip(bounds[::2], bounds[1::2], strict=True)
            ]

    @F.arrow_udf("binary")
    def kept_bytes_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(b"".join, iter_kept_parts(texts, spans)), pa.binary())

    @F.arrow_udf("string")
    def kept_text_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        decoded = [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in iter_kept_parts(texts, spans)
        ]
        return pc.if_else(texts.is_valid(), pa.array(decoded, pa.string()), None)

    configure_session(docs.sparkSession)
    docs = docs.drop("spans").withColumn("doc_id", F.col("doc_id").cast("long"))
    # Each UDF use in a task needs a Python worker. The lookup side's shuffle keeps the spans UDF in a separate stage,
    # and marking these two nondeterministic stops the optimizer from inlining them into downstream filters.
    output_udfs = {"kept_bytes": kept_bytes_udf, "text": kept_text_udf}
    return (
        lookup_join(docs, _marks_to_spans(marks, match_bytes), ["doc_id"])
        .withColumn("spans", F.coalesce("spans", F.array().cast(SPANS_TYPE)))
        .withColumns(
            {
                name: udf.asNondeterministic()(_text_bytes(), "spans")
                for name, udf in output_udfs.items()
            }
        )
    )


@dataclass(frozen=True)
class IndexLayout:
    """Settings fixed for the lifetime of an index. An index may cover just one of several `parts` of the suffixes."""

    match_bytes: int
    shards: int
    buckets: int
    hot: list[int]
    part: int = 0
    parts: int = 1

    @classmethod
    def plan(
        cls,
        sample_docs: DataFrame,
        expected_bytes: int,
        match_bytes: int = MATCH_BYTES,
        shard_bytes: int = SHARD_BYTES,
    ) -> Self:
        """Choose shard and bucket counts for `expected_bytes` of text, and detect hot anchors in `sample_docs`."""
        spark = configure_session(sample_docs.sparkSession)
        num_shards = shard_count(spark, expected_bytes, shard_bytes)
        num_buckets = min(
            shard_count(spark, num_shards, SHARDS_PER_BUCKET), MAX_BUCKETS
        )
        return cls(
            match_bytes,
            num_shards,
            num_buckets,
            _find_hot_anchors(sample_docs, match_bytes, shard_bytes).tolist(),
        )


class SuffixIndex:
    """A suffix index persisted under one root, which later sessions can reopen and append to. Single writer only.

    A batch is committed only when its version file is published, so an interrupted `add` is safe to retry.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.files = FileStore.existing(spark, root)
        self.layout = IndexLayout(
            **json.loads(self.files.read_text("_index/layout.json"))
        )
        versions = self.files.matching("_index/version-*.json")
        initial_state = {"batches": 0, "last_id": None, "levels": []}
        self._state = (
            json.loads(self.files.read_text(versions[-1]))
            if versions
            else initial_state
        )

    @classmethod
    def create(
        cls, spark: SparkSession, layout: IndexLayout, root: str | None = None
    ) -> Self:
        """Create an empty index under `root`, or in the shared folder by default."""
        files = FileStore(spark, resolve_output_folder(spark, root))
        files.publish_text("_index/layout.json", json.dumps(asdict(layout)))
        return cls(spark, files.root)

    @property
    def level_sizes(self) -> list[int]:
        """The number of batches in each level, oldest first."""
        return [level["batches"] for level in self._state["levels"]]

    def add(self, batch: DataFrame, *, checked: bool = False) -> DataFrame:
        """Return the same marks as `scan`, and add the batch to the index."""
        batch, last_id = self._admit(batch, checked)
        retained_levels = list(self._state["levels"])
        merge_folders = []
        level_size = 1
        while retained_levels and retained_levels[-1]["batches"] == level_size:
            merge_folders.append(retained_levels.pop()["folder"])
            level_size *= 2

        folder = self._merge_scan(batch, merge_folders, stores_level=True)
        levels = [
            *retained_levels,
            {"folder": f"{folder}/kind=suffixes", "batches": level_size},
        ]
        state = {
            "batches": self._state["batches"] + 1,
            "last_id": last_id,
            "levels": levels,
        }
        self.files.publish_text(
            f"_index/version-{state['batches']:012d}.json", json.dumps(state)
        )
        self._state = state
        for obsolete_folder in merge_folders:
            self.files.remove_if_own(obsolete_folder)
        return self._marks(folder)

    def scan(self, batch: DataFrame, *, checked: bool = False) -> DataFrame:
        """Return marks for substrings that also occur in an indexed document or an earlier document in the batch.

        The batch's ids must exceed all indexed ids. Set `checked` if they are known to be non-null and unique.
        """
        return self._marks(
            self._merge_scan(self._admit(batch, checked)[0], [], stores_level=False)
        )

    def drop_own_levels(self) -> None:
        """Delete the levels written by this instance. The index must not be used again, but its marks stay readable."""
        for level in self._state["levels"]:
            self.files.remove_if_own(level["folder"])

    def _admit(self, batch: DataFrame, checked: bool) -> tuple[DataFrame, int | None]:
        first_id, last_id = batch.agg(F.min("doc_id"), F.max("doc_id")).first()
        watermark = self._state["last_id"]
        if None not in (first_id, watermark) and first_id <= watermark:
            raise ValueError(
                f"The batch starts at doc_id {first_id}, but the index already reaches {watermark}"
            )
        return batch if checked else deduplicate_by_key(batch, "doc_id", "text"), (
            watermark if last_id is None else last_id
        )

    def _merge_scan(
        self, batch: DataFrame, merge_folders: list[str], stores_level: bool
    ) -> str:
        """Scan all shards once, writing the batch's marks and optionally its level. Return the new output folder."""
        layout = self.layout
        num_shards = self.layout.shards
        sampler = SuffixSampler(
            layout.match_bytes,
            np.array(layout.hot, np.int64),
            layout.part,
            layout.parts,
        )

        def build_sorted_runs(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries, marks in _build_suffix_arrays(batches, sampler):
                yield _conform_to_row_schema(
                    partition_by_hash(
                        sampler.routes(entries), num_shards, block=entries
                    )
                )
                yield _marks_to_batch(marks["doc_id"] % num_shards, marks)

        def scan_shard(key: tuple, incoming: pa.Table, stored: pa.Table) -> pa.Table:
            shard = key[0].as_py()
            merge_mask = stored["merges"]
            parts = (
                incoming["block"],
                stored["block"].filter(pc.invert(merge_mask)),
                stored["block"].filter(merge_mask),
            )
            level, marks = sampler.merge_scan(
                *(unpack_blocks(blocks, sampler.entry) for blocks in parts)
            )
            starts = np.arange(
                0, len(level) if stores_level else 0, STORED_BLOCK_ENTRIES
            )
            blocks = pa.record_batch(
                {
                    "shard": np.full(len(starts), shard),
                    "block": pack_blocks(level, starts),
                }
            )
            passthrough = map(
                _conform_to_row_schema,
                incoming.filter(incoming["block"].is_null()).to_batches(),
            )
            return pa.Table.from_batches(
                [
                    _conform_to_row_schema(blocks),
                    _marks_to_batch(np.full(len(marks), shard), marks),
                    *passthrough,
                ]
            )

        schema = from_arrow_schema(_ROW_SCHEMA)
        folder = self.files.new_folder("batch")
        incoming = batch.select("doc_id", _text_bytes()).mapInArrow(
            build_sorted_runs, schema
        )
        with self._levels() as levels, self._table_name() as output_table, dropping_shuffles(
            self.spark
        ):
            stored = levels.select(
                "shard", "block", F.col("folder").isin(merge_folders).alias("merges")
            )
            (
                incoming.groupBy("shard")
                .cogroup(stored.groupBy("shard"))
                .applyInArrow(scan_shard, schema)
                .withColumn(
                    "kind",
                    F.when(F.col("block").isNull(), "marks").otherwise("suffixes"),
                )
                .write.partitionBy("kind")
                .bucketBy(layout.buckets, "shard")
                .options(path=self.files.qualified(folder), **STORAGE_OPTIONS)
                .saveAsTable(output_table, format="parquet")
            )
        return folder

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark supports bucketing only through its catalog. The tables are external, so dropping one keeps its files.
        """
        name = f"suffixes_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")

    @contextmanager
    def _levels(self) -> Iterator[DataFrame]:
        """Yield all levels as one table partitioned by `folder`, so a task reads the same bucket from every level."""
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} (shard int, block binary, folder string) USING parquet PARTITIONED BY (folder) "
                f"CLUSTERED BY (shard) INTO {self.layout.buckets} BUCKETS LOCATION {{path}}",
                path=self.files.qualified(""),
            )
            for folder in (level["folder"] for level in self._state["levels"]):
                add_partition_sql = f"ALTER TABLE {name} ADD PARTITION (folder = {{folder}}) LOCATION {{path}}"
                self.spark.sql(
                    add_partition_sql, folder=folder, path=self.files.qualified(folder)
                )
            yield self.spark.table(name)

    def _marks(self, folder: str) -> DataFrame:
        schema = from_arrow_schema(_ROW_SCHEMA)[2:]
        marks_folder = f"{folder}/kind=marks"
        if not self.files.exists(marks_folder):
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(self.files.path(marks_folder))


def _marks_to_spans(marks: DataFrame, match_bytes: int) -> DataFrame:
    """Aggregate marks into `spans` per `doc_id`.

    A document has fewer marks than bytes, which bounds the collected list. Documents without a mark at distance 0
    have no spans and are skipped.
    """

    @F.arrow_udf(SPANS_TYPE)
    def spans_udf(marks: pa.Array) -> pa.Array:
        fields = [field.to_numpy() for field in marks.values.flatten()]
        bounds = pairwise(marks.offsets.to_pylist())
        spans = [
            compute_covered_spans(*(field[start:stop] for field in fields), match_bytes)
            for start, stop in bounds
        ]
        endpoints = np.concatenate(spans).astype(np.int32)
        return to_list_array(
            pa.StructArray.from_arrays(endpoints.T, ["start", "stop"]),
            np.array(list(map(len, spans))),
        )

    return (
        marks.repartition("doc_id")
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.struct("start", "stop", "distance")).alias("marks"),
            F.min("distance").alias("least"),
        )
        .where("least = 0")
        .select("doc_id", spans_udf("marks").alias("spans"))
    )


def _text_bytes() -> Column:
    return F.make_valid_utf8("text").cast("binary").alias("data")


def _find_hot_anchors(
    docs: DataFrame, match_bytes: int, shard_bytes: int
) -> np.ndarray:
    """Find hot anchors: those that occur in enough distinct contexts to fill a whole shard."""
    sampler = SuffixSampler(match_bytes, np.empty(0, np.int64))

    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries, _ in _build_suffix_arrays(batches, sampler):
            yield pa.record_batch({"key": sampler.routes(entries).view(np.int64)})

    shard_entries = math.ceil(2 * shard_bytes / (sampler.reach + 2))
    fraction = min(HOT_SAMPLE_HITS / shard_entries, 1)
    sample = docs.where(
        F.col("doc_id").isNotNull() & (hash_fraction("doc_id") <= fraction)
    )
    return find_hot_keys(
        sample.select("doc_id", _text_bytes()).mapInArrow(extract_anchors, "key long"),
        fraction * shard_entries,
    )


def _iter_text_chunks(
    batches: Iterable[pa.RecordBatch], window_bytes: int
) -> Iterator[list[TextChunk]]:
    """Yield lists of chunks totalling about `CHUNK_BYTES`. Chunks overlap so that each window lies in exactly one."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for doc_id, data in zip(
            batch["doc_id"].to_pylist(),
            batch["data"].fill_null(b"").to_pylist(),
            strict=True,
        ):
            for offset in range(0, len(data) - window_bytes + 1, CHUNK_BYTES):
                chunks.append(
                    TextChunk(
                        doc_id,
                        offset,
                        data[offset : offset + CHUNK_BYTES + window_bytes - 1],
                    )
                )
                buffered_bytes += len(chunks[-1].data)
                if buffered_bytes >= CHUNK_BYTES:
                    yield chunks
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def _build_suffix_arrays(
    batches: Iterable[pa.RecordBatch], sampler: SuffixSampler
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted runs of a task's suffixes. Duplicates within a run become marks map-side, before any shuffle."""
    buffer = []
    for chunks in _iter_text_chunks(batches, sampler.length):
        buffer.append(sampler.sample(chunks))
        if sum(map(len, buffer)) >= RUN_ENTRIES:
            entries, buffer = np.concatenate(buffer), []
            yield sampler.build(entries)
    if buffer:
        yield sampler.build(np.concatenate(buffer))


def _conform_to_row_schema(given: pa.RecordBatch) -> pa.RecordBatch:
    names = given.schema.names
    columns = [
        given[field.name] if field.name in names else pa.nulls(len(given))
        for field in _ROW_SCHEMA
    ]
    return pa.record_batch(columns, names=_ROW_SCHEMA.names).cast(_ROW_SCHEMA)


def _marks_to_batch(shard_ids: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
    return _conform_to_row_schema(
        pa.record_batch(
            {
                "shard": shard_ids,
                **{name: np.array(marks[name]) for name in MARK_DTYPE.names},
            }
        )
    )
