"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot overwrite a folder it is reading or write two folders atomically. New rows are therefore written to a
new folder, `<table>/load_id=<id>/`, and a small version file (the manifest) lists the folders in each table.
A job that fails before publishing the manifest leaves the tables unchanged. A store supports one writer at a time.
"""

import json
import math
import threading
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.columns import alias_columns
from tillhouse.operators.joins import prefilter_history
from tillhouse.operators.slices import rows_per_task
from tillhouse.session import configure, map_concurrently
from tillhouse.sources.files import FileStore
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.workspace import materialize, resolve_output_folder

# The partition column for tables upserted by key, and the number of buckets per task's worth of rows.
BUCKET = "bucket"
BUCKETS_PER_TASK = 20
MAX_BUCKETS = 16_384

# Minimum number of folders at the same level for a partition to be compacted.
MERGE_WIDTH = 8


@dataclass(frozen=True)
class TableChange:
    """A pending write: the rows to add to a table and the existing data they replace.

    `measures` are aggregate metrics observed during the write. With `unless_empty`, an empty change is skipped.
    """

    table: str
    rows: DataFrame
    partition_by: str | None = None
    replaces_all: bool = False
    replaces_partitions: frozenset[str] = frozenset()
    unless_empty: bool = False
    measures: Mapping[str, Column] = field(default_factory=dict)

    def replaces(self, folder: str) -> bool:
        return (
            self.replaces_all or folder.rpartition("/")[2] in self.replaces_partitions
        )


def append_change(
    table: str, df: DataFrame, partition_by: str | None = None
) -> TableChange:
    return TableChange(table, df, partition_by)


def overwrite_change(
    table: str, df: DataFrame, partition_by: str | None = None, **options
) -> TableChange:
    return TableChange(table, df, partition_by, replaces_all=True, **options)


def overwrite_partitions_change(
    table: str, df: DataFrame, partition_by: str, values: Iterable[int]
) -> TableChange:
    """Build a change that overwrites the partitions listed in `values` with `df`."""
    replaced_partitions = frozenset(f"{partition_by}={value}" for value in values)
    return TableChange(table, df, partition_by, replaces_partitions=replaced_partitions)


def partition_values(df: DataFrame, column: str) -> list[int]:
    """Collect a partition column's distinct values. These are years, months or buckets, so cardinality is low."""
    return [row[0] for row in df.select(column).distinct().collect()]


class TableStore:
    """A set of tables that are committed atomically. Stored in the shared folder if no root is given."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        configure(spark)
        self.spark = spark
        self.files = FileStore(spark, resolve_output_folder(spark, root))
        version = self._latest_version()
        empty_state = {"version": 0, "tables": {}, "marks": {}}
        self._state = (
            json.loads(self.files.read_text(_version_file(version)))
            if version
            else empty_state
        )
        self._in_transaction = False
        self._publishing = threading.Lock()

    def has(self, table: str) -> bool:
        return table in self._state["tables"]

    def mark(self, name: str, default: int) -> int:
        """Return a counter committed with the tables, such as a stream's last batch ID."""
        return self._state["marks"].get(name, default)

    def rows_written(self, table: str) -> int:
        """Return the cumulative number of rows written. It never decreases, so keys above it were never issued."""
        return self._entry(table)["rows_written"] if self.has(table) else 0

    def measured(self, table: str) -> dict:
        """Return the `row_count` and `measures` of the table's latest change. Decimals are returned as strings."""
        return self._entry(table)["measured"]

    def bucketed(
        self, table: str, df: DataFrame, key: str, row_count: int = 0
    ) -> DataFrame:
        """Add the hash partition column `BUCKET`. The `row_count` of a table's first load fixes its bucket count."""
        target_buckets = math.ceil(
            row_count * BUCKETS_PER_TASK / rows_per_task(self.spark)
        )
        with self._publishing:
            num_buckets = self._state["marks"].setdefault(
                f"{table}_buckets", min(max(target_buckets, 1), MAX_BUCKETS)
            )
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(key), num_buckets).cast("int"))

    def partitions(self, table: str) -> set[int]:
        """Return the partition values of a partitioned table."""
        return {
            int(folder.rpartition("=")[2]) for folder in self._entry(table)["folders"]
        }

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot, which is unaffected by later commits."""
        return self._read(table, self._entry(table)["folders"])

    def last_written(self, table: str) -> DataFrame:
        """Read the rows written by the table's latest change."""
        return self._read(table, self._entry(table)["last_written"])

    def read_or_empty(self, table: str, schema: StructType | str) -> DataFrame:
        return (
            self.read(table)
            if self.has(table)
            else create_small_dataframe(self.spark, [], schema)
        )

    def absent(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        row_count: int | None = None,
    ) -> DataFrame:
        """Return rows of `df` whose keys are not in the table. A small `row_count` avoids shuffling the table."""
        if not self.has(table):
            return df
        existing_df = self.read(table)
        if row_count is not None:
            existing_df = prefilter_history(
                existing_df, df, keys, row_count, self.rows_written(table)
            )
        return df.join(existing_df, list(keys), "left_anti").select(*df.columns)

    def upserting(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
    ) -> TableChange:
        """Build an upsert that rewrites only the affected partitions. A key must never change partition.

        An incoming row replaces the existing row with the same key, unless `merge_fn` is given to merge the two.
        """
        if not self.has(table):
            return append_change(
                table, df.hint("rebalance", partition_by), partition_by
            )
        df = materialize(df)
        affected_partitions = partition_values(df, partition_by)
        existing_df = self.read(table).where(
            F.col(partition_by).isin(affected_partitions)
        )
        updated_df = (
            merge_fn(df.unionByName(existing_df.join(df, list(keys), "left_semi")))
            if merge_fn
            else df
        )
        merged_df = updated_df.select(*df.columns).unionByName(
            existing_df.join(df, list(keys), "left_anti")
        )
        return overwrite_partitions_change(
            table,
            merged_df.hint("rebalance", partition_by),
            partition_by,
            affected_partitions,
        )

    def commit(
        self, *changes: TableChange, marks: Mapping[str, int] | None = None
    ) -> list[int]:
        """Write the changes concurrently, then publish them atomically. Return the row count of each change."""
        write_results = map_concurrently(self.spark, self._write, changes)
        with self._publishing, self.transaction():
            for change, (folders, metrics) in zip(changes, write_results, strict=True):
                if folders or not change.unless_empty:
                    previous = self._state["tables"].get(
                        change.table, {"folders": {}, "rows_written": 0}
                    )
                    retained = {
                        name: level
                        for name, level in previous["folders"].items()
                        if not change.replaces(name)
                    }
                    self._state["tables"][change.table] = {
                        "schema": change.rows.schema.jsonValue(),
                        "partition_by": change.partition_by,
                        "folders": retained | dict.fromkeys(folders, 0),
                        "last_written": folders,
                        "measured": metrics,
                        "rows_written": previous["rows_written"] + metrics["row_count"],
                    }
            self._state["marks"].update(marks or {})
        return [metrics["row_count"] for _, metrics in write_results]

    def compact(self) -> None:
        """Run tiered compaction, merging a partition's same-level folders once there are at least `MERGE_WIDTH`.

        A folder's level is the number of times its rows have been compacted. After n appends, a partition has
        O(log n) folders and each row has been rewritten O(log n) times.
        """
        with self.transaction():
            for table, entry in self._state["tables"].items():
                folder_groups, candidates_by_level = defaultdict(list), defaultdict(
                    list
                )
                for folder, level in entry["folders"].items():
                    folder_groups[level, *folder.split("/")[2:]].append(folder)
                for (level, *_), folders in folder_groups.items():
                    candidates_by_level[level] += (
                        folders if len(folders) >= MERGE_WIDTH else []
                    )
                for level, folders in candidates_by_level.items():
                    if folders:
                        df = self._read(table, folders).hint(
                            "rebalance", *filter(None, [entry["partition_by"]])
                        )
                        compacted_folders, _ = self._write(
                            append_change(table, df, entry["partition_by"])
                        )
                        entry["folders"].update(
                            dict.fromkeys(compacted_folders, level + 1)
                        )
                        for folder in folders:
                            del entry["folders"][folder]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Publish the enclosed commits atomically. They are readable inside the block and rolled back on error."""
        if self._in_transaction:
            yield
            return
        previous_state, self._in_transaction = deepcopy(self._state), True
        try:
            yield
            if self._state != previous_state:
                self._state["version"] += 1
                self.files.publish_text(
                    _version_file(self._state["version"]), json.dumps(self._state)
                )
        except BaseException:
            self._state = previous_state
            raise
        finally:
            self._in_transaction = False

    def superseded(self, table: str) -> list[str]:
        """List folders orphaned by overwrites or aborted writes. No job deletes them; cleanup is up to the owner."""
        live_folders = set(self._entry(table)["folders"])
        live_loads = {folder.split("/")[1] for folder in live_folders}
        loads = [
            name
            for name in self.files.matching(f"{table}/*=*")
            if name.split("/")[1] not in live_loads
        ]
        partitions = [
            name
            for name in self.files.matching(f"{table}/*=*/*=*")
            if name.split("/")[1] in live_loads
        ]
        return [
            self.files.path(folder)
            for folder in loads + partitions
            if folder not in live_folders
        ]

    def _entry(self, table: str) -> dict:
        if not self.has(table):
            raise FileNotFoundError(f"The store {self.files.root} has no table {table}")
        return self._state["tables"][table]

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(_version_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read(self, table: str, folders: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(table)["schema"])
        if not folders:
            return create_small_dataframe(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.files.path(table)
        )
        return reader.parquet(*map(self.files.path, folders)).select(*schema.names)

    def _write(self, change: TableChange) -> tuple[list[str], dict]:
        load_path = (
            f"{change.table}/load_id=v{self._state['version'] + 1}-{uuid.uuid4().hex}"
        )
        observation = Observation()
        observed_df = change.rows.observe(
            observation, *alias_columns({**change.measures, "row_count": F.count("*")})
        )
        observed_df.write.parquet(
            self.files.path(load_path), partitionBy=change.partition_by
        )
        metrics = json.loads(json.dumps(observation.get, default=str))
        if not metrics["row_count"]:
            return [], metrics
        return (
            self.files.matching(f"{load_path}/{change.partition_by}=*")
            if change.partition_by
            else [load_path]
        ), metrics


def _version_file(version: int) -> str:
    return f"_versions/{version:012d}.json"
