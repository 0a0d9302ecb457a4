"""Archiving and retention policies for the history tables.

History is partitioned by month. A purge drops fully expired partitions without reading them, and rewrites only the
partition that contains the cutoff date.
"""

import logging
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import year_month
from tillhouse.functions.money import coalesce_zero
from tillhouse.sources.folders import BankTables
from tillhouse.sources.frames import create_small_dataframe, union_all
from tillhouse.sources.store import (
    TableChange,
    TableStore,
    append_change,
    overwrite_change,
    overwrite_partitions_change,
)

log = logging.getLogger(__name__)

MONTH_PARTITION = "row_month"
PURGE_WATERMARK = "purged_as_of"


class RetentionPolicy(NamedTuple):
    """Retention period for a table: a row expires once its `time_column` is more than `years` years old."""

    time_column: str
    years: int

    def has_expired(self, as_of: date) -> Column:
        return F.col(self.time_column) < F.add_months(F.lit(as_of), -12 * self.years)


RETENTION_POLICIES = {
    "etl_step_log": RetentionPolicy("logged_at", 7),
    "bank_transactions": RetentionPolicy("transaction_date", 10),
}


def archive(bank: BankTables, history: TableStore) -> dict[str, int]:
    """Append new source rows to the history tables and return the count per table. Purged rows are not reloaded."""
    purged_on = _last_purge_date(history)

    def build_append(table: str) -> TableChange:
        source_df = (
            bank[table].where(~RETENTION_POLICIES[table].has_expired(purged_on))
            if purged_on
            else bank[table]
        )
        new_rows = history.absent(table, source_df, source_df.columns[:1])
        partitioned = new_rows.withColumn(
            MONTH_PARTITION, year_month(RETENTION_POLICIES[table].time_column)
        ).hint("rebalance", MONTH_PARTITION)
        return append_change(table, partitioned, MONTH_PARTITION)

    return dict(
        zip(
            RETENTION_POLICIES,
            history.commit(*map(build_append, RETENTION_POLICIES)),
            strict=True,
        )
    )


def purge(history: TableStore, as_of: date) -> DataFrame:
    """Atomically delete expired rows from all history tables, and report purged and retained counts per year.

    Purged rows are no longer visible to readers. Folders that still contain them are listed in `folders_to_erase`.
    """
    before = {table: history.read(table) for table in RETENTION_POLICIES}

    def build_purge(table: str) -> TableChange:
        policy = RETENTION_POLICIES[table]
        cutoff_month = (as_of.year - policy.years) * 100 + as_of.month
        retained = before[table].where(
            (F.col(MONTH_PARTITION) == cutoff_month) & ~policy.has_expired(as_of)
        )
        return overwrite_partitions_change(
            table,
            retained,
            MONTH_PARTITION,
            [month for month in history.partitions(table) if month <= cutoff_month],
        )

    with history.transaction():
        watermark = max(as_of, _last_purge_date(history) or as_of)
        history.commit(
            *map(build_purge, RETENTION_POLICIES),
            marks={PURGE_WATERMARK: watermark.toordinal()}
        )
        write_folders_to_erase(history, RETENTION_POLICIES)
    return union_all(
        _build_purge_report(table, before[table], history.read(table), as_of)
        for table in RETENTION_POLICIES
    )


def write_folders_to_erase(store: TableStore, tables: Iterable[str]) -> None:
    """Overwrite `folders_to_erase` with the folders that still contain superseded rows of `tables`."""
    folders = [
        (table, folder) for table in tables for folder in store.superseded(table)
    ]
    store.commit(
        overwrite_change(
            "folders_to_erase",
            create_small_dataframe(
                store.spark, folders, "table_name string, folder string"
            ),
        )
    )
    log.info(
        "%d folders of %s are no longer read and can be erased",
        len(folders),
        store.files.root,
    )


def _last_purge_date(history: TableStore) -> date | None:
    ordinal = history.mark(PURGE_WATERMARK, default=0)
    return date.fromordinal(ordinal) if ordinal else None


def _build_purge_report(
    table: str, before: DataFrame, after: DataFrame, as_of: date
) -> DataFrame:
    policy = RETENTION_POLICIES[table]
    year = F.year(policy.time_column).alias("row_year")
    before_stats = before.groupBy(year).agg(
        F.count("*").alias("rows_before"),
        F.count_if(policy.has_expired(as_of)).alias("rows_purged"),
    )
    after_stats = after.groupBy(year).agg(
        F.count("*").alias("kept"), F.min(policy.time_column).alias("oldest_kept")
    )
    return before_stats.join(after_stats, "row_year", "left").select(
        F.lit(table).alias("table_name"),
        *before_stats.columns,
        coalesce_zero("kept").alias("rows_kept"),
        "oldest_kept"
    )
