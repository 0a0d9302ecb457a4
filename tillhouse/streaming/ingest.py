"""Ingest the feed into a fact table, keeping the first valid record per transaction however late duplicates arrive.

Deduplication state is kept per transaction ID in Spark's state store, so a batch never scans the stored facts to
detect duplicates.
"""

from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import UNKNOWN_ID
from tillhouse.functions.calendar import date_key, year_month
from tillhouse.quality import cleansing
from tillhouse.sources.store import (
    TableChange,
    TableStore,
    append_change,
    overwrite_partitions_change,
)
from tillhouse.workspace import materialize, materialize_with_metrics

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)
MONTH = "txn_month"

_DEDUP_STATE_COLUMNS = ("first_landing_id", "was_seen", "least_month", "greatest_month")


def with_dedup_state(feed: DataFrame) -> DataFrame:
    """Union the feed stream with one row of deduplication state per transaction ID in each micro-batch."""
    valid_df = cleansing.filter_parseable(
        feed.where(F.col("transaction_id").isNotNull())
    )
    month = year_month("transaction_date")
    dedup_state = (
        valid_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("transaction_id")
        .agg(
            F.min("landing_id").alias("first_landing_id"),
            (F.min("batch_time") < F.max("batch_time")).alias("was_seen"),
            F.min(month).alias("least_month"),
            F.max(month).alias("greatest_month"),
        )
    )
    return feed.unionByName(dedup_state, allowMissingColumns=True)


class FeedBatch(NamedTuple):
    lines: DataFrame
    sightings: DataFrame

    @classmethod
    def of(cls, batch: DataFrame) -> Self:
        """Split a `with_dedup_state` micro-batch into feed records and deduplication state.

        The batch is materialized so it is evaluated only once, because evaluating it updates the state store.
        """
        batch = materialize(batch)
        is_feed_record = F.col("first_landing_id").isNull()
        return cls(
            batch.where(is_feed_record).drop(*_DEDUP_STATE_COLUMNS),
            batch.where(~is_feed_record).select(
                "transaction_id", *_DEDUP_STATE_COLUMNS
            ),
        )


def build_feed_facts(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the first valid record per transaction, parsed and enriched with customer and branch (-1 if unknown)."""
    return (
        cleansing.filter_loadable(feed)
        .join(accounts, "account_id", "left")
        .select(
            "transaction_id",
            "landing_id",
            "account_id",
            F.coalesce("customer_id", F.lit(UNKNOWN_ID)).alias("customer_id"),
            F.coalesce("branch_id", F.lit(UNKNOWN_ID)).alias("branch_id"),
            "transaction_type",
            "amount",
            "transaction_date",
            date_key("transaction_date").alias("date_key"),
            (
                F.col("received_at")
                > F.col("transaction_date") + LATE_ARRIVAL_THRESHOLD
            ).alias("is_late"),
            F.col("customer_id").isNotNull().alias("has_account"),
            year_month("transaction_date").alias(MONTH),
        )
    )


def quarantine_change(feed: DataFrame) -> TableChange:
    """Build a change that appends invalid raw records to `feed_quarantine` with their rejection reason."""
    rejected_df = feed.withColumn("reason", cleansing.rejection_reason()).dropna(
        subset="reason"
    )
    return append_change("feed_quarantine", rejected_df.hint("rebalance"))


def upsert_deduplicated_facts(
    store: TableStore, table: str, batch: FeedBatch, accounts: DataFrame
) -> DataFrame:
    """Deduplicate and upsert a batch's `build_feed_facts` output. Return the added facts and any they replaced.

    Files are normally processed in landing order, in which case this only appends. If a file is processed out of
    order, its facts replace duplicates that landed later, and only the months that may contain those are rewritten.
    """
    facts = build_feed_facts(batch.lines, accounts)
    deduplicated_df, metrics = materialize_with_metrics(
        facts.join(batch.sightings, "transaction_id").where(
            F.col("landing_id") <= F.col("first_landing_id")
        ),
        months=F.collect_set(
            F.when(F.col("was_seen"), F.array("least_month", "greatest_month"))
        ),
    )
    new_df = deduplicated_df.select(*facts.columns)
    stored_months = store.partitions(table) if store.has(table) else []
    affected_months = [
        month
        for month in stored_months
        if any(start <= month <= end for start, end in metrics["months"])
    ]
    existing_df = (
        store.read(table).where(F.col(MONTH).isin(affected_months))
        if affected_months
        else new_df.limit(0)
    )
    merged_df = new_df.unionByName(
        existing_df.join(new_df, "transaction_id", "left_anti")
    )
    store.commit(
        overwrite_partitions_change(
            table, repartition_by_month(merged_df), MONTH, affected_months
        )
    )
    return new_df.unionByName(existing_df.join(new_df, "transaction_id", "left_semi"))


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid small files, and sort by time to enable data skipping on time-range reads."""
    return df.hint("rebalance", MONTH).sortWithinPartitions(MONTH, "transaction_date")
