"""Streaming jobs. Each reads a source table's files as a stream and returns the stored table that it maintains.

A job processes all available files, `files_per_batch` at a time, and then stops. Rerunning it with the same
`store_dir` resumes from its checkpoint. Set `every` to a trigger interval, such as "30 seconds", to keep it running.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.facts import account_facts
from tillhouse.quality import cleansing
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import BUCKET, TableStore, append_change, overwrite_change
from tillhouse.streaming import alerts, ingest, scoring, tables
from tillhouse.streaming.ingest import FeedBatch, with_dedup_state
from tillhouse.streaming.runner import run_stream

FILES_PER_BATCH = 1_000


def stream_fact_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate incoming feed transactions, upsert them into a fact table, and quarantine invalid records."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)

    def ingest_batch(batch_df: DataFrame) -> None:
        batch = FeedBatch.of(batch_df)
        store.commit(ingest.quarantine_change(batch.lines))
        ingest.upsert_deduplicated_facts(
            store, "fact_feed_transaction", batch, bank["accounts"]
        )

    run_stream(
        with_dedup_state(bank.stream("transaction_feed", files_per_batch)),
        store,
        "fact_ingest",
        ingest_batch,
        every,
    )
    return store.read("fact_feed_transaction").drop("has_account", ingest.MONTH)


def stream_branch_daily_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each branch's daily totals as transactions are booked."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    transactions = bank.stream("bank_transactions", files_per_batch)
    transactions = transactions.select(
        "account_id", "transaction_type", "amount", "transaction_date"
    )

    def update_totals(batch_df: DataFrame) -> None:
        tables.add_to_daily_totals(store, batch_df, bank["accounts"])

    run_stream(transactions, store, "branch_daily_volume", update_totals, every)
    return store.read("branch_daily_volume").drop("txn_year")


def stream_velocity_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Raise an alert when a customer moves more than 50,000 in five or more transactions within an hour."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    feed = with_dedup_state(
        bank.stream("transaction_feed", files_per_batch).drop("description")
    )

    def update_alerts(batch_df: DataFrame) -> None:
        alerts.update_velocity_alerts(store, FeedBatch.of(batch_df), bank["accounts"])

    run_stream(feed, store, "velocity_alerts", update_alerts, every)
    return store.read("velocity_alerts").drop(alerts.ALERT_DAY)


def stream_risk_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming transaction against its customer's booked history as of the start of the job."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    store.commit(
        overwrite_change(
            "account_profiles", alerts.account_profiles(account_facts(bank))
        )
    )
    feed = cleansing.filter_parseable(bank.stream("transaction_feed", files_per_batch))
    feed = feed.select(
        "landing_id", "transaction_id", "account_id", "amount", "transaction_date"
    )

    def score_batch(batch_df: DataFrame) -> None:
        store.commit(
            append_change(
                "risk_scores",
                alerts.risk_scores(batch_df, store.read("account_profiles")),
            )
        )

    run_stream(feed, store, "risk_scoring", score_batch, every)
    return store.read("risk_scores")


def stream_anomaly_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Score each incoming transaction on amount, velocity and branch spread with the stored isolation forest.

    If the store has no model, one is first trained on the booked history. An existing model is never retrained.
    """
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    if not store.has("anomaly_model"):
        scoring.deploy_model(store, account_facts(bank).loaded())
    scorer = scoring.AnomalyScorer(
        store, bank["accounts"], bank["bank_transactions"].select("transaction_id")
    )
    feed = with_dedup_state(
        bank.stream("transaction_feed", files_per_batch).drop("description")
    )
    run_stream(
        feed,
        store,
        "anomaly_scoring",
        lambda batch_df: scorer.score(FeedBatch.of(batch_df)),
        every,
    )
    return store.read("anomaly_scores").select(*scoring.SCORED_COLUMNS)


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each customer's current name and location from a stream of edits, which may arrive out of order."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    tables.insert_missing_customers(store, bank["customers"])
    edits = bank.stream("customer_changes", files_per_batch)
    run_stream(
        edits,
        store,
        "customer_upsert",
        lambda batch_df: tables.upsert_customer_edits(store, batch_df),
        every,
    )
    return store.read("current_customers").drop(BUCKET)
