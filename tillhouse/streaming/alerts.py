"""Streaming transaction monitoring: velocity alerts and risk scores."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.facts import PROFILE_COLUMNS, Facts, amount_z
from tillhouse.analytics.fraud import BURST_COUNT, BURST_VOLUME
from tillhouse.functions.calendar import date_key, timestamp_literal, year_month
from tillhouse.functions.money import total
from tillhouse.functions.risk import HIGH_RISK_SCORE, rule_score
from tillhouse.operators.joins import lookup_join, prefilter_history
from tillhouse.sources.store import TableStore, overwrite_partitions_change
from tillhouse.streaming.ingest import MONTH, FeedBatch, upsert_deduplicated_facts
from tillhouse.workspace import materialize_with_metrics

WINDOW_LENGTH = timedelta(hours=1)
WINDOW_SLIDE = timedelta(minutes=15)
ALERT_DAY = "window_day"


def detect_velocity_bursts(facts: DataFrame) -> DataFrame:
    """Return the sliding windows in which a customer's transaction count and volume breach the burst thresholds."""
    window = F.window(
        "transaction_date",
        f"{WINDOW_LENGTH.seconds} seconds",
        f"{WINDOW_SLIDE.seconds} seconds",
    )
    return (
        facts.groupBy("customer_id", window)
        .agg(F.count("*").alias("txn_count"), total("amount").alias("window_volume"))
        .where(
            (F.col("txn_count") >= BURST_COUNT)
            & (F.col("window_volume") > BURST_VOLUME)
        )
        .select(
            "customer_id",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "txn_count",
            "window_volume",
        )
    )


def update_velocity_alerts(
    store: TableStore, batch: FeedBatch, accounts: DataFrame
) -> None:
    """Ingest a feed micro-batch and recompute velocity alerts for the affected customers and time range.

    An alert is raised as soon as its window qualifies, without waiting for the window to close. Alerts are
    partitioned by day, and only the affected partitions are rewritten.
    """
    is_eligible = F.col("has_account") & ~F.col("is_late")
    event_time = F.col("transaction_date")
    customers, metrics = materialize_with_metrics(
        upsert_deduplicated_facts(store, "velocity_transactions", batch, accounts)
        .where(is_eligible)
        .select("customer_id", event_time),
        size=F.count("*"),
        earliest=F.unix_micros(F.min(event_time)),
        latest=F.unix_micros(F.max(event_time)),
        days=F.array_union(
            F.collect_set(date_key(event_time)),
            F.collect_set(date_key(event_time - WINDOW_LENGTH)),
        ),
    )
    latest = timestamp_literal(metrics["latest"])
    start = timestamp_literal(metrics["earliest"]) - WINDOW_LENGTH
    end = latest + WINDOW_LENGTH
    in_scan_range = event_time.between(start, end) & F.col(MONTH).between(
        year_month(start), year_month(end)
    )
    history = store.read("velocity_transactions").where(is_eligible & in_scan_range)
    customer_history = prefilter_history(
        history, customers, ["customer_id"], metrics["size"]
    )

    is_affected_day = F.col(ALERT_DAY).isin(metrics["days"])
    in_affected_range = F.col("window_start").between(start, latest)
    customers = customers.select(F.col("customer_id").alias("touched_id")).distinct()
    is_affected = (F.col("customer_id") == F.col("touched_id")) & in_affected_range
    recomputed = detect_velocity_bursts(customer_history).withColumn(
        ALERT_DAY, date_key("window_start")
    )
    unchanged = store.read_or_empty("velocity_alerts", recomputed.schema).join(
        customers, is_affected, "left_anti"
    )
    alerts = (
        recomputed.join(customers, is_affected, "left_semi")
        .unionByName(unchanged)
        .where(is_affected_day)
    )
    store.commit(
        overwrite_partitions_change(
            "velocity_alerts",
            alerts.hint("rebalance", ALERT_DAY),
            ALERT_DAY,
            metrics["days"],
        )
    )


def account_profiles(history: Facts) -> DataFrame:
    """Return each account with its owner's mean amount and standard deviation, so scoring needs only one join."""
    profiles = history.amount_profiles().select("customer_id", *PROFILE_COLUMNS)
    return lookup_join(
        history.accounts.select("account_id", "customer_id"), profiles, ["customer_id"]
    )


def risk_scores(transactions: DataFrame, profiles: DataFrame) -> DataFrame:
    """Score parsed feed records against `account_profiles`. Records with unknown accounts are dropped."""
    return (
        transactions.join(profiles, "account_id")
        .withColumn("amount_z", amount_z())
        .withColumn("risk_score", rule_score("amount_z", "amount", "transaction_date"))
        .withColumn("is_high_risk", F.col("risk_score") >= HIGH_RISK_SCORE)
        .select(
            "landing_id",
            "transaction_id",
            "customer_id",
            "amount",
            "amount_z",
            "risk_score",
            "is_high_risk",
        )
    )
