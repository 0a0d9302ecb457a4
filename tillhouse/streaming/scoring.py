"""Score incoming transactions with a stored isolation forest.

Window features depend on each customer's most recent transactions. These lookback rows are persisted between
batches in `recent_transactions`, which is initialized with each customer's latest booked transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.facts import PROFILE_COLUMNS, Facts, amount_z
from tillhouse.analytics.fraud import TIME_ORDER
from tillhouse.models.anomalies import ALERT_FRACTION
from tillhouse.models.features import (
    ANOMALY_FEATURES,
    WINDOW_LOOKBACK,
    transaction_features,
    with_window_features,
)
from tillhouse.models.isolation import LEAF_SCHEMA, NEUTRAL_SCORE, IsolationForest
from tillhouse.operators.joins import lookup_join, prefilter_history
from tillhouse.operators.quantiles import quantiles
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.store import (
    BUCKET,
    TableChange,
    TableStore,
    partition_values,
    overwrite_change,
    overwrite_partitions_change,
)
from tillhouse.streaming.ingest import (
    MONTH,
    FeedBatch,
    repartition_by_month,
    upsert_deduplicated_facts,
)
from tillhouse.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Streamed transactions sort after booked ones, in arrival order, regardless of transaction date.
ARRIVAL_ORDER = ["landing_id", *TIME_ORDER]
CARRIED_COLUMNS = ["customer_id", *ARRIVAL_ORDER, "amount", "branch_id"]

PREDICTION_COLUMNS = ["anomaly_score", "alert_threshold", "is_anomaly"]
SCORED_COLUMNS = [
    "transaction_id",
    "landing_id",
    "customer_id",
    *ANOMALY_FEATURES,
    *PREDICTION_COLUMNS,
]


def deploy_model(store: TableStore, booked_facts: Facts) -> None:
    """Train the isolation forest on the booked history and store it with its alert threshold and feature inputs."""
    features, row_count = materialize_with_count(transaction_features(booked_facts))
    forest = IsolationForest.grow(
        features, "transaction_id", ANOMALY_FEATURES, row_count
    )
    scores = materialize(features.select(forest.score(ANOMALY_FEATURES).alias("score")))
    thresholds = quantiles(scores, "score", [1 - ALERT_FRACTION], row_count)
    model_metadata = [
        (row_count, float(thresholds[0].value) if thresholds else NEUTRAL_SCORE)
    ]

    history = booked_facts.rows().withColumn("landing_id", F.lit(None).cast("long"))
    lookback_rows, lookback_count = materialize_with_count(
        _get_latest_transactions(history)
    )
    lookback_rows = store.bucketed(
        "recent_transactions", lookback_rows, "customer_id", lookback_count
    ).hint("rebalance", BUCKET)
    store.commit(
        overwrite_change(
            "anomaly_model",
            create_small_dataframe(
                store.spark,
                model_metadata,
                "training_rows long, alert_threshold double",
            ),
        ),
        overwrite_change(
            "anomaly_forest", store.spark.createDataFrame(forest.leaves, LEAF_SCHEMA)
        ),
        overwrite_change(
            "customer_profiles",
            booked_facts.amount_profiles().select("customer_id", *PROFILE_COLUMNS),
        ),
        overwrite_change("booked_tails", lookback_rows, BUCKET),
        overwrite_change("recent_transactions", lookback_rows, BUCKET),
    )


class AnomalyScorer:
    """Apply the stored model to each micro-batch, skipping feed transactions that are already in `booked_ids`."""

    def __init__(self, store: TableStore, accounts: DataFrame, booked_ids: DataFrame):
        self.store = store
        self.accounts = accounts
        self.booked_ids = booked_ids
        training_rows, self.threshold = store.read("anomaly_model").first()
        self.forest = IsolationForest(
            store.read("anomaly_forest").toArrow(), training_rows
        )

    def score(self, batch: FeedBatch) -> None:
        """Append the batch's scores to `anomaly_scores`.

        A file processed out of order invalidates later windows, so all scores for its customers are recomputed.
        """
        store = self.store
        changed_rows, metrics = materialize_with_metrics(
            upsert_deduplicated_facts(
                store, "anomaly_transactions", batch, self.accounts
            ).where("has_account"),
            size=F.count("*"),
            first=F.min("landing_id"),
            last=F.max("landing_id"),
        )

        def read_for_affected_customers(table: str) -> DataFrame:
            rows = prefilter_history(
                store.read(table), changed_rows, ["customer_id"], metrics["size"]
            )
            return rows.join(
                changed_rows.select("customer_id").distinct(),
                "customer_id",
                "left_semi",
            )

        scored_until = store.mark("scored_until", default=-(2**63))
        is_out_of_order = metrics["size"] > 0 and metrics["first"] <= scored_until
        if is_out_of_order:
            lookback_rows = read_for_affected_customers("booked_tails")
            pending_rows, pending_count = materialize_with_count(
                read_for_affected_customers("anomaly_transactions").where("has_account")
            )
        else:
            lookback_rows = read_for_affected_customers("recent_transactions")
            pending_rows = changed_rows
            pending_count = metrics["size"]
        booked_ids = prefilter_history(
            self.booked_ids, pending_rows, ["transaction_id"], pending_count
        )
        pending_rows = pending_rows.join(
            booked_ids, "transaction_id", "left_anti"
        ).select(*CARRIED_COLUMNS, MONTH)
        rows, row_count = materialize_with_count(
            pending_rows.unionByName(
                lookback_rows.drop(BUCKET), allowMissingColumns=True
            )
        )

        scores = self._scores(
            with_window_features(rows, ARRIVAL_ORDER, row_count),
            read_for_affected_customers("customer_profiles"),
        )
        if is_out_of_order:
            scores = scores.unionByName(
                store.read("anomaly_scores").join(
                    changed_rows, "customer_id", "left_anti"
                )
            )
        store.commit(
            TableChange(
                "anomaly_scores",
                repartition_by_month(scores),
                MONTH,
                replaces_all=is_out_of_order,
            ),
            self._carrying(
                _get_latest_transactions(rows),
                changed_rows.select("customer_id").distinct(),
            ),
            marks={
                "scored_until": (
                    max(scored_until, metrics["last"])
                    if metrics["size"]
                    else scored_until
                )
            },
        )

    def _scores(self, features: DataFrame, profiles: DataFrame) -> DataFrame:
        """Compute anomaly scores, excluding lookback rows, which have a null month and only provide window context."""
        return (
            lookup_join(features.dropna(subset=MONTH), profiles, ["customer_id"])
            .withColumn("amount_z", amount_z())
            .withColumn("anomaly_score", self.forest.score(ANOMALY_FEATURES))
            .withColumn("alert_threshold", F.lit(self.threshold))
            .withColumn("is_anomaly", F.col("anomaly_score") > F.col("alert_threshold"))
            .select(*SCORED_COLUMNS, "transaction_date", MONTH)
        )

    def _carrying(self, latest_rows: DataFrame, customers: DataFrame) -> TableChange:
        """Return a change that replaces all lookback rows for `customers` with `latest_rows`.

        Some of these customers may have no rows left.
        """
        store, table = self.store, "recent_transactions"
        buckets = partition_values(
            store.bucketed(table, customers, "customer_id"), BUCKET
        )
        unaffected_rows = (
            store.read(table)
            .where(F.col(BUCKET).isin(buckets))
            .join(customers, "customer_id", "left_anti")
        )
        rows = store.bucketed(table, latest_rows, "customer_id").unionByName(
            unaffected_rows
        )
        return overwrite_partitions_change(
            table, rows.hint("rebalance", BUCKET), BUCKET, buckets
        )


def _get_latest_transactions(transactions: DataFrame) -> DataFrame:
    """Return each customer's latest transactions. Spark limits each group before the shuffle, even for skewed keys."""
    newest_first = Window.partitionBy("customer_id").orderBy(
        *map(F.desc, ARRIVAL_ORDER)
    )
    ranked = transactions.select(
        *CARRIED_COLUMNS, F.row_number().over(newest_first).alias("age")
    )
    return ranked.where(F.col("age") <= WINDOW_LOOKBACK).drop("age")
