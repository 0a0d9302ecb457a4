"""Model jobs. Each takes a Spark session and the source data directory, and returns features, scores or forecasts.

Trained classifiers and their metrics are registered in `store_dir`, which defaults to the shared directory.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import fraud
from tillhouse.analytics.facts import account_facts, booked_facts
from tillhouse.domain import REPORTING_DATE
from tillhouse.models import (
    anomalies,
    features,
    forecast,
    registry,
    segments,
    sequences,
    suite,
)
from tillhouse.models.classifier import TREE_COUNT
from tillhouse.operators.quantiles import ntile
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import TableStore, append_change
from tillhouse.workspace import materialize_with_count


def churn_features(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each customer's features as of 90 days before the latest transaction, labeled with subsequent churn."""
    bank = BankTables(spark, data_dir)
    return features.churn_examples(account_facts(bank), bank["customers"], as_of)


def churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    trees: int = TREE_COUNT,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Train, evaluate and register the customer churn classifier."""
    bank = BankTables(spark, data_dir)
    result = suite.train_churn(account_facts(bank), bank["customers"], as_of, trees)
    registry.register(TableStore(spark, store_dir), "churn", result)
    return result.scored.withColumnsRenamed(
        {"probability": "churn_probability", "predicted": "predicted_churn"}
    )


def churn_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    retrain: bool = True,
    trees: int = TREE_COUNT,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Score current customers with the churn model and assign risk deciles for a retention campaign.

    If `retrain` is false, the latest registered model is used, and the job fails if there is none.
    """
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    facts = account_facts(bank)
    if retrain:
        result = suite.train_churn(facts, bank["customers"], as_of, trees)
        registry.register(store, "churn", result)
    classifier = result.classifier if retrain else registry.load_latest(store, "churn")

    current_features = features.customer_features(
        facts, bank["customers"], facts.latest_moment(), as_of
    )
    probability = F.col("probability").alias("churn_probability")
    scored, customer_count = materialize_with_count(
        classifier.with_probability(current_features).select(
            "customer_id", "txn_count", "days_idle", probability
        )
    )
    with_sort_key = scored.withColumn("safety", -F.col("churn_probability"))
    decile = ntile(with_sort_key, ["safety", "customer_id"], 10, customer_count)
    return with_sort_key.select(*scored.columns, decile.alias("risk_decile"))


def loan_default_features(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return each loan's features and whether it defaulted."""
    bank = BankTables(spark, data_dir)
    return features.loan_examples(bank["loans"], bank["customers"], as_of)


def loan_default_model(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    trees: int = TREE_COUNT,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Train, evaluate and register the loan default classifier."""
    bank = BankTables(spark, data_dir)
    result = suite.train_default(bank["loans"], bank["customers"], as_of, trees)
    registry.register(TableStore(spark, store_dir), "default", result)
    return result.scored.withColumnsRenamed(
        {"probability": "default_probability", "predicted": "predicted_default"}
    )


def anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's size, velocity and branch-spread features."""
    return features.transaction_features(
        account_facts(BankTables(spark, data_dir)).loaded()
    )


def transaction_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every transaction with an isolation forest, and flag the most anomalous one percent."""
    return anomalies.detect_anomalies(
        account_facts(BankTables(spark, data_dir)).loaded()
    ).rows


def transaction_sequence_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each customer's transactions as a Markov chain, and flag transitions with probability at most 0.001."""
    return sequences.score_transitions(account_facts(BankTables(spark, data_dir)))


def fraud_model_challenger(
    spark: SparkSession,
    data_dir: str,
    *,
    confirmed_cases: str | None = None,
    trial_days: int = anomalies.EVALUATION_DAYS,
    store_dir: str | None = None,
) -> DataFrame:
    """Evaluate the isolation forest against the rule-based score over the last `trial_days`, and record the winner.

    Ground truth is confirmed fraud: `transaction_id` from the Parquet table `confirmed_cases`, falling back to the
    source table `fraud_cases`. Without either, transactions in split deposits, bursts and rings serve as proxy labels.
    Both models' inputs overlap with those patterns, so the result then measures only how well they detect them.
    `case_source` records which labels were used.
    """
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    if confirmed_cases or bank.has("fraud_cases"):
        facts = booked_facts(bank).loaded()
        source = confirmed_cases or "fraud_cases"
        cases = (
            spark.read.parquet(confirmed_cases)
            if confirmed_cases
            else bank["fraud_cases"]
        )
    else:
        facts = booked_facts(bank).loaded("transaction_type", "related_account_id")
        source = "known_patterns"
        cases = fraud.match_known_patterns(facts)
    evaluation = anomalies.trial(facts, cases, trial_days).withColumn(
        "case_source", F.lit(source)
    )
    store.commit(
        append_change(
            "fraud_model_trials",
            evaluation.withColumn("decided_at", F.current_timestamp()),
        )
    )
    return store.last_written("fraud_model_trials").drop("decided_at")


def customer_segments_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value, label the clusters and add the next best offer."""
    return segments.segment_customers(account_facts(BankTables(spark, data_dir))).rows


def branch_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every branch's monthly revenue twelve months ahead, with trend and seasonality where history allows."""
    bank = BankTables(spark, data_dir)
    return forecast.branch_forecast(account_facts(bank), bank["branches"])


def branch_revenue_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every branch's monthly revenue twelve months ahead from its recent level and overall trend."""
    bank = BankTables(spark, data_dir)
    return forecast.naive_branch_forecast(account_facts(bank), bank["branches"])


def branch_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each forecasting method on every branch's latest year."""
    bank = BankTables(spark, data_dir)
    return forecast.backtest(account_facts(bank), bank["branches"])


def model_suite_run(
    spark: SparkSession,
    data_dir: str,
    *,
    models: Sequence[str] = suite.MODEL_NAMES,
    trees: int = TREE_COUNT,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Train and run the selected models (all five by default), and return one summary metric for each."""
    bank = BankTables(spark, data_dir)
    facts = account_facts(bank).loaded()
    return suite.ModelSuite(
        facts, bank["customers"], bank["branches"], bank["loans"], as_of, trees
    ).run(models)
