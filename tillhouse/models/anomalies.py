"""Isolation forest anomaly detection for transactions, with champion/challenger evaluation against the rule score."""

import logging
from dataclasses import dataclass
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts
from tillhouse.functions.money import ratio
from tillhouse.functions.risk import rule_score
from tillhouse.models.classifier import area_under_roc
from tillhouse.models.features import ANOMALY_FEATURES, transaction_features
from tillhouse.models.isolation import anomaly_score
from tillhouse.operators.joins import with_parent_flag
from tillhouse.operators.quantiles import quantiles
from tillhouse.session import map_concurrently
from tillhouse.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

# Fraction of transactions that investigators have the capacity to review.
ALERT_FRACTION = Fraction(1, 100)

CHAMPION = "rule_score"
CHALLENGER = "isolation_forest"

# The challenger is selected only if its gain in detected cases exceeds this many standard errors (McNemar's test).
MIN_IMPROVEMENT_Z_SCORE = 1.96
EVALUATION_DAYS = 365


@dataclass(frozen=True)
class DetectionResult:
    """Transactions with `anomaly_score` and `is_anomaly`, plus the scored and flagged row counts."""

    rows: DataFrame
    scored_count: int
    flagged_count: int


def detect_anomalies(facts: Facts) -> DetectionResult:
    """Fit an isolation forest on all transactions, score them and flag the top 1%."""
    features, row_count = materialize_with_count(transaction_features(facts))
    score = anomaly_score(
        features, "transaction_id", ANOMALY_FEATURES, row_count
    ).alias("anomaly_score")
    scored = materialize(
        features.select("transaction_id", "customer_id", "amount", "amount_z", score)
    )
    flagged = scored.withColumn(
        "is_anomaly", _is_alert(scored, "anomaly_score", row_count)
    )
    result = DetectionResult(flagged, row_count, flagged.where("is_anomaly").count())
    log.info(
        "Scored %d transactions and flagged %d",
        result.scored_count,
        result.flagged_count,
    )
    return result


def trial(
    facts: Facts, cases: DataFrame, evaluation_days: int = EVALUATION_DAYS
) -> DataFrame:
    """Backtest the rules and the forest on the last `evaluation_days`. Return one row per model, with `is_selected`.

    `cases` lists the ids of the transactions that should be flagged, matched case-insensitively. The forest and the
    customer profiles use only data from before the evaluation period, and both models have the same alert budget.
    """
    is_test = F.col("transaction_date") > facts.latest_moment() - timedelta(
        days=evaluation_days
    )
    features, counts = materialize_with_metrics(
        transaction_features(facts, "transaction_date", history=facts.where(~is_test)),
        earlier=F.count_if(~is_test),
    )
    scores = {
        CHAMPION: rule_score("amount_z", "amount", "transaction_date"),
        CHALLENGER: anomaly_score(
            features.where(~is_test),
            "transaction_id",
            ANOMALY_FEATURES,
            counts["earlier"],
        ),
    }
    scored = features.where(is_test).withColumns(
        {**scores, "transaction_id": F.lower("transaction_id")}
    )
    labelled = with_parent_flag(
        scored,
        "transaction_id",
        cases.select(F.lower("transaction_id")).distinct(),
        "is_case",
    )
    test_df, counts = materialize_with_metrics(
        labelled.select("is_case", *scores),
        rows=F.count("*"),
        cases=F.count_if("is_case"),
    )

    def evaluate(model: str) -> tuple[Column, float | None]:
        auc = (
            area_under_roc(test_df, model, "is_case")
            if 0 < counts["cases"] < counts["rows"]
            else None
        )
        return _is_alert(test_df, model, counts["rows"]), auc

    return _build_evaluation_report(
        test_df,
        dict(
            zip(
                scores,
                map_concurrently(test_df.sparkSession, evaluate, scores),
                strict=True,
            )
        ),
    )


def _is_alert(scored: DataFrame, score_column: str, row_count: int) -> Column:
    """Return whether a score exceeds the exact `1 - ALERT_FRACTION` quantile. Tied scores get the same result."""
    thresholds = quantiles(scored, score_column, [1 - ALERT_FRACTION], row_count)
    return F.col(score_column) > thresholds[0].floor if thresholds else F.lit(False)


def _build_evaluation_report(
    test_df: DataFrame, evaluations: dict[str, tuple[Column, float | None]]
) -> DataFrame:
    (champion, _), (challenger, _) = evaluations[CHAMPION], evaluations[CHALLENGER]
    is_case = F.col("is_case")
    gained = F.count_if(is_case & challenger & ~champion)
    lost = F.count_if(is_case & champion & ~challenger)
    challenger_wins = gained - lost > MIN_IMPROVEMENT_Z_SCORE * F.sqrt(gained + lost)

    def build_model_report(model: str, is_alert: Column, auc: float | None) -> Column:
        true_positives = F.count_if(is_alert & is_case)
        return F.struct(
            F.lit(model).alias("model_name"),
            F.lit("champion" if model == CHAMPION else "challenger").alias(
                "model_role"
            ),
            F.count("*").alias("scored_count"),
            F.count_if(is_case).alias("case_count"),
            F.count_if(is_alert).alias("alert_count"),
            F.count_if(champion & challenger).alias("shared_alerts"),
            true_positives.alias("cases_caught"),
            ratio(true_positives, F.count_if(is_alert)).alias("alert_precision"),
            ratio(true_positives, F.count_if(is_case)).alias("case_recall"),
            F.lit(auc).cast("double").alias("auc"),
            (challenger_wins == (model == CHALLENGER)).alias("is_selected"),
        )

    reports = F.array(
        *(
            build_model_report(model, *evaluation)
            for model, evaluation in evaluations.items()
        )
    )
    return test_df.agg(reports.alias("reports")).select(F.inline("reports"))
