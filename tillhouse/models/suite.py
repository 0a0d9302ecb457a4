"""A single entry point that runs the bank's five models and reports one summary metric for each."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts
from tillhouse.models import anomalies, features, forecast, segments
from tillhouse.models.classifier import TREE_COUNT, TrainingResult, train
from tillhouse.session import map_concurrently
from tillhouse.sources.frames import create_small_dataframe

log = logging.getLogger(__name__)

MODEL_NAMES = ("churn", "default", "fraud", "seg", "forecast")

# Minimum number of positive examples needed to learn a meaningful loan default model.
MIN_DEFAULTS = 5


def train_churn(
    facts: Facts, customers: DataFrame, as_of: date, tree_count: int = TREE_COUNT
) -> TrainingResult:
    examples = features.churn_examples(facts, customers, as_of)
    return train(
        examples, "customer_id", features.CHURN_FEATURES, "churned", trees=tree_count
    )


def train_default(
    loans: DataFrame, customers: DataFrame, as_of: date, tree_count: int = TREE_COUNT
) -> TrainingResult:
    examples = features.loan_examples(loans, customers, as_of)
    return train(
        examples,
        "loan_id",
        features.LOAN_FEATURES,
        "defaulted",
        min_positives=MIN_DEFAULTS,
        trees=tree_count,
    )


class ModelSummary(NamedTuple):
    subject_count: int
    metric_name: str
    metric_value: float


@dataclass(frozen=True)
class ModelSuite:
    """Runs models on shared source tables, with `facts` loaded once. Each name in `MODEL_NAMES` is a method."""

    facts: Facts
    customers: DataFrame
    branches: DataFrame
    loans: DataFrame
    as_of: date
    trees: int = TREE_COUNT

    def run(self, names: Iterable[str]) -> DataFrame:
        """Run the named models concurrently. Names are case-insensitive; unknown names are logged and skipped."""
        requested = {name.lower() for name in names}
        for name in sorted(requested - set(MODEL_NAMES)):
            log.warning(
                "There is no model %r; choose from %s", name, ", ".join(MODEL_NAMES)
            )

        def run_model(name: str) -> tuple:
            summary = getattr(self, name)()
            log.info("Model %s: %s", name, summary)
            return name, *summary

        spark = self.customers.sparkSession
        rows = map_concurrently(
            spark, run_model, [name for name in MODEL_NAMES if name in requested]
        )
        schema = "model_name string, subject_count long, metric_name string, metric_value double"
        return create_small_dataframe(spark, rows, schema)

    def churn(self) -> ModelSummary:
        result = train_churn(self.facts, self.customers, self.as_of, self.trees)
        return ModelSummary(result.example_count, "auc", result.metrics.auc)

    def default(self) -> ModelSummary:
        result = train_default(self.loans, self.customers, self.as_of, self.trees)
        return ModelSummary(result.example_count, "auc", result.metrics.auc)

    def fraud(self) -> ModelSummary:
        result = anomalies.detect_anomalies(self.facts)
        return ModelSummary(result.scored_count, "anomalies", result.flagged_count)

    def seg(self) -> ModelSummary:
        sizes = segments.segment_customers(self.facts).sizes
        return ModelSummary(sum(sizes.values()), "segments", len(sizes))

    def forecast(self) -> ModelSummary:
        forecast_df = forecast.branch_forecast(self.facts, self.branches).where(
            F.col("revenue").isNull()
        )
        branch_count, row_count = forecast_df.agg(
            F.count_distinct("branch_id"), F.count("predicted")
        ).first()
        return ModelSummary(branch_count, "forecast_rows", row_count)
