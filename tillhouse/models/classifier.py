"""Gradient-boosted trees, trained with MLlib and evaluated on a stratified 25% holdout set."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, ratio
from tillhouse.models.features import assemble_features, repartition_deterministically
from tillhouse.operators.windows import with_row_number
from tillhouse.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

SEED = 42
TEST_FRACTION = 0.25

TREE_COUNT = 100
TREE_DEPTH = 3

# The probability an untrained model predicts for every row, and the AUC of that baseline.
CHANCE_LEVEL = 0.5


@dataclass(frozen=True)
class Classifier:
    """A GBT model and its ordered feature columns. `trees` is None if training was skipped."""

    features: Sequence[str]
    trees: GBTClassificationModel | None

    def with_probability(self, rows: DataFrame) -> DataFrame:
        if self.trees is None:
            return rows.withColumn("probability", F.lit(CHANCE_LEVEL))
        scored = self.trees.transform(
            rows.withColumn(
                "features", array_to_vector(assemble_features(rows, self.features))
            )
        )
        return scored.select(
            *rows.columns, vector_to_array("probability")[1].alias("probability")
        )


@dataclass(frozen=True)
class Metrics:
    """Classifier evaluation metrics on the test set."""

    auc: float
    accuracy: float
    precision: float
    recall: float
    train_rows: int
    test_rows: int


@dataclass(frozen=True)
class TrainingResult:
    """`scored` holds every example's id, label, `is_test`, `probability`, `predicted` and `test_auc`."""

    classifier: Classifier
    metrics: Metrics
    scored: DataFrame
    example_count: int


def train(
    examples: DataFrame,
    id_column: str,
    features: Sequence[str],
    label: str,
    *,
    min_positives: int = 1,
    trees: int = TREE_COUNT,
) -> TrainingResult:
    """Train on the boolean `label`. Skip fitting if there are fewer than `min_positives` positives or no negatives."""
    examples, counts = materialize_with_metrics(
        examples, rows=F.count("*"), positives=F.count_if(label)
    )
    if min_positives <= counts["positives"] < counts["rows"]:
        examples = repartition_deterministically(
            _with_holdout(examples, id_column, label, **counts),
            id_column,
            counts["rows"],
        )
        train_df = examples.where(~F.col("is_test")).select(
            array_to_vector(assemble_features(examples, features)).alias("features"),
            F.col(label).cast("double").alias("label"),
        )
        estimator = GBTClassifier(maxIter=trees, maxDepth=TREE_DEPTH, seed=SEED)
        classifier = Classifier(features, estimator.fit(train_df))
    else:
        log.warning(
            "The fit is skipped: %d of %d examples are %s",
            counts["positives"],
            counts["rows"],
            label,
        )
        examples = examples.withColumn("is_test", F.lit(False))
        classifier = Classifier(features, None)

    scored = classifier.with_probability(examples).select(
        id_column, label, "is_test", "probability"
    )
    scored, metrics = _evaluate(
        scored.withColumn("predicted", F.col("probability") >= 0.5), label, classifier
    )
    log.info("Model of %s: %s", label, metrics)
    return TrainingResult(
        classifier,
        metrics,
        scored.withColumn("test_auc", F.lit(metrics.auc)),
        counts["rows"],
    )


def area_under_roc(rows: DataFrame, score: str, label: str) -> float:
    """Compute the exact ROC AUC, counting ties as half. `rows` must contain both classes."""
    pairs = rows.select(
        F.col(score).cast("double").alias("rawPrediction"),
        F.col(label).cast("double").alias("label"),
    )
    return BinaryClassificationEvaluator(numBins=0).evaluate(pairs)


def _with_holdout(
    examples: DataFrame, id_column: str, label: str, rows: int, positives: int
) -> DataFrame:
    """Add a stratified split: order each class by a hash of the id and flag the first `TEST_FRACTION` as `is_test`."""
    hashed = examples.withColumn("_draw", F.xxhash64(F.lit(SEED), id_column))
    test_size = F.when(F.col(label), round(positives * TEST_FRACTION)).otherwise(
        round((rows - positives) * TEST_FRACTION)
    )
    ranked = with_row_number(hashed, ["_draw", id_column], "_place", rows, keys=[label])
    return ranked.select(
        *examples.columns, (F.col("_place") <= test_size).alias("is_test")
    )


def _evaluate(
    scored: DataFrame, label: str, classifier: Classifier
) -> tuple[DataFrame, Metrics]:
    is_test = F.col("is_test")
    actual = F.col(label)
    predicted = F.col("predicted")
    true_positives = F.count_if(is_test & actual & predicted)
    scored, metrics = materialize_with_metrics(
        scored,
        accuracy=coalesce_zero(
            ratio(F.count_if(is_test & (actual == predicted)), F.count_if(is_test))
        ),
        precision=coalesce_zero(ratio(true_positives, F.count_if(is_test & predicted))),
        recall=coalesce_zero(ratio(true_positives, F.count_if(is_test & actual))),
        train_rows=F.count_if(~is_test & F.lit(classifier.trees is not None)),
        test_rows=F.count_if(is_test),
        test_positives=F.count_if(is_test & actual),
    )
    has_both_classes = 0 < metrics.pop("test_positives") < metrics["test_rows"]
    auc = (
        area_under_roc(scored.where(is_test), "probability", label)
        if has_both_classes
        else CHANCE_LEVEL
    )
    return scored, Metrics(auc=auc, **metrics)
