"""Model registry that stores each classifier version with its feature list, metrics and training timestamp."""

import uuid
from dataclasses import asdict

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import functions as F

from tillhouse.models.classifier import Classifier, TrainingResult
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.store import TableStore, append_change

VERSIONS_TABLE = "model_versions"
VERSION_SCHEMA = "model_name string, version long, features array<string>, folder string, metrics map<string, double>"


class ModelNotTrained(LookupError):
    """Raised when the requested model has no trained version in the registry."""


def register(store: TableStore, name: str, result: TrainingResult) -> None:
    """Save a classifier as the latest version of `name`. The entry is committed only after the model is written."""
    classifier, model_dir = result.classifier, None
    if classifier.trees is not None:
        model_dir = f"_models/{name}-{uuid.uuid4().hex}"
        classifier.trees.save(store.files.path(model_dir))
    entry = (
        name,
        store.rows_written(VERSIONS_TABLE) + 1,
        classifier.features,
        model_dir,
        asdict(result.metrics),
    )
    entry_df = create_small_dataframe(store.spark, [entry], VERSION_SCHEMA).withColumn(
        "trained_at", F.current_timestamp()
    )
    store.commit(append_change(VERSIONS_TABLE, entry_df))


def load_latest(store: TableStore, name: str) -> Classifier:
    versions = store.read_or_empty(VERSIONS_TABLE, VERSION_SCHEMA).where(
        F.col("model_name") == name
    )
    latest = versions.orderBy(F.desc("version")).first()
    if latest is None:
        raise ModelNotTrained(f"No {name} model has been trained in {store.files.root}")
    model = (
        GBTClassificationModel.load(store.files.path(latest.folder))
        if latest.folder
        else None
    )
    return Classifier(latest.features, model)
