"""Helpers for checkpoints and default output locations in the cluster's shared folder."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return `output_dir` if provided, otherwise a unique path under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark).rstrip('/')}/tillhouse-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` to a reliable checkpoint, which survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an observation to `rows` that collects `row_count` during the next action."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("row_count")), observation


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute global aggregates in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(aggregates))),
        observation.get,
    )


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, row_count=F.count("*"))
    return materialized, metrics["row_count"]


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in this context instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
