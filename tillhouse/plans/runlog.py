"""Step-level audit logging for multi-step jobs."""

import json
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StructType

from tillhouse.sources.files import FileStore
from tillhouse.sources.schemas import ETL_STEP_LOG, build_schema

log = logging.getLogger(__name__)

LOG_FOLDER = "step_log"
LOG_SCHEMA = StructType(
    [
        *ETL_STEP_LOG,
        *build_schema(
            rows_in=LongType(), issue_count=LongType(), elapsed_seconds=DoubleType()
        ),
    ]
)


@dataclass
class Step:
    """One step of a run. The step's code populates the row counts and data quality metrics."""

    step_name: str
    status: str = "RUNNING"
    rows_in: int | None = None
    rows_processed: int | None = None
    dq_score: float | None = None
    issue_count: int | None = None
    error_message: str | None = None
    elapsed_seconds: float | None = None


class RunLog:
    """Logs the start and end of each step of one run under `<root>/step_log`.

    Each event is a small JSON file written without a Spark job, so a failure is recorded even when the cluster
    can no longer run jobs. Events include the `etl_step_log` columns, so the audit reports can read them too.
    """

    def __init__(self, spark: SparkSession, root: str, job_name: str):
        self.job_name = job_name
        self.run_id = str(uuid.uuid4())
        self.steps: list[Step] = []
        self._files = FileStore(spark, root)
        self._log_ids = count(time.time_ns())

    @contextmanager
    def step(self, name: str) -> Iterator[Step]:
        """Log the start and end of the enclosed block. An exception is recorded with its message and re-raised."""
        step = Step(name)
        self.steps.append(step)
        self._record(step)
        start_time = time.monotonic()
        try:
            yield step
            step.status = "SUCCESS"
        except BaseException as error:
            step.status, step.error_message = (
                "FAILED",
                f"{type(error).__name__}: {error}",
            )
            raise
        finally:
            step.elapsed_seconds = time.monotonic() - start_time
            self._record(step)
            log.info("%s run %s: %s", self.job_name, self.run_id, step)

    def skip(self, name: str, **metrics: float) -> None:
        """Record that a step was skipped because of an upstream step."""
        self.steps.append(Step(name, "SKIPPED", **metrics))
        self._record(self.steps[-1])

    def _record(self, step: Step) -> None:
        log_id = next(self._log_ids)
        event = {
            "log_id": log_id,
            "run_id": self.run_id,
            "job_name": self.job_name,
            "logged_at": datetime.now(UTC).isoformat(),
            **asdict(step),
        }
        self._files.publish_text(
            f"{LOG_FOLDER}/{self.run_id}-{log_id}.json", json.dumps(event)
        )


def read_step_log(spark: SparkSession, root: str) -> DataFrame:
    """Read the step events of all runs logged under `root`."""
    return spark.read.schema(LOG_SCHEMA).json(FileStore(spark, root).path(LOG_FOLDER))
