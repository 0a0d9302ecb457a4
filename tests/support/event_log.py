"""Collect job metrics from the Spark event log. This needs a dedicated session, and therefore a separate process."""

import json
import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from tillhouse.session import build_session


def run_in_subprocess(func, *args):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(func, *args).result()


def create_event_log_session(work_dir, config_overrides):
    event_log_dir = Path(work_dir, "events")
    event_log_dir.mkdir()
    event_log_options = {
        "enabled": "true",
        "dir": str(event_log_dir),
        "compress": "false",
        "rolling.enabled": "false",
    }
    base_config = {
        f"spark.eventLog.{name}": value for name, value in event_log_options.items()
    } | {
        "spark.checkpoint.dir": f"{work_dir}/shared",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", base_config | config_overrides)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def stop_and_read_task_metrics(spark, work_dir):
    """Stop the session and yield a (stage local properties, task metrics) pair for each task."""
    spark.stop()
    properties_by_stage = {}
    with next(Path(work_dir, "events").glob("local-*")).open() as log_file:
        for event in map(json.loads, log_file):
            if event["Event"] == "SparkListenerStageSubmitted":
                stage = event["Stage Info"]
                reads_parquet = any(
                    rdd["Name"] == "FileScanRDD" for rdd in stage["RDD Info"]
                )
                properties_by_stage[stage["Stage ID"]] = event["Properties"] | {
                    "reads_parquet": reads_parquet
                }
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                yield properties_by_stage[event["Stage ID"]], event["Task Metrics"]
