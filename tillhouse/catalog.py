"""Job discovery. A job is a public function defined in a subpackage's `jobs` module."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for path in sorted(Path(__file__).parent.glob("*/jobs.py")):
        module = importlib.import_module(f"tillhouse.{path.parent.name}.jobs")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = function
    return jobs
