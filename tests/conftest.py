import os
from pathlib import Path

import pytest

from tests.support.awkward_bank import SMALL_TASK_ROWS, make_edge_case_tables
from tests.support.tables import write_bank
from tillhouse.operators.slices import TASK_ROWS_SETTING
from tillhouse.session import build_session
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of one test."""
    overridden_keys = []

    def set_conf(overrides):
        for key, value in overrides.items():
            overridden_keys.append(key)
            spark.conf.set(key, str(value))

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def small_tasks(settings):
    """Limit each task to a few dozen rows so that small tables are partitioned like large ones."""
    settings({TASK_ROWS_SETTING: SMALL_TASK_ROWS})


@pytest.fixture
def store_dir(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def stored(spark, store_dir):
    """Return a function that reads a table from `store_dir` as an external reader would see it."""
    return lambda table: TableStore(spark, store_dir).read(table)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_bank(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_bank(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_dir(request):
    """Parametrize over the sample, edge-case and empty source directories. The edge-case run uses `small_tasks`."""
    if request.param == "awkward":
        request.getfixturevalue("small_tasks")
    return request.getfixturevalue(f"{request.param}_dir")
