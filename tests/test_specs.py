"""Tests that every job with a SQL spec matches it exactly on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.awkward_bank import SMALL_TASK_ROWS
from tests.support.compare import assert_matches_sql
from tillhouse.catalog import all_jobs
from tillhouse.operators.slices import TASK_ROWS_SETTING
from tillhouse.specs import list_spec_names, load_spec_sql

JOBS = all_jobs()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark):
    """Futures comparing each selected job to its spec on one dataset, run concurrently as each leaves most cores idle."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_jobs = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }

    def compare(name):
        assert_matches_sql(JOBS[name](spark, data_dir), data_dir, load_spec_sql(name))

    if request.param == "awkward":
        spark.conf.set(TASK_ROWS_SETTING, SMALL_TASK_ROWS)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare, name) for name in sorted(selected_jobs)}
    pool.shutdown(cancel_futures=True)
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.mark.parametrize("name", [name for name in list_spec_names() if name in JOBS])
def test_job_matches_sql_spec(comparisons, name):
    comparisons[name].result()
