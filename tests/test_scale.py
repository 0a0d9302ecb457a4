"""Scalability tests based on query plans and task metrics."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from statistics import median

import pytest

from tests.support import tables
from tests.support.compare import get_physical_plan, run_sql, collect_tuples
from tests.support.event_log import (
    stop_and_read_task_metrics,
    run_in_subprocess,
    create_event_log_session,
)
from tests.support.skewed_bank import SMALL_CLUSTER_CONFIG, ROW_COUNT, largest_tasks
from tests.support.teller import simulate_transfers_sequentially
from tillhouse.catalog import all_jobs
from tillhouse.quality import cleansing
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import MERGE_WIDTH, TableStore
from tillhouse.specs import load_spec_sql

JOBS = all_jobs()


def test_each_task_reads_less_than_half_of_hot_key_rows(tmp_path):
    job_names = [
        "account_status_guard",
        "anomaly_features",
        "audit_run_health",
        "constraint_violations",
        "executive_kpi",
        "fact_customer_asof_join",
        "fact_transaction_incremental_load",
        "fraud_ring_groups",
        "stream_risk_scoring",
        "transfer_legs",
    ]
    max_task_rows = run_in_subprocess(largest_tasks, str(tmp_path), job_names)
    assert {
        name: max_task_rows[name]
        for name in job_names
        if not 0 < max_task_rows[name] < ROW_COUNT / 6
    } == {}


def run_logged(folder, data_dir, settings, options):
    """Run jobs concurrently with per-job options. Return each job's rows and the metrics for all tasks."""
    spark = create_event_log_session(folder, settings)

    def run_job(name):
        spark.sparkContext.setLocalProperty("job_name", name)
        return name, collect_tuples(JOBS[name](spark, data_dir, **options[name]))

    return dict(map_concurrently(spark, run_job, options)), list(
        stop_and_read_task_metrics(spark, folder)
    )


def test_large_connected_component_with_low_balances_settles_correctly_in_small_tasks(
    tmp_path,
):
    rng = random.Random(5)

    def make_random_request(request_id):
        sender, receiver = (
            0 if rng.random() < 1 / 3 else rng.randrange(1, 60) for _ in range(2)
        )
        request_type = (
            "Transfer"
            if request_id % 2
            else rng.choice(["Deposit", "Payment", "Payment"])
        )
        amount = rng.randrange(1, 60)
        return tables.make_request(
            request_id,
            request_type,
            account_id=sender,
            related_account_id=receiver,
            amount=amount,
        )

    accounts = [tables.account(account_id, balance=40) for account_id in range(60)]
    data_dir = tables.write_bank(
        tmp_path / "bank",
        accounts=accounts,
        service_requests=list(map(make_random_request, range(4000))),
    )
    options = {"post_requests": {}, "transfer_settlement": {}}
    results, tasks = run_in_subprocess(
        run_logged, str(tmp_path), data_dir, SMALL_CLUSTER_CONFIG, options
    )
    assert (
        results["transfer_settlement"] == simulate_transfers_sequentially(data_dir)[0]
    )
    assert results["post_requests"] == sorted(
        run_sql(data_dir, load_spec_sql("post_requests"))[1]
    )
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for _, metrics in tasks
        )
        < 1000
    )


def test_model_jobs_scan_transactions_at_most_twice(tmp_path, sample_dir):
    options = {
        "model_suite_run": {"trees": 2},
        "fraud_model_challenger": {},
        "anomaly_features": {},
    }
    _, tasks = run_in_subprocess(
        run_logged,
        str(tmp_path),
        sample_dir,
        {"spark.sql.shuffle.partitions": "4"},
        options,
    )
    row_count = len(tables.read_rows(sample_dir, "bank_transactions"))
    scans = Counter(
        properties["job_name"]
        for properties, metrics in tasks
        if metrics["Input Metrics"]["Records Read"] == row_count
        and properties["reads_parquet"]
    )
    assert (
        scans["model_suite_run"] == scans["fraud_model_challenger"] == 1
        and 0 < scans["anomaly_features"] <= 2
    )


def test_micro_batch_io_does_not_grow_with_stream_history(spark, tmp_path):
    num_batches, batch_size = 32, 200
    tables.append_file(
        tmp_path, "accounts", [tables.account(i, customer_id=i) for i in range(10)]
    )
    for batch_id in range(num_batches):
        ts = datetime(2026, 1, 1) + timedelta(hours=20 * batch_id)
        txn_ids = [*range(batch_id * batch_size, (batch_id + 1) * batch_size), 0]
        feed_rows = [
            tables.make_feed_row(
                batch_id * 1000 + i,
                str(txn_id),
                "9000",
                str(ts),
                account_id=txn_id % 10,
                received_at=ts,
            )
            for i, txn_id in enumerate(txn_ids)
        ]
        tables.append_file(tmp_path, "transaction_feed", feed_rows)
    job_names = ("stream_fact_ingest", "stream_velocity_alerts")
    options = {
        name: {"files_per_batch": 1, "store_dir": f"{tmp_path}/{name}"}
        for name in job_names
    }
    settings = {"spark.sql.shuffle.partitions": "2"}
    results, tasks = run_in_subprocess(
        run_logged, str(tmp_path), str(tmp_path), settings, options
    )
    assert [len(results[name]) for name in job_names] == [
        num_batches * batch_size,
        num_batches * 10 * 4,
    ]

    batch_io = Counter()
    for properties, metrics in tasks:
        task_io = (
            metrics["Input Metrics"]["Records Read"]
            + metrics["Output Metrics"]["Records Written"]
        )
        batch_io[
            properties.get("job_name"), properties.get("streaming.sql.batchId")
        ] += task_io
    for name in job_names:
        early_io, late_io = (
            median(batch_io[name, str(batch_id)] for batch_id in batch_ids)
            for batch_ids in (range(1, 7), range(25, 31))
        )
        assert 0 < late_io <= 1.2 * early_io
    files = (
        TableStore(spark, f"{tmp_path}/stream_fact_ingest")
        .read("fact_feed_transaction")
        .inputFiles()
    )
    assert len({Path(uri).parent for uri in files}) <= MERGE_WIDTH


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("fraud_structuring", "GreaterThanOrEqual(amount,9000.00)"),
        ("top_customers", "In(transaction_type, [Deposit,Transfer])"),
        ("branch_running_total", "GreaterThanOrEqual(transaction_date"),
        ("dashboard_period_comparison", "LessThan(transaction_date"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    assert pushed in get_physical_plan(JOBS[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "executive_kpi",
        "customer_360",
        "fraud_risk_score",
        "cohort_retention",
        "dashboard_volume_mix",
    ],
)
def test_reports_scan_transactions_once_and_prune_text_columns(spark, sample_dir, name):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert plan.count("bank_transactions.parquet") == 1
    assert not re.search("description|transaction_id|CartesianProduct|NestedLoop", plan)


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        cleansing.clean(BankTables(spark, sample_dir)["transaction_feed"])
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)
