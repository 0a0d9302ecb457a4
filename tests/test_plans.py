"""Tests for multi-step pipelines: output tables, run logs and failure recovery."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import tables
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.faults import stopping_after_writing
from tillhouse.plans import audit, jobs, views
from tillhouse.plans.lake import Lake
from tillhouse.plans.runlog import RunLog, read_step_log
from tillhouse.plans.zones import LAKE_SOURCES, read_star
from tillhouse.sources.csv import write_csv
from tillhouse.sources.folders import BankTables
from tillhouse.sources.schemas import MissingColumnsError
from tillhouse.sources.store import TableStore
from tillhouse.specs import load_spec_sql
from tillhouse.warehouse.jobs import dim_customer_scd2_merge
from tillhouse.warehouse.star import read_transaction_facts


@pytest.fixture(scope="module")
def csv_dir(spark, sample_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name, source in LAKE_SOURCES.items():
        write_csv(BankTables(spark, sample_dir)[source], f"{folder}/{name}.csv")
    return str(folder)


def collect_finished_steps(spark, store_dir):
    return (
        read_step_log(spark, store_dir)
        .where(F.col("status") != "RUNNING")
        .orderBy("log_id")
        .collect()
    )


def test_bronze_ingests_raw_strings_with_lineage_and_skips_missing_sources(
    spark, tmp_path, store_dir, caplog
):
    (tmp_path / "branches.csv").write_text(
        'branch_id,branch_name,address,city,state,zip_code\n1,"A, B",,NULL,N,007\n'
    )
    for _ in range(2):
        assert collect_tuples(
            jobs.bronze_ingest(spark, str(tmp_path), store_dir=store_dir)
        ) == [("branches", 1, 1, 12)]
    bronze_row = Lake(spark, store_dir).bronze.read("branches").first()
    assert (bronze_row.branch_name, bronze_row.city, bronze_row.zip_code) == (
        "A, B",
        "NULL",
        "007",
    )
    assert bronze_row["_source_file"].endswith("branches.csv")
    assert bronze_row["_ingested_at"] is not None
    assert "Skipping loans" in caplog.text


def test_zone_failure_is_logged_and_blocks_downstream_zones(spark, tmp_path, store_dir):
    (tmp_path / "branches.csv").write_text("branch_id\n1\n")
    with pytest.raises(MissingColumnsError):
        jobs.medallion_refresh(spark, str(tmp_path), store_dir=store_dir)
    (step,) = collect_finished_steps(spark, store_dir)
    assert (step.step_name, step.status) == ("bronze", "FAILED")
    assert "branch_name" in step.error_message
    assert collect_tuples(jobs.audit_run_health(spark, store_dir), "list_name") == [
        ("failed",),
        ("latest",),
    ]


def test_silver_treats_missing_tables_as_empty_but_requires_amount_column(
    spark, tmp_path
):
    tables.append_file(
        tmp_path / "alone", "transaction_feed", [tables.make_feed_row(1, "a")]
    )
    assert collect_tuples(
        jobs.silver_transform(spark, f"{tmp_path}/alone"), "transaction_id"
    ) == [("a",)]

    feed_df = BankTables(spark, f"{tmp_path}/alone")["transaction_feed"]
    feed_df.drop("amount").write.parquet(f"{tmp_path}/cut/transaction_feed.parquet")
    with pytest.raises(MissingColumnsError, match="amount"):
        jobs.silver_transform(spark, f"{tmp_path}/cut")


@pytest.mark.parametrize(
    "feed", [[], [tables.make_feed_row(2, "b", "N/A")]], ids=["empty", "all broken"]
)
def test_feed_without_valid_rows_returns_empty_and_preserves_existing_rows(
    spark, tmp_path, store_dir, feed
):
    valid_dir = tables.write_bank(
        tmp_path / "sound", transaction_feed=[tables.make_feed_row(1, "a")]
    )
    jobs.silver_transform(spark, valid_dir, store_dir=store_dir)
    later_dir = tables.write_bank(tmp_path / "later", transaction_feed=feed)
    assert jobs.silver_transform(spark, later_dir, store_dir=store_dir).isEmpty()
    assert collect_tuples(
        Lake(spark, store_dir).silver.read("transactions"), "transaction_id"
    ) == [("a",)]


def test_source_exports_are_ingested_with_lineage_and_cleansed(
    spark, tmp_path, store_dir
):
    # The ragged records are synthetic test data.
    files = {
        "day 1+.csv": "TransactionID,AccountID,TransactionType,Amount,TransactionDate,Description,RelatedAccountID\r\n"
        'a,1,Deposit,5,2026-01-05 10:00:00,"x\r\ny\nz",\r\n'
        'b,1,Deposit,6,2026-01-05 10:00:00,,2,"one, ""more""",\r\n'
        "c,1\r\n",
        "day2.csv": "Amount,TransactionID,AccountID,TransactionType,TransactionDate,RelatedAccountID,Description\n"
        "7,a,1,Deposit,2026-01-06 10:00:00,,resent\n",
    }
    (tmp_path / "transactions.csv").mkdir()
    for name, text in files.items():
        (tmp_path / "transactions.csv" / name).write_bytes(text.encode())

    records_df = jobs.source_export_ingest(spark, str(tmp_path), store_dir=store_dir)
    assert collect_tuples(
        records_df,
        "source_file",
        "record_no",
        "amount",
        "description",
        "is_ragged",
        "surplus_fields",
    ) == [
        ("day 1+.csv", 1, "5", "x\r\ny\nz", False, []),
        ("day 1+.csv", 2, "6", None, True, ['one, "more"', None]),
        ("day 1+.csv", 3, None, None, True, []),
        ("day2.csv", 1, "7", "resent", False, []),
    ]
    assert collect_finished_steps(spark, store_dir)[0].issue_count == 2
    jobs.medallion_refresh(spark, str(tmp_path), store_dir=store_dir, only=["silver"])
    lake = Lake(spark, store_dir)
    assert ("c,1",) in collect_tuples(
        lake.bronze.read("transactions"), "_ragged.raw_text"
    )
    assert collect_tuples(lake.silver.read("transactions"), "landing_id", "amount") == [
        (1, 5),
        (2, 6),
    ]


def test_quality_gate_blocks_invalid_batch_from_gold(spark, tmp_path, store_dir):
    parent_tables = {
        "customers": [tables.customer(1)],
        "branches": [tables.branch(1)],
        "accounts": [tables.account(1)],
    }

    def promote(batch_name, *feed_rows, **thresholds):
        bank = BankTables(
            spark,
            tables.write_bank(
                tmp_path / batch_name, transaction_feed=feed_rows, **parent_tables
            ),
        )
        for name, source in LAKE_SOURCES.items():
            write_csv(bank[source], f"{tmp_path}/{batch_name}/{name}.csv")
        report_df = jobs.gated_lake_promotion(
            spark, f"{tmp_path}/{batch_name}", store_dir=store_dir, **thresholds
        )
        return [(row.status, row.stored_rows) for row in report_df.collect()]

    valid_row = tables.make_feed_row(1, "a")
    orphan_row = tables.make_feed_row(2, "b", account_id=404)
    zero_amount_row = tables.make_feed_row(3, "c", "0")
    assert promote("good", valid_row) == [("PASSED", 1)] * 3
    assert promote("orphan", valid_row, orphan_row) == [
        ("PASSED", 2),
        ("BLOCKED", 2),
        ("SKIPPED", 1),
    ]
    assert promote("zero", valid_row, zero_amount_row, min_silver=85) == [
        ("PASSED", 2),
        ("PASSED", 2),
        ("BLOCKED", 1),
    ]
    assert collect_tuples(read_star(Lake(spark, store_dir).gold), "transaction_id") == [
        ("a",)
    ]
    logged_steps = [
        (step.status, step.dq_score)
        for step in collect_finished_steps(spark, store_dir)[3:6]
    ]
    assert logged_steps == [("SUCCESS", 80), ("FAILED", 80), ("SKIPPED", None)]


def test_medallion_refresh_resumes_after_failure_and_completes_star_schema(
    spark, csv_dir, sample_dir, store_dir
):
    with stopping_after_writing("fact_transaction"):
        jobs.medallion_refresh(spark, csv_dir, store_dir=store_dir)
    assert not Lake(spark, store_dir).gold.has("dim_customer")

    jobs.medallion_refresh(spark, csv_dir, store_dir=store_dir, only=["gold"])
    gold = Lake(spark, store_dir).gold
    assert_matches_sql(read_star(gold), sample_dir, load_spec_sql("gold_star_build"))
    for dimension in ("branch", "customer", "account"):
        keys = [
            key
            for (key,) in collect_tuples(
                gold.read(f"dim_{dimension}"), f"{dimension}_key"
            )
        ]
        assert keys == list(range(1, len(keys) + 1))
    assert collect_tuples(
        gold.read("dim_customer").select("is_current", "expiration_date").distinct()
    ) == [(True, None)]

    bronze, silver, failed, rerun = collect_finished_steps(spark, store_dir)
    assert [step.status for step in (bronze, silver, failed, rerun)] == [
        "SUCCESS",
        "SUCCESS",
        "FAILED",
        "SUCCESS",
    ]
    assert bronze.rows_processed == silver.rows_in > silver.rows_processed
    assert silver.dq_score > 0 and silver.issue_count > 0
    assert rerun.run_id != failed.run_id == bronze.run_id


def test_gold_build_without_branches_returns_empty_and_preserves_existing_star_schema(
    spark, tmp_path, store_dir
):
    sources = {
        "customers": [tables.customer(1)],
        "accounts": [tables.account(1)],
        "transaction_feed": [tables.make_feed_row(1, "a")],
    }
    complete_dir = tables.write_bank(
        tmp_path / "whole", branches=[tables.branch(1)], **sources
    )
    assert jobs.gold_star_build(spark, complete_dir, store_dir=store_dir).count() == 1
    assert jobs.gold_star_build(
        spark, tables.write_bank(tmp_path / "cut", **sources), store_dir=store_dir
    ).isEmpty()
    assert read_star(Lake(spark, store_dir).gold).count() == 1


def test_bulk_load_quarantines_rows_with_reasons_and_cascades_rejections(
    spark, tmp_path, store_dir, stored, caplog
):
    sources = {
        "branches": [tables.branch(1)],
        "customers": [
            tables.customer(1, email="same@example.com", phone=None),
            tables.customer(2, email="same@example.com"),
            tables.customer(3, email="same@example.com"),
        ],
        "accounts": [
            tables.account(1, customer_id=2),
            tables.account(2, customer_id=3),
        ],
        "bank_transactions": [
            tables.transaction("sound"),
            tables.transaction("zero", 0, account_id=2),
            tables.transaction("to a reject", related_account_id=2),
        ],
    }
    for name, rows in sources.items():
        tables.append_file(tmp_path, name, rows)
    summary_df = jobs.source_bulk_load(spark, str(tmp_path), store_dir=store_dir)

    assert ("bank_transactions", 1, 1, 1) in collect_tuples(summary_df)
    assert collect_tuples(stored("bank_transactions"), "transaction_id") == [("sound",)]
    rejected = collect_tuples(stored("customers_quarantine"), "customer_id", "reason")
    assert rejected == [(1, "missing_phone"), (3, "email_unique")]
    assert collect_tuples(
        stored("bank_transactions_quarantine"), "verdict", "reason"
    ) == [
        ("invalid", "amount_positive"),
        ("orphaned", "fk_related_account_id"),
    ]
    assert "Skipping loans" in caplog.text


def test_failed_refresh_is_audited_and_rerun_is_idempotent(
    spark, awkward_dir, store_dir, stored
):
    with stopping_after_writing("agg_branch_monthly"):
        jobs.warehouse_refresh(spark, awkward_dir, store_dir=store_dir)
    keys = collect_tuples(stored("dim_account"), "account_id", "account_key")
    (failed,) = [
        step
        for step in collect_finished_steps(spark, store_dir)
        if step.status == "FAILED"
    ]
    assert (failed.step_name, failed.error_message) == (
        "agg_branch_monthly",
        "RuntimeError: made-up power cut",
    )

    jobs.warehouse_refresh(spark, awkward_dir, store_dir=store_dir)
    assert [
        step.rows_processed for step in collect_finished_steps(spark, store_dir)[-7:-2]
    ] == [0] * 5
    assert collect_tuples(stored("dim_account"), "account_id", "account_key") == keys
    assert_matches_sql(
        stored("agg_branch_monthly"),
        awkward_dir,
        load_spec_sql("agg_branch_monthly_refresh"),
    )


def test_published_views_replace_existing_views_and_match_sql_specs(spark, awkward_dir):
    spark.range(1).createOrReplaceTempView("churn_risk")
    for (name,) in collect_tuples(
        jobs.semantic_layer_publish(spark, awkward_dir), "view_name"
    ):
        assert_matches_sql(spark.table(name), awkward_dir, load_spec_sql(name))


def test_views_persist_and_stay_correct_after_account_reassignment_and_late_updates(
    spark, tmp_path, store_dir, stored
):
    parent_tables = {
        "customers": [tables.customer(1), tables.customer(2)],
        "branches": [tables.branch(1), tables.branch(2)],
    }
    transactions = [tables.transaction(i, account_id=i % 2) for i in range(4)]
    first_dir = tables.write_bank(
        tmp_path / "first",
        accounts=[tables.account(0), tables.account(1)],
        bank_transactions=transactions[:2],
        customer_changes=[
            tables.make_customer_change(1, 1, "2023-07-21", state="South")
        ],
        **parent_tables,
    )
    second_dir = tables.write_bank(
        tmp_path / "second",
        accounts=[tables.account(0, customer_id=2), tables.account(1, branch_id=2)],
        bank_transactions=transactions,
        customer_changes=[tables.make_customer_change(2, 1, "2023-07-21 09:00")],
        **parent_tables,
    )
    for job, data_dir in [
        (dim_customer_scd2_merge, first_dir),
        (jobs.semantic_layer_publish, first_dir),
        (dim_customer_scd2_merge, second_dir),
        (jobs.warehouse_refresh, second_dir),
    ]:
        job(spark, data_dir, store_dir=store_dir)
    assert (
        read_transaction_facts(TableStore(spark, store_dir))
        .rows()
        .join(stored("dim_customer"), "customer_key")
        .count()
        == 4
    )

    new_session = spark.newSession()
    files_before = set(tmp_path.rglob("*"))
    assert jobs.semantic_layer_open(new_session, store_dir).count() == 14
    for read_view in (spark.table, new_session.table):
        assert collect_tuples(
            read_view("executive_kpi"),
            "txn_count",
            "active_accounts",
            "active_customers",
        ) == [(4, 2, 2)]
        assert collect_tuples(
            read_view("branch_performance"), "txn_count", "unique_accounts"
        ) == [(1, 1), (3, 2)]
        assert collect_tuples(
            read_view("customer_360"), "txn_count", "distinct_accounts"
        ) == [(1, 1), (3, 2)]
    assert set(tmp_path.rglob("*")) == files_before


def test_view_failure_does_not_block_other_views(spark, store_dir):
    view_builders = {
        "broken": lambda: spark.sql("SELECT raise_error('made up')"),
        "sound": lambda: spark.range(3),
    }
    with pytest.raises(ExceptionGroup, match="1 of 2 views"):
        views.publish_views(spark, view_builders, RunLog(spark, store_dir, "views"))
    assert {
        (step.step_name, step.status, step.rows_processed)
        for step in collect_finished_steps(spark, store_dir)
    } == {
        ("broken", "FAILED", None),
        ("sound", "SUCCESS", 3),
    }


def test_later_log_events_close_running_attempts_in_place(spark, store_dir):
    def make_log_df(*events):
        rows = [
            dict(
                zip(("log_id", "step_name", "status", "logged_at"), event, strict=True)
            )
            for event in events
        ]
        return tables.make_df(
            spark,
            "etl_step_log",
            [{"run_id": "r", "job_name": "j", **row} for row in rows],
        )

    store = TableStore(spark, store_dir)
    january_df = make_log_df(
        (1, "load", "RUNNING", "2025-01-31 23:59:50"),
        (2, "wait", "RUNNING", "2025-01-05"),
    )
    february_df = make_log_df(
        (3, "load", "FAILED", "2025-02-01 00:00:05"),
        (4, "load", "RUNNING", "2025-02-02"),
    )
    for batch_df in (january_df, february_df):
        audit.update_audit_table(store, batch_df)
    assert collect_tuples(
        audit.read_audit_table(store),
        "log_id",
        "status",
        "ended_at",
        "duration_seconds",
    ) == [
        (1, "FAILED", datetime(2025, 2, 1, 0, 0, 5), 15),
        (2, "RUNNING", None, None),
        (4, "RUNNING", None, None),
    ]
