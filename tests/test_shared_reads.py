"""Tests that shared scans of large tables limit repeated reads without changing results."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import tables
from tests.support.compare import get_physical_plan, collect_tuples
from tillhouse.analytics.facts import booked_facts, count_measure
from tillhouse.plans import jobs, views
from tillhouse.plans.refresh import CloseSnapshot, refresh_warehouse
from tillhouse.plans.runlog import RunLog
from tillhouse.quality import cleansing, gate, validation
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import TableStore


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Synthetic data with null keys and values, duplicate IDs, orphans and an account that changed owner and branch."""
    unchanged_accounts = [
        *[tables.account(2, account_type=None)] * 2,
        tables.account(3, customer_id=None),
        tables.account(4, branch_id=None),
    ]
    return tables.write_bank(
        tmp_path_factory.mktemp("odd"),
        branches=[tables.branch(1), tables.branch(2, state=None), tables.branch(3)],
        customers=[
            tables.customer(1),
            tables.customer(2, first_name=None),
            tables.customer(3),
        ],
        accounts_prior=[tables.account(1), *unchanged_accounts],
        accounts=[tables.account(1, customer_id=2, branch_id=2), *unchanged_accounts],
        loans=[tables.loan(1)],
        bank_transactions=[
            *[tables.transaction("twice", 9500)] * 2,
            tables.transaction("late", 7, "2025-12-20 12:00:00", transaction_type=None),
            tables.transaction("no amount", None, account_id=2),
            *(
                tables.transaction(f"stray {account_id}", account_id=account_id)
                for account_id in (3, 4, 404, None)
            ),
        ],
    )


def get_final_plan(df):
    """Execute the query and return its final adaptive physical plan."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def test_published_views_share_account_totals_and_fail_independently(
    spark, odd_dir, store_dir
):
    view_names = [
        name
        for (name,) in collect_tuples(
            jobs.semantic_layer_publish(spark, odd_dir, store_dir=store_dir),
            "view_name",
        )
    ]
    store = TableStore(spark, store_dir)
    fact_files = set(store.read("fact_transaction").inputFiles())
    views_scanning_facts = [
        name for name in view_names if fact_files & set(spark.table(name).inputFiles())
    ]
    assert views_scanning_facts == [
        "branch_daily_anomaly",
        "cohort_retention",
        "monthly_trend",
    ]

    new_session = spark.newSession()
    jobs.semantic_layer_open(new_session, store_dir)
    published = map_concurrently(
        spark, lambda name: collect_tuples(spark.table(name)), view_names
    )
    assert published == map_concurrently(
        new_session, lambda name: collect_tuples(new_session.table(name)), view_names
    )

    for uri in fact_files:
        # Simulate file corruption.
        Path(urlparse(uri).path).write_text("not Parquet")
    run_log = RunLog(spark, store_dir, "views")
    with pytest.raises(ExceptionGroup, match="13 of 14 views"):
        views.publish_views(
            spark, views.installed_views(store, share_totals=True), run_log
        )
    assert [step.step_name for step in run_log.steps if step.status != "FAILED"] == [
        "loan_portfolio"
    ]


def test_account_totals_are_reused_only_for_compatible_queries(spark, odd_dir):
    baseline = booked_facts(BankTables(spark, odd_dir))
    amount = F.col("amount")
    preaggregated = baseline.with_account_totals(
        large_count=count_measure(amount > 100)
    )
    assert not preaggregated.totals(
        "branch_id", large_count=count_measure(amount > 100)
    ).inputFiles()

    reports = [
        lambda facts: facts.totals(
            "branch_id", large_count=count_measure(amount > 100)
        ),
        lambda facts: facts.totals("branch_id", large_count=count_measure(amount > 6)),
        lambda facts: facts.totals("transaction_type"),
        lambda facts: facts.where(amount < 100).totals(),
        lambda facts: facts.with_columns(amount=-amount).totals(),
        lambda facts: facts.on_accounts(
            lambda accounts_df: accounts_df.where("branch_id = 1")
        ).totals(),
    ]
    matches = map_concurrently(
        spark,
        lambda report: collect_tuples(report(preaggregated))
        == collect_tuples(report(baseline)),
        reports,
    )
    assert matches == [True] * len(reports)


def test_three_views_in_one_query_scan_facts_once_per_snapshot(spark, odd_dir):
    result_df = jobs.lasting_views_refresh(spark, odd_dir)
    assert get_final_plan(result_df).count("Scan parquet") <= 2 * len(
        ["fact_transaction", "dim_branch", "dim_customer"]
    )
    assert [row for row in collect_tuples(result_df) if row[3]] == [
        (1, "branch_performance", 1, 6, 19000, 2, 1),
        (1, "customer_360", 1, 6, 19000, 2, None),
        (1, "executive_kpi", 0, 6, 19000, 2, 1),
        (2, "branch_performance", 1, 6, 19000, 2, 1),
        (2, "branch_performance", 2, 1, 7, 1, 1),
        (2, "customer_360", 1, 6, 19000, 2, None),
        (2, "customer_360", 2, 1, 7, 1, None),
        (2, "executive_kpi", 0, 7, 19007, 2, 2),
    ]


@pytest.mark.parametrize(
    ("moments", "days"),
    [
        (["2025-06-03 00:00:00", None, "2025-06-01 23:59:59.999999"], [1, 2, 3]),
        ([], []),
    ],
    ids=["one undated", "empty"],
)
def test_refresh_scans_full_export_twice(
    spark, odd_dir, store_dir, stored, moments, days
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    bank = BankTables(spark, odd_dir)
    export_df = tables.make_df(
        spark, "bank_transactions", [tables.transaction(ts, at=ts) for ts in moments]
    )
    export_df = export_df.mapInArrow(count_rows_read, export_df.schema)
    snapshot = CloseSnapshot(
        date(2025, 6, 30),
        bank["branches"],
        bank["customers"],
        bank["accounts"],
        export_df,
    )
    for refresh_count in (1, 2):
        refresh_warehouse(TableStore(spark, store_dir), snapshot)
        assert rows_read.value == refresh_count * 2 * len(moments)
    assert collect_tuples(stored("dim_date"), "full_date") == [
        (date(2025, 6, day),) for day in days
    ]
    assert stored("fact_transaction").count() == len(moments)


def test_quality_gate_scans_once_per_key_and_reads_each_column_at_most_once(
    spark, tmp_path
):
    # The invalid rows are synthetic test data.
    feed = [
        tables.make_feed_row(1, "a"),
        tables.make_feed_row(2, "a", "0"),
        tables.make_feed_row(3, None, "N/A", account_id=404),
        tables.make_feed_row(4, None, "-1", account_id=None),
        tables.make_feed_row(5, "b", None, account_id=404),
    ]
    accounts = [tables.account(1), tables.account(1), tables.account(None)]
    bank = BankTables(
        spark, tables.write_bank(tmp_path, transaction_feed=feed, accounts=accounts)
    )
    feed_df = cleansing.cast_feed_types(bank["transaction_feed"])

    def collect_checks(df, accounts_df):
        checks_df = validation.run_checks(df, gate.transaction_rules(accounts_df))
        return collect_tuples(
            checks_df, "column_name", "rule_name", "issue_count", "row_count"
        )

    assert collect_checks(feed_df, bank["accounts"]) == [
        ("", "schema", 0, 5),
        ("account_id", "fk", 3, None),
        ("account_id", "not_null", 1, None),
        ("amount", "not_null", 2, None),
        ("amount", "range", 2, None),
        ("transaction_id", "not_null", 2, None),
        ("transaction_id", "unique", 2, None),
    ]
    assert ("account_id", "fk", 5, None) in collect_checks(
        feed_df, bank["accounts"].limit(0)
    )
    assert [
        check[2:] for check in collect_checks(feed_df.limit(0), bank["accounts"])
    ] == [(0, 0), *[(0, None)] * 6]

    plan = get_physical_plan(
        validation.run_checks(feed_df, gate.transaction_rules(bank["accounts"]))
    )
    assert plan.count("transaction_feed.parquet") == 2
    assert "ReadSchema: struct<transaction_id:string,amount:string>" in plan
    assert plan.count("ReadSchema: struct<account_id:bigint>") == 2
