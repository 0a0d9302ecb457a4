"""Tests for dashboard filters and for panels built from the stored wide table."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support.compare import assert_matches_sql, get_physical_plan, collect_tuples
from tillhouse.analytics.facts import booked_facts
from tillhouse.dashboard import base, jobs
from tillhouse.dashboard.selection import Selection
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import TableStore
from tillhouse.specs import expand_placeholders, load_spec_sql


@pytest.fixture(scope="module")
def base_dir(spark, awkward_dir, tmp_path_factory):
    incomplete_dir = str(tmp_path_factory.mktemp("incomplete"))
    output_dir = str(tmp_path_factory.mktemp("base"))
    jobs.dashboard_base_build(
        spark, incomplete_dir, fallback_dirs=[awkward_dir], store_dir=output_dir
    )
    return output_dir


def test_base_build_records_source_and_keeps_all_loans(spark, awkward_dir, base_dir):
    store = TableStore(spark, base_dir)
    assert collect_tuples(store.read("source_used"), "source") == [(awkward_dir,)]
    query = """
        SELECT loan_id, branch_name, DATE '2025-12-31' - start_date AS loan_age_days
        FROM loans LEFT JOIN branches USING (branch_id)
    """
    loans_df = store.read("wide_loans").select(
        "loan_id", "branch_name", "loan_age_days"
    )
    assert_matches_sql(loans_df, awkward_dir, query)


@pytest.mark.parametrize(
    "panel",
    [
        jobs.dashboard_period_comparison,
        jobs.dashboard_volume_mix,
        jobs.dashboard_branch_scores,
        jobs.dashboard_operations_load,
        jobs.dashboard_cohort_matrix,
        jobs.dashboard_risk_watchlist,
    ],
)
def test_panels_from_stored_base_match_spec(spark, awkward_dir, base_dir, panel):
    assert_matches_sql(
        panel(spark, awkward_dir, store_dir=base_dir),
        awkward_dir,
        load_spec_sql(panel.__name__),
    )


def test_rfm_segmentation_writes_summary(spark, awkward_dir, base_dir):
    jobs.dashboard_rfm_segments(spark, awkward_dir, store_dir=base_dir)
    assert_matches_sql(
        TableStore(spark, base_dir).read("rfm_summary"),
        awkward_dir,
        load_spec_sql("dashboard_rfm_summary"),
    )


@pytest.mark.parametrize(
    ("selection", "condition"),
    [
        (Selection(last_day=date(2025, 9, 30)), "txn_day <= DATE '2025-09-30'"),
        (Selection(first_day=date(2025, 10, 1)), "txn_day >= DATE '2025-10-01'"),
        (Selection(branch_states=["South"]), "branch_state = 'South'"),
        (Selection(account_types=["Credit"]), "account_type = 'Credit'"),
        (
            Selection(age_groups=["51+"], min_amount=Decimal(9000)),
            "group_by_days = '51+' AND amount >= 9000",
        ),
        (Selection(transaction_types=[]), "false"),
    ],
)
def test_filters_select_same_facts_from_sources_and_stored_base(
    spark, awkward_dir, base_dir, selection, condition
):
    bank = BankTables(spark, awkward_dir)
    query = expand_placeholders(
        "SELECT transaction_id FROM ${booked_facts} JOIN ${customer_ages} USING (customer_id) WHERE "
    )
    for facts in (
        booked_facts(bank),
        base.read_stored_facts(TableStore(spark, base_dir)),
    ):
        filtered_df = selection.apply(facts, bank["customers"], bank["branches"]).rows()
        assert_matches_sql(
            filtered_df.select("transaction_id"), awkward_dir, query + condition
        )


def test_date_range_prunes_year_partitions(spark, base_dir):
    facts = base.read_stored_facts(TableStore(spark, base_dir)).between(
        date(2024, 3, 1), date(2024, 3, 31)
    )
    (partition_filters,) = [
        line
        for line in get_physical_plan(facts.rows()).splitlines()
        if "PartitionFilters" in line
    ]
    assert ">= 2024" in partition_filters and "<= 2024" in partition_filters


def test_prior_period_has_same_length_as_current_period():
    march = Selection(first_day=date(2024, 3, 1), last_day=date(2024, 3, 31))
    assert march.with_prior_period().first_day == date(2024, 1, 30)
    with pytest.raises(ValueError, match="first and a last day"):
        Selection().with_prior_period()


@pytest.mark.parametrize("top", [None, 3])
def test_drilldown_groups_filtered_rows_by_arbitrary_columns(
    spark, awkward_dir, base_dir, small_tasks, top
):
    query = expand_placeholders("""
        SELECT 1 AS request_no, row_number() OVER (ORDER BY metric_value DESC, members) AS list_position, *
        FROM (
            SELECT [txn_hour::VARCHAR, is_weekend::VARCHAR, customer_id::VARCHAR] AS members, count(*) AS metric_value
            FROM ${dashboard_base_build}
            WHERE transaction_type = 'Deposit' AND customer_state IS NOT NULL AND branch_state IS NOT NULL
            GROUP BY members
        )
        ORDER BY list_position
    """)
    drilldown_kwargs = {
        "by": ["txn_hour", "is_weekend", "customer_id"],
        "metric": "Count",
        "top": top,
    }
    for store_dir in (None, base_dir):
        deposit_filter = Selection(transaction_types=["Deposit"])
        drilldown_df = jobs.dashboard_drilldown(
            spark,
            awkward_dir,
            selection=deposit_filter,
            store_dir=store_dir,
            **drilldown_kwargs,
        )
        assert_matches_sql(drilldown_df, awkward_dir, f"{query} LIMIT {top or 'ALL'}")
    with pytest.raises(ValueError, match="no column colour"):
        jobs.dashboard_drilldown(spark, awkward_dir, by=["colour"])
