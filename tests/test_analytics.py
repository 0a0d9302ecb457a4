"""Test analytics reports: hand-computed cases, report options and error bounds of approximate results."""

import random
from datetime import date
from decimal import Decimal
from statistics import stdev

import numpy as np
import pytest

from tests.support import tables
from tests.support.compare import run_sql, collect_tuples
from tillhouse.analytics import branches, customers, executive, fraud, jobs
from tillhouse.analytics.facts import Facts
from tillhouse.domain import REPORTING_DATE
from tillhouse.functions.calendar import age_group_by_days, age_group_by_year
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.specs import expand_placeholders


@pytest.fixture
def facts_of(spark):
    """Return a factory that builds Facts from (amount, timestamp) pairs for customer 1 at branch 1."""

    def build_facts(*transactions):
        rows = [
            tables.transaction(txn_id, *txn) for txn_id, txn in enumerate(transactions)
        ]
        accounts_df = tables.make_df(spark, "accounts", [tables.account(1)])
        return Facts(tables.make_df(spark, "bank_transactions", rows), accounts_df)

    return build_facts


@pytest.fixture
def one_customer(spark):
    return tables.make_df(spark, "customers", [tables.customer(1)])


def test_day_and_year_based_age_groups_differ_at_boundaries(spark):
    births_df = create_small_dataframe(
        spark,
        [(age, date(2025 - age, 6, 1)) for age in (20, 24, 35, 50, 70)],
        "age int, born date",
    )
    age_groups_df = births_df.select(
        "age",
        age_group_by_days("born", REPORTING_DATE),
        age_group_by_year("born", REPORTING_DATE),
    )
    assert collect_tuples(age_groups_df) == [
        (20, "18-24", "18-24"),
        (24, "25-35", "18-24"),
        (35, "36-50", "25-35"),
        (50, "51+", "36-50"),
        (70, "51+", "51+"),
    ]


def test_cohort_retention_starts_at_first_transaction_and_includes_inactive_months(
    facts_of,
):
    retention_df = customers.cohort_retention(
        facts_of((1, "2022-11-30"), (1, "2023-01-01"))
    )
    cohort_month = date(2022, 11, 1)
    expected = [(cohort_month, 0, 100), (cohort_month, 1, 0), (cohort_month, 2, 100)]
    assert (
        collect_tuples(retention_df, "cohort_month", "months_since", "retention_pct")
        == expected
    )


@pytest.mark.parametrize(
    ("by_calendar", "earlier"), [(False, (20, None)), (True, (None, 10))]
)
def test_monthly_trend_lags_by_rows_or_calendar_months(facts_of, by_calendar, earlier):
    facts = facts_of((10, "2024-01-09"), (20, "2024-02-09"), (30, "2025-01-09"))
    latest_df = executive.monthly_trend(facts, by_calendar=by_calendar).where(
        "txn_year = 2025"
    )
    assert collect_tuples(latest_df, "prev_month_volume", "prev_year_volume") == [
        earlier
    ]


@pytest.mark.parametrize(("by_calendar", "mean"), [(False, 340), (True, 10)])
def test_rolling_baseline_uses_active_or_calendar_days(
    spark, facts_of, by_calendar, mean
):
    facts = facts_of(
        (1000, "2025-01-01"), (9, "2025-06-01"), (11, "2025-06-02"), (99, "2025-06-03")
    )
    branches_df = tables.make_df(spark, "branches", [tables.branch(1)])
    anomalies_df = branches.detect_daily_anomalies(
        facts, branches_df, by_calendar=by_calendar
    )
    assert collect_tuples(anomalies_df.where("daily_volume = 99"), "rolling_mean") == [
        (mean,)
    ]


@pytest.mark.parametrize(
    ("recent", "baseline_days", "change"),
    [(900, None, "Surge"), (91, None, "Normal"), (90, None, "Drop"), (90, 60, "Surge")],
)
def test_behavior_shift_classification_at_thresholds(
    facts_of, one_customer, recent, baseline_days, change
):
    facts = facts_of((10, "2025-11-30 23:59:59"), (recent, "2025-12-01"))
    shift_df = customers.measure_behavior_shift(
        facts, one_customer, REPORTING_DATE, baseline_days=baseline_days
    )
    assert collect_tuples(shift_df, "behavior_change") == [(change,)]


def test_structuring_requires_three_near_threshold_transactions_on_same_day(
    facts_of, one_customer
):
    split_deposits = [
        (9000, "2025-03-03 09:00"),
        (9500, "2025-03-03 12:00"),
        (9999, "2025-03-03 23:59"),
    ]
    facts = facts_of(
        *split_deposits,
        (9500, "2025-03-04"),
        (9500, "2025-03-04"),
        ("9999.50", "2025-03-04"),
    )
    assert collect_tuples(
        fraud.detect_structuring(facts, one_customer), "txn_day", "near_volume"
    ) == [(date(2025, 3, 3), 28_499)]


def test_known_patterns_match_split_deposits_bursts_and_rings(spark):
    def make_transfer(transaction_id, sender_id, receiver_id):
        account_ids = {"account_id": sender_id, "related_account_id": receiver_id}
        return tables.transaction(
            transaction_id, 20_000, transaction_type="Transfer", **account_ids
        )

    transactions = [
        *(
            tables.transaction(f"split{n}", 9500, f"2025-01-01 0{n}:00")
            for n in range(3)
        ),
        *(
            tables.transaction(f"burst{n}", 11_000, f"2025-02-01 10:0{n}")
            for n in range(5)
        ),
        *(tables.transaction(f"plain{n}", 10, f"2025-01-01 10:0{n}") for n in range(5)),
        *(
            make_transfer("ring0", 2, 3),
            make_transfer("ring1", 3, 4),
            make_transfer("plain pair", 5, 6),
        ),
    ]
    accounts_df = tables.make_df(
        spark, "accounts", [tables.account(n, customer_id=n) for n in range(1, 7)]
    )
    matches_df = fraud.match_known_patterns(
        Facts(tables.make_df(spark, "bank_transactions", transactions), accounts_df)
    )
    assert collect_tuples(matches_df) == sorted(
        (row["transaction_id"],)
        for row in transactions
        if "plain" not in row["transaction_id"]
    )


def test_sketches_estimate_active_customers_and_accounts_within_tolerance(
    spark, large_sample_dir, store_dir, stored
):
    query = """
        WITH by_state AS (SELECT *, unnest([branch_state, '*']) AS state FROM ${booked_facts})
        SELECT state, period, count(*), count(DISTINCT customer_id), count(DISTINCT account_id)
        FROM (SELECT *, unnest([strftime(txn_day, '%Y-%m'), strftime(txn_day, '%Y'), '*']) AS period FROM by_state)
        GROUP BY ALL
    """
    exact = sorted(run_sql(large_sample_dir, expand_placeholders(query))[1])
    estimated = collect_tuples(
        jobs.approx_active_customers(spark, large_sample_dir, store_dir=store_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert np.array([row[3:] for row in estimated]) == pytest.approx(
        np.array([row[3:] for row in exact]), rel=0.05
    )
    assert stored("activity_sketches").count() == sum(
        state != "*" and "-" in period for state, period, *_ in exact
    )


def test_approx_cut_point_rank_error_is_within_half_a_percent(spark, any_dir):
    _, rfm_rows = run_sql(
        any_dir,
        expand_placeholders(
            "SELECT recency_days, frequency, monetary::DOUBLE FROM ${rfm_segments}"
        ),
    )
    cut_points = collect_tuples(jobs.approx_rfm_cut_points(spark, any_dir))
    assert len(cut_points) == (27 if rfm_rows else 0)
    for measure, percentile, customer_count, cut_point in cut_points:
        values = np.array(rfm_rows)[
            :, ["recency", "frequency", "monetary"].index(measure)
        ]
        assert customer_count == len(values)
        assert (values < cut_point).sum() <= (percentile + 0.5) / 100 * len(values) + 1
        assert (values <= cut_point).sum() >= (percentile - 0.5) / 100 * len(values) - 1


@pytest.mark.parametrize(
    "usual", ["9000000000000000", "-9999999999999999.99", "9999999.99", "0"]
)
def test_detects_outlier_across_amount_magnitudes(spark, tmp_path, usual):
    transactions = [
        tables.transaction(n, Decimal(usual) + (1000 if n == 39 else 0))
        for n in range(40)
    ]
    parent_tables = {
        "customers": [tables.customer(1)],
        "branches": [tables.branch(1)],
        "accounts": [tables.account(1)],
    }
    data_dir = tables.write_bank(
        tmp_path, bank_transactions=transactions, **parent_tables
    )
    outliers = collect_tuples(
        jobs.fraud_amount_outliers(spark, data_dir), "transaction_id", "z_score"
    )
    assert outliers == [("39", pytest.approx(39 / 40**0.5, rel=1e-12))]


def test_stddev_is_accurate_across_amount_magnitudes(spark):
    rng = random.Random(1)
    groups = [
        [Decimal(center + rng.randint(-spread, spread)).scaleb(-2) for _ in range(50)]
        for center in (0, 10**9, -(10**9), 8 * 10**17)
        for spread in (1, 10**5, 10**17)
    ]
    rows = [
        (n, n, 1, date(2025, 1, 1), amount)
        for n, amounts in enumerate(groups)
        for amount in amounts
    ]
    schema = "account_id long, customer_id long, branch_id long, transaction_date date, amount decimal(18,2)"
    actual = collect_tuples(
        Facts(create_small_dataframe(spark, rows, schema)).amount_profiles(),
        "customer_id",
        "std_ticket",
    )
    assert [std_ticket for _, std_ticket in actual] == pytest.approx(
        [float(stdev(group)) for group in groups], rel=1e-12
    )
