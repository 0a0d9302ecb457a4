"""Tests for validation rules, data quality scores and quality gates."""

from datetime import datetime
from decimal import Decimal

import pytest

from tests.support import tables
from tests.support.compare import collect_tuples
from tillhouse.functions.parsing import parse_amount, parse_timestamp
from tillhouse.plans.runlog import read_step_log
from tillhouse.quality import drift, jobs
from tillhouse.quality.gate import QualityGateError
from tillhouse.quality.validation import (
    ValidationRules,
    get_failed_checks,
    compute_quality_score,
    run_checks,
)
from tillhouse.sources.frames import create_small_dataframe


def collect_issues(df, rules):
    return collect_tuples(
        get_failed_checks(run_checks(df, rules)),
        "column_name",
        "rule_name",
        "severity",
        "issue_count",
    )


def test_parsers_accept_only_plain_amounts_and_valid_timestamps(spark):
    # The malformed values are synthetic test data.
    texts = [
        " 12.5 ",
        "-7",
        "1,250.00",
        "1e3",
        "1.234",
        "2024-02-29 23:59:59",
        "2025-02-29 00:00:00",
        "2025-01-01",
    ]
    df = create_small_dataframe(spark, [(text,) for text in texts], "text string")
    assert collect_tuples(df.select(parse_amount("text").alias("value")).dropna()) == [
        (-7,),
        (Decimal("12.5"),),
    ]
    leap_day_timestamp = datetime(2024, 2, 29, 23, 59, 59)
    assert collect_tuples(
        df.select(parse_timestamp("text").alias("value")).dropna()
    ) == [(leap_day_timestamp,)]


def test_missing_columns_are_reported_as_one_issue_and_their_rules_are_skipped(spark):
    rules = ValidationRules(required=["id", "b", "c"], not_null=["b"], unique=["c"])
    assert collect_issues(spark.range(3), rules) == [("b,c", "schema", "critical", 2)]


def test_counts_null_duplicate_foreign_key_and_range_violations(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (1, 5), (None, -10), (None, 1000), (99, None)], "id long, v int"
    )
    rules = ValidationRules(
        not_null=["id"],
        unique=["id"],
        ranges={"v": (0, 100)},
        parents={"id": spark.range(4)},
    )
    assert collect_issues(df, rules) == [
        ("id", "fk", "critical", 3),
        ("id", "not_null", "critical", 2),
        ("id", "unique", "critical", 2),
        ("v", "range", "warning", 2),
    ]


@pytest.mark.parametrize(
    ("rows", "completeness", "score"),
    [
        ([(1, 10), (2, 20)], 100, 100),
        ([(1, 10), (2, -20)], 100, 85),
        ([(1, 10), (None, 20), (3, None)], 200 / 3, 80),
        ([], 0, 60),
    ],
)
def test_quality_score_is_weighted_and_capped_by_critical_issues(
    spark, rows, completeness, score
):
    rules = ValidationRules(
        not_null=["id", "amount"], unique=["id"], ranges={"amount": (0, 100)}
    )
    result = compute_quality_score(
        run_checks(create_small_dataframe(spark, rows, "id long, amount long"), rules)
    ).first()
    assert (result.completeness, result.score) == pytest.approx((completeness, score))


def test_quality_gate_logs_all_scores_and_blocks_zone_below_threshold(
    spark, tmp_path, store_dir
):
    feed = [
        tables.make_feed_row(1, "a"),
        tables.make_feed_row(2, "orphan", account_id=404),
    ]
    data_dir = tables.write_bank(
        tmp_path, accounts=[tables.account(1)], transaction_feed=feed
    )
    with pytest.raises(QualityGateError, match="silver scores 80.00"):
        jobs.feed_quality_gate(spark, data_dir, store_dir=store_dir, enforce=True)
    assert collect_tuples(
        read_step_log(spark, store_dir).where("status != 'RUNNING'"),
        "step_name",
        "status",
        "dq_score",
    ) == [
        ("promote_from_bronze", "SUCCESS", 80),
        ("promote_from_gold", "SKIPPED", 100),
        ("promote_from_silver", "FAILED", 80),
    ]


def test_schema_drift_is_recorded_before_raising(spark, empty_dir, store_dir, stored):
    with pytest.raises(QualityGateError, match="amount"):
        jobs.schema_drift_check(spark, empty_dir, store_dir=store_dir, enforce=True)
    fingerprint_row = stored("schema_fingerprints").first()
    assert "transaction_date" in fingerprint_row.blocking_columns
    assert fingerprint_row.ingested_at is not None


def test_schema_fingerprint_ignores_column_order_and_type_width_but_not_type_family(
    spark,
):
    baseline, reordered, retyped = (
        drift.fingerprint(create_small_dataframe(spark, [], schema_ddl).schema)
        for schema_ddl in ("a int, b string", "b string, a long", "a string, b string")
    )
    assert baseline == reordered != retyped
