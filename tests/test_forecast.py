"""Tests for Holt-Winters smoothing on synthetic series and for the forecast jobs on historical data."""

import numpy as np
import pytest

from tests.support import tables
from tests.support.compare import assert_matches_sql, collect_tuples
from tillhouse.dashboard.jobs import dashboard_volume_forecast
from tillhouse.models.jobs import (
    branch_forecast_backtest,
    branch_revenue_forecast,
    branch_revenue_naive_forecast,
)
from tillhouse.models.smoothing import holt_winters
from tillhouse.specs import expand_placeholders

MONTHS = np.arange(72)
TREND_AND_SEASON = 1000 + 8 * MONTHS + 120 * np.sin(MONTHS * np.pi / 6)


def write_single_branch_bank(output_dir, month_offsets):
    transactions = [
        tables.transaction(n, 100 + 10 * n, f"{2023 + n // 12}-{n % 12 + 1:02d}-15")
        for n in month_offsets
    ]
    parent_tables = {
        "branches": [tables.branch(1)],
        "customers": [tables.customer(1)],
        "accounts": [tables.account(1)],
    }
    return tables.write_bank(
        output_dir, bank_transactions=transactions, **parent_tables
    )


def beats_seasonal_naive(monthly_values):
    actual, predicted = np.array(
        [row for row in monthly_values if row[0] is not None], dtype=float
    ).T
    return (
        np.square(actual - predicted)[12:].sum()
        <= np.square(actual[12:] - actual[:-12]).sum()
    )


@pytest.mark.parametrize("known", [18, 60])
def test_noiseless_trend_and_seasonality_are_forecast_exactly(known):
    assert holt_winters(TREND_AND_SEASON[:known], 12, 12) == pytest.approx(
        TREND_AND_SEASON[: known + 12]
    )


def test_holdout_error_is_below_noise_level():
    noisy_series = TREND_AND_SEASON + np.random.default_rng(1).normal(
        0, 25, len(MONTHS)
    )
    assert (
        np.abs(holt_winters(noisy_series[:60], 12, 12) - TREND_AND_SEASON)[60:].mean()
        < 25
    )


def test_forecast_adapts_to_level_shift():
    shifted_series = TREND_AND_SEASON + 900 * (MONTHS >= 40)
    assert holt_winters(shifted_series[:60], 12, 12)[60] == pytest.approx(
        shifted_series[60], rel=0.03
    )


def test_constant_and_very_long_series_give_finite_forecasts():
    assert set(holt_winters(np.full(30, 7.0), 12, 12)) == {7}
    assert np.isfinite(
        holt_winters(np.random.default_rng(2).lognormal(10, 2, 3000), 12, 12)
    ).all()


def test_branch_forecasts_preserve_history_and_beat_seasonal_naive(spark, any_dir):
    forecast_df = branch_revenue_forecast(spark, any_dir)
    history_query = expand_placeholders(
        "SELECT branch_id, month_start, revenue FROM ${branch_revenue_series} WHERE series_months >= 6"
    )
    history_df = forecast_df.dropna(subset="revenue")
    assert_matches_sql(
        history_df.select("branch_id", "month_start", "revenue"), any_dir, history_query
    )

    rows = collect_tuples(
        forecast_df, "branch_id", "month_start", "revenue", "predicted"
    )
    for branch_id in {row[0] for row in rows}:
        monthly_values = [row[2:] for row in rows if row[0] == branch_id]
        assert [
            revenue is None and np.isfinite(predicted)
            for revenue, predicted in monthly_values[-13:]
        ] == [False] + [True] * 12
        assert len(monthly_values) < 36 + 12 or beats_seasonal_naive(monthly_values)


@pytest.mark.parametrize(
    ("months", "methods"),
    [(5, set()), (6, {"naive"}), (17, {"naive"}), (18, {"holt_winters"})],
)
def test_forecast_method_depends_on_history_length(spark, tmp_path, months, methods):
    data_dir = write_single_branch_bank(tmp_path, range(months))
    predictions_df = branch_revenue_forecast(spark, data_dir).dropna(subset="predicted")
    rows = collect_tuples(predictions_df, "month_start", "predicted", "forecast_method")
    assert {method for *_, method in rows} == methods
    if methods == {"naive"}:
        naive_df = branch_revenue_naive_forecast(spark, data_dir)
        assert [row[:2] for row in rows] == collect_tuples(
            naive_df, "month_start", "revenue_forecast"
        )


def test_volume_forecast_beats_seasonal_naive(spark, sample_dir):
    rows = collect_tuples(dashboard_volume_forecast(spark, sample_dir))
    assert [row_type for _, row_type, *_ in rows] == ["History"] * (len(rows) - 12) + [
        "Forecast"
    ] * 12
    assert beats_seasonal_naive([row[2:] for row in rows])


def test_volume_forecast_requires_three_active_months_and_fills_gaps(spark, tmp_path):
    assert dashboard_volume_forecast(
        spark, write_single_branch_bank(tmp_path / "two", [0, 5])
    ).isEmpty()
    rows = collect_tuples(
        dashboard_volume_forecast(
            spark, write_single_branch_bank(tmp_path / "three", [0, 2, 3])
        )
    )
    assert [volume for _, _, volume, _ in rows] == [100, 100, 120, 130] + [None] * 12


def test_backtest_measures_errors_on_holdout_year(spark, tmp_path):
    assert branch_forecast_backtest(
        spark, write_single_branch_bank(tmp_path / "short", range(29))
    ).isEmpty()
    result = branch_forecast_backtest(
        spark, write_single_branch_bank(tmp_path / "long", range(30))
    ).first()
    assert (result.mean_revenue, result.last_year_error, result.best_method) == (
        335,
        120,
        "holt_winters",
    )
    assert result.holt_winters_error == pytest.approx(0, abs=1e-6)
    assert result.naive_error == pytest.approx(335 - (215 + 6.5 * 150 / 18))
