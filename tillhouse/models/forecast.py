"""Monthly forecasts for the bank and its branches.

Spark aggregates transactions to one row per series, with an array bounded by the number of calendar months.
The models are then fitted in parallel on the executors.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts
from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import total
from tillhouse.models.smoothing import holt_winters
from tillhouse.operators.series import fill_month_gaps
from tillhouse.session import repartition_across_cores

HORIZON_MONTHS = 12
SEASON_MONTHS = 12

# Minimum months of history to forecast a branch, and to use seasonal smoothing for it.
MIN_BRANCH_MONTHS = 6
MIN_BRANCH_SEASONAL_MONTHS = 18

# The same thresholds for the bank-wide forecast, which always uses exponential smoothing.
MIN_OUTLOOK_MONTHS = 3
MIN_OUTLOOK_SEASONAL_MONTHS = 24


def build_monthly_series(facts: Facts, *keys: str) -> DataFrame:
    """Return each key's monthly `volumes` starting at `first_month`, forward-filling months without facts."""
    monthly = facts.rows().groupBy(
        *keys, month_start("transaction_date").alias("month_start")
    )
    return (
        fill_month_gaps(monthly.agg(total("amount").alias("volume")), *keys)
        .groupBy(*keys)
        .agg(
            F.min("month_start").alias("first_month"),
            F.count_if(~F.col("is_gap")).alias("months_with_facts"),
            F.sort_array(F.collect_list(F.struct("month_start", "volume")))[
                "volume"
            ].alias("volumes"),
        )
        .withColumn("series_months", F.size("volumes"))
    )


def naive_branch_forecast(facts: Facts, branches: DataFrame) -> DataFrame:
    """Project each branch's next twelve months from its recent level and overall trend."""
    months_ahead = F.col("step") + 1
    return (
        _build_branch_series(facts, branches)
        .select("*", F.posexplode(_project_trend()).alias("step", "revenue_forecast"))
        .select(
            "branch_id",
            months_ahead.alias("months_ahead"),
            "branch_name",
            F.add_months("first_month", F.col("series_months") + F.col("step")).alias(
                "month_start"
            ),
            "series_months",
            "revenue_forecast",
        )
    )


def branch_forecast(facts: Facts, branches: DataFrame) -> DataFrame:
    """Return each branch's history and twelve-month forecast: Holt-Winters given enough history, otherwise naive."""
    is_seasonal = F.col("series_months") >= MIN_BRANCH_SEASONAL_MONTHS
    projected = F.concat(
        F.array_repeat(F.lit(None), F.col("series_months")), _project_trend()
    )
    predictions = F.when(
        is_seasonal, _fit_exponential_smoothing(is_seasonal)
    ).otherwise(projected)
    series = repartition_across_cores(
        _build_branch_series(facts, branches), "branch_id"
    )
    return _explode_by_month(series, predictions).select(
        "branch_id",
        "month_start",
        F.when(is_seasonal, "holt_winters").otherwise("naive").alias("forecast_method"),
        F.col("volume").alias("revenue"),
        "predicted",
    )


def backtest(facts: Facts, branches: DataFrame) -> DataFrame:
    """Hold out each branch's latest year and return each forecasting method's mean absolute error on it.

    The baseline repeats the previous year. Branches without enough history for every method are excluded.
    """
    train_months = F.col("series_months") - HORIZON_MONTHS
    series = repartition_across_cores(
        _build_branch_series(facts, branches), "branch_id"
    )
    split = series.where(train_months >= MIN_BRANCH_SEASONAL_MONTHS).select(
        "branch_id",
        "branch_name",
        train_months.alias("series_months"),
        F.slice("volumes", 1, train_months).alias("volumes"),
        F.slice("volumes", -HORIZON_MONTHS, HORIZON_MONTHS)
        .cast("array<double>")
        .alias("held_out"),
    )
    forecasts = {
        "holt_winters": F.slice(
            _fit_exponential_smoothing(F.lit(True)), -HORIZON_MONTHS, HORIZON_MONTHS
        ),
        "naive": _project_trend(),
        "last_year": F.slice("volumes", -SEASON_MONTHS, SEASON_MONTHS),
    }
    errors = [
        _array_mean(
            F.zip_with(forecast, "held_out", lambda pred, actual: F.abs(pred - actual))
        ).alias(f"{method}_error")
        for method, forecast in forecasts.items()
    ]
    scores = [
        F.struct(F.col(f"{method}_error").alias("error"), F.lit(method).alias("method"))
        for method in forecasts
    ]
    results = split.select(
        "branch_id",
        "branch_name",
        _array_mean(F.col("held_out")).alias("mean_revenue"),
        *errors,
    )
    return results.withColumn("best_method", F.least(*scores)["method"])


def forecast_total_volume(facts: Facts) -> DataFrame:
    """Return total monthly volume and its twelve-month forecast, or no rows if the history is too short."""
    series = build_monthly_series(facts).where(
        F.col("months_with_facts") >= MIN_OUTLOOK_MONTHS
    )
    return _explode_by_month(
        series,
        _fit_exponential_smoothing(
            F.col("series_months") >= MIN_OUTLOOK_SEASONAL_MONTHS
        ),
    ).select(
        "month_start",
        F.when(F.col("volume").isNull(), "Forecast")
        .otherwise("History")
        .alias("row_kind"),
        "volume",
        "predicted",
    )


def _build_branch_series(facts: Facts, branches: DataFrame) -> DataFrame:
    series = build_monthly_series(facts, "branch_id").where(
        F.col("series_months") >= MIN_BRANCH_MONTHS
    )
    return series.join(branches.select("branch_id", "branch_name"), "branch_id")


def _project_trend() -> Column:
    """Extrapolate from the last year's mean, using the monthly slope between the first and last three months."""
    volumes = F.col("volumes").cast("array<double>")
    months = F.col("series_months")
    level = _array_mean(F.slice(volumes, -F.least(months, F.lit(12)), 12))
    slope = (
        _array_mean(F.slice(volumes, -3, 3)) - _array_mean(F.slice(volumes, 1, 3))
    ) / months
    return F.transform(
        F.sequence(F.lit(1), F.lit(HORIZON_MONTHS)), lambda step: level + slope * step
    )


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def _fit_exponential_smoothing(is_seasonal: Column) -> Column:
    @F.pandas_udf("array<double>")
    def fit(series: pd.Series, periods: pd.Series) -> pd.Series:
        return pd.Series(
            [
                holt_winters(*pair, HORIZON_MONTHS)
                for pair in zip(series, periods, strict=True)
            ]
        )

    return fit(
        F.col("volumes").cast("array<double>"),
        F.when(is_seasonal, SEASON_MONTHS).otherwise(1),
    )


def _explode_by_month(series: DataFrame, predictions: Column) -> DataFrame:
    return series.select(
        "*", F.posexplode(predictions).alias("step", "predicted")
    ).withColumns(
        {
            "month_start": F.add_months("first_month", "step"),
            "volume": F.get("volumes", "step"),
        }
    )
