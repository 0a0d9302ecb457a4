"""Bank-wide KPIs and trends. Window functions in this module run over one row per month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts, Measure, sum_measure
from tillhouse.functions.calendar import is_weekend, month_name, month_start
from tillhouse.functions.money import (
    MONEY_TOTAL,
    amount_if,
    amount_of_type,
    growth_pct,
    coalesce_zero,
    ratio,
    total,
)
from tillhouse.operators.series import fill_month_gaps


def summary_measures() -> dict[str, Measure]:
    """Return the weekend, deposit and withdrawal volume measures reported by `summarize_kpis`."""
    return {
        "weekend_volume": sum_measure(amount_if(is_weekend("transaction_date"))),
        "deposit_volume": sum_measure(amount_of_type("Deposit")),
        "withdrawal_volume": sum_measure(amount_of_type("Withdrawal")),
    }


def summarize_kpis(facts: Facts) -> DataFrame:
    """Return volume, activity and liquidity KPIs in one row. For empty input, counts are 0 and the rest are null."""
    volume_measures = summary_measures()
    totals = (
        facts.totals(**volume_measures)
        .withColumn("txn_count", coalesce_zero("txn_count"))
        .withColumnsRenamed(
            {"customer_count": "active_customers", "account_count": "active_accounts"}
        )
    )
    return totals.select(
        "total_volume",
        "txn_count",
        "active_customers",
        "active_accounts",
        ratio("total_volume", "txn_count").alias("avg_ticket"),
        *volume_measures,
        (F.col("deposit_volume") - F.col("withdrawal_volume"))
        .cast(MONEY_TOTAL)
        .alias("net_flow"),
        ratio("weekend_volume", "total_volume").alias("weekend_share"),
        ratio("total_volume", "active_customers").alias("revenue_per_customer"),
    )


def monthly_activity(facts: Facts) -> DataFrame:
    """Aggregate volume, deposits, transaction count and distinct customers for each month with transactions."""
    return (
        facts.rows()
        .groupBy(month_start("transaction_date").alias("month_start"))
        .agg(
            total("amount").alias("volume"),
            total(amount_of_type("Deposit")).alias("deposit_volume"),
            F.count("*").alias("txn_count"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )


def monthly_trend(facts: Facts, *, by_calendar: bool = False) -> DataFrame:
    """Compute monthly volume with month-over-month and year-over-year growth.

    Months without transactions are omitted and, by default, skipped by the lag. With `by_calendar`, the lag
    is in calendar months, and the comparison is null if the earlier month has no transactions.
    """
    month_window = Window.orderBy(F.year("month_start") * 12 + F.month("month_start"))

    def lag_volume(lag_months: int) -> Column:
        if by_calendar:
            return F.max("volume").over(
                month_window.rangeBetween(-lag_months, -lag_months)
            )
        return F.lag("volume", lag_months).over(month_window)

    return monthly_activity(facts).select(
        F.year("month_start").alias("txn_year"),
        F.month("month_start").alias("txn_month"),
        month_name("month_start").alias("month_name"),
        "volume",
        "txn_count",
        "active_customers",
        lag_volume(1).alias("prev_month_volume"),
        lag_volume(12).alias("prev_year_volume"),
        growth_pct("volume", lag_volume(1)).alias("mom_growth_pct"),
        growth_pct("volume", lag_volume(12)).alias("yoy_growth_pct"),
    )


def growth_rates(facts: Facts, loans: DataFrame) -> DataFrame:
    """Compute month-over-month growth in deposits and new lending, and year-over-year growth in active customers."""
    monthly_lending = loans.groupBy(month_start("start_date").alias("month_start")).agg(
        total("principal_amount").alias("new_principal")
    )
    has_transactions = ~F.col("is_gap")
    monthly_metrics = (
        fill_month_gaps(monthly_activity(facts))
        .join(monthly_lending, "month_start", "left")
        .select(
            "month_start",
            amount_if(has_transactions, "deposit_volume").alias("deposit_volume"),
            coalesce_zero("new_principal").alias("new_principal"),
            amount_if(has_transactions, "active_customers").alias("active_customers"),
        )
    )

    def compute_growth(column: str, lag_months: int) -> Column:
        return growth_pct(
            column, F.lag(column, lag_months).over(Window.orderBy("month_start"))
        )

    return monthly_metrics.select(
        "*",
        compute_growth("deposit_volume", 1).alias("deposit_growth_pct"),
        compute_growth("new_principal", 1).alias("loan_growth_pct"),
        compute_growth("active_customers", 12).alias("customer_growth_pct"),
    )
