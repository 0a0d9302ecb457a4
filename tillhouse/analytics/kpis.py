"""The KPI catalog and the red/amber/green scorecard.

Each source is aggregated separately and the results are unioned, which avoids join fan-out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics import fraud
from tillhouse.analytics.facts import Facts, sum_measure
from tillhouse.analytics.loans import is_defaulted, is_delinquent
from tillhouse.domain import CHURNED_AFTER_DAYS
from tillhouse.functions.calendar import as_date, days_until, is_weekend
from tillhouse.functions.columns import case_when, alias_columns
from tillhouse.functions.money import amount_if, coalesce_zero, percent, ratio
from tillhouse.sources.frames import union_all

CONCENTRATION_BRANCHES = 5


def _aggregate_kpis(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute global aggregates over `df` and unpivot them into (`kpi_name`, `kpi_value`) rows."""
    aggregated = df.agg(
        *alias_columns(
            {name: aggregate.cast("double") for name, aggregate in aggregates.items()}
        )
    )
    return aggregated.unpivot([], list(aggregates), "kpi_name", "kpi_value")


def _npl_pct() -> Column:
    return percent(
        F.sum(amount_if(is_defaulted(), "principal_amount")), F.sum("principal_amount")
    )


def catalog(
    facts: Facts,
    accounts: DataFrame,
    loans: DataFrame,
    account_holders: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute bank-wide profitability, credit risk, cross-sell and transaction load KPIs."""
    is_active = F.col("status") == "Active"
    nim_inputs = (
        loans.where(is_active)
        .select(
            (F.col("principal_amount") * F.col("interest_rate")).alias(
                "interest_points"
            )
        )
        .unionByName(
            accounts.where(is_active).select("balance"), allowMissingColumns=True
        )
    )
    income = coalesce_zero(F.sum("interest_points")).cast("double") / 100
    avg_assets = ratio(F.sum("balance"), F.count("balance"))
    hourly = (
        facts.rows()
        .groupBy(as_date("transaction_date").alias("day"), F.hour("transaction_date"))
        .count()
    )
    kpi_dfs = [
        _aggregate_kpis(
            nim_inputs,
            interest_income=income,
            avg_earning_assets=avg_assets,
            nim_proxy=F.try_divide(income, avg_assets),
        ),
        _aggregate_kpis(
            loans,
            npl_pct=_npl_pct(),
            delinquency_pct=percent(F.count_if(is_delinquent(as_of)), F.count("*")),
        ),
        _aggregate_kpis(
            account_holders,
            cross_sell_index=ratio(F.count("*"), F.count_distinct("customer_id")),
        ),
        _aggregate_kpis(
            hourly,
            txns_per_day=ratio(F.sum("count"), F.count_distinct("day")),
            peak_hour_load=coalesce_zero(F.max("count")),
        ),
    ]
    return union_all(kpi_dfs)


def band(kpi_name: Column, value: Column) -> Column:
    """Classify a KPI as Green, Amber or Red using the bank's thresholds. A weekend share under 15 percent returns null."""
    thresholds = {
        "npl_pct": (value <= 2, value <= 5),
        "concentration_pct": (value <= 20, value <= 35),
        "weekend_pct": (value <= 35, value <= 45),
        "churn_pct": (value < 10, value <= 20),
        "fraud_score": (value < 30, value < 60),
        "gold_quality": (value >= 99, value >= 95),
    }
    is_unrated = value.isNull() | ((kpi_name == "weekend_pct") & (value < 15))
    band_cases = [
        (kpi_name == name, case_when([(is_green, "Green"), (is_amber, "Amber")], "Red"))
        for name, (is_green, is_amber) in thresholds.items()
    ]
    return case_when([(is_unrated, None), *band_cases])


def build_scorecard(
    facts: Facts, loans: DataFrame, gold_quality: DataFrame, as_of: date
) -> DataFrame:
    """Return the six scorecard KPIs with their bands. `gold_quality` is a single row with the gold zone's `score`."""
    branch_totals = facts.totals(
        "branch_id",
        weekend_volume=sum_measure(amount_if(is_weekend("transaction_date"))),
    )
    branch_totals = branch_totals.withColumn(
        "place", F.row_number().over(Window.orderBy(F.desc("total_volume")))
    )
    top_branch_volume = amount_if(
        F.col("place") <= CONCENTRATION_BRANCHES, "total_volume"
    )
    has_churned = days_until("last_txn_at", as_of) >= CHURNED_AFTER_DAYS
    kpi_dfs = [
        _aggregate_kpis(loans, npl_pct=_npl_pct()),
        _aggregate_kpis(
            branch_totals,
            concentration_pct=percent(F.sum(top_branch_volume), F.sum("total_volume")),
            weekend_pct=percent(F.sum("weekend_volume"), F.sum("total_volume")),
        ),
        _aggregate_kpis(
            fraud.score_profiles(facts),
            churn_pct=percent(F.count_if(has_churned), F.count("*")),
            fraud_score=F.max("risk_score"),
        ),
        _aggregate_kpis(gold_quality, gold_quality=F.max("score")),
    ]
    return union_all(kpi_dfs).withColumn(
        "band", band(F.col("kpi_name"), F.col("kpi_value"))
    )
