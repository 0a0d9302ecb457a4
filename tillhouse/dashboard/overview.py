"""The overview, branch and operations tabs.

Facts are pre-aggregated at the finest grain a tab needs, and all of its breakdowns are rolled up from that result.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.branches import branch_activity
from tillhouse.analytics.facts import Facts, count_measure, sum_measure
from tillhouse.functions.calendar import (
    age_group_by_days,
    day_name,
    as_date,
    is_weekend,
    month_start,
    period_label,
)
from tillhouse.functions.columns import unpivot_columns
from tillhouse.functions.money import (
    amount_of_type,
    growth_pct,
    coalesce_zero,
    percent,
    ratio,
    total,
)

ALL = "All"

MIX_DIMENSIONS = (
    "transaction_type",
    "account_type",
    "branch_state",
    "branch_name",
    "age_group",
)

# Percentage weights applied to a branch's percentile ranks to compute each score.
BRANCH_SCORE_WEIGHTS = {
    "profitability_score": {"volume": 50, "avg_ticket": 30, "unique_customers": 20},
    "efficiency_score": {"volume": 40, "avg_ticket": 20, "unique_customers": 40},
}


def compare_periods(facts: Facts, current_start: date) -> DataFrame:
    """Compare nine KPIs between transactions on or after `current_start` and those before it."""
    customer_totals_df = facts.with_columns(
        is_current=F.col("transaction_date") >= current_start
    ).totals(
        "is_current",
        "customer_id",
        deposits=sum_measure(amount_of_type("Deposit")),
        withdrawals=sum_measure(amount_of_type("Withdrawal")),
        weekend_count=count_measure(is_weekend("transaction_date")),
    )

    def build_metrics(in_period: Column) -> dict[str, Column]:
        def period_sum(name: str) -> Column:
            return F.sum(F.when(in_period, F.col(name)))

        return {
            "volume": period_sum("total_volume"),
            "txn_count": period_sum("txn_count"),
            "avg_ticket": ratio(period_sum("total_volume"), period_sum("txn_count")),
            "active_accounts": period_sum("account_count"),
            "active_customers": F.count_if(in_period),
            "deposits": period_sum("deposits"),
            "withdrawals": period_sum("withdrawals"),
            "net_flow": period_sum("deposits") - period_sum("withdrawals"),
            "weekend_pct": percent(
                period_sum("weekend_count"), period_sum("txn_count")
            ),
        }

    current = build_metrics(F.col("is_current"))
    prior = build_metrics(~F.col("is_current"))
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric_name"),
            coalesce_zero(current[name]).cast("double").alias("current_value"),
            coalesce_zero(prior[name]).cast("double").alias("prior_value"),
        )
        for name in current
    ]
    return (
        customer_totals_df.agg(F.array(*metric_structs).alias("metrics"))
        .select(F.inline("metrics"))
        .withColumn("change_pct", growth_pct("current_value", "prior_value"))
    )


def volume_mix(
    facts: Facts, customers: DataFrame, branches: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate volume and transaction count by each dimension and time grain, and rank members by both measures."""
    age_groups_df = customers.select(
        "customer_id", age_group_by_days("date_of_birth", as_of).alias("age_group")
    )
    totals_df = (
        facts.on_accounts(lambda accounts: accounts.join(age_groups_df, "customer_id"))
        .rows()
        .withColumn("month", month_start("transaction_date"))
        .groupBy("transaction_type", "account_type", "branch_id", "age_group", "month")
        .agg(total("amount").alias("volume"), F.count("*").alias("txn_count"))
        .join(branches.withColumnRenamed("state", "branch_state"), "branch_id")
    )
    breakdowns = {name: F.col(name) for name in MIX_DIMENSIONS}
    breakdowns |= {
        grain: period_label("month", grain) for grain in ("year", "quarter", "month")
    }

    def rank_by(measure: str) -> Column:
        return F.row_number().over(
            Window.partitionBy("breakdown").orderBy(F.desc(measure), "member_name")
        )

    return (
        totals_df.select(
            unpivot_columns(breakdowns).alias("breakdown", "member_name"),
            "volume",
            "txn_count",
        )
        .dropna(subset="member_name")
        .groupBy("breakdown", "member_name")
        .agg(total("volume").alias("volume"), F.sum("txn_count").alias("txn_count"))
        .withColumns(
            {
                "volume_position": rank_by("volume"),
                "count_position": rank_by("txn_count"),
            }
        )
    )


def score_branches(facts: Facts, branches: DataFrame) -> DataFrame:
    """Compute profitability and efficiency scores for each branch with transactions."""

    def percentile_rank(measure: str) -> Column:
        # Ties get the average rank: the midpoint of their rank and the count of branches at or below their value.
        cumulative_window = Window.orderBy(measure)
        full_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return (
            (F.rank().over(cumulative_window) + F.count("*").over(cumulative_window))
            / 2
            / F.count("*").over(full_window)
        )

    scores = {
        score: sum(
            percentile_rank(measure) * weight for measure, weight in weights.items()
        )
        for score, weights in BRANCH_SCORE_WEIGHTS.items()
    }
    return (
        branch_activity(facts)
        .withColumnRenamed("total_volume", "volume")
        .join(branches, "branch_id")
        .select(
            "branch_id",
            "branch_name",
            "state",
            "volume",
            "txn_count",
            "unique_customers",
            "avg_ticket",
        )
        .withColumns(scores)
    )


def operations_load(facts: Facts) -> DataFrame:
    """Aggregate transaction load by day of week and hour, with subtotals for weekends, all days and all hours."""
    day_labels = F.array_compact(
        F.array(day_name("day"), F.when(is_weekend("day"), "Weekend"), F.lit(ALL))
    )
    hour_labels = F.array(F.format_string("%02d", "hour"), F.lit(ALL))
    totals_df = (
        facts.rows()
        .groupBy(
            as_date("transaction_date").alias("day"),
            F.hour("transaction_date").alias("hour"),
        )
        .agg(F.count("*").alias("txn_count"), total("amount").alias("volume"))
        .withColumn("day_label", F.explode(day_labels))
        .withColumn("hour_label", F.explode(hour_labels))
        .groupBy("day_label", "hour_label")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            total("volume").alias("volume"),
            F.count_distinct("day").alias("days"),
        )
    )
    # At most 9 x 25 rows remain, so an unpartitioned window is safe. The maximum count is the grand total.
    is_all_hours = F.col("hour_label") == ALL
    peak_window = Window.partitionBy("day_label").orderBy(
        is_all_hours, F.desc("txn_count"), "hour_label"
    )
    return totals_df.select(
        "day_label",
        "hour_label",
        "txn_count",
        "volume",
        percent("txn_count", F.max("txn_count").over(Window.partitionBy())).alias(
            "share_pct"
        ),
        ratio("txn_count", "days").alias("txns_per_day"),
        (F.row_number().over(peak_window) == 1).alias("is_peak"),
    )
