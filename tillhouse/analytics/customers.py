"""Customer profiles, churn, retention, segmentation and lifetime value."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.facts import (
    Facts,
    Measure,
    count_measure,
    sum_measure,
    with_customer_name,
)
from tillhouse.functions.calendar import (
    age_group_by_year,
    as_date,
    days_until,
    explode_months,
    timestamp_literal,
    month_start,
    calendar_months_between,
    whole_days_between,
)
from tillhouse.functions.columns import case_when, bucketize
from tillhouse.functions.money import amount_if, coalesce_zero, percent, ratio
from tillhouse.operators.quantiles import ntile
from tillhouse.session import map_concurrently
from tillhouse.workspace import materialize_with_count, materialize_with_metrics

# Minimum days of inactivity for each churn tier and base score.
CHURN_TIERS = {45: "Medium", 90: "High", 180: "Critical"}
CHURN_BASE_SCORES = {15: 25, 45: 45, 90: 70, 180: 90}
RECENT_BASE_SCORE = 10
INACTIVE_BASE_SCORE = 95

# Length in days of the recent period used to detect behavior shifts.
RECENT_DAYS = 30


def build_profiles(facts: Facts, customers: DataFrame, as_of: date) -> DataFrame:
    """Join customer attributes to lifetime activity metrics, including customers with no transactions."""
    return customers.join(facts.totals("customer_id"), "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        age_group_by_year("date_of_birth", as_of).alias("age_group"),
        "city",
        "state",
        coalesce_zero("txn_count").alias("txn_count"),
        "total_volume",
        "avg_ticket",
        coalesce_zero("account_count").alias("distinct_accounts"),
        as_date("last_txn_at").alias("last_activity"),
        days_until("last_txn_at", as_of).alias("days_idle"),
    )


def top_by_inflow(facts: Facts, customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top customers by deposit and transfer volume, breaking ties by lowest customer ID."""
    sort_cols = [F.desc("total_volume"), "customer_id"]
    return (
        facts.where(F.col("transaction_type").isin("Deposit", "Transfer"))
        .totals("customer_id")
        .orderBy(*sort_cols)
        .limit(limit)
        .withColumn("list_position", F.row_number().over(Window.orderBy(*sort_cols)))
        .join(customers, "customer_id")
        .select(
            "list_position",
            "customer_id",
            "first_name",
            "last_name",
            "state",
            "txn_count",
            "total_volume",
        )
    )


def churn_risk(facts: Facts, customers: DataFrame, as_of: date) -> DataFrame:
    """Assign a churn tier and score by days idle. Each transaction lowers the score by 0.02, up to 20 points."""
    days_idle = days_until("last_txn_at", as_of)
    txn_count = coalesce_zero("txn_count")
    base_score = F.when(days_idle.isNull(), INACTIVE_BASE_SCORE).otherwise(
        bucketize(days_idle, CHURN_BASE_SCORES, RECENT_BASE_SCORE)
    )
    return customers.join(facts.totals("customer_id"), "customer_id", "left").select(
        "customer_id",
        "state",
        txn_count.alias("lifetime_txns"),
        F.col("total_volume").alias("lifetime_volume"),
        days_idle.alias("days_idle"),
        F.when(days_idle.isNull(), "Inactive")
        .otherwise(bucketize(days_idle, CHURN_TIERS, "Low"))
        .alias("risk_tier"),
        (base_score - F.least(txn_count * 0.02, F.lit(20)))
        .cast("decimal(6,2)")
        .alias("risk_score"),
    )


def cohort_retention(facts: Facts) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first transaction month."""
    # The windows run over one row per customer-month and one row per cohort, so the month count bounds both.
    cohorts = (
        facts.rows()
        .select("customer_id", month_start("transaction_date").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .count()
        .groupBy("cohort_month")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "active_by_month"
            ),
            F.max("month").alias("last_month"),
        )
        .withColumn("last_month", F.max("last_month").over(Window.partitionBy()))
    )
    cohort_size = F.col("active_by_month")[F.col("cohort_month")]
    active_customers = coalesce_zero(
        F.try_element_at("active_by_month", "activity_month")
    )
    return cohorts.withColumn(
        "activity_month", explode_months("cohort_month", "last_month")
    ).select(
        "cohort_month",
        "activity_month",
        calendar_months_between("cohort_month", "activity_month").alias("months_since"),
        cohort_size.alias("cohort_size"),
        active_customers.alias("active_customers"),
        percent(active_customers, cohort_size).alias("retention_pct"),
    )


def rfm_measures(facts: Facts, as_of: date) -> DataFrame:
    """Compute recency (in calendar days), frequency and monetary value for each customer with transactions."""
    return facts.totals("customer_id").select(
        "customer_id",
        days_until("last_txn_at", as_of).alias("recency_days"),
        F.col("txn_count").alias("frequency"),
        F.col("total_volume").alias("monetary"),
    )


def rfm_as_of_latest(
    facts: Facts, as_of_ts: Column | None = None
) -> tuple[DataFrame, int]:
    """Return materialized RFM measures and the customer count, with recency in whole 24-hour periods.

    Recency is relative to `as_of_ts`, which defaults to the latest transaction timestamp.
    """
    totals = facts.totals("customer_id").select(
        "customer_id", "last_txn_at", "txn_count", "total_volume"
    )
    totals, metrics = materialize_with_metrics(
        totals, customers=F.count("*"), micros=F.unix_micros(F.max("last_txn_at"))
    )
    reference_ts = (
        timestamp_literal(metrics["micros"]) if as_of_ts is None else as_of_ts
    )
    measures = totals.select(
        "customer_id",
        whole_days_between("last_txn_at", reference_ts).alias("recency_days"),
        F.col("txn_count").alias("frequency"),
        F.col("total_volume").alias("monetary"),
    )
    return measures, metrics["customers"]


def rfm_segments(facts: Facts, as_of: date) -> DataFrame:
    """Segment customers by their recency, frequency and monetary quintile scores (5 is best)."""
    measures, customer_count = materialize_with_count(rfm_measures(facts, as_of))
    measures = measures.withColumn("freshness", -F.col("recency_days"))

    def compute_quintile(measure: str) -> Column:
        return ntile(measures, [measure, "customer_id"], 5, customer_count)

    scores = map_concurrently(
        measures.sparkSession, compute_quintile, ["freshness", "frequency", "monetary"]
    )
    scored = measures.withColumns(
        dict(zip(["r_score", "f_score", "m_score"], scores, strict=True))
    )
    r = F.col("r_score")
    f = F.col("f_score")
    m = F.col("m_score")
    segment = case_when(
        [
            ((r == 5) & (f >= 4) & (m >= 4), "Champions"),
            ((r >= 4) & (f >= 3) & (m >= 3), "Loyal Customers"),
            ((r >= 4) & (f <= 2), "New / Promising"),
            ((r == 3) & (f >= 3), "Potential Loyalist"),
            ((r <= 2) & (f >= 4) & (m >= 4), "At Risk — High Value"),
            ((r == 1) & (f == 1), "Lost / Hibernating"),
        ],
        "Need Attention",
    )
    return scored.drop("freshness").withColumns(
        {"rfm_code": F.concat(r, f, m), "segment": segment}
    )


def lifetime_value(
    facts: Facts, as_of: date, *, horizon_months: int = 24, yearly_decay: float = 0.3
) -> DataFrame:
    """Project each customer's monthly volume over the horizon, and rank customers into value deciles.

    The projection decays linearly at a rate of `yearly_decay` per idle year, so long inactivity makes it negative.
    """
    customer_totals, customer_count = materialize_with_count(
        facts.totals("customer_id").select(
            "customer_id",
            as_date("first_txn_at").alias("first_txn"),
            as_date("last_txn_at").alias("last_txn"),
            F.col("txn_count").alias("frequency"),
            F.col("total_volume").alias("lifetime_value"),
        )
    )
    with_sort_key = customer_totals.withColumn(
        "negated_value", -F.col("lifetime_value")
    )
    tenure_months = calendar_months_between("first_txn", "last_txn")
    retention_factor = 1 - yearly_decay * days_until("last_txn", as_of) / 365
    return with_sort_key.select(
        *customer_totals.columns,
        (F.datediff("last_txn", "first_txn") + 1).alias("tenure_days"),
        ratio("frequency", tenure_months).alias("txns_per_month"),
        (
            ratio("lifetime_value", tenure_months + 1)
            * horizon_months
            * retention_factor
        ).alias("projected_clv"),
        ntile(
            with_sort_key, ["negated_value", "customer_id"], 10, customer_count
        ).alias("clv_decile"),
    )


def period_measures(as_of: date, recent_days: int = RECENT_DAYS) -> dict[str, Measure]:
    """Return transaction count and volume measures for the recent period and the preceding baseline."""
    is_recent = F.col("transaction_date") >= as_of - timedelta(days=recent_days)
    return {
        "recent_count": count_measure(is_recent),
        "recent_volume": sum_measure(amount_if(is_recent)),
        "baseline_count": count_measure(~is_recent),
        "baseline_volume": sum_measure(amount_if(~is_recent)),
    }


def measure_behavior_shift(
    facts: Facts,
    customers: DataFrame,
    as_of: date,
    *,
    recent_days: int = RECENT_DAYS,
    baseline_days: int | None = None
) -> DataFrame:
    """Compare each customer's recent volume with the volume expected from their historical baseline.

    By default, expected daily volume is the average baseline transaction amount. With `baseline_days`, it is
    the mean daily volume over that many days before the recent period.
    """
    recent_start = as_of - timedelta(days=recent_days)
    if baseline_days:
        facts = facts.where(
            F.col("transaction_date") >= recent_start - timedelta(days=baseline_days)
        )
    period_totals = facts.totals("customer_id", **period_measures(as_of, recent_days))
    period_totals = period_totals.where(
        (F.col("recent_count") > 0) & (F.col("baseline_volume") > 0)
    )

    baseline_divisor = (
        F.lit(baseline_days) if baseline_days else F.col("baseline_count")
    )
    scaled_baseline = F.col("baseline_volume") * recent_days
    volume_ratio = ratio(F.col("recent_volume") * baseline_divisor, scaled_baseline)
    return with_customer_name(period_totals, customers).select(
        "customer_id",
        "customer_name",
        "recent_volume",
        ratio(scaled_baseline, baseline_divisor).alias("expected_volume"),
        volume_ratio.alias("volume_ratio"),
        case_when(
            [(volume_ratio >= 3, "Surge"), (volume_ratio <= 0.3, "Drop")], "Normal"
        ).alias("behavior_change"),
    )
