"""Reporting jobs. Each takes a SparkSession and the source data directory, and returns a report DataFrame."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import branches, customers, estimates, executive, fraud, kpis
from tillhouse.analytics.facts import booked_facts
from tillhouse.domain import REPORTING_DATE
from tillhouse.quality import gate
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import TableStore, overwrite_change


def executive_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bank-wide volume, activity and liquidity KPIs in a single row."""
    return executive.summarize_kpis(booked_facts(BankTables(spark, data_dir)))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume and active customers, with month-over-month and year-over-year growth."""
    return executive.monthly_trend(booked_facts(BankTables(spark, data_dir)))


def monthly_growth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly growth rates for deposits, new lending and active customers."""
    bank = BankTables(spark, data_dir)
    return executive.growth_rates(booked_facts(bank), bank["loans"])


def bank_kpi_catalog(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute bank-wide profitability, credit risk, cross-sell and transaction load KPIs."""
    bank = BankTables(spark, data_dir)
    return kpis.catalog(
        booked_facts(bank),
        bank["accounts"],
        bank["loans"],
        bank["account_customers"],
        as_of,
    )


def kpi_threshold_scorecard(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Rate the six board-level KPIs as green, amber or red."""
    bank = BankTables(spark, data_dir)
    gold_quality = gate.score_feed_by_zone(
        bank["transaction_feed"], bank["accounts"]
    ).where("zone_name = 'gold'")
    return kpis.build_scorecard(booked_facts(bank), bank["loans"], gold_quality, as_of)


def branch_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all branches by volume, with their transaction, customer and account counts."""
    bank = BankTables(spark, data_dir)
    return branches.rank_by_volume(booked_facts(bank), bank["branches"])


def branch_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark branches by a composite of their volume, customer count and ticket size percentiles."""
    bank = BankTables(spark, data_dir)
    return branches.score_efficiency(booked_facts(bank), bank["branches"])


def state_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by the volume and customer count of their branches."""
    bank = BankTables(spark, data_dir)
    return branches.state_league(booked_facts(bank), bank["branches"])


def branch_product_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the branches within each account type."""
    bank = BankTables(spark, data_dir)
    return branches.rank_by_product(booked_facts(bank), bank["branches"])


def branch_share_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's share of total volume and its staff utilization."""
    bank = BankTables(spark, data_dir)
    return branches.share_and_utilization(
        booked_facts(bank), bank["branches"], bank["employees"]
    )


def branch_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each branch's daily flow and running total for the latest month, for liquidity planning."""
    bank = BankTables(spark, data_dir)
    return branches.running_total(booked_facts(bank), bank["branches"])


def branch_daily_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in each branch's daily volume relative to its last 30 active days."""
    bank = BankTables(spark, data_dir)
    return branches.detect_daily_anomalies(booked_facts(bank), bank["branches"])


def monthly_branch_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum deposits and withdrawals per branch, month and customer state."""
    bank = BankTables(spark, data_dir)
    return branches.monthly_flow(
        booked_facts(bank), bank["branches"], bank["customers"]
    )


def products_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank account types by volume within each customer state."""
    bank = BankTables(spark, data_dir)
    return branches.rank_products_by_region(booked_facts(bank), bank["customers"])


def wallet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's share of branch volume."""
    return branches.wallet_share(booked_facts(BankTables(spark, data_dir)))


def customer_360(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Build a profile of each customer, including lifetime activity."""
    bank = BankTables(spark, data_dir)
    return customers.build_profiles(booked_facts(bank), bank["customers"], as_of)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by deposit and transfer volume."""
    bank = BankTables(spark, data_dir)
    return customers.top_by_inflow(booked_facts(bank), bank["customers"])


def churn_risk(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Assign each customer a churn tier and score based on days since their last transaction."""
    bank = BankTables(spark, data_dir)
    return customers.churn_risk(booked_facts(bank), bank["customers"], as_of)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention by month for each monthly cohort of new customers."""
    return customers.cohort_retention(booked_facts(BankTables(spark, data_dir)))


def rfm_segments(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Segment customers by their quintiles of recency, frequency and monetary value."""
    return customers.rfm_segments(booked_facts(BankTables(spark, data_dir)), as_of)


def clv_projection(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Project each customer's value over the next 24 months, and rank customers into value deciles."""
    return customers.lifetime_value(booked_facts(BankTables(spark, data_dir)), as_of)


def customer_behavior_shift(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Detect spikes and drops in each customer's last 30 days of activity relative to their historical baseline."""
    bank = BankTables(spark, data_dir)
    return customers.measure_behavior_shift(
        booked_facts(bank), bank["customers"], as_of
    )


def fraud_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-volume windows of five consecutive transactions by the same customer."""
    bank = BankTables(spark, data_dir)
    return fraud.detect_velocity_bursts(booked_facts(bank), bank["customers"])


def fraud_structuring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customers with several same-day transactions just under the reporting limit."""
    bank = BankTables(spark, data_dir)
    return fraud.detect_structuring(booked_facts(bank), bank["customers"])


def fraud_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 200 amount outliers, ranked by absolute z-score against each customer's history."""
    bank = BankTables(spark, data_dir)
    return fraud.detect_amount_outliers(booked_facts(bank), bank["customers"])


def fraud_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active customer's fraud risk from 0 to 100."""
    return fraud.score_customers(booked_facts(BankTables(spark, data_dir)))


def transaction_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a rule-based risk score for each transaction using its customer's history."""
    return fraud.score_transactions(booked_facts(BankTables(spark, data_dir)))


def benford_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each branch's leading-digit distribution with Benford's law, which fabricated amounts tend to violate."""
    return fraud.benford_deviation(booked_facts(BankTables(spark, data_dir)))


def after_hours_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each customer's activity falls between 22:00 and 06:00."""
    return fraud.summarize_after_hours(booked_facts(BankTables(spark, data_dir)))


def fraud_ring_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by large transfers into candidate fraud rings."""
    return fraud.detect_rings(BankTables(spark, data_dir)["bank_transactions"])


def approx_active_customers(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Write sketches per state and month, and use them to estimate active customer and account counts for any period."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    store.commit(
        overwrite_change(
            "activity_sketches",
            estimates.activity_sketches(booked_facts(bank), bank["branches"]),
        )
    )
    return estimates.estimate_active_counts(store.read("activity_sketches"))


def approx_rfm_cut_points(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Estimate recency, frequency and monetary value deciles to segment a large customer base in one pass."""
    return estimates.estimate_rfm_deciles(
        booked_facts(BankTables(spark, data_dir)), as_of
    )
