"""Approximate distinct counts and quantiles from mergeable sketches, avoiding the shuffle cost of exact results."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import rfm_measures
from tillhouse.analytics.facts import Facts
from tillhouse.functions.calendar import month_start, period_label

# 2**14 registers give HyperLogLog a standard error of 0.8 percent, using at most 16 kB per sketch.
SKETCH_PRECISION = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

ROLLUP_LABEL = "*"


def activity_sketches(facts: Facts, branches: DataFrame) -> DataFrame:
    """Count transactions and build HyperLogLog sketches of customers and accounts by branch state and month."""
    return (
        facts.rows()
        .join(branches.select("branch_id", "state"), "branch_id")
        .groupBy("state", month_start("transaction_date").alias("month_start"))
        .agg(
            F.count("*").alias("txn_count"),
            F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("customers"),
            F.hll_sketch_agg("account_id", SKETCH_PRECISION).alias("accounts"),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Roll up `activity_sketches` into monthly, yearly and all-time estimates, per state and bank-wide."""
    period_labels = F.array(
        period_label("month_start", "month"),
        period_label("month_start", "year"),
        F.lit(ROLLUP_LABEL),
    )
    return (
        sketches.withColumn(
            "state_label", F.explode(F.array("state", F.lit(ROLLUP_LABEL)))
        )
        .withColumn("period_label", F.explode(period_labels))
        .groupBy("state_label", "period_label")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("approx_accounts"),
        )
    )


def estimate_rfm_deciles(facts: Facts, as_of: date) -> DataFrame:
    """Estimate the deciles of customer recency, frequency and monetary value in a single pass."""
    probabilities = [decile / 10 for decile in range(1, 10)]
    measure_cols = {
        "recency": "recency_days",
        "frequency": "frequency",
        "monetary": "monetary",
    }
    decile_exprs = [
        F.percentile_approx(
            F.col(column).cast("double"), probabilities, PERCENTILE_ACCURACY
        ).alias(measure)
        for measure, column in measure_cols.items()
    ]
    return (
        rfm_measures(facts, as_of)
        .agg(F.count("*").alias("customer_count"), *decile_exprs)
        .unpivot("customer_count", list(measure_cols), "measure_name", "cuts")
        .select(
            "measure_name",
            "customer_count",
            F.posexplode("cuts").alias("step", "cut_value"),
        )
        .select(
            "measure_name",
            ((F.col("step") + 1) * 10).alias("cut_pct"),
            "customer_count",
            "cut_value",
        )
    )
