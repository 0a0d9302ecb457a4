"""Customer tabs. Unlike the warehouse views, these bucket by value quantiles, so equal values get equal scores."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.customers import cohort_retention
from tillhouse.analytics.facts import Facts
from tillhouse.functions.columns import count_true, case_when
from tillhouse.functions.money import coalesce_zero, percent, ratio, total
from tillhouse.operators.quantiles import median, quantile_level, quantiles
from tillhouse.session import map_concurrently
from tillhouse.sources.frames import create_small_dataframe

# Maximum days of inactivity (inclusive) for each tier.
INACTIVITY_TIERS = {
    "Active": 14,
    "Watch": 44,
    "Medium": 89,
    "High": 179,
    "Critical": 9999,
}


def rfm_segments(rfm_df: DataFrame, customer_count: int) -> DataFrame:
    """Add RFM scores from 1 (worst) to 5 (best) and the resulting segment. Customer ID breaks frequency ties."""

    def quintile(order_by: list[str]) -> Column:
        return quantile_level(rfm_df, order_by, 5, customer_count)

    orderings = [["recency_days"], ["frequency", "customer_id"], ["monetary"]]
    recency, frequency, monetary = map_concurrently(
        rfm_df.sparkSession, quintile, orderings
    )
    r = F.col("r_score")
    f = F.col("f_score")
    m = F.col("m_score")
    segment = case_when(
        [
            ((r == 5) & (f >= 4) & (m >= 4), "Champions"),
            ((r >= 4) & (f >= 3) & (m >= 3), "Loyal"),
            ((r >= 4) & (f <= 2), "New / Promising"),
            ((r <= 2) & (f >= 4) & (m >= 4), "At Risk — High Value"),
            ((r == 1) & (f == 1), "Hibernating"),
        ],
        "Need Attention",
    )
    scores = {"r_score": 6 - recency, "f_score": frequency, "m_score": monetary}
    return rfm_df.withColumns(scores).withColumn("segment", segment)


def rfm_summary(segmented_df: DataFrame, customer_count: int) -> DataFrame:
    """Return each segment's size, with the overall customer count and median frequency and monetary value."""

    def median_column(measure: str) -> Column:
        return (
            F.lit(median(segmented_df, measure, customer_count))
            .cast("double")
            .alias(f"median_{measure}")
        )

    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("segment_customers"),
        percent(F.count("*"), F.lit(customer_count).cast("long")).alias("segment_pct"),
        F.lit(customer_count).cast("long").alias("customer_count"),
        *map_concurrently(
            segmented_df.sparkSession, median_column, ["frequency", "monetary"]
        ),
    )


def value_deciles(rfm_df: DataFrame, customer_count: int) -> DataFrame:
    """Aggregate customers by monetary value decile. Duplicate bin edges result in fewer than ten groups."""
    deciles = quantiles(
        rfm_df, "monetary", [Fraction(step, 10) for step in range(11)], customer_count
    )
    edges_below = count_true(
        F.col("monetary") > edge.floor for edge in sorted(set(deciles))
    )
    return rfm_df.groupBy(F.greatest(edges_below, F.lit(1)).alias("value_decile")).agg(
        F.count("*").alias("customer_count"),
        ratio(total("monetary"), F.count("*")).alias("mean_value"),
        F.min("monetary").alias("min_value"),
        F.max("monetary").alias("max_value"),
    )


def churn_tiers(rfm_df: DataFrame) -> DataFrame:
    """Return customer count, transaction count and volume per inactivity tier, including empty tiers."""
    tiers_df = create_small_dataframe(
        rfm_df.sparkSession,
        list(enumerate(INACTIVITY_TIERS, start=1)),
        "tier_no int, tier_name string",
    )
    tier_no = (
        count_true(
            F.col("recency_days") > max_days for max_days in INACTIVITY_TIERS.values()
        )
        + 1
    )
    totals_df = rfm_df.groupBy(tier_no.alias("tier_no")).agg(
        F.count("*").alias("customer_count"),
        F.sum("frequency").alias("txn_count"),
        total("monetary").alias("volume"),
    )
    return tiers_df.join(totals_df, "tier_no", "left").withColumns(
        {name: coalesce_zero(name) for name in totals_df.columns[1:]}
    )


def cohort_matrix(facts: Facts) -> DataFrame:
    """Build the retention heat map: one row per cohort, with monthly retention percentages from its first month on."""
    # The collected list stays small: at most one element per calendar month.
    sorted_retention = F.sort_array(
        F.collect_list(F.struct("months_since", "retention_pct"))
    )
    cohorts = cohort_retention(facts).groupBy("cohort_month", "cohort_size")
    return cohorts.agg(sorted_retention["retention_pct"].alias("retention_pct"))
