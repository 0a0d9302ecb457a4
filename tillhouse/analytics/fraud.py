"""Rule-based fraud and money-laundering detection."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.analytics.facts import (
    Facts,
    Measure,
    amount_z,
    count_measure,
    max_measure,
    sum_measure,
    with_customer_name,
)
from tillhouse.functions.calendar import as_date, is_weekend
from tillhouse.functions.columns import bucketize
from tillhouse.functions.money import amount_if, ratio, round_to_cents, total
from tillhouse.functions.risk import (
    is_after_hours,
    is_near_limit,
    leading_digit,
    rule_score,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.windows import with_trailing_window
from tillhouse.sources.frames import union_all
from tillhouse.workspace import materialize

TIME_ORDER = ("transaction_date", "transaction_id")

# A burst is at least BURST_COUNT transactions totaling more than BURST_VOLUME.
BURST_COUNT = 5
BURST_VOLUME = 50_000

# Minimum number of same-day transactions just under the reporting limit to flag as structuring.
STRUCTURING_COUNT = 3

# Minimum transfer amount that creates an edge between two accounts in ring detection.
RING_LINK_AMOUNT = 9_000


def detect_velocity_bursts(
    facts: Facts,
    customers: DataFrame,
    *,
    window_size: int = BURST_COUNT,
    min_volume: int = BURST_VOLUME,
    limit: int = 100,
) -> DataFrame:
    """Return the highest-volume windows of a customer's consecutive transactions, each keyed by its last transaction."""

    def build_window_aggs(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - window_size, 0)
        return {
            "run_size": F.count("*").over(frame),
            "window_volume": F.sum("amount").over(frame),
        }

    txns = facts.rows().select("customer_id", *TIME_ORDER, "amount")
    top_bursts = (
        with_trailing_window(
            txns,
            ["customer_id"],
            TIME_ORDER,
            window_size - 1,
            build_window_aggs,
            facts.size_estimate(),
        )
        .where(
            (F.col("run_size") == window_size) & (F.col("window_volume") > min_volume)
        )
        .orderBy(F.desc("window_volume"), "transaction_id")
        .limit(limit)
    )
    return with_customer_name(top_bursts, customers).select(
        "transaction_id",
        "customer_id",
        "customer_name",
        as_date("transaction_date").alias("txn_day"),
        "amount",
        "window_volume",
        round_to_cents(F.col("window_volume") / window_size).alias("window_avg"),
    )


def detect_structuring(
    facts: Facts, customers: DataFrame, *, min_count: int = STRUCTURING_COUNT
) -> DataFrame:
    """Return the days on which a customer made at least `min_count` transactions just under the reporting limit."""
    return with_customer_name(
        _find_structuring_days(facts, min_count), customers
    ).select(
        "customer_id",
        "customer_name",
        "txn_day",
        "near_count",
        "near_volume",
        F.lit("High").alias("risk_tier"),
    )


def _find_structuring_days(facts: Facts, min_count: int) -> DataFrame:
    return (
        facts.where(is_near_limit("amount"))
        .rows()
        .groupBy("customer_id", as_date("transaction_date").alias("txn_day"))
        .agg(F.count("*").alias("near_count"), total("amount").alias("near_volume"))
        .where(F.col("near_count") >= min_count)
    )


def detect_amount_outliers(
    facts: Facts,
    customers: DataFrame,
    *,
    min_txn_count: int = 30,
    min_z: float = 3,
    limit: int = 200,
) -> DataFrame:
    """Return the top transactions by absolute z-score, for customers with at least `min_txn_count` transactions."""
    abs_z = F.abs("amount_z")
    outliers = (
        facts.rows_with_z_scores()
        .where(
            (F.col("txn_count") >= min_txn_count)
            & (F.col("std_ticket") > 0)
            & (abs_z >= min_z)
        )
        .orderBy(abs_z.desc(), "transaction_id")
        .limit(limit)
    )
    return with_customer_name(outliers, customers).select(
        "transaction_id",
        "customer_id",
        "customer_name",
        "amount",
        F.col("avg_ticket").alias("mean_amount"),
        F.col("amount_z").alias("z_score"),
        bucketize(abs_z, {5: "Critical"}, "High").alias("severity"),
    )


def score_customers(facts: Facts) -> DataFrame:
    """Return each customer's fraud `risk_score` and its main input metrics."""
    output_columns = (
        "customer_id",
        "txn_count",
        "total_volume",
        "near_count",
        "branch_count",
        "risk_score",
    )
    return score_profiles(facts).select(*output_columns)


def signal_measures() -> dict[str, Measure]:
    """Return the fraud signal counts that `score_profiles` adds to each customer's amount profile."""
    return {
        "near_count": count_measure(is_near_limit("amount")),
        "weekend_count": count_measure(is_weekend("transaction_date")),
    }


def score_profiles(facts: Facts) -> DataFrame:
    """Score amount profiles from 0 to 100 on structuring, outliers, branch count, weekend share and transaction count."""
    profiles = facts.amount_profiles(**signal_measures())
    risk_score = (
        bucketize("near_count", {2: 15, 5: 30}, 0)
        + F.when(amount_z("max_amount") > 4, 25).otherwise(0)
        + F.least(F.col("branch_count") * 4, F.lit(20))
        + F.when(F.col("weekend_count") * 2 > F.col("txn_count"), 15).otherwise(0)
        + F.least(F.col("txn_count") * 0.05, F.lit(10))
    )
    return profiles.withColumn("risk_score", risk_score.cast("decimal(6,2)"))


def with_rule_scores(facts: Facts) -> DataFrame:
    """Return all fact rows and columns, adding `amount_z`, risk flags and the rule-based `risk_score`."""
    return facts.rows_with_z_scores().withColumns(
        {
            "is_near_limit": is_near_limit("amount"),
            "is_weekend": is_weekend("transaction_date"),
            "risk_score": rule_score("amount_z", "amount", "transaction_date"),
        }
    )


def score_transactions(facts: Facts) -> DataFrame:
    """Return each transaction's rule-based risk score and its input signals."""
    return with_rule_scores(facts).select(
        "transaction_id",
        "customer_id",
        "amount",
        "amount_z",
        "is_near_limit",
        "is_weekend",
        "risk_score",
    )


def benford_deviation(facts: Facts) -> DataFrame:
    """Compare the leading-digit distribution of each branch's positive amounts with Benford's law."""
    digit_counts = [
        F.struct(
            F.lit(digit).alias("lead_digit"),
            F.count_if(F.col("digit") == digit).alias("observed_count"),
        )
        for digit in range(1, 10)
    ]
    abs_deviation = F.abs(F.col("observed_share") - F.col("expected_share"))
    return (
        facts.where(F.col("amount") > 0)
        .rows()
        .select("branch_id", leading_digit("amount").alias("digit"))
        .groupBy("branch_id")
        .agg(F.count("*").alias("txn_count"), F.array(*digit_counts).alias("digits"))
        .select("branch_id", "txn_count", F.inline("digits"))
        .select(
            "branch_id",
            "lead_digit",
            "observed_count",
            ratio("observed_count", "txn_count").alias("observed_share"),
            F.log10(1 + 1 / F.col("lead_digit")).alias("expected_share"),
        )
        .withColumn(
            "mean_abs_deviation",
            F.avg(abs_deviation).over(Window.partitionBy("branch_id")),
        )
    )


def summarize_after_hours(facts: Facts) -> DataFrame:
    """Aggregate after-hours activity per customer, excluding customers with none."""
    is_night = is_after_hours("transaction_date")
    return (
        facts.totals(
            "customer_id",
            night_count=count_measure(is_night),
            night_volume=sum_measure(amount_if(is_night)),
            last_night_txn=max_measure(F.when(is_night, F.col("transaction_date"))),
        )
        .where(F.col("night_count") > 0)
        .select(
            "customer_id",
            "txn_count",
            "night_count",
            "night_volume",
            ratio("night_count", "txn_count").alias("night_share"),
            "last_night_txn",
        )
    )


def detect_rings(
    transactions: DataFrame,
    *,
    min_amount: int = RING_LINK_AMOUNT,
    min_accounts: int = 3,
) -> DataFrame:
    """Find connected components of accounts linked by large transfers, returning one row per member account."""
    sender = F.col("account_id")
    receiver = F.col("related_account_id")
    edges = materialize(
        transactions.where(_is_ring_edge(min_amount))
        .groupBy(
            F.least(sender, receiver).alias("node"),
            F.greatest(sender, receiver).alias("other"),
        )
        .agg(F.count("*").alias("transfers"), F.sum("amount").alias("volume"))
    )
    # Attribute each edge to its lower account ID, so summing over a ring's members counts every transfer once.
    node_totals = edges.groupBy("node").agg(
        F.sum("transfers").alias("transfers"), total("volume").alias("volume")
    )
    members = materialize(
        connected_components(edges.select("node", "other")).join(
            node_totals, "node", "left"
        )
    )
    ring_totals = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_size"),
        F.sum("transfers").alias("ring_transfers"),
        total("volume").alias("ring_volume"),
    )
    return (
        lookup_join(members, ring_totals, ["component"])
        .where(F.col("ring_size") >= min_accounts)
        .select(
            F.col("node").alias("account_id"),
            "ring_id",
            "ring_size",
            "ring_transfers",
            "ring_volume",
        )
    )


def _is_ring_edge(min_amount: int) -> Column:
    is_cross_account = F.col("account_id") != F.col("related_account_id")
    return (
        (F.col("transaction_type") == "Transfer")
        & (F.col("amount") >= min_amount)
        & is_cross_account
    )


def match_known_patterns(facts: Facts) -> DataFrame:
    """Return each `transaction_id` once per pattern it matches: structuring, a burst within one clock hour, or a ring."""
    enriched = facts.with_columns(
        txn_day=as_date("transaction_date"),
        txn_hour=F.date_trunc("hour", "transaction_date"),
    )
    bursts = (
        enriched.rows()
        .groupBy("customer_id", "txn_hour")
        .agg(
            ((F.count("*") >= BURST_COUNT) & (F.sum("amount") > BURST_VOLUME)).alias(
                "is_burst"
            )
        )
        .where("is_burst")
    )
    patterns = [
        (
            enriched.where(is_near_limit("amount")),
            _find_structuring_days(facts, STRUCTURING_COUNT),
            ["customer_id", "txn_day"],
        ),
        (enriched, bursts, ["customer_id", "txn_hour"]),
        (
            enriched.where(_is_ring_edge(RING_LINK_AMOUNT)),
            detect_rings(facts.transactions),
            ["account_id"],
        ),
    ]
    return union_all(
        candidates.rows().join(matches, keys, "left_semi").select("transaction_id")
        for candidates, matches, keys in patterns
    )
