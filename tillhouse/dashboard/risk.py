"""The fraud surveillance and loan book tabs."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics import fraud
from tillhouse.analytics.facts import Facts
from tillhouse.analytics.loans import is_defaulted
from tillhouse.functions.columns import unpivot_columns, alias_columns
from tillhouse.functions.money import percent, ratio, total
from tillhouse.functions.risk import HIGH_RISK_SCORE
from tillhouse.operators.quantiles import median
from tillhouse.workspace import materialize_with_metrics

SUSPICIOUS_Z = 3

QUARTILES = {"q1": 1, "median_rate": 2, "q3": 3}

# A rate is an outlier if it is more than this many interquartile ranges below Q1 or above Q3.
WHISKER_IQR_FACTOR = Decimal("1.5")


def build_watchlist(facts: Facts, branches: DataFrame, limit: int = 25) -> DataFrame:
    """Return the highest-risk transactions, with surveillance metrics across all facts added to each row."""
    txn_columns = ("transaction_id", "transaction_date", "transaction_type", "amount")
    scored_df, counts = materialize_with_metrics(
        fraud.with_rule_scores(facts).select(
            *txn_columns, "branch_id", "amount_z", "is_near_limit", "risk_score"
        ),
        fact_count=F.count("*"),
        suspicious_count=F.count_if(F.abs("amount_z") >= SUSPICIOUS_Z),
        near_limit_count=F.count_if("is_near_limit"),
        high_risk_count=F.count_if(F.col("risk_score") >= HIGH_RISK_SCORE),
    )
    median_score = median(scored_df, "risk_score", counts.pop("fact_count"))
    return (
        scored_df.orderBy(F.desc("risk_score"), "transaction_id")
        .limit(limit)
        .join(branches, "branch_id")
        .select(*txn_columns, "branch_name", "amount_z", "risk_score")
        .withColumns(
            {name: F.lit(count).cast("long") for name, count in counts.items()}
        )
        .withColumn("median_score", F.lit(median_score).cast("double"))
    )


def summarize_loan_book(loans: DataFrame) -> DataFrame:
    """Aggregate loans overall and by type, status and vintage (start year and status). Default rate is count-based."""
    breakdowns = {
        "total": F.lit("All"),
        "loan_type": F.col("loan_type"),
        "status": F.col("status"),
        "vintage": F.concat(F.year("start_date"), F.lit(":"), "status"),
    }
    return (
        loans.select(unpivot_columns(breakdowns).alias("breakdown", "member_name"), "*")
        .dropna(subset="member_name")
        .groupBy("breakdown", "member_name")
        .agg(
            F.count("*").alias("loan_count"),
            total("principal_amount").alias("principal"),
            ratio(
                F.sum(F.col("interest_rate").cast("decimal(18,2)")), F.count("*")
            ).alias("avg_rate"),
            percent(F.count_if(is_defaulted()), F.count("*")).alias("defaulted_pct"),
        )
    )


def rate_distribution(loans: DataFrame) -> DataFrame:
    """Compute interest rate box plot statistics per loan type, using exact decimal arithmetic.

    The windows run over distinct rates, so the five-digit precision bounds partition size regardless of loan count.
    """
    cumulative_window = Window.partitionBy("loan_type").orderBy("interest_rate")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def rate_at(index: Column) -> Column:
        return F.min(
            F.when(F.col("loans_so_far") > index, F.col("interest_rate"))
        ).over(full_window)

    def quartile(number: int) -> Column:
        position = (F.col("loan_count") - 1) * number / 4
        low = rate_at(F.floor(position))
        high = rate_at(F.ceil(position))
        return low + (high - low) * (position % 1).cast("decimal(2,2)")

    iqr_margin = (F.col("q3") - F.col("q1")) * WHISKER_IQR_FACTOR
    is_inlier = F.col("interest_rate").between(
        F.col("q1") - iqr_margin, F.col("q3") + iqr_margin
    )
    inlier_rate = F.when(is_inlier, F.col("interest_rate"))
    return (
        loans.groupBy("loan_type", "interest_rate")
        .agg(F.count("*").alias("loans"))
        .withColumns(
            {
                "loans_so_far": F.sum("loans").over(cumulative_window),
                "loan_count": F.sum("loans").over(full_window),
            }
        )
        .withColumns({name: quartile(number) for name, number in QUARTILES.items()})
        .groupBy("loan_type", "loan_count")
        .agg(
            *alias_columns({name: F.max(name).cast("double") for name in QUARTILES}),
            F.min(inlier_rate).alias("low_whisker"),
            F.max(inlier_rate).alias("high_whisker"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("loans"))).alias(
                "outlier_count"
            ),
        )
    )
