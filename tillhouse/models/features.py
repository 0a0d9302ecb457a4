"""Feature engineering: one row of model features per customer, loan or transaction."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.analytics.facts import Facts, count_measure
from tillhouse.analytics.fraud import TIME_ORDER
from tillhouse.analytics.loans import is_defaulted
from tillhouse.domain import CHURNED_AFTER_DAYS
from tillhouse.functions.calendar import (
    age_in_years,
    days_until,
    is_weekend,
    whole_days_between,
)
from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.slices import rows_per_task
from tillhouse.operators.windows import with_trailing_window
from tillhouse.workspace import materialize

CHURN_FEATURES = (
    "txn_count",
    "volume",
    "avg_ticket",
    "std_ticket",
    "tenure_days",
    "days_idle",
    "age_years",
    "account_count",
)
LOAN_FEATURES = (
    "principal_amount",
    "interest_rate",
    "term_months",
    "age_at_start",
    "loan_age_days",
    "type_flags",
)
ANOMALY_FEATURES = (
    "amount",
    "amount_z",
    "window_volume",
    "branch_spread",
    "is_weekend",
)

# Sentinel `days_idle` value for customers who have never transacted.
NEVER_ACTIVE_DAYS = 9999

# The trailing window covers the current transaction and this many preceding ones for the same customer.
WINDOW_LOOKBACK = 4

TRAINING_ROWS_PER_TASK = 50_000

# Loan types are one-hot encoded. Cardinality above this limit means the column holds something other than loan types.
MAX_LOAN_TYPES = 1000


def customer_features(
    facts: Facts, customers: DataFrame, cutoff: Column, as_of: date
) -> DataFrame:
    """Return each customer's point-in-time features at `cutoff` and a `churned` label (no later transactions)."""
    is_known = F.col("transaction_date") <= cutoff
    # Keep post-cutoff transactions to compute the label in the same scan, but null their values to prevent leakage.
    masked = facts.with_columns(
        is_known=is_known,
        amount=F.when(is_known, F.col("amount")),
        transaction_date=F.when(is_known, F.col("transaction_date")),
    )
    history = masked.amount_profiles(
        txn_count=count_measure(F.col("is_known")),
        later_count=count_measure(~F.col("is_known")),
    )
    account_counts = facts.accounts.groupBy("customer_id").agg(
        F.count("*").alias("accounts_owned")
    )
    return (
        customers.join(history, "customer_id", "left")
        .join(account_counts, "customer_id", "left")
        .select(
            "customer_id",
            coalesce_zero("txn_count").alias("txn_count"),
            coalesce_zero("total_volume").alias("volume"),
            coalesce_zero("avg_ticket").alias("avg_ticket"),
            coalesce_zero("std_ticket").alias("std_ticket"),
            coalesce_zero(whole_days_between("first_txn_at", "last_txn_at")).alias(
                "tenure_days"
            ),
            F.coalesce(
                whole_days_between("last_txn_at", cutoff), F.lit(NEVER_ACTIVE_DAYS)
            ).alias("days_idle"),
            coalesce_zero(age_in_years("date_of_birth", F.lit(as_of))).alias(
                "age_years"
            ),
            coalesce_zero("accounts_owned").alias("account_count"),
            (coalesce_zero("later_count") == 0).alias("churned"),
        )
    )


def churn_examples(facts: Facts, customers: DataFrame, as_of: date) -> DataFrame:
    """Return `customer_features` at the latest cutoff for which the churn outcome is fully observed."""
    return customer_features(
        facts,
        customers,
        facts.latest_moment() - timedelta(days=CHURNED_AFTER_DAYS),
        as_of,
    )


def loan_examples(loans: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return each loan's features and `defaulted` label. `type_flags` one-hot encodes types, dropping the first."""
    loan_types = sorted(
        row.loan_type
        for row in loans.select("loan_type").distinct().take(MAX_LOAN_TYPES + 1)
    )
    if len(loan_types) > MAX_LOAN_TYPES:
        raise ValueError(f"The loans have more than {MAX_LOAN_TYPES} types")
    type_flags = F.array(*(F.col("loan_type") == name for name in loan_types[1:])).cast(
        "array<int>"
    )
    return loans.join(
        customers.select("customer_id", "date_of_birth"), "customer_id", "left"
    ).select(
        "loan_id",
        "principal_amount",
        "interest_rate",
        "term_months",
        coalesce_zero(age_in_years("date_of_birth", "start_date")).alias(
            "age_at_start"
        ),
        coalesce_zero(days_until("start_date", as_of)).alias("loan_age_days"),
        type_flags.alias("type_flags"),
        is_defaulted().alias("defaulted"),
    )


def transaction_features(
    facts: Facts, *extra_columns: str, history: Facts | None = None
) -> DataFrame:
    """Return each transaction's amount z-score against its customer's `history`, plus trailing-window features.

    `history` defaults to all of `facts`. `extra_columns` names additional fact columns to pass through.
    """
    df = with_window_features(
        facts.rows_with_z_scores(history),
        TIME_ORDER,
        facts.size_estimate(),
        facts.rows(),
    )
    return df.select("transaction_id", "customer_id", *ANOMALY_FEATURES, *extra_columns)


def with_window_features(
    df: DataFrame,
    order_by: Sequence[str],
    row_count: int,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Add `window_volume` and `branch_spread` over a per-customer window sorted by `order_by`, plus `is_weekend`."""

    def build_columns(customer_window: WindowSpec) -> dict[str, Column]:
        window = customer_window.rowsBetween(-WINDOW_LOOKBACK, 0)
        return {
            "window_volume": F.sum("amount").over(window),
            "branch_spread": F.size(F.collect_set("branch_id").over(window)),
        }

    windowed = with_trailing_window(
        df,
        ["customer_id"],
        order_by,
        WINDOW_LOOKBACK,
        build_columns,
        row_count,
        keys_df,
    )
    return windowed.withColumn("is_weekend", is_weekend("transaction_date"))


def assemble_features(df: DataFrame, features: Sequence[str]) -> Column:
    """Concatenate the feature columns into one array of doubles, flattening array-valued features."""
    is_array = {
        field.name: isinstance(field.dataType, ArrayType) for field in df.schema
    }
    return F.concat(
        *(
            (F.col(name) if is_array[name] else F.array(name)).cast("array<double>")
            for name in features
        )
    )


def repartition_deterministically(
    df: DataFrame, id_column: str, row_count: int
) -> DataFrame:
    """Repartition and sort by `id_column`, then materialize, so that the layout depends only on the ids.

    MLlib samples per partition, so reproducible training requires deterministic partitioning and row order.
    """
    num_partitions = (
        math.ceil(
            row_count / min(TRAINING_ROWS_PER_TASK, rows_per_task(df.sparkSession))
        )
        or 1
    )
    return materialize(
        df.repartition(num_partitions, id_column).sortWithinPartitions(id_column)
    )
