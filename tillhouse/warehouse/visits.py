"""Factless fact table of branch visits, and a coverage report that flags customers with no visits."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts
from tillhouse.functions.calendar import as_date


def build_branch_visits(facts: Facts) -> DataFrame:
    """Return one row per day, customer and branch with a transaction in the Branch channel."""
    branch_transactions = facts.where(F.col("channel") == "Branch").rows()
    return branch_transactions.select(
        as_date("transaction_date").alias("visit_day"), "customer_id", "branch_id"
    ).distinct()


def compute_visit_coverage(
    all_visits: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Summarize visits for every customer and flag those with none from the start of the quarter through `as_of`."""
    in_current_quarter = F.col("visit_day").between(
        F.trunc(F.lit(as_of), "quarter"), as_of
    )
    per_customer = all_visits.groupBy("customer_id").agg(
        F.count("*").alias("visit_count"),
        F.count_distinct("branch_id").alias("branches_visited"),
        F.count_if(in_current_quarter).alias("quarter_visits"),
        F.max("visit_day").alias("last_visit"),
    )
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .fillna(0, ["visit_count", "branches_visited", "quarter_visits"])
        .withColumn("is_uncovered", F.col("quarter_visits") == 0)
    )
