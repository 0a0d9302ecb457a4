"""Precomputed aggregate tables that let most reports avoid scanning the fact table."""

from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts
from tillhouse.functions.calendar import year_month
from tillhouse.functions.money import amount_of_type, round_to_cents
from tillhouse.sources.store import TableChange, overwrite_change

VOLUME_TYPE = "decimal(20,2)"


def branch_monthly_change(facts: Facts) -> TableChange:
    """Rebuild `agg_branch_monthly`: transaction count, volumes and distinct customers per branch and month."""
    rows = (
        facts.rows()
        .groupBy("branch_id", year_month("transaction_date").alias("year_month"))
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("amount").cast(VOLUME_TYPE).alias("total_volume"),
            F.sum(amount_of_type("Deposit")).cast(VOLUME_TYPE).alias("deposit_volume"),
            F.sum(amount_of_type("Withdrawal"))
            .cast(VOLUME_TYPE)
            .alias("withdrawal_volume"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
    )
    return overwrite_change("agg_branch_monthly", rows)


def customer_annual_change(facts: Facts) -> TableChange:
    """Rebuild `agg_customer_annual`: transaction count, volume and average amount per customer and year."""
    rows = (
        facts.rows()
        .groupBy("customer_id", F.year("transaction_date").alias("txn_year"))
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("amount").cast(VOLUME_TYPE).alias("total_volume"),
        )
        .withColumn(
            "avg_ticket", round_to_cents(F.col("total_volume") / F.col("txn_count"))
        )
    )
    return overwrite_change("agg_customer_annual", rows)
