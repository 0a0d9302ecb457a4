"""Account-holder bridge table, used to allocate amounts to holders without double counting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero, ratio, total
from tillhouse.operators.joins import lookup_join
from tillhouse.quality.validation import require_no_violations

# Fractional shares such as 1/3 may not sum to exactly 100 percent because of floating-point error.
SHARE_TOLERANCE = 1e-4


def build_ownership_bridge(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per holder of each existing account, with ownership split equally among its holders."""
    matched_holders = holders.join(accounts, "account_id", "left_semi")
    holder_counts = holders.groupBy("account_id").agg(
        F.count("*").alias("holder_count")
    )
    return lookup_join(matched_holders, holder_counts, ["account_id"]).withColumn(
        "ownership_pct", 100 / F.col("holder_count")
    )


def validate_share_totals(shares: DataFrame) -> None:
    share_totals = shares.groupBy("account_id").agg(
        F.sum("ownership_pct").alias("owned_pct")
    )
    require_no_violations(
        share_totals.where(F.abs(F.col("owned_pct") - 100) > SHARE_TOLERANCE),
        "Shares don't add up to 100 percent",
    )


def allocate_to_holders(
    shares: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each holder's account counts and allocated share of transaction volume and balance."""
    volumes = transactions.groupBy("account_id").agg(total("amount").alias("volume"))
    amounts = accounts.select("account_id", "balance").join(
        volumes, "account_id", "left"
    )
    return (
        lookup_join(shares, amounts, ["account_id"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("accounts_held"),
            F.count_if(F.col("holder_count") > 1).alias("shared_accounts"),
            F.count_if(F.col("holder_role") == "Primary").alias("primary_accounts"),
            F.sum(ratio(coalesce_zero("volume"), "holder_count")).alias(
                "allocated_volume"
            ),
            F.sum(ratio("balance", "holder_count")).alias("allocated_balance"),
        )
    )
