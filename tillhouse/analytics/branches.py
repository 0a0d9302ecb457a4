"""Branch and state benchmarks. Ranking windows run over branch aggregates, and baselines over daily aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts
from tillhouse.functions.calendar import as_date
from tillhouse.functions.columns import bucketize
from tillhouse.functions.money import MONEY_TOTAL, coalesce_zero, percent, ratio, total
from tillhouse.functions.risk import z_score
from tillhouse.operators.joins import lookup_join

# Minimum absolute z-score of daily volume for each severity level.
ANOMALY_SEVERITIES = {2: "Medium", 3: "High", 4: "Critical"}


def branch_activity(facts: Facts) -> DataFrame:
    """Aggregate transaction count, volume, distinct customers and accounts for each branch with transactions."""
    return facts.totals("branch_id").select(
        "branch_id",
        "txn_count",
        "total_volume",
        F.col("customer_count").alias("unique_customers"),
        F.col("account_count").alias("unique_accounts"),
        "avg_ticket",
    )


def _join_all_branches(facts: Facts, branches: DataFrame) -> DataFrame:
    joined = branches.join(branch_activity(facts), "branch_id", "left")
    return joined.fillna(0, ["txn_count", "unique_customers", "unique_accounts"])


def _rank(measure: str, *partition_cols: str) -> Column:
    """Rank by `measure` in descending order, with nulls last. Ties share a rank."""
    return F.rank().over(
        Window.partitionBy(*partition_cols).orderBy(F.desc_nulls_last(measure))
    )


def rank_by_volume(facts: Facts, branches: DataFrame) -> DataFrame:
    """Rank all branches by volume, including those with no transactions."""
    return _join_all_branches(facts, branches).select(
        "branch_id",
        "branch_name",
        "city",
        "state",
        "txn_count",
        "total_volume",
        "avg_ticket",
        "unique_customers",
        "unique_accounts",
        _rank("total_volume").alias("volume_rank"),
    )


def score_efficiency(facts: Facts, branches: DataFrame) -> DataFrame:
    """Score branches from 0 to 100 by percentile rank in volume (40%), customers (40%) and ticket size (20%)."""
    volume_percentile, customers_percentile, ticket_percentile = (
        F.percent_rank().over(Window.orderBy(measure))
        for measure in ("total_volume", "unique_customers", "avg_ticket")
    )
    return _join_all_branches(facts, branches).select(
        "branch_id",
        "branch_name",
        "state",
        F.col("total_volume").alias("volume"),
        "txn_count",
        "unique_customers",
        "avg_ticket",
        volume_percentile.alias("volume_percentile"),
        customers_percentile.alias("customers_percentile"),
        ticket_percentile.alias("ticket_percentile"),
        (
            40 * volume_percentile + 40 * customers_percentile + 20 * ticket_percentile
        ).alias("efficiency_score"),
        _rank("total_volume", "state").alias("rank_in_state"),
    )


def state_league(facts: Facts, branches: DataFrame) -> DataFrame:
    """Rank states by volume and distinct customers. `branch_customers` counts a customer once per branch."""
    state_activity = (
        facts.totals("branch_id", "customer_id")
        .join(branches.select("branch_id", "state"), "branch_id")
        .groupBy("state")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            total("total_volume").alias("total_volume"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.count("*").alias("branch_customers"),
        )
    )
    return (
        branches.groupBy("state")
        .agg(F.count("*").alias("branch_count"))
        .join(state_activity, "state", "left")
        .fillna(0, ["txn_count", "unique_customers", "branch_customers"])
        .select(
            "state",
            "branch_count",
            "txn_count",
            "total_volume",
            ratio("total_volume", "txn_count").alias("avg_ticket"),
            "unique_customers",
            "branch_customers",
            _rank("total_volume").alias("volume_rank"),
            _rank("unique_customers").alias("customer_rank"),
        )
    )


def rank_by_product(facts: Facts, branches: DataFrame) -> DataFrame:
    """Rank branches by volume within each account type."""
    return (
        facts.totals("account_type", "branch_id")
        .join(branches, "branch_id")
        .select(
            "account_type",
            "branch_id",
            "branch_name",
            F.col("total_volume").alias("volume"),
            _rank("total_volume", "account_type").alias("rank_in_type"),
        )
    )


def rank_products_by_region(facts: Facts, customers: DataFrame) -> DataFrame:
    """Rank account types by volume within each customer state of residence."""
    return (
        facts.totals("customer_id", "account_type")
        .join(
            customers.select("customer_id", F.col("state").alias("customer_state")),
            "customer_id",
        )
        .groupBy("customer_state", "account_type")
        .agg(
            F.sum("account_count").alias("account_count"),
            total("total_volume").alias("total_volume"),
        )
        .withColumn("rank_in_state", _rank("total_volume", "customer_state"))
    )


def share_and_utilization(
    facts: Facts, branches: DataFrame, employees: DataFrame
) -> DataFrame:
    """Compute each branch's share of total volume and its transactions per employee."""
    employee_counts = employees.groupBy("branch_id").agg(
        F.count("*").alias("employee_count")
    )
    volume_window = Window.orderBy(F.desc("volume"), "branch_id")
    global_window = volume_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        branches.join(facts.totals("branch_id"), "branch_id", "left")
        .join(employee_counts, "branch_id", "left")
        .select(
            "branch_id",
            coalesce_zero("txn_count").alias("txn_count"),
            coalesce_zero("total_volume").alias("volume"),
            coalesce_zero("employee_count").alias("employee_count"),
        )
        .select(
            "*",
            ratio("txn_count", "employee_count").alias("txns_per_employee"),
            percent("volume", F.sum("volume").over(global_window)).alias("share_pct"),
            (F.row_number().over(volume_window) <= 5).alias("is_top_five"),
        )
    )


def wallet_share(facts: Facts) -> DataFrame:
    """Compute the fraction of each branch's volume contributed by each customer."""
    customer_totals = facts.totals("branch_id", "customer_id").withColumnRenamed(
        "total_volume", "customer_volume"
    )
    branch_totals = customer_totals.groupBy("branch_id").agg(
        total("customer_volume").alias("branch_volume")
    )
    return lookup_join(customer_totals, branch_totals, ["branch_id"]).select(
        "branch_id",
        "customer_id",
        "customer_volume",
        "branch_volume",
        ratio("customer_volume", "branch_volume").alias("wallet_share"),
    )


def monthly_flow(facts: Facts, branches: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate combined deposits and withdrawals by branch, month and customer state."""
    customer_states = customers.select(
        "customer_id", F.col("state").alias("home_state")
    )
    return (
        facts.where(F.col("transaction_type").isin("Deposit", "Withdrawal"))
        .on_accounts(lambda accounts: accounts.join(customer_states, "customer_id"))
        .rows()
        .groupBy(
            "branch_id",
            F.year("transaction_date").alias("txn_year"),
            F.month("transaction_date").alias("txn_month"),
            "home_state",
        )
        .agg(F.count("*").alias("txn_count"), total("amount").alias("total_volume"))
        .join(branches, "branch_id")
        .select(
            "branch_id",
            "branch_name",
            F.col("state").alias("branch_state"),
            "txn_year",
            "txn_month",
            F.col("home_state").alias("customer_state"),
            "txn_count",
            "total_volume",
        )
    )


def _daily_volume(facts: Facts) -> DataFrame:
    txn_day = as_date("transaction_date").alias("txn_day")
    return (
        facts.rows()
        .groupBy("branch_id", txn_day)
        .agg(total("amount").alias("daily_volume"))
    )


def running_total(facts: Facts, branches: DataFrame) -> DataFrame:
    """Compute daily and month-to-date volume per branch for the month of the latest transaction."""
    # Collect the date first: a literal predicate is pushed down to the Parquet scan, but a subquery is not.
    (latest_month_start,) = facts.transactions.agg(
        F.trunc(F.max("transaction_date"), "month")
    ).first()
    cumulative_window = Window.partitionBy("branch_id").orderBy("txn_day")
    return (
        _daily_volume(
            facts.where(F.col("transaction_date") >= F.lit(latest_month_start))
        )
        .join(branches, "branch_id")
        .select(
            "branch_id",
            "branch_name",
            "txn_day",
            F.col("daily_volume").alias("daily_total"),
            F.sum("daily_volume")
            .over(cumulative_window)
            .cast(MONEY_TOTAL)
            .alias("cumulative_total"),
        )
    )


def detect_daily_anomalies(
    facts: Facts,
    branches: DataFrame,
    *,
    baseline_days: int = 30,
    by_calendar: bool = False
) -> DataFrame:
    """Classify daily volume by its z-score against the branch's previous `baseline_days` days with transactions.

    With `by_calendar`, the baseline window spans that many calendar days instead. Days whose baseline has a
    zero or null standard deviation are excluded.
    """
    branch_window = Window.partitionBy("branch_id").orderBy(F.unix_date("txn_day"))
    baseline = (
        branch_window.rangeBetween(-baseline_days, -1)
        if by_calendar
        else branch_window.rowsBetween(-baseline_days, -1)
    )
    rolling_mean = ratio(
        F.sum("daily_volume").over(baseline), F.count("*").over(baseline)
    )
    return (
        _daily_volume(facts)
        .withColumn("volume", F.col("daily_volume").cast("double"))
        .withColumns(
            {
                "rolling_mean": rolling_mean,
                "rolling_std": F.stddev("volume").over(baseline),
            }
        )
        .where(F.col("rolling_std") > 0)
        .withColumn("z_score", z_score("volume", "rolling_mean", "rolling_std"))
        .join(branches, "branch_id")
        .select(
            "branch_id",
            "branch_name",
            "state",
            "txn_day",
            "daily_volume",
            "rolling_mean",
            "rolling_std",
            "z_score",
            bucketize(F.abs("z_score"), ANOMALY_SEVERITIES, "Normal").alias("severity"),
        )
    )
