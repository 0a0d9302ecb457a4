"""Historical balances, reconstructed by subtracting later booked movements from the exported balance.

Balances are semi-additive: they can be summed across accounts but not over time, so a period is summarized
by its closing and average balance.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    date_key,
    as_date,
    explode_months,
    month_start,
    in_date_range,
)
from tillhouse.functions.columns import case_when
from tillhouse.functions.money import (
    MONEY_TOTAL,
    amount_if,
    coalesce_zero,
    ratio,
    total,
)
from tillhouse.sources.store import TableChange, TableStore, overwrite_partitions_change

SNAPSHOT_TABLE = "fact_daily_balance"
SNAPSHOT_MONTH = "snapshot_month"


def compute_daily_movements(
    transactions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each account's `net` change for each `day` with movements. Transfers also credit the receiving account."""
    txn_type = F.col("transaction_type")
    amount = F.col("amount")
    signed_amount = case_when(
        [
            (txn_type == "Deposit", amount),
            (txn_type.isin("Withdrawal", "Payment", "Transfer"), -amount),
        ]
    )
    ledger_entries = F.array(
        F.struct("account_id", signed_amount.alias("net")),
        F.struct(
            F.col("related_account_id").alias("account_id"),
            F.when(txn_type == "Transfer", amount).alias("net"),
        ),
    )
    return (
        transactions.where(in_date_range("transaction_date", first_day, last_day))
        .select(as_date("transaction_date").alias("day"), F.inline(ledger_entries))
        .dropna()
        .groupBy("account_id", "day")
        .agg(total("net").alias("net"))
    )


def compute_daily_balances(
    accounts: DataFrame,
    transactions: DataFrame,
    first_day: date,
    last_day: date,
    exported_on: date,
) -> DataFrame:
    """Return each account's end-of-day balance for every day in the period on or after its open date.

    `accounts` holds the balances at the end of `exported_on`, which must not be before `last_day`. The window runs
    over an account's days with movements; the gaps are forward-filled last, after all shuffles.
    """
    period_start = accounts.select(
        "account_id", F.lit(first_day).alias("day"), F.lit(0).alias("net")
    )
    newest_first = Window.partitionBy("account_id").orderBy(F.desc("day"))
    balance_intervals = (
        compute_daily_movements(transactions, first_day, exported_on)
        .where(F.col("day") > first_day)
        .unionByName(period_start)
        .withColumns(
            {
                "until": F.date_sub(F.lag("day").over(newest_first), 1),
                "moved_since": coalesce_zero(
                    F.sum("net").over(
                        newest_first.rowsBetween(Window.unboundedPreceding, -1)
                    )
                ),
            }
        )
    )
    start = F.greatest("day", "open_date")
    end = F.least("until", F.lit(last_day))
    return (
        balance_intervals.join(accounts, "account_id")
        .where(start <= end)
        .withColumn(
            "end_of_day_balance",
            (F.col("balance") - F.col("moved_since")).cast(MONEY_TOTAL),
        )
        .withColumn("snapshot_day", F.explode(F.sequence(start, end)))
        .withColumn("snapshot_date_key", date_key("snapshot_day"))
        .select(
            "snapshot_date_key",
            "account_id",
            "customer_id",
            "branch_id",
            "end_of_day_balance",
        )
    )


def overwrite_snapshots_change(
    store: TableStore, balances: DataFrame, first_day: date, last_day: date
) -> TableChange:
    """Return a change that replaces the period's snapshots with `balances`, rewriting only its month partitions."""
    months = _months_in_period(first_day, last_day)
    rows = balances.withColumn(
        SNAPSHOT_MONTH, (F.col("snapshot_date_key") / 100).cast("int")
    )
    existing_rows = store.read_or_empty(SNAPSHOT_TABLE, rows.schema)
    unaffected_rows = existing_rows.where(
        F.col(SNAPSHOT_MONTH).isin(months) & ~_in_period(first_day, last_day)
    )
    return overwrite_partitions_change(
        SNAPSHOT_TABLE, rows.unionByName(unaffected_rows), SNAPSHOT_MONTH, months
    )


def read_snapshots(store: TableStore, first_day: date, last_day: date) -> DataFrame:
    partition_filter = F.col(SNAPSHOT_MONTH).isin(
        _months_in_period(first_day, last_day)
    )
    return (
        store.read(SNAPSHOT_TABLE)
        .where(partition_filter & _in_period(first_day, last_day))
        .drop(SNAPSHOT_MONTH)
    )


def _months_in_period(first_day: date, last_day: date) -> list[int]:
    return [
        year * 100 + month
        for year in range(first_day.year, last_day.year + 1)
        for month in range(1, 13)
        if first_day.replace(day=1) <= date(year, month, 1) <= last_day
    ]


def _in_period(first_day: date, last_day: date) -> Column:
    return F.col("snapshot_date_key").between(
        date_key(F.lit(first_day)), date_key(F.lit(last_day))
    )


def compute_monthly_balances(
    accounts: DataFrame, transactions: DataFrame, first_month: date, exported_on: date
) -> DataFrame:
    """Return open account count, closing balance and average daily balance per branch and month up to `exported_on`.

    No daily snapshot is built. A branch's balance changes when an account opens or has a movement, so a month's
    closing balance is the cumulative sum of those changes. Its average is the closing balance minus each of the
    month's changes, weighted by the fraction of the month that elapsed before the change.
    """
    first_day = first_month.replace(day=1)
    open_accounts = accounts.withColumn(
        "since", F.greatest("open_date", F.lit(first_day))
    )
    open_accounts = open_accounts.where(F.col("since") <= exported_on)
    opening_entries = open_accounts.select(
        "branch_id",
        F.col("since").alias("day"),
        F.col("balance").alias("net"),
        F.lit(1).alias("opened"),
    )
    # The exported balance already includes every movement, so reverse each at the opening and reapply it on its date.
    offsetting_entries = F.array(
        F.struct(F.col("since").alias("day"), (-F.col("net")).alias("net")),
        F.struct("day", "net"),
    )
    movements = (
        compute_daily_movements(transactions, first_day, exported_on)
        .join(open_accounts, "account_id")
        .where(F.col("day") > F.col("since"))
        .select("branch_id", F.inline(offsetting_entries), F.lit(0).alias("opened"))
    )
    branch_window = Window.partitionBy("branch_id").orderBy("changed_in")
    monthly_changes = (
        opening_entries.unionByName(movements)
        .groupBy("branch_id", month_start("day").alias("changed_in"))
        .agg(
            F.sum("opened").alias("opened"),
            total("net").alias("net"),
            F.sum(F.col("net") * (F.dayofmonth("day") - 1)).alias("net_days_missed"),
        )
        .withColumns(
            {
                "open_accounts": F.sum("opened").over(branch_window),
                "closing_balance": F.sum("net").over(branch_window).cast(MONEY_TOTAL),
                "until": F.coalesce(
                    F.date_sub(F.lead("changed_in").over(branch_window), 1),
                    F.lit(exported_on),
                ),
            }
        )
    )
    day_count = F.dayofmonth(F.least(F.last_day("month_start"), F.lit(exported_on)))
    weighted_changes = amount_if(
        F.col("month_start") == F.col("changed_in"), "net_days_missed"
    )
    return monthly_changes.withColumn(
        "month_start", explode_months("changed_in", month_start("until"))
    ).select(
        "branch_id",
        "month_start",
        "open_accounts",
        "closing_balance",
        ratio(F.col("closing_balance") * day_count - weighted_changes, day_count).alias(
            "avg_daily_balance"
        ),
    )
