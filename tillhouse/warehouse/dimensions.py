"""Dimensions and their surrogate keys. Each loader returns a change that inserts the rows missing from the store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.facts import ACCOUNT_COLUMNS
from tillhouse.domain import UNKNOWN_ID
from tillhouse.functions.calendar import (
    age_group_by_year,
    date_key,
    day_name,
    as_date,
    is_weekend,
    month_name,
)
from tillhouse.operators.windows import with_row_number
from tillhouse.sources.store import BUCKET, TableChange, TableStore, append_change

# Effective date of each customer's initial version, chosen to precede all of the bank's history.
REGISTRATION_DAY = date(1900, 1, 1)


def build_date_dimension(
    transactions: DataFrame, fallback_end: date | None = None
) -> DataFrame:
    """Return one row per day from the first to the last transaction date.

    If there are no transactions, cover the year ending on `fallback_end`, if given.
    """
    fallback_date = F.lit(fallback_end).cast("date")
    first_day = F.coalesce(
        as_date(F.min("transaction_date")), F.add_months(fallback_date, -12)
    )
    last_day = F.coalesce(as_date(F.max("transaction_date")), fallback_date)
    dates = transactions.agg(F.sequence(first_day, last_day).alias("days")).select(
        F.explode("days").alias("full_date")
    )
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        F.year("full_date").alias("cal_year"),
        F.quarter("full_date").alias("cal_quarter"),
        F.month("full_date").alias("cal_month"),
        month_name("full_date").alias("month_name"),
        F.dayofmonth("full_date").alias("day_of_month"),
        F.dayofweek("full_date").alias("day_of_week"),
        day_name("full_date").alias("day_name"),
        is_weekend("full_date").alias("is_weekend"),
    )


def branch_members(branches: DataFrame) -> DataFrame:
    return branches.select("branch_id", "branch_name", "city", "state", "zip_code")


def account_members(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", "account_type", "open_date", "status")


def loan_members(loans: DataFrame) -> DataFrame:
    return loans.select(
        "loan_id", "loan_type", "interest_rate", "term_months", "start_date"
    )


def customer_members(customers: DataFrame, as_of: date) -> DataFrame:
    """Return each customer's initial version as registered, marked current and with no expiration date."""
    return customers.select(
        "customer_id",
        "first_name",
        "last_name",
        "city",
        "state",
        "date_of_birth",
        age_group_by_year("date_of_birth", as_of).alias("age_group"),
        F.lit(REGISTRATION_DAY).alias("effective_date"),
        F.lit(None).cast("date").alias("expiration_date"),
        F.lit(True).alias("is_current"),
    )


def with_surrogate_keys(
    members: DataFrame,
    key_column: str,
    order_by: Sequence[str],
    offset: int = 0,
    row_count: int | None = None,
) -> DataFrame:
    """Prepend a column of consecutive surrogate keys starting at `offset + 1`, avoiding a single-partition sort."""
    return with_row_number(members, order_by, key_column, row_count).select(
        (F.col(key_column) + offset).alias(key_column), *members.columns
    )


def insert_members_change(
    store: TableStore, entity: str, members: DataFrame
) -> TableChange:
    """Return a change that inserts members with new IDs into `dim_<entity>`. Existing rows and keys never change."""
    table = f"dim_{entity}"
    natural_key = [f"{entity}_id"]
    member_count = members.count()
    new_members = store.absent(table, members, natural_key)
    keyed_members = with_surrogate_keys(
        new_members,
        f"{entity}_key",
        natural_key,
        store.rows_written(table),
        member_count,
    )
    return (
        append_customers_change(store, keyed_members, member_count)
        if entity == "customer"
        else append_change(table, keyed_members)
    )


def append_customers_change(
    store: TableStore, versions: DataFrame, row_count: int = 0
) -> TableChange:
    """Return a change that appends to `dim_customer`, bucketed by customer because it is the only mutable dimension."""
    rows = store.bucketed("dim_customer", versions, "customer_id", row_count)
    return append_change("dim_customer", rows.hint("rebalance", BUCKET), BUCKET)


def insert_dates_change(store: TableStore, dates: DataFrame) -> TableChange:
    return append_change("dim_date", store.absent("dim_date", dates, ["date_key"]))


def read_current_members(store: TableStore, entity: str) -> DataFrame:
    """Read one dimension row per natural key, excluding expired versions and the unknown member."""
    members = (
        store.read(f"dim_{entity}")
        .drop(BUCKET)
        .where(F.col(f"{entity}_key") != UNKNOWN_ID)
    )
    return members.where("is_current") if "is_current" in members.columns else members


def with_current_keys(
    store: TableStore, df: DataFrame, entities: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Look up each entity's current surrogate key. An inner join drops unmatched rows; a left join leaves null keys."""
    for entity in entities:
        keys = read_current_members(store, entity).select(
            f"{entity}_id", f"{entity}_key"
        )
        df = df.join(keys, f"{entity}_id", how)
    return df


def with_account_dimension_keys(
    store: TableStore, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add branch, customer and account keys to `accounts`, so that transactions need one join instead of four."""
    return with_current_keys(
        store, accounts.select(*ACCOUNT_COLUMNS), ["branch", "customer", "account"], how
    )
