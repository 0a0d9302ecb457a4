"""Row-level security by branch and role-based masking of customer contact details."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TOTAL, coalesce_zero, total
from tillhouse.sources.frames import union_all

# Roles with access to all branches, and roles with access to unmasked contact details.
BANK_WIDE_ROLES = ("executive", "engineer", "owner")
UNMASKED_ROLES = ("executive", "engineer")

# Tables with row-level security, mapped to their amount column, if any.
SECURED_TABLES = {"accounts": "balance", "loans": "principal_amount", "employees": None}

# Mask formats for contact details.
EMAIL_MASK = "XXX@XXXX.com"
PHONE_MASK = "+20XXXXXX"
PHONE_DIGITS_SHOWN = 4
ADDRESS_MASK = "xxxx"


def visible_rows(df: DataFrame, employees: DataFrame, user_name: str) -> DataFrame:
    """Filter `df` by `branch_id` to the rows the user can access. Unknown users get no rows."""
    # Collect the user's scopes first so that the filter can be pushed down to the table scan.
    user_df = employees.where(F.col("user_name") == user_name)
    scopes = [
        scope for (scope,) in user_df.select(_branch_scope()).distinct().collect()
    ]
    return df if None in scopes else df.where(F.col("branch_id").isin(scopes))


def build_visibility_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report the row count, branch count and total amount visible to each user in each secured table.

    Tables are pre-aggregated per branch and overall, then joined to users on scope to avoid a row-level join.
    """
    totals_df = union_all(
        _aggregate_by_scope(name, tables[name], amount_col)
        for name, amount_col in SECURED_TABLES.items()
    )
    users_df = (
        tables["employees"]
        .dropna(subset="user_name")
        .select("employee_id", "user_name", _branch_scope().alias("scope"))
        .withColumn("table_name", F.explode(F.lit(list(SECURED_TABLES))))
    )
    join_condition = (F.col("table_name") == F.col("summed_table")) & F.col(
        "scope"
    ).eqNullSafe(F.col("branch_id"))
    has_amount = F.col("table_name").isin(
        [name for name, amount_col in SECURED_TABLES.items() if amount_col]
    )
    return users_df.join(totals_df, join_condition, "left").select(
        "employee_id",
        "user_name",
        "table_name",
        coalesce_zero("row_count").alias("visible_rows"),
        coalesce_zero("branch_count").alias("visible_branches"),
        F.when(has_amount, coalesce_zero("amount")).alias("visible_amount"),
    )


def mask_customers_for_role(customers: DataFrame, role: str | None) -> DataFrame:
    """Mask customer email, phone and address unless the role is in `UNMASKED_ROLES`. Nulls are preserved."""
    if role in UNMASKED_ROLES:
        return customers
    # Fully mask short numbers, where the suffix would reveal the entire value.
    phone_suffix = F.right(
        "phone",
        F.when(F.length("phone") > PHONE_DIGITS_SHOWN, PHONE_DIGITS_SHOWN).otherwise(0),
    )
    return customers.withColumns(
        {
            "email": F.concat(F.substring("email", 1, 1), F.lit(EMAIL_MASK)),
            "phone": F.concat(F.lit(PHONE_MASK), phone_suffix),
            "address": F.when(F.col("address").isNotNull(), ADDRESS_MASK),
        }
    )


def _branch_scope() -> Column:
    """Return the branch ID an employee can access, or null for bank-wide access."""
    return F.when(F.col("access_role").isin(*BANK_WIDE_ROLES), None).otherwise(
        F.col("branch_id")
    )


def _aggregate_by_scope(
    table_name: str, df: DataFrame, amount_col: str | None
) -> DataFrame:
    amount = total(amount_col) if amount_col else F.lit(None).cast(MONEY_TOTAL)
    branch_totals_df = df.groupBy("branch_id").agg(
        F.count("*").alias("row_count"), amount.alias("amount")
    )
    return branch_totals_df.rollup("branch_id").agg(
        F.lit(table_name).alias("summed_table"),
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("branch_count"),
        total("amount").alias("amount"),
    )
