"""Loan portfolio metrics: outstanding balances, delinquencies and defaults as of a given date."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    age_group_by_year,
    days_until,
    calendar_months_between,
)
from tillhouse.functions.columns import clamp, case_when
from tillhouse.functions.money import MONEY, round_to_cents

# 10,000 years in months. Capping terms here prevents date overflow without changing the results.
_MAX_TERM = 120_000


def is_defaulted() -> Column:
    return F.col("status") == "Defaulted"


def is_delinquent(as_of: date) -> Column:
    """Check whether a loan is still active and matured before `as_of`. False if the start date is null."""
    maturity_date = F.add_months(
        "start_date", clamp("term_months", -_MAX_TERM, _MAX_TERM)
    )
    return F.coalesce(
        (F.col("status") == "Active") & (maturity_date < as_of), F.lit(False)
    )


def outstanding_balance(as_of: date) -> Column:
    """Compute the balance using straight-line amortization. Loans neither active nor paid owe the full principal."""
    status = F.col("status")
    principal = F.col("principal_amount")
    term = F.col("term_months")
    remaining_months = term - clamp(
        calendar_months_between("start_date", F.lit(as_of)), 0, term
    )
    return case_when(
        [
            (
                (status == "Active") & (term > 0),
                round_to_cents(principal * remaining_months / term),
            ),
            (status.isin("Active", "Paid"), 0),
        ],
        principal,
    ).cast(MONEY)


def compute_positions(loans: DataFrame, as_of: date) -> DataFrame:
    """Return loans that have a start date, with their balance, age and risk flags on `as_of`."""
    return loans.where(F.col("start_date").isNotNull()).withColumns(
        {
            "outstanding_balance": outstanding_balance(as_of),
            "days_since_start": days_until("start_date", as_of),
            "is_delinquent": is_delinquent(as_of),
            "is_defaulted": is_defaulted(),
        }
    )


def build_portfolio(
    loan_positions: DataFrame, customers: DataFrame, branches: DataFrame, as_of: date
) -> DataFrame:
    """Enrich the output of `compute_positions` with branch details and the borrower's age group.

    Loans with no matching customer or branch are dropped.
    """
    borrowers = customers.select(
        "customer_id", age_group_by_year("date_of_birth", as_of).alias("age_group")
    )
    return (
        loan_positions.join(borrowers, "customer_id")
        .join(
            branches.select(
                "branch_id", "branch_name", F.col("state").alias("branch_state")
            ),
            "branch_id",
        )
        .select(
            "loan_id",
            "loan_type",
            "principal_amount",
            "interest_rate",
            "term_months",
            "status",
            "start_date",
            "outstanding_balance",
            "days_since_start",
            "is_delinquent",
            "is_defaulted",
            "branch_name",
            "branch_state",
            "age_group",
        )
    )
