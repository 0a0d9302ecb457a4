"""Dashboard filters."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from decimal import Decimal
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts
from tillhouse.domain import REPORTING_DATE
from tillhouse.functions.calendar import age_group_by_days


@dataclass(frozen=True, kw_only=True)
class Selection:
    """Filter criteria for a dashboard tab. Bounds are inclusive, and filters set to None are not applied."""

    first_day: date | None = None
    last_day: date | None = None
    transaction_types: Sequence[str] | None = None
    account_types: Sequence[str] | None = None
    branch_states: Sequence[str] | None = None
    age_groups: Sequence[str] | None = None
    min_amount: Decimal | None = None
    max_amount: Decimal | None = None
    ages_on: date = REPORTING_DATE

    def apply(self, facts: Facts, customers: DataFrame, branches: DataFrame) -> Facts:
        """Push transaction filters down to the scan, and apply the remaining filters to accounts before the join."""
        facts = facts.between(self.first_day, self.last_day)
        if self.transaction_types is not None:
            facts = facts.where(
                F.col("transaction_type").isin(list(self.transaction_types))
            )
        if self.min_amount is not None:
            facts = facts.where(F.col("amount") >= self.min_amount)
        if self.max_amount is not None:
            facts = facts.where(F.col("amount") <= self.max_amount)
        return facts.on_accounts(
            lambda accounts: self._narrow(accounts, customers, branches)
        )

    def with_prior_period(self) -> Self:
        """Return a copy with the date range extended to include the preceding period of equal length."""
        if self.first_day is None or self.last_day is None:
            raise ValueError(
                "Comparing periods takes a selection with a first and a last day"
            )
        return replace(
            self,
            first_day=self.first_day
            - (self.last_day - self.first_day)
            - timedelta(days=1),
        )

    def _narrow(
        self, accounts: DataFrame, customers: DataFrame, branches: DataFrame
    ) -> DataFrame:
        if self.account_types is not None:
            accounts = accounts.where(
                F.col("account_type").isin(list(self.account_types))
            )
        if self.branch_states is not None:
            matching_df = branches.where(F.col("state").isin(list(self.branch_states)))
            accounts = accounts.join(matching_df, "branch_id", "left_semi")
        if self.age_groups is not None:
            matching_df = customers.where(
                age_group_by_days("date_of_birth", self.ages_on).isin(
                    list(self.age_groups)
                )
            )
            accounts = accounts.join(matching_df, "customer_id", "left_semi")
        return accounts


UNFILTERED = Selection()

# Default filters for the period comparison: everyday banking by working-age customers over the last six months.
EVERYDAY_BANKING = Selection(
    first_day=date(2025, 7, 1),
    last_day=REPORTING_DATE,
    transaction_types=("Deposit", "Withdrawal", "Transfer"),
    account_types=("Checking", "Savings"),
    age_groups=("25-35", "36-50"),
    min_amount=Decimal(0),
    max_amount=Decimal(50_000),
)
