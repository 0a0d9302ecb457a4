"""Row-level business constraints for the core tables."""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.domain import (
    ACCOUNT_STATUSES,
    ACCOUNT_TYPES,
    LOAN_STATUSES,
    TRANSACTION_TYPES,
)
from tillhouse.functions.parsing import is_email
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.frames import union_all

# Maps each table to its foreign key columns and the parent tables they reference.
FOREIGN_KEYS = {
    "employees": {"branch_id": "branches"},
    "accounts": {"customer_id": "customers", "branch_id": "branches"},
    "loans": {"customer_id": "customers", "branch_id": "branches"},
    "bank_transactions": {"account_id": "accounts", "related_account_id": "accounts"},
}

MIN_BIRTH_DATE = date(1900, 1, 1)
RATE_RANGE = (Decimal("0.01"), Decimal("99.99"))


def admission_rules() -> dict[str, dict[str, Column]]:
    """Return the conditions a row must meet to be loaded into the core tables, keyed by table and rule name."""
    return {
        "accounts": {
            "type_domain": F.col("account_type").isin(*ACCOUNT_TYPES),
            "status_domain": F.col("status").isin(*ACCOUNT_STATUSES),
        },
        "loans": {
            "principal_positive": F.col("principal_amount") > 0,
            "term_positive": F.col("term_months") > 0,
            "rate_range": F.col("interest_rate") > 0,
            "status_domain": F.col("status").isin(*LOAN_STATUSES),
        },
        "bank_transactions": {
            "type_domain": F.col("transaction_type").isin(*TRANSACTION_TYPES),
            "amount_positive": F.col("amount") > 0,
        },
    }


def business_rules(as_of: date) -> dict[str, dict[str, Column]]:
    """Return the rules for auditing stored rows: a stricter, extended version of the admission rules."""
    rules = admission_rules()
    rules["customers"] = {
        "email_format": is_email("email"),
        "birth_range": F.col("date_of_birth").between(MIN_BIRTH_DATE, as_of),
    }
    rules["loans"]["rate_range"] = F.col("interest_rate").between(*RATE_RANGE)
    rules["bank_transactions"]["self_transfer"] = F.col("related_account_id") != F.col(
        "account_id"
    )
    return rules


def find_violations(tables: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Return one row per source row and violated rule. As in a SQL CHECK constraint, nulls are not violations."""
    violations = [
        _to_violation_rows(
            "customers",
            _find_duplicate_emails(tables["customers"]),
            F.lit("email_unique"),
        )
    ]
    for table_name, rules in business_rules(as_of).items():
        df = tables[table_name]
        violated_rules = F.array_compact(
            F.array(*(F.when(~condition, name) for name, condition in rules.items()))
        )
        has_violation = ~reduce(Column.__and__, rules.values())
        violations.append(
            _to_violation_rows(
                table_name, df.where(has_violation), F.explode(violated_rules)
            )
        )
        for column, parent in FOREIGN_KEYS.get(table_name, {}).items():
            orphans = df.dropna(subset=column).join(
                select_primary_key(tables[parent]).toDF(column), column, "left_anti"
            )
            violations.append(
                _to_violation_rows(
                    table_name, orphans.select(*df.columns), F.lit(f"fk_{column}")
                )
            )
    return union_all(violations)


def select_primary_key(df: DataFrame) -> DataFrame:
    return df.select(df.columns[0])


def _find_duplicate_emails(customers: DataFrame) -> DataFrame:
    with_email = customers.dropna(subset="email")
    with_email_count = lookup_join(
        with_email, with_email.groupBy("email").count(), ["email"]
    )
    return with_email_count.where(F.col("count") > 1).select("customer_id")


def _to_violation_rows(table_name: str, df: DataFrame, rule_name: Column) -> DataFrame:
    row_id = F.col(df.columns[0]).cast("string")
    return df.select(
        F.lit(table_name).alias("table_name"),
        row_id.alias("row_id"),
        rule_name.alias("rule_name"),
    )
