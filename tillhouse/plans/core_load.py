"""Load the exports into core tables, enforcing constraints and quarantining the rows that violate them."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import case_when
from tillhouse.operators.joins import lookup_join, with_parent_flag
from tillhouse.quality.constraints import (
    FOREIGN_KEYS,
    admission_rules,
    select_primary_key,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import BankTables
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.store import TableStore, overwrite_change
from tillhouse.workspace import materialize_with_metrics

log = logging.getLogger(__name__)

# Parent tables load before their children. Tables within a stage load concurrently.
LOAD_STAGES = (
    ("branches", "customers"),
    ("employees", "accounts", "loans"),
    ("bank_transactions",),
)

NULLABLE_COLUMNS = {
    "user_name",
    "access_role",
    "description",
    "related_account_id",
    "channel",
}
VALIDATION_STATUSES = ("accepted", "invalid", "orphaned")


def load_core_tables(bank: BankTables, store: TableStore) -> DataFrame:
    """Atomically overwrite the core and `<table>_quarantine` tables, and return row counts by table and status.

    A row whose parent wasn't accepted is orphaned, so a rejection cascades to all descendant rows.
    """

    def validate_table(name: str) -> tuple[DataFrame, dict]:
        metrics = {
            status: F.count_if(F.col("verdict") == status)
            for status in VALIDATION_STATUSES
        }
        return materialize_with_metrics(
            _with_validation_status(name, bank[name], store), **metrics
        )

    summary = []
    is_accepted = F.col("verdict") == "accepted"
    with store.transaction():
        for stage in LOAD_STAGES:
            tables = [name for name in stage if _source_exists(bank, name)]
            changes = []
            for name, (df, counts) in zip(
                tables,
                map_concurrently(store.spark, validate_table, tables),
                strict=True,
            ):
                changes.append(
                    overwrite_change(
                        name, df.where(is_accepted).drop("verdict", "reason")
                    )
                )
                changes.append(
                    overwrite_change(f"{name}_quarantine", df.where(~is_accepted))
                )
                summary.append(
                    (name, *(counts[status] for status in VALIDATION_STATUSES))
                )
            store.commit(*changes)
    schema = (
        "table_name string, accepted_rows long, invalid_rows long, orphaned_rows long"
    )
    return create_small_dataframe(store.spark, summary, schema)


def _source_exists(bank: BankTables, name: str) -> bool:
    if not (exists := bank.has(name)):
        log.warning("Skipping %s, which is missing from %s", name, bank.files.root)
    return exists


def _with_validation_status(table: str, df: DataFrame, store: TableStore) -> DataFrame:
    """Add the validation status as `verdict` and, for rejected rows, the first violated rule as `reason`."""
    checked_df = df.withColumn("fault", _first_violation(table, df.columns))
    if table == "customers":
        checked_df = _flag_duplicate_emails(checked_df)
    reasons = [(F.col("fault").isNotNull(), F.col("fault"))]
    for column, parent in FOREIGN_KEYS.get(table, {}).items():
        parent_keys_df = select_primary_key(
            store.read_or_empty(parent, SOURCE_SCHEMAS[parent])
        )
        checked_df = with_parent_flag(
            checked_df, column, parent_keys_df, f"has_{column}"
        )
        reasons.append(
            (F.col(column).isNotNull() & ~F.col(f"has_{column}"), f"fk_{column}")
        )
    status = case_when(
        [(F.col("reason").isNull(), "accepted"), (F.col("fault").isNull(), "orphaned")],
        "invalid",
    )
    return checked_df.withColumn("reason", case_when(reasons)).select(
        *df.columns, status.alias("verdict"), "reason"
    )


def _first_violation(table: str, columns: list[str]) -> Column:
    null_checks = [
        (F.col(name).isNull(), f"missing_{name}")
        for name in columns
        if name not in NULLABLE_COLUMNS
    ]
    return case_when(
        [
            *null_checks,
            *(
                (~is_valid, name)
                for name, is_valid in admission_rules().get(table, {}).items()
            ),
        ]
    )


def _flag_duplicate_emails(customers_df: DataFrame) -> DataFrame:
    """Flag duplicate email addresses. The otherwise valid customer with the lowest id keeps the address."""
    owners_df = (
        customers_df.where(F.col("fault").isNull())
        .groupBy("email")
        .agg(F.min("customer_id").alias("owner_id"))
    )
    violation = F.when(F.col("owner_id") < F.col("customer_id"), "email_unique")
    return lookup_join(customers_df, owners_df, ["email"]).withColumn(
        "fault", F.coalesce("fault", violation)
    )
