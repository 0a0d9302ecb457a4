"""Governance jobs. Each takes a Spark session and an input directory, and returns a report or export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import REPORTING_DATE
from tillhouse.governance import access, erasure, retention, subject_access
from tillhouse.sources.folders import BankTables
from tillhouse.sources.frames import create_small_dataframe, union_all
from tillhouse.sources.store import TableStore


def branch_row_security(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the account, loan and employee counts and amounts visible to each user under branch row-level security."""
    bank = BankTables(spark, data_dir)
    return access.build_visibility_report(
        {name: bank[name] for name in access.SECURED_TABLES}
    )


def secured_table_export(
    spark: SparkSession, data_dir: str, *, user_name: str, table: str = "accounts"
) -> DataFrame:
    """Return the accounts, loans or employees that a user is authorized to see."""
    if table not in access.SECURED_TABLES:
        raise ValueError(
            f"{table} is not among the secured tables {', '.join(access.SECURED_TABLES)}"
        )
    bank = BankTables(spark, data_dir)
    return access.visible_rows(bank[table], bank["employees"], user_name)


def masked_customer_export(
    spark: SparkSession,
    data_dir: str,
    *,
    roles: Sequence[str] = ("executive", "analyst"),
) -> DataFrame:
    """Export the customers once per reader role, masking contact details for unauthorized roles."""
    columns = (
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "address",
        "city",
        "state",
        "date_of_birth",
    )
    customers = BankTables(spark, data_dir)["customers"]
    return union_all(
        access.mask_customers_for_role(customers, role).select(
            F.lit(role).alias("reader_role"), *columns
        )
        for role in roles
    )


def subject_access_export(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Export all rows linked to customers with a data subject access request, and return the manifest."""
    return subject_access.build_manifest(
        subject_access.export_subject_data(
            BankTables(spark, data_dir), TableStore(spark, store_dir)
        )
    )


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    request_type: str = "DataAccess",
) -> DataFrame:
    """Permanently redact the PII of customers with a request of `request_type`, and return all stored rows.

    The customer master and its change history are persisted in the store; the source tables are not modified.
    """
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    erasure.load_and_erase(
        bank,
        store,
        bank["service_requests"].where(F.col("request_type") == request_type),
    )
    return erasure.stored_rows(store)


def history_archive(spark: SparkSession, data_dir: str, *, store_dir: str) -> DataFrame:
    """Append posted transactions and the ETL step log to the history tables managed by `retention_purge`."""
    row_counts = retention.archive(
        BankTables(spark, data_dir), TableStore(spark, store_dir)
    )
    return create_small_dataframe(
        spark, list(row_counts.items()), "table_name string, rows_added long"
    )


def retention_purge(
    spark: SparkSession, history_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Purge log rows older than seven years and transactions older than ten from the history tables."""
    return retention.purge(TableStore(spark, history_dir), as_of)
