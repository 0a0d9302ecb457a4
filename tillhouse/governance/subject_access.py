"""Everything that the bank holds about the customers who asked to see it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.folders import BankTables
from tillhouse.sources.frames import union_all
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.store import TableStore, overwrite_change

SUBJECT_KEY = "subject_id"
CUSTOMER_KEYED_TABLES = ("customers", "account_customers", "loans")
EXPORTED_TABLES = (*CUSTOMER_KEYED_TABLES, "accounts", "bank_transactions")


def export_subject_data(bank: BankTables, store: TableStore) -> dict[str, DataFrame]:
    """Write the linked rows of each table whole, as `subject_<table>`, once for every subject they belong to."""
    asked = (
        bank["service_requests"]
        .where(F.col("request_type") == "DataAccess")
        .select("customer_id")
        .distinct()
    )
    subjects = asked.join(bank["customers"], "customer_id", "left_semi")

    def own_rows(table: str) -> DataFrame:
        marked = bank[table].select(F.col("customer_id").alias(SUBJECT_KEY), "*")
        return marked.join(subjects.toDF(SUBJECT_KEY), SUBJECT_KEY, "left_semi")

    held = union_all(
        own_rows(table).select(SUBJECT_KEY, "account_id")
        for table in ("accounts", "account_customers")
    )
    accounts = (
        held.distinct()
        .join(bank["accounts"], "account_id")
        .select(SUBJECT_KEY, *bank["accounts"].columns)
    )
    with store.transaction():
        store.commit(
            overwrite_change("subject_accounts", accounts),
            *(
                overwrite_change(f"subject_{table}", own_rows(table))
                for table in CUSTOMER_KEYED_TABLES
            ),
        )
        # Once stored, the accounts have a known size. If that is small, no transaction is shuffled to find them.
        transactions = _subject_transactions(
            bank["bank_transactions"], store.read("subject_accounts")
        )
        store.commit(overwrite_change("subject_bank_transactions", transactions))
    return {table: store.read(f"subject_{table}") for table in EXPORTED_TABLES}


def build_manifest(exported: Mapping[str, DataFrame]) -> DataFrame:
    """The table of contents of an export: one line per subject and row."""
    return union_all(
        rows.select(
            F.col(SUBJECT_KEY).alias("customer_id"),
            F.lit(table).alias("table_name"),
            F.col(SOURCE_SCHEMAS[table].names[0]).cast("string").alias("row_id"),
        )
        for table, rows in exported.items()
    )


def _subject_transactions(transactions: DataFrame, accounts: DataFrame) -> DataFrame:
    held = accounts.select(SUBJECT_KEY, "account_id")
    made = transactions.join(held, "account_id")
    received = transactions.join(
        held.withColumnRenamed("account_id", "related_account_id"), "related_account_id"
    )
    from_others = received.join(held, [SUBJECT_KEY, "account_id"], "left_anti")
    return made.unionByName(from_others).select(SUBJECT_KEY, *transactions.columns)
