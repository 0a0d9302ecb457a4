"""Builders for the lake's medallion zones: bronze (raw), silver (cleansed) and gold (star schema).

Each zone's tables are replaced in a single commit, so an interrupted run can safely be restarted.
"""

import logging
from collections.abc import Mapping
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.calendar import age_group_by_days, date_key
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.runlog import Step
from tillhouse.quality import cleansing, gate, validation
from tillhouse.session import map_concurrently
from tillhouse.sources import csv
from tillhouse.sources.files import FileStore
from tillhouse.sources.frames import count_table_rows
from tillhouse.sources.schemas import SOURCE_SCHEMAS, TEXT
from tillhouse.sources.store import TableChange, TableStore, overwrite_change
from tillhouse.warehouse import dimensions

log = logging.getLogger(__name__)

# Maps each lake table to its source table.
LAKE_SOURCES = {
    "branches": "branches",
    "employees": "employees",
    "customers": "customers",
    "accounts": "accounts",
    "loans": "loans",
    "transactions": "transaction_feed",
}
LAKE_SCHEMAS = {name: SOURCE_SCHEMAS[source] for name, source in LAKE_SOURCES.items()}
GOLD_TABLES = (
    "dim_branch",
    "dim_customer",
    "dim_account",
    "dim_date",
    "fact_transaction",
    "loans",
)

# The core system's own transaction files lack these columns. The first three are derived; the channel stays null.
OPTIONAL_COLUMNS = ("landing_id", "source_file", "received_at", "channel")
RECORD_NO = "_record_no"

STAR_ROW_SCHEMA = (
    "landing_id long, transaction_key long, transaction_id string, date_key int, account_id long, customer_id long,"
    "branch_id long, branch_state string, age_group string, transaction_type string, amount decimal(18,2)"
)


def build_bronze(
    sources: FileStore, bronze: TableStore, step: Step, single_line: bool = False
) -> None:
    """Ingest each `<table>.csv` as strings, adding ingestion time, source file and the raw text of malformed records.

    The step's `issue_count` is the number of malformed records (those whose field count differs from the header's).
    """
    available_tables = [name for name in LAKE_SCHEMAS if sources.exists(f"{name}.csv")]
    for name in sorted(LAKE_SCHEMAS.keys() - available_tables):
        log.warning("Skipping %s: %s is missing", name, sources.path(f"{name}.csv"))

    def build_ingest_change(name: str) -> TableChange:
        required_columns = [
            column
            for column in LAKE_SCHEMAS[name].names
            if column not in OPTIONAL_COLUMNS
        ]
        raw_df = csv.read_csv_records(
            bronze.spark,
            sources.path(f"{name}.csv"),
            required_columns,
            single_line=single_line,
        )
        raw_df = _with_lineage(raw_df) if name == "transactions" else raw_df
        bronze_df = raw_df.drop(*csv.POSITION_COLUMNS).withColumn(
            "_ingested_at", F.current_timestamp()
        )
        return overwrite_change(
            name, bronze_df, measures={"ragged_count": F.count(csv.RAGGED)}
        )

    # Every input record is written as one row, so the input and output counts are equal.
    step.rows_in = step.rows_processed = sum(
        bronze.commit(
            *map_concurrently(bronze.spark, build_ingest_change, available_tables)
        )
    )
    step.issue_count = sum(
        bronze.measured(name)["ragged_count"] for name in available_tables
    )
    if step.issue_count:
        log.warning(
            "%d records have more or fewer fields than their header", step.issue_count
        )


def _with_lineage(df: DataFrame) -> DataFrame:
    if "landing_id" not in df.columns:
        df = csv.with_record_numbers(df, RECORD_NO, "landing_id")
        df = df.withColumn("landing_id", F.col("landing_id").cast(TEXT))
    encoded_file_name = F.substring_index(csv.SOURCE_FILE, "/", -1)
    defaults = {
        "source_file": F.url_decode(
            F.replace(encoded_file_name, F.lit("+"), F.lit("%2B"))
        ),
        "received_at": F.current_timestamp(),
        "channel": F.lit(None),
    }
    return df.withColumns(
        {name: defaults[name].cast(TEXT) for name in defaults if name not in df.columns}
    )


def cleanse_tables(raw_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Cast the raw tables to their declared schemas, and drop unparseable and duplicate transactions."""
    typed_tables = {
        name: csv.cast_to_schema(df, LAKE_SCHEMAS[name])
        for name, df in raw_tables.items()
    }
    return typed_tables | {
        "transactions": cleansing.clean(typed_tables["transactions"])
    }


def build_silver(
    raw_tables: Mapping[str, DataFrame],
    silver: TableStore,
    step: Step,
    row_counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Overwrite each silver table whose cleansed input is non-empty, and return this run's clean transactions.

    Validation results are recorded in `transaction_checks` and on the step; failed checks do not stop the build.
    `row_counts` holds the row counts of the raw tables, if already known.
    """
    step.rows_in, clean_tables = sum(
        (row_counts or count_table_rows(raw_tables)).values()
    ), cleanse_tables(raw_tables)
    with silver.transaction():
        changes = [
            overwrite_change(
                name, df, unless_empty=True, measures=_amount_total_aggregates(df)
            )
            for name, df in clean_tables.items()
        ]
        rows_written = dict(zip(clean_tables, silver.commit(*changes), strict=True))
        transactions, accounts = (
            silver.read(name) if rows_written[name] else clean_tables[name].limit(0)
            for name in ("transactions", "accounts")
        )
        checks = validation.run_checks(transactions, gate.transaction_rules(accounts))
        silver.commit(
            overwrite_change(
                "transaction_checks",
                checks,
                measures=validation.quality_score_aggregates(),
            )
        )

    metrics = silver.measured("transaction_checks") | {
        "row_count": rows_written["transactions"]
    }
    quality = validation.with_quality_score(
        silver.spark.createDataFrame(pa.Table.from_pylist([metrics]))
    ).first()
    step.rows_processed, step.dq_score, step.issue_count = (
        sum(rows_written.values()),
        quality.score,
        quality.failed_checks,
    )
    return transactions


def _amount_total_aggregates(df: DataFrame) -> dict[str, Column]:
    return {"amount_total": F.sum("amount")} if "amount" in df.columns else {}


def build_gold(
    clean_tables: Mapping[str, DataFrame],
    gold: TableStore,
    step: Step,
    as_of: date,
    row_counts: Mapping[str, int] | None = None,
) -> bool:
    """Rebuild the star schema unless a dimension would be empty, and return whether it was rebuilt.

    Facts with an unknown account, customer or branch get a null key. `row_counts` holds the row counts of the clean
    tables, if already known.
    """
    master_tables = ("branches", "customers", "accounts", "loans")
    row_counts = (
        {name: row_counts[name] for name in master_tables}
        if row_counts
        else count_table_rows({name: clean_tables[name] for name in master_tables})
    )
    if empty_tables := [
        name for name in ("branches", "customers", "accounts") if not row_counts[name]
    ]:
        log.warning(
            "The star schema is not built: there are no %s",
            " and no ".join(empty_tables),
        )
        step.rows_in, step.rows_processed = sum(row_counts.values()), 0
        return False

    customers = dimensions.customer_members(clean_tables["customers"], as_of)
    members = {
        "branch": (
            dimensions.branch_members(clean_tables["branches"]),
            row_counts["branches"],
        ),
        "customer": (
            customers.withColumn(
                "age_group", age_group_by_days("date_of_birth", as_of)
            ),
            row_counts["customers"],
        ),
        "account": (
            dimensions.account_members(clean_tables["accounts"]),
            row_counts["accounts"],
        ),
    }

    def build_dimension_change(dimension: str) -> TableChange:
        df, count = members[dimension]
        df = dimensions.with_surrogate_keys(
            df, f"{dimension}_key", [f"{dimension}_id"], row_count=count
        )
        return overwrite_change(f"dim_{dimension}", df)

    other_changes = overwrite_change("loans", clean_tables["loans"]), overwrite_change(
        "dim_date", dimensions.build_date_dimension(clean_tables["transactions"])
    )
    with gold.transaction():
        rows_written = gold.commit(
            *map_concurrently(gold.spark, build_dimension_change, members),
            *other_changes,
        )
        facts = _build_facts(gold, clean_tables)
        (fact_count,) = gold.commit(
            overwrite_change(
                "fact_transaction", facts, measures=_amount_total_aggregates(facts)
            )
        )
    step.rows_in, step.rows_processed = (
        sum(row_counts.values()) + fact_count,
        sum(rows_written) + fact_count,
    )
    return True


def _build_facts(gold: TableStore, clean_tables: Mapping[str, DataFrame]) -> DataFrame:
    joined_df = lookup_join(
        clean_tables["transactions"],
        dimensions.with_account_dimension_keys(gold, clean_tables["accounts"], "left"),
        ["account_id"],
    )
    # The landing id is already unique, so reusing it avoids generating surrogate keys for the largest table.
    return joined_df.select(
        F.col("landing_id").alias("transaction_key"),
        "transaction_id",
        date_key("transaction_date").alias("date_key"),
        "customer_key",
        "account_key",
        "branch_key",
        "transaction_type",
        "amount",
        "transaction_date",
    )


def read_star(gold: TableStore, *extra_columns: str) -> DataFrame:
    """Left-join the facts to their dimensions and select the `STAR_ROW_SCHEMA` columns plus `extra_columns`."""
    star_df = (
        gold.read("fact_transaction")
        .join(
            gold.read("dim_branch").withColumnRenamed("state", "branch_state"),
            "branch_key",
            "left",
        )
        .join(gold.read("dim_account"), "account_key", "left")
        .join(gold.read("dim_customer"), "customer_key", "left")
    )
    return star_df.withColumn("landing_id", F.col("transaction_key")).select(
        *StructType.fromDDL(STAR_ROW_SCHEMA).names, *extra_columns
    )
