"""Factories for source rows with valid defaults, and helpers to write them as Parquet. All data is synthetic."""

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.schemas import SOURCE_SCHEMAS


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts. Missing columns are null; dates, timestamps and decimals may be strings."""
    schema = to_arrow_schema(SOURCE_SCHEMAS[table_name], timestamp_utc=False)

    def convert(value, data_type):
        if value is not None and pa.types.is_decimal(data_type):
            return Decimal(str(value))
        if isinstance(value, str) and pa.types.is_timestamp(data_type):
            return datetime.fromisoformat(value)
        if isinstance(value, str) and pa.types.is_date(data_type):
            return date.fromisoformat(value)
        return value

    records = [
        {
            column: convert(value, schema.field(column).type)
            for column, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def write_bank(folder, **tables):
    """Write all source tables to `folder` and return its path. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            Path(folder) / f"{table_name}.parquet",
        )
    return str(folder)


def append_file(folder, table_name, rows):
    """Add a Parquet part file to a table directory, with a later modification time than the previous parts."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    path = table_dir / f"part-{part_index}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    os.utime(path, (1_700_000_000 + part_index, 1_700_000_000 + part_index))


def copy_tables(source_dir, folder, *table_names):
    for table_name in table_names:
        append_file(folder, table_name, read_rows(source_dir, table_name))
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def branch(branch_id, **overrides):
    defaults = {
        "address": "1 High St",
        "city": "Alder",
        "state": "North",
        "zip_code": "00100",
    }
    return {
        "branch_id": branch_id,
        "branch_name": f"Branch {branch_id}",
        **defaults,
        **overrides,
    }


def make_employee(employee_id, **overrides):
    defaults = {
        "first_name": "Kim",
        "last_name": "Lee",
        "job_role": "Teller",
        "hire_date": "2020-01-01",
    }
    return {"employee_id": employee_id, "branch_id": 1, **defaults, **overrides}


def customer(customer_id, **overrides):
    return {
        "customer_id": customer_id,
        "first_name": "Ada",
        "last_name": f"Number{customer_id}",
        "email": f"c{customer_id}@example.com",
        "phone": "555-0100",
        "address": "2 Low Rd",
        "city": "Alder",
        "state": "North",
        "zip_code": "00100",
        "date_of_birth": "1990-06-15",
        "join_date": "2020-01-01",
        **overrides,
    }


def make_customer_change(change_id, customer_id, changed_at, **overrides):
    defaults = {
        "first_name": "Ada",
        "last_name": f"Number{customer_id}",
        "city": "Alder",
        "state": "North",
    }
    return {
        "change_id": change_id,
        "customer_id": customer_id,
        "changed_at": changed_at,
        **defaults,
        **overrides,
    }


def account(account_id, **overrides):
    defaults = {
        "account_type": "Checking",
        "balance": 100,
        "open_date": "2020-01-01",
        "status": "Active",
    }
    return {
        "account_id": account_id,
        "customer_id": 1,
        "branch_id": 1,
        **defaults,
        **overrides,
    }


def loan(loan_id, **overrides):
    defaults = {
        "principal_amount": 1200,
        "interest_rate": 5,
        "term_months": 12,
        "start_date": "2025-06-30",
    }
    keys = {"loan_id": loan_id, "customer_id": 1, "branch_id": 1}
    return {**keys, "loan_type": "Auto", "status": "Active", **defaults, **overrides}


def transaction(transaction_id, amount=10, at="2025-06-02 12:00:00", **overrides):
    defaults = {
        "account_id": 1,
        "transaction_type": "Deposit",
        "amount": amount,
        "transaction_date": at,
    }
    return {"transaction_id": str(transaction_id), **defaults, **overrides}


def make_feed_row(
    landing_id, transaction_id, amount="10.00", at="2026-01-05 12:00:00", **overrides
):
    metadata = {
        "landing_id": landing_id,
        "source_file": "day1.csv",
        "received_at": "2026-01-05 13:00:00",
    }
    return {
        **metadata,
        **transaction("", amount, at),
        "transaction_id": transaction_id,
        **overrides,
    }


def make_request(request_id, request_type, at="2026-01-02 09:00:00", **overrides):
    return {
        "request_id": request_id,
        "request_type": request_type,
        "requested_at": at,
        **overrides,
    }
