"""Helpers for comparing Spark results with DuckDB and inspecting query plans."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime

import duckdb

from tillhouse.sources.schemas import SOURCE_SCHEMAS


def run_sql(data_dir, query):
    """Run a DuckDB query over the source tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples. Timestamps are naive UTC, regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    normalized_rows = [
        tuple(v.replace(tzinfo=None) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]
    return sorted(normalized_rows, key=_sort_key)


def assert_matches_sql(result_df, data_dir, query):
    columns, expected = run_sql(data_dir, query)
    assert result_df.columns == columns
    double_indices = {
        i for i, (_, dtype) in enumerate(result_df.dtypes) if dtype == "double"
    }

    def non_double_sort_key(row):
        return _sort_key(
            [value for i, value in enumerate(row) if i not in double_indices]
        )

    actual = collect_tuples(result_df)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=non_double_sort_key),
        sorted(expected, key=non_double_sort_key),
        strict=True,
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def get_physical_plan(df):
    """Return the formatted physical plan. After `df.collect()`, this is the final executed plan."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_key(row):
    return [(value is not None, value) for value in row]


def _values_match(ours, theirs):
    if isinstance(ours, list) and isinstance(theirs, list):
        return len(ours) == len(theirs) and all(map(_values_match, ours, theirs))
    if isinstance(ours, float) and theirs is not None:
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-9)
    return ours == theirs
