"""Helpers for creating, unioning and counting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as a job summary. `rows` may be empty."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def union_numbered(dfs: Iterable[DataFrame], index_column: str) -> DataFrame:
    """Union DataFrames, prepending an `index_column` with each input's 1-based position."""
    return union_all(
        df.select(F.lit(index).alias(index_column), "*")
        for index, df in enumerate(dfs, start=1)
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table using a single Spark action."""
    counts = (
        df.agg(F.lit(name).alias("name"), F.count("*")) for name, df in tables.items()
    )
    return dict(union_all(counts).collect())
