"""Detect schema drift and amount distribution drift in source data."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.calendar import month_start
from tillhouse.functions.columns import count_true
from tillhouse.functions.parsing import parse_amount, parse_timestamp
from tillhouse.operators.quantiles import get_keys_at_positions

# Spark types in the same category are treated as equivalent. Any unlisted type uses its own name as its category.
TYPE_CATEGORIES = {
    "byte": "integer",
    "short": "integer",
    "long": "integer",
    "timestamp_ntz": "timestamp",
    "string": "text",
}
TEXT_PARSERS = {"decimal": parse_amount, "timestamp": parse_timestamp}

# Lower bound on bin fractions, which keeps the logarithm in the stability index finite for empty bins.
MIN_BIN_FRACTION = 0.0001


def get_type_category(data_type: DataType) -> str:
    return TYPE_CATEGORIES.get(data_type.typeName(), data_type.typeName())


def fingerprint(schema: StructType) -> str:
    """Return a hash of the column names and type categories, independent of column order."""
    columns = sorted(
        (field.name, get_type_category(field.dataType)) for field in schema
    )
    return hashlib.sha256(repr(columns).encode()).hexdigest()


def schema_drift(df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return one row per column in either schema, with its drift status and how many values a cast would lose."""
    expected_categories = {
        field.name: get_type_category(field.dataType) for field in expected_schema
    }
    actual_categories = {
        field.name: get_type_category(field.dataType) for field in df.schema
    }

    def count_cast_failures(name: str) -> Column:
        parser = (
            TEXT_PARSERS.get(expected_categories[name])
            if actual_categories[name] == "text"
            else None
        )
        converted = (
            parser(name)
            if parser
            else F.col(name).cast("string").try_cast(expected_schema[name].dataType)
        )
        return F.count(name) - F.count(converted)

    def compare_column(name: str) -> Column:
        expected = expected_categories.get(name)
        actual = actual_categories.get(name)
        if expected and actual:
            drift = "none" if expected == actual else "retyped"
        else:
            drift = "missing" if expected else "added"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(expected).cast("string").alias("expected_kind"),
            F.lit(actual).cast("string").alias("found_kind"),
            F.lit(drift).alias("drift"),
            F.lit(drift != "none").alias("is_critical"),
            (count_cast_failures(name) if drift == "retyped" else F.lit(None))
            .cast("long")
            .alias("lost_values"),
        )

    comparisons = F.array(*map(compare_column, expected_categories | actual_categories))
    return df.agg(comparisons.alias("columns")).select(F.inline("columns"))


def compute_amount_psi(
    baseline_df: DataFrame, recent_df: DataFrame, num_bins: int = 10
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of recent amounts, using exact baseline quantile bins."""
    baseline_count = baseline_df.count()
    quantile_positions = [
        -(-i * baseline_count // num_bins) - 1 for i in range(1, num_bins)
    ]
    bin_edges = get_keys_at_positions(
        baseline_df, ["amount"], quantile_positions, baseline_count
    )
    bin_number = count_true(
        F.col("amount") > bin_edges[pos][0]
        for pos in quantile_positions
        if pos in bin_edges
    ).alias("bin")
    baseline_bin_counts = dict(baseline_df.groupBy(bin_number).count().collect())

    def compute_bin_psi(bin_index: int) -> Column:
        baseline_fraction = max(
            baseline_bin_counts.get(bin_index, 0) / max(baseline_count, 1),
            MIN_BIN_FRACTION,
        )
        recent_fraction = F.greatest(
            F.count_if(F.col("bin") == bin_index) / F.count("*"),
            F.lit(MIN_BIN_FRACTION),
        )
        return (recent_fraction - baseline_fraction) * F.log(
            recent_fraction / baseline_fraction
        )

    return (
        recent_df.where(F.lit(baseline_count > 0))
        .select(month_start("transaction_date").alias("month_start"), bin_number)
        .groupBy("month_start")
        .agg(
            F.count("*").alias("txn_count"),
            sum(map(compute_bin_psi, range(num_bins))).alias("stability_index"),
        )
    )
