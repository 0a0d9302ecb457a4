"""Declarative validation checks for any table, and a 0 to 100 quality score computed from their results."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import alias_columns
from tillhouse.functions.money import amount_if, coalesce_zero, percent
from tillhouse.sources.frames import union_all

SEVERITIES = {
    "schema": "critical",
    "not_null": "critical",
    "unique": "critical",
    "fk": "critical",
    "format": "warning",
    "range": "warning",
}

# Maps each quality dimension to its (violation count, total checked) columns.
QUALITY_DIMENSIONS = {
    "completeness": ("nulls", "required_cells"),
    "uniqueness": ("repeats", "key_cells"),
    "validity": ("invalid", "row_count"),
    "integrity": ("orphans", "row_count"),
}

# Each dimension's percentage weight in the score, and the maximum score for a table with a critical issue.
SCORE_WEIGHTS = {"completeness": 40, "uniqueness": 20, "validity": 30, "integrity": 10}
CRITICAL_SCORE_CAP = 80


class InvariantViolationError(RuntimeError):
    """Raised when a job's output violates an invariant."""


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise `InvariantViolationError` with a sample row if `violations_df` is not empty."""
    if sample := violations_df.take(1):
        raise InvariantViolationError(f"{message}: {sample[0]}")


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for a table. Column-level rules are skipped for columns the table does not have.

    `formats` maps a column to a parser that returns null for malformed values; a range on such a column applies
    to the parsed value. `parents` maps a foreign key to a single-column DataFrame of valid parent ids.
    """

    required: Sequence[str] = ()
    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    formats: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    ranges: Mapping[str, tuple[object, object]] = field(default_factory=dict)
    parents: Mapping[str, DataFrame] = field(default_factory=dict)


def run_checks(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Return one row per check, passed or failed: `column_name`, `rule_name`, `severity`, `issue_count` and `detail`.

    The schema check also reports the table's `row_count`. Each unique or foreign key rule needs one scan, and all
    other checks share those scans. Keys are pre-aggregated before the shuffle, so hot keys do not cause skew.
    """
    missing_columns = [name for name in rules.required if name not in df.columns]
    unique_columns = [name for name in df.columns if name in rules.unique]
    group_size = F.col("_copies")
    aggregates = {"_copies": F.count("*")}
    pending_checks = [
        _build_check_struct(
            ",".join(missing_columns),
            "schema",
            F.lit(len(missing_columns)),
            "columns are missing",
            coalesce_zero(F.sum(group_size)),
        )
    ]
    results = []
    for name in df.columns:
        orphan_checks = []
        for rule, is_violation, detail in _value_violation_conditions(name, rules):
            # Key violations can be derived from the value counts, and null foreign keys are always among the orphans.
            key_check = _build_check_struct(
                name, rule, F.sum(amount_if(is_violation, group_size)), detail
            )
            if name in unique_columns[:1]:
                pending_checks.append(key_check)
            elif name in rules.parents and rule == "not_null":
                orphan_checks.append(key_check)
            else:
                aggregates[f"_{rule}_{name}"] = F.count_if(is_violation)
                pending_checks.append(
                    _build_check_struct(name, rule, F.sum(f"_{rule}_{name}"), detail)
                )
        if name in rules.parents:
            value_counts = df.groupBy(name).agg(F.count("*").alias("_copies"))
            orphans = value_counts.join(
                rules.parents[name].toDF(name), name, "left_anti"
            )
            results.append(
                _aggregate_checks(
                    orphans,
                    [
                        *orphan_checks,
                        _build_check_struct(
                            name, "fk", F.sum(group_size), "values have no parent row"
                        ),
                    ],
                )
            )

    for name in unique_columns:
        value_counts = df.groupBy(name).agg(*alias_columns(aggregates))
        results.append(
            _aggregate_checks(
                value_counts,
                [
                    *pending_checks,
                    _build_check_struct(
                        name, "unique", F.sum(group_size - 1), "values repeat"
                    ),
                ],
            )
        )
        pending_checks = []
    if pending_checks:
        results.append(
            _aggregate_checks(df.agg(*alias_columns(aggregates)), pending_checks)
        )
    return union_all(results)


def _value_violation_conditions(
    column: str, rules: ValidationRules
) -> Iterator[tuple[str, Column, str]]:
    """Yield (rule name, violation condition, detail) for each row-level rule on the column."""
    raw = F.col(column)
    value = rules.formats[column](raw) if column in rules.formats else raw
    if column in rules.not_null:
        yield "not_null", raw.isNull(), "values are missing"
    if column in rules.formats:
        yield "format", raw.isNotNull() & value.isNull(), "values cannot be read"
    if column in rules.ranges:
        low, high = rules.ranges[column]
        yield "range", ~value.between(low, high), f"values lie outside {low} to {high}"


def _build_check_struct(
    column: str,
    rule: str,
    issue_count: Column,
    detail: str,
    row_count: Column | None = None,
) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule_name"),
        F.lit(SEVERITIES[rule]).alias("severity"),
        coalesce_zero(issue_count).cast("long").alias("issue_count"),
        F.lit(detail).alias("detail"),
        F.lit(row_count).cast("long").alias("row_count"),
    )


def _aggregate_checks(df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def get_failed_checks(checks: DataFrame) -> DataFrame:
    """Return the checks with at least one issue."""
    return checks.where(F.col("issue_count") > 0).drop("row_count")


def compute_quality_score(
    checks: DataFrame, weights: Mapping[str, float] = SCORE_WEIGHTS
) -> DataFrame:
    """Aggregate `run_checks` output into one row: `row_count`, `failed_checks` and the `with_quality_score` columns."""
    return with_quality_score(
        checks.agg(*alias_columns(quality_score_aggregates())), weights
    )


def quality_score_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions over `run_checks` output that `with_quality_score` needs."""
    rule = F.col("rule_name")
    has_failed = F.col("issue_count") > 0
    row_count = F.max("row_count")

    def count_issues(*rule_names: str) -> Column:
        return F.sum(amount_if(rule.isin(*rule_names), "issue_count"))

    return {
        "row_count": row_count,
        "failed_checks": F.count_if(has_failed),
        "nulls": count_issues("not_null"),
        "required_cells": row_count * F.count_if(rule == "not_null"),
        "repeats": count_issues("unique"),
        "key_cells": row_count * F.count_if(rule == "unique"),
        "invalid": count_issues("format", "range"),
        "orphans": count_issues("fk"),
        "is_critical": F.bool_or(has_failed & (F.col("severity") == "critical")),
    }


def with_quality_score(
    metrics_df: DataFrame, weights: Mapping[str, float] = SCORE_WEIGHTS
) -> DataFrame:
    """Convert the `QUALITY_DIMENSIONS` counts to percentages and add a weighted `score`, capped if `is_critical`.

    An empty table scores 0 for completeness and 100 for every other dimension.
    """
    dimension_scores = {
        dimension: F.coalesce(
            percent(
                F.greatest(F.col(total_col) - F.col(violation_col), F.lit(0)), total_col
            ),
            F.lit(100.0),
        )
        for dimension, (violation_col, total_col) in QUALITY_DIMENSIONS.items()
    }
    dimension_scores["completeness"] = F.when(
        F.col("row_count") > 0, dimension_scores["completeness"]
    ).otherwise(0.0)
    weighted_score = sum(
        F.col(dimension) * weight for dimension, weight in weights.items()
    ) / sum(weights.values())
    score = F.least(weighted_score, F.when(F.col("is_critical"), CRITICAL_SCORE_CAP))
    intermediate_columns = {
        name for pair in QUALITY_DIMENSIONS.values() for name in pair
    } - {"row_count"}
    return (
        metrics_df.withColumns(dimension_scores)
        .withColumn("score", score)
        .drop("is_critical", *intermediate_columns)
    )
