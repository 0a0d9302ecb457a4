"""Validation rules for the transaction feed, and the minimum quality score for promotion from each zone."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import count_true, alias_columns
from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.parsing import parse_amount, parse_timestamp
from tillhouse.operators.joins import with_parent_flag
from tillhouse.quality import cleansing
from tillhouse.quality.validation import ValidationRules, with_quality_score

MIN_SCORES = {"bronze": 80, "silver": 95, "gold": 99}

# Round to nine decimal places so floating-point error cannot fail a score that is exactly at the threshold.
_SCORE_PLACES = 9

REQUIRED_COLUMNS = (
    "transaction_id",
    "account_id",
    "transaction_type",
    "amount",
    "transaction_date",
)
NOT_NULL_COLUMNS = ("transaction_id", "account_id", "amount")
AMOUNT_RANGE = (Decimal("0.01"), Decimal(1_000_000_000))


class QualityGateError(RuntimeError):
    """Raised when data does not meet the quality requirements for promotion from its zone."""


def transaction_rules(
    accounts: DataFrame, *, as_landed: bool = False
) -> ValidationRules:
    """Return the rules for typed transactions or, with `as_landed`, for raw rows with string amounts and dates."""
    return ValidationRules(
        required=REQUIRED_COLUMNS,
        not_null=NOT_NULL_COLUMNS,
        unique=["transaction_id"],
        formats=(
            {"amount": parse_amount, "transaction_date": parse_timestamp}
            if as_landed
            else {}
        ),
        ranges={"amount": AMOUNT_RANGE},
        parents={"account_id": accounts.select("account_id")},
    )


def score_feed_by_zone(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per zone with the score of the feed rows it would hold and whether it `passed` its threshold.

    Bronze holds every row, silver the first parseable row per id, and gold the silver rows with a non-null id and a
    known account. All three are scored from one aggregation by id, so the feed is read once and no zone is built.
    """
    typed_df = with_parent_flag(
        cleansing.cast_feed_types(feed),
        "account_id",
        accounts.select("account_id"),
        "has_account",
    )
    violation_conditions = {
        "invalid": ~F.col("amount").between(*AMOUNT_RANGE),
        "orphans": ~F.col("has_account"),
    }
    parseable_landing_id = F.when(cleansing.is_parseable(), F.col("landing_id"))
    metrics_by_id = typed_df.groupBy("transaction_id").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - 1).alias("repeats"),
        F.sum(count_true(F.col(name).isNull() for name in NOT_NULL_COLUMNS)).alias(
            "nulls"
        ),
        *(
            F.count_if(condition).alias(name)
            for name, condition in violation_conditions.items()
        ),
        *(
            F.min_by(condition, parseable_landing_id).alias(f"first_{name}")
            for name, condition in violation_conditions.items()
        ),
    )

    def build_deduplicated_aggregates(is_in_zone: Column) -> dict[str, Column]:
        return {
            "row_count": F.count_if(is_in_zone),
            "repeats": F.lit(0),
            "nulls": F.count_if(is_in_zone & F.col("transaction_id").isNull()),
            **{
                name: F.count_if(is_in_zone & F.col(f"first_{name}"))
                for name in violation_conditions
            },
        }

    aggregates_by_zone = {
        "bronze": {
            name: coalesce_zero(F.sum(name))
            for name in ("row_count", "repeats", "nulls", *violation_conditions)
        },
        "silver": build_deduplicated_aggregates(F.col("first_orphans").isNotNull()),
        "gold": build_deduplicated_aggregates(
            ~F.col("first_orphans") & F.col("transaction_id").isNotNull()
        ),
    }
    zone_structs = [
        F.struct(
            F.lit(zone).alias("zone_name"),
            F.lit(MIN_SCORES[zone]).alias("minimum"),
            *alias_columns(aggregates),
        )
        for zone, aggregates in aggregates_by_zone.items()
    ]
    metrics_by_zone = metrics_by_id.agg(F.array(*zone_structs).alias("zones")).select(
        F.inline("zones")
    )
    score_inputs = {
        "required_cells": F.col("row_count") * len(NOT_NULL_COLUMNS),
        "key_cells": F.col("row_count"),
        "is_critical": F.col("nulls") + F.col("repeats") + F.col("orphans") > 0,
    }
    passed = F.round("score", _SCORE_PLACES) >= F.col("minimum")
    return (
        with_quality_score(metrics_by_zone.withColumns(score_inputs))
        .withColumn("passed", passed)
        .drop("minimum")
    )


def enforce_quality_gate(zone: str, score: float, min_score: float) -> None:
    """Raise `QualityGateError` to block promotion if the zone's score is below `min_score`."""
    if round(score, _SCORE_PLACES) < min_score:
        raise QualityGateError(
            f"{zone} scores {score:.2f}, below its minimum of {min_score:g}"
        )
