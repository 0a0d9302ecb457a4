"""Breakdowns of the wide transactions table by user-selected columns."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY_TOTAL
from tillhouse.operators.windows import with_row_number
from tillhouse.workspace import materialize_with_count

METRICS = {"Sum": "sum(amount)", "Count": "count(*)"}


class Breakdown(NamedTuple):
    """A drilldown request: grouping columns (`by`), a metric from `METRICS` and an optional group limit (`top`)."""

    by: Sequence[str]
    metric: str = "Sum"
    top: int | None = None


# Shown until the user selects columns: monthly product mix, top branch and age group pairs by transaction count,
# and top customer and year pairs by volume.
DEFAULT_BREAKDOWNS = (
    Breakdown(("branch_state", "account_type", "transaction_type", "month_start")),
    Breakdown(("branch_name", "age_group"), "Count", 10),
    Breakdown(("customer_id", "txn_year"), "Sum", 25),
)


def compute_breakdown(wide_df: DataFrame, breakdown: Breakdown) -> DataFrame:
    """Return `list_position`, `members` and `metric_value` per group, ranked by descending metric value.

    Ties are broken by the group keys as strings. Transactions with a null in any grouping column are excluded.
    """
    by, metric, top = breakdown
    if unknown_columns := [name for name in by if name not in wide_df.columns]:
        raise ValueError(
            f"There is no column {', '.join(unknown_columns)}; choose from {', '.join(wide_df.columns)}"
        )
    if metric not in METRICS:
        raise ValueError(
            f"There is no metric {metric}; choose from {', '.join(METRICS)}"
        )

    metric_value = F.expr(METRICS[metric]).cast(MONEY_TOTAL)
    groups_df = (
        wide_df.dropna(subset=list(by))
        .groupBy(*dict.fromkeys(by))
        .agg(metric_value.alias("metric_value"), (-metric_value).alias("shortfall"))
        .select(
            F.array(*(F.col(name).cast("string") for name in by)).alias("members"),
            "metric_value",
            "shortfall",
        )
    )
    order_by = ["shortfall", "members"]
    groups_df, group_count = materialize_with_count(
        groups_df if top is None else groups_df.orderBy(*order_by).limit(top)
    )
    return with_row_number(groups_df, order_by, "list_position", group_count).select(
        "list_position", "members", "metric_value"
    )
