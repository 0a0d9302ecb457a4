"""Monthly time series. Each series has one row per month, so the date range bounds its window partition size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import explode_months


def fill_month_gaps(monthly_df: DataFrame, *keys: str) -> DataFrame:
    """Forward-fill the missing months in each series, flagging the added rows with `is_gap`."""
    next_month_start = F.lead("month_start").over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    return (
        monthly_df.withColumn(
            "_until", F.coalesce(F.add_months(next_month_start, -1), "month_start")
        )
        .withColumn("_month", explode_months("month_start", "_until"))
        .withColumns(
            {
                "is_gap": F.col("_month") > F.col("month_start"),
                "month_start": F.col("_month"),
            }
        )
        .drop("_until", "_month")
    )
