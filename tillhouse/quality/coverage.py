"""Completeness metrics for the feed joined to its accounts, customers and branches."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import whole_days_between
from tillhouse.functions.columns import alias_columns
from tillhouse.functions.money import percent
from tillhouse.functions.parsing import parse_amount, parse_timestamp


@dataclass(frozen=True)
class JoinedFeed:
    """Feed rows enriched with account, customer and branch columns. Unparseable dates count as null."""

    feed: DataFrame
    accounts: DataFrame
    customers: DataFrame
    branches: DataFrame

    def column_completeness(self) -> DataFrame:
        """Return the count and percentage of non-null values in each column."""
        return (
            self._summary()
            .select("line_count", F.inline("columns"))
            .withColumn("completeness_pct", percent("filled_rows", "line_count"))
            .drop("line_count")
        )

    def overall_score(self, as_of: date) -> DataFrame:
        """Return one row with the score (50% completeness, 25% id uniqueness, 25% valid amounts) and freshness."""
        distinct_id_count = (
            self.feed.select("transaction_id").distinct().agg(F.count("*")).scalar()
        )
        non_null_cells = F.aggregate(
            "columns",
            F.lit(0).cast("long"),
            lambda acc, column: acc + column.filled_rows,
        )
        metrics_df = self._summary().select(
            percent(non_null_cells, F.col("line_count") * F.size("columns")).alias(
                "completeness_pct"
            ),
            percent(distinct_id_count, "line_count").alias("uniqueness_pct"),
            percent("valid_amounts", "line_count").alias("valid_amount_pct"),
            "latest_transaction",
        )
        score = (
            F.col("completeness_pct") / 2
            + F.col("uniqueness_pct") / 4
            + F.col("valid_amount_pct") / 4
        )
        return metrics_df.select(
            "completeness_pct",
            "uniqueness_pct",
            "valid_amount_pct",
            score.alias("score"),
            "latest_transaction",
            whole_days_between(
                "latest_transaction", F.lit(as_of).cast("timestamp")
            ).alias("age_days"),
        )

    def _summary(self) -> DataFrame:
        """Return a single row of counts, or no rows for an empty feed.

        To avoid building the denormalized table, the feed is pre-aggregated by account, and each account's row
        count weights the non-null flags of the parent tables' columns.
        """
        parsed_df = self.feed.withColumn(
            "transaction_date", parse_timestamp("transaction_date")
        )
        joined_df = parsed_df.groupBy("account_id").agg(
            F.count("*").alias("line_count"),
            F.count_if(parse_amount("amount") > 0).alias("valid_amounts"),
            F.max("transaction_date").alias("latest_transaction"),
            F.struct(*(F.count(name).alias(name) for name in parsed_df.columns)).alias(
                "transaction_feed"
            ),
        )
        non_null_counts = {
            ("transaction_feed", name): F.col("transaction_feed")[name]
            for name in parsed_df.columns
        }
        for table, parent_df, foreign_keys in [
            ("accounts", self.accounts, ["customer_id", "branch_id"]),
            ("customers", self.customers, []),
            ("branches", self.branches, []),
        ]:
            join_key, *attributes = parent_df.columns
            non_null_flags = F.struct(
                *(F.col(name).isNotNull().alias(name) for name in attributes)
            )
            joined_df = joined_df.join(
                parent_df.select(join_key, *foreign_keys, non_null_flags.alias(table)),
                join_key,
                "left",
            )
            non_null_counts |= {
                (table, name): F.when(
                    F.col(table)[name], F.col("line_count")
                ).otherwise(0)
                for name in attributes
            }

        column_stats = [
            F.struct(
                *alias_columns(
                    {
                        "source_table": F.lit(table),
                        "column_name": F.lit(name),
                        "filled_rows": F.sum(count),
                    }
                )
            )
            for (table, name), count in non_null_counts.items()
        ]
        return joined_df.agg(
            F.sum("line_count").alias("line_count"),
            F.sum("valid_amounts").alias("valid_amounts"),
            F.max("latest_transaction").alias("latest_transaction"),
            F.array(*column_stats).alias("columns"),
        ).where(F.col("line_count") > 0)
