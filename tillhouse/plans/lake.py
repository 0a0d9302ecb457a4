"""The medallion pipeline as one job: from CSV files through bronze and silver to the star schema in gold."""

import logging
from collections.abc import Collection, Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.columns import count_true
from tillhouse.functions.money import MONEY_TOTAL, coalesce_zero
from tillhouse.plans import zones
from tillhouse.plans.runlog import RunLog, Step
from tillhouse.plans.zones import GOLD_TABLES, LAKE_SCHEMAS
from tillhouse.quality import cleansing, gate, validation
from tillhouse.sources.csv import RAGGED, cast_to_schema
from tillhouse.sources.files import FileStore
from tillhouse.sources.frames import create_small_dataframe, union_all
from tillhouse.sources.schemas import CLEAN_FEED, TEXT
from tillhouse.sources.store import TableStore
from tillhouse.workspace import resolve_output_folder

log = logging.getLogger(__name__)

ZONES = ("bronze", "silver", "gold")


class Lake:
    """The bronze, silver and gold table stores under one root, along with their run log."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = resolve_output_folder(spark, root)
        self.bronze, self.silver, self.gold = (
            TableStore(spark, f"{self.root}/{zone}") for zone in ZONES
        )

    def refresh(
        self,
        csv_dir: str,
        as_of: date,
        only: Collection[str] = ZONES,
        single_line: bool = False,
    ) -> None:
        """Build the zones in order, each from the previous zone's stored tables. A failure skips downstream zones."""
        if unknown_zones := set(only) - set(ZONES):
            raise ValueError(
                f"Unknown zones {sorted(unknown_zones)}; the lake has {', '.join(ZONES)}"
            )
        run_log = RunLog(self.spark, self.root, "lake_refresh")
        for zone in ZONES:
            if zone in only:
                with run_log.step(zone) as step:
                    self._build(zone, step, csv_dir, as_of, single_line)

    def promote(
        self,
        csv_dir: str,
        as_of: date,
        min_scores: Mapping[str, float],
        single_line: bool = False,
    ) -> DataFrame:
        """Build the zones until one fails its quality gate, and report each zone's status, score and stored totals.

        Bronze and silver retain a failing batch for inspection. Gold is scored before it is published.
        """
        run_log = RunLog(self.spark, self.root, "gated_lake_promotion")
        try:
            for zone in ZONES:
                with run_log.step(zone) as step, self.gold.transaction():
                    self._build(zone, step, csv_dir, as_of, single_line)
                    step.dq_score = (
                        step.dq_score if zone == "silver" else self._score(zone, step)
                    )
                    gate.enforce_quality_gate(zone, step.dq_score, min_scores[zone])
        except gate.QualityGateError as error:
            log.warning("Promotion is blocked: %s", error)
            for zone in ZONES[len(run_log.steps) :]:
                run_log.skip(zone)

        gate_statuses = {"SUCCESS": "PASSED", "FAILED": "BLOCKED", "SKIPPED": "SKIPPED"}
        tables = "transactions", "transactions", "fact_transaction"
        report = [
            (
                zone,
                gate_statuses[step.status],
                step.dq_score,
                *self._holdings(zone, table),
            )
            for zone, step, table in zip(ZONES, run_log.steps, tables, strict=True)
        ]
        schema = f"zone_name string, status string, score double, stored_rows long, amount_total {MONEY_TOTAL}"
        return create_small_dataframe(self.spark, report, schema)

    def landed_tables(self) -> dict[str, DataFrame]:
        """Return the bronze tables, with an empty DataFrame for any that is missing."""
        return {
            name: self.bronze.read_or_empty(name, schema)
            for name, schema in LAKE_SCHEMAS.items()
        }

    def cleansed_tables(self) -> dict[str, DataFrame]:
        """Return the silver tables, with an empty DataFrame for any that is missing."""
        schemas = LAKE_SCHEMAS | {"transactions": CLEAN_FEED}
        return {
            name: self.silver.read_or_empty(name, schema)
            for name, schema in schemas.items()
        }

    def landed_profile(self) -> DataFrame:
        """Count rows, null cells and text characters in each bronze table, for reconciliation with the source."""

        def profile_table(name: str) -> DataFrame:
            schema = LAKE_SCHEMAS[name]
            null_count = count_true(F.col(field.name).isNull() for field in schema)
            char_count = sum(
                coalesce_zero(F.length(field.name))
                for field in schema
                if field.dataType == TEXT
            )
            return self.bronze.read(name).agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                coalesce_zero(F.sum(null_count)).alias("null_cells"),
                coalesce_zero(F.sum(char_count)).alias("text_chars"),
            )

        empty_df = create_small_dataframe(
            self.spark,
            [],
            "table_name string, row_count long, null_cells long, text_chars long",
        )
        return union_all(
            [
                empty_df,
                *(
                    profile_table(name)
                    for name in LAKE_SCHEMAS
                    if self.bronze.has(name)
                ),
            ]
        )

    def landed_records(self) -> DataFrame:
        """Return the bronze transactions with their source file, record number and, for ragged rows, extra fields.

        Files that already include a `landing_id` are not renumbered.
        """
        records_df = cast_to_schema(
            self.bronze.read("transactions"), LAKE_SCHEMAS["transactions"]
        )
        record_no = (
            F.col(zones.RECORD_NO)
            if zones.RECORD_NO in records_df.columns
            else F.lit(None).cast("long")
        )
        return records_df.select(
            "source_file",
            record_no.alias("record_no"),
            *(
                name
                for name in LAKE_SCHEMAS["transactions"].names
                if name not in zones.OPTIONAL_COLUMNS
            ),
            F.col(RAGGED).isNotNull().alias("is_ragged"),
            F.coalesce(F.col(RAGGED)["surplus_fields"], F.array()).alias(
                "surplus_fields"
            ),
        )

    def inventory(self) -> DataFrame:
        """Return the row count of every stored table, plus the total amount for typed transaction tables.

        Empty tables are listed only in bronze, where they indicate an empty source file. The metrics were
        recorded at write time, so no table is scanned.
        """
        tables = [
            (zone, name)
            for zone in ZONES
            for name in (GOLD_TABLES if zone == "gold" else LAKE_SCHEMAS)
        ]
        stats = [
            (zone, name, *self._holdings(zone, name))
            for zone, name in tables
            if getattr(self, zone).has(name)
        ]
        schema = f"zone_name string, table_name string, row_count long, amount_total {MONEY_TOTAL}"
        return create_small_dataframe(self.spark, stats, schema).where(
            "zone_name = 'bronze' OR row_count > 0"
        )

    def _holdings(self, zone: str, table: str) -> tuple[int, Decimal | None]:
        store = getattr(self, zone)
        metrics = store.measured(table) if store.has(table) else {"row_count": 0}
        amount_total = metrics.get("amount_total")
        return metrics["row_count"], amount_total and Decimal(amount_total)

    def _build(
        self, zone: str, step: Step, csv_dir: str, as_of: date, single_line: bool
    ) -> None:
        def get_row_counts(source_zone: str) -> dict[str, int]:
            return {name: self._holdings(source_zone, name)[0] for name in LAKE_SCHEMAS}

        if zone == "bronze":
            zones.build_bronze(
                FileStore.existing(self.spark, csv_dir), self.bronze, step, single_line
            )
        elif zone == "silver":
            zones.build_silver(
                self.landed_tables(), self.silver, step, get_row_counts("bronze")
            )
        else:
            zones.build_gold(
                self.cleansed_tables(), self.gold, step, as_of, get_row_counts("silver")
            )

    def _score(self, zone: str, step: Step) -> float:
        """Score the quality of all bronze transactions, or of reportable facts (with an id and a known account)."""
        tables = self.landed_tables() if zone == "bronze" else self.cleansed_tables()
        df = tables["transactions"]
        accounts_df = cast_to_schema(tables["accounts"], LAKE_SCHEMAS["accounts"])
        if zone == "bronze":
            df = cleansing.cast_feed_types(
                cast_to_schema(df, LAKE_SCHEMAS["transactions"])
            )
        else:
            # If the star schema could not be built, score the silver transactions it would have contained.
            df = (
                zones.read_star(self.gold, "transaction_date")
                if step.rows_processed
                else df
            )
            df = df.dropna(subset="transaction_id").join(
                accounts_df, "account_id", "left_semi"
            )
        return (
            validation.compute_quality_score(
                validation.run_checks(df, gate.transaction_rules(accounts_df))
            )
            .first()
            .score
        )
