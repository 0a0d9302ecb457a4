"""Data quality jobs. Each takes a Spark session and the source data directory, and returns a report."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import FEED_CHECK_DATE, REPORTING_DATE
from tillhouse.plans.runlog import RunLog
from tillhouse.quality import cleansing, constraints, drift, gate, validation
from tillhouse.quality.coverage import JoinedFeed
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import TableStore, append_change, overwrite_change
from tillhouse.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def feed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule that the raw transactions violate, with its severity and the number of affected rows."""
    tables = BankTables(spark, data_dir)
    rules = gate.transaction_rules(tables["accounts"], as_landed=True)
    issues = materialize(
        validation.get_failed_checks(
            validation.run_checks(tables.as_delivered("transaction_feed"), rules)
        )
    )
    severities = [issue.severity for issue in issues.collect()]
    log.info(
        "The feed has %d critical issues and %d warnings",
        *map(severities.count, ("critical", "warning")),
    )
    return issues.drop("detail")


def feed_quality_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Score the feed from 0 to 100 in each zone and decide whether it may be promoted.

    Every score is recorded in the step log. The first zone below its threshold is marked failed and later zones are
    skipped. With `enforce`, a failed gate also fails the job, which blocks downstream jobs. `gated_lake_promotion`
    applies the same gates while it builds the zones.
    """
    tables = BankTables(spark, data_dir)
    scores = materialize(
        gate.score_feed_by_zone(tables["transaction_feed"], tables["accounts"])
    )
    run_log = RunLog(
        spark, resolve_output_folder(spark, store_dir), "feed_quality_gate"
    )
    gate_error = None
    for row in scores.collect():
        zone = row.zone_name
        step_name = f"promote_from_{row.zone_name}"
        if gate_error:
            run_log.skip(step_name, rows_in=row.row_count, dq_score=row.score)
            continue
        try:
            with run_log.step(step_name) as step:
                step.rows_in, step.dq_score = row.row_count, row.score
                gate.enforce_quality_gate(zone, row.score, gate.MIN_SCORES[zone])
        except gate.QualityGateError as error:
            log.warning("The feed may not be promoted: %s", error)
            gate_error = error
    if enforce and gate_error:
        raise gate_error
    return scores


def constraint_violations(
    spark: SparkSession, data_dir: str, *, as_of: date = REPORTING_DATE
) -> DataFrame:
    """List every row in the core tables that violates a business or foreign key constraint."""
    tables = BankTables(spark, data_dir)
    table_names = ("branches", "customers", "accounts", "loans", "bank_transactions")
    return constraints.find_violations(
        {name: tables[name] for name in table_names}, as_of
    )


def schema_drift_check(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Compare the feed's schema with that of `bank_transactions`, and count the values lost to type changes.

    The feed's schema fingerprint is appended to a history table, along with the columns that block promotion. With
    `enforce`, any blocking column also fails the job.
    """
    tables = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    feed = tables.as_delivered("transaction_feed")
    report = materialize(
        drift.schema_drift(feed, tables.as_delivered("bank_transactions").schema)
    )
    blocking_columns = sorted(
        row.column_name for row in report.collect() if row.is_critical
    )
    fingerprint_df = spark.range(1, numPartitions=1).select(
        F.lit("transaction_feed").alias("table_name"),
        F.lit(drift.fingerprint(feed.schema)).alias("fingerprint"),
        F.current_timestamp().alias("ingested_at"),
        F.lit(blocking_columns).cast("array<string>").alias("blocking_columns"),
    )
    store.commit(
        append_change("schema_fingerprints", fingerprint_df),
        overwrite_change("schema_drift", report),
    )
    if blocking_columns:
        error = gate.QualityGateError(
            f"transaction_feed has critical drift in {', '.join(blocking_columns)}"
        )
        if enforce:
            raise error
        log.warning("Promotion is blocked: %s", error)
    return report


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column completeness of the feed joined to its accounts, customers and branches."""
    return _build_joined_feed(BankTables(spark, data_dir)).column_completeness()


def quality_center_score(
    spark: SparkSession, data_dir: str, *, as_of: date = FEED_CHECK_DATE
) -> DataFrame:
    """Return the feed's overall quality score and the age of its latest transaction at the start of `as_of`."""
    return _build_joined_feed(BankTables(spark, data_dir)).overall_score(as_of)


def amount_drift_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the feed's amounts against the historical data the models were trained on."""
    tables = BankTables(spark, data_dir)
    return drift.compute_amount_psi(
        tables["bank_transactions"], cleansing.clean(tables["transaction_feed"])
    )


def _build_joined_feed(tables: BankTables) -> JoinedFeed:
    return JoinedFeed(
        tables["transaction_feed"],
        tables["accounts"],
        tables["customers"],
        tables["branches"],
    )
