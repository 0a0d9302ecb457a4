"""Multi-step job entry points. Each takes a session and a source directory, and returns its output or a report.

Tables and the step log are written to `store_dir`. If it is omitted, a job uses an empty store in the shared folder.
CSV jobs can split a large file across tasks when `single_line` is set, which requires that no value has a line break.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domain import PRIOR_EXPORT_DATE, REPORTING_DATE
from tillhouse.plans import audit, views, zones
from tillhouse.plans.core_load import load_core_tables
from tillhouse.plans.lake import ZONES, Lake
from tillhouse.plans.refresh import CloseSnapshot, refresh_warehouse
from tillhouse.plans.runlog import LOG_FOLDER, RunLog, read_step_log
from tillhouse.quality.gate import MIN_SCORES, REQUIRED_COLUMNS
from tillhouse.sources.folders import BankTables
from tillhouse.sources.frames import create_small_dataframe, union_numbered
from tillhouse.sources.schemas import require_columns
from tillhouse.sources.store import TableStore
from tillhouse.warehouse import star


def bronze_ingest(
    spark: SparkSession,
    csv_dir: str,
    *,
    store_dir: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Ingest the six CSV sources unchanged into the bronze zone, with lineage, and profile the resulting tables."""
    lake = Lake(spark, store_dir)
    lake.refresh(csv_dir, REPORTING_DATE, ["bronze"], single_line)
    return lake.landed_profile()


def source_export_ingest(
    spark: SparkSession,
    csv_dir: str,
    *,
    store_dir: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Ingest the core system's CSV exports, and return each transaction with its source file and record number."""
    lake = Lake(spark, store_dir)
    lake.refresh(csv_dir, REPORTING_DATE, ["bronze"], single_line)
    return lake.landed_records()


def silver_transform(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Cast, cleanse and validate already ingested tables into the silver zone, and return its transactions."""
    bank = BankTables(spark, data_dir)
    lake = Lake(spark, store_dir)
    with RunLog(spark, lake.root, "silver_transform").step("silver") as step:
        # A column missing from the Parquet files would be read as nulls, and cleansing would then drop every row.
        if bank.has("transaction_feed"):
            require_columns(
                "transaction_feed",
                bank.as_delivered("transaction_feed").columns,
                REQUIRED_COLUMNS,
            )
        transactions_df = zones.build_silver(_get_lake_tables(bank), lake.silver, step)
    return transactions_df.drop("source_file", "received_at")


def gold_star_build(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Build the gold zone's star schema from the cleansed feed, and return the facts joined to their dimensions."""
    lake = Lake(spark, store_dir)
    raw_tables = _get_lake_tables(BankTables(spark, data_dir))
    with RunLog(spark, lake.root, "gold_star_build").step("gold") as step:
        is_built = zones.build_gold(
            zones.cleanse_tables(raw_tables), lake.gold, step, as_of
        )
    return (
        zones.read_star(lake.gold)
        if is_built
        else create_small_dataframe(spark, [], zones.STAR_ROW_SCHEMA)
    )


def medallion_refresh(
    spark: SparkSession,
    csv_dir: str,
    *,
    store_dir: str | None = None,
    only: Sequence[str] = ZONES,
    single_line: bool = False,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Refresh the lake from CSV sources to star schema, or just the zones in `only`, and return a table inventory."""
    lake = Lake(spark, store_dir)
    lake.refresh(csv_dir, as_of, only, single_line)
    return lake.inventory()


def gated_lake_promotion(
    spark: SparkSession,
    csv_dir: str,
    *,
    store_dir: str | None = None,
    min_bronze: float = MIN_SCORES["bronze"],
    min_silver: float = MIN_SCORES["silver"],
    min_gold: float = MIN_SCORES["gold"],
    single_line: bool = False,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Refresh the lake, stopping at the first failed quality gate so a bad batch never overwrites valid gold data."""
    min_scores = dict(zip(ZONES, (min_bronze, min_silver, min_gold), strict=True))
    return Lake(spark, store_dir).promote(csv_dir, as_of, min_scores, single_line)


def source_bulk_load(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load the exports into core tables, parents first, and quarantine the rows that violate a constraint."""
    return load_core_tables(BankTables(spark, data_dir), TableStore(spark, store_dir))


def warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Refresh the warehouse's calendar, dimensions, facts and aggregates from the current exports."""
    bank = BankTables(spark, data_dir)
    snapshot = CloseSnapshot(
        as_of,
        bank["branches"],
        bank["customers"],
        bank["accounts"],
        bank["bank_transactions"],
    )
    return refresh_warehouse(TableStore(spark, store_dir), snapshot)


def warehouse_master_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    prior_close: date = PRIOR_EXPORT_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Refresh the warehouse from the prior and then the current close snapshot, reporting every step of both runs.

    Loading the snapshots in order gives each fact the point-in-time owner and branch of its account.
    """
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    run_reports = [
        refresh_warehouse(store, snapshot)
        for snapshot in _build_close_snapshots(bank, prior_close, as_of)
    ]
    return union_numbered(run_reports, "run_no")


def semantic_layer_publish(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Load dimensions and facts, install the fourteen business views over them, and query each view once."""
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    run_log = RunLog(spark, store.files.root, "semantic_layer_publish")
    with run_log.step("dimensions"):
        star.load_dimensions(
            store, bank, as_of, "branch", "customer", "account", "loan"
        )
    with run_log.step("facts") as step:
        transactions_change = star.insert_transactions_change(
            store, bank["bank_transactions"], bank["accounts"]
        )
        step.rows_processed = sum(
            store.commit(
                transactions_change,
                star.loan_snapshot_change(store, bank["loans"], as_of),
            )
        )
    views.install_views(store, as_of)
    return views.publish_views(
        spark, views.installed_views(store, share_totals=True), run_log
    )


def semantic_layer_open(
    spark: SparkSession, store_dir: str, *, only: Sequence[str] | None = None
) -> DataFrame:
    """Register the installed views, or just those in `only`, in this session and list them. No data is loaded."""
    view_names = views.open_views(TableStore(spark, store_dir), only)
    return create_small_dataframe(
        spark, [(name,) for name in view_names], "view_name string"
    )


def lasting_views_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    prior_close: date = PRIOR_EXPORT_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Refresh the warehouse from two close snapshots, querying the persisted views from a new session after each.

    The views are installed once, after the first snapshot. The result contains activity at bank, branch
    and customer level.
    """
    bank = BankTables(spark, data_dir)
    store = TableStore(spark, store_dir)
    activity = []
    for snapshot in _build_close_snapshots(bank, prior_close, as_of):
        refresh_warehouse(store, snapshot)
        if not store.has(views.INSTALLED_VIEWS):
            star.load_dimensions(store, bank, as_of, "loan")
            store.commit(star.loan_snapshot_change(store, bank["loans"], as_of))
            views.install_views(store, as_of)
        activity.append(
            views.activity_by_subject(TableStore(spark.newSession(), store.files.root))
        )
    # A union inherits the session of its first DataFrame, so start with an empty one in the caller's session.
    activity = union_numbered(activity, "run_no")
    return create_small_dataframe(spark, [], activity.schema).union(activity)


def audit_log_steps(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Load step log events into the audit table: one row per attempt, with its status and duration."""
    store = TableStore(spark, store_dir)
    audit.update_audit_table(store, _read_step_events(spark, data_dir))
    return audit.read_audit_table(store)


def audit_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest step attempt and the twenty most recent failures, for on-call monitoring."""
    return audit.summarize_run_health(
        audit.attempts(_read_step_events(spark, data_dir))
    )


def audit_step_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which load steps fail, hang or run long, and when each last succeeded."""
    return audit.summarize_step_reliability(
        audit.attempts(_read_step_events(spark, data_dir))
    )


def _build_close_snapshots(
    bank: BankTables, prior_close: date, as_of: date
) -> list[CloseSnapshot]:
    prior_transactions_df = bank["bank_transactions"].where(
        F.col("transaction_date") < prior_close + timedelta(days=1)
    )
    return [
        CloseSnapshot(
            prior_close,
            bank["branches"],
            bank["customers"],
            bank["accounts_prior"],
            prior_transactions_df,
        ),
        CloseSnapshot(
            as_of,
            bank["branches"],
            bank["customers"],
            bank["accounts"],
            bank["bank_transactions"],
        ),
    ]


def _read_step_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the step log written by these jobs if `data_dir` is a store, otherwise the exported step log."""
    bank = BankTables(spark, data_dir)
    return (
        read_step_log(spark, data_dir)
        if bank.files.exists(LOG_FOLDER)
        else bank["etl_step_log"]
    )


def _get_lake_tables(bank: BankTables) -> dict[str, DataFrame]:
    return {name: bank.or_empty(source) for name, source in zones.LAKE_SOURCES.items()}
