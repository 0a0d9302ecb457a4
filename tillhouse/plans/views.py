"""The semantic layer: named views for querying the warehouse with SQL.

Installed view names and their reporting date are stored in the warehouse. Any session with the warehouse location can
register them as temporary views, which reflect the facts as stored at registration time.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import branches, customers, executive, fraud
from tillhouse.analytics.facts import Facts, variance_measures
from tillhouse.plans.runlog import RunLog
from tillhouse.session import map_concurrently, once
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.store import TableStore, overwrite_change
from tillhouse.warehouse import star
from tillhouse.warehouse.dimensions import read_current_members
from tillhouse.workspace import observe_row_count

log = logging.getLogger(__name__)

INSTALLED_VIEWS = "installed_views"

# Session config key holding the root path of the warehouse whose views are open.
_OPEN_WAREHOUSE_SETTING = "spark.tillhouse.openWarehouse"


def business_views(
    store: TableStore, as_of: date, *, share_totals: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each view. Views read only warehouse tables, never sources or other views.

    Most views start by aggregating the facts per account. With `share_totals`, intended for callers that read every
    view, the first builder to need these totals checkpoints them for the others to reuse.
    """
    # These ids are never null in stored facts, but Spark infers a not-null filter for whichever one a view joins on.
    # Applying both in every view lets a query that uses the same aggregates from several views scan the facts once.
    facts = star.read_transaction_facts(store).where(
        F.col("customer_id").isNotNull() & F.col("branch_id").isNotNull()
    )
    dim_customer = read_current_members(store, "customer")
    dim_branch = read_current_members(store, "branch")

    @once
    def get_facts() -> Facts:
        if not share_totals:
            return facts
        return facts.with_account_totals(
            **executive.summary_measures(),
            **customers.period_measures(as_of),
            **variance_measures(),
            **fraud.signal_measures(),
        )

    return {
        "executive_kpi": lambda: executive.summarize_kpis(get_facts()),
        "branch_performance": lambda: branches.rank_by_volume(get_facts(), dim_branch),
        "customer_360": lambda: customers.build_profiles(
            get_facts(), dim_customer, as_of
        ),
        "monthly_trend": lambda: executive.monthly_trend(facts),
        "loan_portfolio": lambda: star.loan_portfolio(store, as_of),
        "rfm_segments": lambda: customers.rfm_segments(get_facts(), as_of),
        "clv_projection": lambda: customers.lifetime_value(get_facts(), as_of),
        "churn_risk": lambda: customers.churn_risk(get_facts(), dim_customer, as_of),
        "cohort_retention": lambda: customers.cohort_retention(facts),
        "branch_efficiency": lambda: branches.score_efficiency(get_facts(), dim_branch),
        "state_league": lambda: branches.state_league(get_facts(), dim_branch),
        "branch_daily_anomaly": lambda: branches.detect_daily_anomalies(
            facts, dim_branch
        ),
        "customer_behavior_shift": lambda: customers.measure_behavior_shift(
            get_facts(), dim_customer, as_of
        ),
        "fraud_risk_score": lambda: fraud.score_customers(get_facts()),
    }


def install_views(store: TableStore, as_of: date) -> None:
    """Overwrite the warehouse's list of installed views with all business views."""
    view_rows = [(name, as_of) for name in business_views(store, as_of)]
    store.commit(
        overwrite_change(
            INSTALLED_VIEWS,
            create_small_dataframe(store.spark, view_rows, "name string, as_of date"),
        )
    )


def installed_views(
    store: TableStore, *, share_totals: bool = False
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each installed view, based on the current state of the warehouse."""
    as_of_by_view = dict(store.read(INSTALLED_VIEWS).collect())
    views_by_date = {
        as_of: business_views(store, as_of, share_totals=share_totals)
        for as_of in set(as_of_by_view.values())
    }
    store.spark.conf.set(_OPEN_WAREHOUSE_SETTING, store.files.root)
    return {
        name: views_by_date[as_of][name]
        for name, as_of in sorted(as_of_by_view.items())
    }


def open_views(store: TableStore, names: Sequence[str] | None = None) -> list[str]:
    """Register all installed views, or only `names`, as temporary views. Does not write to the store."""
    views = installed_views(store)
    names = list(views if names is None else names)
    if unknown := sorted(set(names) - set(views)):
        raise LookupError(f"{store.files.root} has no view {', '.join(unknown)}")
    map_concurrently(
        store.spark, lambda name: views[name]().createOrReplaceTempView(name), names
    )
    return names


def refresh_open_views(store: TableStore) -> None:
    """Refresh the session's temporary views over this warehouse after a load."""
    if store.spark.conf.get(_OPEN_WAREHOUSE_SETTING, None) == store.files.root:
        open_views(
            store, list(filter(store.spark.catalog.tableExists, installed_views(store)))
        )


def publish_views(
    spark: SparkSession, views: Mapping[str, Callable[[], DataFrame]], run_log: RunLog
) -> DataFrame:
    """Create or replace each temporary view, and verify it by reading all of its columns through the view name.

    A failing view does not block the others. All failures are raised together at the end.
    """

    def publish_view(name: str) -> Exception | None:
        try:
            with run_log.step(name) as step:
                views[name]().createOrReplaceTempView(name)
                df, observation = observe_row_count(spark.table(name))
                df.write.format("noop").mode("append").save()
                step.rows_processed = observation.get["row_count"]
        except Exception as error:
            log.error("View %s could not be published: %s", name, error)
            return error
        return None

    if errors := [
        error for error in map_concurrently(spark, publish_view, views) if error
    ]:
        raise ExceptionGroup(
            f"{len(errors)} of {len(views)} views could not be published", errors
        )
    report = [
        (step.step_name, step.status, step.rows_processed)
        for step in run_log.steps
        if step.step_name in views
    ]
    return create_small_dataframe(
        spark, sorted(report), "view_name string, status string, row_count long"
    )


def activity_by_subject(store: TableStore) -> DataFrame:
    """Query the views for volume and transaction, account and customer counts at bank, branch and customer level."""
    open_views(store, ["executive_kpi", "branch_performance", "customer_360"])
    return store.spark.sql("""
        SELECT 'executive_kpi' AS view_name, 0L AS subject_id, txn_count, total_volume,
               active_accounts AS account_count, active_customers AS customer_count
        FROM executive_kpi
        UNION ALL
        SELECT 'branch_performance', branch_id, txn_count, total_volume, unique_accounts, unique_customers
        FROM branch_performance
        UNION ALL
        SELECT 'customer_360', customer_id, txn_count, total_volume, distinct_accounts, NULL
        FROM customer_360
    """)
