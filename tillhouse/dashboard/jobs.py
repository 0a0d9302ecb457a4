"""Dashboard jobs. Each takes a SparkSession and the source table directory, and returns the data for one panel.

Transaction-based panels are filtered by `selection`. Given a `store_dir` populated by `dashboard_base_build`,
they read its wide table instead of joining the sources again.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import rfm_as_of_latest
from tillhouse.analytics.facts import Facts, booked_facts
from tillhouse.dashboard import base, customers, drilldown, overview, risk
from tillhouse.dashboard.selection import EVERYDAY_BANKING, UNFILTERED, Selection
from tillhouse.domain import REPORTING_DATE
from tillhouse.models import forecast
from tillhouse.session import map_concurrently
from tillhouse.sources.folders import BankTables, find_complete_source
from tillhouse.sources.frames import union_numbered
from tillhouse.sources.store import TableStore, overwrite_change


def dashboard_base_build(
    spark: SparkSession,
    data_dir: str,
    *,
    fallback_dirs: Sequence[str] = (),
    store_dir: str | None = None,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Store transactions joined to accounts, customers and branches, using the first complete source directory."""
    store = TableStore(spark, store_dir)
    base.build(
        find_complete_source(spark, [data_dir, *fallback_dirs], base.REQUIRED_TABLES),
        store,
        as_of,
    )
    return store.read("wide_transactions")


def dashboard_period_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = EVERYDAY_BANKING,
    store_dir: str | None = None,
) -> DataFrame:
    """Compare the KPIs of the selected period with those of the preceding period of equal length."""
    facts = _load_selected_facts(
        BankTables(spark, data_dir), selection.with_prior_period(), store_dir
    )
    return overview.compare_periods(facts, selection.first_day)


def dashboard_volume_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Aggregate volume and transaction count by type, product, state, branch, age group, year, quarter and month."""
    bank = BankTables(spark, data_dir)
    facts = _load_selected_facts(bank, selection, store_dir)
    return overview.volume_mix(
        facts, bank["customers"], bank["branches"], selection.ages_on
    )


def dashboard_drilldown(
    spark: SparkSession,
    data_dir: str,
    *,
    by: Sequence[str] = (),
    metric: str = "Sum",
    top: int | None = None,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Compute the Sum or Count of transactions `by` any wide table columns, optionally limited to the `top` groups.

    If `by` is empty, return the three default breakdowns, identified by `request_no`.
    """
    bank = BankTables(spark, data_dir)
    as_of = selection.ages_on
    wide_df = (
        TableStore(spark, store_dir).read("wide_transactions")
        if store_dir
        else base.build_wide_table(bank, as_of)
    )
    filtered_df = selection.apply(
        Facts(base.filter_complete_rows(wide_df)), bank["customers"], bank["branches"]
    ).rows()
    breakdowns = (
        [drilldown.Breakdown(by, metric, top)] if by else drilldown.DEFAULT_BREAKDOWNS
    )
    results = map_concurrently(
        spark,
        lambda breakdown: drilldown.compute_breakdown(filtered_df, breakdown),
        breakdowns,
    )
    return union_numbered(results, "request_no")


def dashboard_branch_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Score each active branch for profitability and efficiency against the other active branches."""
    bank = BankTables(spark, data_dir)
    return overview.score_branches(
        _load_selected_facts(bank, selection, store_dir), bank["branches"]
    )


def dashboard_operations_load(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Return transaction load by day of week and hour, with peak hours, weekend share and daily averages."""
    return overview.operations_load(
        _load_selected_facts(BankTables(spark, data_dir), selection, store_dir)
    )


def dashboard_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Return historical monthly volume with a forecast for the next twelve months."""
    return forecast.forecast_total_volume(
        _load_selected_facts(BankTables(spark, data_dir), selection, store_dir)
    )


def dashboard_rfm_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM) quantiles.

    Also writes the segment sizes and overall medians to the `rfm_summary` table.
    """
    rfm_df, customer_count = rfm_as_of_latest(
        _load_selected_facts(BankTables(spark, data_dir), selection, store_dir)
    )
    segmented_df = customers.rfm_segments(rfm_df, customer_count)
    TableStore(spark, store_dir).commit(
        overwrite_change(
            "rfm_summary", customers.rfm_summary(segmented_df, customer_count)
        )
    )
    return segmented_df


def dashboard_rfm_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the size of each RFM segment, with the median frequency and monetary value across all customers."""
    rfm_df, customer_count = rfm_as_of_latest(
        _load_selected_facts(BankTables(spark, data_dir), selection, store_dir)
    )
    return customers.rfm_summary(
        customers.rfm_segments(rfm_df, customer_count), customer_count
    )


def dashboard_value_deciles(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the distribution of customer value by decile."""
    return customers.value_deciles(
        *rfm_as_of_latest(
            _load_selected_facts(BankTables(spark, data_dir), selection, store_dir)
        )
    )


def dashboard_churn_tiers(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Return customer count, transaction count and volume for each of the five inactivity tiers."""
    rfm_df, _ = rfm_as_of_latest(
        _load_selected_facts(BankTables(spark, data_dir), selection, store_dir)
    )
    return customers.churn_tiers(rfm_df)


def dashboard_cohort_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the retention heat map: the percentage of each monthly cohort active in each month since it started."""
    return customers.cohort_matrix(
        _load_selected_facts(BankTables(spark, data_dir), selection, store_dir)
    )


def dashboard_risk_watchlist(
    spark: SparkSession,
    data_dir: str,
    *,
    selection: Selection = UNFILTERED,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the 25 highest-risk transactions, with surveillance metrics across all selected transactions."""
    bank = BankTables(spark, data_dir)
    return risk.build_watchlist(
        _load_selected_facts(bank, selection, store_dir), bank["branches"]
    )


def dashboard_loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loan book overall and by type, status and vintage."""
    return risk.summarize_loan_book(BankTables(spark, data_dir)["loans"])


def dashboard_rate_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return interest rate quartiles, whiskers and outlier counts for each loan type."""
    return risk.rate_distribution(BankTables(spark, data_dir)["loans"])


def _load_selected_facts(
    bank: BankTables, selection: Selection, store_dir: str | None
) -> Facts:
    facts = (
        base.read_stored_facts(TableStore(bank.spark, store_dir))
        if store_dir
        else booked_facts(bank)
    )
    return selection.apply(facts, bank["customers"], bank["branches"])
