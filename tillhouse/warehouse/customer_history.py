"""The type 2 slowly changing dimension (SCD) for customers, and point-in-time lookups of customer location."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.facts import Facts
from tillhouse.functions.calendar import as_date
from tillhouse.operators.dedup import keep_last
from tillhouse.operators.joins import as_of_join, lookup_join
from tillhouse.sources.frames import union_all
from tillhouse.sources.store import (
    BUCKET,
    TableStore,
    append_change,
    overwrite_partitions_change,
)
from tillhouse.warehouse.dimensions import customer_members, with_surrogate_keys
from tillhouse.workspace import materialize_with_count, materialize_with_metrics

TRACKED_COLUMNS = ("first_name", "last_name", "city", "state")
EDIT_ORDER = ("changed_at", "change_id")
VERSION_ID_COLUMNS = ["customer_id", "effective_date"]

UNKNOWN_LOCATION = "UNK"

RETIRED_KEYS_TABLE = "retired_customer_keys"


def merge_customer_edits(
    store: TableStore, customers: DataFrame, edits: DataFrame, as_of: date
) -> None:
    """Merge edits into the stored `dim_customer`, regardless of arrival order or batching.

    History is recomputed only for customers with new edits or registrations, and only their buckets are rewritten.
    A version keeps its surrogate key even if a late edit changes its effective date. When a version merges into
    another, its key is recorded in `RETIRED_KEYS_TABLE` for `remap_retired_keys`. Every edit is retained in
    `customer_edits`, because a no-op edit can start a new version once a late-arriving edit precedes it.
    """
    with store.transaction():
        new_edits = store.absent(
            "customer_edits", edits.dropDuplicates(["change_id"]), ["change_id"]
        )
        store.commit(
            append_change(
                "customer_edits",
                new_edits.withColumn("effective_date", as_date("changed_at")),
            )
        )
        # A customer's registration may arrive after their first edits.
        registrations = store.absent(
            "dim_customer", customer_members(customers, as_of), VERSION_ID_COLUMNS
        )
        affected_customers = (
            store.last_written("customer_edits")
            .select("customer_id")
            .union(registrations.select("customer_id"))
        )
        affected_customers, metrics = materialize_with_metrics(
            store.bucketed(
                "dim_customer", affected_customers.distinct(), "customer_id"
            ),
            buckets=F.collect_set(BUCKET),
        )
        if not metrics["buckets"]:
            return

        existing_rows = (
            store.read("dim_customer")
            .where(F.col(BUCKET).isin(metrics["buckets"]))
            .drop(BUCKET)
        )
        history = existing_rows.drop("customer_key").unionByName(registrations)
        history = history.unionByName(
            store.read("customer_edits"), allowMissingColumns=True
        )
        daily_records = keep_last(history, VERSION_ID_COLUMNS, EDIT_ORDER).join(
            affected_customers, "customer_id", "left_semi"
        )
        daily_records, record_count = materialize_with_count(
            _with_version_keys(
                daily_records.join(
                    existing_rows.select("customer_key", *VERSION_ID_COLUMNS),
                    VERSION_ID_COLUMNS,
                    "left",
                )
            )
        )

        versions = _build_versions(daily_records)
        is_new = F.col("customer_key").isNull()
        new_versions = versions.where(is_new).drop("customer_key")
        new_versions = with_surrogate_keys(
            new_versions,
            "customer_key",
            VERSION_ID_COLUMNS,
            store.rows_written("dim_customer"),
            record_count,
        )
        unaffected_rows = existing_rows.join(
            affected_customers, "customer_id", "left_anti"
        ).select(*existing_rows.columns)
        rows = store.bucketed(
            "dim_customer",
            union_all([unaffected_rows, versions.where(~is_new), new_versions]),
            "customer_id",
        )
        retired_keys = daily_records.where(
            F.col("customer_key") != F.col("version_key")
        ).select("customer_key", *VERSION_ID_COLUMNS)
        store.commit(
            overwrite_partitions_change(
                "dim_customer",
                rows.hint("rebalance", BUCKET),
                BUCKET,
                metrics["buckets"],
            ),
            append_change(RETIRED_KEYS_TABLE, retired_keys),
        )


def remap_retired_keys(store: TableStore, facts: DataFrame) -> DataFrame:
    """Replace each retired `customer_key` with the key of the version that now covers its effective date."""
    if not store.rows_written(RETIRED_KEYS_TABLE):
        return facts
    retired_keys = store.read(RETIRED_KEYS_TABLE).withColumnRenamed(
        "effective_date", "day"
    )
    key_mapping = (
        retired_keys.join(
            store.read("dim_customer").withColumnRenamed("customer_key", "successor"),
            "customer_id",
        )
        .where(
            F.col("day").between(
                F.col("effective_date"), F.coalesce("expiration_date", "day")
            )
        )
        .select("customer_key", "successor")
    )
    joined = facts.join(key_mapping, "customer_key", "left")
    return joined.withColumn(
        "customer_key", F.coalesce("successor", "customer_key")
    ).select(*facts.columns)


def _with_version_keys(daily_records: DataFrame) -> DataFrame:
    """Flag rows with unchanged tracked attributes as `repeats`, and assign each row its version's earliest stored key.

    There is one row per customer and day, so the number of days bounds the window size regardless of edit volume.
    """
    history_window = Window.partitionBy("customer_id").orderBy("effective_date")
    full_history_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_window = Window.partitionBy("customer_id", "version")
    tracked_attributes = F.struct(*TRACKED_COLUMNS)
    key_effective_date = F.when(
        F.col("customer_key").isNotNull(), F.col("effective_date")
    )
    return (
        daily_records.withColumns(
            {
                name: F.max(name).over(full_history_window)
                for name in ("date_of_birth", "age_group")
            }
        )
        .withColumn(
            "repeats",
            F.lag(tracked_attributes)
            .over(history_window)
            .eqNullSafe(tracked_attributes),
        )
        .withColumn("version", F.count_if(~F.col("repeats")).over(history_window))
        .withColumn(
            "version_key",
            F.min_by("customer_key", key_effective_date).over(version_window),
        )
        .drop("version", *EDIT_ORDER)
    )


def _build_versions(daily_records: DataFrame) -> DataFrame:
    next_effective_date = F.lead("effective_date").over(
        Window.partitionBy("customer_id").orderBy("effective_date")
    )
    return (
        daily_records.where(~F.col("repeats"))
        .withColumns(
            {
                "expiration_date": F.date_sub(next_effective_date, 1),
                "is_current": next_effective_date.isNull(),
            }
        )
        .drop("repeats", "customer_key")
        .withColumnRenamed("version_key", "customer_key")
    )


def with_point_in_time_location(
    facts: Facts, customers: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return facts with the customer's `city` and `state` as of the end of the transaction day, plus `current_state`."""
    location_edits = edits.select(
        "customer_id",
        as_date("changed_at").alias("txn_day"),
        "city",
        "state",
        *EDIT_ORDER
    )
    daily_locations = keep_last(
        location_edits, ["customer_id", "txn_day"], EDIT_ORDER
    ).drop(*EDIT_ORDER)
    location = F.struct("city", "state")
    latest_locations = keep_last(daily_locations, ["customer_id"], ["txn_day"]).select(
        "customer_id", location.alias("latest")
    )
    registered_locations = customers.select("customer_id", "city", "state")

    def with_locations(accounts: DataFrame) -> DataFrame:
        enriched_accounts = accounts.join(
            registered_locations, "customer_id", "left"
        ).fillna(UNKNOWN_LOCATION, ["city", "state"])
        return lookup_join(
            enriched_accounts, latest_locations, ["customer_id"]
        ).withColumn("current_state", F.coalesce("latest", location).state)

    enriched_facts = (
        facts.on_accounts(with_locations)
        .rows()
        .withColumn("txn_day", as_date("transaction_date"))
    )
    as_of_location = F.coalesce("edited", location)
    return as_of_join(
        enriched_facts, daily_locations, "customer_id", "txn_day", "edited"
    ).select(
        "transaction_id",
        "customer_id",
        "txn_day",
        "amount",
        as_of_location["city"].alias("city"),
        as_of_location["state"].alias("state"),
        "current_state",
    )
