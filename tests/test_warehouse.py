"""Tests for warehouse state persisted across loads."""

import random
import re
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import tables
from tests.support.compare import assert_matches_sql, get_physical_plan, collect_tuples
from tests.support.faults import stopping_after_writing
from tillhouse.domain import REPORTING_DATE
from tillhouse.quality.validation import InvariantViolationError
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.store import TableStore
from tillhouse.specs import load_spec_sql
from tillhouse.warehouse import jobs, late_arrivals, ownership
from tillhouse.warehouse.customer_history import remap_retired_keys


def run_scd2_merge(spark, source_dir, store_dir, customers, changes):
    data_dir = tables.write_bank(
        source_dir, customers=customers, customer_changes=changes
    )
    return jobs.dim_customer_scd2_merge(spark, data_dir, store_dir=store_dir)


def test_customer_versions_match_sql_spec_and_have_unique_keys(spark, any_dir):
    versions = jobs.dim_customer_scd2_merge(spark, any_dir)
    assert_matches_sql(
        versions.drop("customer_key"), any_dir, load_spec_sql("customer_versions")
    )
    assert versions.agg(F.count_distinct("customer_key")).first()[0] == versions.count()


def test_scd2_merge_preserves_surrogate_keys_across_out_of_order_batches(
    spark, awkward_dir, tmp_path, store_dir
):
    customers = tables.read_rows(awkward_dir, "customers")
    changes = tables.read_rows(awkward_dir, "customer_changes")
    random.Random(2).shuffle(changes)
    batches = [
        (customers[:40], changes[:60]),
        (customers, changes[50:]),
        (customers, changes),
    ]
    keys_per_batch = []
    for batch_id, batch in enumerate(batches):
        versions = run_scd2_merge(spark, tmp_path / str(batch_id), store_dir, *batch)
        keys_per_batch.append(
            {
                (row.customer_id, row.effective_date): row.customer_key
                for row in versions.collect()
            }
        )

    assert_matches_sql(
        versions.drop("customer_key"), awkward_dir, load_spec_sql("customer_versions")
    )
    first_keys, second_keys, rerun_keys = keys_per_batch
    assert rerun_keys == second_keys
    assert all(
        second_keys[version] == first_keys[version]
        for version in second_keys.keys() & first_keys.keys()
    )
    customer_id_by_key = {
        key: customer_id for (customer_id, _), key in second_keys.items()
    }
    first_keys_df = create_small_dataframe(
        spark,
        [(key, version[0]) for version, key in first_keys.items()],
        "customer_key long, owner long",
    )
    assert all(
        customer_id_by_key[key] == customer_id
        for key, customer_id in collect_tuples(
            remap_retired_keys(TableStore(spark, store_dir), first_keys_df)
        )
    )


def test_backdated_version_keeps_its_key_and_retired_key_is_remapped(
    spark, tmp_path, store_dir
):
    def merge_change(change_id, changed_at, state):
        changes = [tables.make_customer_change(change_id, 1, changed_at, state=state)]
        versions = run_scd2_merge(
            spark, tmp_path / str(change_id), store_dir, [tables.customer(1)], changes
        )
        return collect_tuples(versions, "customer_key", "effective_date", "state")

    initial_version = (1, date(1900, 1, 1), "North")
    assert merge_change(1, "2023-07-21", "South") == [
        initial_version,
        (2, date(2023, 7, 21), "South"),
    ]
    assert merge_change(2, "2023-01-01", "South") == [
        initial_version,
        (2, date(2023, 1, 1), "South"),
    ]
    *retained_versions, new_version = merge_change(3, "2023-01-01 09:00", "North")
    assert retained_versions == [initial_version] and new_version[0] > 2
    fact = create_small_dataframe(spark, [(2,)], "customer_key long")
    assert collect_tuples(remap_retired_keys(TableStore(spark, store_dir), fact)) == [
        (1,)
    ]


def test_single_change_rewrites_only_one_bucket(spark, tmp_path, store_dir, settings):
    settings({"spark.tillhouse.rowsPerTask": 100})
    customers = [tables.customer(customer_id) for customer_id in range(50)]
    initial_files = set(
        run_scd2_merge(spark, tmp_path / "a", store_dir, customers, []).inputFiles()
    )
    versions = run_scd2_merge(
        spark,
        tmp_path / "b",
        store_dir,
        customers,
        [tables.make_customer_change(1, 7, "2024-01-01", city="Birch")],
    )
    assert (
        len(initial_files) > 5
        and len(initial_files - set(versions.inputFiles())) == 1
        and versions.count() == 51
    )


def test_daily_balance_read_prunes_month_partitions(spark, awkward_dir):
    assert re.search(
        r"PartitionFilters: \[snapshot_month\S* IN",
        get_physical_plan(jobs.fact_daily_balance(spark, awkward_dir)),
    )


def test_late_arriving_change_turns_noop_change_into_version(
    spark, tmp_path, store_dir
):
    customers = [tables.customer(1)]
    assert (
        run_scd2_merge(
            spark,
            tmp_path / "a",
            store_dir,
            customers,
            [tables.make_customer_change(1, 1, "2023-07-21")],
        ).count()
        == 1
    )
    versions = run_scd2_merge(
        spark,
        tmp_path / "b",
        store_dir,
        customers,
        [tables.make_customer_change(2, 1, "2023-01-01", state="South")],
    )
    assert collect_tuples(versions, "effective_date", "expiration_date", "state") == [
        (date(1900, 1, 1), date(2022, 12, 31), "North"),
        (date(2023, 1, 1), date(2023, 7, 20), "South"),
        (date(2023, 7, 21), None, "North"),
    ]


def test_incremental_load_recovers_from_interruption_without_duplicates(
    spark, awkward_dir, store_dir, stored
):
    with stopping_after_writing("dim_date", occasion=2):
        jobs.fact_transaction_incremental_load(spark, awkward_dir, store_dir=store_dir)
    history_files = set(stored("fact_transaction").inputFiles())

    inserted = jobs.fact_transaction_incremental_load(
        spark, awkward_dir, store_dir=store_dir
    )
    assert_matches_sql(
        inserted, awkward_dir, load_spec_sql("fact_transaction_incremental_load")
    )
    assert jobs.fact_transaction_incremental_load(
        spark, awkward_dir, store_dir=store_dir
    ).isEmpty()

    facts = stored("fact_transaction")
    assert history_files < set(facts.inputFiles())
    assert all("/txn_year=" in path for path in facts.inputFiles())
    assert (
        facts.join(stored("dim_date"), "date_key").count()
        == facts.select("transaction_id").distinct().count()
    )


def test_dim_date_appends_only_missing_dates(spark, tmp_path, empty_dir, store_dir):
    jobs.dim_date_build(spark, empty_dir, store_dir=store_dir)
    new_transactions = [
        tables.transaction(1, at="2025-12-30"),
        tables.transaction(2, at="2026-01-02"),
    ]
    data_dir = tables.write_bank(tmp_path, bank_transactions=new_transactions)
    assert jobs.dim_date_build(spark, data_dir, store_dir=store_dir).count() == 368
    assert collect_tuples(
        TableStore(spark, store_dir).last_written("dim_date"), "date_key"
    ) == [(20260101,), (20260102,)]


def test_late_dimension_replay_preserves_amounts_and_is_idempotent(
    spark, awkward_dir, store_dir, stored
):
    jobs.late_dimension_replay(spark, awkward_dir, store_dir=store_dir)
    facts = stored(late_arrivals.FACT_TABLE)
    transactions = tables.read_rows(awkward_dir, "bank_transactions")
    assert collect_tuples(facts, "transaction_id", "amount") == sorted(
        (row["transaction_id"], row["amount"]) for row in transactions
    )
    assert facts.join(stored("dim_customer"), "customer_key").count() == len(
        transactions
    )

    jobs.late_dimension_replay(spark, awkward_dir, store_dir=store_dir)
    assert collect_tuples(stored(late_arrivals.FACT_TABLE)) == collect_tuples(facts)
    assert collect_tuples(
        stored("dim_customer").where("customer_key = -1"), "first_name", "state"
    ) == [("UNKNOWN", "UNK")]


def test_balance_snapshot_overwrites_only_its_date_range(
    spark, tmp_path, store_dir, stored
):
    def run_snapshot(balance, first_day, last_day):
        data_dir = tables.write_bank(
            tmp_path / str(balance),
            accounts=[tables.account(1, balance=balance)],
            bank_transactions=[
                tables.transaction(1, 10, "2025-12-01 08:00"),
                tables.transaction(2, 5, "2025-12-20"),
            ],
        )
        jobs.fact_daily_balance(
            spark, data_dir, store_dir=store_dir, first_day=first_day, last_day=last_day
        )

    run_snapshot(100, date(2025, 11, 29), date(2025, 12, 2))
    run_snapshot(500, date(2025, 11, 30), date(2025, 12, 1))
    balances = collect_tuples(
        stored("fact_daily_balance"), "snapshot_date_key", "end_of_day_balance"
    )
    assert balances == [
        (20251129, 85),
        (20251130, 485),
        (20251201, 495),
        (20251202, 95),
    ]
    with pytest.raises(ValueError, match="not a period"):
        run_snapshot(1, REPORTING_DATE, date(2026, 1, 1))


def test_monthly_average_balance_is_weighted_by_days(spark, tmp_path):
    data_dir = tables.write_bank(
        tmp_path,
        accounts=[tables.account(1, balance=90, open_date="2025-11-11")],
        bank_transactions=[tables.transaction(1, 60, "2025-11-21 10:00")],
    )
    monthly_balances = jobs.monthly_balance_rollup(spark, data_dir)
    assert collect_tuples(
        monthly_balances, "month_start", "closing_balance", "avg_daily_balance"
    ) == [
        (date(2025, 11, 1), Decimal(90), (10 * 30 + 10 * 90) / 30),
        (date(2025, 12, 1), Decimal(90), 90),
    ]


def test_every_transaction_gets_a_flag_key_or_null(spark, tmp_path, store_dir, stored):
    transactions = [
        tables.transaction("big", 10_000, "2025-06-01", channel="ATM"),
        tables.transaction("odd", channel="atm"),
    ]
    data_dir = tables.write_bank(tmp_path, bank_transactions=transactions)
    for _ in range(2):
        jobs.transaction_flag_dimension(spark, data_dir, store_dir=store_dir)
    assert collect_tuples(
        stored("fact_transaction_flags"), "transaction_id", "flag_key"
    ) == [("big", 16), ("odd", None)]
    assert TableStore(spark, store_dir).rows_written("dim_transaction_flags") == 16


def test_rejects_ownership_shares_not_summing_to_100_percent(spark):
    shares = create_small_dataframe(
        spark,
        [(1, 100 / 3)] * 3 + [(2, 60.0), (2, 60.0)],
        "account_id long, ownership_pct double",
    )
    ownership.validate_share_totals(shares.where("account_id = 1"))
    with pytest.raises(InvariantViolationError, match="account_id=2"):
        ownership.validate_share_totals(shares)


def test_reconciliation_distinguishes_held_back_rows_from_missing_and_modified_rows(
    spark, tmp_path, store_dir
):
    def write_source_tables(name, *transactions):
        parent_tables = {
            "branches": [tables.branch(1)],
            "customers": [tables.customer(1)],
            "accounts": [tables.account(1)],
        }
        january_txns = [
            tables.transaction("same", at="2025-01-09"),
            tables.transaction("x", at="2025-01-09", account_id=4),
        ]
        return tables.write_bank(
            tmp_path / name,
            bank_transactions=[*january_txns, *transactions],
            **parent_tables,
        )

    initial_dir = write_source_tables(
        "loaded",
        tables.transaction("a", 1, "2025-02-01"),
        tables.transaction("b", 2, "2025-02-02"),
    )
    jobs.fact_transaction_incremental_load(spark, initial_dir, store_dir=store_dir)
    swapped_txns = [
        tables.transaction("a", 2, "2025-02-01"),
        tables.transaction("b", 1, "2025-02-02"),
    ]
    current_dir = write_source_tables(
        "current", *swapped_txns, tables.transaction("lost", at="2025-03-01")
    )
    reconciliation = jobs.warehouse_reconciliation(
        spark, current_dir, store_dir=store_dir
    )
    assert collect_tuples(
        reconciliation,
        "month_start",
        "booked_rows",
        "stored_rows",
        "held_back_rows",
        "is_reconciled",
    ) == [
        (date(2025, 1, 1), 2, 1, 1, True),
        (date(2025, 2, 1), 2, 2, 0, False),
        (date(2025, 3, 1), 1, 0, 0, False),
    ]
