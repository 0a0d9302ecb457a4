"""Tests for row-level security, data masking, subject access requests and retention."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import tables
from tests.support.compare import collect_tuples
from tests.support.faults import stopping_after_writing
from tillhouse.governance import jobs
from tillhouse.sources.schemas import SOURCE_SCHEMAS


@pytest.mark.parametrize(
    ("user_name", "branches"),
    [("teller", [1]), ("floater", [1, 2]), ("boss", [1, 2, 3]), ("stranger", [])],
)
def test_user_sees_only_authorized_branches(spark, tmp_path, user_name, branches):
    # These usernames are synthetic test data.
    employees = [
        tables.make_employee(1, user_name="teller", access_role="teller"),
        tables.make_employee(2, user_name="floater"),
        tables.make_employee(3, user_name="floater", branch_id=2, access_role="Owner"),
        tables.make_employee(4, user_name="boss", access_role="owner"),
    ]
    data_dir = tables.write_bank(
        tmp_path,
        employees=employees,
        loans=[tables.loan(n, branch_id=n) for n in (1, 2, 3)],
    )
    visible_df = jobs.secured_table_export(
        spark, data_dir, user_name=user_name, table="loans"
    )
    assert [
        branch_id for (branch_id,) in collect_tuples(visible_df, "branch_id")
    ] == branches


def test_contact_details_are_masked_for_unprivileged_roles(spark, tmp_path):
    data_dir = tables.write_bank(
        tmp_path, customers=[tables.customer(1, email="𝔘@example.com")]
    )
    exported_df = jobs.masked_customer_export(
        spark, data_dir, roles=["engineer", "teller"]
    )
    assert collect_tuples(exported_df, "reader_role", "email", "phone", "address") == [
        ("engineer", "𝔘@example.com", "555-0100", "2 Low Rd"),
        ("teller", "𝔘XXX@XXXX.com", "+20XXXXXX0100", "xxxx"),
    ]


def test_subject_access_export_writes_complete_rows(
    spark, awkward_dir, store_dir, stored
):
    table_counts_df = (
        jobs.subject_access_export(spark, awkward_dir, store_dir=store_dir)
        .groupBy("table_name")
        .count()
    )
    assert table_counts_df.count() == 5
    for table, row_count in collect_tuples(table_counts_df):
        exported_df = stored(f"subject_{table}")
        assert (exported_df.columns, exported_df.count()) == (
            ["subject_id", *SOURCE_SCHEMAS[table].names],
            row_count,
        )


def test_purge_recovers_from_interruption_and_only_affects_expired_partitions(
    spark, tmp_path, store_dir, stored
):
    timestamps = [
        "2015-11-30",
        "2015-12-14 23:59:59.999999",
        "2015-12-15",
        "2016-01-01",
    ]
    data_dir = tables.write_bank(
        tmp_path, bank_transactions=[tables.transaction(ts, at=ts) for ts in timestamps]
    )
    for rows_added in (4, 0):
        assert ("bank_transactions", rows_added) in collect_tuples(
            jobs.history_archive(spark, data_dir, store_dir=store_dir)
        )
    recent_files = {
        path for path in stored("bank_transactions").inputFiles() if "=201601" in path
    }

    with stopping_after_writing("folders_to_erase"):
        jobs.retention_purge(spark, store_dir, as_of=date(2025, 12, 15))
    assert stored("bank_transactions").count() == 4

    for rows_before, rows_purged in ((3, 2), (1, 0)):
        report_df = jobs.retention_purge(spark, store_dir, as_of=date(2025, 12, 15))
        assert collect_tuples(report_df)[0] == (
            "bank_transactions",
            2015,
            rows_before,
            rows_purged,
            1,
            datetime(2015, 12, 15),
        )
    assert collect_tuples(stored("bank_transactions"), "transaction_id") == [
        ("2015-12-15",),
        ("2016-01-01",),
    ]
    assert recent_files < set(stored("bank_transactions").inputFiles())
    folders_to_erase = [
        folder for (folder,) in collect_tuples(stored("folders_to_erase"), "folder")
    ]
    parquet_files = Path(store_dir, "bank_transactions").rglob("*.parquet")
    retained_files = [
        str(path)
        for path in parquet_files
        if not any(map(path.is_relative_to, folders_to_erase))
    ]
    assert collect_tuples(spark.read.parquet(*retained_files), "transaction_id") == [
        ("2015-12-15",),
        ("2016-01-01",),
    ]
    assert not any(
        folder in path
        for folder in folders_to_erase
        for path in stored("bank_transactions").inputFiles()
    )
    assert ("bank_transactions", 0) in collect_tuples(
        jobs.history_archive(spark, data_dir, store_dir=store_dir)
    )


def test_erasure_recovers_from_interruption_and_applies_to_later_batches(
    spark, tmp_path, store_dir, stored
):
    def run_erasure(batch_name, changes, *requests):
        sources = {
            "customers": [tables.customer(1), tables.customer(2)],
            "customer_changes": changes,
        }
        data_dir = tables.write_bank(
            tmp_path / batch_name, service_requests=requests, **sources
        )
        return collect_tuples(
            jobs.customer_erasure(spark, data_dir, store_dir=store_dir),
            "row_id",
            "first_name",
            "city",
        )

    changes = [tables.make_customer_change(n, 1, "2024-01-01") for n in (10, 11)]
    request = tables.make_request(1, "DataAccess", customer_id=1)
    assert run_erasure("before", changes[:1]) == [
        (1, "Ada", "Alder"),
        (2, "Ada", "Alder"),
        (10, "Ada", "Alder"),
    ]
    with stopping_after_writing("customer_changes"):
        run_erasure("stopped", changes[:1], request)
    assert collect_tuples(stored("customers"), "first_name") == [("Ada",), ("Ada",)]

    expected = [(1, None, "Alder"), (2, "Ada", "Alder"), (10, None, "Alder")]
    assert run_erasure("asked", changes[:1], request) == expected
    files_before = stored("customers").inputFiles()
    assert run_erasure("later", changes) == [*expected, (11, None, "Alder")]
    assert stored("customers").inputFiles() == files_before
