"""Tests for the ledger batch jobs, checked against a sequential reference implementation."""

import random
from datetime import datetime, timedelta

import pytest

from tests.support import tables
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.faults import stopping_after_writing
from tests.support.teller import simulate_transfers_sequentially
from tillhouse.ledger import jobs
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import TableStore
from tillhouse.specs import load_spec_sql


@pytest.fixture(scope="module")
def scarce_dir(tmp_path_factory):
    """Write three disjoint groups of low-balance accounts, so almost every request depends on earlier ones."""
    rng = random.Random(3)

    def make_random_request(request_id):
        account_group = rng.choice(
            [range(0, 6), range(0, 6), range(6, 9), range(9, 11)]
        )
        sender, receiver = rng.sample(account_group, 2)
        request_type = rng.choice(
            ["Transfer", "Transfer", "Transfer", "Deposit", "Withdrawal", "Payment"]
        )
        requested_at = datetime(2026, 1, 2) + timedelta(minutes=rng.randrange(90))
        sender = 0 if request_type != "Transfer" and request_id % 2 else sender
        amount = rng.randrange(1, 60)
        return tables.make_request(
            request_id,
            request_type,
            requested_at,
            account_id=sender,
            related_account_id=receiver,
            amount=amount,
        )

    accounts = [tables.account(account_id, balance=40) for account_id in range(11)]
    output_dir = tmp_path_factory.mktemp("scarce")
    return tables.write_bank(
        output_dir,
        accounts=accounts,
        service_requests=[make_random_request(request_id) for request_id in range(400)],
    )


def test_transfer_settlement_matches_sequential_processing(
    spark, any_dir, store_dir, stored
):
    expected_outcomes, expected_balances = simulate_transfers_sequentially(any_dir)
    assert (
        collect_tuples(jobs.transfer_settlement(spark, any_dir, store_dir=store_dir))
        == expected_outcomes
    )
    assert (
        collect_tuples(stored("accounts"), "account_id", "balance") == expected_balances
    )
    settled_transfers = sorted(
        row[1:4] for row in expected_outcomes if "settled" in row
    )
    assert (
        collect_tuples(
            stored("transactions"), "account_id", "related_account_id", "amount"
        )
        == settled_transfers
    )


@pytest.mark.parametrize("task_rows", [30, 1000])
def test_interdependent_requests_match_reference_outcomes(
    spark, scarce_dir, settings, task_rows
):
    settings({"spark.tillhouse.rowsPerTask": task_rows})
    assert (
        collect_tuples(jobs.transfer_settlement(spark, scarce_dir))
        == simulate_transfers_sequentially(scarce_dir)[0]
    )
    assert_matches_sql(
        jobs.post_requests(spark, scarce_dir),
        scarce_dir,
        load_spec_sql("post_requests"),
    )


def test_posting_is_atomic_and_idempotent(spark, tmp_path, store_dir, stored):
    request_specs = [
        ("Withdrawal", 150),
        ("Payment", 100),
        ("Deposit", 30),
        ("Withdrawal", 31),
    ]
    requests = [
        tables.make_request(n, request_type, account_id=1, amount=amount)
        for n, (request_type, amount) in enumerate(request_specs)
    ]
    accounts = [tables.account(1), tables.account(2)]
    data_dir = tables.write_bank(
        tmp_path, accounts=accounts, service_requests=requests * 2
    )
    with stopping_after_writing("transactions"):
        jobs.post_requests(spark, data_dir, store_dir=store_dir)
    assert not any(
        map(TableStore(spark, store_dir).has, ["accounts", "transactions", "postings"])
    )

    for _ in range(2):
        outcomes = collect_tuples(
            jobs.post_requests(spark, data_dir, store_dir=store_dir),
            "request_id",
            "outcome",
        )
        assert [outcome for _, outcome in outcomes] == [
            "insufficient_funds",
            "posted",
            "posted",
            "insufficient_funds",
        ]
        assert collect_tuples(stored("accounts"), "account_id", "balance") == [
            (1, 30),
            (2, 100),
        ]
        assert collect_tuples(stored("transactions"), "transaction_type", "amount") == [
            ("Deposit", 30),
            ("Payment", 100),
        ]


def test_new_accounts_get_unused_ids_and_opening_deposit(
    spark, any_dir, store_dir, stored
):
    outcomes_df = jobs.open_accounts(spark, any_dir, store_dir=store_dir)
    assert_matches_sql(
        outcomes_df.drop("new_account_id"), any_dir, load_spec_sql("opening_outcomes")
    )

    opened_df = outcomes_df.where("outcome = 'opened'")
    new_ids = {
        account_id
        for (account_id,) in collect_tuples(
            outcomes_df.dropna(subset="new_account_id"), "new_account_id"
        )
    }
    assert len(new_ids) == opened_df.count() and all(
        len(str(account_id)) == 10 for account_id in new_ids
    )
    new_accounts_df = stored("accounts").join(
        BankTables(spark, any_dir)["accounts"], "account_id", "left_anti"
    )
    expected = collect_tuples(opened_df, "new_account_id", "opening_balance")
    assert (
        collect_tuples(
            new_accounts_df.where("status = 'Active'"), "account_id", "balance"
        )
        == expected
    )
    assert collect_tuples(stored("transactions"), "account_id", "amount") == [
        row for row in expected if row[1] > 0
    ]


def test_open_accounts_is_idempotent_and_deterministic(
    spark, awkward_dir, store_dir, stored
):
    first_result = collect_tuples(
        jobs.open_accounts(spark, awkward_dir, store_dir=store_dir)
    )
    accounts = collect_tuples(stored("accounts"))
    assert (
        collect_tuples(jobs.open_accounts(spark, awkward_dir, store_dir=store_dir))
        == first_result
    )
    assert collect_tuples(stored("accounts")) == accounts
    assert collect_tuples(jobs.open_accounts(spark, awkward_dir)) == first_result


def test_new_account_ids_descend_from_max_and_skip_existing_ids(spark, tmp_path):
    requests = [
        tables.make_request(
            n, "OpenAccount", customer_id=1, branch_id=1, account_type="Savings"
        )
        for n in range(3)
    ]
    parent_tables = {"customers": [tables.customer(1)], "branches": [tables.branch(1)]}
    accounts = [tables.account(1_000_000_005), tables.account(9_999_999_998)]
    data_dir = tables.write_bank(
        tmp_path, service_requests=requests, accounts=accounts, **parent_tables
    )
    assigned_ids = collect_tuples(
        jobs.open_accounts(spark, data_dir), "request_id", "new_account_id"
    )
    assert assigned_ids == [(0, 9_999_999_999), (1, 9_999_999_997), (2, 9_999_999_996)]


def test_ledger_jobs_share_stored_state(spark, tmp_path, store_dir, stored):
    existing_id, new_id = 1_000_000_000, 9_999_999_999
    requests = [
        tables.make_request(
            1,
            "OpenAccount",
            customer_id=1,
            branch_id=1,
            account_type="Savings",
            amount=50,
        ),
        tables.make_request(2, "Deposit", account_id=new_id, amount=25),
        tables.make_request(
            3, "Transfer", account_id=new_id, related_account_id=existing_id, amount=70
        ),
    ]
    parent_tables = {
        "customers": [tables.customer(1)],
        "branches": [tables.branch(1)],
        "accounts": [tables.account(existing_id)],
    }
    data_dir = tables.write_bank(tmp_path, service_requests=requests, **parent_tables)
    for job in (jobs.open_accounts, jobs.post_requests, jobs.transfer_settlement):
        job(spark, data_dir, store_dir=store_dir)
    assert collect_tuples(stored("accounts"), "account_id", "balance") == [
        (existing_id, 170),
        (new_id, 5),
    ]
    assert collect_tuples(stored("transactions"), "amount") == [(25,), (50,), (70,)]


def test_open_accounts_succeeds_when_a_balance_exceeds_max_amount(
    spark, tmp_path, store_dir, stored
):
    max_amount = 10**16 - 1
    requests = [
        tables.make_request(1, "Deposit", account_id=1, amount=max_amount),
        tables.make_request(
            2,
            "OpenAccount",
            customer_id=1,
            branch_id=1,
            account_type="Savings",
            amount=5,
        ),
    ]
    parent_tables = {
        "customers": [tables.customer(1)],
        "branches": [tables.branch(1)],
        "accounts": [tables.account(1)],
    }
    data_dir = tables.write_bank(tmp_path, service_requests=requests, **parent_tables)
    for job in (jobs.post_requests, jobs.open_accounts):
        job(spark, data_dir, store_dir=store_dir)
    assert collect_tuples(stored("accounts"), "balance") == [(5,), (max_amount + 100,)]


@pytest.mark.parametrize(
    ("all_or_nothing", "logged", "rejected"),
    [
        (False, [1, 3], [(2, "not_active")]),
        (True, [3], [(1, "batch_rejected"), (2, "not_active")]),
    ],
)
def test_status_guard_rejects_individual_rows_or_whole_files(
    spark, tmp_path, store_dir, stored, all_or_nothing, logged, rejected
):
    feed = [
        tables.make_feed_row(1, "a"),
        tables.make_feed_row(2, "b", account_id=2),
        tables.make_feed_row(3, "c", source_file="x"),
    ]
    accounts = [tables.account(1), tables.account(2, status="Closed")]
    data_dir = tables.write_bank(tmp_path, accounts=accounts, transaction_feed=feed)
    jobs.account_status_guard(
        spark, data_dir, store_dir=store_dir, all_or_nothing=all_or_nothing
    )
    log_rows = collect_tuples(stored("transaction_log"))
    assert [row[0] for row in log_rows] == logged

    jobs.account_status_guard(
        spark, data_dir, store_dir=store_dir, all_or_nothing=all_or_nothing
    )
    assert collect_tuples(stored("transaction_log")) == log_rows
    assert (
        collect_tuples(stored("rejected_postings"), "landing_id", "reason") == rejected
    )


def test_every_transfer_has_two_legs_or_is_quarantined(
    spark, awkward_dir, store_dir, stored
):
    legs_df = jobs.transfer_legs(spark, awkward_dir, store_dir=store_dir)
    reasons = [
        reason for (reason,) in collect_tuples(stored("transfer_quarantine"), "reason")
    ]
    transactions = tables.read_rows(awkward_dir, "bank_transactions")
    assert legs_df.count() / 2 + len(reasons) == sum(
        row["transaction_type"] == "Transfer" for row in transactions
    )
    assert set(reasons) == {
        "invalid_amount",
        "missing_receiver",
        "same_account",
        "unknown_sender",
        "unknown_receiver",
    }


def test_account_export_merge_and_audit_are_idempotent(
    spark, awkward_dir, store_dir, stored
):
    change_count = jobs.account_change_audit(
        spark, awkward_dir, store_dir=store_dir
    ).count()
    assert jobs.account_change_audit(spark, awkward_dir, store_dir=store_dir).isEmpty()
    assert collect_tuples(stored("accounts")) == collect_tuples(
        BankTables(spark, awkward_dir)["accounts"]
    )
    assert (
        stored("account_audit").dropna(subset=["changed_at", "changed_by"]).count()
        == change_count
    )
