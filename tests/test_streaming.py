"""Tests that streaming output is independent of micro-batch boundaries, file arrival order and restarts."""

from statistics import median, quantiles

import pytest

from tests.support import tables
from tests.support.compare import assert_matches_sql, collect_tuples
from tests.support.faults import stopping_after_writing
from tillhouse.sources.folders import BankTables
from tillhouse.sources.store import TableStore, append_change
from tillhouse.specs import load_spec_sql
from tillhouse.streaming import jobs
from tillhouse.streaming.runner import run_stream
from tillhouse.streaming.scoring import PREDICTION_COLUMNS


@pytest.mark.parametrize(
    ("job", "source", "last_table"),
    [
        (jobs.stream_fact_ingest, "transaction_feed", "fact_feed_transaction"),
        (jobs.stream_branch_daily_volume, "bank_transactions", "branch_daily_volume"),
        (jobs.stream_velocity_alerts, "transaction_feed", "velocity_alerts"),
        (jobs.stream_risk_scoring, "transaction_feed", "risk_scores"),
        (jobs.stream_customer_upsert, "customer_changes", "current_customers"),
    ],
)
def test_output_matches_spec_after_out_of_order_batches_and_restart(
    spark, awkward_dir, tmp_path, store_dir, job, source, last_table
):
    static_tables = {"accounts", "customers", "bank_transactions"} - {source}
    data_dir = tables.copy_tables(awkward_dir, tmp_path, *static_tables)
    rows = tables.read_rows(awkward_dir, source)
    tables.append_file(data_dir, source, rows[0::3])
    tables.append_file(data_dir, source, rows[1::3])
    with stopping_after_writing(last_table, occasion=2):
        job(spark, data_dir, store_dir=store_dir, files_per_batch=1)

    tables.append_file(data_dir, source, rows[2::3])
    result_df = job(spark, data_dir, store_dir=store_dir, files_per_batch=1)
    assert_matches_sql(result_df, awkward_dir, load_spec_sql(job.__name__))


def test_committed_batch_is_skipped_on_replay(
    spark, tmp_path, store_dir, stored, monkeypatch
):
    tables.append_file(tmp_path, "transaction_feed", [tables.make_feed_row(1, "a")])
    feed_df = BankTables(spark, str(tmp_path)).stream("transaction_feed", 1)

    def copy_into(store):
        run_stream(
            feed_df,
            store,
            "copy",
            lambda batch_df: store.commit(append_change("copies", batch_df)),
        )

    failing_store = TableStore(spark, store_dir)
    original_publish = failing_store.files.publish_text

    def publish_then_fail(*args):
        original_publish(*args)
        raise RuntimeError("made-up power cut")

    monkeypatch.setattr(failing_store.files, "publish_text", publish_then_fail)
    with pytest.raises(Exception, match="made-up power cut"):
        copy_into(failing_store)
    copy_into(TableStore(spark, store_dir))
    assert collect_tuples(stored("copies"), "landing_id") == [(1,)]


def test_alert_is_retracted_when_earlier_duplicate_replaces_transaction(
    spark, tmp_path, store_dir
):
    tables.append_file(tmp_path, "accounts", [tables.account(1)])
    tables.append_file(
        tmp_path,
        "transaction_feed",
        [tables.make_feed_row(10 + n, f"t{n}", "11000") for n in range(5)],
    )
    assert (
        jobs.stream_velocity_alerts(spark, str(tmp_path), store_dir=store_dir).count()
        == 4
    )

    tables.append_file(
        tmp_path,
        "transaction_feed",
        [tables.make_feed_row(1, "t0", "11000", "2025-11-01 08:00:00")],
    )
    assert jobs.stream_velocity_alerts(
        spark, str(tmp_path), store_dir=store_dir
    ).isEmpty()


def test_invalid_rows_are_quarantined_and_redelivery_is_append_only(
    spark, tmp_path, store_dir, stored
):
    tables.append_file(tmp_path, "accounts", [tables.account(1)])
    (tmp_path / "transaction_feed.parquet").mkdir()
    assert jobs.stream_fact_ingest(spark, str(tmp_path), store_dir=store_dir).isEmpty()

    # The malformed values are synthetic test data.
    invalid_rows = [
        tables.make_feed_row(2, "b", "N/A"),
        tables.make_feed_row(3, None),
        tables.make_feed_row(4, "c", at="5/1/2026"),
    ]
    tables.append_file(
        tmp_path, "transaction_feed", [tables.make_feed_row(1, "a"), *invalid_rows]
    )
    initial_files = set(
        jobs.stream_fact_ingest(spark, str(tmp_path), store_dir=store_dir).inputFiles()
    )
    tables.append_file(
        tmp_path,
        "transaction_feed",
        [tables.make_feed_row(5, "a", "99"), tables.make_feed_row(6, "b", "7")],
    )
    facts_df = jobs.stream_fact_ingest(spark, str(tmp_path), store_dir=store_dir)

    assert collect_tuples(facts_df, "transaction_id", "amount") == [("a", 10), ("b", 7)]
    assert initial_files < set(facts_df.inputFiles())
    assert collect_tuples(stored("feed_quarantine"), "landing_id", "reason") == [
        (2, "unreadable_amount"),
        (3, "missing_transaction_id"),
        (4, "unreadable_date"),
    ]


def test_anomaly_features_match_spec_and_large_amounts_score_higher(spark, any_dir):
    scores_df = jobs.stream_anomaly_scoring(spark, any_dir)
    assert_matches_sql(
        scores_df.drop(*PREDICTION_COLUMNS),
        any_dir,
        load_spec_sql("streamed_anomaly_features"),
    )
    rows = sorted(scores_df.collect(), key=lambda row: -row.amount)
    assert all(
        row.is_anomaly == (row.anomaly_score > rows[0].alert_threshold) for row in rows
    )
    if len(rows) >= 2000:
        scores_by_amount = [row.anomaly_score for row in rows]
        assert (
            median(scores_by_amount[: len(rows) // 100])
            > quantiles(scores_by_amount, n=10)[-1]
        )


def test_anomaly_scores_are_unaffected_by_batching_restart_and_late_data(
    spark, awkward_dir, tmp_path, store_dir
):
    data_dir = tables.copy_tables(
        awkward_dir, tmp_path, "accounts", "bank_transactions"
    )
    rows = sorted(
        tables.read_rows(awkward_dir, "transaction_feed"),
        key=lambda row: row["landing_id"],
    )
    late_rows = rows[::7]
    del rows[::7]
    for batch in (
        rows[: len(rows) // 2],
        rows[len(rows) // 2 : -20],
        late_rows[:-5],
        rows[-20:] + late_rows[-5:],
    ):
        tables.append_file(data_dir, "transaction_feed", batch)
    with stopping_after_writing("anomaly_scores", occasion=2):
        jobs.stream_anomaly_scoring(
            spark, data_dir, store_dir=store_dir, files_per_batch=1
        )
    resumed_df = jobs.stream_anomaly_scoring(
        spark, data_dir, store_dir=store_dir, files_per_batch=1
    )
    assert collect_tuples(resumed_df) == collect_tuples(
        jobs.stream_anomaly_scoring(spark, awkward_dir)
    )
