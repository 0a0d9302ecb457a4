"""Test the command-line interface."""

import pytest

from tests.support.compare import run_sql, collect_tuples
from tillhouse.catalog import all_jobs
from tillhouse.cli import build_parser, main
from tillhouse.specs import expand_placeholders


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in all_jobs())


def test_passes_options_to_job_and_writes_output(spark, awkward_dir, tmp_path):
    filters = [
        "--first-day",
        "2025-01-01",
        "--transaction-types",
        "Deposit",
        "Payment",
        "--min-amount",
        "0.05",
    ]
    main(["dashboard_volume_mix", awkward_dir, *filters, "--output", f"{tmp_path}/mix"])
    query = """
        SELECT transaction_type, count(*) FROM ${booked_facts}
        WHERE year(txn_day) >= 2025 AND transaction_type IN ('Deposit', 'Payment') AND amount >= 0.05 GROUP BY 1
    """
    by_type_df = spark.read.parquet(f"{tmp_path}/mix").where(
        "breakdown = 'transaction_type'"
    )
    assert collect_tuples(by_type_df, "member_name", "txn_count") == sorted(
        run_sql(awkward_dir, expand_placeholders(query))[1]
    )


@pytest.mark.usefixtures("spark")
def test_sql_option_prints_query_result(awkward_dir, capsys):
    main(
        [
            "branch_performance",
            awkward_dir,
            "--sql",
            "SELECT count(*) AS branches FROM result",
        ]
    )
    assert "|10 " in capsys.readouterr().out


def test_missing_required_option_exits_with_error(awkward_dir, capsys):
    with pytest.raises(SystemExit):
        main(["history_archive", awkward_dir])
    assert "--store-dir" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_rejects_existing_output_path_before_any_writes(awkward_dir, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(
            [
                "post_requests",
                awkward_dir,
                "--store-dir",
                f"{tmp_path}/ledger",
                "--output",
                str(tmp_path),
            ]
        )
    assert not list(tmp_path.iterdir())
