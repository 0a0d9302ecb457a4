"""Tests for source readers and atomic table store commits."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import tables
from tests.support.awkward_bank import TEXTS
from tests.support.compare import collect_tuples
from tests.support.faults import stopping_after_writing
from tillhouse.session import SKEW_DEFAULTS, configure
from tillhouse.sources.csv import (
    read_csv_records,
    read_csv_text,
    with_record_numbers,
    write_csv,
)
from tillhouse.sources.folders import BankTables, find_complete_source
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.sources.schemas import MissingColumnsError
from tillhouse.sources.store import (
    TableStore,
    append_change,
    overwrite_change,
    overwrite_partitions_change,
)
from tillhouse.workspace import materialize, get_shared_folder


def make_id_year_df(spark, *rows):
    return create_small_dataframe(spark, rows, "id long, year int")


def test_csv_round_trip_preserves_text_and_converts_empty_strings_to_null(
    spark, tmp_path
):
    texts = [
        *TEXTS,
        "007",
        '"',
        '""',
        "a\rb",
        "\n",
        'a\0"b',
        "ends with a space ",
        "x" * 10_000,
    ]
    write_csv(
        create_small_dataframe(
            spark, [(str(n), t) for n, t in enumerate(texts)], "id string, text string"
        ),
        f"{tmp_path}/t",
    )
    assert dict(collect_tuples(read_csv_text(spark, f"{tmp_path}/t"))) == {
        str(n): t or None for n, t in enumerate(texts)
    }


@pytest.mark.parametrize("single_line", [False, True])
def test_large_csv_read_preserves_record_numbers_and_raw_text(
    spark, tmp_path, settings, single_line
):
    settings({"spark.sql.files.maxPartitionBytes": "256k"})
    records = [f"{row_id},{'x' * 40},extra {row_id}" for row_id in range(1, 40_001)]
    (tmp_path / "t.csv").write_bytes(
        "\r\n".join(["\ufeffRowID,Role", *records]).encode()
    )
    records_df = read_csv_records(
        spark, f"{tmp_path}/t.csv", ["row_id", "job_role"], single_line=single_line
    )
    assert (records_df.rdd.getNumPartitions() > 1) == single_line
    actual = collect_tuples(
        with_record_numbers(records_df, "in_file", "overall"),
        "in_file",
        "_ragged.raw_text",
    )
    assert actual == list(enumerate(records, start=1))


def test_csv_table_is_cast_to_declared_schema_regardless_of_column_order(
    spark, tmp_path
):
    (tmp_path / "account_customers.csv").write_text(
        "holder_role,customer_id,account_id\nJoint,7,1\nPrimary,x,2\n"
    )
    assert collect_tuples(BankTables(spark, str(tmp_path))["account_customers"]) == [
        (1, 7, "Joint"),
        (2, None, "Primary"),
    ]


def test_errors_identify_missing_columns_and_tables(spark, tmp_path):
    (tmp_path / "account_customers.csv").write_text("account_id\n1\n")
    with pytest.raises(MissingColumnsError, match="customer_id, holder_role"):
        BankTables(spark, str(tmp_path))["account_customers"]
    with pytest.raises(FileNotFoundError, match="no table loans"):
        BankTables(spark, str(tmp_path))["loans"]
    with pytest.raises(FileNotFoundError, match="no table loans"):
        TableStore(spark, str(tmp_path)).read("loans")
    with pytest.raises(FileNotFoundError, match="no folder"):
        BankTables(spark, f"{tmp_path}/mistyped")


def test_first_complete_source_is_used(spark, tmp_path, awkward_dir, empty_dir):
    partial_dir = tables.copy_tables(awkward_dir, tmp_path, "accounts")
    source = find_complete_source(
        spark,
        [f"{partial_dir}/gone", partial_dir, empty_dir, awkward_dir],
        ["accounts", "loans"],
    )
    assert source.files.root == empty_dir
    with pytest.raises(FileNotFoundError):
        find_complete_source(spark, [partial_dir], ["loans"])


def test_append_partition_overwrite_and_full_overwrite(spark, store_dir, stored):
    store = TableStore(spark, store_dir)
    assert store.commit(
        append_change("t", make_id_year_df(spark, (1, 2024), (2, 2025)), "year")
    ) == [2]
    store.commit(append_change("t", make_id_year_df(spark, (3, 2025)), "year"))
    snapshot_df = store.read("t")
    assert collect_tuples(store.last_written("t")) == [(3, 2025)]

    store.commit(
        overwrite_partitions_change(
            "t", make_id_year_df(spark, (4, 2025)), "year", [2025]
        )
    )
    assert collect_tuples(stored("t")) == [(1, 2024), (4, 2025)]
    superseded = [
        collect_tuples(spark.read.parquet(folder), "id")
        for folder in store.superseded("t")
    ]
    assert sorted(superseded) == [[(2,)], [(3,)]]

    store.commit(overwrite_change("t", make_id_year_df(spark)))
    assert collect_tuples(stored("t")) == []
    assert collect_tuples(snapshot_df) == [(1, 2024), (2, 2025), (3, 2025)]
    assert store.rows_written("t") == 4


def test_transaction_is_isolated_until_commit_and_rolls_back_on_failure(
    spark, store_dir, stored
):
    store = TableStore(spark, store_dir)
    store.commit(append_change("a", make_id_year_df(spark, (1, 2025))))
    with stopping_after_writing("b"), store.transaction():
        store.commit(append_change("a", make_id_year_df(spark, (2, 2025))))
        assert (store.read("a").count(), stored("a").count()) == (2, 1)
        store.commit(append_change("b", make_id_year_df(spark, (3, 2025))))
    assert (store.read("a").count(), stored("a").count(), store.has("b")) == (
        1,
        1,
        False,
    )


def test_concurrent_writer_fails_without_overwriting_first_commit(
    spark, store_dir, stored
):
    first_writer = TableStore(spark, store_dir)
    second_writer = TableStore(spark, store_dir)
    first_writer.commit(append_change("t", make_id_year_df(spark, (1, 2025))))
    with pytest.raises(FileExistsError):
        second_writer.commit(append_change("t", make_id_year_df(spark, (2, 2025))))
    assert collect_tuples(stored("t")) == [(1, 2025)]


def test_checkpoints_are_written_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3


def test_session_config_overrides_skew_defaults(spark, settings):
    overridden_key, unset_key, _ = SKEW_DEFAULTS
    settings({overridden_key: 7})
    spark.conf.unset(unset_key)
    configure(spark)
    assert (spark.conf.get(overridden_key), spark.conf.get(unset_key)) == (
        "7",
        SKEW_DEFAULTS[unset_key],
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
