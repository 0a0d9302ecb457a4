"""End-to-end pipeline tests on a corpus with injected data quality issues. All text is synthetic."""

import os
import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, random_text
from tests.support.event_log import run_in_subprocess, create_event_log_session
from tillhouse.llm import queries
from tillhouse.llm.pieces import PieceCodec
from tillhouse.sources.frames import create_small_dataframe


def write_corpus(spark, folder, rows):
    docs = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs = docs.withColumns(
        {name: F.lit("theirs") for name in ("score", "spans", "copies")}
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, store_dir):
    rng = random.Random(1)
    texts = {i: random_text(rng, 150, ("aa", "bb")[i % 2]) for i in range(60)}
    unique_text = random_text(rng, 150)
    texts |= {
        100: texts[0],
        102: f"{texts[2]} extra",
        104: f"{texts[4][:400]}#{unique_text}",
        106: texts[6][:300],
    }
    texts |= {108: None, 110: "", 112: "1234 5678"}
    rows = [
        (i, text, ("aa", "bb")[i % 2], ("web", None, "wiki")[i % 3])
        for i, text in texts.items()
    ]
    docs = write_corpus(
        spark, tmp_path, [*rows, rows[7], (None, random_text(rng, 50), None, None)]
    )

    tokens = corpus_pipeline.run(spark, str(tmp_path), store_dir=store_dir)
    stage_outputs = [
        spark.read.parquet(f"{store_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    identified, deduped, trimmed, mixed = (df.collect() for df in stage_outputs)
    assert {row.doc_id for row in identified} == {*range(60), 100, 102, 104, 106, None}
    assert sorted(row.doc_id for row in deduped) == [*range(60), 104, 106]
    assert {row.doc_id: row.text for row in trimmed} == {
        i: texts[i] for i in range(60)
    } | {104: f"#{unique_text}"}
    assert all(
        row.n_chars == len(row.text) and row[-3:] == ("theirs",) * 3 for row in mixed
    )
    assert (
        abs(len(mixed) - 1.5 * len(trimmed)) <= 2 and max(Counter(mixed).values()) == 2
    )

    decoded = tokens.select("doc_id", PieceCodec().decode("token_ids"))
    assert sorted(decoded.collect()) == sorted((row.doc_id, row.text) for row in mixed)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_deduplication_preserves_map_columns(spark):
    text = random_text(random.Random(2), 40)
    docs = create_small_dataframe(
        spark,
        [(1, text, "aa", "web"), (1, text, "aa", "web"), (2, text, "aa", "web")],
        DOCUMENT_SCHEMA,
    )
    docs = docs.withColumn("headers", F.create_map(F.lit("type"), F.lit("plain")))
    assert corpus_pipeline.keep_one_per_group(spark, docs, "").collect() == [
        (1, text, "aa", "web", {"type": "plain"})
    ]


def test_unlabelled_corpus_drops_only_texts_without_letters(spark):
    docs = create_small_dataframe(
        spark, [(1, "word", None, None), (2, "42", None, None)], DOCUMENT_SCHEMA
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.keep_clear_languages(spark, docs, "").collect()
    ] == [1]


def run_all_queries(folder, data_dir):
    """Run every query and return the row counts.

    Spark's Python workers inherit the working directory and PYTHONPATH, so both are changed to keep the package off
    their import path.
    """
    os.chdir(folder)
    os.environ.pop("PYTHONPATH", None)
    spark = create_event_log_session(folder, {"spark.sql.shuffle.partitions": "4"})
    query_fns = [
        query
        for query in vars(queries).values()
        if getattr(query, "__module__", None) == queries.__name__
    ]
    return [len(query(spark, data_dir).collect()) for query in query_fns]


def test_queries_run_without_package_installed_on_executors(tmp_path, sample_dir):
    row_counts = run_in_subprocess(run_all_queries, str(tmp_path), sample_dir)
    assert len(row_counts) == 10 and all(row_counts)
