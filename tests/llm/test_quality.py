"""Test quality rules against a Python reference, the SQL spec and the sample labels. Inline text is synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    random_text,
    run_sql,
    split_words,
)
from tests.support.compare import get_physical_plan
from tillhouse.llm import quality, queries, sketches
from tillhouse.llm.corpus import read_table
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.specs import load_spec_sql


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_text_stats_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n\t",
        "a a a a a",
        "a a a a a a",
        "x\n\nx\n \n \nx\r\nx",
        "🙂 é b <#>",
        random_text(rng, 150_000),
    ]
    texts += ["".join(rng.choices("ab \n", k=rng.randint(0, 400))) for _ in range(60)]
    texts.append(f"a b c d e {' '.join(map(str, range(40)))} a b c d e")
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_by_id(quality.evaluate_quality(documents(spark, texts)))
    assert [
        tuple(actual[i][name] for name in columns) for i in range(len(texts))
    ] == list(map(plain_counts, texts))
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    rng = random.Random(2)

    def make_table_text():
        return random_text(rng, 80).replace(" ", "| ")

    rows = [(doc_id, random_text(rng, 80), "aa", "news") for doc_id in range(300)]
    rows += [(doc_id, make_table_text(), "aa", None) for doc_id in range(300, 340)]
    rows += [
        (1000, make_table_text(), "aa", "news"),
        (1001, make_table_text(), "aa", "tiny"),
        (1002, make_table_text(), None, None),
    ]
    verdicts = collect_by_id(
        quality.evaluate_quality(create_small_dataframe(spark, rows, DOCUMENT_SCHEMA))
    )
    assert {doc_id for doc_id, row in verdicts.items() if not row.kept} == {
        1000,
        1001,
        1002,
    }
    assert "symbols" in verdicts[1000].failed_rules


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values_df = spark.range(1, 10_001).select(
        F.lit("all").alias("scope"), (F.col("id") % 7).alias("part"), "id"
    )
    merged_df = sketches.merge(
        sketches.build_sketches(values_df, ["scope", "part"], "id"), ["scope"]
    )
    assert sorted(merged_df.collect()) == sorted(
        sketches.build_sketches(values_df, ["scope"], "id").collect()
    )
    quantiles = sketches.estimate_quantiles(
        merged_df, ["scope"], {"tenth": 0.1, "half": 0.5}
    ).first()
    assert (quantiles.tenth, quantiles.half) == pytest.approx(
        (1000, 5000), rel=sketches.RELATIVE_ERROR
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = random_text(random.Random(3), 40)
    docs_df = create_small_dataframe(
        spark,
        [(1, text, None, None)] * 2 + [(None, text, "", ""), (2, None, "", "")],
        DOCUMENT_SCHEMA,
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("x") for name in ("words", "kept", "n_words", "peers")}
    )
    verdict_counts = Counter(
        quality.evaluate_quality(docs_df).select("doc_id", "kept").collect()
    )
    assert verdict_counts == {(1, True): 2, (None, True): 1, (2, False): 1}
    assert (
        quality.filter_by_quality(docs_df).collect()
        == docs_df.where("doc_id = 1").collect()
    )
    assert quality.evaluate_quality(documents(spark, [])).count() == 0


def test_plan_has_no_python_udfs(spark):
    stats_df = quality.compute_text_stats(documents(spark, ["a"]).repartition(2))
    plan = get_physical_plan(
        quality.apply_thresholds(
            stats_df,
            quality.compute_peer_quartiles(quality.sketch_signals(stats_df), 30),
            3,
        )
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_quality_verdicts_match_sql_spec_and_labels(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    assert sorted(verdicts_df.collect()) == run_sql(
        load_spec_sql("quality_verdicts"), documents=docs_df
    )
    labeled_df = verdicts_df.where("NOT base_failed").join(labels_df, "doc_id")
    pass_rates = dict(
        labeled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
