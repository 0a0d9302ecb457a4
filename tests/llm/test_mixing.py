"""Test source mixing against exhaustive search and iterative quota redistribution. All text is synthetic."""

import random
from collections import Counter
from itertools import cycle, product

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA, collect_by_id, documents, split_words
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.mixing import (
    COST_STEPS,
    mix_sources,
    repeat_documents,
    solve_min_cost_flow,
)
from tillhouse.sources.frames import create_small_dataframe


def redistributed_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize("seed", range(8))
def test_solver_finds_min_cost_max_flow(seed):
    rng = random.Random(seed)
    patterns = {
        pattern: COST_STEPS * rng.randint(1, 2)
        for pattern in [("a",), ("a", "b"), ("b",)]
    }
    quotas = {"a": rng.randint(0, 20), "b": rng.randint(0, 30)}

    def score_flow(only_a, shared_a, shared_b, only_b):
        usage = list(
            zip((only_a, shared_a + shared_b, only_b), patterns.values(), strict=True)
        )
        if (
            only_a + shared_a > quotas["a"]
            or only_b + shared_b > quotas["b"]
            or any(n > 2 * size for n, size in usage)
        ):
            return -1, 0
        return sum(n for n, _ in usage), -sum(
            i * COST_STEPS // size for n, size in usage for i in range(n)
        )

    flows = [
        word_count
        for flow in solve_min_cost_flow(patterns, quotas, 2).values()
        for word_count in flow.values()
    ]
    assert score_flow(*flows) == max(
        score_flow(*candidate) for candidate in product(range(17), repeat=4)
    )


def test_assigns_shared_documents_to_minimize_repetition(spark, small_tasks):
    memberships = (
        [["web"]] * 60
        + [["web", "wiki"], ["wiki", "web", "web"]] * 15
        + [["wiki"]] * 10
        + [[]]
    )
    rows = [(doc_id, "w " * 10, sources) for doc_id, sources in enumerate(memberships)]
    docs = create_small_dataframe(
        spark, rows, "doc_id long, text string, tags array<string>"
    )
    mix = mix_sources(docs, {"web": 6, "wiki": 4}, membership="tags", scale=100 / 101)
    assert [row.copies for row in sorted(mix.documents.collect())] == [1] * 100 + [0]
    copies_by_source = (
        mix.documents.select(F.inline("uses")).groupBy("source").sum("copies")
    )
    assert dict(copies_by_source.collect()) == {"web": 60, "wiki": 40}


def test_sampling_depends_on_seed_not_partitioning(spark):
    docs = documents(spark, ["w " * 5] * 100)

    def collect_sample(df, seed):
        return sorted(
            repeat_documents(df, mix_sources(df, [1], scale=0.3, seed=seed)).collect()
        )

    assert (
        collect_sample(docs, 1)
        == collect_sample(docs.repartition(7), 1)
        != collect_sample(docs, 2)
    )
    assert len(collect_sample(docs, 1)) == 30


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [(1, "a b", None, None)] * 2 + [
        (None, "a", "", "x"),
        (2, None, "", "x"),
        (3, "", "", "y"),
    ]
    docs = create_small_dataframe(
        spark, [*rows, (4, "w " * 300_000, "", "y")], DOCUMENT_SCHEMA
    )
    docs = docs.withColumns(
        {name: F.lit("x") for name in ("size", "sources", "copies", "draw")}
    )
    mix = mix_sources(docs, [1], scale=5)
    assert {row.doc_id: (row.size, row.copies) for row in mix.documents.collect()} == {
        1: (2, 2),
        2: (0, 0),
        3: (0, 0),
        4: (300_000, 2),
    }
    assert (
        sorted(repeat_documents(docs, mix).select("doc_id", "copies").collect())
        == [(1, "x")] * 2 + [(4, "x")] * 2
    )
    assert mix_sources(documents(spark, []), [1]).documents.count() == 0


def test_query_meets_source_targets_on_sample_data(spark, sample_dir):
    docs = collect_by_id(read_table(spark, sample_dir, "documents"))
    mixed = collect_by_id(queries.source_mix(spark, sample_dir))
    sizes = Counter()
    sampled_words = Counter()
    max_doc_size = Counter()
    for doc_id, doc in docs.items():
        size = len(split_words(doc.text))
        assert mixed[doc_id].size == size and mixed[doc_id].taken in (0, size, 2 * size)
        sizes[doc.source] += size
        sampled_words[doc.source] += mixed[doc_id].taken
        max_doc_size[doc.source] = max(max_doc_size[doc.source], size)

    targets = redistributed_targets(sizes)
    for row in mixed.values():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
    assert all(
        abs(sampled_words[source] - target) <= max_doc_size[source] / 2 + 1
        for source, target in targets.items()
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_compensates_for_long_document_at_quota_boundary(spark, seed):
    sizes = [*range(5, 205, 5), *[350] * 12]
    rows = [
        (100 * source + i, "word " * size, f"s{source}")
        for source in range(8)
        for i, size in enumerate(sizes)
    ]
    mix = mix_sources(
        create_small_dataframe(spark, rows, "doc_id long, text string, source string"),
        [1],
        scale=1.5,
        seed=seed,
    )
    mixed = mix.documents.collect()
    sampled_words = Counter()
    for row in mixed:
        sampled_words[row.sources[0]] += row.size * row.copies
    assert all(
        abs(word_count - 1.5 * sum(sizes)) <= 20
        for word_count in sampled_words.values()
    )
    assert {row.copies for row in mixed} == {1, 2} and all(
        row.copies == row.uses[0].copies for row in mixed
    )
