"""Test the Jaccard similarity join against a brute-force comparison of all pairs. All text is synthetic."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    random_words,
    run_sql,
)
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.jaccard import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.skipping import BlockIndex, OverlapCounter, TokenSets
from tillhouse.sources.frames import create_small_dataframe
from tillhouse.specs import load_spec_sql


def brute_force_clusters(texts, width, similarity):
    shingles = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingles.append(
            {
                tuple(words[i : i + width])
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    component_ids, degrees = list(range(len(shingles))), [0] * len(shingles)
    for left, right in combinations(range(len(shingles)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and Fraction(
            overlap, len(shingles[left]) + len(shingles[right]) - overlap
        ) >= Fraction(str(similarity)):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            low, high = sorted((component_ids[left], component_ids[right]))
            if low != high:
                component_ids = [
                    low if label == high else label for label in component_ids
                ]
    return {
        i: (i, len(shingles[i]), component_ids[i], degrees[i])
        for i in range(len(shingles))
    }


def assert_matches_reference(spark, texts, width, similarity, **options):
    actual = find_near_duplicates(
        documents(spark, texts), shingle_words=width, similarity=similarity, **options
    )
    assert collect_by_id(actual) == brute_force_clusters(texts, width, similarity)


def make_near_duplicates(seed, count):
    """Generate texts through successive small edits, so many pairs fall near the threshold and clusters form chains."""
    rng = random.Random(seed)
    vocabulary = random_words(rng, 40)
    texts = [rng.choices(vocabulary, k=length) for length in (2, 8, 30, 60, 90, 140)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 2)] = rng.choice(
                [[], rng.choices(vocabulary), random_words(rng, 1)]
            )
        texts.append(words)
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    ("width", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_near_duplicate_clusters_match_brute_force(spark, width, similarity):
    assert_matches_reference(spark, make_near_duplicates(width, 300), width, similarity)


def test_hot_shingles_and_small_tiles_do_not_affect_results(spark):
    assert_matches_reference(
        spark, make_near_duplicates(7, 400), 3, 0.8, shard_bytes=2048, tile_tokens=8192
    )


def test_variants_with_unique_words_cluster_only_through_template(spark):
    """Each variant matches the template but no other variant, so they form a cluster only when it is present."""
    rng = random.Random(8)
    template = random_words(rng, 18)
    variants = [" ".join(template + random_words(rng, 2)) for _ in range(30)]
    assert_matches_reference(spark, variants, 1, 0.9)
    assert_matches_reference(spark, [*variants, " ".join(template)], 1, 0.9)


def test_short_empty_and_very_long_texts(spark):
    long_doc = random_words(random.Random(9), 120_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "É",
        "é",
        "a b",
        "A\tb",
        "a b c",
        "a b",
        "a\0",
        "a",
        "x" * 9000,
    ]
    assert_matches_reference(
        spark,
        [*texts, "x" * 9000, "x" * 9001, " ".join(long_doc), " ".join(long_doc[500:])],
        3,
        0.9,
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "a b", "", ""),
        (2, "A", "", ""),
        (2, "A B", "", ""),
    ]
    docs = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("x") for name in ("tokens", "component_id")}
    )
    assert collect_by_id(find_near_duplicates(docs)) == {
        1: (1, 1, 1, 1),
        2: (2, 1, 1, 1),
    }
    assert drop_near_duplicates(docs).collect() == [(1, "a b", None, None, "x", "x")]
    assert find_near_duplicates(documents(spark, [])).count() == 0


def tile(*token_sets):
    counts = np.array([len(tokens) for tokens in token_sets])
    return TokenSets(counts, counts, np.concatenate(token_sets), Fraction(4, 5))


def test_block_scan_stops_at_first_entry_failing_position_filter():
    token_sets = tile(
        range(10, 30),
        [9, *range(10, 29)],
        [1, 2, 3, 4, 10, *range(40, 55)],
        [5, 6, 7, 10, *range(60, 76)],
    )
    assert BlockIndex(token_sets, np.arange(1, 4)).candidates(0, 5)[0].tolist() == [1]


def test_overlap_counter_reuses_pivot_for_similar_set():
    token_sets = tile(range(40), range(1, 41), range(3, 43), range(100, 140))
    overlaps = OverlapCounter(token_sets)
    assert overlaps.of(0, np.array([1, 2])).tolist() == [39, 37]
    assert overlaps.of(1, np.array([2, 3])).tolist() == [38, 0]
    assert overlaps.pivot.tolist() == token_sets[0].tolist()


def test_query_matches_spec_sql(spark, sample_dir):
    expected = run_sql(
        load_spec_sql("near_duplicate_groups"),
        documents=read_table(spark, sample_dir, "documents"),
    )
    assert (
        sorted(queries.near_duplicate_groups(spark, sample_dir).collect()) == expected
    )
