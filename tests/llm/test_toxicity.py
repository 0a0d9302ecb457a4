"""Test toxicity scores on held-out data and the index against dense dot products. Texts and insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA, collect_by_id, documents, random_text
from tillhouse.llm import queries
from tillhouse.llm.blockmax import BlockMaxIndex, SparseMatrix
from tillhouse.llm.corpus import read_table
from tillhouse.llm.toxicity import ToxicityModel, count_terms
from tillhouse.sources.frames import create_small_dataframe

LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse(matrix):
    return SparseMatrix(len(matrix), *np.nonzero(matrix), matrix[matrix != 0])


def make_forum_posts(seed, count):
    """Generate random posts, appending three insults with random suffixes to every fifth post."""
    rng = random.Random(seed)
    insults = [
        [
            rng.choice(["blorg", "zibbik", "vorpax"]) + random_text(rng, 1)
            for _ in range(3)
        ]
        for _ in range(count)
    ]
    return [
        " ".join([random_text(rng, rng.randint(20, 200)), *(insults[i] * (i % 5 == 0))])
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def posts(spark):
    return documents(spark, make_forum_posts(1, 900))


@pytest.fixture(scope="module")
def model(spark, posts):
    return ToxicityModel.fit(
        posts,
        create_small_dataframe(
            spark, [(i, int(i % 5 == 0)) for i in range(600)], LABEL_SCHEMA
        ),
    )


@pytest.mark.parametrize("k", [1, 10])
def test_block_max_search_is_exact_with_ties_and_skips_postings(k):
    rng = np.random.default_rng(k)
    doc_vectors, query_vectors = (
        rng.integers(1, 4, (count, 60)) * (rng.random((count, 60)) < 0.04) * 1.0
        for count in (3000, 200)
    )
    doc_vectors *= np.repeat(rng.integers(1, 6, 30), 100)[:, None]
    index = BlockMaxIndex(to_sparse(doc_vectors))
    neighbor_ids, scores = index.nearest(to_sparse(query_vectors), k)

    dense_scores = query_vectors @ doc_vectors.T
    expected_ids = np.argsort(-dense_scores, axis=1, kind="stable")[:, :k]
    assert (scores == np.take_along_axis(dense_scores, expected_ids, axis=1)).all()
    assert (neighbor_ids == np.where(scores > 0, expected_ids, -1)).all()
    assert (
        index.postings_scored
        < ((query_vectors > 0) @ (doc_vectors > 0).sum(axis=0)).sum() * 0.7
    )


def test_classifies_unseen_posts_with_calibrated_scores(spark, model):
    rows = model.score(documents(spark, make_forum_posts(2, 500))).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 5 == 0) for row in rows)
    assert np.mean([row.score for row in rows]) == pytest.approx(0.2, abs=0.02)


def test_weakly_correlated_common_word_is_excluded_from_features(spark):
    texts = [
        f"{text} today" if i % 5 < 3 else text
        for i, text in enumerate(make_forum_posts(4, 600))
    ]
    labels_df = create_small_dataframe(
        spark, [(i, int(i % 5 == 0)) for i in range(600)], LABEL_SCHEMA
    )
    scored_df = ToxicityModel.fit(documents(spark, texts), labels_df).score(
        documents(spark, ["today", "blorg"])
    )
    assert [bool(row.evidence) for row in scored_df.collect()] == [False, True]


def test_evidence_matches_cosine_nearest_neighbors_with_corpus_wide_idf(posts, model):
    counts = count_terms(posts.toArrow()["text"].combine_chunks(), model.vocabulary)
    vectors = np.zeros((counts.count, len(model.vocabulary)))
    vectors[counts.row, counts.term] = 1 + np.log(counts.value)
    vectors *= (1 + np.log(901 / (1 + (vectors > 0).sum(axis=0)))) * (
        model.examples.idf > 0
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row in model.score(posts.where("doc_id >= 600 AND doc_id % 5 = 0")).collect():
        similarities = vectors[:600] @ vectors[row.doc_id]
        assert [neighbor.similarity for neighbor in row.evidence] == pytest.approx(
            np.sort(similarities)[:-4:-1]
        )
        assert all(
            neighbor.toxic
            and similarities[neighbor.doc_id] == pytest.approx(neighbor.similarity)
            for neighbor in row.evidence
        )


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    long_text = f"{random_text(random.Random(3), 200_000)} “BLORG”, zibbik!"
    rows = [
        (1, None, None, None),
        (None, "", "", ""),
        (2, long_text, None, None),
        (2, long_text, None, None),
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("x") for name in ("score", "toxic", "fold")}
    )
    predictions = [
        (row.score > 0.5, len(row.evidence)) for row in model.score(docs_df).collect()
    ]
    assert predictions == [(False, 0)] * 2 + [(True, 3)] * 2
    assert model.score(docs_df.limit(0)).count() == 0

    dirty_labels_df = create_small_dataframe(
        spark, [(None, 1), (1, None), (2, 0), (2, 0), (9, 1)], LABEL_SCHEMA
    )
    for corpus_df, labels_df in (
        (docs_df, dirty_labels_df),
        (docs_df.limit(0), dirty_labels_df.limit(0)),
    ):
        assert all(
            0 < row.score < 0.5
            for row in ToxicityModel.fit(corpus_df, labels_df).score(docs_df).collect()
        )


def test_toxicity_scores_are_accurate_on_held_out_sample(spark, large_sample_dir):
    scored = collect_by_id(queries.toxicity_scores(spark, large_sample_dir))
    labels = [
        row
        for row in read_table(spark, large_sample_dir, "labels").collect()
        if scored[row.doc_id].held_out
    ]
    positive_rates = [
        np.mean([scored[row.doc_id].predicted for row in labels if row.toxic == toxic])
        for toxic in (0, 1)
    ]
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.8
    assert not any(
        scored[neighbor.doc_id].held_out
        for row in scored.values()
        for neighbor in row.evidence
    )
