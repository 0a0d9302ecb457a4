"""Test language identification accuracy on held-out data. The small corpora use synthetic languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_by_id,
    documents,
    random_text,
)
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.language import LanguageModel, design_codewords
from tillhouse.sources.frames import create_small_dataframe


def make_labelled_docs(spark, seed, count):
    rng = random.Random(seed)
    langs = rng.choices(list(SYLLABLES), [20, 2, 2, 1, 1], k=count)
    rows = [
        (doc_id, random_text(rng, rng.randint(8, 90), lang), lang, "")
        for doc_id, lang in enumerate(langs)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.fit(make_labelled_docs(spark, 1, 1500), docs_per_language=200)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = model.identify(make_labelled_docs(spark, 2, 500)).collect()
    assert all(
        row.lang_pred == row.lang and not row.ambiguous and 0.5 < row.score <= 1
        for row in rows
    )


@pytest.mark.parametrize(
    ("languages", "least_distance"), [(2, 1), (4, 4), (5, 8), (7, 32), (40, 16)]
)
def test_codewords_meet_minimum_hamming_distance(languages, least_distance):
    codewords = design_codewords(languages)
    distances = (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ]
    assert (
        distances.min() >= least_distance
        and (np.abs(codewords.sum(axis=0)) < languages).all()
    )


def test_bit_errors_are_corrected_and_ties_give_uniform_probabilities(model):
    corrupted = model.codewords.copy()
    corrupted[:, [1, 6, 11]] *= -1
    assert model.chances(corrupted).argmax(axis=1).tolist() == [0, 1, 2, 3, 4]
    assert model.chances(np.zeros((1, 15))) == pytest.approx(np.full((1, 5), 0.2))


def test_even_language_mix_is_ambiguous_and_full_text_is_considered(spark, model):
    rng = random.Random(3)
    mixed_texts = [
        f"{random_text(rng, bb_words, 'bb')} {random_text(rng, 400 - bb_words, 'cc')}"
        for bb_words in range(0, 401, 2)
    ]
    rows = collect_by_id(
        model.identify(
            documents(
                spark,
                [
                    *mixed_texts,
                    f"{random_text(rng, 2000)} {random_text(rng, 200_000, 'dd')}",
                ],
            )
        )
    )
    ambiguous = [row for row in rows.values() if row.ambiguous]
    assert ambiguous and all(
        {row.lang_pred, row.runner_up} == {"bb", "cc"} for row in ambiguous
    )
    assert all(50 < row.doc_id < 150 for row in ambiguous)
    assert rows[len(mixed_texts)].lang_pred == "dd"


def test_handles_edge_case_rows_and_column_name_collisions(spark, model):
    rows = [(1, None, None, None), (2, "", "", ""), (None, "12 + 3 🙂", "aa", "")] + [
        (3, "НИКОСТРА", None, None)
    ] * 2
    docs = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"score": F.lit("x"), "draw": F.lit("x")}
    )
    predictions = model.identify(docs).collect()
    assert [(row.lang_pred, row.score > 0) for row in predictions] == [
        ("und", False)
    ] * 3 + [("ee", True)] * 2
    assert model.identify(docs.limit(0)).count() == 0
    assert {
        row.lang_pred for row in LanguageModel.fit(docs).identify(docs).collect()
    } == {"und"}
    monolingual = LanguageModel.fit(documents(spark, ["word"]))
    assert monolingual.identify(docs).select("lang_pred", "score").tail(1) == [
        ("aa", 1)
    ]


def test_query_is_accurate_on_held_out_sample_data(spark, sample_dir):
    predictions = queries.language_predictions(spark, sample_dir).where("held_out")
    rows = predictions.join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    ).collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) > 0.98
