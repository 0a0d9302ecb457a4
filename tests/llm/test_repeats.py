"""Test suffix-array deduplication against a brute-force sliding-window reference. All text is synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENT_SCHEMA, collect_by_id, documents, random_text
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.repeats import (
    CHUNK_BYTES,
    IndexLayout,
    SuffixIndex,
    remove_marked_spans,
    remove_repeats,
)
from tillhouse.sources.frames import create_small_dataframe, union_all


def reference_spans(texts, match_bytes=50):
    seen, spans = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[offset : offset + match_bytes]
            for offset in range(len(data) - match_bytes + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                duplicate_mask[offset : offset + match_bytes] = b"x" * match_bytes
        seen.update(windows)
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def remove_spans(text, spans):
    data = bytearray((text or "").encode())
    for start, stop in reversed(spans):
        del data[start:stop]
    return bytes(data)


def assert_matches_reference(spark, texts, match_bytes=50, **options):
    actual = collect_by_id(
        remove_repeats(
            documents(spark, texts, first_id=-3), match_bytes=match_bytes, **options
        )
    )
    texts = dict(enumerate(texts, -3))
    expected = reference_spans(texts, match_bytes)
    assert {
        doc_id: list(map(tuple, row.spans)) for doc_id, row in actual.items()
    } == expected
    assert all(
        row.kept_bytes == remove_spans(texts[doc_id], expected[doc_id])
        for doc_id, row in actual.items()
    )


def make_texts_with_repeats(seed, count):
    """Generate texts by concatenating slices of shared passages, the text so far and new random text."""
    rng = random.Random(seed)
    passages = [random_text(rng, 60, lang) for lang in ("aa", "bb", "ee")] + [
        "ab" * 90,
        "\0" * 120,
    ]
    texts = []
    for _ in range(count):
        text = ""
        for _ in range(rng.randint(0, 6)):
            source = rng.choice([*passages, text, random_text(rng, 30)])
            start = rng.randint(0, len(source))
            text += source[start : start + rng.randint(1, 160)]
        texts.append(text)
    return texts


@pytest.mark.parametrize(
    ("length", "batches", "passes"),
    [(50, 4, 2), (50, 1, 3), (7, 3, 1), (1, 2, 2), (100, 6, 1)],
)
def test_remove_repeats_matches_reference(spark, length, batches, passes):
    assert_matches_reference(
        spark,
        make_texts_with_repeats(length + batches, 150),
        length,
        batches=batches,
        passes=passes,
    )


def test_matches_respect_min_length_and_document_boundaries(spark):
    passage = random_text(random.Random(1), 40)
    texts = [
        passage[:100],
        "!" + passage[:49] + "!",
        "?" + passage[:50] + "?",
        passage[100:130],
        passage[130:160],
    ]
    assert_matches_reference(
        spark, [*texts, passage[100:160], passage[160:] * 3, None, "", passage[:100]]
    )


def test_handles_very_long_and_periodic_texts(spark):
    long_text = random_text(random.Random(2), CHUNK_BYTES // 2)
    cross_chunk_text = long_text[CHUNK_BYTES - 30 : CHUNK_BYTES + 30]
    assert_matches_reference(
        spark,
        [
            "a" * 50,
            cross_chunk_text,
            long_text,
            "a" * 700_000,
            "xyz" * 200_000,
            long_text,
        ],
    )


def test_hot_key_sharding_preserves_results(spark):
    rng = random.Random(3)
    texts = [
        f"{random_text(rng, 6)} all rights are reserved by the author {random_text(rng, 6)}"
        for _ in range(600)
    ]
    assert IndexLayout.plan(documents(spark, texts), 0, shard_bytes=2048).hot
    assert_matches_reference(spark, texts, shard_bytes=2048)


def test_equal_size_levels_merge_across_incremental_runs(spark, tmp_path):
    texts = make_texts_with_repeats(4, 70)
    docs_df = documents(spark, texts)
    index_dir = str(tmp_path / "index")
    SuffixIndex.create(spark, IndexLayout.plan(docs_df, 10_000), index_dir)
    mark_dfs, level_sizes = [], []
    for batch in range(7):
        index = SuffixIndex(spark, index_dir)
        mark_dfs.append(
            index.add(docs_df.where(F.floor(F.col("doc_id") / 10) == batch))
        )
        level_sizes.append(index.level_sizes)

    assert level_sizes == [[1], [2], [2, 1], [4], [4, 1], [4, 2], [4, 2, 1]]
    actual = collect_by_id(remove_marked_spans(docs_df, union_all(mark_dfs)))
    expected = reference_spans(dict(enumerate(texts)))
    assert {
        doc_id: list(map(tuple, row.spans)) for doc_id, row in actual.items()
    } == expected
    assert (
        len(list(tmp_path.glob("index/batch-*/kind=suffixes"))) == 7
    ), "levels of earlier runs are never deleted"
    with pytest.raises(ValueError, match="already reaches 69"):
        index.add(docs_df)


def test_output_text_drops_partial_utf8_characters(spark):
    shared_text = random_text(random.Random(5), 20)
    rows = collect_by_id(
        remove_repeats(
            documents(spark, [f"{shared_text}é", f"first {shared_text}è last", None])
        )
    )
    assert (rows[1].kept_bytes, rows[1].text, rows[2].text) == (
        b"first \xa8 last",
        "first  last",
        None,
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    text = random_text(random.Random(6), 30)
    rows = [(1, text, None, None)] * 2 + [
        (None, text, "aa", "web"),
        (2, "", None, None),
        (2, text, "", ""),
    ]
    docs_df = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit(7) for name in ("spans", "data", "a.b", "row")}
    )
    actual = {
        row.doc_id: (row.text, row.data, row["a.b"])
        for row in collect_by_id(remove_repeats(docs_df)).values()
    }
    assert actual == {1: (text, 7, 7), 2: ("", 7, 7)}
    assert remove_repeats(documents(spark, [])).count() == 0


def test_repeated_passages_query_matches_reference_on_sample(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {}
    for doc_id, spans in reference_spans(texts).items():
        kept_bytes = remove_spans(texts[doc_id], spans)
        input_size = len((texts[doc_id] or "").encode())
        expected[doc_id] = (
            doc_id,
            input_size,
            input_size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
    assert collect_by_id(queries.repeated_passages(spark, sample_dir)) == expected
