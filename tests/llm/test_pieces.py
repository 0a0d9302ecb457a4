"""Test the rebuilt tokenizer for parity with the `sentencepiece` library. The texts and small models are synthetic."""

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import DOCUMENT_SCHEMA, collect_by_id, documents, random_text
from tillhouse.llm import queries
from tillhouse.llm.corpus import read_table
from tillhouse.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tillhouse.llm.pieces import Decoder, Encoder, PieceCodec
from tillhouse.sources.frames import create_small_dataframe

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    " a  b   c ",
    "\n\ta\r\n",
    "<s> </s> <unk>",
    "🙂 漢字 \0",
    "a▁b ▁ c▁ d",
    "ﬁ Ａ b",
    "12 345",
]


@pytest.fixture(scope="module")
def codec():
    return PieceCodec()


@pytest.fixture(scope="module")
def original(codec):
    return SentencePieceProcessor(model_proto=codec.serialized)


@pytest.fixture(scope="module")
def rebuilt(codec):
    return Encoder(codec.serialized, verify=True), Decoder(codec.model)


def field(number, value):
    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    if isinstance(value, float):
        return encode_varint(8 * number + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(8 * number) + encode_varint(value)
    return encode_varint(8 * number + 2) + encode_varint(len(value)) + value


def build_small_model(algorithm, byte_fallback, normalizer_spec):
    rng = random.Random(1)
    vocabulary = [
        *"▁abcefghinorstuw<>/k",
        "▁a",
        "th",
        "▁th",
        "er",
        "ing",
        "ou",
        "ther",
        "▁wh",
        "ea",
        "st",
        "erst",
    ]
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        ("</s>", 0.0, CONTROL),
        ("[sep]", 0.0, USER_DEFINED),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -rng.uniform(2, 9), NORMAL) for text in vocabulary]
    piece_protos = [
        field(1, field(1, text.encode()) + field(2, score) + field(3, kind))
        for text, score, kind in pieces
    ]
    return (
        b"".join(piece_protos)
        + field(2, field(3, algorithm) + field(35, int(byte_fallback)))
        + field(3, normalizer_spec)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁ab\n"), min_size=1, max_size=5))
def test_encode_and_decode_match_sentencepiece(original, rebuilt, texts):
    encoder, decoder = rebuilt
    ids, parity = encoder.encode(pa.array(texts))
    assert ids.to_pylist() == original.encode(texts) and all(parity.to_pylist())
    assert decoder.decode(ids).to_pylist() == [
        original.decode(row) for row in ids.to_pylist()
    ]
    assert decoder.decode(ids).to_pylist() == encoder.tokenizer.decode_batch(
        ids.to_pylist()
    )


def test_tie_breaking_on_repeated_spaces_matches_sentencepiece(original, rebuilt):
    texts = [
        f"{prefix}{' ' * count}{suffix}"
        for count in range(80)
        for prefix in ("", "x")
        for suffix in ("", "the", "\n")
    ]
    assert [
        encoding.ids for encoding in rebuilt[0].tokenizer.encode_batch(texts)
    ] == original.encode(texts)


@pytest.mark.parametrize(
    ("algorithm", "byte_fallback"), [(UNIGRAM, True), (UNIGRAM, False), (BPE, False)]
)
@pytest.mark.parametrize("rule", ["nmt_nfkc", "identity", "no dummy prefix"])
def test_custom_models_and_normalizers_match_sentencepiece(
    spark, tmp_path, algorithm, byte_fallback, rule
):
    if rule == "nmt_nfkc":
        options = {
            "add_dummy_prefix": True,
            "escape_whitespaces": True,
            "remove_extra_whitespaces": True,
        }
        normalizer_spec = SentencePieceNormalizer(
            rule_name=rule, **options
        ).serialized_normalizer_spec()
    else:
        normalizer_spec = field(3, int(rule == "identity")) + field(4, 0)
    path = tmp_path / "small.model"
    path.write_bytes(build_small_model(algorithm, byte_fallback, normalizer_spec))

    texts = [*EDGE_CASE_TEXTS, "a[sep]b [sep] c", random_text(random.Random(2), 200)]
    rows = sorted(PieceCodec(str(path)).encode(documents(spark, texts)).collect())
    assert [row.token_ids for row in rows] == SentencePieceProcessor(
        model_file=str(path)
    ).encode(texts)
    assert all(row.parity for row in rows)


def test_parity_mismatch_flags_only_affected_text(codec, original):
    class MismatchingProcessor:
        def encode(self, words, num_threads):
            return [
                [] if "odd" in word else ids
                for word, ids in zip(words, original.encode(words), strict=True)
            ]

    encoder = Encoder(codec.serialized, verify=True)
    encoder.original = MismatchingProcessor()
    _, parity = encoder.encode(pa.array(["a b", "an odd one", ""]))
    assert parity.to_pylist() == [True, False, True]


def test_handles_edge_case_rows_and_column_name_collisions(spark, codec, original):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        random_text(random.Random(3), 200_000),
        "x" * 300_000,
    ]
    docs = create_small_dataframe(
        spark, [(None, text, None, None) for text in texts], DOCUMENT_SCHEMA
    )
    docs = docs.withColumn("token_ids", F.lit("x"))
    rows = codec.encode(docs).withColumn("decoded", codec.decode("token_ids")).collect()
    assert (rows[0].token_ids, rows[0].parity, rows[0].round_trip, rows[0].decoded) == (
        None,
    ) * 4
    for row in rows[1:]:
        assert row.token_ids == original.encode(
            row.text
        ) and row.decoded == row.text.replace("▁", " ")
        assert row.parity and row.round_trip == ("▁" not in row.text)
    assert codec.encode(docs.limit(0)).count() == 0
    assert set(
        codec.encode(docs.limit(4), verify=False)
        .select("parity", "round_trip")
        .collect()
    ) == {(None, None)}


def test_decode_handles_control_tokens_invalid_ids_and_partial_utf8(spark, codec):
    ids = create_small_dataframe(
        spark, [([1, 264, 2],), ([None, -1, 99_999],), ([3 + 0xE2],)], "ids array<int>"
    )
    assert [row[0] for row in ids.select(codec.decode("ids")).collect()] == [
        "a",
        " ⁇ " * 3,
        "�",
    ]


@pytest.mark.parametrize("content", [b"", b"{}", b"\x0a\x7f"])
def test_rejects_invalid_model_file(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_query_encodes_full_text_of_sample_documents(spark, sample_dir, original):
    encoded = collect_by_id(queries.piece_tokens(spark, sample_dir))
    for doc in read_table(spark, sample_dir, "documents").collect():
        assert encoded[doc.doc_id][2:] == (original.encode(doc.text), True, True)
