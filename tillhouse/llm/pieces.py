"""SentencePiece encoding and decoding for DataFrames, built on the `tokenizers` library.

Most words in a batch are duplicates. If the model's tokens never span word boundaries, each distinct word is encoded
once, using one thread per task core, and each text's token ids are assembled from the results.
"""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import arrays
from tillhouse.llm.corpus import configure_session, with_struct_fields
from tillhouse.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"

# Word and byte limits per encoder call, which bound the number of live Python objects.
_BATCH_WORDS = 1 << 13
_BATCH_BYTES = 1 << 18

# Per-call overhead is as high as encoding a word, so words are joined into lines and their ids split afterwards.
_WORDS_PER_LINE = 32


class PieceCodec:
    """A SentencePiece model for use in Spark. The model file is read on the driver, so executors need no copy of it.

    The path defaults to `DEFAULT_MODEL` in the directory set by the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, model_path: str | None = None):
        self.serialized = Path(
            model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
        self.model = PieceModel.parse(self.serialized)

    def encode(self, docs: DataFrame, *, verify: bool = True) -> DataFrame:
        """Tokenize `text` into `token_ids`, without truncation or BOS/EOS tokens, and add two validation columns.

        `parity` is true if the `sentencepiece` library produces the same ids for every word. `round_trip` is true if
        the ids decode back to the text, which fails if the model normalises it or it contains the word boundary marker
        (U+2581). Both are null unless `verify` is set. Null text yields null ids and checks; empty text yields no ids.
        Existing output columns are overwritten, rows are encoded independently (duplicates included), and empty input
        returns an empty DataFrame.
        """
        configure_session(docs.sparkSession)
        encoder = Encoder(self.serialized, verify)
        decoder = Decoder(self.model)

        @F.arrow_udf("token_ids array<int>, parity boolean, round_trip boolean")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            threads = TaskContext.get().cpus()
            os.environ.update(
                RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM=str(threads > 1)
            )
            for texts in batches:
                ids, parity = encoder.encode(texts, threads)
                checks = (
                    (parity, pc.equal(decoder.decode(ids), texts))
                    if verify
                    else (pa.nulls(len(ids), "bool"),) * 2
                )
                names = "token_ids", "parity", "round_trip"
                yield pa.StructArray.from_arrays(
                    [ids, *checks], names, mask=texts.is_null()
                )

        # Mark the UDF nondeterministic so the optimizer doesn't inline it into downstream filters and run it twice.
        return with_struct_fields(
            docs, encode_udf.asNondeterministic()(F.make_valid_utf8("text"))
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode an array of token ids to text, or null for a null array. Control ids are skipped, null and
        out-of-vocabulary ids decode as the unknown token, and invalid UTF-8 bytes become U+FFFD.
        """
        decoder = Decoder(self.model)

        @F.arrow_udf("string")
        def decode_udf(ids: pa.Array) -> pa.Array:
            return decoder.decode(ids)

        return decode_udf(token_ids)


class Encoder:
    """Encodes Arrow text columns. With `verify`, cross-checks each word against the `sentencepiece` library."""

    def __init__(self, serialized_model: bytes, verify: bool):
        model = PieceModel.parse(serialized_model)
        self.tokenizer = model.tokenizer()
        self.is_marked = _word_start_mask(model)
        self.original = (
            SentencePieceProcessor(model_proto=serialized_model) if verify else None
        )
        self.by_word = model.keeps_words_apart
        # A character map may remove a word or split it into several, so markers no longer identify the word starts.
        self.in_lines = self.by_word and not model.character_map

    def encode(self, texts: pa.Array, threads: int = 1) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and whether the reference encoder agrees on all of its words."""
        words, word_offsets = (
            _split_words(texts)
            if self.by_word
            else (texts.fill_null(""), np.arange(len(texts) + 1))
        )
        words = words.dictionary_encode()
        chunks = arrays.chunks(words.dictionary, _BATCH_BYTES, _BATCH_WORDS)
        chunk_ids, mismatches = zip(
            *(self._spell(words.dictionary[chunk], threads) for chunk in chunks),
            strict=True,
        )

        ids_by_word = pa.concat_arrays(chunk_ids).take(words.indices)
        mismatch_indices = np.flatnonzero(
            np.concatenate(mismatches)[words.indices.to_numpy()]
        )
        parity = np.diff(mismatch_indices.searchsorted(word_offsets)) == 0
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_offsets), ids_by_word.values
        ), pa.array(parity)

    def _spell(self, words: pa.Array, threads: int) -> tuple[pa.Array, np.ndarray]:
        """Return each word's token ids and a mask of mismatches with the reference encoder.

        A word that is empty or contains a space or boundary marker is encoded on its own line.
        """
        is_joinable = self.in_lines & ~np.array(
            pc.match_substring_regex(words, f"^$|[ {WORD_BOUNDARY_MARKER}]")
        )
        starts_line = ~(is_joinable & np.roll(is_joinable, 1)) | (
            np.arange(len(words)) % _WORDS_PER_LINE == 0
        )
        word_counts = np.diff(np.flatnonzero(starts_line), append=len(words))
        lines = pc.binary_join(
            arrays.to_list_array(words, word_counts), " "
        ).to_pylist()
        ids_by_line = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                lines, add_special_tokens=False
            )
        ]

        ids = np.fromiter(chain.from_iterable(ids_by_line), np.int32)
        counts = np.fromiter(map(len, ids_by_line), int)
        starts = np.repeat(arrays.offsets_from_counts(counts)[:-1], word_counts)
        starts[is_joinable] = np.flatnonzero(
            self.is_marked[ids] & np.repeat(is_joinable[starts_line], counts)
        )
        ids_by_word = arrays.to_list_array(ids, np.diff(starts, append=len(ids)))
        if (
            self.original is None
            or self.original.encode(lines, num_threads=threads) == ids_by_line
        ):
            return ids_by_word, np.zeros(len(words), bool)
        reference_ids = self.original.encode(words.to_pylist(), num_threads=threads)
        return ids_by_word, np.array(
            [
                a != b
                for a, b in zip(ids_by_word.to_pylist(), reference_ids, strict=True)
            ]
        )


class Decoder:
    """Decodes Arrow columns of token ids with a lookup table, matching the rebuilt tokenizer's decoder."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(
            [*model.surfaces(), model.unknown_surface.encode()], pa.binary()
        )
        self.is_marked = np.append(_word_start_mask(model), False)
        self.drops_first_space = model.adds_dummy_prefix or model.squeezes_spaces

    def decode(self, token_ids: pa.Array) -> pa.Array:
        return pa.array(
            (self._text(ids.values) if ids.is_valid else None for ids in token_ids),
            pa.string(),
        )

    def _text(self, ids: pa.Array) -> str:
        unknown_id = len(self.surfaces) - 1
        ids = (ids.fill_null(unknown_id) if ids.null_count else ids).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        _, offsets, data = self.surfaces.take(ids).buffers()
        end_offsets = np.frombuffer(offsets, np.int32)[1 : len(ids) + 1]
        if not end_offsets.any():
            return ""
        skip_leading_space = (
            self.drops_first_space and self.is_marked[ids[end_offsets.searchsorted(1)]]
        )
        return (
            data[int(skip_leading_space) : end_offsets[-1]]
            .to_pybytes()
            .decode(errors="replace")
        )


def _word_start_mask(model: PieceModel) -> np.ndarray:
    return np.array(
        [piece.text.startswith(WORD_BOUNDARY_MARKER) for piece in model.pieces]
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on interior spaces with no adjacent space or marker. The dummy prefix restores each removed space."""
    data, offsets = arrays.flatten_bytes(texts)
    is_space_or_marker = np.frombuffer(
        data.replace(WORD_BOUNDARY_MARKER.encode(), b"   "), np.uint8
    ) == ord(" ")
    data = np.frombuffer(data, np.uint8).copy()
    is_delimiter = data == ord(" ")
    is_delimiter[1:-1] &= ~is_space_or_marker[:-2] & ~is_space_or_marker[2:]
    is_non_empty = np.diff(offsets) > 0
    is_delimiter[offsets[:-1][is_non_empty]] = is_delimiter[
        offsets[1:][is_non_empty] - 1
    ] = False
    # 0xFF is a safe delimiter because it never occurs in valid UTF-8.
    data[is_delimiter] = 0xFF
    words = pc.split_pattern(arrays.pack_blocks(data, offsets[:-1]), b"\xff")
    return words.values.view(pa.string()), words.offsets.to_numpy()
