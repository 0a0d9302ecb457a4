"""Parse a SentencePiece model file and convert it to an equivalent `tokenizers` pipeline."""

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

# The metaspace marker, which represents a space inside pieces.
WORD_BOUNDARY_MARKER = "▁"

# Enum values for piece types and model types in the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_dummy_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> Self:
        """Parse a `ModelProto`. Integer keys are protobuf field numbers, and missing fields use the schema defaults."""
        fields = list(_iter_protobuf_fields(serialized))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        if (
            not pieces
            or trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
            or trainer.get(24)
            or not normalizer.get(5, 1)
        ):
            raise ValueError(
                "Only unigram and BPE models that put the space marker before a word are supported"
            )
        return cls(
            pieces=[
                Piece(
                    p[1].decode(),
                    struct.unpack("<f", p.get(2, bytes(4)))[0],
                    p.get(3, NORMAL),
                )
                for p in pieces
            ],
            algorithm=trainer.get(3, UNIGRAM),
            byte_fallback=bool(trainer.get(35)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_dummy_prefix=bool(normalizer.get(3, 1)),
            squeezes_spaces=bool(normalizer.get(4, 1)),
        )

    @property
    def keeps_words_apart(self) -> bool:
        """Whether encoding word by word gives the same ids as encoding the full text (no piece spans two words)."""
        spans_words = any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece.text)
            for piece in self.pieces
        )
        return (
            self.adds_dummy_prefix
            and not spans_words
            and any(piece.text == WORD_BOUNDARY_MARKER for piece in self.pieces)
        )

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""

        def decode_piece(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes.fromhex(piece.text[3:5])
            replacements = {CONTROL: "", UNKNOWN: self.unknown_surface}
            return replacements.get(
                piece.kind, piece.text.replace(WORD_BOUNDARY_MARKER, " ")
            ).encode()

        return list(map(decode_piece, self.pieces))

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that matches SentencePiece's ids. Control tokens in the input are treated as plain text."""
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = normalizers.Sequence(list(self._normaliser_steps()))
        if symbols := self._own_symbols():
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("|".join(map(re.escape, symbols))), "isolated"
            )
        decoder_steps = [
            decoders.Replace(WORD_BOUNDARY_MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        tokenizer.decoder = decoders.Sequence(
            [*decoder_steps, decoders.Strip(" ", left=int(self.adds_dummy_prefix))]
        )
        return tokenizer

    def _normaliser_steps(self) -> Iterator[normalizers.Normalizer]:
        if self.character_map:
            yield normalizers.Precompiled(self.character_map)
        if self.squeezes_spaces:
            yield normalizers.Replace(
                Regex(rf"\A +|(?<= ) +|[ {WORD_BOUNDARY_MARKER}]+\z"), ""
            )
        if self.adds_dummy_prefix:
            yield normalizers.Prepend(WORD_BOUNDARY_MARKER)
        yield normalizers.Replace(" ", WORD_BOUNDARY_MARKER)

    def _own_symbols(self) -> list[str]:
        """Return the user-defined symbols, longest first. These are never split or merged."""
        return sorted(
            (piece.text for piece in self.pieces if piece.kind == USER_DEFINED),
            key=len,
            reverse=True,
        )

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _unigram(self) -> models.Unigram:
        """Build the unigram model. Pieces that must never match text score below their per-character encoding."""
        min_score = min(piece.score for piece in self.pieces if piece.kind == NORMAL)
        vocab = [
            (
                text,
                (
                    score
                    if kind in (NORMAL, USER_DEFINED)
                    else (min_score - 10) * len(text)
                ),
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.BPE:
        """Build the BPE model.

        User-defined symbols need whole-token lookup. That would also match pieces that no merge can produce, so
        those are dropped from the vocabulary.
        """
        vocab = {piece.text: token_id for token_id, piece in enumerate(self.pieces)}
        base_model = self._bpe_over(vocab, looks_up_whole=False)
        if not self._own_symbols():
            return base_model
        unreachable = {
            p.text
            for p in self.pieces
            if p.kind in (NORMAL, CONTROL) and len(base_model.tokenize(p.text)) > 1
        }
        return self._bpe_over(
            {text: vocab[text] for text in vocab.keys() - unreachable},
            looks_up_whole=True,
        )

    def _bpe_over(self, vocab: dict[str, int], looks_up_whole: bool) -> models.BPE:
        """Build a BPE model over `vocab`, deriving the merge rules from piece scores.

        SentencePiece stores no merge list: it merges any two pieces that form a third, highest score first. It breaks
        ties (e.g. in runs of spaces) by taking the leftmost pair; ranking longer left parts first has the same effect.
        """
        ranked_merges = sorted(
            (-piece.score, -split, piece.text[:split], piece.text[split:])
            for piece in self.pieces
            for split in range(1, len(piece.text))
            if piece.kind == NORMAL
            and {piece.text, piece.text[:split], piece.text[split:]} <= vocab.keys()
        )
        merges = [(left, right) for *_, left, right in ranked_merges]
        unk_token = self.pieces[self._unknown_id()].text
        options = {"byte_fallback": self.byte_fallback, "ignore_merges": looks_up_whole}
        return models.BPE(vocab, merges, unk_token=unk_token, fuse_unk=True, **options)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialized protobuf message."""
    offset = 0

    def read_bytes(count: int) -> bytes:
        nonlocal offset
        offset += count
        if offset > len(message):
            raise ValueError(
                "The model file is cut short, or is no SentencePiece model"
            )
        return message[offset - count : offset]

    def read_varint() -> int:
        (byte,) = read_bytes(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type not in readers:
            raise ValueError("The file is no SentencePiece model")
        yield field_number, readers[wire_type]()
