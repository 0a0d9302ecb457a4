"""Sampled suffix arrays for exact detection of all duplicate substrings of a given length.

A window is a substring of that length. Its anchor (minimizer) is the position of its k-gram with the smallest hash, so
equal windows have equal anchors, and adjacent windows usually share one. Only suffixes that start at an anchor are
indexed (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015): one in 18 for 50-byte windows.

An entry is a fixed-width byte string: the suffix and its left context, each truncated to the span of the entry's
windows, followed by the document id and offset. Sorted entries form a suffix array that does not need the source text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    offsets_from_counts,
    find_sorted,
    sliding_ints,
    ranges,
    find_runs,
    mix64,
)

# Pads the bytes outside an entry's windows. This byte never occurs in valid UTF-8.
PAD_BYTE = 0xFF

# A mark covers the windows of `doc_id` that start in [`start`, `stop`). If `distance` is 0, they occur in an earlier
# document. Otherwise they equal the windows `distance` bytes before them and inherit their duplicate status.
MARK_DTYPE = np.dtype(
    [("doc_id", "i8"), ("start", "i4"), ("stop", "i4"), ("distance", "i4")]
)

_SIGN_BIT = np.uint64(1 << 63)
_ANCHOR_STEP = 1 << 15


class TextChunk(NamedTuple):
    """A contiguous slice of a document, at least one window long."""

    doc_id: int
    offset: int
    data: bytes


@dataclass(frozen=True)
class SuffixSampler:
    """Minimizer-based suffix sampler for windows of `length` bytes.

    A window whose anchor hash is in the sorted `hot` array gets its own entry, anchored at its start and routed by a
    hash of the whole window. This avoids skew by spreading the continuations of a very common phrase over all shards.

    Anchors are hash-partitioned into `parts` partitions, and only the windows in partition `part` are sampled.
    """

    length: int
    hot: np.ndarray
    part: int = 0
    parts: int = 1

    def __post_init__(self):
        if not 1 <= self.length <= _ANCHOR_STEP:
            raise ValueError(f"The match length must be from 1 to {_ANCHOR_STEP} bytes")

    @property
    def anchor_length(self) -> int:
        return max(self.length // 3, 1)

    @property
    def reach(self) -> int:
        """The maximum offset of an anchor within its window, in bytes."""
        return self.length - self.anchor_length

    @property
    def fields(self) -> np.dtype:
        return np.dtype(
            [
                ("text", "u1", (self.length + self.reach,)),
                ("doc", ">u8"),
                ("offset", ">u4"),
            ]
        )

    @property
    def entry(self) -> np.dtype:
        return np.dtype(f"S{self.fields.itemsize}")

    def sample(self, chunks: Sequence[TextChunk]) -> np.ndarray:
        """Return unsorted entries that cover each window of the chunks exactly once."""
        data = b"".join(chunk.data for chunk in chunks)
        bounds = offsets_from_counts(np.array([len(chunk.data) for chunk in chunks]))
        window_anchors = self._anchors(data)
        window_anchors[
            ranges(
                bounds[1:-1] - self.length + 1,
                np.full(len(chunks) - 1, self.length - 1),
            )
        ] = -1
        start, count = find_runs(window_anchors)
        anchor = window_anchors[start].astype(np.int64)
        hashes = _hash(sliding_ints(data), anchor, self.anchor_length)
        is_sampled = (anchor >= 0) & ((hashes >> 32) % self.parts == self.part)
        is_hot = is_sampled & self._is_hot(hashes)
        is_cold = is_sampled & ~is_hot
        hot_windows = ranges(start[is_hot], count[is_hot])
        start, anchor = (
            np.concatenate((values[is_cold], hot_windows)) for values in (start, anchor)
        )
        count = np.concatenate((count[is_cold], np.ones_like(hot_windows)))

        padded = np.frombuffer(bytes(self.reach) + data + bytes(self.length), np.uint8)
        context = sliding_window_view(padded, self.reach + self.length)[anchor]
        # Row n of this view is n pad bytes followed by zeros; reversing the row pads the end instead.
        pads = sliding_window_view(
            np.repeat(np.uint8([PAD_BYTE, 0]), self.length), self.length
        )[::-1]
        chunk_idx = np.searchsorted(bounds, start, "right") - 1
        entries = np.empty(len(anchor), self.fields)
        entries["text"][:, : self.length] = (
            context[:, self.reach :] | pads[:, ::-1].copy()[anchor - start - count + 1]
        )
        entries["text"][:, self.length :] = (
            context[:, : self.reach] | pads[self.reach - anchor + start, : self.reach]
        )
        entries["doc"] = (
            np.array([chunk.doc_id for chunk in chunks], np.int64).view(np.uint64)
            ^ _SIGN_BIT
        )[chunk_idx]
        entries["offset"] = (
            anchor
            + (np.array([chunk.offset for chunk in chunks]) - bounds[:-1])[chunk_idx]
        )
        return entries.view(self.entry)

    def routes(self, entries: np.ndarray) -> np.ndarray:
        """Return a routing hash for each entry. Entries that share a window get the same hash."""
        octets = np.ndarray(max(entries.nbytes - 7, 0), "<u8", entries, strides=(1,))
        starts = np.arange(len(entries)) * entries.itemsize
        hashes = _hash(octets, starts, self.anchor_length)
        is_hot = self._is_hot(hashes)
        hashes[is_hot] = _hash(octets, starts[is_hot], self.length)
        return hashes

    def build(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort and deduplicate entries by text, keeping the first. Return the suffix array and the duplicate marks."""
        entries = entries.take(np.argsort(entries, kind="stable"))
        is_duplicate = self._common_prefixes(entries) == self.length + self.reach
        return entries.compress(~is_duplicate), self._copy_marks(entries, is_duplicate)

    def merge_scan(
        self, batch: np.ndarray, scan_only: np.ndarray, to_merge: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Scan a batch's suffix array against those of earlier documents, in merged order.

        Returns the merged suffix array of `batch` and `to_merge`, and the marks for the batch's duplicate windows.
        """
        entries = np.concatenate((scan_only, to_merge, batch))
        # The stable sort detects the presorted runs and merges them.
        order = np.argsort(entries, kind="stable")
        entries = entries.take(order)
        lcp = self._common_prefixes(entries)
        is_duplicate = lcp == self.length + self.reach
        duplicate_marks = self._copy_marks(entries, is_duplicate)

        entries = entries.compress(~is_duplicate)
        order = order[~is_duplicate]
        lcp = lcp[~is_duplicate]
        window_marks = self._window_marks(
            entries, lcp, order >= len(scan_only) + len(to_merge)
        )
        return entries.compress(order >= len(scan_only)), np.concatenate(
            (duplicate_marks, window_marks)
        )

    def _is_hot(self, hashes: np.ndarray) -> np.ndarray:
        return find_sorted(self.hot, hashes.view(np.int64)) >= 0

    def _anchors(self, data: bytes) -> np.ndarray:
        """Return each window's leftmost position with the minimum 16-bit hash, in blocks that fit the CPU cache."""
        octets = sliding_ints(data)
        anchors = np.empty(len(data) - self.length + 1, np.int32)
        positions = np.arange(_ANCHOR_STEP + self.reach, dtype=np.uint32)
        for start in range(0, len(anchors), _ANCHOR_STEP):
            size = min(_ANCHOR_STEP, len(anchors) - start) + self.reach
            hashes = np.full(size, GOLDEN_GAMMA)
            for i in range(0, self.anchor_length, 8):
                hashes ^= (
                    octets[start + i : start + i + size]
                    & LOW_BYTE_MASKS[min(self.anchor_length - i, 8)]
                )
                hashes *= GOLDEN_GAMMA
            minima = (hashes >> 48).astype(np.uint32) << 16 | positions[:size]
            width = 1
            while width <= self.reach:
                shift = min(width, self.reach + 1 - width)
                minima = np.minimum(minima[:-shift], minima[shift:])
                width = width + shift
            anchors[start : start + len(minima)] = (minima & 0xFFFF) + start
        return anchors

    def _places(
        self, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each entry's document id, offset, and min and max lead (bytes from window start to anchor)."""
        fields = entries.view(self.fields)
        is_pad = fields["text"] == PAD_BYTE
        min_lead = is_pad[:, : self.length].sum(axis=1)
        max_lead = self.reach - is_pad[:, self.length :].sum(axis=1)
        return (
            (fields["doc"] ^ _SIGN_BIT).view(np.int64),
            fields["offset"].astype(np.int64),
            min_lead,
            max_lead,
        )

    def _common_prefixes(self, entries: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each entry's text with the previous entry's, in bytes."""
        rows = entries.view(np.uint8).reshape(-1, entries.itemsize)
        mismatches = np.ones(rows.shape, bool)
        np.not_equal(rows[1:], rows[:-1], out=mismatches[1:])
        mismatches[:, self.length + self.reach] = True
        return mismatches.argmax(axis=1)

    def _copy_marks(self, entries: np.ndarray, is_duplicate: np.ndarray) -> np.ndarray:
        dups = np.flatnonzero(is_duplicate)
        originals = np.flatnonzero(~is_duplicate)[np.cumsum(~is_duplicate)[dups] - 1]
        fields = entries.view(self.fields)
        doc_ids, offset, min_lead, max_lead = self._places(entries.take(dups))
        distance = np.where(
            fields["doc"][dups] == fields["doc"][originals],
            offset - fields["offset"][dups - 1],
            0,
        )
        return _marks(doc_ids, offset - max_lead, offset - min_lead + 1, distance)

    def _window_marks(
        self, entries: np.ndarray, lcp: np.ndarray, is_new: np.ndarray
    ) -> np.ndarray:
        """Mark duplicate windows among entries whose text only partially matches.

        A window can only be a duplicate if its bytes from the anchor onward lie within the LCP with an adjacent entry.
        """
        group = np.cumsum(lcp < self.anchor_length)
        max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
        is_candidate = (max_lcp >= self.anchor_length) & (
            np.bincount(group, is_new)[group] > 0
        )
        entries = entries.compress(is_candidate)
        is_new = is_new[is_candidate]
        doc_ids, offset, min_lead, max_lead = self._places(entries)
        min_lead = np.maximum(min_lead, self.length - max_lcp[is_candidate])
        text = entries.view(self.fields)["text"]

        is_duplicate = np.zeros((len(entries), self.reach + 3), bool)
        for lead in range(self.reach + 1):
            rows = np.flatnonzero((min_lead <= lead) & (lead <= max_lead))
            windows = text[rows]
            windows[:, self.length - lead : self.length + self.reach - lead] = PAD_BYTE
            windows = windows.view(f"S{windows.shape[1]}").ravel()
            order = np.argsort(windows, kind="stable")
            rows, (starts, counts) = rows[order], find_runs(windows.take(order))
            min_doc_ids = np.repeat(np.minimum.reduceat(doc_ids[rows], starts), counts)
            is_duplicate[rows, lead + 1] = is_new[rows] & (doc_ids[rows] > min_doc_ids)

        edge_rows, lead = np.nonzero(is_duplicate[:, 1:] != is_duplicate[:, :-1])
        anchor = offset[edge_rows[::2]]
        return _marks(
            doc_ids[edge_rows[::2]],
            anchor - lead[1::2] + 1,
            anchor - lead[::2] + 1,
            np.zeros_like(anchor),
        )


def compute_covered_spans(
    start: np.ndarray, stop: np.ndarray, distance: np.ndarray, length: int
) -> np.ndarray:
    """Return the maximal byte ranges covered by one document's marked windows, as (start, stop) rows."""
    is_duplicate = np.zeros(stop.max(), bool)
    is_cross_doc = distance == 0
    is_duplicate[ranges(start[is_cross_doc], (stop - start)[is_cross_doc])] = True
    for begin, end, lag in sorted(
        np.column_stack((start, stop, distance))[~is_cross_doc].tolist()
    ):
        pattern = is_duplicate[begin - lag : min(begin, end - lag)]
        is_duplicate[begin:end] |= np.tile(pattern, -((begin - end) // lag))[
            : end - begin
        ]
    windows = np.flatnonzero(is_duplicate)
    is_boundary = (
        np.diff(windows, prepend=-length - 1, append=len(is_duplicate) + length + 1)
        > length
    )
    return np.column_stack(
        (windows[is_boundary[:-1]], windows[is_boundary[1:]] + length)
    )


def _hash(octets: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.full(len(starts), GOLDEN_GAMMA)
    for i in range(0, length, 8):
        hashes = mix64(
            hashes ^ (octets[starts + i] & LOW_BYTE_MASKS[min(length - i, 8)])
        )
    return hashes


def _marks(
    doc_ids: np.ndarray, start: np.ndarray, stop: np.ndarray, distance: np.ndarray
) -> np.ndarray:
    """Build marks from ranges, merging adjacent ranges with the same document and distance."""
    order = np.lexsort((start, doc_ids))
    doc_ids = doc_ids[order]
    start = start[order]
    stop = stop[order]
    distance = distance[order]
    is_boundary = np.ones(len(doc_ids) + 1, bool)
    is_boundary[1:-1] = (
        (doc_ids[1:] != doc_ids[:-1])
        | (start[1:] != stop[:-1])
        | (distance[1:] != distance[:-1])
    )
    is_first = is_boundary[:-1]
    is_last = is_boundary[1:]
    return np.rec.fromarrays(
        (doc_ids[is_first], start[is_first], stop[is_last], distance[is_first]),
        dtype=MARK_DTYPE,
    )
