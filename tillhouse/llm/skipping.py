"""Exact set similarity join within one tile, using the two skipping techniques of Wang, Qin, Lin, Zhang and Chang,
"Leveraging Set Relations in Exact Set Similarity Join" (VLDB 2017).

All sets list their tokens in the same global order. Tokens unique to one set sort first; they count towards the
set's size but are not stored.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from tillhouse.llm.arrays import offsets_from_counts, ranges, find_runs


class TokenSets:
    """Sets stored as their shared tokens, remapped to dense, zero-based ids that preserve the token order."""

    def __init__(
        self,
        sizes: np.ndarray,
        counts: np.ndarray,
        tokens: np.ndarray,
        threshold: Fraction,
    ):
        self.sizes = sizes
        self.counts = counts
        self.bounds = offsets_from_counts(counts)
        self.threshold = threshold
        vocabulary, self.tokens = np.unique(tokens, return_inverse=True)
        self.token_count = len(vocabulary)

    def __getitem__(self, set_id: int) -> np.ndarray:
        return self.tokens[self.bounds[set_id] : self.bounds[set_id + 1]]

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.threshold.numerator // self.threshold.denominator)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self.threshold.denominator // self.threshold.numerator

    def needed_overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))


class BlockIndex:
    """Inverted index of set prefixes. Each posting list has one block per set size, sorted by token position.

    Once a token's position is too late to reach the required overlap, the rest of its block can be skipped too.
    """

    def __init__(self, sets: TokenSets, indexed_ids: np.ndarray):
        self.sets = sets
        prefix_lengths = (
            sets.counts[indexed_ids]
            - sets.smallest_partner(sets.sizes[indexed_ids])
            + 1
        )
        set_ids = np.repeat(indexed_ids, prefix_lengths)
        prefix_pos = ranges(0, prefix_lengths)
        positions = sets.sizes[set_ids] - sets.counts[set_ids] + prefix_pos
        self.stride = int(sets.sizes.max()) + 1
        keys = (
            sets.tokens[sets.bounds[set_ids] + prefix_pos] * self.stride
            + sets.sizes[set_ids]
        )
        order = np.lexsort((positions, keys))
        self.holder = set_ids[order]
        self.block_starts, block_lengths = find_runs(keys[order])
        self.block_keys = keys[order][self.block_starts]
        self.entry_keys = (
            np.repeat(np.arange(len(block_lengths)), block_lengths) * self.stride
            + positions[order]
        )

    def candidates(
        self, probe_id: int, prefix_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids of indexed sets that pass the size and position filters, and the position in the probe of
        the first token it shares with each.
        """
        sets, size = self.sets, self.sets.sizes[probe_id]
        token_keys = sets[probe_id][:prefix_length] * self.stride
        starts = self.block_keys.searchsorted(token_keys + sets.smallest_partner(size))
        stops = self.block_keys.searchsorted(
            token_keys + min(sets.largest_partner(size), self.stride - 1), "right"
        )
        blocks = ranges(starts, stops - starts)
        prefix_pos = np.repeat(np.arange(prefix_length), stops - starts)

        set_sizes = self.block_keys[blocks] % self.stride
        min_overlap = sets.needed_overlap(size, set_sizes)
        skip_from = self.entry_keys.searchsorted(
            blocks * self.stride + set_sizes - min_overlap, "right"
        )
        counts = np.where(
            sets.counts[probe_id] - prefix_pos >= min_overlap,
            skip_from - self.block_starts[blocks],
            0,
        )

        first_pos = np.full(len(sets.sizes), prefix_length)
        np.minimum.at(
            first_pos,
            self.holder[ranges(self.block_starts[blocks], counts)],
            np.repeat(prefix_pos, counts),
        )
        candidate_ids = np.flatnonzero(first_pos < prefix_length)
        return candidate_ids, first_pos[candidate_ids]


class OverlapCounter:
    """Computes intersection sizes. Overlaps with a pivot set are computed in full and cached; those of a similar set
    are derived incrementally from the tokens added and removed relative to the pivot.
    """

    def __init__(self, sets: TokenSets):
        self.sets = sets
        self.holders = np.repeat(np.arange(len(sets.sizes)), sets.counts)[
            np.argsort(sets.tokens)
        ]
        self.holder_counts = np.bincount(sets.tokens)
        self.holder_bounds = offsets_from_counts(self.holder_counts)
        self.in_pivot = np.zeros(sets.token_count, bool)
        self.pivot = np.empty(0, np.int64)
        self.known = np.full(len(sets.sizes), -1)

    def of(self, probe_id: int, set_ids: np.ndarray) -> np.ndarray:
        sets, tokens = self.sets, self.sets[probe_id]
        added = tokens[~self.in_pivot[tokens]]
        removed = np.setdiff1d(self.pivot, tokens, assume_unique=True)
        changed = np.concatenate((added, removed))
        if (
            2 * len(changed) > len(tokens)
            or self.holder_counts[changed].sum() > sets.counts[set_ids].sum()
        ):
            self.in_pivot[removed], self.in_pivot[added] = False, True
            self.pivot, self.known[:] = tokens, -1
            return self._of_pivot(set_ids)
        return (
            self._of_pivot(set_ids)
            + self._holding(added)[set_ids]
            - self._holding(removed)[set_ids]
        )

    def _of_pivot(self, set_ids: np.ndarray) -> np.ndarray:
        uncached_ids = set_ids[self.known[set_ids] < 0]
        counts = self.sets.counts[uncached_ids]
        hits = self.in_pivot[
            self.sets.tokens[ranges(self.sets.bounds[uncached_ids], counts)]
        ]
        self.known[uncached_ids] = np.add.reduceat(
            hits, offsets_from_counts(counts)[:-1], dtype=np.int64
        )
        return self.known[set_ids]

    def _holding(self, tokens: np.ndarray) -> np.ndarray:
        """Count how many of `tokens` each set contains."""
        set_ids = self.holders[
            ranges(self.holder_bounds[tokens], self.holder_counts[tokens])
        ]
        return np.bincount(set_ids, minlength=len(self.known))


def find_similar_sets(
    sets: TokenSets,
    probe_ids: np.ndarray,
    indexed_ids: np.ndarray,
    owned_positions: list[np.ndarray],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probe ids with the indexed sets that meet the similarity threshold. A pair of probes is emitted once.

    `owned_positions[probe_id]` holds the positions of the probe's tokens assigned to this tile. Only the tile that
    owns a pair's first common token emits the pair, which prevents duplicates across tiles.
    """
    index = BlockIndex(sets, indexed_ids)
    overlap_counter = OverlapCounter(sets)
    is_unprobed = np.ones(len(sets.sizes), bool)
    for probe_id in probe_ids:
        is_unprobed[probe_id] = False
        is_owned = np.bincount(owned_positions[probe_id]) > 0
        candidate_ids, first_common_pos = index.candidates(probe_id, len(is_owned))
        candidate_ids = candidate_ids[
            is_unprobed[candidate_ids] & is_owned[first_common_pos]
        ]
        if len(candidate_ids):
            min_overlap = sets.needed_overlap(
                sets.sizes[probe_id], sets.sizes[candidate_ids]
            )
            yield probe_id, candidate_ids[
                overlap_counter.of(probe_id, candidate_ids) >= min_overlap
            ]
