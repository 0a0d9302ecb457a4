"""Exact top-k search over sparse vectors with a block-max inverted index (Ding and Suel, SIGIR 2011)."""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import ranges, find_runs

BLOCK_ROWS = 64


class SparseMatrix(NamedTuple):
    """`count` sparse vectors in coordinate (COO) format. Entries are positive and sorted by row, then term."""

    count: int
    row: np.ndarray
    term: np.ndarray
    value: np.ndarray


class BlockMaxIndex:
    """Inverted index that splits all posting lists at the same row boundaries and stores each block's maximum.

    The maxima give an upper bound on a query's dot product with any row in a block. Blocks are scored in descending
    order of that bound, stopping once it falls below the k-th best score so far.
    """

    def __init__(self, vectors: SparseMatrix):
        self.row_count = max(vectors.count, 1)
        self.block_count = -(-self.row_count // BLOCK_ROWS)
        order = np.argsort(vectors.term, kind="stable")
        self.rows = vectors.row[order]
        self.values = vectors.value[order]
        keys = vectors.term[order] * self.block_count + self.rows // BLOCK_ROWS
        self.starts, self.lengths = find_runs(keys)
        self.keys, self.maxima = keys[self.starts], np.maximum.reduceat(
            self.values, self.starts
        )
        self.postings_scored = 0

    def nearest(self, queries: SparseMatrix, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k rows by dot product and their scores for each query. Ties go to the lower row index.

        If fewer than k rows share a term with the query, the result is padded with row -1 and score 0.
        """
        start, stop = (
            self.keys.searchsorted((queries.term + offset) * self.block_count)
            for offset in (0, 1)
        )
        block_idx = ranges(start, stop - start)
        query = np.repeat(queries.row, stop - start)
        value = np.repeat(queries.value, stop - start)
        bound_idx = query * self.block_count + self.keys[block_idx] % self.block_count
        upper_bounds = np.bincount(
            bound_idx, value * self.maxima[block_idx], queries.count * self.block_count
        )
        rank = (
            np.argsort(-upper_bounds.reshape(-1, self.block_count), axis=1)
            .argsort(axis=1)
            .ravel()[bound_idx]
        )

        top_rows = np.full((queries.count, k), -1)
        top_scores = np.zeros((queries.count, k))
        pending, rank_limit = np.arange(len(block_idx)), 1
        while len(pending):
            batch = pending[rank[pending] < rank_limit]
            pending = pending[rank[pending] >= rank_limit]
            self._score(
                query[batch], value[batch], block_idx[batch], top_rows, top_scores
            )
            pending = pending[
                upper_bounds[bound_idx[pending]] >= top_scores[query[pending], -1]
            ]
            rank_limit *= 2
        return top_rows, top_scores

    def _score(
        self,
        query: np.ndarray,
        value: np.ndarray,
        block_idx: np.ndarray,
        top_rows: np.ndarray,
        top_scores: np.ndarray,
    ) -> None:
        """Score whole posting blocks and merge the results into `top_rows` and `top_scores` in place."""
        lengths = self.lengths[block_idx]
        postings = ranges(self.starts[block_idx], lengths)
        self.postings_scored += len(postings)
        pairs = np.repeat(query, lengths) * self.row_count + self.rows[postings]
        pairs, pair_idx = np.unique(pairs, return_inverse=True)
        score = np.bincount(pair_idx, np.repeat(value, lengths) * self.values[postings])
        query, row = np.divmod(pairs, self.row_count)

        qualifies = score >= top_scores[query, -1]
        filled = np.nonzero(top_rows >= 0)
        query = np.concatenate((query[qualifies], filled[0]))
        row = np.concatenate((row[qualifies], top_rows[filled]))
        score = np.concatenate((score[qualifies], top_scores[filled]))
        order = np.lexsort((row, -score, query))
        rank = ranges(0, find_runs(query[order])[1])
        order = order[rank < top_rows.shape[1]]
        rank = rank[rank < top_rows.shape[1]]
        top_rows[query[order], rank], top_scores[query[order], rank] = (
            row[order],
            score[order],
        )
