"""Exact top-k cosine search on a block-max inverted index (Ding and Suel, 2011)."""

from collections.abc import Sequence

import numpy as np

from tickloom.llm.batches import expand_ranges

BLOCK_ROWS = 32
_INITIAL_BLOCKS_TO_SCAN = 8
_DECIMALS = 12

SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index of normalised sparse vectors with ascending term ids and positive weights.

    Rows are grouped into blocks. A term's postings within one block form a run, and the index
    stores the maximum weight of each run.
    """

    def __init__(self, vectors: Sequence[SparseVector], n_terms: int) -> None:
        terms = np.concatenate(
            [np.zeros(0, np.int64), *(terms for terms, _ in vectors)]
        )
        weights = np.concatenate([np.zeros(0), *(weights for _, weights in vectors)])
        rows = np.repeat(
            np.arange(len(vectors), dtype=np.int32), [len(t) for t, _ in vectors]
        )
        order = np.argsort(terms, kind="stable")
        self.rows = rows[order]
        self.weights = weights[order]
        self.n_blocks = len(vectors) // BLOCK_ROWS + 1
        run_keys = terms[order] * self.n_blocks + self.rows // BLOCK_ROWS
        run_keys, run_starts = np.unique(run_keys, return_index=True)
        self.run_edges = np.append(run_starts, len(order))
        self.run_block = run_keys % self.n_blocks
        self.run_max = np.maximum.reduceat(self.weights, run_starts)
        self.term_runs = np.searchsorted(
            run_keys // self.n_blocks, np.arange(n_terms + 1)
        )

    def nearest(self, query: SparseVector, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return up to `k` nearest rows that share a term with `query`, and their cosine scores.

        Blocks are scored in descending order of upper bound, until no remaining bound reaches the
        k-th best score. Ties are broken by lowest row index.
        """
        terms, weights = query
        term_idx, runs = expand_ranges(self.term_runs[terms], self.term_runs[terms + 1])
        blocks = self.run_block[runs]
        query_weights = weights[term_idx]
        upper_bounds = np.bincount(
            blocks, query_weights * self.run_max[runs], self.n_blocks
        )
        pending = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0)
        n_scan = _INITIAL_BLOCKS_TO_SCAN
        while len(pending):
            new_rows, new_scores = self._score(
                pending[:n_scan], runs, blocks, query_weights
            )
            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate([scores, new_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows = rows[top_k]
            scores = scores[top_k]
            pending = pending[n_scan:]
            n_scan = 4 * n_scan
            if len(rows) == k:
                pending = pending[
                    upper_bounds[pending] >= scores[-1] - 10.0**-_DECIMALS
                ]
        return rows, scores

    def _score(
        self,
        selected: np.ndarray,
        runs: np.ndarray,
        blocks: np.ndarray,
        query_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        block_pos = np.full(self.n_blocks, -1)
        block_pos[selected] = np.arange(len(selected))
        run_idx = np.flatnonzero(block_pos[blocks] >= 0)
        range_ids, postings = expand_ranges(
            self.run_edges[runs[run_idx]], self.run_edges[runs[run_idx] + 1]
        )
        bins = (
            block_pos[blocks[run_idx]][range_ids] * BLOCK_ROWS
            + self.rows[postings] % BLOCK_ROWS
        )
        scores = np.bincount(
            bins, query_weights[run_idx][range_ids] * self.weights[postings]
        )
        hits = np.flatnonzero(scores)
        return selected[hits // BLOCK_ROWS] * BLOCK_ROWS + hits % BLOCK_ROWS, scores[
            hits
        ].round(_DECIMALS)
