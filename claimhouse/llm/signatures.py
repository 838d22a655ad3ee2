"""Generate token-combination signatures such that any two sufficiently similar sets share at least one.

Implements the partitioned k-wise prefix filter of Wang et al., "Local Similarity Search for Unstructured Text" (2016).
Tokens are sorted by ascending frequency. A rare token is a signature by itself. Frequent tokens would generate too many
candidate pairs, so they are hash-partitioned into cells and only form signatures as pairs or triples within a cell. The
prefix is extended to compensate.

A *closing* token is one that completes a combination with earlier tokens in its set. Before the first combination that
two sets share, each closing token in one set implies a token missing from the other. This count bounds both the prefix
length and the size of a matching set.
"""

from typing import NamedTuple

import numpy as np

from claimhouse.llm.arrays import lengths_to_offsets, mix64, find_runs, ragged_indices


class Signatures(NamedTuple):
    """Parallel arrays: set index, signature hash, and maximum size of a similar set that first matches on that hash."""

    owner: np.ndarray
    signature: np.ndarray
    reach: np.ndarray


class PrefixScheme(NamedTuple):
    """Prefix filter for sets with a Jaccard similarity of at least ``percent`` / 100.

    A token's combination size grows by one for each of the ``class_limits`` that its frequency exceeds. Long prefixes
    generate many combinations, so for thresholds below about 50 percent one limit performs better than two.
    """

    percent: int = 75
    class_limits: tuple[int, ...] = (32, 1024)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of tokens that a set of each size must share with any similar set."""
        return -(-sizes * self.percent // 100)

    def signatures(
        self,
        tokens: np.ndarray,
        frequency: np.ndarray,
        n_shared: np.ndarray,
        sizes: np.ndarray,
    ) -> Signatures:
        """Return the distinct signatures of each set, ordered by set index.

        Set ``s`` has ``sizes[s]`` tokens, of which ``n_shared[s]`` also occur in other sets. ``tokens`` concatenates
        these shared tokens, sorted within each set by ``frequency`` and then by value.

        The number of cells scales with set size, in powers of two, to keep each cell small. Two sets match at the
        scale of the smaller one, so signatures are generated at every scale at which a set could match.
        """
        max_exp, min_exp = (
            np.frexp(size)[1].astype(np.int64) - 1
            for size in (sizes, self.least_overlap(sizes))
        )
        scales = [
            1 << np.maximum(max_exp - step, min_exp)
            for step in range((max_exp - min_exp).max(initial=0) + 1)
        ]
        signatures_by_scale = [
            self._at_scale(tokens, frequency, n_shared, sizes, scale)
            for scale in scales
        ]
        set_idx, signature, max_match_size = map(
            np.concatenate, zip(*signatures_by_scale)
        )
        order = np.lexsort([signature, set_idx])
        run_starts, _ = find_runs(set_idx[order], signature[order])
        return Signatures(
            set_idx[order[run_starts]],
            signature[order[run_starts]],
            np.maximum.reduceat(max_match_size[order], run_starts),
        )

    def _at_scale(
        self,
        tokens: np.ndarray,
        frequency: np.ndarray,
        n_shared: np.ndarray,
        sizes: np.ndarray,
        scale: np.ndarray,
    ) -> Signatures:
        set_idx, _ = ragged_indices(n_shared)
        # Cap the cell count so that the tokens common to similar sets must form a combination (pigeonhole principle).
        max_non_closing = max(sum(range(len(self.class_limits) + 1)), 1)
        n_cells = ((self.least_overlap(scale) - 1) // max_non_closing)[set_idx]
        freq_class = np.where(
            n_cells > 0, np.searchsorted(self.class_limits, frequency), 0
        )
        cell = np.where(
            freq_class > 0,
            freq_class * n_cells + tokens.astype(np.uint32) % np.maximum(n_cells, 1),
            0,
        )

        cell_order = np.argsort(set_idx << 32 | cell, kind="stable")
        _, rank_in_cell = ragged_indices(
            find_runs(set_idx[cell_order], cell[cell_order])[1]
        )
        inverse_order = np.empty_like(cell_order)
        inverse_order[cell_order] = np.arange(len(cell_order))

        is_closing = rank_in_cell[inverse_order] >= freq_class
        closing_cumsum = lengths_to_offsets(is_closing)
        max_overlap = n_shared[set_idx] - (
            closing_cumsum[:-1] - closing_cumsum[lengths_to_offsets(n_shared)[set_idx]]
        )
        closing_idx = np.flatnonzero(
            is_closing & (max_overlap >= self.least_overlap(sizes)[set_idx])
        )

        signature = tokens[closing_idx]
        pos = inverse_order[closing_idx]
        for depth in range(len(self.class_limits)):
            extend_mask = freq_class[closing_idx] > depth
            parent, lookback = ragged_indices(
                np.where(extend_mask, rank_in_cell[pos], 1)
            )
            closing_idx = closing_idx[parent]
            signature = signature[parent]
            pos = pos[parent]
            extend_mask = extend_mask[parent]
            pos[extend_mask] -= lookback[extend_mask] + 1
            signature[extend_mask] = (
                mix64(signature[extend_mask]) + tokens[cell_order[pos[extend_mask]]]
            )
        max_match_size = (
            max_overlap[closing_idx] * (100 + self.percent) // self.percent
            - sizes[set_idx[closing_idx]]
        )
        return Signatures(set_idx[closing_idx], signature, max_match_size)
