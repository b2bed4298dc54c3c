"""Approximate similarity search over unit vectors using one-dimensional random projections.

See Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate Nearest Neighbor Search"
(2015) for collision counting, and Andoni et al., "Practical and Optimal LSH for Angular Distance"
(2015) for cell routing. All seeds are fixed, so results are consistent across tasks and retries.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import ceil, comb, erf, sqrt

import numpy as np

# Window half-width, in standard deviations of the projected difference of a pair at the threshold.
_WINDOW_DEVIATIONS = 2.0

# Number of quantile bins per sorted projection. Windows are rounded outward to bin boundaries.
_QUANTIZATION_LEVELS = 256

_QUERY_BATCH_SIZE = 128
_ROUTING_BATCH_SIZE = 1_024

# Cell layouts from coarsest to finest, given as the number of hash bits per projection set.
_ROUTING_BIT_LAYOUTS = (
    (6,),
    (8,),
    (10,),
    (7, 7),
    (8, 8),
    (9, 9),
    (10, 10),
    (12, 12),
    (10, 10, 10),
)
_MAX_CELLS_PER_VECTOR = 256

# Calibration uses enough synthetic pairs that the target recall allows about this many misses.
_CALIBRATION_MISSES = 10


@dataclass(frozen=True)
class ProjectionWindows:
    """Selects candidate pairs that are within `half_width` in at least `needed` projections."""

    n_projections: int
    half_width: float
    needed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, n_projections: int
    ) -> ProjectionWindows:
        """Choose the highest collision count that achieves `recall` at the cosine `threshold`.

        A pair's difference under a Gaussian projection is normally distributed, with standard
        deviation equal to the pair's distance. The collision count is therefore binomial
        regardless of the data, and closer pairs have higher recall.
        """
        p_collision = erf(_WINDOW_DEVIATIONS / sqrt(2))
        pmf = [
            comb(n_projections, count)
            * p_collision**count
            * (1 - p_collision) ** (n_projections - count)
            for count in range(n_projections)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), 1 - recall, "right"))
        return cls(
            n_projections,
            _WINDOW_DEVIATIONS * sqrt(2 - 2 * threshold + 1e-15),
            min_collisions,
        )

    def candidates(
        self, queries: np.ndarray, members: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of query indices, member indices and a boolean mask of candidate pairs.

        Each sorted projection stores a prefix bitset of the members up to each bin boundary. A
        query's window is the difference of two prefixes, so one operation counts 64 members.
        """
        directions = _gaussian_matrix(self.n_projections, queries.shape[1], seed=0)
        ranks = np.arange(len(members))
        bin_size = ceil(len(members) / _QUANTIZATION_LEVELS)
        prefix_bitsets = np.zeros(
            (self.n_projections, _QUANTIZATION_LEVELS + 1, ceil(len(members) / 64)),
            "<u8",
        )
        lows, highs = [], []
        for prefixes, values, centres in zip(
            prefix_bitsets, directions @ members.T, directions @ queries.T
        ):
            order = np.argsort(values)
            np.add.at(
                prefixes,
                (ranks // bin_size + 1, order // 64),
                1 << (order % 64).astype(np.uint64),
            )
            np.bitwise_or.accumulate(prefixes, out=prefixes)
            lows.append(
                values[order].searchsorted(centres - self.half_width) // bin_size
            )
            ends = values[order].searchsorted(centres + self.half_width, "right")
            highs.append((ends + bin_size - 1) // bin_size)

        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            rows = np.arange(start, min(start + _QUERY_BATCH_SIZE, len(queries)))
            windows = (
                prefixes[high[rows]] ^ prefixes[low[rows]]
                for prefixes, low, high in zip(prefix_bitsets, lows, highs)
            )
            is_candidate = np.unpackbits(
                self._often(windows).view(np.uint8), 1, bitorder="little"
            )
            columns = np.flatnonzero(is_candidate.any(axis=0))
            columns = columns[columns < len(members)]
            yield rows, columns, is_candidate.take(columns, axis=1).view(bool)

    def _often(self, bitsets: Iterable[np.ndarray]) -> np.ndarray:
        """Return the bits that are set in at least `needed` bitsets.

        Counts with carry-save adders, initialized to overflow when the count reaches `needed`.
        """
        overflow_bit = self.n_projections.bit_length()
        initial_count = (1 << overflow_bit) - self.needed
        bit_planes = [
            [~np.uint64(0)] * (initial_count >> position & 1)
            for position in range(overflow_bit + 2)
        ]

        def carry_save_add(bits: np.ndarray, position: int) -> None:
            if len(bit_planes[position]) < 2:
                bit_planes[position].append(bits)
                return
            a, b = bit_planes[position]
            partial_sum = a ^ b
            bit_planes[position] = [partial_sum ^ bits]
            carry_save_add(a & b | partial_sum & bits, position + 1)

        for bits in bitsets:
            carry_save_add(bits, 0)
        for position in range(overflow_bit + 1):
            carry_save_add(np.zeros_like(bits), position)
        return bit_planes[overflow_bit][0] | bit_planes[overflow_bit][-1]


@dataclass(frozen=True)
class CellRouter:
    """Routes each vector to the `n_cells` LSH cells with the highest projection scores.

    Each entry in `bits` defines a projection set, and a cell combines one signed direction from
    each set. If `bits` is empty, there is a single cell.
    """

    bits: tuple[int, ...] = ()
    n_cells: int = 1

    def copies(self, n_vectors: int, block_rows: int) -> int:
        """Estimate the replication factor per vector, assuming a uniform distribution over cells."""
        return self.n_cells * ceil(
            n_vectors * self.n_cells / 2 ** sum(self.bits) / block_rows
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell ids, ordered by descending score."""
        projection_sets = [
            normalize_rows(_gaussian_matrix(2 ** (bits - 1), vectors.shape[1], seed))
            for seed, bits in enumerate(self.bits, 1)
        ]
        batches = np.array_split(vectors, ceil(len(vectors) / _ROUTING_BATCH_SIZE))
        return np.vstack(
            [self._best_cells(batch, projection_sets) for batch in batches]
        )

    def _best_cells(
        self, vectors: np.ndarray, projection_sets: list[np.ndarray]
    ) -> np.ndarray:
        scores = np.zeros((len(vectors), 1))
        cells = np.zeros((len(vectors), 1), np.int64)
        for directions in projection_sets:
            values = vectors @ directions.T
            hash_codes = 2 * np.arange(len(directions)) + (values > 0)
            magnitudes, top_codes = _top_k(np.abs(values), hash_codes, self.n_cells)
            # Prune by rank: the i-th best cell plus the j-th best code trails i * j - 1 other sums.
            ranks = np.outer(
                np.arange(cells.shape[1]) + 1, np.arange(top_codes.shape[1]) + 1
            )
            i, j = np.nonzero(ranks <= self.n_cells)
            extended_cells = cells[:, i] * 2 * len(directions) + top_codes[:, j]
            scores, cells = _top_k(
                scores[:, i] + magnitudes[:, j], extended_cells, self.n_cells
            )
        return cells


def calibrate_routers(
    dimensions: int, threshold: float, recall: float, n_vectors: int, block_rows: int
) -> list[CellRouter]:
    """Return routers, coarsest first, that co-locate a pair at `threshold` with probability `recall`.

    Stops once `n_vectors` vectors produce cells small enough to fit in a block. Recall is measured
    on synthetic pairs. The projections are random, so it is largely independent of the real data
    distribution.
    """
    n_pairs = ceil(_CALIBRATION_MISSES / (1 - recall))
    routers = [CellRouter()]
    left, orthogonal = (
        normalize_rows(_gaussian_matrix(n_pairs, dimensions, seed))
        for seed in (101, 102)
    )
    if dimensions == 1:
        return routers
    orthogonal = normalize_rows(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = threshold * left + sqrt(1 - threshold**2) * orthogonal
    for bits in _ROUTING_BIT_LAYOUTS:
        missed = np.arange(n_pairs)
        n_cells = routers[-1].n_cells
        while len(missed) > _CALIBRATION_MISSES:
            if n_cells > _MAX_CELLS_PER_VECTOR:
                return routers
            router = CellRouter(bits, n_cells)
            n_cells = ceil(n_cells * 1.1)
            pair_cells = np.sort(
                np.hstack([router.cells(left[missed]), router.cells(right[missed])])
            )
            missed = missed[np.diff(pair_cells).all(axis=1)]
        routers.append(router)
        if router.copies(n_vectors, block_rows) == router.n_cells:
            break
    return routers


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by its largest magnitude to avoid overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _gaussian_matrix(n_rows: int, dimensions: int, seed: int) -> np.ndarray:
    return np.random.RandomState(seed).standard_normal((n_rows, dimensions))


def _top_k(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `k` scores in each row, in descending order, along with their ids."""
    rows = np.arange(len(scores))[:, None]
    k = min(k, scores.shape[1])
    top_indices = np.argpartition(-scores, k - 1)[:, :k]
    top_indices = top_indices[rows, np.argsort(-scores[rows, top_indices])]
    return scores[rows, top_indices], ids[rows, top_indices]
