"""Locality-sensitive hashing (LSH) of unit vectors using the E8 lattice.

Each hash table randomly projects a vector onto a few blocks of eight coordinates and decodes each
block to the nearest point of E8, the densest lattice in eight dimensions. Together these points
identify the vector's cell (Jégou et al., "Query-adaptative locality sensitive hashing",
ICASSP 2008). The nearest neighbouring cells are also probed.
"""

from dataclasses import dataclass, replace
from itertools import product
from math import ceil, log, sqrt

import numpy as np

# The 240 shortest vectors of E8: the offsets from a lattice point to its neighbours.
ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if np.count_nonzero(root) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Projections are scaled so that two vectors at the threshold differ by this much per coordinate.
NOISE_AT_THRESHOLD = 0.125
MAX_BLOCKS = 8
# Blocks are added until a vector collides with at most this many unrelated vectors per table.
FALSE_POSITIVES_PER_TABLE = 200

_TRIAL_PAIRS = 4000


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row: the closer of its D8 and D8 + 1/2 candidates."""
    d8 = _nearest_d8(points)
    coset = _nearest_d8(points - 0.5) + 0.5
    d8_is_closer = np.square(points - d8).sum(axis=1) <= np.square(points - coset).sum(
        axis=1
    )
    return np.where(d8_is_closer[:, None], d8, coset)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round each row; if its sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    max_error_cols = np.abs(error[odd_rows]).argmax(axis=1)
    rounded[odd_rows, max_error_cols] += np.where(
        error[odd_rows, max_error_cols] >= 0, 1, -1
    )
    return rounded


@dataclass(frozen=True)
class LatticeIndex:
    """Hash table parameters. The random projection matrices are derived from ``seed``."""

    scale: float
    blocks: int
    tables: int
    probes: int = 2
    seed: int = 0

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the keys of each unit vector's own cell and probed cells, ordered by table."""
        keys = []
        for table in range(self.tables):
            rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
            projection = rng.normal(size=(unit_vectors.shape[1], 8 * self.blocks))
            keys.append(self.decode(unit_vectors @ projection, rng))
        return np.hstack(keys)

    def decode(self, projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Compute the cell keys for one table.

        Keys are linear in the lattice points, so a neighbour's key is the base key plus an offset.
        """
        shifted = (self.scale * projected + rng.uniform(0, 2, 8 * self.blocks)).reshape(
            -1, 8
        )
        points = nearest_e8(shifted)
        weights = rng.integers(-(2**62), 2**62, (self.blocks, 8))
        keys = (2 * points).astype(np.int64).reshape(
            len(projected), -1
        ) @ weights.reshape(-1, 1)
        offsets = (weights @ (2 * ROOTS).astype(np.int64).T).ravel()
        probe_costs = ((points - shifted) @ ROOTS.T).reshape(len(projected), -1)
        return np.hstack(
            [
                keys,
                keys
                + offsets[np.argpartition(probe_costs, self.probes)[:, : self.probes]],
            ]
        )


def design_index(
    n_vectors: int, threshold: float, recall: float, seed: int = 0
) -> LatticeIndex:
    """Size an index for ``n_vectors`` to find a pair at ``threshold`` with probability ``recall``.

    The joint distribution of two vectors' Gaussian projections depends only on their cosine, so
    collision probabilities are estimated by simulation and hold for any dataset.
    """
    index = LatticeIndex(NOISE_AT_THRESHOLD / sqrt(2 - 2 * threshold), 1, 1, seed=seed)
    block_collision_prob = max(
        _estimate_collision_probability(replace(index, probes=0), 0.0), 1 / _TRIAL_PAIRS
    )
    max_collisions = max(n_vectors, 1) * (1 + index.probes) ** 2
    n_blocks = ceil(
        log(FALSE_POSITIVES_PER_TABLE / max_collisions) / log(block_collision_prob)
    )
    index = replace(index, blocks=min(max(n_blocks, 2), MAX_BLOCKS))
    return replace(
        index,
        tables=ceil(
            log(1 - recall) / log(1 - _estimate_collision_probability(index, threshold))
        ),
    )


def _estimate_collision_probability(index: LatticeIndex, cosine: float) -> float:
    rng = np.random.default_rng(0)
    first, noise = rng.normal(size=(2, _TRIAL_PAIRS, 8 * index.blocks))
    second = cosine * first + sqrt(1 - cosine**2) * noise
    offsets = rng.uniform(0, 2 / index.scale, first.shape)
    cells = index.decode(np.vstack([first + offsets, second + offsets]), rng)
    first_cells, second_cells = np.split(cells, 2)
    return (first_cells[:, :, None] == second_cells[:, None, :]).any(axis=(1, 2)).mean()
