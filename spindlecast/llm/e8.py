"""Locality-sensitive hashing (LSH) of unit vectors to cells of the E8 lattice.

E8 is the densest sphere packing in eight dimensions, so its cells are nearly spherical, and nearby
points collide more often than they would in cubes of the same volume. It consists of the points
whose coordinates are all integers or all half-integers, and have an even sum.

Each hash *table* randomly projects a vector onto one or more blocks of eight coordinates. The
blocks' nearest lattice points identify the vector's *home* cell. The nearest neighbouring cells
are also *probed* (multi-probe LSH).
"""

import math
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import product

import numpy as np

from spindlecast.llm import spans

# The 240 offsets from a lattice point to its neighbours: all lattice points of squared norm 2.
NEIGHBOR_OFFSETS = np.array(
    [
        offset
        for offset in product((-1, 0, 1), repeat=8)
        if np.count_nonzero(offset) == 2
    ]
    + [offset for offset in product((-0.5, 0.5), repeat=8) if sum(offset) % 2 == 0]
)

_CELLS_PER_BLOCK = 2000
_MIN_CELLS = 16
_TRIAL_PAIRS = 4000


def find_nearest_points(points: np.ndarray) -> np.ndarray:
    """Decode rows of eight coordinates to their nearest lattice points."""
    integers = _round_to_even_sum(points)
    half_integers = _round_to_even_sum(points - 0.5) + 0.5
    use_integers = ((points - integers) ** 2).sum(axis=1) <= (
        (points - half_integers) ** 2
    ).sum(axis=1)
    return np.where(use_integers[:, None], integers, half_integers)


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round to integers. If a row's sum is odd, round its largest-error value the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    worst_dims = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, worst_dims] += np.copysign(
        1, errors[np.arange(len(odd_rows)), worst_dims]
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """LSH tables with ``blocks`` E8 lattices each.

    ``scale`` is the standard deviation of a projected coordinate.
    """

    tables: int
    blocks: int
    scale: float
    probes: int = 2
    seed: int = 0

    @classmethod
    def tuned(cls, num_cells: float, threshold: float, recall: float) -> "LatticeHash":
        """Tune the hash to reach ``recall`` with unrelated vectors in about ``num_cells`` cells.

        Under a Gaussian projection, collision probability depends only on cosine similarity. It
        is therefore estimated from simulated pairs exactly at the threshold, without the data.
        """
        num_cells = max(num_cells, _MIN_CELLS)
        blocks = math.ceil(math.log(num_cells, _CELLS_PER_BLOCK))
        # Unrelated vectors collide in an 8-D unit cell with probability 1 / (4 pi scale^2)^4.
        base_hash = cls(
            1, blocks, math.sqrt(num_cells ** (1 / (4 * blocks)) / (4 * math.pi))
        )
        rng = np.random.default_rng(base_hash.seed)
        points = rng.uniform(0, 2, (_TRIAL_PAIRS, 8 * blocks))
        deltas = rng.normal(
            0, base_hash.scale * math.sqrt(2 - 2 * threshold), points.shape
        )
        left_cells = base_hash._cells_around(points, 0)
        right_cells = base_hash._cells_around(points + deltas, 0)
        collisions = (
            ((left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1]))
            .any(axis=1)
            .sum()
        )
        collision_prob = (collisions + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            base_hash,
            tables=max(2, math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))),
        )

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each unit vector's cell ids in a hash table: home cell, then probed cells."""
        projection, shift = _generate_projection(
            self.seed, table, unit_vectors.shape[1], self.blocks
        )
        # Products of integers are exact, so a vector's cells never depend on its batch or machine.
        points = (
            np.rint(unit_vectors * 2**20) @ projection * (self.scale / 2**32) + shift
        )
        return self._cells_around(points, table << 32 | unit_vectors.shape[1])

    def _cells_around(self, points: np.ndarray, salt: int) -> np.ndarray:
        num_points = len(points)
        home_points = find_nearest_points(points.reshape(-1, 8))
        scores = np.rint((points.reshape(-1, 8) - home_points) * 2**16).astype(
            np.float32
        )
        scores = (scores @ NEIGHBOR_OFFSETS.T.astype(np.float32)).reshape(
            num_points, -1
        )
        # Cell ids are a linear hash, so each neighbour offset adds a constant to the id.
        factors = spans.mix64(np.arange(1, 8 * self.blocks + 1, dtype=np.uint64)).view(
            np.int64
        )
        id_offsets = (
            factors.reshape(-1, 8) @ (2 * NEIGHBOR_OFFSETS.T).astype(np.int64)
        ).ravel()
        cell_ids = [
            (2 * home_points).astype(np.int64).reshape(points.shape) @ factors + salt
        ]
        for _ in range(self.probes):
            nearest = scores.argmax(axis=1)
            scores[np.arange(num_points), nearest] = -np.inf
            cell_ids.append(cell_ids[0] + id_offsets[nearest])
        return np.stack(cell_ids, axis=1)


@lru_cache(maxsize=1024)
def _generate_projection(
    seed: int, table: int, dimensions: int, blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a Gaussian matrix, scaled by 2^12 and rounded, and a shift uniform over a cell."""
    rng = np.random.default_rng([seed, table, dimensions])
    matrix = np.rint(rng.normal(0, 2**12, (dimensions, 8 * blocks)))
    return matrix, rng.uniform(0, 2, 8 * blocks)
