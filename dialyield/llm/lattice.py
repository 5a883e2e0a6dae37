"""Locality-sensitive hashing (LSH) of unit vectors into E8 lattice cells. Runs on executors."""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

# The 240 root vectors of E8: the offsets from a lattice point to its nearest neighbours.
ROOTS = np.array(
    [
        *(root for root in product((-1, 0, 1), repeat=8) if root.count(0) == 6),
        *(root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0),
    ]
)


@dataclass(frozen=True)
class Lattice:
    """LSH table settings. The defaults give over 99% recall for pairs right at the threshold."""

    tables: int = 16
    factors: int = (
        4  # E8 points per key; each cuts random collisions by a factor of several hundred
    )
    probes: int = 4  # neighbouring cells probed per table
    spread: float = (
        0.09  # typical per-coordinate difference for a pair at the threshold
    )
    seed: int = 8


def normalise_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return vectors of the same dimension as an L2-normalised matrix, avoiding overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each point on the last axis (Conway and Sloane, 1982)."""
    integer = _nearest_d8(points)
    half_integer = _nearest_d8(points - 0.5) + 0.5
    use_integer = np.square(points - integer).sum(axis=-1) <= np.square(
        points - half_integer
    ).sum(axis=-1)
    return np.where(use_integer[..., None], integer, half_integer)


def _nearest_d8(points: np.ndarray) -> np.ndarray:
    """Round to integers; if the sum is odd, round the largest-error coordinate the other way."""
    rounded = np.rint(points)
    error = points - rounded
    is_max_error = np.arange(8) == np.abs(error).argmax(axis=-1)[..., None]
    has_odd_sum = rounded.sum(axis=-1, keepdims=True) % 2 != 0
    return rounded + np.copysign(1, error) * (is_max_error & has_odd_sum)


class CellHasher:
    """Hashes vectors of a fixed dimension to lattice cell keys using random projections."""

    def __init__(self, lattice: Lattice, dimensions: int, min_cosine: float) -> None:
        rng = np.random.default_rng([lattice.seed, dimensions])
        shape = (lattice.tables, lattice.factors, 8)
        scale = lattice.spread / np.sqrt(2 - 2 * min_cosine)
        self._projections = scale * rng.standard_normal((dimensions, *shape))
        self._offsets = rng.uniform(0, 2, shape)
        # A key is linear in its doubled lattice points, so moving to a neighbour adds a constant.
        self._weights = rng.integers(-(1 << 63), 1 << 63, shape) | 1
        self._steps = (self._weights @ (2 * ROOTS.T).astype(np.int64)).reshape(
            lattice.tables, -1
        )
        self._probes = lattice.probes

    def first_cell(self, vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's cell key in the first hash table."""
        return self._decode(vectors, slice(1))[0][:, 0]

    def cells(
        self, vectors: np.ndarray, tables: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's cell keys in ``tables`` and nearest neighbouring cell keys."""
        cell_keys, residuals = self._decode(vectors, tables)
        roots, probe_keys = ROOTS.T.astype(np.float32), []
        for table, key_deltas in enumerate(self._steps[tables]):
            table_residuals = residuals[:, table].reshape(-1, 8).astype(np.float32)
            scores = (table_residuals @ roots).reshape(len(vectors), -1)
            for _ in range(self._probes):
                nearest = scores.argmax(axis=1)
                scores[np.arange(len(vectors)), nearest] = -np.inf
                probe_keys.append(cell_keys[:, table] + key_deltas[nearest])
        return cell_keys, np.array(probe_keys, np.int64).reshape(-1, len(vectors)).T

    def _decode(
        self, vectors: np.ndarray, tables: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        projected = (
            np.tensordot(vectors, self._projections[:, tables], 1)
            + self._offsets[tables]
        )
        points = nearest_e8(projected)
        keys = ((2 * points).astype(np.int64) * self._weights[tables]).sum(axis=(2, 3))
        return keys, projected - points
