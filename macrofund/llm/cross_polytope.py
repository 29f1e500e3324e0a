"""Cross-polytope LSH for angular distance (Andoni et al., "Practical and Optimal LSH", 2015).

Each hash applies a random rotation to a vector and returns the closest signed axis. The rotation
is approximated by three passes of random sign flips and a Hadamard transform.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np

# Hash on a fixed number of axes so that recall does not depend on the vector dimension.
_AXES = 64
_ROTATION_PASSES = 3
_TOP_AXES = 3


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """Multi-probe LSH with `tables` tables, `hashes` hashes per key and `probes` probes per table.

    The defaults give 99.9 percent recall at cosine similarity 0.98, with two million buckets per
    table. For much larger datasets, add a hash, which multiplies the bucket count by 128.
    """

    tables: int = 6
    hashes: int = 3
    probes: int = 4
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per vector and table: the primary, then the next closest."""
        padded_dim = max(_AXES, 1 << (vectors.shape[1] - 1).bit_length())
        padded = np.zeros((padded_dim, len(vectors)), np.float32)
        padded[: vectors.shape[1]] = vectors.T
        shape = (self.tables, self.hashes, _ROTATION_PASSES, padded_dim, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        rank_combinations = np.array(
            list(product(range(_TOP_AXES), repeat=self.hashes))
        ).T
        table_buckets = []
        for table, rotations in enumerate(signs):
            codes, costs = table, 0
            for sign_flips, ranks in zip(rotations, rank_combinations):
                axes, gaps = _closest_axes(_rotate(padded, sign_flips)[:_AXES].T)
                codes = codes * 2 * _AXES + axes[:, ranks]
                costs = costs + gaps[:, ranks]
            probe_idx = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            table_buckets.append(np.take_along_axis(codes, probe_idx, axis=1))
        return np.stack(table_buckets, axis=1)


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Hadamard transform of each column in O(n log n)."""
    dim, stride = len(matrix), 1
    result = np.ascontiguousarray(matrix / np.float32(np.sqrt(dim)))
    while stride < dim:
        halves = result.reshape(dim // (2 * stride), 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
        stride *= 2
    return result


def _rotate(matrix: np.ndarray, sign_flips: np.ndarray) -> np.ndarray:
    for signs in sign_flips:
        matrix = hadamard_transform(matrix * signs)
    return matrix


def _closest_axes(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's closest signed axes and their gaps in magnitude from the closest one."""
    order = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, :_TOP_AXES]
    values = np.take_along_axis(rotated, order, axis=1)
    return 2 * order + (values < 0), np.abs(values[:, :1]) - np.abs(values)
