"""Geometry helpers for the subspace join: random rotation, block splitting and k-d tree partitioning."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

# Rotated coordinates are quantized to integers up to _GRID. Their distances are exact even in float32,
# so all tasks agree on which blocks match a pair. The rotation itself uses integers up to _FINE.
_GRID, _FINE = 2**10, 2**24


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaling rows by powers of two so squares cannot overflow."""
    matrix = (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


class Subspaces:
    """Rotates vectors, splits them into blocks and computes per-block distance thresholds for matching pairs."""

    def __init__(self, min_cosine: float, block_dims: int, seed: int):
        if not -1 <= min_cosine <= 1 or block_dims < 1:
            raise ValueError(
                "a cosine lies between -1 and 1, and a block has at least one dimension"
            )
        self.min_cosine = min_cosine
        self._block_dims, self._seed = block_dims, seed
        self._rotations: dict[int, np.ndarray] = {}

    def _rotation(self, n_dims: int) -> np.ndarray:
        if n_dims not in self._rotations:
            orthogonal, _ = np.linalg.qr(
                np.random.default_rng(self._seed).standard_normal((n_dims, n_dims))
            )
            self._rotations[n_dims] = np.rint(orthogonal * _FINE)
        return self._rotations[n_dims]

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Normalize, rotate and quantize the vectors, then split their coordinates into blocks."""
        n_dims = vectors.shape[1]
        unit_vectors = np.rint(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * _FINE
        )
        rotated = np.rint(
            unit_vectors @ self._rotation(n_dims) * (_GRID / _FINE**2)
        ).astype(np.float32)
        return [
            rotated[:, start : start + self._block_dims].copy()
            for start in range(0, n_dims, self._block_dims)
        ]

    def budgets(self, n_dims: int) -> list[int]:
        """Return each block's share of the squared distance threshold, padded for worst-case rounding error."""
        radius = math.sqrt(2 - 2 * self.min_cosine) * _GRID + math.sqrt(n_dims) + 1
        starts = range(0, n_dims, self._block_dims)
        return [
            math.ceil(radius**2 * min(self._block_dims, n_dims - start) / n_dims)
            for start in starts
        ]


class CellTree:
    """A complete k-d tree split at the medians of a sample. Node ``n`` has children ``2n`` and ``2n + 1``."""

    def __init__(self, sample: np.ndarray, depth: int):
        self._depth = depth
        self._low = np.full((2 << depth, sample.shape[1]), -np.inf, np.float32)
        self._high = -self._low
        self._cuts = np.zeros(1 << depth, np.float32)
        pending = {1: sample}
        for node in range(1, 1 << depth):
            points = pending.pop(node)
            axis = (node.bit_length() - 1) % sample.shape[1]
            children = [2 * node, 2 * node + 1]
            pivot = self._cuts[node] = (
                np.floor(np.median(points[:, axis])) if len(points) else 0
            )
            self._low[children], self._high[children] = (
                self._low[node],
                self._high[node],
            )
            self._high[2 * node, axis] = self._low[2 * node + 1, axis] = pivot
            pending[2 * node], pending[2 * node + 1] = (
                points[points[:, axis] <= pivot],
                points[points[:, axis] > pivot],
            )

    def reach(
        self, points: np.ndarray, max_sq_dist: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (point index, leaf, is own leaf) for each point's own leaf and later leaves within ``max_sq_dist``."""
        own_nodes = np.ones(len(points), np.int64)
        point_ids = np.arange(len(points))
        nodes = own_nodes.copy()
        for level in range(self._depth):
            own_nodes = 2 * own_nodes + (
                points[:, level % points.shape[1]] > self._cuts[own_nodes]
            )
            point_ids = np.tile(point_ids, 2)
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
            deltas = points[point_ids] - points[point_ids].clip(
                self._low[nodes], self._high[nodes]
            )
            in_range = (nodes >= own_nodes[point_ids]) & (
                np.einsum("ij,ij->i", deltas, deltas) <= max_sq_dist
            )
            point_ids = point_ids[in_range]
            nodes = nodes[in_range]
        return point_ids, nodes, nodes == own_nodes[point_ids]
