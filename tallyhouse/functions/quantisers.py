"""Product quantisation of unit vectors (Jégou, Douze and Schmid, TPAMI 2011), for use inside executor tasks.

Each vector is assigned to the inverted list of its nearest centroid. Its residual is split into 2-D subvectors, each
encoded as one byte: the index of the nearest of 256 codewords. A code is one eighth the size of its vector.
"""

import math
from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
# With fewer vectors, the codebooks would be larger than their training sample.
MIN_SAMPLE_SIZE = _CODEBOOK_SIZE
_SAMPLES_PER_CENTROID = 16
_K_MEANS_ITERATIONS = 6
_DISTANCE_BATCH_SIZE = 2**22


@dataclass(frozen=True)
class Quantiser:
    """An IVF-PQ quantiser with coarse centroids ``centres[list, dim]`` and codewords ``codebooks[subspace, code]``."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_vectors: float) -> "Quantiser":
        """Train on distinct, shuffled unit vectors sampled from ``n_vectors``, with up to sqrt(``n_vectors``) lists."""
        n_lists = min(math.isqrt(int(n_vectors)), len(sample) // _SAMPLES_PER_CENTROID)
        centroids = _sort_by_locality(_k_means(sample, n_lists))
        codebook_sample = sample[: _CODEBOOK_SIZE * _SAMPLES_PER_CENTROID]
        residuals = _pairs(
            codebook_sample - centroids[_nearest_indices(codebook_sample, centroids)]
        )
        return cls(
            centroids,
            np.stack(
                [_k_means(subvectors, _CODEBOOK_SIZE) for subvectors in residuals]
            ),
        )

    @classmethod
    def unfitted(cls, n_dims: int) -> "Quantiser":
        """Build a fallback with one list and a uniform grid, for a dimensionality with too few samples to train on."""
        grid_axis = np.linspace(
            -1, 1, math.isqrt(_CODEBOOK_SIZE), dtype=np.float32
        ) * min(1, 3 / math.sqrt(n_dims))
        grid = np.stack(np.meshgrid(grid_axis, grid_axis), axis=-1).reshape(
            _CODEBOOK_SIZE, 2
        )
        return cls(
            np.zeros((1, n_dims), np.float32),
            np.broadcast_to(grid, (-(-n_dims // 2), _CODEBOOK_SIZE, 2)),
        )

    @classmethod
    def from_bytes(cls, n_dims: int, data: bytes) -> "Quantiser":
        """Deserialize a quantiser written by ``to_bytes``."""
        codebooks, centroids = np.split(
            np.frombuffer(data, "<f4"), [-(-n_dims // 2) * _CODEBOOK_SIZE * 2]
        )
        return cls(
            centroids.reshape(-1, n_dims), codebooks.reshape(-1, _CODEBOOK_SIZE, 2)
        )

    def to_bytes(self) -> bytes:
        """Serialize the codebooks followed by the centroids, as little-endian float32."""
        return (
            np.concatenate([self.codebooks.ravel(), self.centres.ravel()])
            .astype("<f4")
            .tobytes()
        )

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's inverted list id and its code as a row of bytes."""
        list_ids = _nearest_indices(unit_vectors, self.centres)
        codes = map(
            _nearest_indices,
            _pairs(unit_vectors - self.centres[list_ids]),
            self.codebooks,
        )
        return list_ids, np.stack(list(codes), axis=1).astype(np.uint8)

    def decode(self, list_id: int, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from the codes of one inverted list."""
        residuals = self.codebooks[np.arange(len(self.codebooks)), codes].reshape(
            len(codes), -1
        )
        return self.centres[list_id] + residuals[:, : self.centres.shape[1]]

    def lists_by_nearness(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return all list ids for each vector, sorted by ascending centroid distance."""
        return np.argsort(
            ranking_distances(unit_vectors, self.centres), axis=1, kind="stable"
        )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length. Norms are computed in float64 to avoid float32 overflow and underflow."""
    vectors = vectors.astype(np.float64)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def ranking_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a matrix with one row per point that ranks ``targets`` in the same order as Euclidean distance."""
    return (targets**2).sum(axis=1) / 2 - points @ targets.T


def _nearest_indices(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        points, 1 + len(points) * len(targets) // _DISTANCE_BATCH_SIZE
    )
    return np.concatenate(
        [ranking_distances(batch, targets).argmin(axis=1) for batch in batches]
    )


def _pairs(vectors: np.ndarray) -> np.ndarray:
    """Split into 2-D subvectors indexed ``[subspace, vector, dim]``, zero-padding vectors of odd length."""
    return (
        np.pad(vectors, ((0, 0), (0, vectors.shape[1] % 2)))
        .reshape(len(vectors), -1, 2)
        .swapaxes(0, 1)
        .copy()
    )


def _sort_by_locality(points: np.ndarray) -> np.ndarray:
    """Sort points by recursive bisection along the principal axis, so that nearby points get nearby indices."""
    if len(points) < 3:
        return points
    principal_axis = np.linalg.svd(points - points.mean(axis=0), full_matrices=False)[
        2
    ][0]
    return np.vstack(
        list(
            map(
                _sort_by_locality,
                np.array_split(points[np.argsort(points @ principal_axis)], 2),
            )
        )
    )


def _k_means(points: np.ndarray, k: int) -> np.ndarray:
    centroids = points[:k]
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _nearest_indices(points, centroids)
        sums = np.zeros(centroids.shape)
        np.add.at(sums, assignments, points)
        cluster_sizes = np.bincount(assignments, minlength=k)[:, None]
        centroids = np.where(
            cluster_sizes > 0, sums / cluster_sizes.clip(min=1), centroids
        ).astype(np.float32)
    return centroids
