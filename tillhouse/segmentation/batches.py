"""NumPy routines that k-means tasks run on each Arrow batch. Points and centers are matrix rows."""

import numpy as np
import pyarrow as pa

# Added in proportion to the cluster id, so that ties go to the lower id despite floating-point error.
_TIE_TOLERANCE = 1e-12
# Approximate number of distances computed per block, sized to fit the CPU cache.
_DISTANCES_PER_BLOCK = 65_536


def unpack(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Split a batch into row hashes (the first column) and a coordinate matrix (the remaining columns)."""
    hashes, *coordinates = (column.to_numpy() for column in batch.columns)
    return hashes.view(np.uint64), np.column_stack(coordinates)


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and squared distance, which is exactly 0 for a point on a center."""
    offsets = np.square(centers).sum(axis=1) + _TIE_TOLERANCE * np.arange(len(centers))
    doubled_centers = 2 * centers.T
    blocks = np.array_split(
        points, 1 + len(points) * len(centers) // _DISTANCES_PER_BLOCK
    )
    labels = np.concatenate(
        [(offsets - block @ doubled_centers).argmin(axis=1) for block in blocks]
    )
    residuals = points - centers[labels]
    return labels, np.einsum("pd,pd->p", residuals, residuals)


def cluster_sums(
    points: np.ndarray, centers: np.ndarray, weights: np.ndarray | float = 1.0
) -> np.ndarray:
    """Return one row of weighted sums per cluster: point count, squared distance, then each coordinate."""
    labels, squared_distances = find_nearest_centers(points, centers)
    summands = (np.ones(len(points)), squared_distances, *points.T)
    return np.column_stack(
        [np.bincount(labels, values * weights, len(centers)) for values in summands]
    )


def cluster_means(sums: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Compute updated centers from the output of `cluster_sums`. An empty cluster keeps its current center."""
    sizes = sums[:, :1]
    return np.where(sizes > 0, sums[:, 2:] / np.maximum(sizes, 1), centers)


def overlaps(
    points: np.ndarray, centers: np.ndarray, other_centers: np.ndarray
) -> np.ndarray:
    """Return the contingency matrix of two clusterings: the number of points shared by each pair of clusters."""
    counts = np.zeros((len(centers), len(other_centers)))
    np.add.at(
        counts,
        (
            find_nearest_centers(points, centers)[0],
            find_nearest_centers(points, other_centers)[0],
        ),
        1,
    )
    return counts


def weighted_sampling_keys(
    hashes: np.ndarray, points: np.ndarray, centers: np.ndarray
) -> np.ndarray:
    """Return sampling keys whose maximum in any group selects a point with probability proportional to its weight.

    Each key is the weight divided by an exponential variate (Efraimidis and Spirakis, 2006). The weight is
    the squared distance to the nearest center, or 1 if there are no centers yet.
    """
    uniform = ((hashes >> np.uint64(12)) + 0.5) / 2.0**52
    weights = find_nearest_centers(points, centers)[1] if len(centers) else 1.0
    return weights / -np.log(uniform)
