"""Driver-side k-means on a bounded, weighted summary of the data computed by Spark."""

import numpy as np

_MAX_ITERATIONS = 300


def fit_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, n_init: int, seed: int
) -> np.ndarray:
    """Return the cluster labels of ``points`` from the best of several runs of Lloyd's algorithm.

    ``n_init`` runs use seeded k-means++ initialisation. One more starts from equal-weight quantile
    bins of the row sums, so the result is never worse than that baseline.
    """
    rng = np.random.default_rng(seed)
    inits = [
        _init_kmeans_plus_plus(points, weights, n_clusters, rng) for _ in range(n_init)
    ]
    inits.append(_slice_means(points, weights, n_clusters))
    runs = (_run_lloyd(points, weights, centres) for centres in inits)
    return min(runs, key=lambda labels: squared_error(points, weights, labels))


def cluster_means(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the weighted mean of each cluster. Labels must be consecutive, starting at 0."""
    sums = [np.bincount(labels, weights * column) for column in points.T]
    return np.stack(sums, axis=1) / np.bincount(labels, weights)[:, None]


def squared_error(points: np.ndarray, weights: np.ndarray, labels: np.ndarray) -> float:
    """Return the k-means objective: the weighted sum of squared distances to the cluster means."""
    residuals = points - cluster_means(points, weights, labels)[labels]
    return float(weights @ (residuals**2).sum(axis=1))


def optimal_split(
    values: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """Return the optimal cluster labels for ascending ``values`` using dynamic programming.

    The start index of the last cluster never decreases as values are added, so each DP layer is
    filled by halving the stride (Grønlund et al., "Fast exact k-means ... in 1D", 2017).
    """
    count = len(values)
    centred = (values - values[count // 2]).astype(np.longdouble)
    cum_weight, cum_sum, cum_sq = (
        _prefix_sums(weights * centred**power) for power in range(3)
    )

    def interval_cost(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        correction = (cum_sum[end] - cum_sum[start]) ** 2 / (
            cum_weight[end] - cum_weight[start]
        )
        return np.where(end - start > 1, cum_sq[end] - cum_sq[start] - correction, 0)

    min_cost = np.concatenate(
        [[np.inf], interval_cost(np.zeros(count, int), np.arange(1, count + 1))]
    )
    backpointers = []
    for _ in range(n_clusters - 1):
        prev_cost = min_cost
        min_cost = np.full(count + 1, np.inf, np.longdouble)
        stride = 1 << count.bit_length()
        last_start = np.full(2 * stride + 1, count - 1)
        last_start[0] = 0
        while stride := stride // 2:
            ends = np.arange(stride, count + 1, 2 * stride)
            low = last_start[ends - stride]
            n_candidates = np.minimum(last_start[ends + stride], ends - 1) - low + 1
            offsets = np.cumsum(n_candidates) - n_candidates
            end = np.repeat(ends, n_candidates)
            start = np.arange(n_candidates.sum()) + np.repeat(
                low - offsets, n_candidates
            )
            cost = prev_cost[start] + interval_cost(start, end)
            best_indices = np.lexsort((cost, end))[offsets]
            min_cost[ends], last_start[ends] = cost[best_indices], start[best_indices]
        backpointers.append(last_start)

    labels, end = np.zeros(count, int), count
    for last_start in reversed(backpointers):
        end = last_start[end]
        labels[end:] += 1
    return labels


def _prefix_sums(terms: np.ndarray) -> np.ndarray:
    """Return prefix sums anchored at 0 in the middle to limit precision loss from outliers."""
    middle = len(terms) // 2
    return np.concatenate(
        [-np.cumsum(terms[:middle][::-1])[::-1], [0], np.cumsum(terms[middle:])]
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum(
        (centres[:, [axis]] - points[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    indices, sampling_weights = [], weights
    while len(indices) < n_clusters and sampling_weights.sum() > 0:
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=0
        )
    return points[indices]


def _slice_means(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    order = np.argsort(points.sum(axis=1), kind="stable")
    cum_weight = np.concatenate([[0], np.cumsum(weights[order])])
    edges = np.linspace(0, cum_weight[-1], n_clusters + 1)[:, None]
    bin_weights = np.diff(np.clip(cum_weight, edges[:-1], edges[1:]))
    return bin_weights @ points[order] / bin_weights.sum(axis=1, keepdims=True)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        nearest = _squared_distances(points, centres).argmin(axis=0)
        labels = (np.cumsum(np.bincount(nearest) > 0) - 1)[nearest]
        prev_centres = centres
        centres = cluster_means(points, weights, labels)
        if np.array_equal(prev_centres, centres):
            break
    return labels
