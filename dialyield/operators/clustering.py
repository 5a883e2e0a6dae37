"""Deterministic k-means that is independent of row order and partitioning.

Tiers determine seat assignments, so the same scores must always produce the same clusters. MLlib's
k-means is not used because it samples its initial centres per partition and has no restarts.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from dialyield.functions.numeric import flag, is_finite, deterministic_uniform
from dialyield.operators import centres
from dialyield.settings import Clustering

# Minimum score of each cluster except the lowest, ascending. Rank = 1 + the cuts above a score.
Cuts = list[float]

_INITIAL_BINS = 4096
# Maximum binning error, as a fraction of the RMS distance from scores to their cluster means.
_MAX_BINNING_ERROR = 0.01
# Keep the seeded fit unless its error exceeds the optimum on the bins by more than this fraction.
_MAX_EXCESS = 0.01
_LARGEST_EXPONENT = 440

_SUMMARY_POINTS = 4096
_MAX_PASSES = 100
_MAX_REASSIGNED_SHARE = 0.005


def fit_cuts(
    scores: DataFrame, config: Clustering, cluster_counts: Sequence[int] | None = None
) -> dict[Hashable, dict[int, Cuts]]:
    """Fit one-dimensional k-means on ``score`` for each value of the low-cardinality key ``fit``.

    Spark aggregates the scores into histograms of counts, minima and maxima, which are independent
    of row order. Bins are refined until the binning error is provably small: the squared error of
    the result is within about 5% of the optimum, and usually equal to it.

    Returns the cuts keyed by fit and cluster count. Fits with fewer rows than the smallest cluster
    count are omitted. With fewer distinct scores than clusters, each score gets its own cluster.
    """
    cluster_counts = cluster_counts or [config.groups]
    score_stats = scores.groupBy("fit").agg(
        F.count("*").alias("rows"),
        F.every(is_finite("score")).alias("finite"),
        (F.max("score") / _INITIAL_BINS - F.min("score") / _INITIAL_BINS).alias(
            "width"
        ),
    )
    fits = score_stats.filter(F.col("rows") >= min(cluster_counts)).collect()
    invalid_fits = [row["fit"] for row in fits if not row["finite"]]
    if invalid_fits:
        raise ValueError(
            f"Cannot cluster missing or non-finite scores: {sorted(invalid_fits)}"
        )

    cuts = {}
    widths = {row["fit"]: row["width"] for row in fits}
    while widths:
        histograms = _build_histograms(scores, widths)
        widths = {}
        for fit, bins in histograms.items():
            splits = {k: _split_histogram(bins, k, config) for k in cluster_counts}
            cuts[fit] = {k: thresholds for k, (thresholds, _) in splits.items()}
            refined_widths = [
                width for _, width in splits.values() if width is not None
            ]
            if refined_widths:
                widths[fit] = min(refined_widths)
    return cuts


def group_rank(score: Column, cuts: Cuts) -> Column:
    """Return the 1-based rank of a score's cluster, ordered by descending mean."""
    return sum((flag(score < cut) for cut in cuts), F.lit(1))


def _build_histograms(
    scores: DataFrame, widths: Mapping[Hashable, float]
) -> dict[Hashable, np.ndarray]:
    """Return each fit's non-empty bins in ascending order, as rows of (min, max, count).

    A refined bin's width is at least 1/200 of the RMS distance to the cluster means. This bounds
    the number of scores in distant bins, so n scores in k clusters occupy at most about
    80 * (k * k * n) ** (1 / 3) bins: 200,000 for a billion analysts.
    """
    map_args = [
        F.lit(x)
        for fit, width in widths.items()
        for x in (fit, max(width, math.ulp(0)))
    ]
    score = F.col("score")
    width = F.create_map(*map_args)[F.col("fit")]
    bins = (
        scores.filter(F.col("fit").isin(list(widths)))
        .groupBy("fit", (score - score % width).alias("bin"))
        .agg(F.min(score), F.max(score), F.count("*"))
        .drop("bin")
    )
    return {
        fit: np.array([row[1:] for row in rows], dtype=float)
        for fit, rows in groupby(sorted(bins.collect()), key=lambda row: row["fit"])
    }


def _split_histogram(
    bins: np.ndarray, n_clusters: int, config: Clustering
) -> tuple[Cuts, float | None]:
    """Return a histogram's cuts and a refined bin width, or None if the bins are fine enough."""
    bin_min, bin_max, counts = bins.T
    # Rescale exactly by a power of two so that squared distances don't overflow or underflow.
    shift = _LARGEST_EXPONENT - math.frexp(np.abs(bins[:, :2]).max())[1]
    radii = (np.ldexp(bin_max, shift) - np.ldexp(bin_min, shift)) / 2
    midpoints = (np.ldexp(bin_min, shift) + radii)[:, None]
    if len(bins) <= n_clusters:
        labels, sse = np.arange(len(bins)), 0.0
    else:
        seeded = centres.fit_kmeans(
            midpoints, counts, n_clusters, config.starts, config.seed
        )
        optimal = centres.optimal_split(midpoints[:, 0], counts, n_clusters)
        sse = centres.squared_error(midpoints, counts, optimal)
        is_close = centres.squared_error(midpoints, counts, seeded) <= sse * (
            1 + _MAX_EXCESS
        )
        labels = seeded if is_close and seeded.max() == n_clusters - 1 else optimal
    cuts = bin_min[1:][np.diff(labels) != 0].tolist()
    rmse = math.sqrt(sse / counts.sum())
    bin_error = math.sqrt(counts @ radii**2 / counts.sum())
    if bin_error <= _MAX_BINNING_ERROR * rmse:
        return cuts, None
    return cuts, math.ldexp((rmse + bin_error) * _MAX_BINNING_ERROR / 2, -shift)


def cluster_points(df: DataFrame, columns: Sequence[str], config: Clustering) -> Column:
    """Fit k-means on ``columns`` and return each row's cluster, ranked by descending sum of means.

    The best seeded run is selected on a small weighted sample, then refined with full passes over
    the data until almost no rows are reassigned. ``df`` is scanned several times.
    """
    features = [F.col(name) for name in columns]
    n_rows, n_distinct, all_finite, max_abs = df.agg(
        F.count("*"),
        F.approx_count_distinct(F.xxhash64(*features)),
        F.every(F.forall(F.array(*features), is_finite)),
        F.max(F.array_max(F.transform(F.array(*features), F.abs))),
    ).first()
    if n_rows and not all_finite:
        raise ValueError(
            f"Cannot cluster missing or non-finite values of {list(columns)}"
        )
    if not max_abs:
        return F.lit(1)
    features = [value / max_abs for value in features]

    sample, weights = _weighted_sample(df, features, n_rows, n_distinct, config.seed)
    labels = centres.fit_kmeans(
        sample, weights, config.groups, config.starts, config.seed
    )
    means = centres.cluster_means(sample, weights, labels).tolist()
    prev_means = None
    for _ in range(_MAX_PASSES):
        label = _nearest_centre(features, means)
        n_moved = F.count_if(
            label != _nearest_centre(features, prev_means or means)
        ).alias("moved")
        stats = sorted(
            df.groupBy(label.alias("group"))
            .agg(_deterministic_mean(features), n_moved)
            .collect()
        )
        converged = (
            prev_means
            and sum(row["moved"] for row in stats) <= _MAX_REASSIGNED_SHARE * n_rows
        )
        if converged and len(prev_means) == len(means):
            break
        prev_means, means = means, [row["mean"] for row in stats]
    else:
        raise RuntimeError(f"k-means did not settle in {_MAX_PASSES} passes")
    # Assign rows using `prev_means`, which defines the clusters whose means were just validated.
    ranks = np.argsort(np.argsort([-sum(mean) for mean in means], kind="stable")) + 1
    return F.get(F.lit(ranks.tolist()), _nearest_centre(features, prev_means))


def _deterministic_mean(features: Sequence[Column]) -> Column:
    """Average small-magnitude values, summing as decimals to be independent of row order."""
    sums = (F.sum(value.cast("decimal(28,25)")).cast("double") for value in features)
    return F.array(*(total / F.count("*") for total in sums)).alias("mean")


def _squared_distance(features: Sequence[Column], centre: Sequence[float]) -> Column:
    return sum(
        (value - coord) ** 2 for value, coord in zip(features, centre, strict=True)
    )


def _nearest_centre(
    features: Sequence[Column], means: Sequence[Sequence[float]]
) -> Column:
    distances = F.array(*(_squared_distance(features, mean) for mean in means))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _weighted_sample(
    df: DataFrame, features: Sequence[Column], n_rows: int, n_distinct: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a weighted coreset of up to a few thousand distinct points.

    A point's sampling probability grows with its row count and its distance from the mean, so that
    outliers aren't missed (Bachem et al., "Scalable k-means clustering via lightweight coresets",
    2018). A third, uniform term ensures that every point is sampled when ``n_distinct`` is small.
    """
    distance = _squared_distance(
        features, df.agg(_deterministic_mean(features)).first()["mean"]
    )
    (variance,) = df.agg(_deterministic_mean([distance])).first()["mean"]
    point_counts = df.groupBy(
        F.array(*features).alias("point"), distance.alias("distance")
    ).count()
    importance = (
        F.col("count") / n_rows * (1 + F.col("distance") / (variance or 1.0))
        + 1 / n_distinct
    )
    probability = F.least(importance * (_SUMMARY_POINTS / 3), F.lit(1.0))
    sample: list[Row] = sorted(
        point_counts.filter(deterministic_uniform("point", F.lit(seed)) < probability)
        .select("point", (F.col("count") / probability).alias("weight"))
        .collect()
    )
    return np.array([row["point"] for row in sample]), np.array(
        [row["weight"] for row in sample]
    )
