"""Brute-force reference implementations of the optimisers, and assertions on their invariants."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from dialyield.operators.allocation import NOT_ALLOCATED


def group_rows(rows, *keys):
    """Group dict rows by the tuple of their values for ``keys``."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def squared_error(points, labels):
    """Return the within-cluster sum of squares (the k-means objective) for ``labels``."""
    points, labels = np.asarray(points, float), np.asarray(labels)
    return sum(
        points[labels == g].var(axis=0).sum() * (labels == g).sum() for g in set(labels)
    )


def min_squared_error(scores, groups):
    """Return the optimal 1-D k-means objective, by dynamic programming over split points."""
    scores = np.sort(np.asarray(scores, float))
    dp = np.full((groups + 1, len(scores) + 1), np.inf)
    dp[:, 0] = 0
    for end in range(1, len(scores) + 1):
        tail = scores[:end][::-1] - scores[end - 1]
        error = (np.cumsum(tail**2) - np.cumsum(tail) ** 2 / np.arange(1, end + 1))[
            ::-1
        ]
        dp[1:, end] = (dp[:-1, :end] + error).min(axis=1)
    return dp[groups, -1]


def assert_valid_clusters(scores, labels, groups=4):
    """Assert that clusters are contiguous, near-optimal score ranges, labelled best to worst."""
    ordered = sorted(
        zip(scores, labels, strict=True), key=lambda pair: (-pair[0], pair[1])
    )
    assert [label for _, label in ordered] == sorted(labels)
    assert len(set(ordered)) == len(set(scores))
    ranks = {int(str(label)[0]) for label in labels}
    assert ranks == set(range(1, min(groups, len(set(scores))) + 1))
    assert (
        squared_error(scores, labels)
        <= 1.06 * min_squared_error(scores, groups) + 1e-20
    )


def compute_optimal_total(values, capacities):
    """Return the optimal total value, searching every combination of per-campaign counts.

    Each row of ``values`` maps a campaign to the value of assigning that row to it.
    """
    campaigns = [campaign for campaign, capacity in capacities.items() if capacity > 0]
    if not campaigns:
        return 0.0
    dp = np.full([min(capacities[c], len(values)) + 1 for c in campaigns], -np.inf)
    dp.flat[0] = 0
    for row_values in values:
        prev_dp = dp.copy()
        for axis, campaign in enumerate(campaigns):
            target = np.moveaxis(dp, axis, 0)[1:]
            source = np.moveaxis(prev_dp, axis, 0)[:-1]
            np.maximum(target, source + row_values[campaign], out=target)
    n_assigned = min(len(values), sum(capacities.values()))
    return dp[np.indices(dp.shape).sum(axis=0) == n_assigned].max()


def assert_optimal(assignment, values, capacities):
    """Assert that one problem's assignment is optimal, and return its total value.

    It must allocate as many rows as possible within capacity and maximise the total.
    ``values`` maps each email to its value by campaign. The total is optimal if and only if no
    cycle of reassignments has a positive gain.
    """
    assert sorted(row["email"] for row in assignment) == sorted(values)
    assigned_counts = Counter(row["allocated_campaign"] for row in assignment)
    assigned_counts.pop(NOT_ALLOCATED, None)
    assert all(
        count <= capacities[campaign] for campaign, count in assigned_counts.items()
    )
    assert assigned_counts.total() == min(len(values), sum(capacities.values()))

    nodes = [
        *(campaign for campaign in capacities if capacities[campaign] > 0),
        NOT_ALLOCATED,
    ]
    gain = np.full((len(nodes), len(nodes)), -np.inf)
    for row in assignment:
        row_values = np.array(
            [{**values[row["email"]], NOT_ALLOCATED: 0}[node] for node in nodes]
        )
        source = nodes.index(row["allocated_campaign"])
        assert row["opps_expected"] == pytest.approx(
            row_values[source], rel=1e-9, abs=1e-12
        )
        gain[source] = np.maximum(gain[source], row_values - row_values[source])
    for source, campaign in enumerate(nodes[:-1]):
        if assigned_counts[campaign] < capacities[campaign]:
            gain[source, :-1] = np.maximum(gain[source, :-1], 0)
    for via in range(len(nodes)):
        gain = np.maximum(gain, gain[:, [via]] + gain[via])
    assert gain.diagonal().max() <= 1e-4

    total = sum(row["opps_expected"] for row in assignment)
    assert all(
        row.get("objective", total) == pytest.approx(total) for row in assignment
    )
    return total
