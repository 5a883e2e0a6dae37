"""In-memory allocation solver that runs within a single task on a bounded set of analysts."""

import heapq
from collections.abc import Sequence
from math import inf


def rebalance(
    values: Sequence[Sequence[float]],
    headcounts: Sequence[int],
    initial_groups: Sequence[int],
    quotas: Sequence[int],
) -> tuple[list[dict[int, int]], list[float]]:
    """Reassign analysts so that every group meets its quota exactly, minimising the value lost.

    Row i represents ``headcounts[i]`` analysts, each with value ``values[i][g]`` in group g. They
    start in ``initial_groups[i]``, which must be one of their highest-value groups. Headcounts and
    quotas must have equal sums.

    Uses the successive shortest path algorithm for minimum-cost flow, on a graph whose only nodes
    are the groups: analysts move along the cheapest augmenting path from a group over quota to one
    under quota. Returns each group's headcount per row, and the dual prices. Every assignment
    maximises value minus price, which proves the result optimal.
    """
    groups = range(len(quotas))
    assignments: list[dict[int, int]] = [{} for _ in groups]
    # For each (source, target) pair, a min-heap of the source's rows keyed by value lost in moving.
    move_heaps: list[list[list[tuple[float, int]]]] = [
        [[] for _ in groups] for _ in groups
    ]
    surplus = [-quota for quota in quotas]
    prices = [0.0 for _ in groups]

    def update_assignment(row: int, group: int, delta: int) -> None:
        if row not in assignments[group]:
            for target in groups:
                loss = values[row][group] - values[row][target]
                heapq.heappush(move_heaps[group][target], (loss, row))
        assignments[group][row] = assignments[group].get(row, 0) + delta
        surplus[group] += delta
        if not assignments[group][row]:
            del assignments[group][row]

    for row, (initial_group, count) in enumerate(
        zip(initial_groups, headcounts, strict=True)
    ):
        update_assignment(row, initial_group, count)

    while max(surplus) > 0:
        costs = [0.0 if surplus[group] > 0 else inf for group in groups]
        predecessors: dict[int, tuple[int, int]] = {}
        unvisited = list(groups)
        while surplus[group := min(unvisited, key=costs.__getitem__)] >= 0:
            unvisited.remove(group)
            for target in unvisited if assignments[group] else ():
                heap = move_heaps[group][target]
                while heap[0][1] not in assignments[group]:
                    heapq.heappop(heap)
                loss, row = heap[0]
                candidate_cost = costs[group] + max(
                    loss - prices[group] + prices[target], 0.0
                )
                if candidate_cost < costs[target]:
                    costs[target], predecessors[target] = candidate_cost, (group, row)
        prices = [
            price + max(costs[group] - cost, 0.0) for price, cost in zip(prices, costs)
        ]

        count, path = -surplus[group], []
        while group in predecessors:
            origin, row = predecessors[group]
            path.append((row, origin, group))
            count, group = min(count, assignments[origin][row]), origin
        count = min(count, surplus[group])
        for row, origin, destination in path:
            update_assignment(row, origin, -count)
            update_assignment(row, destination, count)
    return assignments, prices
