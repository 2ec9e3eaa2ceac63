"""Minimum-cost transportation from sources to sinks in the plane."""

from collections import Counter

import numpy as np


def cheapest_moves(
    points: np.ndarray, surpluses: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return moves ``(from, to, amount)`` from points with a surplus to points with a deficit.

    Uses successive shortest paths to move the smaller of total supply and total demand over the
    minimum total distance. Points are complex numbers. Distances are computed one row at a time, so
    memory is linear rather than quadratic in the number of points.
    """
    if surpluses.sum() > 0:
        return [
            (source_id, sink_id, n)
            for sink_id, source_id, n in cheapest_moves(points, -surpluses)
        ]

    source_ids = np.flatnonzero(surpluses > 0)
    sink_ids = np.flatnonzero(surpluses < 0)
    sources = points[source_ids]
    sinks = points[sink_ids]
    capacity = -surpluses[sink_ids]
    potentials = np.zeros(len(sinks))
    inflows = [Counter() for _ in sinks]
    for origin, supply in enumerate(surpluses[source_ids].tolist()):
        while supply:
            path = _find_augmenting_path(
                origin, sources, sinks, capacity, potentials, inflows
            )
            reverse_edges = [
                (source, sink) for (source, _), (_, sink) in zip(path, path[1:])
            ]
            last_sink = path[0][1]
            amount = min(
                supply,
                capacity[last_sink],
                *(inflows[sink][source] for source, sink in reverse_edges)
            )
            for source, sink in path:
                inflows[sink][source] += amount
            for source, sink in reverse_edges:
                inflows[sink] -= Counter({source: amount})
            capacity[last_sink] -= amount
            supply -= amount
    return [
        (source_ids[source], sink_id, amount)
        for sink_id, amounts in zip(sink_ids, inflows)
        for source, amount in amounts.items()
    ]


def _find_augmenting_path(
    origin: int,
    sources: np.ndarray,
    sinks: np.ndarray,
    capacity: np.ndarray,
    potentials: np.ndarray,
    inflows: list[Counter],
) -> list[tuple[int, int]]:
    """Return the shortest path from ``origin`` to a sink with spare capacity, last edge first.

    The path may reroute another source's flow away from a saturated sink. ``potentials`` are
    increased in place so that reduced costs stay non-negative in the next search.
    """
    costs = np.full(len(sinks), np.inf)
    sink_predecessors = np.full(len(sinks), origin)
    unvisited = np.arange(len(sinks))
    source_predecessors = {}
    sink, frontier = None, [origin]
    while sink is None or not capacity[sink]:
        for source in frontier:
            source_predecessors[source] = sink
            new_costs = np.abs(sinks - sources[source]) + potentials
            if sink is not None:
                new_costs += costs[sink] - new_costs[sink]
            improved = unvisited[new_costs[unvisited] < costs[unvisited]]
            costs[improved], sink_predecessors[improved] = new_costs[improved], source
        sink = int(unvisited[costs[unvisited].argmin()])
        unvisited = unvisited[unvisited != sink]
        frontier = [
            source for source in inflows[sink] if source not in source_predecessors
        ]
    potentials += np.maximum(costs[sink] - costs, 0)

    path = []
    while sink is not None:
        path.append((int(sink_predecessors[sink]), sink))
        sink = source_predecessors[sink_predecessors[sink]]
    return path
