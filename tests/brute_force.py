"""Brute-force reference implementations of the spatial and graph operators."""

import heapq
import math
from collections import Counter, defaultdict

import numpy as np


def distance(a, b):
    dx, dy = a[1] - b[1], a[2] - b[2]
    return math.sqrt(dx * dx + dy * dy)


def farthest_pair(points):
    pairs = (
        (a[0], b[0], distance(a, b)) for a in points for b in points if a[0] <= b[0]
    )
    return min(pairs, key=lambda pair: (-pair[2], pair[0], pair[1]))


def nearest_neighbours(points, k):
    for a in points:
        closest = sorted((distance(a, b), b[0]) for b in points if b[0] != a[0])[:k]
        for rank, (dist, neighbour) in enumerate(closest, start=1):
            yield a[0], rank, neighbour, dist


def density_clusters(points, radius, min_points):
    neighbourhoods = {
        a[0]: {b[0] for b in points if distance(a, b) <= radius} for a in points
    }
    core_points = {
        point
        for point, neighbours in neighbourhoods.items()
        if len(neighbours) >= min_points
    }
    labels = components(
        [(a, b) for a in core_points for b in neighbourhoods[a] & core_points]
    )
    for point, neighbours in neighbourhoods.items():
        yield point, point in core_points, min(
            (labels[b] for b in neighbours & core_points), default=None
        )


def components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    labels = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack.extend(neighbours[node])
    return labels


def pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    index = {node: i for i, node in enumerate(nodes)}
    n = len(nodes)
    transitions = np.zeros((n, n))
    for src, dst, weight in edges:
        transitions[index[src], index[dst]] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n) - damping * transitions.T, np.full(n, (1 - damping) / n)
    )
    return dict(zip(nodes, scores))


def cheapest_paths(edges, origins):
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    shortest = {}
    heap = sorted((0, origin, origin) for origin in origins)
    while heap:
        cost, origin, node = heapq.heappop(heap)
        if node not in shortest:
            shortest[node] = origin, cost
            for dst, edge_cost in adjacency[node]:
                heapq.heappush(heap, (cost + edge_cost, origin, dst))
    nodes = {node for edge in edges for node in edge[:2]}
    return [(node, *shortest.get(node, (None, None))) for node in nodes]


def modularity(edges, community):
    total_weight = sum(weight for _, _, weight in edges)
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    volumes = Counter()
    for a, b, weight in edges:
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )
