"""Louvain-style local moves for one block of nodes, with all other nodes held fixed."""

import numpy as np
import pyarrow as pa

_ATTEMPTS = 24

# Fraction of nodes assigned a random neighbouring community in the first sweeps of each restart.
_PERTURBATION_RATES = (0.5, 0.3, 0.2, 0.1, 0.05)
_EPSILON = 1e-9

# Initial number of batches per sweep. Nodes in the same batch are updated synchronously.
_TURNS = 8

_LINK_TYPE = pa.struct(
    dict.fromkeys(["neighbour", "community", "crowd"], pa.int64())
    | dict.fromkeys(["volume", "weight", "here", "there"], pa.float64())
)
_NODE_TYPE = pa.struct(
    dict.fromkeys(["node", "community"], pa.int64())
    | dict.fromkeys(["degree", "volume"], pa.float64())
    | {"ties": pa.list_(_LINK_TYPE)}
)


def optimize_block(
    nodes: pa.StructArray | list[dict], total_weight: float, upward: bool, seed: int
) -> dict[int, int]:
    """Return each node's community from the best of several randomised local searches.

    Each node has a ``degree``, a ``community``, that community's ``volume``, and edges (``ties``).
    An edge has a ``weight``, a target ``community`` and its ``volume``, and a ``neighbour`` if that
    node is in the block. An edge to a clique (``crowd``) is weighted by the node's member count in
    the clique and targets the clique's largest community. ``there`` and ``here`` count the clique's
    members in the target community and in the node's own community.

    Blocks are optimized in parallel. To stop two nodes from just swapping communities, a move
    toward a node in another block must raise the community id if ``upward``, or else lower it.
    """
    block = _Block(pa.array(nodes, _NODE_TYPE).sort(by="node"), total_weight, upward)

    def run_search(attempt: int) -> _Search:
        search = _Search(block, np.random.default_rng([seed, attempt]))
        for rate in _PERTURBATION_RATES if attempt else ():
            search.sweep(rate)
        while search.sweep(0) > _EPSILON:
            pass
        return search

    best = max(map(run_search, range(_ATTEMPTS)), key=lambda search: search.worth)
    return dict(zip(block.nodes.tolist(), block.communities[best.community].tolist()))


class _Block:
    """A block in compressed sparse row (CSR) form, with 0-indexed nodes, communities and cliques.

    An edge's ``end`` is a node index, or a community index offset by the node count. Each node
    gets a zero-weight self-loop so that its current community is always a candidate.
    """

    def __init__(self, nodes: pa.StructArray, total_weight: float, upward: bool):
        edges = nodes.field("ties").flatten()
        num_nodes = len(nodes)
        src = nodes.field("ties").value_parent_indices().to_numpy()
        self.total_weight = total_weight
        self.upward = upward
        self.nodes = _concat_field("node", nodes)
        self.degree = _concat_field("degree", nodes)
        self.communities, first_idx, labels, _ = np.unique_all(
            _concat_field("community", nodes, edges)
        )
        self.volume = _concat_field("volume", nodes, edges)[first_idx]
        self.home = labels[:num_nodes]
        target = labels[num_nodes:]
        weight = _concat_field("weight", edges)

        in_block, is_clique = (
            np.array(edges.field(name).is_valid()) for name in ("neighbour", "crowd")
        )
        dst = np.where(
            in_block,
            self.nodes.searchsorted(_concat_field("neighbour", edges)),
            num_nodes + target,
        )
        offsets = src.searchsorted(np.arange(num_nodes + 1))
        self.offsets = offsets + np.arange(num_nodes + 1)
        self.end = np.insert(dst, offsets[:-1], np.arange(num_nodes))
        self.weight = np.insert(weight * ~is_clique, offsets[:-1], 0)
        self.either_way = np.insert(in_block | is_clique, offsets[:-1], True)

        # A cell is a (clique, community) pair, and its size is that pair's member count.
        self.crowd_offsets = src[is_clique].searchsorted(np.arange(num_nodes + 1))
        self.members = weight[is_clique]
        self.first_cell = np.unique_inverse(_concat_field("crowd", edges)[is_clique])[
            1
        ] * len(self.volume)
        cells = self.first_cell + np.stack(
            [self.home[src[is_clique]], target[is_clique]]
        )
        sizes = np.concatenate(
            [_concat_field(name, edges)[is_clique] for name in ("here", "there")]
        )
        self.cells, first_idx = np.unique(cells, return_index=True)
        self.sizes = sizes[first_idx]


class _Search:
    """A single local search. ``worth`` is its total modularity gain, in units of edge weight."""

    def __init__(self, block: _Block, rng: np.random.Generator):
        self._block = block
        self._dice = rng
        self._turns = _TURNS
        self._at_end = np.concatenate([block.home, np.arange(len(block.volume))])
        self.community = self._at_end[: len(block.home)]
        self.worth = 0.0
        self._volume = block.volume.copy()
        self._cells = block.cells
        self._sizes = block.sizes
        # Lower bound on the margin of staying over any move. If >= 0, the node can be skipped.
        self._lead = np.full(len(block.home), -np.inf)

    def sweep(self, perturbation_rate: float) -> float:
        """Run local moves on all nodes that might benefit and return the gain in ``worth``."""
        old_gain = self.worth
        perturbed = self._dice.random(len(self.community)) < perturbation_rate
        in_clique = np.diff(self._block.crowd_offsets) > 0
        active = self._dice.permutation(
            np.flatnonzero(perturbed | in_clique | (self._lead < 0))
        )
        old_labels = self.community.copy()
        old_volumes = self._volume.copy()
        old_sizes = self._sizes
        for batch in range(min(self._turns, len(active))):
            nodes = active[batch :: self._turns]
            self._move(nodes, self._choices(nodes, perturbed[nodes]))
        moved = np.flatnonzero(self.community != old_labels)
        if len(moved):
            self._account(moved, old_labels, old_volumes, old_sizes)
            if (
                not perturbation_rate
                and self.worth - old_gain <= _EPSILON
                and self._turns < len(active)
            ):
                # Moves within a batch cancelled each other's gains, so retry with smaller batches.
                self._turns *= 2
                return self.sweep(0)
        return self.worth - old_gain

    def _choices(self, nodes: np.ndarray, perturbed: np.ndarray) -> np.ndarray:
        """Return each node's best community, or a random candidate if it is ``perturbed``."""
        src, target, gain = self._benefits(nodes)
        current = self.community[nodes]
        offsets = src.searchsorted(np.arange(len(nodes) + 1))
        is_current = target == current[src]
        stay_gain = gain[is_current]
        move_gain = np.where(is_current, -np.inf, gain)
        max_gain = np.maximum.reduceat(move_gain, offsets[:-1])
        best = np.flatnonzero(move_gain == max_gain[src])
        best = target[best[best.searchsorted(offsets[:-1])]]
        sampled = offsets[:-1] + (
            self._dice.random(len(nodes)) * np.diff(offsets)
        ).astype(int)
        self._lead[nodes] = np.where(
            perturbed, -np.inf, stay_gain - np.maximum(max_gain, 0)
        )
        return np.where(
            perturbed,
            target[sampled],
            np.where(max_gain > stay_gain + _EPSILON, best, current),
        )

    def _benefits(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each allowed move's index into ``nodes``, target community and modularity gain."""
        block = self._block
        current = self.community[nodes]
        src, edges = _expand_offsets(block.offsets, nodes)
        target = self._at_end[block.end[edges]]
        order, starts = _sort_and_group(src * len(self._volume) + target)
        edges = edges[order]
        src = src[starts]
        target = target[order[starts]]
        allowed = np.logical_or.reduceat(block.either_way[edges], starts)
        allowed = np.flatnonzero(allowed | ((target > current[src]) == block.upward))
        src, target = src[allowed], target[allowed]
        weight = np.add.reduceat(block.weight[edges], starts)[allowed]
        is_current = target == current[src]
        degree = block.degree[nodes][src]
        if len(self._cells):
            candidate, edges = _expand_offsets(block.crowd_offsets, nodes[src])
            cells = block.first_cell[edges] + target[candidate]
            own_members = block.members[edges]
            cell_idx = self._cells.searchsorted(cells) % len(self._cells)
            other_members = (
                self._sizes[cell_idx] * (self._cells[cell_idx] == cells)
                - own_members * is_current[candidate]
            )
            weight += np.bincount(candidate, own_members * other_members, len(weight))
        expected_weight = (
            degree / block.total_weight * (self._volume[target] - degree * is_current)
        )
        return src, target, weight - expected_weight

    def _move(self, nodes: np.ndarray, target: np.ndarray) -> None:
        block = self._block
        is_moving = target != self.community[nodes]
        nodes = nodes[is_moving]
        target = target[is_moving]
        old_labels, self.community[nodes] = self.community[nodes], target
        np.subtract.at(self._volume, old_labels, block.degree[nodes])
        np.add.at(self._volume, target, block.degree[nodes])
        if len(self._cells) and len(nodes):
            src, edges = _expand_offsets(block.crowd_offsets, nodes)
            base = block.first_cell[edges]
            members = block.members[edges]
            cells = np.concatenate(
                [self._cells, base + old_labels[src], base + target[src]]
            )
            order, starts = _sort_and_group(cells)
            sizes = np.add.reduceat(
                np.concatenate([self._sizes, -members, members])[order], starts
            )
            self._cells, self._sizes = cells[order[starts]][sizes > 0], sizes[sizes > 0]

    def _account(
        self,
        moved: np.ndarray,
        old_labels: np.ndarray,
        old_volumes: np.ndarray,
        old_sizes: np.ndarray,
    ) -> None:
        """Add a sweep's gain to ``worth`` and reduce the margins by its worst-case effect."""
        block, num_nodes = self._block, len(old_labels)
        src, edges = _expand_offsets(block.offsets, moved)
        node = moved[src]
        dst = block.end[edges]
        weight = block.weight[edges]
        old_target = np.concatenate([old_labels, self._at_end[num_nodes:]])[dst]
        new_target = self._at_end[dst]
        # Halve the weight of an edge between two moved nodes to avoid double counting.
        adjusted = np.where(old_target == new_target, weight, weight / 2)
        self.worth += (
            adjusted[new_target == self.community[node]].sum()
            - adjusted[old_target == old_labels[node]].sum()
        )
        self.worth += ((self._sizes**2).sum() - (old_sizes**2).sum()) / 2
        squared_volume_delta = (self._volume - old_volumes) * (
            self._volume + old_volumes
        )
        self.worth -= squared_volume_delta.sum() / (2 * block.total_weight)

        flows = (
            np.bincount(labels[moved], block.degree[moved])
            for labels in (old_labels, self.community)
        )
        self._lead -= (
            block.degree / block.total_weight * sum(flow.max() for flow in flows)
        )
        self._lead -= 2 * np.bincount(dst, weight, num_nodes)[:num_nodes]


def _concat_field(name: str, *arrays: pa.StructArray) -> np.ndarray:
    return np.concatenate(
        [array.field(name).fill_null(0).to_numpy() for array in arrays]
    )


def _expand_offsets(
    offsets: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the CSR rows of ``nodes`` into parallel arrays of ``nodes`` index and entry index."""
    ends = offsets[nodes + 1]
    sizes = ends - offsets[nodes]
    node_idx = np.arange(len(nodes)).repeat(sizes)
    return node_idx, np.arange(len(node_idx)) + (ends - sizes.cumsum())[node_idx]


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` and the start offset of each run of equal keys."""
    order = keys.argsort()
    keys = keys[order]
    return order, np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
