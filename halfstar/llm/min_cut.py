"""Minimum-cost binary labelling of graph nodes using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable


def find_min_cut_source_side(
    terminal_capacities: Iterable[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut, breaking ties by smallest source side.

    A positive entry in `terminal_capacities` is the capacity from the source to that node, and a negative entry is
    the capacity from that node to the sink. An edge (a, b, capacity) gives the cost of separating two nodes.

    Flow is augmented along shortest paths. When a node with remaining supply has no augmenting path, all nodes
    reachable from it are permanently assigned to the source side and skipped by later searches. This keeps the
    running time close to linear on long chains.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, supply, residual, on_source_side
            )
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
            else:
                _augment_flow(start, end, predecessors, supply, residual)
    return on_source_side


def _find_augmenting_path(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run BFS and return the predecessor map and the first node with residual capacity to the sink, or None."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        if supply[node] < 0:
            return predecessors, node
        for neighbor, capacity in residual[node].items():
            if (
                capacity
                and neighbor not in predecessors
                and not on_source_side[neighbor]
            ):
                predecessors[neighbor] = node
                queue.append(neighbor)
    return predecessors, None


def _augment_flow(
    start: int,
    end: int,
    predecessors: dict[int, int],
    supply: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((predecessors[node], node))
        node = predecessors[node]
    flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
    supply[start] -= flow
    supply[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
