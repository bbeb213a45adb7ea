"""Minimum s-t cut of a page's block graph."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the node to
    the sink. ``edges`` are undirected (node, node, capacity) tuples. Flow is pushed along shortest augmenting paths.
    Nodes visited by a search that fails to reach the sink can never reach it, so later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> list[int]:
        parents, queue = {start: start}, deque([start])
        while queue:
            path = [queue.popleft()]
            if excess[path[0]] < 0:
                while path[-1] != start:
                    path.append(parents[path[-1]])
                return path[::-1]
            for neighbour, residual_capacity in residual[path[0]].items():
                if (
                    residual_capacity
                    and neighbour not in parents
                    and not on_source_side[neighbour]
                ):
                    parents[neighbour] = path[0]
                    queue.append(neighbour)
        for node in parents:
            on_source_side[node] = True
        return []

    for start in range(len(excess)):
        while (
            excess[start] > 0
            and not on_source_side[start]
            and (path := find_augmenting_path(start))
        ):
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[start],
                -excess[path[-1]],
                *(residual[u][v] for u, v in path_edges),
            )
            excess[start] -= flow
            excess[path[-1]] += flow
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side
