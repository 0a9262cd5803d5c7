"""Binary labelling of a sparse graph by minimum cut (Greig, Porteous and Seheult, 1989)."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximize total gain minus the weight of the cut edges.

    A positive gain is the capacity from the source to a node, and a negative gain is the capacity
    from the node to the sink. ``edges`` holds (node, node, weight). Ties go to the smallest set.

    Flow is pushed along shortest augmenting paths from each node with excess in turn. Nodes visited
    by a failed search can never reach the sink again, so later searches skip them.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
            excess[start] -= flow
            excess[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Search breadth-first for the nearest node with residual capacity to the sink, if any."""
    predecessors, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if (
                capacity
                and neighbour not in predecessors
                and not source_side[neighbour]
            ):
                predecessors[neighbour] = node
                if excess[neighbour] < 0:
                    return predecessors, neighbour
                queue.append(neighbour)
    return predecessors, None
