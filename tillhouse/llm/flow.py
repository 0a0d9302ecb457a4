"""Dinic's maximum flow algorithm for small networks, such as the blocks of a page or the sources of a corpus."""


class FlowNetwork:
    """Flow network with integer capacities. Arc `n ^ 1` is the reverse of arc `n`; `room` holds residual capacities."""

    def __init__(self, node_count: int):
        self.leaving: list[list[int]] = [[] for _ in range(node_count)]
        self.head: list[int] = []
        self.room: list[int] = []

    def connect(
        self, tail: int, head: int, capacity: int, reverse_capacity: int = 0
    ) -> int:
        arc = len(self.head)
        self.leaving[tail].append(arc)
        self.leaving[head].append(arc + 1)
        self.head += (head, tail)
        self.room += (capacity, reverse_capacity)
        return arc

    def flow(self, arc: int) -> int:
        """Return the flow on an arc that was added with no reverse capacity."""
        return self.room[arc ^ 1]

    def saturate(self, source: int, sink: int) -> list[bool]:
        """Compute the maximum flow and return whether each node is on the source side of a minimum cut."""
        while (levels := self._depths(source))[sink] >= 0:
            self._fill_shortest_paths(source, sink, levels)
        return [level >= 0 for level in levels]

    def _depths(self, source: int) -> list[int]:
        head, residual = self.head, self.room
        levels = [-1] * len(self.leaving)
        levels[source] = 0
        queue = [source]
        for node in queue:
            for arc in self.leaving[node]:
                if residual[arc] and levels[head[arc]] < 0:
                    levels[head[arc]] = levels[node] + 1
                    queue.append(head[arc])
        return levels

    def _fill_shortest_paths(self, source: int, sink: int, levels: list[int]) -> None:
        head, residual = self.head, self.room
        remaining_arcs = [arcs.copy() for arcs in self.leaving]
        path, node = [], source
        while remaining_arcs[source]:
            arcs = remaining_arcs[node]
            if node == sink:
                bottleneck = min(residual[arc] for arc in path)
                for arc in path:
                    residual[arc] -= bottleneck
                    residual[arc ^ 1] += bottleneck
                path, node = [], source
            elif not arcs:
                node = head[path.pop() ^ 1]
                remaining_arcs[node].pop()
            elif residual[arcs[-1]] and levels[head[arcs[-1]]] == levels[node] + 1:
                path.append(arcs[-1])
                node = head[arcs[-1]]
            else:
                arcs.pop()
