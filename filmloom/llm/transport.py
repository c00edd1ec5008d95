"""Minimum-cost flow between old and new shards. The problem size depends only on shard counts."""

import math
from collections import defaultdict, deque
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

Route = tuple[int, int]


def min_cost_flow(
    sizes: Mapping[int, int], capacities: Sequence[int], costs: np.ndarray | None = None
) -> dict[Route, int]:
    """Compute how much to transfer from each old shard to each new one at minimum total cost.

    `costs[old, new]` is the non-negative integer cost per unit. By default, a unit costs 0 if its
    shard number is unchanged and 1 otherwise. In that case all moves are routed through a single
    hub node, so the network grows with the sum of the shard counts rather than their product.
    """
    if (total := sum(sizes.values())) > sum(capacities):
        raise ValueError(f"capacities of {sum(capacities)} in all cannot hold {total}")
    network = FlowNetwork()
    targets = range(len(capacities))
    for old in sorted(sizes):
        network.add("source", ("old", old), sizes[old])
    for new in targets:
        network.add(("new", new), "sink", capacities[new])
    if costs is None:
        route_costs = {(old, old): 0 for old in sizes if old in targets}
        to_hub = {
            old: network.add(("old", old), "hub", total, cost=1)
            for old in sorted(sizes)
        }
        from_hub = {new: network.add("hub", ("new", new), total) for new in targets}
    else:
        route_costs = {
            (old, new): costs[old][new] for old in sorted(sizes) for new in targets
        }
        to_hub = from_hub = {}
    direct_arcs = {
        (old, new): network.add(("old", old), ("new", new), total, cost)
        for (old, new), cost in route_costs.items()
    }
    network.saturate("source", "sink")
    flow = {route: arc.flow for route, arc in direct_arcs.items() if arc.flow}
    return flow | dict(_pair_hub_flows(to_hub, from_hub))


@dataclass(eq=False, slots=True)
class Arc:
    """An arc with residual capacity `room`. Pushing flow along `reverse` cancels its flow."""

    head: Hashable
    room: int
    cost: int
    reverse: "Arc | None" = None

    @property
    def flow(self) -> int:
        """The current flow on this arc."""
        return self.reverse.room


class FlowNetwork:
    """A flow network, solved by successive blocking flows along minimum-cost paths."""

    def __init__(self):
        self._leaving: dict[Hashable, list[Arc]] = defaultdict(list)

    def add(self, tail: Hashable, head: Hashable, capacity: int, cost: int = 0) -> Arc:
        """Add an arc with zero flow and return it."""
        arc = Arc(head, int(capacity), int(cost))
        arc.reverse = Arc(tail, 0, -arc.cost, arc)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc.reverse)
        return arc

    def saturate(self, source: Hashable, sink: Hashable) -> None:
        """Push the maximum flow from `source` to `sink` at minimum cost."""
        while sink in (admissible_arcs := self._cheapest_arcs(source)):
            path = []
            while admissible_arcs[source]:
                node = path[-1].head if path else source
                if node == sink:
                    bottleneck = min(arc.room for arc in path)
                    for arc in path:
                        arc.room -= bottleneck
                        arc.reverse.room += bottleneck
                    path = []
                elif not admissible_arcs[node]:
                    admissible_arcs[path.pop().reverse.head].pop()
                elif admissible_arcs[node][-1].room:
                    path.append(admissible_arcs[node][-1])
                else:
                    admissible_arcs[node].pop()

    def _cheapest_arcs(self, source: Hashable) -> dict[Hashable, list[Arc]]:
        """Return each reachable node's outgoing arcs on minimum-cost paths, using Bellman-Ford.

        Cost ties are broken by hop count, so the returned arcs form an acyclic graph.
        """
        distance = {source: (0, 0)}
        queue = deque([source])

        def iter_candidates(node: Hashable) -> Iterator[tuple[Arc, tuple[int, int]]]:
            cost, hops = distance[node]
            return (
                (arc, (cost + arc.cost, hops + 1))
                for arc in self._leaving[node]
                if arc.room
            )

        in_queue = {source}
        while queue:
            in_queue.remove(node := queue.popleft())
            for arc, new_distance in iter_candidates(node):
                if new_distance < distance.get(arc.head, (math.inf, 0)):
                    distance[arc.head] = new_distance
                    if arc.head not in in_queue:
                        in_queue.add(arc.head)
                        queue.append(arc.head)
        return {
            node: [
                arc
                for arc, new_distance in iter_candidates(node)
                if new_distance == distance[arc.head]
            ]
            for node in distance
        }


def _pair_hub_flows(
    to_hub: Mapping[int, Arc], from_hub: Mapping[int, Arc]
) -> Iterator[tuple[Route, int]]:
    """Match the hub's inflows to its outflows, using fewer transfers than there are shards."""
    demands = [(new, arc.flow) for new, arc in from_hub.items() if arc.flow]
    for old, arc in to_hub.items():
        supply = arc.flow
        while supply:
            new, demand = demands.pop()
            yield (old, new), (amount := min(supply, demand))
            supply -= amount
            if demand > amount:
                demands.append((new, demand - amount))
