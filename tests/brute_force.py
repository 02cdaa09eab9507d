"""Brute-force reference implementations of the graph algorithms in plain Python."""

import random
from collections import Counter, defaultdict
from itertools import combinations


def random_edges(seed, num_vertices, edges):
    rng = random.Random(seed)
    return [
        (rng.randrange(num_vertices), rng.randrange(num_vertices)) for _ in range(edges)
    ]


def planted_partition_edges(
    seed, num_groups, group_size, edges_per_group, num_noise_edges
):
    """Generate a planted partition graph in which vertex v belongs to group ``v // group_size``."""
    rng = random.Random(seed)
    offsets = range(0, num_groups * group_size, group_size)
    intra_edges = [
        (offset + rng.randrange(group_size), offset + rng.randrange(group_size))
        for offset in offsets
        for _ in range(edges_per_group)
    ]
    return intra_edges + random_edges(seed, num_groups * group_size, num_noise_edges)


def get_vertices(edges):
    return sorted({vertex for edge in edges for vertex in edge})


def build_adjacency(edges):
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    return adjacency


def pagerank(edges, iterations=10, stay=0.05, follow=0.85, teleport=0.10):
    """Run power iteration on the dense transition matrix, in which dangling vertices link to all others."""
    ids = get_vertices(edges)
    adjacency = build_adjacency(edges)

    def transition_probability(src, dst):
        targets = adjacency[src] or [other for other in ids if other != src]
        return (
            stay * (src == dst)
            + follow * targets.count(dst) / len(targets)
            + teleport / len(ids)
        )

    matrix = {
        (src, dst): transition_probability(src, dst) for src in ids for dst in ids
    }
    ranks = dict.fromkeys(ids, 1 / len(ids))
    for _ in range(iterations):
        ranks = {dst: sum(ranks[src] * matrix[src, dst] for src in ids) for dst in ids}
    return ranks


def bfs_distances(adjacency, source, max_hops=None):
    hops, queue = {source: 0}, [source]
    for vertex in queue:
        for target in adjacency[vertex] if hops[vertex] != max_hops else []:
            if target not in hops:
                hops[target] = hops[vertex] + 1
                queue.append(target)
    return hops


def hop_distances(edges, source):
    hops = bfs_distances(build_adjacency(edges), source)
    predecessors = build_adjacency((dst, src) for src, dst in edges)
    return [
        (
            v,
            hops.get(v),
            min(
                (
                    u
                    for u in predecessors[v]
                    if u in hops and hops[u] + 1 == hops.get(v)
                ),
                default=None,
            ),
        )
        for v in get_vertices(edges)
    ]


def weak_components(edges):
    adjacency = build_adjacency([*edges, *[(dst, src) for src, dst in edges]])
    assignments = {}
    for vertex in get_vertices(edges):
        if vertex not in assignments:
            members = bfs_distances(adjacency, vertex)
            assignments |= {
                member: (member, vertex, len(members)) for member in members
            }
    return list(assignments.values())


def strong_components(edges):
    adjacency = build_adjacency(edges)
    reachable = {
        vertex: set(bfs_distances(adjacency, vertex)) for vertex in get_vertices(edges)
    }
    components = {
        vertex: {other for other in reachable[vertex] if vertex in reachable[other]}
        for vertex in reachable
    }
    return [
        (v, min(members), len(members), bool(adjacency[v]) and reachable[v] == members)
        for v, members in components.items()
    ]


def dead_end_layers(edges):
    adjacency, layers, remaining = build_adjacency(edges), {}, set(get_vertices(edges))
    while sinks := [
        v for v in remaining if all(target in layers for target in adjacency[v])
    ]:
        layers |= {
            v: max((layers[target] + 1 for target in adjacency[v]), default=0)
            for v in sinks
        }
        remaining -= set(sinks)
    return list(layers.items())


def triangles(edges):
    undirected_edges = {frozenset(edge) for edge in edges if edge[0] != edge[1]}
    rows = []
    for vertex in get_vertices(edges):
        neighbours = [
            other
            for pair in undirected_edges
            if vertex in pair
            for other in pair - {vertex}
        ]
        is_closed = [
            frozenset(pair) in undirected_edges for pair in combinations(neighbours, 2)
        ]
        rows.append(
            (
                vertex,
                len(neighbours),
                sum(is_closed),
                sum(is_closed) / len(is_closed) if is_closed else 0.0,
            )
        )
    return rows


def core_numbers(edges):
    neighbours = {vertex: set() for vertex in get_vertices(edges)}
    for src, dst in edges:
        neighbours[src] |= {dst} - {src}
        neighbours[dst] |= {src} - {dst}
    degrees = {vertex: len(others) for vertex, others in neighbours.items()}
    rows = []
    core = 0
    while neighbours:
        min_degree_vertex = min(neighbours, key=lambda vertex: len(neighbours[vertex]))
        core = max(core, len(neighbours[min_degree_vertex]))
        rows.append((min_degree_vertex, degrees[min_degree_vertex], core))
        for other in neighbours.pop(min_degree_vertex):
            neighbours[other].remove(min_degree_vertex)
    return rows


def modularity(edges, community):
    undirected_edges = {(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]}
    volumes = Counter(community[vertex] for pair in undirected_edges for vertex in pair)
    num_intra_edges = sum(community[a] == community[b] for a, b in undirected_edges)
    return num_intra_edges / len(undirected_edges) - sum(
        (volume / (2 * len(undirected_edges))) ** 2 for volume in volumes.values()
    )
