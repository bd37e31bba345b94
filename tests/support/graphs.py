"""Reference implementations of graph algorithms over a set of (src, dst) edges."""

from collections import Counter, defaultdict


def page_rank(edges, iterations):
    vertices = {v for edge in edges for v in edge}
    out_degree = Counter(src for src, _ in edges)
    scores = {v: 1 / len(vertices) for v in vertices}
    for _ in range(iterations):
        dangling_mass = sum(score for v, score in scores.items() if not out_degree[v])
        contributions = {v: dangling_mass / len(vertices) for v in vertices}
        for src, dst in edges:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {v: 0.15 / len(vertices) + 0.85 * contributions[v] for v in vertices}
    return scores


def components(edges):
    """Return (vertex, smallest vertex in its component, component size) rows."""
    component_of = {v: {v} for edge in edges for v in edge}
    for edge in edges:
        smaller, larger = sorted((component_of[v] for v in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            component_of.update(dict.fromkeys(smaller, larger))
    groups = {id(group): group for group in component_of.values()}.values()
    return [
        (v, label, len(group))
        for group in groups
        for label in [min(group)]
        for v in group
    ]


def nearest_sources(edges, sources):
    """Return (vertex, distance, nearest source) rows, breaking ties by the smallest source."""
    visited, frontier, distance = {}, {source: source for source in sources}, 0
    while frontier:
        visited |= {v: (v, distance, source) for v, source in frontier.items()}
        candidates = [
            (dst, frontier[src])
            for src, dst in edges
            if src in frontier and dst not in visited
        ]
        frontier, distance = dict(sorted(candidates, reverse=True)), distance + 1
    return list(visited.values())


def modularity(edges, labels):
    internal_edges = sum(labels[src] == labels[dst] for src, dst in edges)
    volumes = Counter(labels[v] for edge in edges for v in edge)
    expected_internal_edges = (
        sum(volume**2 for volume in volumes.values()) / 4 / len(edges)
    )
    return (internal_edges - expected_internal_edges) / len(edges)


def greedy_communities(edges):
    """Run sequential Louvain (one vertex move at a time) as a baseline for community quality."""
    total_degree = 2 * len(edges)
    labels = {v: v for edge in sorted(edges) for v in edge}
    while True:
        adjacency = defaultdict(Counter)
        for src, dst in sorted(edges):
            adjacency[labels[src]][labels[dst]] += 1
            adjacency[labels[dst]][labels[src]] += 1
        community, volume = {v: v for v in adjacency}, {
            v: adjacency[v].total() for v in adjacency
        }
        for v in list(adjacency) * 10:
            degree, weight_to = adjacency[v].total(), Counter({community[v]: 0})
            volume[community[v]] -= degree
            for neighbor, weight in adjacency[v].items():
                weight_to[community[neighbor]] += weight * (neighbor != v)
            community[v] = max(
                weight_to,
                key=lambda c: weight_to[c] - degree * volume[c] / total_degree,
            )
            volume[community[v]] += degree
        if len(set(community.values())) == len(community):
            return labels
        labels = {v: community[label] for v, label in labels.items()}
