"""A plain Kruskal minimum spanning forest, the reference the tests compare with."""


def kruskal(vertices, edges):
    """``edges``: iterable of ``(u, v, w)``; returns the set of ``(lo, hi, w)``.

    Parallel edges collapse at their smallest weight, loops are ignored and
    ties are broken by ``(lo, hi)``, which makes the forest unique.
    """
    best = {}
    for u, v, w in edges:
        if u == v:
            continue
        key = (min(u, v), max(u, v))
        if key not in best or w < best[key]:
            best[key] = w
    parent = {x: x for x in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    chosen = set()
    for (lo, hi), w in sorted(best.items(), key=lambda kv: (kv[1], kv[0])):
        a, b = find(lo), find(hi)
        if a != b:
            parent[max(a, b)] = min(a, b)
            chosen.add((lo, hi, w))
    return chosen


def components(vertices, edges):
    """Smallest-member label of every vertex."""
    parent = {x: x for x in vertices}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for u, v, *_ in edges:
        a, b = find(u), find(v)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in vertices}
