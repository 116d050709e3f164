"""Connected components on made-up graphs: long chains, stars and random edges."""

import random

from ridewatch.operators.graph import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_on_hard_graphs(spark):
    rng = random.Random(5)
    edges = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]           # one long path
    edges += [(f"z{i:04d}", f"z{i - 1:04d}") for i in range(299, 0, -1)]   # a path given backwards
    edges += [("hub", f"s{i:03d}") for i in range(200)]                   # a star
    nodes = [f"r{i:03d}" for i in range(400)]
    edges += [(rng.choice(nodes), rng.choice(nodes)) for _ in range(300)]  # random sparse graph
    edges += [("x", "x"), ("y1", "y2"), ("y2", "y1")]                     # self loop, both directions
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = _union_find([(a, b) for a, b in edges if a != b])
    assert got == want


def test_components_of_many_small_random_graphs(spark):
    """Each graph by itself: a loop that stops too early is hidden when graphs are mixed."""
    rng = random.Random(11)
    for _ in range(6):
        n = rng.randint(2, 7)
        edges = [(f"r{rng.randrange(n)}", f"d{rng.randrange(n)}") for _ in range(rng.randint(1, 9))]
        df = spark.createDataFrame(edges, "a string, b string")
        assert {r.node: r.component for r in connected_components(df).collect()} == _union_find(edges)


def test_chain_of_links_is_one_component(spark):
    df = spark.createDataFrame([("r1", "d1"), ("r1", "d3"), ("r2", "d3"), ("r2", "d2")], "a string, b string")
    assert {r.component for r in connected_components(df).collect()} == {"d1"}
