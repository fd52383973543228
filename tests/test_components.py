import random

from rentscope.operators.components import connected_components


def components(spark, pairs):
    edges = spark.createDataFrame(pairs, "a long, b long")
    return {r.node: r.component for r in connected_components(edges, "a", "b").collect()}


def test_long_chain_in_random_order(spark):
    ids = list(range(400))
    random.Random(3).shuffle(ids)
    found = components(spark, list(zip(ids, ids[1:])))
    assert found == {i: 0 for i in range(400)}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    root = {n: n for pair in pairs for n in pair}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    assert components(spark, pairs) == {n: top(n) for n in root}


def test_nulls_loops_repeats_and_no_edges(spark):
    assert components(spark, [(7, 7), (None, 1), (2, None), (5, 4), (4, 5), (4, 5)]) == {7: 7, 4: 4, 5: 4}
    assert components(spark, []) == {}
