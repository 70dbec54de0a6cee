import random

from stillwatch.operators.components import connected_components


def test_finds_chain_and_star_components_exceeding_task_edge_limit(spark):
    nodes = random.Random(1).sample(range(-50, 200), 70)
    chain, star = nodes[:30], nodes[30:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:5], (None, 1)], "a bigint, b bigint"
    )
    expected = [
        (node, min(group))
        for group in (chain, star)
        for node in group
        if node != min(group)
    ]
    assert sorted(connected_components(edges_df, task_edges=8).collect()) == sorted(
        expected
    )
