from random import Random

from tapewright.operators.components import connected_components
from tests.building import collect_tuples


def test_connected_components_match_naive_union_find(frame):
    rng = Random(3)
    nodes = rng.sample(range(400), 400)
    chain = nodes[:100]
    star = nodes[100:200]
    random_graph = nodes[200:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += [(rng.choice(random_graph), rng.choice(random_graph)) for _ in range(110)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    result_df = connected_components(
        frame("id int", [(node,) for node in nodes]), frame("a int, b int", edges * 2)
    )
    assert sorted(collect_tuples(result_df)) == [
        (node, min(components[node]), len(components[node])) for node in sorted(nodes)
    ]
