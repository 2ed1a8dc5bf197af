import random

import numpy as np

from tabwarden.llm.links import connected_components, tally


def test_tally_reports_linked_copy_counts_and_min_reachable_node():
    nodes = np.array([10, 20, 30, 40, 50])
    copy_counts = np.array([1, 2, 3, 4, 5])
    report = tally(nodes, copy_counts, np.array([4, 1]), np.array([2, 4]))
    assert report.to_pydict() == {
        "node": [20, 30, 50],
        "root": [20, 20, 20],
        "links": [5, 5, 5],
    }


def test_long_path_and_star_components_are_rooted_at_min_node(table):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    paths = [*zip(range(40), range(1, 41)), *zip(shuffled, shuffled[1:])]
    star = [(999, leaf) for leaf in range(200, 260)]
    edges = table(
        "node bigint, root bigint", [(max(edge), min(edge)) for edge in paths + star]
    )
    expected = {node: 0 for node in range(1, 41)} | {
        node: 100 for node in range(101, 160)
    }
    expected |= {node: 200 for node in [*range(201, 260), 999]}
    assert sorted(connected_components(edges).collect()) == sorted(expected.items())
