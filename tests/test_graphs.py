"""Compare graph traversal and Markov chain values with brute-force results."""

import random

import numpy as np
import pytest

from revtide.operators.graphs import connected_components, find_roots
from revtide.operators.markov import solve_discounted_values
from tests.support import assert_rows_equal, make_df


def test_connected_components_on_long_paths_star_and_cycle(spark):
    shuffled_nodes = random.Random(3).sample(range(1_000, 1_300), 300)
    components = [
        list(zip(range(300), range(1, 301), strict=True)),
        list(zip(shuffled_nodes, shuffled_nodes[1:], strict=False)),
        [(2_999, leaf) for leaf in range(2_000, 2_100)],
        [(-3, 2**62), (2**62, 5_000), (5_000, -3), (5_000, -3)],
    ]
    edges = [(max(edge), min(edge)) for component in components for edge in component]
    expected = []
    for component in components:
        min_node, *other_nodes = sorted({node for edge in component for node in edge})
        expected += [(node, min_node) for node in other_nodes]
    assert_rows_equal(
        connected_components(make_df(spark, "high bigint, low bigint", edges)), expected
    )


def test_find_roots_on_deep_forest_with_high_fanout(skewed_spark):
    rng = random.Random(5)
    parents = {node: node - 1 for node in range(1, 70)}
    parents |= {
        node: rng.choice([-1, 0, rng.randrange(node)]) for node in range(70, 200)
    }

    def get_root_and_depth(node, depth=0):
        return (
            get_root_and_depth(parents[node], depth + 1)
            if node in parents
            else (node, depth)
        )

    edges_df = make_df(skewed_spark, "node bigint, parent bigint", parents.items())
    assert_rows_equal(
        find_roots(edges_df), [(node, *get_root_and_depth(node)) for node in parents]
    )


@pytest.mark.parametrize("discount", [0, 0.5, 0.99])
def test_discounted_values_for_transient_states_and_closed_cycle(spark, discount):
    transient_rows = [
        (1, 10, 1, 0.5),
        (1, 10, 2, 0.25),
        (2, 30, 2, 0.8),
        (2, 30, 1, 0.002),
    ]
    cycle_rows = [(10 + n, float(n == 0), 10 + (n + 1) % 50, 1.0) for n in range(50)]
    schema = "state bigint, reward double, next_state bigint, probability double"
    transitions_df = make_df(
        spark, schema, [*transient_rows, (3, 7, None, None), *cycle_rows]
    )
    coefficients = np.eye(2) - discount * np.array([[0.5, 0.25], [0.002, 0.8]])
    expected = [
        *enumerate(np.linalg.solve(coefficients, [10, 30]).tolist(), start=1),
        (3, 7.0),
    ]
    expected += [
        (10 + n, discount ** (-n % 50) / (1 - discount**50)) for n in range(50)
    ]
    assert_rows_equal(solve_discounted_values(transitions_df, discount), expected)
