import random
from collections import Counter

import pytest

from flintwork.operators.graph import components
from flintwork.operators.graph.components import (
    find_component_roots,
    connected_components,
)
from flintwork.operators.graph.property_graph import PropertyGraph
from flintwork.operators.skew import SHARD, HeavyKeys
from flintwork.plans.social_graph import graph_components
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    largest_partition_share,
    get_physical_plan,
    read_stored_rows,
)


def union_find(ids, edges):
    parent = {vertex: vertex for vertex in ids}

    def find_root(vertex):
        while parent[vertex] != vertex:
            parent[vertex] = vertex = parent[parent[vertex]]
        return vertex

    for edge in edges:
        if all(endpoint in parent for endpoint in edge):
            low, high = sorted(map(find_root, edge))
            parent[high] = low
    sizes = Counter(map(find_root, ids))
    return [(vertex, find_root(vertex), sizes[find_root(vertex)]) for vertex in ids]


def compute_components(spark, ids, edges, id_type):
    vertices = make_dataframe(spark, [(vertex,) for vertex in ids], f"id {id_type}")
    return connected_components(
        PropertyGraph(
            vertices, make_dataframe(spark, edges, f"src {id_type}, dst {id_type}")
        )
    )


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of every DataFrame the iterations materialize or scan for heavy keys."""
    captured_plans = []

    def with_plan_capture(func):
        return lambda df, *args: captured_plans.append(get_physical_plan(df)) or func(
            df, *args
        )

    monkeypatch.setattr(
        components, "materialize", with_plan_capture(components.materialize)
    )
    monkeypatch.setattr(HeavyKeys, "count", with_plan_capture(HeavyKeys.count))
    return captured_plans


def test_social_graph_components_match_union_find(spark, data_dir):
    ids = [vertex for (vertex,) in read_stored_rows(data_dir, "people", "id")]
    result = graph_components(spark, data_dir)
    assert result.dtypes == [
        ("id", "string"),
        ("component", "string"),
        ("n_people", "bigint"),
    ]
    assert_rows_equal(
        result, union_find(ids, read_stored_rows(data_dir, "edges", "src", "dst"))
    )


def test_ignores_dangling_edges_and_picks_labels_in_code_point_order(spark):
    max_bmp, non_bmp = "\uffff", "\N{GRINNING FACE}"
    edges = [
        ("a", "unknown"),
        ("unknown", "b"),
        ("a", None),
        (None, "b"),
        ("b", "b"),
        (non_bmp, max_bmp),
        (non_bmp, max_bmp),
    ]
    expected = [
        ("a", "a", 1),
        ("b", "b", 1),
        (max_bmp, max_bmp, 2),
        (non_bmp, max_bmp, 2),
    ]
    assert_rows_equal(
        compute_components(spark, ["a", "b", max_bmp, non_bmp], edges, "string"),
        expected,
    )


def test_long_path_and_hub_components_are_correct_and_span_partitions(
    spark, as_if_large
):
    path = random.Random(1).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((leaf, 1500) for leaf in range(100, 3000))]
    result = compute_components(spark, range(3000), edges, "bigint")
    assert_rows_equal(result, union_find(range(3000), edges))
    assert largest_partition_share(result) < 0.9


def test_iteration_joins_edges_once_without_sampling(spark, as_if_large, plans):
    edges = [
        (start + offset, start + offset + 1)
        for start in range(0, 90, 3)
        for offset in (0, 1)
    ]
    roots = find_component_roots(
        make_dataframe(spark, edges, "low bigint, high bigint")
    )
    assert_rows_equal(
        roots, [(node, node - node % 3) for node in range(90) if node % 3]
    )
    assert sum(plan.count("Join [") for plan in plans) == 1
    assert not [plan for plan in plans if "Sample" in plan]


def test_salted_hub_converges_in_one_iteration(spark, as_if_large, plans):
    edges = [sorted((leaf, 300)) for leaf in range(400) if leaf != 300]
    assert_rows_equal(
        find_component_roots(make_dataframe(spark, edges, "low bigint, high bigint")),
        [(node, 0) for node in range(1, 400)],
    )
    (window,) = [
        line for plan in plans for line in plan.splitlines() if "Window [" in line
    ]
    assert SHARD in window


@pytest.mark.parametrize(
    "ids, edges, expected",
    [
        (
            [1, 1, 2, 3, None],
            [(2, 1), (2, 1), (3, None), (None, None)],
            [(1, 1, 3), (1, 1, 3), (2, 1, 3), (3, 3, 1)],
        ),
        ([1], [], [(1, 1, 1)]),
        ([], [(1, 2)], []),
    ],
    ids=["repeated and null ids", "no edges", "no vertices"],
)
def test_components_of_degenerate_graphs(spark, as_if_large, ids, edges, expected):
    assert_rows_equal(compute_components(spark, ids, edges, "bigint"), expected)
