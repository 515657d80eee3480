from collections import defaultdict

import pytest

from reeltally.operators.graphs import connected_components, assign_node_ids
from reeltally.plans.collaborations import collaboration_groups
from reeltally.schema import ACTOR_COLUMNS
from tests.builders import read_rows
from tests.comparison import assert_same_rows

TRIM_CHARS = "".join(map(chr, range(0x21)))


def brute_force_groups(node_sets):
    groups = []
    for nodes in filter(None, node_sets):
        overlapping = [group for group in groups if group & nodes]
        groups = [group for group in groups if not group & nodes] + [
            nodes.union(*overlapping)
        ]
    return groups


@pytest.mark.parametrize("source", ["odd", "sf0.01"])
def test_groups_match_brute_force(spark, odd_tables, data_dir, source):
    input_dir = odd_tables if source == "odd" else data_dir / source
    credit_columns = ("director_name", *ACTOR_COLUMNS)
    movie_credits = [
        {(row[column] or "").strip(TRIM_CHARS) for column in credit_columns} - {""}
        for row in read_rows(input_dir, "movies")
    ]
    labeled_groups = [
        (group, min(group)) for group in brute_force_groups(movie_credits)
    ]
    expected = [
        (person, label, len(group))
        for group, label in labeled_groups
        for person in group
    ]
    assert_same_rows(collaboration_groups(spark, input_dir).collect(), expected)


def test_distributed_contraction_handles_path_and_star_graphs(spark, as_if_large):
    edges = [(f"chain {n}", f"chain {n + 1}") for n in range(300)]
    edges += [("hub", f"spoke {n}") for n in range(200)] + [
        ("alone", "alone"),
        ("x", "y"),
        ("y", "x"),
    ]
    components = defaultdict(set)
    for name, label in connected_components(
        spark.createDataFrame(edges, ["a", "b"]), edges_in_one_task=50
    ).collect():
        components[label].add(name)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, brute_force_groups(map(set, edges)))
    )


def test_node_ids_are_unique_despite_hash_collisions(spark):
    edges = [(f"person {n}", f"person {n + 1}") for n in range(40)]
    nodes_df, edges_df = assign_node_ids(
        spark.createDataFrame(edges, ["a", "b"]), hash_bits=5
    )
    names_by_id = {node_id: name for name, node_id in nodes_df.collect()}
    assert len(names_by_id) == 41
    assert {
        frozenset((names_by_id[a], names_by_id[b])) for a, b in edges_df.collect()
    } == set(map(frozenset, edges))
