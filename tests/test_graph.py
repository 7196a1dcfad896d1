"""Tests comparing graph algorithms with pure Python reference implementations."""

import re

import pytest

from reelkin.operators.graph import connected_components, shortest_hop_counts, pagerank
from reelkin.operators.links import links
from reelkin.queries.links import hops_from_most_watched, neighbor_pagerank
from tests.tables import assert_same_rows, frame, to_records, to_sorted_tuples

LINKS_SCHEMA = "id string, neighbor_id string"


@pytest.fixture(scope="module")
def targets(odd):
    neighbors_by_id = {
        row["id"]: row["sim"] or [] for row in to_records(odd.table("index_docs"))
    }
    score_suffix = re.compile(r"--?[0-9]\.[0-9]+(E-[0-9]+)?\Z")
    return {
        node: {score_suffix.sub("", entry) for entry in entries if entry is not None}
        & (set(neighbors_by_id) - {node})
        for node, entries in neighbors_by_id.items()
    }


def make_nodes(spark, node_ids):
    return frame(spark, "id string", [(node_id,) for node_id in node_ids])


def test_pagerank_matches_power_iteration(odd, targets):
    ranks = dict.fromkeys(targets, 1 / len(targets))
    for _ in range(20):
        contributions = dict.fromkeys(targets, 0.0)
        for node, rank in ranks.items():
            for target in targets[node] or targets:
                contributions[target] += rank / len(targets[node] or targets)
        ranks = {
            node: 0.15 / len(targets) + 0.85 * total
            for node, total in contributions.items()
        }
    assert_same_rows(neighbor_pagerank(odd.spark, odd.root), list(ranks.items()), 1e-12)


def test_pagerank_is_unchanged_when_graph_is_too_large_to_broadcast(odd, request):
    documents = odd.table("index_docs")
    expected = to_sorted_tuples(pagerank(documents, links(documents), steps=3))
    request.getfixturevalue("salted_joins")
    assert_same_rows(pagerank(documents, links(documents), steps=3), expected, 1e-12)


def test_hop_counts_match_breadth_first_search(odd, targets):
    views = to_sorted_tuples(odd.table("index_docs").select("id", "watch").dropna())
    frontier = {node: node for node, _ in sorted(views, key=lambda row: -row[1])[:3]}
    visited, hops = {}, 0
    while frontier:
        visited |= {node: (hops, source) for node, source in frontier.items()}
        candidates = [
            (source, neighbor)
            for node, source in frontier.items()
            for neighbor in targets[node]
        ]
        frontier = {
            node: source
            for source, node in sorted(candidates)[::-1]
            if node not in visited
        }
        hops += 1
    expected = [(node, *visited.get(node, (None, None))) for node in targets]
    assert_same_rows(hops_from_most_watched(odd.spark, odd.root), expected)


def test_hop_counts_respect_edge_direction_in_long_chain(spark):
    nodes = [f"n{i:02}" for i in range(12)]
    edges_df = frame(spark, LINKS_SCHEMA, zip(nodes, nodes[1:]))
    actual = shortest_hop_counts(
        make_nodes(spark, ["n01"]), make_nodes(spark, nodes), edges_df
    )
    expected = [(node, hops, "n01") for hops, node in enumerate(nodes[1:])]
    assert to_sorted_tuples(actual) == [("n00", None, None), *expected]


@pytest.mark.parametrize("last_pairs", [0, 1000], ids=["contracted fully", "joined up"])
def test_connected_components_of_chain_star_and_isolated_node(spark, last_pairs):
    chain = [f"c{i:03}" for i in range(120)]
    star = [f"s{i:02}" for i in range(60)]
    edges = [*zip(chain, chain[1:]), *((leaf, star[-1]) for leaf in star[:-1])]
    nodes_df = make_nodes(spark, [*chain, *star, "loner"])
    actual = connected_components(
        nodes_df, frame(spark, "id_a string, id_b string", edges), last_pairs
    )
    components = [chain, ["loner"], star]
    assert to_sorted_tuples(actual) == [
        (node, members[0], len(members)) for members in components for node in members
    ]


def test_handles_graphs_without_edges(spark):
    nodes_df = make_nodes(spark, "ab")
    empty_edges_df = frame(spark, LINKS_SCHEMA, [])
    assert to_sorted_tuples(pagerank(nodes_df, empty_edges_df, steps=2)) == [
        ("a", 0.5),
        ("b", 0.5),
    ]
    assert to_sorted_tuples(pagerank(make_nodes(spark, ""), empty_edges_df)) == []
    components_df = connected_components(nodes_df, empty_edges_df.toDF("id_a", "id_b"))
    assert to_sorted_tuples(components_df) == [("a", "a", 1), ("b", "b", 1)]
