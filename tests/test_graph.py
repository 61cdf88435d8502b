"""Tests for member-item connected components and hop distances, using a reference BFS."""

import random

import pytest

from cupel.operators import graph
from cupel.operators.graph import compute_hops_from_items, group_connected_members
from tests.awkward import DOUBLE_PRECISION_LIMIT
from tests.support import assert_rows_equal, create_df

EDGE_SCHEMA = "member long, item long"


def compute_hop_distances(
    edges: set[tuple[int, int]], start_item: int
) -> dict[int, int]:
    """Return the hop count from ``start_item`` to each reachable member, using BFS."""
    distances, items, hops = {}, {start_item}, 0
    while (
        frontier := {member for member, item in edges if item in items}
        - distances.keys()
    ):
        distances |= dict.fromkeys(frontier, hops)
        items, hops = {item for member, item in edges if member in frontier}, hops + 1
    return distances


def build_chain_graph(length: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Return shuffled members and edges such that each member shares an item with the next."""
    members = random.Random(0).sample(
        range(DOUBLE_PRECISION_LIMIT, DOUBLE_PRECISION_LIMIT + length), length
    )
    edges = [
        (member, index + offset)
        for index, member in enumerate(members)
        for offset in (0, 1)
    ]
    return members, edges


@pytest.fixture
def tangle() -> set[tuple[int, int]]:
    """Return edges with components of varied size and a hub item shared by a third of members."""
    rng = random.Random(5)
    edges = {
        (DOUBLE_PRECISION_LIMIT + rng.randrange(90), rng.randrange(-60, 60))
        for _ in range(130)
    }
    return edges | {
        (DOUBLE_PRECISION_LIMIT + offset, DOUBLE_PRECISION_LIMIT)
        for offset in range(30)
    }


def test_components_are_labeled_by_min_member_id(spark, either_plan, tangle):
    expected = {
        member: min(compute_hop_distances(tangle, item)) for member, item in tangle
    }
    assert_rows_equal(
        group_connected_members(create_df(spark, EDGE_SCHEMA, *tangle)),
        expected.items(),
    )


def test_assigns_nearest_origin_and_breaks_ties_by_min_id(
    spark, configure, either_plan, tangle
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})
    origins, nearest = range(-60, -40), {}
    for origin in origins:
        for member, hops in compute_hop_distances(tangle, origin).items():
            nearest[member] = min(nearest.get(member, (hops, origin)), (hops, origin))
    result_df = compute_hops_from_items(
        create_df(spark, EDGE_SCHEMA, *tangle),
        create_df(spark, "item long", *zip(origins)),
    )
    assert max(nearest.values())[0] >= 3
    assert_rows_equal(
        result_df,
        [(member, *hops_and_origin) for member, hops_and_origin in nearest.items()],
    )


def test_long_chain_across_partitions_forms_one_component(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.files.minPartitionNum": 8,
            "spark.cupel.hotKeyRows": 100,
        }
    )
    members, edges = build_chain_graph(2000)
    assert_rows_equal(
        group_connected_members(create_df(spark, EDGE_SCHEMA, *edges)),
        [(member, DOUBLE_PRECISION_LIMIT) for member in members],
    )


def test_long_chain_with_hot_key_is_fully_traversed(spark, configure):
    configure({"spark.cupel.hotKeyRows": 1000})
    members, edges = build_chain_graph(300)
    hub_members = range(2000)
    edges_df = create_df(
        spark, EDGE_SCHEMA, *edges, *[(member, 1) for member in hub_members]
    )
    assert_rows_equal(
        compute_hops_from_items(edges_df, create_df(spark, "item long", (0,))),
        [(member, hops, 0) for hops, member in enumerate(members)]
        + [(m, 1, 0) for m in hub_members],
    )


def test_bfs_on_large_component_materializes_only_the_frontier(
    spark, configure, monkeypatch
):
    configure({"spark.cupel.hotKeyRows": 1000})
    members, edges = build_chain_graph(8)
    row_counts = []
    original_search = graph._search_by_joins

    def spy_on_search(component_edges, materialize):
        def materialize_and_count(df):
            row_counts.append((materialized_df := materialize(df)).count())
            return materialized_df

        return original_search(component_edges, materialize_and_count)

    monkeypatch.setattr(graph, "_search_by_joins", spy_on_search)
    edges_df = create_df(
        spark, EDGE_SCHEMA, *edges, *[(member, 8) for member in range(2000)]
    )
    expected = [(member, hops, 0) for hops, member in enumerate(members)]
    expected += [(member, 8, 0) for member in range(2000)]
    assert_rows_equal(
        compute_hops_from_items(edges_df, create_df(spark, "item long", (0,))), expected
    )
    assert row_counts == [1] * 16 + [2000]
