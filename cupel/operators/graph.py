"""Connected components and hop distances for members linked by shared items.

The input is a bipartite edge list of ``member`` and ``item`` IDs, such as customers and the cards
they used. High-degree items are never expanded into all pairs of their members.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, min_by

from cupel.operators.joins import lookup_join, union_by_name, semi_join
from cupel.session import runs_on_executors
from cupel.settings import HOT_KEY_ROWS
from cupel.sources.scratch import materialize, temporary_tables


def group_connected_members(ties: DataFrame) -> DataFrame:
    """Assign each ``member`` a ``group``: the lowest member ID in its connected component.

    ``ties`` is read more than once and must not contain nulls.
    """
    components_df = find_connected_components(_build_star_edges(ties)).toDF(
        "member", "group"
    )
    members_df = lookup_join(
        ties.select("member").distinct(), components_df, ["member"]
    )
    return members_df.select("member", coalesce("group", "member").alias("group"))


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of edges (``a``, ``b``) with the lowest node ID in its ``component``."""
    roots_df = _find_roots(edges_df)
    component_ids_df = roots_df.groupBy("root").agg(F.min("node").alias("component"))
    return lookup_join(roots_df, component_ids_df, ["root"], "inner").drop("root")


def _build_star_edges(ties: DataFrame) -> DataFrame:
    """Build edges from each item's members to its lowest member ID, preserving connectivity."""
    hubs_df = ties.groupBy("item").agg(
        F.min("member").alias("hub"), F.max("member").alias("other")
    )
    shared_df = lookup_join(ties, hubs_df.where("hub != other"), ["item"], "inner")
    return (
        shared_df.where("member != hub")
        .selectExpr("hub AS a", "member AS b")
        .distinct()
    )


def _find_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to a ``root`` that represents its connected component.

    Each iteration contracts the nodes that are connected within a partition, then keeps only the
    edges between different contracted nodes. Nodes are ranked by a new hash each time, so even a
    long chain spread across partitions shrinks by a constant factor per iteration, until the
    remaining edges fit in one task.
    """
    with temporary_tables() as store:
        edges_df, root_mappings = store(edges_df), []
        for iteration in count():
            # Use few partitions, since a task with more edges can contract more nodes.
            num_partitions = (
                edges_df.count() // HOT_KEY_ROWS.value(edges_df.sparkSession) + 1
            )
            find_local_roots = partial(_find_partition_roots, iteration)
            local_roots_df = edges_df.coalesce(num_partitions).mapInPandas(
                find_local_roots, "node long, root long, rank long"
            )
            if num_partitions == 1:
                break
            root_mappings.append(
                store(
                    local_roots_df.groupBy("node").agg(
                        min_by("root", "rank").alias("root")
                    )
                )
            )
            for endpoint in ("a", "b"):
                edges_df = lookup_join(
                    edges_df,
                    root_mappings[-1].toDF(endpoint, f"root_{endpoint}"),
                    [endpoint],
                    "inner",
                )
            cross_edges_df = edges_df.where("root_a != root_b")
            endpoint_exprs = (
                "least(root_a, root_b) AS a",
                "greatest(root_a, root_b) AS b",
            )
            edges_df = store(cross_edges_df.selectExpr(*endpoint_exprs).distinct())

        roots_df = local_roots_df.drop("rank")
        for mapping_df in reversed(root_mappings):
            resolved_df = lookup_join(
                mapping_df, roots_df.toDF("root", "final"), ["root"]
            )
            roots_df = resolved_df.select(
                "node", coalesce("final", "root").alias("root")
            )
        return materialize(roots_df)


@runs_on_executors
def _find_partition_roots(
    salt: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Find the connected components in one partition, each rooted at its lowest-ranked node."""
    edges = np.concatenate(
        [np.empty((0, 2), "int64"), *[batch.to_numpy() for batch in batches]]
    )
    hashes = pd.util.hash_array(
        pd.util.hash_array(edges.ravel()) + np.uint64(salt)
    ).view("int64")
    ranks, first_index, inverse_index = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes, (a, b) = edges.ravel()[first_index], inverse_index.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "root": nodes[root], "rank": ranks[root]})


def compute_hops_from_items(ties: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return ``hops`` and the nearest ``origin`` for each ``member`` reachable from origin items.

    Members of an origin item are at 0 hops; each shared item on the path adds one. Among
    equidistant origins, the lowest ID is chosen. ``ties`` is read more than once and must not
    contain nulls or duplicates.

    Small components are searched in parallel, each within one task, so a long chain does not cost
    a Spark job per hop. Larger components are searched with joins, one hop at a time, until the
    unvisited part is small. Their edges are materialized once, and each hop writes only the members
    and items that it reaches.
    """
    origin_edges_df = semi_join(ties, origins_df, ["item"])
    seeds_df = origin_edges_df.groupBy("member").agg(
        lit(0).alias("hops"), F.min("item").alias("origin")
    )

    shared_items_df = ties.groupBy("item").count().where("count > 1")
    shared_edges_df = lookup_join(ties, shared_items_df, ["item"], "semi")
    members_df = _find_roots(_build_star_edges(ties)).toDF("member", "root")
    is_large = col("ties") > HOT_KEY_ROWS.value(ties.sparkSession)
    with temporary_tables() as store:
        members_df = members_df.join(seeds_df.drop("hops"), "member", "left")
        # Only the edges of seed members have a non-null origin.
        shared_edges_df = store(
            lookup_join(shared_edges_df, members_df, ["member"], "inner")
        )
        components_df = shared_edges_df.groupBy("root").agg(
            expr("count(*) ties"), expr("count(origin) n")
        )
        small_df, large_df = (
            components_df.where((col("n") > 0) & size_filter)
            for size_filter in (~is_large, is_large)
        )
        results = [
            seeds_df,
            _run_partitioned_bfs(
                lookup_join(shared_edges_df, small_df, ["root"], "semi"), 1
            ),
        ]
        if not large_df.isEmpty():
            results += _search_by_joins(
                store(lookup_join(shared_edges_df, large_df, ["root"], "semi")), store
            )
        return materialize(union_by_name(*results))


def _search_by_joins(
    ties: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Run a join-based BFS, switching to a per-partition BFS once few enough edges remain.

    A member's neighbours were visited at most one hop earlier, so only the previous hop's members
    and items need to be excluded from the next.
    """

    def get_nearest_origin(edges_df: DataFrame, group_col: str) -> DataFrame:
        return edges_df.groupBy(group_col).agg(
            F.min("origin").alias("origin"), F.count("*").alias("ties")
        )

    all_edges_df = ties.drop("origin")
    seeds_df = get_nearest_origin(ties.where("origin IS NOT NULL"), "member")
    frontier_df = store(seeds_df.withColumn("hops", lit(0)))
    items_df = ties.select("item").limit(0)
    unvisited_edge_count = ties.count()
    visited_files = []
    for hops in count(1):
        (frontier_edge_count,) = frontier_df.agg(F.sum("ties")).first()
        unvisited_edge_count -= frontier_edge_count or 0
        visited_files += frontier_df.inputFiles()
        item_origins_df = get_nearest_origin(
            lookup_join(all_edges_df, frontier_df, ["member"], "inner"), "item"
        )
        if not frontier_edge_count or unvisited_edge_count <= HOT_KEY_ROWS.value(
            ties.sparkSession
        ):
            break
        items_df = store(item_origins_df.join(items_df, "item", "anti"))
        members_df = get_nearest_origin(
            lookup_join(all_edges_df, items_df, ["item"], "inner"), "member"
        )
        frontier_df = store(
            members_df.join(frontier_df, "member", "anti").withColumn("hops", lit(hops))
        )

    # Read the files of all hops in one scan; a union would add a plan branch per hop.
    visited_df = (
        ties.sparkSession.read.schema(frontier_df.schema)
        .parquet(*visited_files)
        .drop("ties")
    )
    results = [visited_df.where("hops > 0")]
    if frontier_edge_count and unvisited_edge_count:
        unvisited_df = lookup_join(all_edges_df, visited_df, ["member"], "anti")
        seed_edges_df = lookup_join(unvisited_df, item_origins_df, ["item"], "inner")
        results.append(
            _run_partitioned_bfs(union_by_name(unvisited_df, seed_edges_df), hops)
        )
    return results


def _run_partitioned_bfs(ties: DataFrame, first_hop: int) -> DataFrame:
    # Fill null origins so that pandas does not convert the IDs to floats.
    origin_exprs = ("origin IS NOT NULL AS starts", "nvl(origin, 0) AS origin")
    return (
        ties.repartition("root")
        .sortWithinPartitions("root")
        .selectExpr("root", "member", "item", *origin_exprs)
        .mapInPandas(
            partial(_bfs_partition, first_hop), "member long, hops int, origin long"
        )
    )


@runs_on_executors
def _bfs_partition(
    first_hop: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Run a breadth-first search over multiple components at once."""
    for edges in _rebatch_by_root(batches):
        frontier = edges[edges.starts]
        unvisited = edges.loc[~edges.starts, ["member", "item"]]
        for hops in count(first_hop):
            item_origins = frontier.groupby("item", as_index=False).origin.min()
            reached = (
                unvisited.merge(item_origins)
                .groupby("member", as_index=False)
                .origin.min()
            )
            if reached.empty:
                break
            yield reached.assign(hops=np.int32(hops))
            frontier = unvisited.merge(reached)
            unvisited = unvisited[~unvisited.member.isin(reached.member)]


def _rebatch_by_root(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rebatch input sorted by ``root`` so that no component is split across batches."""
    carryover = None
    for batch in batches:
        rows = pd.concat([carryover, batch], ignore_index=True)
        in_last_component = rows.root == rows.root.iloc[-1]
        yield rows[~in_last_component]
        carryover = rows[in_last_component]
    if carryover is not None:
        yield carryover
