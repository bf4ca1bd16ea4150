"""Traversals and connected components for graphs of any size and depth, including cyclic ones.

Each algorithm iterates over a few joins, materializing the result and releasing the previous
iteration. Pointer jumping doubles the distance covered per iteration and component contraction
shrinks the graph by a constant factor, so long chains need few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from packhouse.runtime import ScratchTable, empty_dataframe
from packhouse.skew import lookup, bloom_prefilter


def find_nearest_target_ancestor(
    nodes: DataFrame, with_path: bool = False
) -> DataFrame:
    """Find each node's nearest ancestor with ``is_goal`` set, including the node itself.

    ``nodes`` has one row per ``id``, linked by ``parent``. The result has ``id``, ``goal`` and
    ``hops``; the last two are null if no target is reached. ``is_endless`` marks traversals that
    enter a cycle rather than end at a null or unknown parent. With ``with_path``, ``path`` lists
    the ids from the node to its target.
    """
    prev_active_count = None
    for traversals, active_count in _iter_pointer_jumps(nodes, with_path):
        # Every terminating path contains a shorter one, so if none terminates in an iteration,
        # none will later.
        if active_count in (0, prev_active_count):
            break
        prev_active_count = active_count
    result_cols = ["hops", "path"] if with_path else ["hops"]
    return traversals.selectExpr(
        "id",
        "goal",
        "next IS NOT NULL AS is_endless",
        *[f"if(goal IS NULL, NULL, {name}) AS {name}" for name in result_cols],
    )


def find_ancestors(nodes: DataFrame) -> DataFrame:
    """Return each ``id`` with a ``path`` of the node and its ancestors, without duplicates."""
    active_condition = "next IS NOT NULL AND NOT array_contains(path, next)"
    iterations = _iter_pointer_jumps(
        nodes.withColumn("is_goal", lit(False)), True, active_condition
    )
    return next(
        traversals for traversals, active_count in iterations if active_count == 0
    ).select("id", "path")


def _iter_pointer_jumps(
    nodes: DataFrame, with_path: bool, active_condition: str = "next IS NOT NULL"
) -> Iterator[tuple[DataFrame, int]]:
    """Yield the traversals and the count matching ``active_condition`` after each iteration.

    Each iteration extends a node's traversal with that of its ``next`` node.
    """
    traversals = nodes.selectExpr(
        "id",
        "if(is_goal, NULL, parent) AS next",
        "if(is_goal, id, NULL) AS goal",
        "if(is_goal, 0, 1) AS hops",
        *(["array(id) AS path"] if with_path else []),
    )
    write = ScratchTable
    while True:
        successors = traversals.selectExpr("id AS next", "struct(*) AS ahead")
        extended = lookup(
            traversals.filter("next IS NOT NULL"), successors, "next"
        ).selectExpr(
            "id",
            "ahead.next",
            "ahead.goal",
            "hops + ahead.hops AS hops",
            *(
                ["coalesce(array_union(path, ahead.path), path) AS path"]
                if with_path
                else []
            ),
        )
        checkpoint = write(
            traversals.filter("next IS NULL").unionByName(extended), active_condition
        )
        traversals = checkpoint.rows
        write = checkpoint.replaced_by
        yield traversals, checkpoint.count


def find_cycle_members(nodes: DataFrame) -> DataFrame:
    """Return the ``id`` of each node that is part of a cycle of ``parent`` links.

    Each iteration doubles the jump distance and prunes nodes with no incoming pointer or a
    dangling outgoing one. Once nothing is pruned, the pointers form a permutation of the
    remaining nodes, which are exactly the cycle members.
    """
    pointers = nodes.selectExpr("id", "parent AS next")
    prev_count = None
    write = ScratchTable
    while True:
        referenced = pointers.join(
            pointers.selectExpr("next AS id").distinct(), "id", "left_semi"
        )
        doubled = lookup(
            referenced,
            pointers.selectExpr("id AS next", "next AS beyond"),
            "next",
            "inner",
        )
        remaining = write(doubled.selectExpr("id", "beyond AS next"))
        if remaining.count in (0, prev_count):
            return remaining.rows.select("id")
        pointers = remaining.rows
        prev_count = remaining.count
        write = remaining.replaced_by


def find_nearest_targets(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``goal`` and ``hops`` for each source's nearest targets, including ties.

    ``edges`` has ``source``, ``target``, their distance in ``hops``, and an ``is_goal`` flag for
    the target. Distances propagate backwards along the edges until no source is updated.
    Each iteration writes only its delta.
    """
    graph = ScratchTable(edges)
    intermediate_edges = graph.rows.filter("NOT is_goal").selectExpr(
        "source", "target", "hops AS step"
    )
    direct_paths = graph.rows.filter("is_goal").selectExpr(
        "source", "target AS goal", "hops"
    )
    deltas = [ScratchTable(direct_paths)]
    while True:
        frontier = deltas[-1].rows
        known_paths = edges.sparkSession.read.schema(frontier.schema).parquet(
            *[d.folder for d in deltas]
        )
        if not deltas[-1].count:
            graph.release()
            return _keep_shortest_paths(known_paths)
        frontier_paths = _keep_shortest_paths(frontier).withColumnRenamed(
            "source", "target"
        )
        candidates = lookup(
            intermediate_edges, frontier_paths, "target", "inner"
        ).selectExpr("source", "goal", "hops + step AS hops")
        existing = bloom_prefilter(known_paths, candidates, ["source"]).toDF(
            "holder", "held_goal", "held_hops"
        )
        is_redundant = "holder = source AND (held_hops < hops OR held_hops = hops AND held_goal = goal)"
        deltas.append(
            ScratchTable(
                candidates.join(existing, expr(is_redundant), "left_anti").distinct()
            )
        )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    min_hops = paths.groupBy("source").agg(F.min("hops").alias("hops"))
    shortest = lookup(paths, min_hops, ["source", "hops"], "left_semi")
    return shortest.select("source", "goal", "hops").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id`` and ``component``, a representative id, for each node linked to another.

    ``edges`` has the endpoints ``a`` and ``b``. Each iteration rehashes the ids and contracts every
    node into the lowest-hashed node of its neighbourhood (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020), until no edges remain. A high-degree node
    costs only a partial aggregate.
    """
    remaining = ScratchTable(_normalize_edges(edges))
    mappings = []
    while remaining.count:
        hash_expr = f"xxhash64(neighbour, {len(mappings)})"
        mapping = ScratchTable(
            remaining.rows.selectExpr(
                "stack(4, a, b, b, a, a, a, b, b) AS (id, neighbour)"
            )
            .groupBy("id")
            .agg(expr(f"min_by(neighbour, {hash_expr}) AS component"))
        ).rows
        mappings.append(mapping)
        edges = remaining.rows
        for endpoint in ("a", "b"):
            relabeled = lookup(
                edges, mapping.toDF(endpoint, "moved_to"), endpoint, "inner"
            )
            edges = relabeled.drop(endpoint).withColumnRenamed("moved_to", endpoint)
        remaining = remaining.replaced_by(_normalize_edges(edges))

    components = empty_dataframe(edges.sparkSession, remaining.rows.schema).toDF(
        "id", "component"
    )
    for mapping in reversed(mappings):
        components = lookup(
            mapping, components.toDF("component", "final"), "component"
        ).selectExpr("id", "coalesce(final, component) AS component")
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
