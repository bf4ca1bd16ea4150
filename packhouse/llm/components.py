"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). Adjacency lists are never
collected: each step aggregates a minimum per node and joins it back, so the edges of a high-degree
node are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, least

from packhouse.runtime import ScratchTable
from packhouse.skew import lookup


def star_components(pairs: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to its ``component_id``, the smallest id in its component.

    ``pairs`` is an undirected edge list with two id columns and may contain duplicates. The
    smallest id of a component gets no output row. Self-loops and edges with a null id are ignored.
    """
    id_cols = pairs.columns
    oriented_edges = pairs.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("other")
    )
    edges = ScratchTable(oriented_edges.filter("node != other").distinct())
    while edges.count and not _is_star_forest(edges.rows):
        edges = edges.replaced_by(_large_star(edges.rows))
        edges = edges.replaced_by(_small_star(edges.rows))
    return edges.rows.toDF("doc_id", "component_id")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("centre")).agg(
        F.min("other").alias("smallest")
    )
    joined = lookup(edges.toDF("node", "centre"), min_neighbours, "centre")
    return joined.select(
        "node", coalesce("smallest", "centre").alias("other")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("smallest"))
    return (
        lookup(edges, min_neighbours, "node", "inner")
        .select(expr("IF(other = smallest, node, other)"), "smallest")
        .toDF("node", "other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (id, is_larger)"
    )
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("n"), F.max("is_larger").alias("is_larger")
    )
    return degrees.filter("is_larger AND n > 1").count() == 0
