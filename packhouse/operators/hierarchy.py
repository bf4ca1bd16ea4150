"""Queries on the jurisdiction hierarchy, in which ``parent_id`` references an ``osm_id``.

The hierarchy is not assumed to be a tree or to have a maximum depth.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    posexplode,
    struct,
    when,
)

from packhouse.operators import graph
from packhouse.operators.subdivisions import (
    CODE_PREDICATE,
    CONTAINED_IN_PREDICATE,
    get_predicate_objects,
)
from packhouse.rules import COUNTRY_LEVEL, MUNICIPALITY_LEVEL, PARCELS_CONTENT_TYPE
from packhouse.runtime import materialize
from packhouse.skew import lookup

# Statuses of countries whose data is being collected.
ACTIVE_STATUSES = ("ACTIVE", "PREPARING")

# Data quality checks on a jurisdiction's own fields and its consistency with its parent.
_ROW_CHECKS = {
    "no_level": "admin_level IS NULL",
    "no_label": "isolabel_ext IS NULL",
    "no_parent": f"parent_id IS NULL AND NOT admin_level <=> {COUNTRY_LEVEL}",
    "unknown_parent": "parent_id IS NOT NULL AND parent IS NULL",
    "level_order": "admin_level <= parent.admin_level",
    "country_differs": "jurisd_base_id != parent.jurisd_base_id",
}
_UNIQUENESS_CHECKS = {"label_repeated": "isolabel_ext", "item_repeated": "wikidata_id"}


def filter_active_countries(countries: DataFrame) -> DataFrame:
    """Return the countries that are active or being prepared."""
    return countries.filter(col("status_dataset").isin(*ACTIVE_STATUSES))


def jurisdiction_subtree(
    jurisdictions: DataFrame, countries: DataFrame | Iterable[str]
) -> DataFrame:
    """Return ``countries`` (codes or a DataFrame with ``abbrev``) and all their descendants."""
    if not isinstance(countries, DataFrame):
        codes = [(code,) for code in countries]
        countries = jurisdictions.sparkSession.createDataFrame(codes, "abbrev string")
    selected = countries.selectExpr("abbrev", "true AS is_chosen").distinct()
    nodes = _to_graph_nodes(
        lookup(jurisdictions, selected, "abbrev"),
        f"is_chosen AND admin_level = {COUNTRY_LEVEL}",
    )
    subtree_ids = (
        graph.find_nearest_target_ancestor(nodes)
        .filter("goal IS NOT NULL")
        .selectExpr("id AS osm_id")
    )
    return jurisdictions.join(subtree_ids, "osm_id", "left_semi").select(
        "isolabel_ext",
        "osm_id",
        "abbrev",
        "name",
        "name_en",
        "parent_id",
        "lexlabel",
        "wikidata_id",
        "jurisd_base_id",
        "jurisd_local_id",
        "admin_level",
    )


def jurisdiction_lineage(jurisdictions: DataFrame) -> DataFrame:
    """Return each jurisdiction's country, depth and ancestors, or a cycle or orphan status."""
    nodes = _to_graph_nodes(jurisdictions, f"admin_level = {COUNTRY_LEVEL}")
    return graph.find_nearest_target_ancestor(nodes, with_path=True).selectExpr(
        "id AS osm_id",
        """CASE WHEN goal IS NOT NULL THEN 'rooted'
                WHEN is_endless THEN 'cycle'
                ELSE 'orphan' END AS status""",
        "goal AS country_osm_id",
        "hops AS depth",
        "reverse(path) AS lineage",
    )


def audit_jurisdictions(jurisdictions: DataFrame) -> DataFrame:
    """Return one row per jurisdiction and ``problem`` with its ids, label, level or links."""
    parents = jurisdictions.selectExpr(
        "osm_id AS parent_id", "struct(admin_level, jurisd_base_id) AS parent"
    )
    problems = [
        when(expr(condition), problem) for problem, condition in _ROW_CHECKS.items()
    ]
    violations = [
        lookup(jurisdictions, parents, "parent_id").select(
            "osm_id", explode(array_compact(array(*problems))).alias("problem")
        ),
        graph.find_cycle_members(_to_graph_nodes(jurisdictions)).select(
            "id", lit("cycle")
        ),
    ]
    for problem, column in _UNIQUENESS_CHECKS.items():
        duplicate_keys = jurisdictions.groupBy(column).count().filter("count > 1")
        duplicate_rows = lookup(jurisdictions, duplicate_keys, column, "left_semi")
        violations.append(duplicate_rows.select("osm_id", lit(problem)))
    return reduce(DataFrame.union, violations)


def coverage_rollup(jurisdictions: DataFrame, origins: DataFrame) -> DataFrame:
    """Roll up valid origins, their bytes and packs, and covered municipalities to all ancestors.

    Origins are pre-aggregated to one row per jurisdiction before the rollup.
    """
    valid_origins = origins.filter("is_valid").withColumnRenamed(
        "jurisd_osm_id", "osm_id"
    )
    direct_totals = valid_origins.groupBy("osm_id").agg(
        count("*").alias("n_own"), F.sum("fmeta.size").alias("size")
    )
    paths = graph.find_ancestors(_to_graph_nodes(jurisdictions)).withColumnRenamed(
        "id", "osm_id"
    )
    is_municipality = col("admin_level") == MUNICIPALITY_LEVEL
    totals = (
        paths.join(jurisdictions.select("osm_id", "admin_level"), "osm_id")
        .join(direct_totals, "osm_id", "left")
        .select(
            "admin_level", "n_own", "size", posexplode("path").alias("hops", "osm_id")
        )
        .groupBy("osm_id")
        .agg(
            F.sum(when(col("hops") == 0, col("n_own"))).alias("n_own"),
            F.sum("n_own").alias("n_origins"),
            F.sum("size").alias("n_bytes"),
            count_if(is_municipality).alias("n_towns"),
            count_if(is_municipality & isnotnull("n_own")).alias("n_towns_covered"),
        )
    )
    pack_counts = (
        lookup(
            valid_origins.select("osm_id", "pack_id").distinct(),
            paths,
            "osm_id",
            "inner",
        )
        .select("pack_id", explode("path").alias("osm_id"))
        .groupBy("osm_id")
        .agg(count_distinct("pack_id").alias("n_packs"))
    )
    metric_cols = [
        "n_own",
        "n_origins",
        "n_bytes",
        "n_packs",
        "n_towns",
        "n_towns_covered",
    ]
    return (
        totals.join(pack_counts, "osm_id", "left")
        .select("osm_id", *metric_cols)
        .fillna(0, metric_cols)
    )


def find_nearest_parcel_source(
    jurisdictions: DataFrame, origins: DataFrame
) -> DataFrame:
    """Return each municipality's latest parcel origin, or that of the nearest ancestor with one."""
    sources = (
        origins.filter(col("is_valid") & (col("ctype") == PARCELS_CONTENT_TYPE))
        .groupBy(col("jurisd_osm_id").alias("osm_id"))
        .agg(F.max("id").alias("origin_id"))
    )
    nodes = _to_graph_nodes(
        jurisdictions.join(sources, "osm_id", "left"), "origin_id IS NOT NULL"
    )
    municipalities = jurisdictions.filter(col("admin_level") == MUNICIPALITY_LEVEL)
    nearest = graph.find_nearest_target_ancestor(nodes).selectExpr(
        "id AS osm_id", "goal AS source_osm_id", "hops"
    )
    return lookup(
        nearest.join(municipalities, "osm_id", "left_semi"),
        sources.withColumnRenamed("osm_id", "source_osm_id"),
        "source_osm_id",
    ).select("osm_id", "source_osm_id", "hops", "origin_id")


def resolve_statement_containment(statements: DataFrame) -> DataFrame:
    """Map each uncoded item with a containment statement to its nearest coded subdivision.

    Most items have exactly one parent. Pointer jumping collapses these chains up to an *anchor*:
    an item with a code or multiple parents. The graph search then runs only between anchors.
    """
    container = when(col("predicate") == CONTAINED_IN_PREDICATE, col("object"))
    items = materialize(
        statements.filter(col("predicate").isin(CODE_PREDICATE, CONTAINED_IN_PREDICATE))
        .groupBy(col("subject").alias("id"))
        .agg(
            F.min(when(col("predicate") == CODE_PREDICATE, col("object"))).alias(
                "code"
            ),
            F.min(container).alias("parent"),
            (F.min(container) != F.max(container)).alias("is_fork"),
        )
    )
    coded = items.filter("code IS NOT NULL").selectExpr("id AS goal", "code")
    anchors = graph.find_nearest_target_ancestor(
        items.withColumn("is_goal", expr("code IS NOT NULL OR is_fork"))
    )

    multi_parent = items.filter("is_fork AND code IS NULL").selectExpr("id AS subject")
    parent_edges = get_predicate_objects(statements, CONTAINED_IN_PREDICATE, "id").join(
        multi_parent, "subject", "left_semi"
    )
    parent_anchors = lookup(
        parent_edges, anchors.filter("goal IS NOT NULL"), "id", "inner"
    )
    edges = lookup(parent_anchors, coded, "goal").selectExpr(
        "subject AS source",
        "goal AS target",
        "hops + 1 AS hops",
        "code IS NOT NULL AS is_goal",
    )
    nearest = graph.find_nearest_targets(edges)
    anchor_subdivisions = (
        lookup(nearest, coded, "goal", "inner")
        .unionByName(coded.selectExpr("*", "goal AS source", "0 AS hops"))
        .groupBy("source")
        .agg(
            F.min(struct("code", "goal")).alias("first"),
            F.min("hops").alias("further"),
            count("*").alias("n_nearest"),
        )
        .withColumnRenamed("source", "goal")
    )
    uncoded = anchors.join(items.filter("code IS NULL"), "id", "left_semi")
    return lookup(uncoded, anchor_subdivisions, "goal").selectExpr(
        "id AS subject",
        "first.goal AS subdivision",
        "first.code",
        "hops + further AS hops",
        "coalesce(n_nearest, 0) AS n_nearest",
    )


def _to_graph_nodes(
    jurisdictions: DataFrame, target_condition: str = "false"
) -> DataFrame:
    return jurisdictions.selectExpr(
        "osm_id AS id", "parent_id AS parent", f"({target_condition}) AS is_goal"
    )
