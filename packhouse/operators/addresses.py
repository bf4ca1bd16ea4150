"""Build a deduplicated address list per jurisdiction from donated address and parcel data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    expr,
    inline,
    lower,
    regexp_replace,
    struct,
    trim,
)

from packhouse.functions.geometry import polygon_measures
from packhouse.skew import lookup

# Placeholder used for addresses without a house number.
NO_HOUSE_NUMBER = "s/n"

_ADDRESS_KEY = ["jurisd_osm_id", "street", "house_number"]


def address_register(
    points: DataFrame, parcels: DataFrame, origins: DataFrame
) -> DataFrame:
    """Return one row per jurisdiction, street and house number, ignoring case and extra spaces.

    ``n_origins`` counts the origins that contain the address. Position and source come from the
    best candidate: the most recently surveyed point or, if there are no points, the bounding box
    centre of the latest parcel with valid geometry.
    """
    survey_points = points.filter("x IS NOT NULL AND y IS NOT NULL").selectExpr(
        "*", "'point' AS source", "record_no AS number"
    )
    parcel_bounds = parcels.select(
        "*", inline(array(polygon_measures("geom").dropFields("area")))
    )
    parcel_centres = parcel_bounds.filter("n_vertices IS NOT NULL").selectExpr(
        "origin_id",
        "street",
        "num AS house_number",
        "(min_x + max_x) / 2 AS x",
        "(min_y + max_y) / 2 AS y",
        "'parcel' AS source",
        "gid AS number",
    )
    candidates = (
        survey_points.unionByName(parcel_centres, allowMissingColumns=True)
        .withColumns(
            {name: _normalize_text(name) for name in ("street", "house_number")}
        )
        .filter((col("street") != "") & ~col("house_number").isin("", NO_HOUSE_NUMBER))
    )
    origin_jurisdictions = origins.filter("jurisd_osm_id IS NOT NULL").selectExpr(
        "id AS origin_id", "jurisd_osm_id"
    )
    rank = struct(expr("source = 'point'"), "surveyed", "origin_id", "number", "x", "y")
    candidate = struct(rank.alias("rank"), "source", "origin_id", "x", "y", "postcode")
    return (
        lookup(candidates, origin_jurisdictions, "origin_id", "inner")
        .groupBy(*_ADDRESS_KEY)
        .agg(
            count_distinct("origin_id").alias("n_origins"),
            F.max(candidate).alias("best"),
        )
        .select(*_ADDRESS_KEY, "n_origins", "best.*")
        .drop("rank")
    )


def _normalize_text(col_name: str) -> Column:
    return regexp_replace(trim(lower(col_name)), "  +", " ")
