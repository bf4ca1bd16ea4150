"""Transform knowledge-base triples for countries and subdivisions into jurisdiction rows.

A *feed* has one row per subdivision: ``country``, ``code``, ``item``, ``label_en``, ``label_es``,
``local_id``, ``osmid_min`` and ``ldc`` (the dialling code). It is derived from triples or
read from downloaded files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    isnull,
    lit,
    lower,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    when,
)

from packhouse.functions.csv_text import Field, parse_records
from packhouse.functions.text import parse_as
from packhouse.operators.sheets import get_latest_downloads
from packhouse.rules import COUNTRY_LEVEL, SUBDIVISION_LEVEL
from packhouse.runtime import ScratchTable
from packhouse.skew import lookup, first_row_per_key, bloom_prefilter

# URI prefix of knowledge-base items, and the predicates that describe a place.
ENTITY_PREFIX = "http://kb.example/entity/"
CODE_PREDICATE = "P300"
COUNTRY_PREDICATE = "P17"
OSM_ID_PREDICATE = "P402"
DIALLING_CODE_PREDICATE = "P473"
CONTAINED_IN_PREDICATE = "P131"
LABEL_PREDICATE = "label"
_LANGUAGES = ("en", "es")

FEED_FILE_PATTERN = r"(?:^|/)wdquery-([^/]+)\.csv\z"
FEED_FIELDS = (
    Field("code"),
    Field("item"),
    Field("label_en"),
    Field("label_es"),
    Field("local_id"),
    Field("osmid_min", "bigint", "bad_osm_id"),
    Field("ldc"),
)

# Sort order for deduplicating candidates by osm_id; the first row is loaded.
_DEDUP_ORDER = (
    "isolabel_ext",
    "parent_abbrev",
    "wikidata_id",
    "name",
    "name_en",
    "jurisd_local_id",
    "ddd",
)


def get_predicate_objects(
    triples: DataFrame, predicate: str, output_col: str
) -> DataFrame:
    """Return the distinct ``subject`` and object (as ``output_col``) pairs for ``predicate``."""
    filtered = triples.filter(col("predicate") == predicate)
    return filtered.select("subject", col("object").alias(output_col)).distinct()


def get_min_object(triples: DataFrame, predicate: str, output_col: str) -> DataFrame:
    """Return the lexicographically smallest object per ``subject`` for ``predicate``."""
    filtered = triples.filter(col("predicate") == predicate)
    return filtered.groupBy("subject").agg(F.min("object").alias(output_col))


def extract_subdivisions_from_triples(
    triples: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build the feed of places in ``countries`` that have a code and English and Spanish labels.

    Multiple codes, labels or countries produce multiple rows. Optional fields are reduced to
    their lexicographic minimum before the joins, so they never cause fan-out.
    """
    # There is at most one local id predicate per country. Collecting them as literals enables
    # filter pushdown.
    local_props = [
        row.local_prop for row in countries.select("local_prop").dropna().collect()
    ]
    triples = _filter_coded_place_statements(
        triples,
        [COUNTRY_PREDICATE, OSM_ID_PREDICATE, DIALLING_CODE_PREDICATE, *local_props],
    )
    labels = {
        lang: get_predicate_objects(
            triples.filter(col("lang") == lang), LABEL_PREDICATE, f"label_{lang}"
        )
        for lang in _LANGUAGES
    }
    local_ids = (
        triples.filter(col("predicate").isin(local_props))
        .groupBy("subject", col("predicate").alias("local_prop"))
        .agg(F.min("object").alias("local_id"))
    )
    return (
        get_predicate_objects(triples, CODE_PREDICATE, "code")
        .join(_join_places_to_countries(triples, countries), "subject")
        .join(labels["en"], "subject")
        .join(labels["es"], "subject")
        .join(get_min_object(triples, OSM_ID_PREDICATE, "map_id"), "subject", "left")
        .join(
            get_min_object(triples, DIALLING_CODE_PREDICATE, "ldc"), "subject", "left"
        )
        .join(local_ids, ["subject", "local_prop"], "left")
        .select(
            "country",
            "code",
            concat(lit(ENTITY_PREFIX), "subject").alias("item"),
            "label_en",
            "label_es",
            "local_id",
            parse_as(col("map_id"), "bigint").alias("osmid_min"),
            "ldc",
        )
    )


def _filter_coded_place_statements(
    triples: DataFrame, predicates: list[str]
) -> DataFrame:
    """Materialize the code, label and ``predicates`` triples of places that have a code.

    Few subjects have a code, so the rest of the dump is filtered at the scan and never shuffled.
    """
    predicate = col("predicate")
    is_label = (predicate == LABEL_PREDICATE) & col("lang").isin(*_LANGUAGES)
    filtered = triples.filter(predicate.isin(CODE_PREDICATE, *predicates) | is_label)
    return ScratchTable(
        bloom_prefilter(
            filtered, triples.filter(predicate == CODE_PREDICATE), ["subject"]
        )
    ).rows


def read_subdivision_csv(downloads: DataFrame) -> DataFrame:
    """Parse the latest per-country CSV files into a feed with a ``status`` for each record."""
    files = downloads.withColumn(
        "country", regexp_extract("path", FEED_FILE_PATTERN, 1)
    )
    return parse_records(
        get_latest_downloads(files.filter("country != ''")), "body", FEED_FIELDS
    )


def attach_parent(feed: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Add the ``parent_id`` and ``jurisd_base_id`` of each row's country, null if it is unknown."""
    parents = jurisdictions.filter(col("admin_level") == COUNTRY_LEVEL).selectExpr(
        "abbrev AS country", "osm_id AS parent_id", "jurisd_base_id"
    )
    return lookup(
        feed, first_row_per_key(parents, ["country"], ["parent_id"]), "country"
    )


def validate_feed(feed: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Add the parent country, ``wikidata_id`` and a validation ``status`` to each feed row.

    Parse errors are preserved; other rows get ``bad_item``, ``unknown_country`` or ``ok``.
    """
    prefix = f"{ENTITY_PREFIX}Q"
    item_id = when(col("item").startswith(prefix), substr("item", lit(len(prefix) + 1)))
    parse_status = col("status") if "status" in feed.columns else lit("ok")
    return (
        attach_parent(feed, jurisdictions)
        .withColumn("wikidata_id", parse_as(item_id, "bigint"))
        .withColumn(
            "status",
            when(parse_status != "ok", parse_status)
            .when(isnull("wikidata_id"), "bad_item")
            .when(isnull("parent_id"), "unknown_country")
            .otherwise("ok"),
        )
    )


def normalize_subdivisions(
    validated_feed: DataFrame, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Map valid rows from ``validate_feed`` to the jurisdiction schema, ``keep`` columns first.

    A missing OSM id defaults to the negated ``wikidata_id``, and a missing local id to
    ``wikidata_id`` itself. A malformed local id or dialling code is treated as null, or fails
    the job if ``strict``.
    """

    def parse_number(text: Column, sql_type: str) -> Column:
        value = parse_as(text, sql_type)
        error = raise_error(concat(lit("not a number: "), text))
        return coalesce(value, when(text != "", error)) if strict else value

    abbrev = regexp_replace("code", "^[A-Z]{2}-", "")
    return validated_feed.filter("status = 'ok'").select(
        *keep,
        expr("coalesce(osmid_min, -wikidata_id) AS osm_id"),
        "jurisd_base_id",
        coalesce(parse_number(col("local_id"), "bigint"), "wikidata_id").alias(
            "jurisd_local_id"
        ),
        expr("coalesce(label_es, label_en) AS name"),
        col("country").alias("parent_abbrev"),
        abbrev.alias("abbrev"),
        "wikidata_id",
        lower(abbrev).alias("lexlabel"),
        col("code").alias("isolabel_ext"),
        parse_number(replace("ldc", lit("+")), "int").alias("ddd"),
        lit(SUBDIVISION_LEVEL).alias("admin_level"),
        "parent_id",
        col("label_en").alias("name_en"),
    )


def countries_to_jurisdictions(countries: DataFrame) -> DataFrame:
    """Convert the country list to top-level jurisdiction rows."""
    return countries.selectExpr(
        "osm_id",
        "jurisd_base_id",
        "abbrev",
        "abbrev AS isolabel_ext",
        "name",
        "name_en",
        "wikidata_id",
        f"{COUNTRY_LEVEL} AS admin_level",
        "bigint(NULL) AS parent_id",
    )


def get_new_jurisdictions(jurisdictions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row to append per new ``osm_id``, filling missing columns with null."""
    aligned = jurisdictions.limit(0).unionByName(candidates, allowMissingColumns=True)
    deduplicated = first_row_per_key(
        aligned.select(*jurisdictions.columns), ["osm_id"], _DEDUP_ORDER
    )
    return deduplicated.join(jurisdictions, "osm_id", "left_anti")


def preview_load(jurisdictions: DataFrame, candidates: DataFrame) -> DataFrame:
    """Summarize a dry run of loading ``candidates`` per country, for review before the load.

    Each candidate already exists, is new, or is dropped as a duplicate by ``osm_id``.
    ``n_label_clashes`` counts new rows that share a label with another existing or new
    jurisdiction; uploads under such a label would be attributed to only one of them.
    """
    new_rows = get_new_jurisdictions(jurisdictions, candidates)
    label_counts = jurisdictions.unionByName(new_rows).groupBy("isolabel_ext").count()
    new_counts = (
        lookup(new_rows, label_counts, "isolabel_ext")
        .groupBy("parent_abbrev")
        .agg(expr("count(*) AS n_new"), expr("count_if(count > 1) AS n_label_clashes"))
    )
    return (
        candidates.join(
            jurisdictions.selectExpr("osm_id", "true AS is_known"), "osm_id", "left"
        )
        .groupBy("parent_abbrev")
        .agg(count("*").alias("n_candidates"), count("is_known").alias("n_known"))
        .join(new_counts, "parent_abbrev", "left")
        .fillna(0)
        .selectExpr(
            "parent_abbrev AS country",
            "n_candidates",
            "n_known",
            "n_candidates - n_known - n_new AS n_repeated",
            "n_new",
            "n_label_clashes",
        )
    )


def subdivision_drift(jurisdictions: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored subdivision fields that match none of their item's rows in ``feed``."""
    fields = ["isolabel_ext", "name", "name_en", "osm_id"]
    stored_values = (
        jurisdictions.filter(col("admin_level") == SUBDIVISION_LEVEL)
        .selectExpr(
            "osm_id AS id",
            f"concat('{ENTITY_PREFIX}Q', wikidata_id) AS item",
            *[f"string({name}) AS {name}" for name in fields],
        )
        .unpivot(["id", "item"], fields, "field", "value")
    )
    item_id = substr("item", lit(len(ENTITY_PREFIX) + 2)).try_cast("decimal(20)")
    source_values = feed.select(
        "item",
        col("code").alias("isolabel_ext"),
        col("label_es").alias("name"),
        col("label_en").alias("name_en"),
        coalesce("osmid_min", -item_id).cast("string").alias("osm_id"),
    ).unpivot("item", fields, "field", "value")
    min_source_values = source_values.groupBy("item", "field").agg(
        F.min("value").alias("source_value")
    )
    unmatched = stored_values.join(
        source_values, ["item", "field", "value"], "left_anti"
    )
    return lookup(unmatched, min_source_values, ["item", "field"], "inner").selectExpr(
        "id AS osm_id", "field", "value AS stored_value", "source_value"
    )


def update_stale_names(jurisdictions: DataFrame, drift: DataFrame) -> DataFrame:
    """Return the rows with stale names per ``subdivision_drift``, with the names updated."""
    name_cols = ("name", "name_en")
    source_names = [
        F.max(when(col("field") == name, col("source_value"))).alias(name)
        for name in name_cols
    ]
    updates = (
        drift.filter(col("field").isin(*name_cols))
        .groupBy("osm_id")
        .agg(struct(*source_names).alias("now"))
    )
    updated_cols = {name: coalesce(f"now.{name}", name) for name in name_cols}
    return jurisdictions.join(updates, "osm_id").withColumns(updated_cols).drop("now")


def find_dropped_subdivision_items(
    triples: DataFrame, countries: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Return places with a code that a load from ``triples`` drops, with a flag per requirement."""
    country_status = attach_parent(
        _select_country_items(countries), jurisdictions
    ).selectExpr(
        f"'{COUNTRY_PREDICATE}' AS predicate",
        "country_item AS object",
        "parent_id IS NOT NULL AS is_loaded",
    )
    return (
        lookup(
            triples.filter(
                col("predicate").isin(
                    CODE_PREDICATE, COUNTRY_PREDICATE, LABEL_PREDICATE
                )
            ),
            country_status,
            ["predicate", "object"],
        )
        .groupBy("subject")
        .agg(
            expr(f"min(object) FILTER (WHERE predicate = '{CODE_PREDICATE}') AS code"),
            expr("bool_or(is_loaded IS NOT NULL) AS has_country"),
            expr("bool_or(is_loaded IS TRUE) AS country_loaded"),
            expr(
                f"bool_or(predicate = '{LABEL_PREDICATE}' AND lang <=> 'en') AS has_en"
            ),
            expr(
                f"bool_or(predicate = '{LABEL_PREDICATE}' AND lang <=> 'es') AS has_es"
            ),
        )
        .filter("code IS NOT NULL AND NOT (country_loaded AND has_en AND has_es)")
    )


def _select_country_items(countries: DataFrame) -> DataFrame:
    return countries.selectExpr(
        "abbrev AS country", "concat('Q', wikidata_id) AS country_item", "local_prop"
    )


def _join_places_to_countries(triples: DataFrame, countries: DataFrame) -> DataFrame:
    places = get_predicate_objects(triples, COUNTRY_PREDICATE, "country_item")
    return places.join(_select_country_items(countries), "country_item").drop(
        "country_item"
    )
