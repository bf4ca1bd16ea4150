"""Reports on archive contents, donor contributions and growth."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    grouping_id,
    lead,
    lit,
    months_between,
    row_number,
    struct,
    zeroifnull,
)

from packhouse.functions.times import utc_month
from packhouse.operators.registry import get_registered_hashes
from packhouse.runtime import materialize
from packhouse.skew import (
    lead_measure,
    lookup,
    apply_ordered_window,
    position,
    lag_measure,
    running_sum,
)

_TOTAL_BYTES_SQL = "coalesce(sum(fmeta.size), 0) AS n_bytes"


def with_country(df: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Add ``jurisd_base_id``, the country of each row's ``jurisd_osm_id``; null if unknown."""
    countries = jurisdictions.selectExpr("osm_id AS jurisd_osm_id", "jurisd_base_id")
    return lookup(df, countries, "jurisd_osm_id")


def summarize_registry(origins: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Aggregate origin counts and bytes overall, by country, by content type, and by both."""
    jurisdiction_totals = origins.groupBy("jurisd_osm_id", "ctype").agg(
        expr("count(*) AS n_origins"),
        expr("count_if(is_open AND is_valid) AS n_open_valid"),
        expr("count_if(is_open AND NOT is_valid) AS n_open_invalid"),
        expr(_TOTAL_BYTES_SQL),
    )
    metric_cols = ["n_origins", "n_open_valid", "n_open_invalid", "n_bytes"]
    level = get(
        lit(["country_ctype", "country", "ctype", "all"]), grouping_id().cast("int")
    )
    return (
        with_country(jurisdiction_totals, jurisdictions)
        .cube("jurisd_base_id", "ctype")
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in metric_cols])
        .select("level", "jurisd_base_id", "ctype", *metric_cols)
    )


def pack_delivery_status(
    donated_packs: DataFrame, packs: DataFrame, files: DataFrame, origins: DataFrame
) -> DataFrame:
    """Return each pack's delivery status, based on its donation record, folders, validated files
    and registered origins."""
    file_counts = files.groupBy(
        "pack_id", expr("if(is_valid, hash, NULL) AS hash")
    ).count()
    partial_counts = [
        donated_packs.selectExpr("pack_id", "1 AS n_donations"),
        packs.selectExpr("pack_id", "1 AS n_folders"),
        origins.selectExpr("pack_id", "1 AS n_origins").filter("pack_id IS NOT NULL"),
        lookup(file_counts, get_registered_hashes(origins), "hash").selectExpr(
            "pack_id",
            "count AS n_files",
            "if(hash IS NULL, 0, count) AS n_valid",
            "int(hash IS NOT NULL AND is_known IS NULL) AS n_waiting",
        ),
    ]
    metric_cols = ["n_folders", "n_files", "n_valid", "n_waiting", "n_origins"]
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            partial_counts,
        )
        .groupBy("pack_id")
        .agg(
            *[
                zeroifnull(F.sum(name)).alias(name)
                for name in (*metric_cols, "n_donations")
            ]
        )
        .selectExpr(
            "pack_id",
            *metric_cols,
            """CASE WHEN n_donations = 0 THEN 'unknown_pack'
                    WHEN n_waiting > 0 THEN 'waiting'
                    WHEN n_origins > 0 OR n_valid > 0 THEN 'archived'
                    WHEN n_files > 0 THEN 'refused'
                    WHEN n_folders > 0 THEN 'empty'
                    ELSE 'not_delivered' END AS status""",
        )
    )


def assign_file_versions(origins: DataFrame) -> DataFrame:
    """Assign version numbers by ascending id per jurisdiction, pack, content type and file name."""
    partition_cols = ["jurisd_osm_id", "pack_id", "ctype", "fname"]
    return apply_ordered_window(
        origins.select(*partition_cols, "id", "fmeta.size"),
        partition_cols,
        ["id"],
        fversion=position(),
        before=lag_measure(struct("id", "size")),
        next_id=lead_measure("id"),
    ).selectExpr(
        "id",
        "fversion",
        "before.id AS previous_id",
        "size - before.size AS size_change",
        "next_id IS NULL AS is_latest",
    )


def donor_contributions(
    donated_packs: DataFrame, origins: DataFrame, donors: DataFrame
) -> DataFrame:
    """Aggregate packs and valid origins per donor and rank donors by bytes; ties share a rank."""
    packs = donated_packs.filter("donor_id IS NOT NULL")
    pack_totals = packs.groupBy("donor_id").agg(
        count("*").alias("n_packs"), F.min("accepted_date").alias("first_accepted")
    )
    origin_totals = (
        origins.filter("is_valid")
        .groupBy("pack_id", "jurisd_osm_id")
        .agg(count("*").alias("n_origins"), expr(_TOTAL_BYTES_SQL))
        .join(packs, "pack_id")
        .groupBy("donor_id")
        .agg(
            F.sum("n_origins").alias("n_origins"),
            F.sum("n_bytes").alias("n_bytes"),
            count_distinct("jurisd_osm_id").alias("n_jurisdictions"),
        )
    )
    metric_cols = ["n_origins", "n_bytes", "n_jurisdictions"]
    totals = pack_totals.join(origin_totals, "donor_id", "left").fillna(0, metric_cols)

    tie_counts = (
        totals.groupBy("n_bytes").count().withColumn("falling", -col("n_bytes"))
    )
    ranks = apply_ordered_window(
        tie_counts, [], ["falling"], reached=running_sum("count")
    ).selectExpr("n_bytes", "reached - count + 1 AS byte_rank")
    enriched = totals.join(donors.select("donor_id", "legal_name"), "donor_id", "left")
    return lookup(enriched, ranks, "n_bytes").select(
        "donor_id", "legal_name", "n_packs", "first_accepted", *metric_cols, "byte_rank"
    )


def registry_growth(origins: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Return gap-filled monthly valid origin counts and bytes per country, with running totals."""
    jurisdiction_totals = (
        origins.filter("is_valid AND fmeta.modification IS NOT NULL")
        .groupBy("jurisd_osm_id", utc_month("fmeta.modification").alias("month"))
        .agg(count("*").alias("n_origins"), expr(_TOTAL_BYTES_SQL))
    )
    # From here on there is one row per country and month, regardless of registry size.
    monthly = materialize(
        with_country(jurisdiction_totals, jurisdictions)
        .filter("jurisd_base_id IS NOT NULL")
        .groupBy("jurisd_base_id", "month")
        .agg(F.sum("n_origins").alias("n_origins"), F.sum("n_bytes").alias("n_bytes"))
    )
    country_window = Window.partitionBy("jurisd_base_id").orderBy("month")
    running_totals = monthly.withColumns(
        {
            "total_origins": F.sum("n_origins").over(country_window),
            "total_bytes": F.sum("n_bytes").over(country_window),
            "quiet_until": add_months(lead("month").over(country_window), -1),
        }
    )
    # Forward-fill each month's running totals into the empty months that follow it.
    fill_end_month = coalesce("quiet_until", monthly.select(F.max("month")).scalar())
    return (
        running_totals.withColumn(
            "n_empty", months_between(fill_end_month, "month").cast("int")
        )
        .selectExpr("*", "explode(sequence(0, n_empty)) AS pos")
        .selectExpr(
            "jurisd_base_id",
            "add_months(month, pos) AS month",
            "if(pos = 0, n_origins, 0) AS n_origins",
            "if(pos = 0, n_bytes, 0) AS n_bytes",
            "total_origins",
            "total_bytes",
        )
    )


def forecast_growth(growth: DataFrame, horizon: int = 12) -> DataFrame:
    """Fit a linear regression to each country's monthly bytes from ``registry_growth`` and sum the
    predictions for the next ``horizon`` months, clamping negative predictions to zero.
    """
    month_index = (
        row_number().over(Window.partitionBy("jurisd_base_id").orderBy("month")) - 1
    )
    return (
        growth.withColumn("x", month_index)
        .groupBy("jurisd_base_id")
        .agg(
            expr("count(*) AS n_months"),
            expr("coalesce(regr_intercept(n_bytes, x), avg(n_bytes)) AS intercept"),
            expr("coalesce(regr_slope(n_bytes, x), 0) AS slope"),
        )
        .selectExpr(
            "*",
            f"""aggregate(sequence(n_months, n_months + {horizon - 1}), 0D,
                          (total, x) -> total + greatest(intercept + slope * x, 0D)
                ) AS next_year_bytes""",
        )
    )
