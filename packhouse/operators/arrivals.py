"""Statistics on the upload event feed, for capacity planning and outlier detection.

The feed has at-least-once delivery: rows that share an ``event_id`` are exact duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    log1p,
    percentile_approx,
    try_divide,
    xxhash64,
)

from packhouse.functions.names import normalized_extension
from packhouse.functions.times import utc_day
from packhouse.runtime import materialize
from packhouse.skew import group_sum, lookup, apply_ordered_window, running_sum

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%.
_SKETCH_BITS = 15
# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def approx_distinct_contents(events: DataFrame) -> DataFrame:
    """Estimate distinct hashes per UTC day, per month and overall by merging daily HLL sketches."""
    daily_sketches = (
        events.filter("hash IS NOT NULL")
        .groupBy(utc_day("uploaded_at").alias("day"))
        .agg(hll_sketch_agg(xxhash64("hash"), _SKETCH_BITS).alias("sketch"))
    )
    return (
        daily_sketches.selectExpr(
            "sketch",
            "explode(array(string(day), left(string(day), 7), 'all')) AS period",
        )
        .groupBy("period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_contents"))
    )


def upload_sizes(events: DataFrame) -> DataFrame:
    """Return deduplicated ``event_id``, lowercase ``ext`` and ``size`` for events with a size."""
    sized_events = events.filter("size IS NOT NULL")
    return sized_events.select(
        "event_id", normalized_extension("fname").alias("ext"), "size"
    ).distinct()


def approx_size_quantiles(events: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum of size per extension."""
    quantiles = percentile_approx("size", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        upload_sizes(events)
        .groupBy("ext")
        .agg(
            count("*").alias("n_files"),
            *[quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
            F.max("size").alias("max_size"),
        )
    )


def frequent_contents(events: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the content hashes that account for at least ``1 / one_in`` of hashed uploads.

    The counts are exact. Deduplicating redelivered events already requires a shuffle, after
    which partial aggregation costs little more than a sketch would.
    """
    uploads = events.filter("hash IS NOT NULL").select("event_id", "hash").distinct()
    total_uploads = uploads.select(count("*")).scalar()
    counts = uploads.groupBy("hash").agg(count("*").alias("n_uploads"))
    return counts.filter(col("n_uploads") * one_in >= total_uploads)


def fit_size_model(sizes: DataFrame) -> DataFrame:
    """Compute ``n_events`` and the exact median ``m`` and median absolute deviation ``d`` of
    ln(1 + size) for each extension in the output of ``upload_sizes``."""
    value_counts = materialize(
        sizes.filter("size >= 0").groupBy("ext", log1p("size").alias("value")).count()
    )
    medians = materialize(_exact_medians(value_counts).withColumnRenamed("median", "m"))
    deviations = (
        lookup(value_counts, medians, "ext")
        .groupBy("ext", expr("abs(value - m) AS value"))
        .agg(F.sum("count").alias("count"))
    )
    return medians.join(
        _exact_medians(deviations).selectExpr("ext", "median AS d"), "ext"
    )


def find_size_outliers(
    sizes: DataFrame, model: DataFrame, threshold: float = 3.5, min_events: int = 20
) -> DataFrame:
    """Return the uploads whose absolute robust z-score under ``model`` exceeds ``threshold``."""
    usable_stats = model.filter((col("n_events") >= min_events) & (col("d") > 0))
    score = try_divide(log1p("size") - col("m"), _MAD_TO_SIGMA * col("d"))
    return (
        lookup(sizes.filter("size >= 0"), usable_stats, "ext", "inner")
        .select("event_id", "ext", "size", score.alias("score"))
        .filter(F.abs("score") > threshold)
        .withColumn("direction", expr("if(score < 0, 'small', 'large')"))
    )


def _exact_medians(value_counts: DataFrame) -> DataFrame:
    """Compute exact medians from value counts, without sorting a whole group in a single task."""
    cumulative_counts = apply_ordered_window(
        value_counts,
        ["ext"],
        ["value"],
        reached=running_sum("count"),
        n_events=group_sum("count"),
    )
    median_rows = cumulative_counts.filter(
        "2 * reached >= n_events AND 2 * (reached - count) <= n_events"
    )
    return median_rows.groupBy("ext", "n_events").agg(avg("value").alias("median"))
