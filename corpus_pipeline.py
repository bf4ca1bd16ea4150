"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last preserves the input columns. Rows with the same ``doc_id`` and text are
kept or dropped together, a null ``doc_id`` does not cause a row to be dropped, and empty input
produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from packhouse.llm import columns, decontamination, line_dedup, near_dedup, quality
from packhouse.llm.minhash import MinHash
from packhouse.llm.queries import build_packing_plan, read_table
from packhouse.runtime import (
    CHECKPOINT_CLEANUP_CONF,
    materialize_with_cleanup,
    scratch_scope,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` and drop the rows it rejects, including null texts."""
    scored_df = quality.score_quality(
        columns.stash_columns(docs), quality.fit_quality_model(docs)
    )
    return columns.restore_columns(scored_df.filter("keep"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents, keeping every row even if no text remains.

    ``n_chars`` is recomputed for documents whose text changes.
    """
    passthrough = struct(*columns.passthrough_columns(docs, ["text"])).alias("rest")
    cleaned_df = line_dedup.drop_repeated_lines(
        docs.select("doc_id", "text", passthrough)
    )
    updates = {
        "text": col("text"),
        "n_chars": expr("IF(n_dropped > 0, length(text), rest.n_chars)"),
    }
    return cleaned_df.select(
        *[updates.get(name, col("rest")[name]).alias(name) for name in docs.columns]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each near-duplicate cluster, and all texts with no words."""
    return near_dedup.drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a passage from the ``benchmark`` table; keep null and empty texts.

    The whole document is dropped because text around a quoted question often contains the answer.
    """
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    hits_df = decontamination.find_benchmark_passages(
        columns.stash_columns(docs), benchmark_df
    )
    return columns.restore_columns(hits_df.filter("n_hit = 0"), docs)


def place_in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence. A null text yields only its end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", place_in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in shared storage.

    A stage's input and intermediate tables are released once its output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        materialized = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        if previous:
            previous.release()
        docs, previous = materialized.rows, materialized
    return docs


def main() -> None:
    """Run the pipeline as a standalone Spark job."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "tables", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "out", help="a new folder for the places of all pieces, as Parquet"
    )
    args = parser.parse_args()
    spark = SparkSession.builder.config(map=CHECKPOINT_CLEANUP_CONF).getOrCreate()
    with scratch_scope():
        run(spark, args.tables).write.parquet(args.out)


if __name__ == "__main__":
    main()
