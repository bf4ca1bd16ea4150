"""Queries that run the corpus operators with production parameters on the tables in a folder.

Each query takes a Spark session and the folder, and returns results for every document in the
``documents`` table. Large values such as texts and token ids are returned as digests so that runs
can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from packhouse.llm import (
    columns,
    decontamination,
    language,
    licenses,
    line_dedup,
    near_dedup,
    packing,
    pii,
    pii_examples,
    quality,
    token_files,
    tokens,
)
from packhouse.llm.license_rules import RULES
from packhouse.llm.minhash import MinHash
from packhouse.runtime import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096

# License phrases that are reported wherever they occur, even inside a longer match.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    predictions_df = language.identify_languages(docs, model)
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``.

    The counts and digest cover only the spans flagged ``certain``.
    """

    def format_spans(spans: Column) -> Column:
        kinds = lit(list(pii.PII_KINDS))
        by_kind = columns.sorted_by(
            spans, lambda span: [array_position(kinds, span["kind"])]
        )
        formatted = transform(
            by_kind,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    def count_certain(kind: str) -> Column:
        return size(F.filter(certain, lambda span: span["kind"] == kind)).cast("long")

    detector = pii.fit_detector(pii_examples.generate_synthetic_examples(spark))
    detections_df = pii.detect_pii(read_table(spark, folder, "documents"), detector)
    certain = F.filter("spans", lambda span: span["certain"])
    return detections_df.select(
        "doc_id",
        *[
            count_certain(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        sha2(format_spans(certain), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by 10-grams from the ``benchmark`` table."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_passages(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the sequence, offset and CRC-32 of the token ids for each piece of ``docs``."""
    tokenized_df = tokens.with_token_ids(
        docs, tokens.resolve_tokenizer_path(TOKENIZER), end_id=1
    )
    pieces_df = packing.split_into_pieces(tokenized_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packing.assign_best_fit(pieces_df.drop("ids"), SEQUENCE_TOKENS)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the plan for packing all documents into 4096-token sequences."""
    return build_packing_plan(read_table(spark, folder, "documents"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files to shared scratch storage and read them back."""
    output_path = new_scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(
        docs, output_path, tokens.resolve_tokenizer_path(TOKENIZER), end_id=2
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a digest of its remaining text."""
    deduplicated_df = line_dedup.drop_repeated_lines(
        read_table(spark, folder, "documents")
    )
    digest = sha2(columns.text_or_empty(), 256)
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's weakly supervised quality score and ``keep`` flag."""
    docs = read_table(spark, folder, "documents")
    scored_df = quality.score_quality(docs, quality.fit_quality_model(docs))
    return scored_df.select("doc_id", "weak_label", "score", "keep")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.8."""
    docs = read_table(spark, folder, "documents")
    return near_dedup.find_near_duplicate_groups(
        docs, MinHash(shingle_words=4, percent=80)
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels and its first and last ``BASE_PHRASES`` positions."""
    priorities = [
        index for index, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    base_matches = F.filter("matches", lambda match: match["priority"].isin(priorities))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).cast("long").alias("first_word"),
        array_max(base_matches["start"]).cast("long").alias("last_word"),
        format_labels(base_matches["label"]).alias("base_labels"),
        format_labels(concat(base_matches["label"], "labels")).alias("labels"),
        "score",
    )
