"""Contract tests for all operators: null IDs, duplicate rows and column name collisions."""

import re

import pytest
from pyspark.sql.functions import lit

from packhouse.llm import (
    decontamination,
    fingerprints,
    language,
    licenses,
    line_dedup,
    near_dedup,
    pii,
    quality,
    tokens,
)
from tests.llm import corpus
from tests.support import collect_rows

ROWS = [(1, corpus.generate_text(1, 50))] * 2
ROWS += [(None, corpus.generate_text(2, 50)), (2, None), (None, None), (3, "")]
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "SCORE",
    "spans",
    "words",
    "key",
    "place",
    "dropped",
    "ids",
    "count",
    "a.`b`",
]


@pytest.fixture
def operators(spark, request):
    benchmark_df = spark.sql("SELECT 1 AS item_id, 'ba re' AS text, 2 AS spans")
    return {
        "language": lambda docs_df: language.identify_languages(
            docs_df, language.fit_language_model(docs_df, steps=5)
        ),
        "pii": lambda docs_df: pii.detect_pii(
            docs_df, request.getfixturevalue("detector")
        ),
        "decontamination": lambda docs_df: decontamination.find_benchmark_passages(
            docs_df, benchmark_df
        ),
        "tokens": lambda docs_df: tokens.with_token_ids(
            docs_df, tokens.resolve_tokenizer_path("word_bpe_49k.json"), 1
        ),
        "lines": line_dedup.drop_repeated_lines,
        "fingerprints": fingerprints.with_fingerprint,
        "quality": lambda docs_df: quality.score_quality(
            docs_df, quality.fit_quality_model(docs_df)
        ),
        "near_dedup": near_dedup.drop_near_duplicates,
        "licenses": licenses.scan_licenses,
    }


@pytest.mark.parametrize(
    "name",
    "language pii decontamination tokens lines fingerprints quality near_dedup licenses".split(),
)
def test_preserves_rows_and_unrelated_columns(spark, operators, name):
    docs_df = corpus.create_documents_df(spark, ROWS).select(
        "*",
        *[lit("mine").alias(column) for column in ("lang", *CONFLICTING_COLUMN_NAMES)],
    )
    result_df = operators[name](docs_df)
    rows = collect_rows(result_df)
    assert sorted(repr((row["doc_id"], row["text"])) for row in rows) == sorted(
        map(repr, ROWS)
    )
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    overwritten_columns = {
        column for column in CONFLICTING_COLUMN_NAMES if rows[0].get(column) != "mine"
    }
    assert len(overwritten_columns) <= 1 and overwritten_columns <= {
        "SCORE",
        "spans",
        "ids",
    }


@pytest.mark.parametrize(
    ("name", "unwanted"),
    [
        ("pii", "Python|Arrow|Exchange"),
        ("licenses", "Python|Arrow|Exchange"),
        ("lines", "Python|Arrow"),
        ("decontamination", "Exchange"),
        ("fingerprints", "Exchange"),
    ],
)
def test_physical_plan_has_no_unnecessary_udfs_or_exchanges(
    spark, data_dir, operators, capsys, name, unwanted
):
    operators[name](spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    assert not re.search(unwanted, capsys.readouterr().out)
