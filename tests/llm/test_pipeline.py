"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from packhouse.llm.queries import read_table
from packhouse.runtime import ScratchTable, get_checkpoint_dir
from tests.llm import corpus, plain
from tests.support import collect_rows

CLEAN_TEXTS = [corpus.generate_text(seed, 120) for seed in range(60)]
LOW_QUALITY_TEXTS = [
    corpus.generate_text(seed, 60).upper() for seed in range(100, 106)
] + [None, ""]
DUPLICATE_TEXTS = [CLEAN_TEXTS[0], CLEAN_TEXTS[1] + " ko"]
CONTAMINATED_TEXTS = [f"{corpus.generate_text(200, 80)} {corpus.BENCHMARK_QUESTION}"]
TEXTS_WITH_FOOTER = [
    f"{corpus.generate_text(seed, 70)}\n{corpus.FOOTER}" for seed in range(300, 305)
]


def test_each_stage_removes_only_its_target_cases(spark, tmp_path):
    corpus_dir = corpus.write_corpus(
        tmp_path,
        CLEAN_TEXTS
        + LOW_QUALITY_TEXTS
        + DUPLICATE_TEXTS
        + CONTAMINATED_TEXTS
        + TEXTS_WITH_FOOTER,
    )
    trimmed_texts = [
        text.partition("\n")[0] for text in TEXTS_WITH_FOOTER[:-1]
    ] + TEXTS_WITH_FOOTER[-1:]
    remaining_by_stage = [
        DUPLICATE_TEXTS + CONTAMINATED_TEXTS + TEXTS_WITH_FOOTER,
        DUPLICATE_TEXTS + CONTAMINATED_TEXTS + trimmed_texts,
        CONTAMINATED_TEXTS + trimmed_texts,
        trimmed_texts,
    ]
    extra_columns = {
        name: lit("mine")
        for name in ("keep", "score", "n_dropped", "n_hit", "doc", "rest")
    }
    docs_df = read_table(spark, corpus_dir, "documents").withColumns(extra_columns)

    for (_, stage), remaining_texts in zip(corpus_pipeline.STAGES, remaining_by_stage):
        result_df = ScratchTable(stage(spark, docs_df, corpus_dir)).rows
        assert result_df.dtypes == docs_df.dtypes
        expected = [
            (text, len(text), *["mine"] * len(extra_columns))
            for text in CLEAN_TEXTS + remaining_texts
        ]
        assert collect_rows(result_df, "text", "n_chars", *extra_columns) == sorted(
            expected
        )
        docs_df = result_df


def test_stages_preserve_duplicate_rows_null_ids_and_long_texts(spark, tmp_path):
    corpus_dir = corpus.write_corpus(tmp_path, [])
    rows = [
        (1, CLEAN_TEXTS[0]),
        (1, CLEAN_TEXTS[0]),
        (2, corpus.generate_text(2, 50_000)),
        (None, CLEAN_TEXTS[1]),
    ]
    docs_df = corpus.create_documents_df(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = ScratchTable(stage(spark, docs_df, corpus_dir)).rows
    assert collect_rows(docs_df, "*") == rows


@pytest.mark.parametrize("texts", [[], [None, CLEAN_TEXTS[0], CLEAN_TEXTS[0]]])
def test_run_packs_remaining_documents_and_cleans_up_intermediate_tables(
    spark, tmp_path, texts
):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    existing_paths = set(checkpoint_dir.rglob("pass-*"))
    pieces_df = corpus_pipeline.run(spark, corpus.write_corpus(tmp_path, texts))
    assert len(set(checkpoint_dir.rglob("pass-*")) - existing_paths) == 1
    expected = [(0, plain.crc32(plain.token_ids(text) + [1])) for text in texts[-1:]]
    assert collect_rows(pieces_df, "offset", "ids_crc32") == expected
