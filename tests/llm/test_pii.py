"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, inline

from packhouse.llm import boosting, pii
from tests.llm import corpus, plain
from tests.support import collect_rows

REDACTION_CASES = {
    "😀 Write to jo@example.org, or 192.0.2.44.": "😀 Write to [EMAIL], or [IP].",
    "Reach me: jo.bloggs [at] example [dot] net!": "Reach me: [EMAIL]!",
    "Our desk (202) 555-0143 opens at nine": "Our desk [PHONE] opens at nine",
    "Her phone: 020 7946 0958.": "Her phone: [PHONE].",
    "\N{BOM}+44 20 7946 0958\N{BOM} is his": "\N{BOM}[PHONE]\N{BOM} is his",
    "With SSN 078-05-1120 on file": "With SSN [NATIONAL_ID] on file",
    "Pay into GB82WEST12345698765432 soon": "Pay into [IBAN] soon",
    "Log in with password=hunter2X9 twice": "Log in with password=[SECRET] twice",
    "Seen from 2001:db8::8a2e:7334 again": "Seen from [IP] again",
}
NON_PII_TEXTS = [
    "The war lasted 1939-1945 and ended on 1945-05-08 at 23:01:00.",
    "Your order 020 7946 is late, see invoice #4471902.",
    "Some 12 500 000 people live there, 3.14159 times as many.",
    "Fixed in commit 9fceb02d0ae598e95dc970b74767f19372d61af8 last week.",
    "Warning: overheating of the Donaudampfschifffahrtsgesellschaft.",
]


def test_redacts_pii_based_on_context(spark, detector):
    expected = (
        REDACTION_CASES | dict(zip(NON_PII_TEXTS, NON_PII_TEXTS)) | {None: None, "": ""}
    )
    detected_df = pii.detect_pii(
        corpus.create_documents_df(spark, enumerate(expected)), detector
    )
    assert collect_rows(pii.redact(detected_df), "doc_id", "text") == list(
        enumerate(expected.values())
    )


def test_high_confidence_spans_match_reference_patterns(spark, detector):
    rng = random.Random(1)
    fragments = [
        *"0123456789....--  +@@()a_%é",
        "255",
        "256",
        "4111 1111 1111 1111",
        "x.y",
        "0.0.0",
        "+1 (2",
    ]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(300)]
    detected_df = pii.detect_pii(
        corpus.create_documents_df(spark, enumerate(texts)), detector
    )
    high_confidence_df = detected_df.select("doc_id", inline("spans")).filter("certain")
    expected = [
        (i, *span)
        for i, text in enumerate(texts)
        for span in plain.find_high_confidence_spans(text)
    ]
    assert {span[1] for span in expected} == {"email", "ip", "card", "phone"}
    assert collect_rows(high_confidence_df, "doc_id", "kind", "start", "end") == sorted(
        expected
    )


def test_handles_long_runs_and_many_spans_in_linear_time(spark, detector):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1-" * 150_000,
        "=" * 300_000,
        "é a@b.c " * 10_000,
    ]
    redacted_df = pii.redact(
        pii.detect_pii(corpus.create_documents_df(spark, enumerate(texts)), detector)
    )
    assert collect_rows(redacted_df, "doc_id", "text") == [
        *enumerate(texts[:4]),
        (4, "é [EMAIL] " * 10_000),
    ]


def test_boosted_trees_learn_xor_and_sql_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 10, (2_000, 3)).astype(float)
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    model = boosting.fit_boosted_trees(features[:1_500], labels[:1_500], n_trees=10)
    model = model.calibrated(features[1_500:1_800], labels[1_500:1_800])
    probabilities = model.probabilities(features[1_800:])
    assert np.abs(probabilities - labels[1_800:]).max() < 0.05

    features_df = spark.createDataFrame(
        enumerate(features[1_800:].tolist()), "id int, features array<double>"
    )
    scored_rows = collect_rows(
        features_df.select("id", model.probability(col("features"))), "*"
    )
    assert [probability for _, probability in scored_rows] == pytest.approx(
        probabilities
    )
