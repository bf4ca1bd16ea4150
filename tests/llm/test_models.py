"""Tests for the language and quality models on corpora with known ground truth."""

import numpy as np
import pytest

from packhouse.llm import language, quality, training
from tests.llm import corpus
from tests.support import collect_rows

SYLLABLES_BY_LANGUAGE = {
    "north": "ba re mi to ka",
    "south": "ba re mi su lo",
    "east": "да ны ко ри",
}


def test_learns_rare_languages_and_rejects_ambiguous_texts(spark):
    langs = ["north"] * 300 + ["south", "east"] * 15
    train_df = spark.createDataFrame(
        [
            (i, corpus.generate_text(i, 60, SYLLABLES_BY_LANGUAGE[lang]), lang)
            for i, lang in enumerate(langs)
        ],
        "doc_id long, text string, lang string",
    )
    model = language.fit_language_model(train_df, sample_size=150, steps=400)

    test_texts = [
        corpus.generate_text(1000, 25, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    test_texts += [
        f"{test_texts[0]} {corpus.generate_text(1001, 5_000, SYLLABLES_BY_LANGUAGE['south'])}",
        "bare",
        "42 …",
    ]
    predictions_df = language.identify_languages(
        corpus.create_documents_df(spark, enumerate(test_texts)), model
    )
    _, predictions, accepted = zip(
        *collect_rows(predictions_df, "doc_id", "lang_pred", "accepted")
    )
    assert (
        predictions[:4] == (*SYLLABLES_BY_LANGUAGE, "south")
        and predictions[-1] == "und"
    )
    assert accepted == (True, True, True, True, False, False)


def test_precision_threshold_does_not_split_tied_confidences():
    confidence = np.array([0.9, 0.8, 0.8, 0.6])
    is_correct = np.array([True, True, False, True])
    assert training.threshold_for_precision(confidence, is_correct, 1.0) == 0.9
    assert training.threshold_for_precision(confidence, is_correct, 0.75) == 0.6
    assert training.threshold_for_precision(confidence, ~is_correct, 0.75) == float(
        "inf"
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(7)
    bad_vote_probs = np.array(
        [
            [
                0.9 if lf.defect in (class_name, None) else 0.1
                for lf in quality.LABELING_FUNCTIONS
            ]
            for class_name in quality.CLASSES
        ]
    )
    bad_vote_probs[0] = np.linspace(0.01, 0.2, len(quality.LABELING_FUNCTIONS))
    true_classes = rng.choice(
        len(quality.CLASSES), 50_000, p=[0.8, 0.05, 0.05, 0.05, 0.05]
    )
    votes = np.where(
        rng.random(bad_vote_probs[true_classes].shape) < bad_vote_probs[true_classes],
        quality.BAD,
        quality.GOOD,
    )
    votes[rng.random(votes.shape) < 0.1] = quality.ABSTAIN

    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.shares[0] == pytest.approx(0.8, abs=0.02)
    assert model.accuracies[0] == pytest.approx(1 - bad_vote_probs[0], abs=0.02)
    assert ((model.posterior(votes)[:, 0] > 0.5) == (true_classes == 0)).mean() > 0.95


@pytest.mark.parametrize("n_junk", [0, 12])
def test_quality_model_rejects_junk_and_keeps_prose_of_any_length(spark, n_junk):
    prose = [corpus.generate_text(seed, 1 + seed) for seed in range(150)]
    prose.append(
        corpus.generate_text(0, 900, "山 川 水，日 月 人")
        .replace(" ", "")
        .replace(".", "。\n")
    )
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:4] * 9 + " ko" * 60,
    ]
    junk = [
        corruptions[seed % 3](corpus.generate_text(seed, 80)) for seed in range(n_junk)
    ]
    docs_df = corpus.create_documents_df(spark, enumerate(prose + junk))
    predictions = collect_rows(
        quality.score_quality(docs_df, quality.fit_quality_model(docs_df)),
        "doc_id",
        "keep",
    )
    assert [keep for _, keep in predictions] == [True] * len(prose) + [False] * len(
        junk
    )
