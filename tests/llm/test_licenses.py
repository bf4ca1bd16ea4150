"""Tests for license rules, the keyword prefilter and overlap resolution."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from packhouse.llm.license_rules import RULES, Rule
from packhouse.llm.licenses import scan_licenses
from tests.llm import corpus, plain
from tests.support import collect_rows

LICENSE_NOTICE_CASES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": (["gpl-2-or-later"], 1.0),
    "See https://creativecommons.org/licenses/by-nc-sa/4.0/": (["cc-by-nc-sa"], 0.95),
    "Photo: CC BY-NC-ND 2.0. Text © 2020, all rights\nreserved.": (
        ["all-rights-reserved", "cc-by-nc-nd"],
        0.9,
    ),
    "the GNU Lesser General Public License, version 2.1": (["lgpl-2.1"], 0.9),
    "GNU General Public License as published by the Free Software Foundation, either version 3 of "
    "the License, or (at your option) any later version.": (["gpl-3-or-later"], 0.9),
    "Dual: GPLv2, or under the MIT license": (["gpl-2", "mit"], 0.9),
    "Er kam mit dem Apache-Hubschrauber und dem General.": ([], 0.0),
}


def test_assigns_most_specific_license_label(spark):
    scanned_df = scan_licenses(
        corpus.create_documents_df(spark, enumerate(LICENSE_NOTICE_CASES))
    )
    actual = [row[1:] for row in collect_rows(scanned_df, "doc_id", "labels", "score")]
    assert actual == list(LICENSE_NOTICE_CASES.values())


def test_containment_takes_precedence_over_priority(spark):
    patterns = {
        "first": "b c",
        "second": "a b",
        "long": "b c d",
        "twin": "a b",
        "gated": "e",
    }
    rules = [Rule(label, 0.5, ("b",), pattern) for label, pattern in patterns.items()]
    labels_by_text = {
        "a b c": ["first"],
        "b c d": ["long"],
        "a b a b": ["second"],
        "e": [],
        "e b": ["gated"],
    }
    scanned_df = scan_licenses(
        corpus.create_documents_df(spark, enumerate(labels_by_text)), rules
    )
    assert [
        labels for _, labels in collect_rows(scanned_df, "doc_id", "labels")
    ] == list(labels_by_text.values())


def test_discarded_match_does_not_suppress_other_matches(spark):
    patterns = ["a b", "c d", "b c", "d a", "c c a", "b d", "d d b"]
    rules = [Rule(pattern, 0.5, (pattern[0],), pattern) for pattern in patterns]
    rng = random.Random(9)
    texts = [
        "a b c d",
        *[" ".join(rng.choices("abcd", k=length)) for length in range(150)],
    ]
    rows = collect_rows(
        scan_licenses(
            corpus.create_documents_df(spark, enumerate(texts)), rules
        ).orderBy("doc_id")
    )

    def to_spans(matches):
        return [(match["start"], match["end"], match["priority"]) for match in matches]

    assert rows[0]["labels"] == ["a b", "c d"]
    for row in rows:
        assert to_spans(row["detections"]) == plain.resolve_overlapping_matches(
            to_spans(row["matches"])
        )


@settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.tuples(
        *[st.from_regex(re.compile(rule.pattern), fullmatch=True) for rule in RULES]
    )
)
def test_keyword_prefilter_has_no_false_negatives(examples):
    for rule, example in zip(RULES, examples):
        assert set(rule.keywords) & set(example.split(" ")), rule
