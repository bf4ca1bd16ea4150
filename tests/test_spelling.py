from itertools import product

from packhouse.operators.spelling import match_within_one_edit
from tests.support import collect_rows

ALPHABET = "ab\U0001f600"


def generate_single_edits(text):
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return {
        prefix + letter + suffix[n_deleted:]
        for (prefix, suffix), letter, n_deleted in product(
            splits, ["", *ALPHABET], (0, 1)
        )
    }


def test_matches_exactly_the_pairs_within_edit_distance_one(spark):
    texts = [
        "".join(letters) for n in range(5) for letters in product(ALPHABET, repeat=n)
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "typed string, meant string"
    )
    expected = sorted(
        (text, other)
        for text in texts
        for other in generate_single_edits(text) & set(texts)
    )
    assert collect_rows(match_within_one_edit(df, df), "typed", "meant") == expected
