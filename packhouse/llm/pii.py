"""Finding and redacting personal data, with built-in functions only and without a shuffle.

Generous patterns propose candidates, which may overlap. Boosted trees judge each by its format and
the words around it, and a calibrated threshold for each kind selects what to redact. Well-formed
e-mail addresses, IPv4 addresses, card numbers and international phone numbers are *certain*, and
are selected whatever the trees say.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    conv,
    create_map,
    exists,
    inline,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    right,
    sort_array,
    split,
    transform,
    translate,
    upper,
    when,
    xxhash64,
)

from packhouse.llm import columns, training
from packhouse.llm.boosting import BoostedTrees, fit_boosted_trees


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4(value: Column) -> Column:
    return value.rlike(r"\A(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|\z)){4}\z")


def _is_card_number(value: Column) -> Column:
    """Whether there are 13 to 19 digits that pass the Luhn check."""

    def passes(digits: Column) -> Column:
        weighted = transform(
            split(reverse(digits), ""),
            lambda digit, i: when(i % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int"),
        )
        total = aggregate(weighted, lit(0), lambda so_far, digit: so_far + digit)
        return when(length(digits).between(13, 19), total % 10 == 0).otherwise(False)

    return columns.let(_extract_digits(value), passes)


def _is_iban(value: Column) -> Column:
    """Whether it is shaped like an international bank account number and has its check digits."""

    def followed_by(rest: Column, number: Column) -> Column:
        return (rest * when(number > 9, 100).otherwise(10) + number) % 97

    def passes(compact: Column) -> Column:
        marks = split(regexp_replace(compact, "^(....)(.*)", "$2$1"), "")
        numbers = transform(marks, lambda mark: conv(mark, 36, 10).cast("int"))
        rest = aggregate(numbers, lit(0), followed_by)
        return when(
            compact.rlike(r"\A[A-Z]{2}\d\d[A-Z\d]{11,30}\z"), rest == 1
        ).otherwise(False)

    return columns.let(replace(value, lit(" ")), passes)


class CandidateGenerator(NamedTuple):
    """Proposes the matches of ``pattern`` as a ``kind``, in the texts that show its ``sign``."""

    kind: str
    sign: str
    pattern: str
    is_certain: Callable[[Column], Column] = lambda _: lit(False)


# Cheap tests that spare most texts most patterns.
_PREFILTER_PATTERNS = {
    "at": "@",
    "digit": "[0-9]",
    "assignment": "[=:]",
    "bracket": r"[\[({]",
    "code": "[0-9_]|[A-Z]{4}",
}

# Possessive repeats and look-behinds keep each pattern linear on long runs of letters or digits.
CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        "at",
        r"(?:\G|(?<![\w.%+-]))[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    CandidateGenerator("ip", "digit", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", _is_ipv4),
    CandidateGenerator("card", "digit", r"\d(?:[ -]?\d)++", _is_card_number),
    CandidateGenerator(
        "phone",
        "digit",
        r"\+\d[ ().\d-]+\d",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        "bracket",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[({]at[\])}] ?[\w-]++"
        r"(?:(?: ?[\[({]dot[\])}] ?|\.)[\w-]++)++",
    ),
    CandidateGenerator(
        "ip",
        "assignment",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}(?![\w:])",
    ),
    CandidateGenerator(
        "card", "digit", r"\d(?<!\w\d)(?:\d{3}(?:[ .-]\d{4,6}){2,3}|\d{12,18})(?!\w)"
    ),
    CandidateGenerator(
        "phone",
        "digit",
        r"(?=[+(\d])(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(?\d{2,5}\)?(?:[ ./-]?\d{2,4}){2,4}(?!\w)",
    ),
    CandidateGenerator(
        "national_id",
        "digit",
        r"\d(?<![\w.-]\d)\d{1,2}(?:[ .-]?\d{2,4}){2,3}(?:-?[A-Z])?(?!\w)",
    ),
    CandidateGenerator(
        "iban",
        "digit",
        r"[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", "assignment", r"""(?<=[=:] ?["']?)[^\s"'=:,;&<>]{5,}[^\s"'=:,;&<>.]"""
    ),
    CandidateGenerator(
        "secret",
        "code",
        r"(?<![\w+/-])(?=[a-z+/-]*+[A-Z]?[a-z+/-]*+[A-Z\d_])[\w+/-]{18,}+",
    ),
)
PII_KINDS = tuple(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12
_CHARACTER_CLASSES = (
    "0-9",
    "a-z",
    "A-Z",
    "g-zG-Z",
    " ",
    ".",
    "-",
    "/",
    ":",
    "(",
    "_",
    "!#$%*?@",
)
_FORMAT_PATTERNS = (
    r"^\+",
    r"^0",
    r"^(?:(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)\b",
    r"^(?:1\d|20)\d\d[ /-](?:1\d|20)\d\d\b",
    r"^(?:\+1 )?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}$",
    r"^\d{3}(?:-\d\d-\d{4}|\.\d{3}\.\d{3}-\d\d)$",
    r"^\d{1,3}(?:[ .]\d{3}){1,5}$",
    r"^(?:A[KS]IA[A-Z\d]{16}|gh[pousr]_|[sr]k[_-]|xox[abprs]-|AIza|eyJ)",
)
_LEFT_CONTEXT_PATTERNS = (
    r"\b(?:phone|tel|t[eé]l[eé](?:fono?|phone)|call|mobile?|cell|fax|whatsapp|contact|reach)\b",
    r"\b(?:card|visa|mastercard|amex|tarjeta|carte|kreditkarte)\b",
    r"\b(?:ssn|social security|passport|tax id|national id|cpf|dni|nif|ausweis)\b",
    r"(?:passw(?:or[dt]|d)|pwd|secret|token|key|bearer|contraseña|de passe)(?: is)?\W{0,5}$",
    r"\b(?:ip|ipv6|host|server|address|client)\b",
    r"\b(?:order|invoice|isbn|version|build|commit|sha\d*|md5|checksum|ticket|sku|id|serial)"
    r"\W{0,5}$",
    r"[$€£#] ?$",
    r"(?:https?:|[/.])$",
)
_RIGHT_CONTEXT_PATTERNS = (
    r"^ ?(?:[%€]|(?:k[gm]|[kmg]b|usd|eur|dollars|people|units|items)\b)",
    r"^[.,:/-]\w",
)


@dataclass(frozen=True)
class PiiDetector:
    """Trees that judge candidates, and for each kind the probability from which one is selected."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def fit_detector(
    examples: DataFrame, sample_size: int = 20_000, precision: float = 0.98
) -> PiiDetector:
    """Learn from rows of ``text`` and the ``spans`` (kind, start, end) of all personal data in it.

    At most ``sample_size`` candidates are used; one is right if it is such a span. Those from a
    quarter of the texts calibrate the probabilities and set each kind's threshold for that
    ``precision``, at one half or above. A kind for which that fails is selected only when certain.
    """
    drawn = examples.select("text", "spans", xxhash64("text").alias("draw"))
    candidates = _with_candidates(drawn).select("draw", "spans", inline("candidates"))
    is_right = exists(
        "spans",
        lambda span: (span["kind"] == col("kind"))
        & (span["start"] == col("start"))
        & (span["end"] == col("end")),
    )
    labelled = candidates.select(
        "draw", "kind", "features", is_right.eqNullSafe(True).alias("label")
    )
    sample = labelled.orderBy(*labelled.columns).limit(sample_size).toArrow()
    held_out = sample["draw"].to_numpy() % 4 == 0
    if held_out.all():
        raise ValueError("the examples have too few candidates to learn from")

    rows = np.stack(sample["features"].to_numpy())
    labels = sample["label"].to_numpy()
    trees = fit_boosted_trees(rows[~held_out], labels[~held_out])
    trees = trees.calibrated(rows[held_out], labels[held_out])
    chances = trees.probabilities(rows)
    thresholds = {}
    for kind in PII_KINDS:
        own = held_out & (sample["kind"].to_numpy() == kind)
        thresholds[kind] = max(
            0.5, training.threshold_for_precision(chances[own], labels[own], precision)
        )
    return PiiDetector(trees, thresholds)


def detect_pii(docs: DataFrame, detector: PiiDetector) -> DataFrame:
    """Add to every row its ``spans`` (start, end, kind, certain, probability), in text order.

    Places count code points, and ends are exclusive. Spans may overlap, but one that lies within
    another is listed only if it is certain; of equal ones the likeliest wins. A null text has none.
    """
    thresholds = create_map(
        *[lit(part) for pair in detector.thresholds.items() for part in pair]
    )
    judged = transform(
        "candidates",
        lambda candidate: columns.named_struct(
            **{name: candidate[name] for name in ("start", "end", "kind", "certain")},
            probability=detector.trees.probability(candidate["features"]),
        ),
    )
    selected = F.filter(
        judged,
        lambda span: span["certain"]
        | (span["probability"] >= thresholds[span["kind"]]),
    )
    ranked = columns.sorted_by(
        selected,
        lambda span: [
            span["start"],
            -span["end"],
            ~span["certain"],
            -span["probability"],
        ],
    )
    rows = columns.with_sequential_columns(
        _with_candidates(columns.stash_columns(docs)), ranked=ranked
    )
    certain = F.filter("ranked", lambda span: span["certain"])
    likely = F.filter(
        columns.drop_nested_spans(col("ranked")), lambda span: ~span["certain"]
    )
    return columns.restore_columns(
        rows, docs, spans=sort_array(concat(certain, likely))
    )


def redact(found: DataFrame) -> DataFrame:
    """Replace the ``spans`` in each ``text`` by their kinds, as in ``[EMAIL]``."""

    def placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    return found.withColumn(
        "text", columns.replace_spans(col("text"), col("spans"), placeholder)
    )


def _with_candidates(rows: DataFrame) -> DataFrame:
    text = col("text")

    def proposals(number: int, generator: CandidateGenerator) -> Column:
        found = transform(
            columns.find_matches(text, lit(generator.pattern)),
            lambda match: columns.named_struct(
                match=match,
                generator=lit(number),
                kind=lit(generator.kind),
                certain=generator.is_certain(match["value"]),
            ),
        )
        return when(col("signs")[generator.sign], found).otherwise(array())

    return columns.with_sequential_columns(
        rows,
        signs=columns.named_struct(
            **{name: text.rlike(sign) for name, sign in _PREFILTER_PATTERNS.items()}
        ),
        proposals=concat(
            *[proposals(*numbered) for numbered in enumerate(CANDIDATE_GENERATORS)]
        ),
        candidates=transform(
            "proposals",
            lambda proposal: columns.named_struct(
                start=proposal["match"]["start"],
                end=proposal["match"]["end"],
                kind=proposal["kind"],
                certain=proposal["certain"],
                features=_extract_features(proposal["generator"], proposal["match"]),
            ),
        ),
    )


def _extract_features(generator: Column, match: Column) -> Column:
    value = match["value"]
    before = right(match["before"], lit(_CONTEXT_BEFORE))
    after = left(match["after"], lit(_CONTEXT_AFTER))
    features = [
        *[generator == number for number in range(len(CANDIDATE_GENERATORS))],
        length(value),
        *[
            length(regexp_replace(value, f"[^{members}]+", ""))
            for members in _CHARACTER_CLASSES
        ],
        *[check(value) for check in (_is_ipv4, _is_card_number, _is_iban)],
        *[value.rlike(shape) for shape in _FORMAT_PATTERNS],
        *[before.rlike(f"(?iu){cue}") for cue in _LEFT_CONTEXT_PATTERNS],
        *[after.rlike(f"(?iu){cue}") for cue in _RIGHT_CONTEXT_PATTERNS],
    ]
    return array(*[feature.cast("double") for feature in features])
