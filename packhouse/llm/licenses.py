"""Scanning texts for licence statements, with built-in functions only and without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    arrays_overlap,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    reverse,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from packhouse.llm import columns
from packhouse.llm.license_rules import RULES, Rule

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = (
    "array<struct<priority: int, label: string, strength: double, keywords: array<string>,"
    " pattern: string>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add to every row ``n_words``, ``matches``, ``detections``, ``labels`` and ``score``.

    Words are runs of ASCII letters, digits and other scripts, with A to Z lower-cased, so
    punctuation and line breaks do not matter. A rule is tried only on texts with one of its
    keywords.

    ``matches`` has every place where a rule applies: its first word (``start``, from 0), its
    ``end``, and the rule's ``priority`` (its place in ``rules``), ``label`` and ``strength``.
    ``detections`` are those left when overlaps are resolved: a match within a longer one yields to
    it, and of matches that are equal or still overlap, the earliest rule wins. A match that has
    lost in that way displaces no other. ``labels`` are their distinct labels in order, and
    ``score`` is their greatest strength. A null text has no words and scores 0.
    """
    table = columns.literal_table(
        [
            rule._asdict()
            | {"priority": priority, "pattern": f"(?<= )(?:{rule.pattern}) "}
            for priority, rule in enumerate(rules)
        ],
        _RULES_SCHEMA,
    )
    keywords = " ".join(
        sorted({keyword for rule in rules for keyword in rule.keywords})
    )
    words = regexp_extract_all(
        columns.ascii_lower(columns.text_or_empty()), lit(_WORD_PATTERN), 0
    )
    admitted = F.filter(
        table, lambda rule: arrays_overlap(rule["keywords"], col("keywords"))
    )
    spaced = concat(lit(" "), array_join("words", " "), lit(" "))
    found = columns.let(
        spaced,
        lambda text: flatten(transform(admitted, lambda rule: _match_rule(rule, text))),
    )
    ordered = columns.sorted_by(
        found, lambda one: [one["start"], -one["end"], one["priority"]]
    )

    rows = columns.with_sequential_columns(
        columns.stash_columns(docs),
        words=words,
        keywords=array_intersect("words", split(lit(keywords), " ")),
        matches=when(size("keywords") > 0, ordered).otherwise(array()),
        outermost=columns.drop_nested_spans(col("matches")),
        detections=_resolve_overlaps(col("outermost")),
    )
    return columns.restore_columns(
        rows,
        docs,
        n_words=size("words").cast("long"),
        matches=col("matches"),
        detections=col("detections"),
        labels=sort_array(array_distinct("detections.label")),
        score=coalesce(array_max("detections.strength"), lit(0.0)),
    )


def _match_rule(rule: Column, text: Column) -> Column:
    """A rule's matches in a text that has one space before its first word and after every word."""

    def n_spaces(piece: Column) -> Column:
        return octet_length(piece) - octet_length(replace(piece, lit(" ")))

    return transform(
        columns.find_matches(text, rule["pattern"], n_spaces),
        lambda match: columns.named_struct(
            start=match["start"] - 1,
            end=match["end"] - 1,
            **{name: rule[name] for name in ("priority", "label", "strength")},
        ),
    )


def _resolve_overlaps(spans: Column) -> Column:
    """Rule by rule, drop what overlaps its remaining spans. They are in order, and none nests."""

    def without_losers(left: Column, priority: Column) -> Column:
        def of_winners(field: str) -> Column:
            return transform(
                left, lambda span: when(span["priority"] == priority, span[field])
            )

        free_from = columns.prefix_scan(of_winners("end"), greatest)
        free_to = reverse(columns.prefix_scan(reverse(of_winners("start")), least))
        free = zip_with(
            free_from, free_to, lambda a, b: columns.named_struct(start=a, end=b)
        )

        def stays(span: Column, room: Column) -> Column:
            juts_out = (span["start"] < room["start"]) | (span["end"] > room["end"])
            return (span["priority"] == priority) | ~juts_out.eqNullSafe(True)

        return columns.let(
            free,
            lambda rooms: F.filter(left, lambda span, i: stays(span, get(rooms, i))),
        )

    return aggregate(
        sort_array(array_distinct(spans["priority"])), spans, without_losers
    )
