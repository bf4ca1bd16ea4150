"""License detection rules, in priority order.

The rules are defined in ``license_rules.txt``, whose header documents the file format.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple


class Rule(NamedTuple):
    """A regex ``pattern`` over lowercase, single-spaced words that requires one of the ``keywords``.

    ``strength`` is the confidence, from 0 to 1, that a matching text is under the license.
    """

    label: str
    strength: float
    keywords: tuple[str, ...]
    pattern: str


_PATTERN_MACROS = {
    "<licence>": "licen[sc]e",
    "<v>": "(version |ver |v ?)?",
    "<later>": "(of the licen[sc]e )?or (at your option )?(any )?(later|newer|higher)( version)?",
    "<published>": "(as published by the free software foundation )?(either )?",
    "<cc>": "creative commons (licen[sc]e )?",
    "<nc>": "non ?commercial",
    "<sa>": "share ?alike",
    "<nd>": "no ?deriv(s|atives|ative works)",
    "<deed>": "creativecommons org licenses",
}


def _parse_rules(lines: list[str]) -> Iterator[Rule]:
    strength = 1.0
    for line in lines:
        if line.startswith("strength "):
            strength = float(line.split()[1])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            expanded_pattern = re.sub(
                r"<\w+>", lambda macro: _PATTERN_MACROS[macro[0]], pattern
            )
            yield Rule(label, strength, tuple(keywords.split(",")), expanded_pattern)


RULES = tuple(
    _parse_rules(
        (files(__package__) / "license_rules.txt").read_text("utf-8").splitlines()
    )
)
