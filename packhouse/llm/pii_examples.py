"""Synthetic sentences for training a PII detector when no annotated data is available.

Every value is randomly generated from a format mask; none comes from real personal data.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# In a mask, ``<d4>`` expands to four characters from alphabet ``d``, and ``<d4-9>`` to between four
# and nine.
_ALPHABETS = {
    "d": string.digits,
    "n": "123456789",
    "l": string.ascii_lowercase,
    "u": string.ascii_uppercase,
    "c": string.ascii_uppercase + string.digits,
    "h": "0123456789abcdef",
    "m": string.ascii_letters + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%*?_",
}
_PLACEHOLDER_PATTERN = re.compile(r"<(\w)(\d+)(?:-(\d+))?>")

_PHONE_PREFIXES = "phone: |Tel. |call |call me on |mobile |Fax: |Telefon |téléphone |teléfono |contact "
_SECRET_PREFIXES = (
    'password=|password: |pwd=|token = "|api_key="|secret: |access_token=|Passwort: '
)

# (PII kind or None for a hard negative, pipe-separated prefixes, pipe-separated value masks)
_TEMPLATES = (
    (
        "email",
        "|write to |E-mail: ",
        "<l3-8>@<l4-7>.example|<l4>.<l5><d2>@mail<d1>.example.org",
    ),
    ("email", "|write to ", "<l3-8> [at] example [dot] org|<l4>.<l5>(at)example.com"),
    ("ip", "|host |IP: |from ", "1<d2>.<n2>.<n1>.1<d2>|<n2>.1<d2>.<n2>.<n2>"),
    (
        "ip",
        "|IPv6 |address ",
        "2001:db8::<h4>:<h2-4>|2001:db8:<h4>:<h4>:<h3>:<h4>:<h4>:<h4>",
    ),
    (
        "card",
        "|card |Visa |carte ",
        "4<d15>|5<d3> <d4> <d4> <d4>|4<d3>-<d4>-<d4>-<d4>|37<d2> <d6> <d5>",
    ),
    ("card", "|card |<d2> ", "4<d3>.<d4>.<d4>.<d4>|5<d15>"),
    (
        "phone",
        "|" + _PHONE_PREFIXES,
        "+1 (<n3>) 555-<d4>|+<n2> <n2> <d4> <d4>|+<n2><d9>",
    ),
    (
        "phone",
        "|||" + _PHONE_PREFIXES,
        "(<n3>) <n3>-<d4>|<n3>-<n3>-<d4>|<n3>.<n3>.<d4>",
    ),
    (
        "phone",
        _PHONE_PREFIXES,
        "0<n2> <d4> <d4>|0<n1> <d2> <d2> <d2> <d2>|0<n3>/<d7>|<n3>-<d4>|<n10>",
    ),
    ("national_id", "|SSN |CPF |tax id: ", "<d3>-<d2>-<d4>|<d3>.<d3>.<d3>-<d2>"),
    (
        "national_id",
        "SSN: |passport no. |DNI |social security number ",
        "<d9>|<d8><u1>|<d3> <d2> <d4>",
    ),
    (
        "iban",
        "|IBAN |account ",
        "DE00 <d4> <d4> <d4> <d4> <d2>|GB00<u4><d14>|ES00<d20>",
    ),
    ("secret", _SECRET_PREFIXES, "<p8-16>|<h12-40>|<m16-40>|<l5-8><d2-4>"),
    ("secret", "Bearer |the token is |API key ", "<h24-48>|<m20-44>"),
    (
        "secret",
        "||key |key=",
        "AKIA<c16>|AKIA<u16>|ghp_<m36>|sk_live_<m24>|xoxb-<d11>-<m24>",
    ),
    (
        None,
        "|on |since |date: ",
        "20<d2>-0<n1>-1<d1>|1<d1>.0<n1>.19<d2>|19<d2>-20<d2>|2<d1>/11/20<d2>",
    ),
    (
        None,
        "|at |time: ",
        "1<d1>:2<d1>:3<d1>|20<d2>-11-2<d1> 1<d1>:0<d1>:4<d1>|<n1>:<n1>:<n2>",
    ),
    (
        None,
        "order |invoice #|ticket |SKU |serial |id=",
        "<d6-16>|<d4>-<d4>|<d3>-<d7>|<u2><d12-18>",
    ),
    (None, "ISBN |ISBN: ", "978-<d1>-<d3>-<d5>-<d1>|978<d10>|<d10>"),
    (
        None,
        "|$|€ |about |total: ",
        "<n1><d1-11>|<n2> <d3> <d3>|<n1>.<d3>.<d3>|<n2>.<d4-8>|<d2> <d2> <d2>",
    ),
    (None, "version |build |v", "<n2>.<d1>.<n4>.<d3>|<n1>.<d2>.<d2>"),
    (
        None,
        "|commit |sha256: |md5=|checksum |id: ",
        "<h40>|<h32>|<h64>|<h8>-<h4>-<h4>-<h4>-<h12>",
    ),
    (
        None,
        'name=|Note: |color: |class="|mode = |title: ',
        "<l6-14>|<u1><l5-12>|<l4>-<l6>|#<h6>|<l6><d1>",
    ),
    (
        None,
        "|see |https:",
        "//example.org/<l5>/<d4>/<l8>|<l7>_<l6>_<l8>|<u18-30>|<l6><u1><l7><u1><l6>",
    ),
    (
        None,
        "",
        "<u1><l8>-<u1><l9>|<u7>_<u5>_<u8>|<l5>/<l7>/<l6><d1>|<u2><d2> <d4> <d4> <d4>",
    ),
)
_UNITS = (" people", " units", " km", " EUR", "%")
_FILLER_WORDS = (
    "the and of with please today und der mit pour les avec para los con".split()
)


def generate_synthetic_examples(spark: SparkSession, count: int = 3_000) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``, half with PII and half hard negatives."""
    rng = random.Random(0)
    groups = [
        [template for template in _TEMPLATES if bool(template[0]) == is_pii]
        for is_pii in (True, False)
    ]
    rows = [_generate_example(rng, *rng.choice(groups[i % 2])) for i in range(count)]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _generate_example(
    rng: random.Random, kind: str | None, prefixes: str, masks: str
) -> dict:
    def render(choices: str) -> str:
        def expand_placeholder(match: re.Match) -> str:
            length = rng.randint(int(match[2]), int(match[3] or match[2]))
            return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

        return _PLACEHOLDER_PATTERN.sub(
            expand_placeholder, rng.choice(choices.split("|"))
        )

    def generate_filler() -> list[str]:
        return [
            render(f"<l2-9>|{rng.choice(_FILLER_WORDS)}")
            for _ in range(rng.randrange(6))
        ]

    before = " ".join([*generate_filler(), render(prefixes)])
    value = _with_check_digits(kind, render(masks))
    suffixes = (
        "",
        "",
        "",
        ".",
        ",",
        *(() if kind or not value[-1].isdigit() else _UNITS),
    )
    after = " ".join(
        ['"' if before.endswith('"') else rng.choice(suffixes), *generate_filler()]
    )
    span = {"kind": kind, "start": len(before), "end": len(before) + len(value)}
    return {"text": before + value + after, "spans": [span] if kind else []}


def _with_check_digits(kind: str | None, value: str) -> str:
    if kind == "card":
        digits = [int(char) for char in reversed(value[:-1]) if char.isdigit()]
        total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(
            digits[1::2]
        )
        return value[:-1] + str(-total % 10)
    if kind == "iban":
        number = "".join(
            str(int(char, 36)) for char in value[4:] + value[:4] if char != " "
        )
        return f"{value[:2]}{98 - int(number) % 97:02}{value[4:]}"
    return value
