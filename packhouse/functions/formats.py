"""File format detection based on magic bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, length, lit, substring, when

# (format, byte offset, magic bytes). The first match takes precedence.
SIGNATURES = (
    ("zip", 0, b"PK\x03\x04"),
    ("zip", 0, b"PK\x05\x06"),
    ("gz", 0, b"\x1f\x8b"),
    ("rar", 0, b"Rar!\x1a\x07"),
    ("pdf", 0, b"%PDF-"),
    ("dwg", 0, b"AC10"),
    ("pbf", 6, b"OSMHeader"),
)
SIGNATURE_BYTES = max(offset + len(magic) for _, offset, magic in SIGNATURES)

TEXT_EXTENSIONS = ("csv", "json", "geojson")


def detect_format(content: Column | str) -> Column:
    """Return the format whose signature matches, else ``empty`` or ``other``; null if null."""
    detected = when(length(content) == 0, "empty")
    for name, offset, magic in SIGNATURES:
        detected = detected.when(
            substring(content, offset + 1, len(magic)) == lit(magic), name
        )
    return detected.when(isnotnull(content), "other")


def expected_format(ext: Column) -> Column:
    """Return the expected ``detect_format`` result for a file with this lowercase extension."""
    return (
        when(ext == "kmz", "zip")
        .when(ext.isin(*TEXT_EXTENSIONS), "other")
        .otherwise(ext)
    )
