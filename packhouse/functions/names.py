"""Column expressions for file names and paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    contains,
    endswith,
    isnotnull,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    rlike,
    sequence,
    substring_index,
    transform,
    when,
)


def join_path(folder: Column | str = "parent", name: Column | str = "name") -> Column:
    """Join a folder path and an entry name with a slash."""
    return concat(folder, lit("/"), name)


def extension(name: Column | str) -> Column:
    """Return the text after the last dot, preserving case; null if empty or there is no dot."""
    suffix = substring_index(name, ".", -1)
    return when(contains(name, lit(".")) & ~endswith(name, lit(".")), suffix)


def normalized_extension(name: Column | str) -> Column:
    """Return the lowercase extension or an empty string, the grouping key for file type stats."""
    return coalesce(lower(extension(name)), lit(""))


def extension_in(ext: Column | str, *choices: str) -> Column:
    """Check whether ``ext`` is one of ``choices``, ignoring ASCII case; false for null."""
    pattern = "(?i)^(?:" + "|".join(map(re.escape, choices)) + r")\z"
    return isnotnull(ext) & rlike(ext, lit(pattern))


def stem(name: Column | str) -> Column:
    """Return the file name without its extension."""
    return regexp_replace(name, r"\.[^.]++\z", "")


def build_store_name(content_hash: Column | str, ext: Column | str) -> Column:
    """Build the content store file name ``<hash>.<ext>``; null if either part is null."""
    return concat(content_hash, lit("."), ext)


def extract_hash(name: Column | str) -> Column:
    """Extract the hash from a content store file name, without verifying it."""
    return substring_index(name, ".", 1)


def ancestor_paths(folder: Column | str) -> Column:
    """Return the paths of a folder and all of its ancestors."""
    depths = sequence(lit(1), regexp_count(folder, lit("/")) + 1)
    return transform(
        depths, lambda depth: call_function("substring_index", folder, lit("/"), depth)
    )
