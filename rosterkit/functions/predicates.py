"""Predicates with SQL three-valued logic and array helpers for rule results."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(pattern: str) -> str:
    """Anchor a Java regex to the whole value.

    ``\\z`` is used instead of ``$`` because Java's ``$`` also matches before a final
    line break, which would let ``MA`` followed by a newline pass.
    """
    return "^(?:" + pattern + r")\z"


def matches(c: Column | str, pattern: str, ignore_case: bool = False) -> Column:
    """True when the whole value matches ``pattern``; NULL in, NULL out."""
    flags = "(?i)" if ignore_case else ""
    return _col(c).rlike(flags + full_match(pattern))


def outside_set(c: Column | str, values: Iterable[str]) -> Column:
    """Three-valued ``NOT IN`` over literals: NULL for a NULL value."""
    return ~_col(c).isin(list(values))


def compact_array(*cols: Column) -> Column:
    """Array of the given values with NULLs removed, order kept."""
    return F.array_compact(F.array(*cols))


def is_empty_array(c: Column | str) -> Column:
    return F.size(_col(c)) == 0
