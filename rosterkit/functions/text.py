"""Text cleansing expressions for identifiers, names, addresses and reason lists."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """Keep only the ASCII digits 0-9; may return ''. NULL stays NULL."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def digits_or_null(c: Column | str) -> Column:
    """``digits_only`` with an empty result turned into NULL."""
    return F.nullif(digits_only(c), F.lit(""))


def zip5(c: Column | str) -> Column:
    """First five of the ASCII digits; not padded, possibly ''."""
    return F.substring(digits_only(c), 1, 5)


def title_case(c: Column | str) -> Column:
    """Trim U+0020 spaces, then capitalise each maximal run of letters and digits.

    Every run of Unicode letters and decimal digits gets its first character
    upper-cased and the rest lower-cased; every other character is kept as it is,
    so ``O'BRIEN-SMITH`` becomes ``O'Brien-Smith``. Spark's ``initcap`` splits on
    spaces only and would give ``O'brien-smith``. Tabs and line breaks are not
    trimmed; a value of only spaces becomes ''.
    """
    runs = F.regexp_extract_all(F.trim(_col(c)), F.lit(r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"), 0)
    cased = F.transform(
        runs,
        lambda t: F.when(t.rlike(r"^[\p{L}\p{Nd}]"),
                         F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 2147483647))))
        .otherwise(t))
    return F.array_join(cased, "")


def join_names(*cols: Column | str) -> Column:
    """Join with one space, skipping NULL parts but not empty strings."""
    return F.concat_ws(" ", *[_col(c) for c in cols])


def reason_text(c: Column | str) -> Column:
    """Reason codes joined in order with '|'."""
    return F.array_join(_col(c), "|")


def is_blank(c: Column | str) -> Column:
    """NULL, or empty after removing leading and trailing U+0020 spaces."""
    return F.coalesce(F.trim(_col(c)), F.lit("")) == F.lit("")
