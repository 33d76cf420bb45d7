"""Row-wise projections: typing, case folding, load stamps, standardisation, display names."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.functions import digits_only, digits_or_null, join_names, title_case, zip5
from rosterkit.schemas import ADDRESS_FIELDS, NAME_FIELDS


def ts_literal(ts: datetime | str | Column) -> Column:
    """A wall-clock (timestamp without time zone) literal, independent of the session zone."""
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    text = ts if isinstance(ts, str) else ts.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns; under ANSI mode a value that does not fit fails the job."""
    return df.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def normalize_case(df: DataFrame, upper: Iterable[str], lower: Iterable[str]) -> DataFrame:
    """Upper-case the code columns and lower-case the others given; nothing is trimmed."""
    changes = {c: F.upper(c) for c in upper}
    changes.update({c: F.lower(c) for c in lower})
    return df.withColumns(changes)


def stamp_load(df: DataFrame, name: str, run_ts: datetime | str | Column) -> DataFrame:
    """Add one load time, fixed for the whole run, to every row."""
    return df.withColumn(name, ts_literal(run_ts))


def standardize(df: DataFrame) -> DataFrame:
    """Standardise identifiers, names, addresses, ZIP and phone.

    NPI and TIN keep only ASCII digits (empty becomes NULL); names and address lines
    are trimmed and title-cased; ``zip_code`` is replaced by ``zip5`` (first five
    digits); phone keeps only digits. Every other column passes through.
    """
    changes: dict[str, Column] = {
        "npi": digits_or_null("npi"),
        "tin": digits_or_null("tin"),
        "phone": digits_only("phone"),
        "zip5": zip5("zip_code"),
    }
    for c in NAME_FIELDS + ADDRESS_FIELDS:
        changes[c] = title_case(c)
    return df.withColumns(changes).drop("zip_code")


def display_name(provider_type: Column | str, first: Column | str, last: Column | str,
                 org: Column | str) -> Column:
    """"First Last" for individuals; the organisation name for any other type, NULL included."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    return (F.when(col(provider_type) == F.lit("INDIVIDUAL"), join_names(col(first), col(last)))
            .otherwise(col(org)))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)
