"""Surrogate keys: MD5 over fields joined by '-', with NULL written as a fixed marker."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Text written in place of a NULL field before hashing; it must stay exactly this
# value so keys stay compatible with keys produced by the established roster tooling.
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', NULL as ``NULL_SENTINEL``.

    Each field is coalesced before the join, because ``concat_ws`` alone would skip
    NULLs and merge distinct keys. Fields are hashed as given (the raw record number,
    not its integer cast), so ``01`` and ``1`` produce different keys.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_SENTINEL))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))
