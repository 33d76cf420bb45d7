"""Keyed merges, schema sync, high-water marks and key-set joins for incremental tables.

Plain Parquet has no MERGE, so a merge computes the target's next state:
target rows whose key is not in the source, plus every source row. Callers write
that state to a new location (a path being read cannot be overwritten safely).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, functions as F, types as T

HIGH_WATER_FLOOR = datetime(1900, 1, 1)
#: So many keys of some 50 bytes each are sent to every executor at most (about 50 MB as a hash table).
FEW_KEYS = 500_000


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


class DuplicateSourceKeyError(ValueError):
    """Raised when a merge source holds two rows for one key."""


def assert_unique_keys(source: DataFrame, key: str | Sequence[str]) -> None:
    """Fail when any non-NULL key occurs twice in ``source`` (one small aggregation job)."""
    keys = _keys(key)
    dup = (source.select(*keys).dropna().groupBy(*keys).count()
           .filter(F.col("count") > 1).limit(1).collect())
    if dup:
        raise DuplicateSourceKeyError(f"merge source has several rows for key {dup[0].asDict()}")


def merge_upsert(target: DataFrame | None, source: DataFrame, key: str | Sequence[str],
                 check_unique: bool = True) -> DataFrame:
    """Update matched rows, insert the others, delete nothing.

    A NULL key never matches, so such target rows stay and such source rows are
    inserted. Two source rows for one key is an error when ``check_unique`` is set;
    pass ``False`` only where the source is unique by construction.
    """
    if check_unique:
        assert_unique_keys(source, key)
    if target is None:
        return source
    keys = _keys(key)
    kept = target.join(source.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(source)


def delete_insert(target: DataFrame | None, source: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Delete target rows whose key is in the source, then insert all source rows."""
    if target is None:
        return source
    keys = _keys(key)
    kept = target.join(source.select(*keys), on=keys, how="left_anti").select(*target.columns)
    return kept.unionByName(source)


def sync_columns(target: DataFrame, source_schema: T.StructType) -> tuple[DataFrame, list[str]]:
    """Project ``target`` onto ``source_schema`` before a merge.

    New columns are added as typed NULLs, removed ones dropped, changed types
    adopted with a cast. Returns the synced frame and the names of added columns.
    """
    present = set(target.columns)
    added = [f.name for f in source_schema.fields if f.name not in present]
    cols = [(F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in source_schema.fields]
    return target.select(*cols), added


def high_water_mark(target: DataFrame | None, col: str) -> datetime:
    """Largest value of ``col`` in ``target``, or 1900-01-01 when there is none."""
    if target is None or col not in target.columns:
        return HIGH_WATER_FLOOR
    row = target.agg(F.max(col).alias("m")).collect()[0]
    return row["m"] if row["m"] is not None else HIGH_WATER_FLOOR


def after_high_water(df: DataFrame, col: str, mark: datetime) -> DataFrame:
    """Rows strictly newer than ``mark``; the literal filter reaches the Parquet scan."""
    return df.filter(F.col(col) > F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz"))


def new_rows_only(df: DataFrame, target: DataFrame | None, key: str | Sequence[str],
                  rows: int | None = None) -> DataFrame:
    """Anti join: drop rows whose key is already in ``target``.

    ``rows`` is how many rows ``df`` has, if that was counted. Up to ``FEW_KEYS``, their keys
    go to every task that scans ``target``, so only the keys that both have are shuffled.
    """
    if target is None:
        return df
    keys = _keys(key)
    if rows is not None and rows <= FEW_KEYS:
        target = target.join(F.broadcast(df.select(*keys)), on=keys, how="left_semi")
    return df.join(target.select(*keys), on=keys, how="left_anti").select(*df.columns)


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Semi join: every row of ``df`` whose key is in ``keys``."""
    return df.join(keys, on=_keys(on), how="left_semi").select(*df.columns)


restrict_to_groups = restrict_to_keys


def impacted_keys(df: DataFrame, keys: str | Sequence[str]) -> DataFrame:
    """Distinct non-NULL keys among the given rows."""
    cols = _keys(keys)
    return df.select(*cols).dropna().distinct()
