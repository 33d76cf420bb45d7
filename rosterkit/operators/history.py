"""Type-2 history: close and insert versions by column comparison, and point-in-time reads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from rosterkit.functions import surrogate_key
from rosterkit.operators.transforms import ts_literal

VALIDITY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def _differs(a: Column, b: Column, cols: Sequence[str]) -> Column:
    """True when any field differs, NULL against a value differing and NULL against NULL equal."""
    return reduce(lambda x, y: x | y, [~a[c].eqNullSafe(b[c]) for c in cols])


def _version(row: Column, columns: Sequence[str], key: str, ts: Column) -> Column:
    fields = [row[c].alias(c) for c in columns]
    return F.struct(*fields, surrogate_key(row[key], ts).alias("scd_id"), ts.alias("updated_at"),
                    ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def scd2_snapshot(history: DataFrame | None, current: DataFrame, key: str,
                  check_cols: Sequence[str], run_ts: datetime | str | Column) -> DataFrame:
    """Next state of a type-2 history after comparing it with the current table.

    A key without an open version gets one; an open version whose compared columns
    differ from the current row is closed at ``run_ts`` and a new open version is
    added; otherwise nothing changes, even when uncompared columns did. Closed
    versions never change and keys missing from ``current`` stay open. One full
    outer join on the key does the comparison.
    """
    ts = ts_literal(run_ts)
    columns = current.columns
    if history is None:
        return current.select(_version(F.struct(*columns), columns, key, ts).alias("v")).select("v.*")
    hist_cols = history.columns
    closed = history.filter(F.col("valid_to").isNotNull())
    open_rows = history.filter(F.col("valid_to").isNull()).select(
        F.col(key).alias("_k"), F.struct(*hist_cols).alias("o"))
    cur = current.select(F.col(key).alias("_k"), F.struct(*columns).alias("c"))
    joined = open_rows.join(cur, on="_k", how="full_outer")
    o, c = F.col("o"), F.col("c")
    closed_now = o.withField("valid_to", ts)
    new_version = _version(c, columns, key, ts)
    versions = (F.when(o.isNull(), F.array(new_version))
                 .when(c.isNull(), F.array(o))
                 .when(_differs(o, c, check_cols), F.array(closed_now, new_version))
                 .otherwise(F.array(o)))
    return (joined.select(F.explode(versions).alias("v")).select(*[F.col("v." + n).alias(n) for n in hist_cols])
            .unionByName(closed))


def replay_versions(history: DataFrame | None, states: DataFrame, key: str, check_cols: Sequence[str],
                    state_ts: str = "_state_ts") -> DataFrame:
    """Apply many snapshot runs at once.

    ``states`` holds, per key and run, the current row as it stood after that run
    (column ``state_ts`` is the run time; runs without a change may be left out).
    The result equals calling ``scd2_snapshot`` once per run in time order: a run
    opens a version when its row differs, in the compared columns, from the row of
    the key's previous state or open version. The window is partitioned by key and
    holds at most one row per run and key, so a hot key stays small.
    """
    columns = [c for c in states.columns if c != state_ts]
    hist_cols = columns + VALIDITY_COLUMNS
    seq = states.select(*columns, F.col(state_ts).alias("_ts"), F.lit(False).alias("_is_open"))
    closed = None
    if history is not None:
        closed = history.filter(F.col("valid_to").isNotNull()).select(*hist_cols)
        open_rows = history.filter(F.col("valid_to").isNull())
        seq = seq.unionByName(open_rows.select(*columns, F.col("valid_from").alias("_ts"),
                                               F.lit(True).alias("_is_open")))
        keep_open = open_rows.select(*hist_cols)
    by_key = Window.partitionBy(key).orderBy(F.col("_ts"), F.col("_is_open").desc())
    tracked = F.struct(*check_cols)
    prev = F.lag(tracked).over(by_key)
    seq = seq.withColumn("_prev", prev).withColumn("_cur", tracked)
    opens = seq.filter(~F.col("_is_open") & (F.col("_prev").isNull() | _differs(F.col("_prev"), F.col("_cur"), check_cols)))
    ts = F.col("_ts")
    new_versions = opens.select(*columns, surrogate_key(F.col(key), ts).alias("scd_id"), ts.alias("updated_at"),
                                ts.alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    versions = new_versions if history is None else new_versions.unionByName(keep_open)
    nxt = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    out = versions.withColumn("valid_to", nxt).select(*hist_cols)
    return out if closed is None else out.unionByName(closed)


def with_validity(rows: DataFrame, key: str, begins: str, ends: str) -> DataFrame:
    """Rows that are versions already, from the time in ``begins`` to that in ``ends``, with the columns of a history."""
    ts = F.col(begins)
    return rows.select(*[c for c in rows.columns if c not in (begins, ends)], surrogate_key(F.col(key), ts).alias("scd_id"),
                       ts.alias("updated_at"), ts.alias("valid_from"), F.col(ends).alias("valid_to"))


def as_of(history: DataFrame, ts: datetime | str | Column) -> DataFrame:
    """The version of each key in force at ``ts``: valid_from <= ts < valid_to (NULL is open-ended)."""
    t = ts_literal(ts)
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
