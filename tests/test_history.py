"""Type-2 history operators on made-up rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from rosterkit.operators.history import as_of, replay_versions, scd2_snapshot

T1, T2, T3 = datetime(2026, 1, 1), datetime(2026, 1, 2), datetime(2026, 1, 3)
DDL = "k string, a string, b string, note string"


def test_snapshot_cases(spark):
    h1 = scd2_snapshot(None, spark.createDataFrame([("x", "1", "p", "n1"), ("y", "1", None, "n1")], DDL),
                       "k", ["a", "b"], T1)
    cur = spark.createDataFrame([("x", "1", "p", "changed"), ("y", "1", "q", "n1"), ("z", "9", None, "n")], DDL)
    h2 = scd2_snapshot(h1, cur, "k", ["a", "b"], T2).cache()
    rows = {(r["k"], r["valid_from"]): r for r in h2.collect()}
    assert len(rows) == 4
    assert rows[("x", T1)]["valid_to"] is None and rows[("x", T1)]["note"] == "n1"
    assert rows[("y", T1)]["valid_to"] == T2 and rows[("y", T2)]["b"] == "q"
    assert rows[("z", T2)]["valid_to"] is None
    h3 = scd2_snapshot(h2, spark.createDataFrame([("y", "1", "q", "n1")], DDL), "k", ["a", "b"], T3)
    assert h3.filter(F.col("valid_to").isNull()).count() == 3


def test_replay_equals_sequential_snapshots(spark):
    states = [
        (T1, [("x", "1", "p", "n"), ("y", "1", "p", "n")]),
        (T2, [("x", "1", "p", "other"), ("y", "2", "p", "n")]),
        (T3, [("x", None, "p", "n"), ("y", "2", "p", "n")]),
    ]
    seq = None
    for ts, rows in states:
        seq = scd2_snapshot(seq, spark.createDataFrame(rows, DDL), "k", ["a", "b"], ts)
    flat = [(ts, *r) for ts, rows in states for r in rows]
    st = spark.createDataFrame(flat, "_state_ts timestamp_ntz, " + DDL).select("k", "a", "b", "note", "_state_ts")
    rep = replay_versions(None, st, "k", ["a", "b"])
    cols = seq.columns
    assert seq.exceptAll(rep.select(*cols)).count() == 0 and rep.select(*cols).exceptAll(seq).count() == 0


def test_as_of(spark):
    h = spark.createDataFrame([("x", T1, T2), ("x", T2, None)], "k string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert [r["valid_from"] for r in as_of(h, T1).collect()] == [T1]
    assert [r["valid_from"] for r in as_of(h, T2).collect()] == [T2]
    assert as_of(h, datetime(2025, 1, 1)).count() == 0
