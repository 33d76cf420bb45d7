"""Every kind of gate check fails on made-up dirty tables and passes on clean ones."""

from __future__ import annotations

from decimal import Decimal
from rosterkit.operators.incremental import DuplicateSourceKeyError, delete_insert, merge_upsert, sync_columns


def test_merges(spark):
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], "k string, v int")
    source = spark.createDataFrame([("b", 2), ("c", 2), (None, 2)], "k string, v int")
    got = sorted((str(r["k"]), r["v"]) for r in merge_upsert(target, source, "k").collect())
    assert got == [("None", 1), ("None", 2), ("a", 1), ("b", 2), ("c", 2)]
    dup = spark.createDataFrame([("b", 2), ("b", 3)], "k string, v int")
    try:
        merge_upsert(target, dup, "k")
        raise AssertionError("duplicate source keys must fail")
    except DuplicateSourceKeyError:
        pass
    di = delete_insert(target.filter("k is not null"), source.filter("k is not null"), "k")
    assert sorted((r["k"], r["v"]) for r in di.collect()) == [("a", 1), ("b", 2), ("c", 2)]


def test_sync_columns_adds_and_drops(spark):
    old = spark.createDataFrame([("a", 1, "x")], "k string, v int, gone string")
    new_schema = spark.createDataFrame([], "k string, v bigint, added timestamp_ntz").schema
    synced, added = sync_columns(old, new_schema)
    assert added == ["added"] and synced.schema == new_schema and synced.first()["added"] is None
