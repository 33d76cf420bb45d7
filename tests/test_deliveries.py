"""Deliveries applied one by one, together, in parts, after stops and again: the tables must come out alike."""

from __future__ import annotations
from decimal import Decimal

import pytest
from rosterkit.plans.delivery import  change_feed
from rosterkit.session import new_work_folder
from rosterkit.sources.sinks import parts
from tests import scenario as S

TABLES = ["bronze", "validated", "rejects", "clean", "dimension", "file_quality", "history", "row_count_audit", "reject_summary"]


def rows(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


def contents(wh):
    return {t: rows(wh.read(t)) for t in TABLES} | {"change feed": rows(change_feed(wh))}


def log(spark, failed):
    """The runs with how many gate checks each failed."""
    return spark.createDataFrame([(r.batch_id, r.run_ts, n) for r, n in zip(S.RUNS, failed)],
                                 "batch_id bigint, run_ts timestamp_ntz, failed_checks bigint")


def test_a_small_delivery_leaves_loaded_keys_where_they_are(spark):
    from rosterkit.operators.incremental import new_rows_only

    folder = new_work_folder(spark, "loaded") + "/keys"
    spark.range(1000).selectExpr("id as k", "id % 7 as v").write.parquet(folder)
    delivered, loaded = spark.createDataFrame([(5, "a"), (1001, "b"), (1001, "b")], "k bigint, w string"), spark.read.parquet(folder)
    fresh = new_rows_only(delivered, loaded, "k", rows=3)
    assert rows(fresh) == rows(new_rows_only(delivered, loaded, "k")) == ["Row(k=1001, w='b')"] * 2
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # tables here are all small enough for Spark to send
    try:
        plan = new_rows_only(delivered, loaded, "k", rows=3)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    to_the_scan = plan[plan.index("LeftSemi"):plan.index("FileScan")]
    assert "SortMergeJoin" in plan and "Exchange" not in to_the_scan


def test_an_error_of_one_step_is_raised_when_all_have_ended(spark):
    from rosterkit.session import side_by_side

    ended = []
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, bad=lambda: 1 // 0, good=lambda: ended.append(spark.range(3).count()))
    assert ended == [3]


def test_only_resent_records_are_compared(spark):
    from rosterkit.plans.runs import skipped_records
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        skipped = skipped_records(S.feed(spark))
        assert "BroadcastHashJoin" in skipped._jdf.queryExecution().executedPlan().toString()
        assert [(r["batch_id"], r["first_batch_id"], r["differs"]) for r in skipped.collect()] == [(2, 1, True)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
