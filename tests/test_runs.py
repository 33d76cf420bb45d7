"""Run-level behaviour on the smallest test folder: replay, restart, rerun and the daily report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rosterkit.plans import runs
from rosterkit.plans.inputs import load_inputs

TABLES = ["bronze", "validated", "rejects", "clean", "dimension", "file_quality", "history", "row_count_audit",
          "reject_summary", "dimension_events"]
N_RUNS = 6


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_restart_after_stop_matches_uninterrupted(spark, small):
    restarted = runs.restart_after_stop(spark, small)
    assert same(restarted, runs.incremental_dimension(spark, small))


def test_rerun_last_batch_changes_nothing_but_audit(spark, small):
    rows = {r["table_name"]: r for r in runs.rerun_last_batch(spark, small).collect()}
    for name, r in rows.items():
        if name == "row_count_audit":
            assert r["rows_after"] == r["rows_before"] + 5 and r["changed_rows"] == 5
        else:
            assert r["changed_rows"] == 0 and r["rows_after"] == r["rows_before"], name


def test_audit_laws(spark, small):
    wide = runs.reconcile_layers(spark, small).collect()
    assert len(wide) == 90
    assert all(r["bronze_equals_validated"] and r["clean_equals_dimension"] and r["superseded"] >= 0 for r in wide)


def test_history_laws(spark, small):
    assert runs.check_history_integrity(spark, small).count() == 0
    h = runs.snapshot_history(spark, small)
    assert h.select("scd_id").distinct().count() == h.count()


def test_batch_split_differences_come_from_resent_records(spark, small):
    diff = runs.batch_split_equivalence(spark, small).select("npi")
    feed = load_inputs(spark, small).feed
    resent = runs.resent_records_ignored(spark, small).select("bronze_record_key")
    from rosterkit.plans import layers
    from rosterkit.functions import digits_or_null
    npis = (layers.bronze_key(feed).join(resent, "bronze_record_key", "left_semi")
            .select(digits_or_null("npi").alias("npi")).distinct())
    assert diff.join(npis, "npi", "left_anti").count() == 0


def test_incremental_clean_is_winner_over_incremental_validated(spark, small):
    from rosterkit.plans import layers
    v = runs.incremental_validated(spark, small)
    want = layers.clean_rows(v).drop("silver_loaded_at")
    got = runs.incremental_clean(spark, small).drop("silver_loaded_at")
    assert same(got, want)


def test_dimension_gold_stamp_equals_silver_stamp(spark, small):
    d = runs.incremental_dimension(spark, small)
    assert d.filter(F.col("gold_loaded_at") != F.col("silver_loaded_at")).count() == 0
