"""Reports, checks and run-level jobs over a folder of made-up records, against rows worked out by hand."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rosterkit.plans import curated, reports, runs
from rosterkit.schemas import FEED_COLUMNS
from rosterkit.streaming import jobs
from tests import scenario as S

IVO, LUMEN, WREN = S.IVO["npi"], S.LUMEN["npi"], S.WREN["npi"]
NIGHTS = [run.run_ts for run in S.RUNS]
WREN_AT_LAST = S.record(3, "sftp-e.csv", 1, 10, **S.WREN, phone="503-555-9999")
MORE = [
    # Another system knows Ivo by another TIN, as of an earlier day.
    S.record(3, "sftp-d.csv", 1, 3, **S.IVO | dict(tin="440000099"), phone="503 555 0002"),
    S.record(3, "web-d.csv", 1, 9, provider_id="T-odd", npi="22", provider_first_name="odd", provider_last_name="one", state="Ore"),
    S.record(3, "web-e.csv", 1, 8, **S.WREN, source_system=None),
    WREN_AT_LAST, WREN_AT_LAST,
    S.record(3, "sftp-f.csv", 1, 10, **S.LUMEN | dict(organization_name="lumen gait and balance", tin="440000026")),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("roster"))
    S.feed(spark, [*S.DELIVERIES, *MORE]).write.parquet(f"{path}/provider_feed.parquet")
    log = [(run.batch_id, run.run_id, run.run_ts) for run in S.RUNS]
    spark.createDataFrame(log, "batch_id bigint, run_id string, run_ts timestamp_ntz").write.parquet(f"{path}/feed_batches.parquet")
    return path


def found(df, *columns):
    return sorted((tuple(row) for row in df.select(*columns).collect()), key=str)


def test_rejects(spark, folder):
    rows = found(curated.build_rejects(spark, folder), "provider_id", "source_file_name", "reject_reasons", "rejected_at")
    assert rows == [("T-none", "web-c.csv", ["INDIVIDUAL_NAME_MISSING"], NIGHTS[2]),
                    ("T-odd", "web-d.csv", ["NPI_NOT_10_DIGITS", "TIN_NULL", "INVALID_STATE"], NIGHTS[2]),
                    ("T-wren", "sftp-a.csv", ["INVALID_STATE"], NIGHTS[2])]
    assert found(reports.reject_reason_pairs(spark, folder), "reason_a", "reason_b", "n_rows") == [
        ("NPI_NOT_10_DIGITS", "INVALID_STATE", 1), ("NPI_NOT_10_DIGITS", "TIN_NULL", 1), ("TIN_NULL", "INVALID_STATE", 1)]
    assert found(reports.npis_missing_from_dimension(spark, folder), "npi", "n_rejected", "reason_texts") == [
        ("22", 1, ["NPI_NOT_10_DIGITS|TIN_NULL|INVALID_STATE"]), ("2200000041", 1, ["INDIVIDUAL_NAME_MISSING"])]


def test_superseded_records(spark, folder):
    rows = reports.superseded_records(spark, folder)
    assert found(rows, "npi", F.day("ingested_at"), "source_system", F.day("winner_ingested_at")) == sorted([
        (IVO, 1, "portal_selfserve", 6), (IVO, 2, "portal_selfserve", 6), (IVO, 5, "portal_selfserve", 6),
        (IVO, 3, "legacy_sftp", 6), (LUMEN, 5, "legacy_sftp", 10), (LUMEN, 9, "legacy_sftp", 10),
        (WREN, 9, "legacy_sftp", 10), (WREN, 8, None, 10), (WREN, 10, "legacy_sftp", 10)], key=str)
    assert rows.where("bronze_record_key = winner_bronze_record_key").count() == 2  # Ivo's first, sent again, and Wren's repeat


def test_conflicts_between_records(spark, folder):
    assert found(reports.npi_tin_conflicts(spark, folder), "npi", "n_tins", "tins", "n_rows") == [
        (IVO, 2, ["440000017", "440000099"], 5), (LUMEN, 2, ["440000025", "440000026"], 3)]
    assert found(reports.cross_system_disagreement(spark, folder), "npi", "column_name", "n_systems", "n_values") == [
        (IVO, "phone", 2, 2), (IVO, "tin", 2, 2)]
    assert found(reports.shared_phone_npis(spark, folder), "phone", "n_npis", "npis") == [("5035559999", 2, [IVO, WREN])]


def test_most_frequent_npis(spark, folder):
    columns = ("npi_rank", "npi", "n_rows", "n_systems", "n_provider_ids")
    expected = [(1, IVO, 5, 2, 1), (2, WREN, 5, 1, 1), (3, LUMEN, 3, 1, 1), (4, "22", 1, 1, 1), (5, "2200000041", 1, 1, 1)]
    assert found(reports.top_npis_by_records(spark, folder), *columns) == expected
    assert found(reports.top_npis_by_records(spark, folder, k=2), *columns) == expected[:2]


def test_history_reports(spark, folder):
    listing = [tuple(r) for r in runs.provider_history_listing(spark, folder).select(
        "npi", "valid_from", "valid_to", "tin", "provider_display_name", "network_status", "is_current").collect()]
    first, second, third = NIGHTS
    assert listing == [
        (IVO, first, second, "440000017", "Ivo Quill", "ACTIVE", False), (IVO, second, None, "440000017", "Ivo Quill", "PENDING", True),
        (LUMEN, second, third, "440000025", "Lumen Gait Lab", "ACTIVE", False),
        (LUMEN, third, None, "440000026", "Lumen Gait And Balance", "ACTIVE", True),
        (WREN, third, None, "440000033", "Wren Osk", "ACTIVE", True)]
    assert found(runs.provider_change_log(spark, folder), "npi", "changed_columns") == [
        (IVO, ["network_status"]), (LUMEN, ["tin", "provider_display_name"])]
    assert found(runs.provider_status_transitions(spark, folder), "from_status", "to_status", "n_transitions") == [("ACTIVE", "PENDING", 1)]
    assert found(runs.provider_sk_churn(spark, folder), "npi", "n_keys", "n_versions") == [(LUMEN, 2, 2)]


def test_audit_reports(spark, folder):
    listing = [tuple(r) for r in runs.audit_listing(spark, folder).select("invocation_id", "model_name", "row_count").collect()]
    sizes = {"night-3": (14, 3, 3, 3, 14), "night-2": (5, 2, 2, 1, 5), "night-1": (3, 1, 1, 1, 3)}
    tables = ("bronze", "clean", "dimension", "rejects", "validated")
    assert listing == [(run, table, n) for run, counts in sizes.items() for table, n in zip(tables, counts)]
    drift = runs.volume_drift(spark, folder).where("model_name = 'rejects'")
    assert found(drift, "invocation_id", "row_count", "previous_count", "delta", "pct_change") == [
        ("night-1", 1, None, None, None), ("night-2", 1, 1, 0, 0.0), ("night-3", 3, 1, 2, 2.0)]
    assert found(runs.reject_counts_by_run(spark, folder), "batch_id", "reject_reason_text", "new_rejects", "previous_rejects") == [
        (1, "INVALID_STATE", 1, None), (3, "INDIVIDUAL_NAME_MISSING", 1, None), (3, "NPI_NOT_10_DIGITS|TIN_NULL|INVALID_STATE", 1, None)]


def test_a_record_sent_again_differs_by_a_microsecond(spark):
    first = S.record(1, "web-a.csv", 1, 1, **S.IVO)
    again = (*first[:-1], 2)
    later = (*first[:-2], first[FEED_COLUMNS.index("ingested_at")] + timedelta(microseconds=1), 3)
    assert found(runs.skipped_records(S.feed(spark, [first, again, later])), "batch_id", "first_batch_id", "differs") == [
        (2, 1, False), (3, 1, True)]


def test_a_day_is_emitted_once_when_the_watermark_has_passed_it(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    log = spark.createDataFrame([(run.batch_id, run.run_id, run.run_ts) for run in S.RUNS],
                                "batch_id bigint, run_id string, run_ts timestamp_ntz")
    days = {1: [1, 2], 2: [1, 5], 3: [2, 4, 9]}  # day 2 comes too late in the third delivery
    for batch, ingested in days.items():
        rows = [S.record(batch, f"web-{batch}.csv", n, day, **S.IVO) for n, day in enumerate(ingested)]
        S.feed(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        query = jobs.start_daily_reject_stream(spark, landing, log, state, str(tmp_path / "checkpoint"))
        query.processAllAvailable()
        query.stop()
    final = spark.read.parquet(f"{state}/*").where("is_final")
    assert found(final, F.day("window_start"), "total_records") == [(1, 2), (2, 1), (4, 1), (5, 1)]
    assert found(jobs.daily_reject_counts(spark, state), "window_start", "total_records", "rejected_records") == [
        (datetime(2027, 3, day), n, 0) for day, n in ((1, 2), (2, 1), (4, 1), (5, 1), (9, 1))]
