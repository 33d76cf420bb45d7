"""Jobs over the incremental provider tables: deliveries applied run by run.

``replay`` applies every delivery of the log in one set-based pass and returns the
warehouse; it is what a backfill or catch-up runs. ``run_daily`` applies the
deliveries one at a time with the quality gate between the curated tables and the
history and audit, as the daily job does.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rosterkit.operators.history import as_of
from rosterkit.operators.transforms import union_all
from rosterkit.plans import layers
from rosterkit.plans.curated import one_shot
from rosterkit.plans.delivery import Run, advance, change_feed, resent_keys
from rosterkit.plans.dq import run_gate
from rosterkit.plans.inputs import load_inputs
from rosterkit.plans.warehouse import Warehouse
from rosterkit.schemas import (
    AUDITED_TABLES, BRONZE_COLUMNS, CLEAN_COLUMNS, DIMENSION_COLUMNS, FEED_COLUMNS, FILE_QUALITY_COLUMNS,
    HISTORY_COLUMNS, REJECT_COLUMNS, REJECT_SUMMARY_COLUMNS, TRACKED_COLUMNS, VALIDATED_COLUMNS,
)
from rosterkit.session import new_work_folder
from rosterkit.sources.sinks import file_stamps

_REPLAYS: dict[tuple, Warehouse] = {}


def delivery_log(spark: SparkSession, folder: str) -> list[Run]:
    """The runs of the delivery log in batch order (one small row per delivery)."""
    rows = load_inputs(spark, folder).batches.orderBy("batch_id").collect()
    return [Run(r["batch_id"], r["run_id"], r["run_ts"]) for r in rows]


def replay(spark: SparkSession, folder: str, feed_table: str = "provider_feed",
           history_and_audit: bool = True) -> Warehouse:
    """The warehouse after all deliveries, applied in one pass to a fresh one.

    Reused within a session until a file of the landing feed or the delivery log changes.
    """
    key = (spark.sparkContext.applicationId, history_and_audit,
           file_stamps(spark, f"{folder}/{feed_table}.parquet", f"{folder}/feed_batches.parquet"))
    if key not in _REPLAYS:
        wh = Warehouse(spark, new_work_folder(spark, "replay"))
        advance(wh, load_inputs(spark, folder, feed_table).feed, delivery_log(spark, folder), history=history_and_audit,
                audit=history_and_audit)
        _REPLAYS[key] = wh.pin()
    return _REPLAYS[key]


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return replay(spark, folder).read(table)


def incremental_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after every delivery: only records whose key no earlier run loaded."""
    return _read(spark, folder, "bronze").select(*BRONZE_COLUMNS)


def incremental_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Validated after every delivery: each bronze record validated once, in its loading run."""
    return _read(spark, folder, "validated").select(*VALIDATED_COLUMNS)


def incremental_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine after every delivery."""
    return _read(spark, folder, "rejects").select(*REJECT_COLUMNS)


def incremental_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean after every delivery: winners upserted per run."""
    return _read(spark, folder, "clean").select(*CLEAN_COLUMNS)


def incremental_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension after every delivery, merged from clean rows newer than its mark."""
    return _read(spark, folder, "dimension").select(*DIMENSION_COLUMNS)


def incremental_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """File-quality facts after every delivery; touched files recounted over all their rows."""
    return _read(spark, folder, "file_quality").select(*FILE_QUALITY_COLUMNS)


def incremental_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reject summary as refreshed after the last delivery."""
    return _read(spark, folder, "reject_summary").select(*REJECT_SUMMARY_COLUMNS)


def snapshot_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of the dimension across all runs."""
    return _read(spark, folder, "history").select(*HISTORY_COLUMNS)


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes of the five curated tables after every run."""
    return _read(spark, folder, "row_count_audit").select("invocation_id", "model_name", "audit_key", "row_count",
                                                          "audited_at")


def dimension_changes_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Which NPIs each run inserted into or updated in the dimension."""
    return change_feed(replay(spark, folder))


def impacted_npis_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the NPIs whose valid records arrived in it."""
    v = _read(spark, folder, "validated")
    return v.filter(F.col("is_valid_record") & F.col("npi").isNotNull()).select("batch_id", "npi").distinct()


def reject_counts_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """New rejects per run and reason combination, with the reason's previous count."""
    rejects = _read(spark, folder, "rejects")
    runs = load_inputs(spark, folder).batches
    per_run = (rejects.groupBy(F.col("rejected_at").alias("run_ts"), "reject_reason_text")
                      .agg(F.count(F.lit(1)).alias("new_rejects"))
                      .join(runs, "run_ts"))
    prev = F.lag("new_rejects").over(Window.partitionBy("reject_reason_text").orderBy("batch_id"))
    return per_run.select("batch_id", "reject_reason_text", "run_id", "run_ts", "new_rejects",
                          prev.alias("previous_rejects"))


def audit_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The row-count audit, newest run first, tables by name within a run."""
    return row_count_audit(spark, folder).orderBy(F.col("audited_at").desc(), F.col("model_name").asc())


def volume_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Change in each table's row count since the previous audited run."""
    audit = row_count_audit(spark, folder)
    prev = F.lag("row_count").over(Window.partitionBy("model_name").orderBy("audited_at"))
    return (audit.withColumn("previous_count", prev)
                 .withColumn("delta", F.col("row_count") - F.col("previous_count"))
                 .withColumn("pct_change", F.when(F.col("previous_count") != 0,
                                                  F.col("delta").cast("double") / F.col("previous_count")))
                 .select("model_name", "invocation_id", "audited_at", "row_count", "previous_count", "delta",
                         "pct_change"))


def reconcile_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: bronze equals validated, clean equals dimension, and the superseded count."""
    audit = row_count_audit(spark, folder)
    wide = audit.groupBy("invocation_id", "audited_at").pivot("model_name", AUDITED_TABLES).agg(F.first("row_count"))
    return wide.select("invocation_id", "audited_at", *AUDITED_TABLES,
                       (F.col("bronze") == F.col("validated")).alias("bronze_equals_validated"),
                       (F.col("clean") == F.col("dimension")).alias("clean_equals_dimension"),
                       (F.col("validated") - F.col("rejects") - F.col("clean")).alias("superseded"))


def provider_history_listing(spark: SparkSession, folder: str) -> DataFrame:
    """All history versions by NPI and start of validity."""
    h = snapshot_history(spark, folder)
    return (h.select("npi", "valid_from", "valid_to", "tin", "provider_display_name", "network_status",
                     "address_line_1", "phone", "email", F.col("valid_to").isNull().alias("is_current"))
             .orderBy("npi", "valid_from"))


AS_OF_TS = "2026-02-15 00:00:00"


def provider_as_of(spark: SparkSession, folder: str, ts: str = AS_OF_TS) -> DataFrame:
    """The version of each provider in force at ``ts``."""
    return as_of(snapshot_history(spark, folder), ts).select(*DIMENSION_COLUMNS, "valid_from", "valid_to")


def _version_pairs(h: DataFrame) -> DataFrame:
    w = Window.partitionBy("npi").orderBy("valid_from")
    return h.withColumn("prev", F.lag(F.struct(*TRACKED_COLUMNS)).over(w))


def provider_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """For each version after an NPI's first, the tracked columns that changed."""
    pairs = _version_pairs(snapshot_history(spark, folder)).filter(F.col("prev").isNotNull())
    changed = F.filter(F.array(*[F.when(~F.col("prev")[c].eqNullSafe(F.col(c)), F.lit(c)) for c in TRACKED_COLUMNS]),
                       lambda x: x.isNotNull())
    return pairs.select("npi", "valid_from", changed.alias("changed_columns"))


def provider_sk_churn(spark: SparkSession, folder: str) -> DataFrame:
    """NPIs whose surrogate key changed across their history."""
    h = snapshot_history(spark, folder)
    return (h.groupBy("npi").agg(F.count_distinct("provider_sk").alias("n_keys"), F.count(F.lit(1)).alias("n_versions"))
             .filter(F.col("n_keys") >= 2))


def provider_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of network-status changes between consecutive versions."""
    h = snapshot_history(spark, folder)
    w = Window.partitionBy("npi").orderBy("valid_from")
    pairs = h.select(F.lag("network_status").over(w).alias("from_status"), F.col("network_status").alias("to_status"),
                     F.row_number().over(w).alias("_n"))
    return (pairs.filter((F.col("_n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
                 .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_transitions")))


def check_history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """NPIs whose history breaks a law: one open version, no overlaps, no empty intervals."""
    return history_violations(snapshot_history(spark, folder))


def history_violations(h: DataFrame) -> DataFrame:
    w = Window.partitionBy("npi").orderBy("valid_from", "valid_to")
    per_npi = h.groupBy("npi").agg(F.count_if(F.col("valid_to").isNull()).alias("n_open"),
                                   F.count_if(F.col("valid_to") <= F.col("valid_from")).alias("n_empty"))
    # Sorted by start, intervals overlap exactly when one starts before the previous ends.
    seq = h.select("npi", "valid_from", "valid_to", F.lag("valid_to").over(w).alias("prev_to"),
                   F.row_number().over(w).alias("_n"))
    overlaps = (seq.filter((F.col("_n") > 1) & (F.col("prev_to").isNull() | (F.col("valid_from") < F.col("prev_to"))))
                   .select("npi").distinct().select("npi", F.lit("overlap").alias("problem")))
    open_bad = per_npi.filter(F.col("n_open") != 1).select("npi", F.lit("open_versions").alias("problem"))
    empty = per_npi.filter(F.col("n_empty") > 0).select("npi", F.lit("empty_interval").alias("problem"))
    return open_bad.unionByName(overlaps).unionByName(empty)


def batch_split_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """NPIs whose clean row differs between the run-by-run and the one-shot build."""
    cols = [c for c in CLEAN_COLUMNS if c not in ("npi", "silver_loaded_at")]
    inc = incremental_clean(spark, folder).select("npi", F.struct(*cols).alias("a"))
    once = one_shot(spark, folder).clean.select("npi", F.struct(*cols).alias("b"))
    j = inc.join(once, "npi", "full_outer")
    side = (F.when(F.col("a").isNull(), F.lit("one_shot_only")).when(F.col("b").isNull(), F.lit("incremental_only"))
             .otherwise(F.lit("both")))
    return j.filter(F.col("a").isNull() | F.col("b").isNull() | ~F.col("a").eqNullSafe(F.col("b"))).select(
        "npi", side.alias("side"))


def resent_records_ignored(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows the incremental bronze skipped because an earlier run loaded their key."""
    return skipped_records(load_inputs(spark, folder).feed)


def skipped_records(feed: DataFrame) -> DataFrame:
    """Rows of ``feed`` whose key an earlier batch holds.

    A skipped row differs when no row loaded under its key has the same 22 values.
    Contents are compared through a digest of their JSON form (NULL fields left out,
    so NULLs compare equal) with one join, rather than collecting each key's
    contents: rows with missing lineage all share one key.
    """
    # As text, a time keeps its microseconds; JSON would cut them.
    values = [F.col(c).cast("string").alias(c) for c in FEED_COLUMNS]
    digest = F.sha2(F.to_json(F.struct(*values)), 256)
    keyed = layers.bronze_key(feed)
    # Only what was sent again, and what was loaded under its key, is compared.
    tagged = (keyed.join(resent_keys(keyed.select("bronze_record_key", "batch_id")), "bronze_record_key")
              .select("bronze_record_key", "batch_id", "first_batch_id", digest.alias("_digest")))
    loaded = (tagged.filter(F.col("batch_id") == F.col("first_batch_id"))
                    .select("bronze_record_key", "_digest", F.lit(True).alias("_same")).distinct())
    skipped = tagged.filter(F.col("batch_id") > F.col("first_batch_id"))
    return (skipped.join(loaded, ["bronze_record_key", "_digest"], "left")
                   .select("bronze_record_key", "batch_id", "first_batch_id",
                           F.col("_same").isNull().alias("differs")))


def _daily_summary(wh: Warehouse, run: Run) -> dict:
    ts = F.lit(run.run_ts.isoformat(sep=" ")).cast("timestamp_ntz")
    tables = {"bronze": (wh.read("bronze"), F.col("loaded_at") == ts),
              "validated": (wh.read("validated"), F.col("silver_loaded_at") == ts),
              "rejects": (wh.read("rejects"), F.col("rejected_at") == ts),
              "clean": (wh.read("clean"), F.lit(True)), "dimension": (wh.read("dimension"), F.lit(True))}
    frames = [df.agg(F.count_if(cond).alias("n")).select(F.lit(name).alias("t"), "n")
              for name, (df, cond) in tables.items() if df is not None]
    out = {name: 0 for name in tables}
    if frames:
        u = frames[0]
        for f in frames[1:]:
            u = u.unionByName(f)
        out.update({r["t"]: r["n"] for r in u.collect()})
    return out


def _gate_tables(wh: Warehouse) -> dict:
    return {"bronze": wh.read("bronze"), "validated": wh.read("validated"), "clean": wh.read("clean"),
            "rejects": wh.read("rejects"), "dimension": wh.read("dimension"), "file_quality": wh.read("file_quality")}


def gate_failures(wh: Warehouse) -> int:
    """Number of failed gate checks on the warehouse's curated tables as they stand."""
    tables = _gate_tables(wh)
    if any(v is None for v in tables.values()):
        present = {k: v for k, v in tables.items() if v is not None}
        if not present:
            return 0
        from rosterkit.operators.checks import quality_gate
        from rosterkit.plans.dq import GATE_CHECKS
        res = quality_gate(present, [c for c in GATE_CHECKS if c.table in present])
    else:
        res = run_gate(tables)
    return res.agg(F.count_if(~F.col("passed")).alias("n")).collect()[0]["n"]


def run_daily(spark: SparkSession, wh: Warehouse, feed: DataFrame, runs: list[Run],
              history_and_audit: str = "gated") -> list[dict]:
    """Apply deliveries one at a time; returns one summary per run.

    ``history_and_audit`` is ``gated`` (written only when the gate passes) or ``always``.
    """
    log = []
    for run in runs:
        outcome = {}

        def gate(w, outcome=outcome):
            failed = gate_failures(w)
            outcome["failed_checks"] = failed
            return failed == 0 or history_and_audit == "always"

        advance(wh, feed, [run], gate=gate)
        summary = _daily_summary(wh, run)
        log.append({"batch_id": run.batch_id, "run_id": run.run_id, "run_ts": run.run_ts,
                    "bronze_added": summary["bronze"], "validated_added": summary["validated"],
                    "rejects_added": summary["rejects"], "clean_rows": summary["clean"],
                    "dimension_rows": summary["dimension"], "failed_checks": outcome.get("failed_checks", 0),
                    "gate_passed": outcome.get("failed_checks", 0) == 0})
    return log


def table_diff(before: Warehouse, after: Warehouse, table: str) -> tuple[int, int, int]:
    """Rows of a table before and after, and how many are in one of the two states alone, repeats counted."""
    sizes = [0 if (rows := wh.read(table)) is None else rows.count() for wh in (before, after)]
    sides = [(before.besides(after).read(table), 1), (after.besides(before).read(table), -1)]
    changed = [rows.withColumn("_side", F.lit(side)) for rows, side in sides if rows is not None]
    if not changed:
        return *sizes, 0
    columns = [c for c in changed[0].columns if c != "_side"]
    left = union_all(changed).groupBy(*columns).agg(F.abs(F.sum("_side")).alias("_left"))
    return *sizes, left.agg(F.coalesce(F.sum("_left"), F.lit(0))).first()[0]


RERUN_TABLES = [("bronze", "bronze"), ("validated", "validated"), ("rejects", "rejects"), ("clean", "clean"),
                ("dimension", "dimension"), ("file_quality", "file_quality"), ("history", "history"),
                ("row_count_audit", "row_count_audit")]


def rerun_last_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Run the last delivery again an hour later and report what changed per table."""
    runs = delivery_log(spark, folder)
    feed = load_inputs(spark, folder).feed
    wh = Warehouse(spark, new_work_folder(spark, "rerun"))
    advance(wh, feed, runs)
    before = wh.pin()
    last = runs[-1]
    advance(wh, feed, [Run(last.batch_id, f"rerun-{last.batch_id}", last.run_ts + timedelta(hours=1))])
    rows = []
    for name, table in RERUN_TABLES:
        b, a, c = table_diff(before, wh, table)
        rows.append((name, b, a, c))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint, changed_rows bigint")


def restart_after_stop(spark: SparkSession, folder: str, stop_batch: int = 45) -> DataFrame:
    """A run halted after bronze and validated, then restarted, ends as if never stopped."""
    runs = delivery_log(spark, folder)
    feed = load_inputs(spark, folder).feed
    wh = Warehouse(spark, new_work_folder(spark, "restart"))
    before = [r for r in runs if r.batch_id < stop_batch]
    stopped = [r for r in runs if r.batch_id == stop_batch]
    after = [r for r in runs if r.batch_id > stop_batch]
    if before:
        advance(wh, feed, before)
    advance(wh, feed, stopped, stop_after="validated")
    advance(wh, feed, stopped)
    if after:
        advance(wh, feed, after)
    return wh.read("dimension").select(*DIMENSION_COLUMNS)


def schema_sync_file_quality(spark: SparkSession, folder: str, split_batch: int = 45) -> DataFrame:
    """Merge into a file-quality table whose earlier layout lacks the high-water column.

    The earlier state (files of batches up to ``split_batch``, without
    ``max_silver_loaded_at``) is synced to the current columns, and since it has no
    mark every file is recounted at the latest run.
    """
    from rosterkit.plans.delivery import file_quality_merge
    from rosterkit.operators.transforms import ts_literal
    s = one_shot(spark, folder)
    early_ts = [r for r in delivery_log(spark, folder) if r.batch_id == split_batch][0].run_ts
    old = layers.file_quality_rows(s.validated.filter(F.col("batch_id") <= split_batch), ts_literal(early_ts))
    prev = old.drop("max_silver_loaded_at")
    return file_quality_merge(s.validated, prev, s.inputs.last_run_ts).select(*FILE_QUALITY_COLUMNS)


def gate_failures_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Failures of each quality-gate check on the curated tables as they stood after every run."""
    from rosterkit.plans.gate_timeline import gate_timeline, table_changes
    wh = replay(spark, folder)
    changes = table_changes(wh.read("validated"), wh.read("bronze"), wh.read("rejects"), wh.read("clean_events"),
                            wh.read("dimension_events"))
    return gate_timeline(changes, load_inputs(spark, folder).batches).withColumn(
        "passed", F.col("failures") == 0)
