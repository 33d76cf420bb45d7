"""Deliveries whose re-sent records replace the loaded ones.

The daily job ignores a record that is sent again under its old system, file and number.
Sources that mend records this way need the opposite: here the newest delivery of a record
counts, valid or not, and what it replaces is kept aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rosterkit.operators.incremental import impacted_keys, merge_upsert, restrict_to_keys
from rosterkit.operators.transforms import ts_literal, union_all
from rosterkit.plans import layers
from rosterkit.plans.delivery import (
    Run, as_columns_are_now, differences, extend_history, load_rejects, load_validated, parts_to_take, refresh_reject_summary, runs_frame,
    stage,
)
from rosterkit.plans.inputs import load_inputs
from rosterkit.plans.runs import delivery_log
from rosterkit.plans.warehouse import Warehouse
from rosterkit.schemas import DIMENSION_COLUMNS
from rosterkit.session import new_work_folder

KEY = "bronze_record_key"


def advance_with_corrections(wh: Warehouse, feed: DataFrame, runs: list[Run]) -> None:
    """Apply the landing batches of ``runs``; a record's latest batch replaces its earlier ones in every table.

    A provider whose record was replaced gets the best of its remaining valid records, and leaves
    the dimension if there is none. Replaced records go to the table ``replaced``, with the time and
    the id of the run that replaced them. All tables change in one step, so a run that was stopped is
    simply run again, and a delivery that was taken already changes nothing. History and change feed
    get the state after the last of ``runs``; the row-count audit isn't written.
    """
    before, frame = wh.pin(), runs_frame(wh.spark, runs)
    landed = feed.filter(F.col("batch_id").isin([run.batch_id for run in runs]))
    taken = parts_to_take(wh, landed)
    if not taken:
        return
    # Counts that go by parts are made anew, as parts are rewritten here.
    draft = wh.draft(without=("growth", "reject_summary"))
    fresh = landed.filter(F.col("batch_id").isin([part.batch_id for part in taken]))
    stamped = layers.bronze_key(fresh).join(frame.select("batch_id", F.col("run_ts").alias("_run_ts")), "batch_id")
    arrived = stage(draft, layers.bronze_rows(stamped, F.col("_run_ts")), "arrived")

    stored = before.read("bronze")
    held = None if stored is None else restrict_to_keys(stored, impacted_keys(arrived, KEY), KEY)
    known = arrived if held is None else arrived.unionByName(held, allowMissingColumns=True)
    # A row for each record and batch it came in, so the windows stay small.
    following = F.lead("batch_id").over(Window.partitionBy(KEY).orderBy("batch_id"))
    versions = stage(draft, known.select(KEY, "batch_id").distinct().withColumn("_next", following), "versions")
    outdated = versions.filter("_next is not null")
    by_run = frame.select(F.col("batch_id").alias("_next"), F.col("run_id").alias("replaced_by"), F.col("run_ts").alias("replaced_at"))
    draft.append("replaced", known.join(outdated, [KEY, "batch_id"]).join(by_run, "_next", "left").drop("_next"))

    touched = []
    if held is not None:
        gone = stage(draft, restrict_to_keys(held, outdated, [KEY, "batch_id"]).select(KEY).distinct(), "gone")
        touched.append(restrict_to_keys(before.read("validated"), gone, KEY))
        for table in ("bronze", "validated", "rejects"):
            remove_records(draft, table, gone)
    upto = draft.last("validated")
    draft.append("bronze", arrived.join(outdated, [KEY, "batch_id"], "left_anti").select(*arrived.columns),
                 ledger=wh.spark.createDataFrame(taken, "batch_id bigint, landed_rows bigint, digest string"))
    load_validated(draft, runs)
    load_rejects(draft, runs)
    touched = union_all([rows.select("npi", *layers.FILE_KEYS) for rows in (*touched, draft.read("validated", after=upto))])
    touched = stage(draft, touched.distinct(), "touched")
    rank_again(draft, touched.select("npi").dropna().distinct(), runs[-1])
    counted = layers.file_quality_rows(restrict_to_keys(draft.read("validated"), touched, layers.FILE_KEYS), None)
    draft.write("file_quality", merge_upsert(draft.read("file_quality"), counted, "provider_quality_key", check_unique=False),
                draft.last("validated"))
    extend_history(draft, runs[-1:])
    refresh_reject_summary(draft, runs[-1:])
    wh.publish(draft, before)


def remove_records(draft: Warehouse, table: str, keys: DataFrame) -> None:
    """Rewrite those parts of a table that hold records of ``keys``, without them."""
    rows = draft.read(table)
    if rows is None:
        return
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)/[^/]+$", 1)
    holding = restrict_to_keys(rows.select(KEY, folder.alias("folder")), keys, KEY).select("folder").distinct()
    names = {row["folder"] for row in holding.collect()}  # a row for each part at most
    for part in draft.parts(table):
        if part.path.rsplit("/", 1)[1] in names:
            left = draft.spark.read.parquet(part.path).join(keys, KEY, "left_anti")
            draft.fold(table, left, part.number - 1, part.number)


def rank_again(draft: Warehouse, npis: DataFrame, run: Run) -> None:
    """Choose the winners of ``npis`` among all their valid records, and bring clean and dimension up to date."""
    winners = stage(draft, layers.clean_rows(restrict_to_keys(draft.read("validated"), npis, "npi")), "winners")
    rows = layers.dimension_rows(winners, F.col("silver_loaded_at"))
    clean, dim = as_columns_are_now(draft.read("clean"), winners), as_columns_are_now(draft.read("dimension"), rows)

    def replaced(state: DataFrame | None, fresh: DataFrame) -> DataFrame:
        return fresh if state is None else state.join(npis, "npi", "left_anti").select(*fresh.columns).unionByName(fresh)

    now = npis.join(rows.select("npi", F.struct(*rows.columns).alias("row")), "npi", "left")
    held = (rows.limit(0) if dim is None else dim).select("npi", F.struct(*rows.columns).alias("prev"))
    events = now.join(held, "npi", "left").filter(~F.col("row").eqNullSafe(F.col("prev"))).select(
        "npi", ts_literal(run.run_ts).alias("event_ts"), "row", *differences(F.col("row"), F.col("prev")),
        F.lit(run.batch_id).cast("bigint").alias("batch_id"))
    draft.write("clean", replaced(clean, winners), draft.last("validated"))
    draft.write("dimension", replaced(dim, rows), draft.last("clean_events"), dimension_events=events)


def apply_resent_corrections(spark: SparkSession, folder: str, runs_at_once: int = 45) -> DataFrame:
    """The provider dimension after all deliveries of a feed whose re-sent records are corrections."""
    wh, runs = Warehouse(spark, new_work_folder(spark, "corrected")), delivery_log(spark, folder)
    feed = load_inputs(spark, folder, "contract_feed").feed.drop("record_id")
    for start in range(0, len(runs), runs_at_once):
        advance_with_corrections(wh, feed, runs[start:start + runs_at_once])
    return wh.read("dimension").select(*DIMENSION_COLUMNS)
