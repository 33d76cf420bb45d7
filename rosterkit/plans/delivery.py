"""Applying deliveries to the curated provider tables.

``advance`` applies a window of one or more consecutive landing batches to a
warehouse in one set-based pass. With one batch it is the daily job; with many it
replays them and yields the same tables as applying them one at a time (runs are
told apart by their run time, carried in each row's load stamp).

Every step takes the parts of its input that its target doesn't include yet, never
what an earlier step of the same call returned. So a run that stopped part-way, of one
delivery or of many, can simply be run again, and a delivery may land in several parts
under one run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window, functions as F

from rosterkit.functions import safe_rate, surrogate_key
from rosterkit.operators.aggregates import quality_counts
from rosterkit.operators.history import VALIDITY_COLUMNS, replay_versions, with_validity
from rosterkit.operators.incremental import (
    FEW_KEYS, HIGH_WATER_FLOOR, after_high_water, delete_insert, high_water_mark, impacted_keys, merge_upsert, new_rows_only,
    restrict_to_groups, restrict_to_keys, sync_columns,
)
from rosterkit.operators.ranking import ranking_key
from rosterkit.operators.transforms import ts_literal
from rosterkit.plans import layers
from rosterkit.plans.inputs import materialize
from rosterkit.plans.warehouse import Warehouse
from rosterkit.sources.sinks import write_part
from rosterkit.operators.transforms import union_all
from rosterkit.schemas import (
    AUDITED_TABLES, CLEAN_COLUMNS, FILE_QUALITY_COLUMNS, REJECT_SUMMARY_COLUMNS, ROW_COUNT_AUDIT_COLUMNS, TRACKED_COLUMNS,
    carried,
)
from rosterkit.session import side_by_side
from pyspark.sql import types as T

#: So many keys of records that were sent again are held by every executor at most (about 100 MB).
RESENT_KEYS = 1_000_000
#: So many new records of one NPI are ranked by one task at most (about 100 MB).
HOT_ROWS = 100_000

STEPS = ("bronze", "validated", "clean", "rejects", "file_quality", "dimension", "history")

FILE_QUALITY_SCHEMA = T.StructType([
    T.StructField("source_system", T.StringType()), T.StructField("source_file_name", T.StringType()),
    T.StructField("provider_quality_key", T.StringType()), T.StructField("total_records", T.LongType()),
    T.StructField("accepted_records", T.LongType()), T.StructField("rejected_records", T.LongType()),
    T.StructField("reject_rate", T.DecimalType(5, 4)), T.StructField("max_silver_loaded_at", T.TimestampNTZType()),
    T.StructField("gold_loaded_at", T.TimestampNTZType()),
])


#: Bronze rows and their load stamp to validated rows; see ``layers.validated_rows``.
Validation = Callable[[DataFrame, Column], DataFrame]


@dataclass(frozen=True)
class Run:
    batch_id: int | None  # None: a run that takes no delivery, such as a rebuild
    run_id: str
    run_ts: datetime


def runs_frame(spark, runs: list[Run]) -> DataFrame:
    rows = [(r.batch_id, r.run_id, r.run_ts.isoformat(sep=" ")) for r in runs]
    df = spark.createDataFrame(rows, "batch_id bigint, run_id string, run_ts string")
    return df.withColumn("run_ts", F.col("run_ts").cast("timestamp_ntz"))


def _stamp(own: str, first_run: datetime) -> Column:
    """A row is processed by the first run of the window that sees it, never earlier."""
    return F.greatest(F.col(own), ts_literal(first_run))


def _winner_rank(payload: list[str]) -> Column:
    return ranking_key(layers.WINNER_ORDER, payload=payload, name="best")


def landed_parts(feed: DataFrame) -> DataFrame:
    """What landed under each batch: its number of rows, and a digest that doesn't depend on their order."""
    values = [F.col(c) for c in sorted(feed.columns)]
    row = F.xxhash64(*values, *(v.isNull() for v in values))  # the hash itself passes over NULLs
    return feed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("landed_rows"),
                                        F.sum(row.cast("decimal(20,0)")).cast("string").alias("digest"))


def parts_to_take(wh: Warehouse, landed: DataFrame) -> list[Row]:
    """The landed parts that the ledger doesn't name yet: a row for each run at most."""
    arrived, ledger = landed_parts(landed), wh.read("ledger")
    if ledger is not None:
        arrived = arrived.join(ledger, ["batch_id", "landed_rows", "digest"], "left_anti")
    return arrived.collect()


def load_bronze(wh: Warehouse, feed: DataFrame, runs: list[Run], runs_df: DataFrame, number_type: str = "int") -> None:
    """Append every landed row whose record key no earlier run loaded.

    All rows of the first batch holding a key are kept, repeats included; a row
    re-sent under a loaded key is ignored. The rows that land under a batch at one time
    are a part of it. The ledger notes each part that was taken, so the same part isn't
    taken twice, and another part of the batch is loaded in full, even where it repeats
    rows of an earlier one.
    """
    landed = feed.filter(F.col("batch_id").isin([run.batch_id for run in runs]))
    new = parts_to_take(wh, landed)
    if new or wh.read("bronze") is None:
        taken = wh.spark.createDataFrame(new, "batch_id bigint, landed_rows bigint, digest string")
        rows = new_records(wh, landed.filter(F.col("batch_id").isin([part.batch_id for part in new])), runs, runs_df, number_type,
                           sum(part.landed_rows for part in new))
        wh.append("bronze", rows, ledger=taken)


def new_records(wh: Warehouse, feed: DataFrame, runs: list[Run], runs_df: DataFrame, number_type: str = "int",
                landed_rows: int | None = None) -> DataFrame:
    """Bronze rows of the landed records whose key no run outside ``runs``, and no earlier one of them, loaded.

    ``landed_rows`` is the size of ``feed``, where it is known.
    """
    bronze = wh.read("bronze")
    window = [ts_literal(run.run_ts) for run in runs]
    earlier = None if bronze is None else bronze.filter(~F.col("loaded_at").isin(window))
    fresh = new_rows_only(layers.bronze_key(feed), earlier, "bronze_record_key", landed_rows)
    if len(runs) > 1:
        held = None if bronze is None else bronze.filter(F.col("loaded_at").isin(window))
        if held is not None and landed_rows is not None and landed_rows <= FEW_KEYS:
            held = restrict_to_keys(held, F.broadcast(fresh.select("bronze_record_key")), "bronze_record_key")
        fresh = first_sent(fresh, held)
    with_ts = fresh.join(F.broadcast(runs_df.select("batch_id", F.col("run_ts").alias("_run_ts"))), "batch_id")
    return layers.bronze_rows(with_ts, F.col("_run_ts"), number_type)


def resent_keys(landed: DataFrame) -> DataFrame:
    """The record keys that came in several batches, with ``first_batch_id``.

    They are few. Up to ``RESENT_KEYS`` of them go to the rows they are joined with, which then aren't shuffled.
    """
    keys = (landed.groupBy("bronze_record_key").agg(F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("_latest"))
            .filter("first_batch_id < _latest").drop("_latest"))
    keys = materialize(landed.sparkSession, keys, "resent-keys")
    return F.broadcast(keys) if keys.count() <= RESENT_KEYS else keys


def first_sent(fresh: DataFrame, held: DataFrame | None) -> DataFrame:
    """The rows of ``fresh`` that came in the first batch holding their key, in ``fresh`` or ``held``."""
    landed = fresh.select("bronze_record_key", "batch_id")
    if held is not None:
        landed = landed.unionByName(held.select("bronze_record_key", "batch_id"))
    return (fresh.join(resent_keys(landed), "bronze_record_key", "left")
            .filter(F.col("first_batch_id").isNull() | (F.col("batch_id") == F.col("first_batch_id"))).select(*fresh.columns))


def as_columns_are_now(state: DataFrame | None, fresh: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame | None:
    """An earlier state under the columns of the rows that are merged into it, and its own ones named in ``keep``."""
    if state is None:
        return None
    own = [field for field in state.schema.fields if field.name in keep]
    return sync_columns(state, T.StructType([f for f in fresh.schema.fields if not f.name.startswith("_")] + own))[0]


def load_validated(wh: Warehouse, runs: list[Run], validate: Validation = layers.validated_rows) -> None:
    """Validate each bronze part that has no validated part yet."""
    _derive(wh, "bronze", "validated", lambda rows: validate(rows, _stamp("loaded_at", runs[0].run_ts)))


def load_rejects(wh: Warehouse, runs: list[Run]) -> None:
    """Quarantine the invalid rows of each validated part that has no reject part yet."""
    _derive(wh, "validated", "rejects", lambda rows: layers.reject_rows(rows, _stamp("silver_loaded_at", runs[0].run_ts)))


def _derive(wh: Warehouse, source: str, target: str, make) -> None:
    done = wh.last(target)  # parts are made in order
    for part in wh.parts(source):
        if part.number > done:
            wh.append(target, make(wh.spark.read.parquet(part.path)), part.number)


def hot_combined(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` (``columns``, ``_event_ts``), where NPIs with over ``HOT_ROWS`` rows keep one for each run: its winner.

    Those rows are combined where they are read, so all others can be shuffled by NPI alone.
    """
    hot = [r["npi"] for r in rows.groupBy("npi").count().filter(F.col("count") > HOT_ROWS).collect() if r["npi"] is not None]
    if not hot:
        return rows
    is_hot = F.coalesce(F.col("npi").isin(hot), F.lit(False))
    best = rows.filter(is_hot).groupBy("npi", "_event_ts").agg(F.max(_winner_rank(columns)).alias("best"))
    return rows.filter(~is_hot).unionByName(best.select("best.row.*", "_event_ts"))


def merge_clean(wh: Warehouse, runs: list[Run]) -> None:
    """Re-rank the NPIs touched by new valid rows and upsert their winners.

    The current winner of an NPI stands for all its older rows, so only the new rows
    and one row per touched NPI are ranked. Winner changes are logged per NPI and run
    time (``event_ts``, the winning ``row``, and what ``compared`` adds); they drive the
    dimension.
    """
    validated, clean, upto = wh.read("validated", after=wh.mark("clean")), wh.read("clean"), wh.last("validated")
    if validated is None:
        return
    columns = carried(CLEAN_COLUMNS, validated.columns)
    clean = as_columns_are_now(clean, validated.select(*columns))
    valid = validated.filter("is_valid_record").select(*columns, _stamp("silver_loaded_at", runs[0].run_ts).alias("_event_ts"))
    steps = hot_combined(valid, columns).withColumn("_initial", F.lit(False))
    if clean is not None:
        held = restrict_to_keys(clean, impacted_keys(valid, "npi"), "npi")
        steps = steps.unionByName(held.select(*columns, ts_literal(HIGH_WATER_FLOOR).alias("_event_ts"), F.lit(True).alias("_initial")))
    # Whole rows are shuffled here alone: what follows by NPI finds them in place.
    steps = (steps.repartition("npi").groupBy("npi", F.col("_event_ts").alias("event_ts"), "_initial")
                  .agg(F.max(_winner_rank(columns)).alias("best")))
    # At most one row per NPI and run, so the window stays small even for a hot NPI.
    before = F.max("best").over(Window.partitionBy("npi").orderBy("event_ts")
                                .rowsBetween(Window.unboundedPreceding, -1))
    events = (steps.withColumn("_before", before)
                   .filter(~F.col("_initial") & (F.col("_before").isNull() | (F.col("best") > F.col("_before"))))
                   .select("npi", "event_ts", F.col("best.row").alias("row"), layers.tracked_values(F.col("best.row")).alias("_now"),
                           F.when(F.col("_before").isNotNull(), layers.tracked_values(F.col("_before.row"))).alias("_was")))

    def merged(log: DataFrame) -> DataFrame:
        winners = log.filter("_latest").select("row.*")
        return merge_upsert(clean, winners.select(*columns), "npi", check_unique=False)

    wh.write_from_log("clean", merged, upto, "clean_events", compared(events))


def differences(row: Column, before: Column) -> list[Column]:
    """Whether a provider ``is_new``, having no row ``before``, and whether what history tracks of it has ``changed``."""
    differs = reduce(lambda a, b: a | b, [~row[c].eqNullSafe(before[c]) for c in TRACKED_COLUMNS])
    return [before.isNull().alias("is_new"), (before.isNotNull() & row.isNotNull() & differs).alias("changed")]


def compared(events: DataFrame) -> DataFrame:
    """A log's entries with what sets each apart from the NPI's others, so that later steps needn't bring them together again.

    ``events`` hold the tracked values after an event (``_now``) and before it (``_was``, NULL for a new NPI).
    ``is_new`` and ``changed`` (whether they differ) replace them. For the next step come the time of the NPI's next
    new or changed values in these entries (``_changes_again``), and whether it has no later entry (``_latest``).
    """
    by_npi = Window.partitionBy("npi").orderBy("event_ts")  # an entry for each run at most
    events = events.select("*", *differences(F.col("_now"), F.col("_was"))).drop("_now", "_was")
    again = F.min(F.when(F.col("is_new") | F.col("changed"), F.col("event_ts"))).over(by_npi.rowsBetween(1, Window.unboundedFollowing))
    return events.withColumns({"_changes_again": again, "_latest": F.lead("event_ts").over(by_npi).isNull()})


def compared_part(wh: Warehouse, log: str, state: str, runs: list[Run]) -> DataFrame | None:
    """What ``state`` hasn't taken in of ``log``, if that is one part whose entries were compared and are all of ``runs``."""
    mark = wh.mark(state)
    new = [part for part in wh.parts(log) if part.number > mark]
    entries = wh.spark.read.parquet(new[0].path) if len(new) == 1 else None
    if entries is None or "_changes_again" not in entries.columns:
        return None
    others = entries.filter(~F.col("event_ts").isin([ts_literal(run.run_ts) for run in runs]))
    return entries if others.isEmpty() else None


def last_of_each_run(log: DataFrame, run_ts: str, order: str) -> DataFrame:
    """Each NPI's last row by ``order`` under every ``run_ts``.

    A log holds few rows for each run and NPI, so the window stays small even for a hot NPI.
    Rows are shuffled by NPI once; what follows by NPI finds them in place.
    """
    ahead = F.lead(run_ts).over(Window.partitionBy("npi").orderBy(run_ts, order))
    return log.withColumn("_ahead", ahead).filter(F.col("_ahead").isNull() | (F.col("_ahead") != F.col(run_ts))).drop("_ahead")


def unpacked(log: DataFrame, row: str, *others: str) -> DataFrame:
    """The fields of the struct ``row`` as columns, and ``others``; ``npi`` stays the column by which rows are in place."""
    fields = log.select(f"{row}.*").columns
    return log.select(*(F.col("npi") if c == "npi" else F.col(row)[c].alias(c) for c in fields), *others)


def stage(wh: Warehouse, df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate of this call to a fresh folder and read it back (cuts lineage)."""
    return wh.spark.read.parquet(write_part(df, wh.path(f"staged/{label}"), 1).path)


def merge_dimension(wh: Warehouse, runs: list[Run], runs_df: DataFrame) -> None:
    """Upsert the winners that changed since the dimension's last version.

    The log gets one row per NPI and run that upserted it (``event_ts``, ``batch_id``),
    with the NPI's dimension row after that run (``row``) and what ``compared`` adds.
    """
    changes, dim, upto = wh.read("clean_events", after=wh.mark("dimension")), wh.read("dimension"), wh.last("clean_events")
    if changes is None:
        return
    ready = compared_part(wh, "clean_events", "dimension", runs)
    notes = () if ready is None else ("is_new", "changed", "_changes_again", "_latest")
    if ready is None:
        winners = changes.select("row.*", _stamp("event_ts", runs[0].run_ts).alias("_event_ts"))
        upserts = last_of_each_run(winners.withColumn("_order", _winner_rank(winners.columns[:-1])), "_event_ts", "_order")
    else:  # every winner is a state of the dimension
        upserts = ready.select("row.*", F.col("event_ts").alias("_event_ts"), F.struct(*notes).alias("_notes"))
    rows = layers.dimension_rows(upserts, F.col("_event_ts"), keep=("_notes",) if notes else ())
    columns = [c for c in rows.columns if c != "_notes"]
    states = rows.select("npi", F.col("gold_loaded_at").alias("event_ts"), F.struct(*columns).alias("row"),
                         *(F.col("_notes")[c].alias(c) for c in notes))
    dim = as_columns_are_now(dim, rows)
    if ready is None:
        tracked = F.struct(*(F.col("row")[c].alias(c) for c in TRACKED_COLUMNS))
        states = states.withColumn("_now", tracked).withColumn("_was", F.lag("_now").over(Window.partitionBy("npi").orderBy("event_ts")))
        if dim is not None:
            old = dim.select("npi", F.struct(*TRACKED_COLUMNS).alias("_old"))
            states = states.join(old, "npi", "left").withColumn("_was", F.coalesce("_was", "_old")).drop("_old")
    states = states.join(F.broadcast(runs_df.select("batch_id", F.col("run_ts").alias("event_ts"))), "event_ts")

    def merged(log: DataFrame) -> DataFrame:
        latest = log.filter("_latest").select("row.*")
        return merge_upsert(dim, latest.select(*columns), "npi", check_unique=False)

    wh.write_from_log("dimension", merged, upto, "dimension_events", compared(states) if ready is None else states)


def merge_file_quality(wh: Warehouse, runs: list[Run]) -> None:
    """Add the counts of new validated rows to those of their (system, file)."""
    fresh, upto = wh.read("validated", after=wh.mark("file_quality")), wh.last("validated")
    if fresh is None:
        return
    prev = wh.read("file_quality")
    scoped = fresh.filter(F.col("source_system").isNotNull() & F.col("source_file_name").isNotNull())
    touched = (quality_counts(scoped, layers.FILE_KEYS)
               .withColumn("gold_loaded_at", _stamp("max_silver_loaded_at", runs[0].run_ts))
               .withColumn("provider_quality_key", surrogate_key(*layers.FILE_KEYS)).select(*FILE_QUALITY_COLUMNS))
    if prev is None:
        wh.write("file_quality", touched, upto)
        return
    held = restrict_to_groups(prev, touched.select(*layers.FILE_KEYS), layers.FILE_KEYS)
    counts = ("total_records", "accepted_records", "rejected_records")
    added = (touched.unionByName(held).groupBy(*layers.FILE_KEYS, "provider_quality_key")
             .agg(*(F.sum(c).alias(c) for c in counts),
                  *(F.max(c).alias(c) for c in ("max_silver_loaded_at", "gold_loaded_at")))
             .withColumn("reject_rate", safe_rate("rejected_records", "total_records")).select(*FILE_QUALITY_COLUMNS))
    wh.write("file_quality", merge_upsert(prev, added, "provider_quality_key", check_unique=False), upto)


def file_quality_merge(validated: DataFrame, prev: DataFrame | None, first_run: datetime) -> DataFrame:
    """Next file-quality state after recounting the files touched since ``prev``'s mark.

    A previous state without ``max_silver_loaded_at`` is synced to the current
    columns first (added as NULL), and then every file is recounted.
    """
    mark = HIGH_WATER_FLOOR
    if prev is not None:
        prev, added = sync_columns(prev, FILE_QUALITY_SCHEMA)
        if "max_silver_loaded_at" not in added:
            mark = high_water_mark(prev, "max_silver_loaded_at")
    scoped = validated.filter(F.col("source_system").isNotNull() & F.col("source_file_name").isNotNull())
    touched = (after_high_water(scoped, "silver_loaded_at", mark)
               .groupBy(*layers.FILE_KEYS).agg(F.max(_stamp("silver_loaded_at", first_run)).alias("_touch_ts")))
    counted = quality_counts(restrict_to_groups(scoped, touched.select(*layers.FILE_KEYS), layers.FILE_KEYS),
                             layers.FILE_KEYS).join(touched, layers.FILE_KEYS)
    fresh = (counted.withColumn("provider_quality_key", surrogate_key(*layers.FILE_KEYS))
                    .withColumn("gold_loaded_at", F.col("_touch_ts")).select(*FILE_QUALITY_COLUMNS))
    return merge_upsert(prev, fresh, "provider_quality_key", check_unique=False)


def refresh_reject_summary(wh: Warehouse, runs: list[Run]) -> None:
    """Add the rejects that the summary doesn't include yet to its counts by system, file and reason combination."""
    rejects, summary, upto = wh.read("rejects", after=wh.mark("reject_summary")), wh.read("reject_summary"), wh.last("rejects")
    if rejects is None and summary is None:
        return
    counted = [] if rejects is None else [layers.reject_summary_rows(rejects, ts_literal(runs[-1].run_ts))]
    counted += [] if summary is None else [summary]
    keys = [c for c in REJECT_SUMMARY_COLUMNS if c not in ("rejected_record_count", "audited_at")]
    added = union_all(counted).groupBy(*keys).agg(F.sum("rejected_record_count").alias("rejected_record_count"))
    wh.write("reject_summary", added.withColumn("audited_at", ts_literal(runs[-1].run_ts)).select(*REJECT_SUMMARY_COLUMNS), upto)


def extend_history(wh: Warehouse, runs: list[Run]) -> None:
    """Add history versions for the dimension's changes that history doesn't include yet.

    Changes are replayed run by run, which equals a snapshot after each run. Those of
    earlier runs that didn't write history enter at the first run of this call, as
    they stood by then. The version of an NPI that left the dimension stays open. Only open versions are read and rewritten; versions that close
    are logged.
    """
    changes, upto = wh.read("dimension_events", after=wh.mark("history_open")), wh.last("dimension_events")
    if changes is None:
        return
    ready = compared_part(wh, "dimension_events", "history_open", runs) if wh.read("history_open") is None else None
    if ready is not None:  # the first versions; the log tells when each ends
        begun = unpacked(ready.filter("row is not null and (is_new or changed)"), "row", "event_ts", "_changes_again")
        versions = with_validity(begun, "npi", "event_ts", "_changes_again")
        wh.write("history_open", versions.filter(F.col("valid_to").isNull()), upto,
                 history_closed=versions.filter(F.col("valid_to").isNotNull()))
        return
    # What leaves the tracked columns as they were opens no version. In the first run it may be the state that counts.
    first, opens = F.col("event_ts") <= ts_literal(runs[0].run_ts), F.col("is_new") | F.col("changed")
    states = changes.filter(F.col("row").isNotNull() & (first | opens)).select("npi", "event_ts", "row", _stamp("event_ts", runs[0].run_ts).alias("_state_ts"))
    states = unpacked(last_of_each_run(states, "_state_ts", "event_ts"), "row", "_state_ts")
    so_far = as_columns_are_now(wh.read("history_open"), states, keep=tuple(VALIDITY_COLUMNS))
    versions = stage(wh, replay_versions(so_far, states, "npi", TRACKED_COLUMNS), "versions")
    wh.write("history_open", versions.filter(F.col("valid_to").isNull()), upto,
             history_closed=versions.filter(F.col("valid_to").isNotNull()))


def count_growth(wh: Warehouse) -> DataFrame | None:
    """By run time, how many rows, or NPIs, each audited table gained; None if there are no tables.

    The counts are kept, so only parts that came since are read. ``upto`` is the last part counted.
    """
    entered = {"bronze": ("bronze", "loaded_at", "count(1)"), "validated": ("validated", "silver_loaded_at", "count(1)"),
               "rejects": ("rejects", "rejected_at", "count(1)"), "clean": ("clean_events", "event_ts", "count_if(is_new)"),
               "dimension": ("dimension_events", "event_ts", "count_if(is_new) - count_if(row is null)")}
    kept = wh.read("growth")
    last = {} if kept is None else {r["model_name"]: r["upto"] for r in kept.groupBy("model_name").agg(F.max("upto").alias("upto")).collect()}
    entries = []
    for name, (table, stamp, added) in entered.items():
        if (rows := wh.read(table, after=last.get(name, 0))) is not None:
            entries.append(rows.groupBy(F.greatest(F.col(stamp), ts_literal(HIGH_WATER_FLOOR)).alias("event_ts"))
                           .agg(F.expr(added).cast("bigint").alias("added"))
                           .select(F.lit(name).alias("model_name"), "event_ts", "added", F.lit(wh.last(table)).cast("bigint").alias("upto")))
    if not entries:
        return kept
    entries += [] if kept is None else [kept]
    wh.write("growth", union_all(entries).groupBy("model_name", "event_ts")
             .agg(F.sum("added").alias("added"), F.max("upto").alias("upto")).coalesce(1))
    return wh.read("growth")


def record_row_counts(wh: Warehouse, runs: list[Run], runs_df: DataFrame) -> None:
    """Five rows per run: each curated table's size after the run, keyed by run and table.

    A table's size after a run is the number of its rows, or of its NPIs, that entered up to that run and haven't left.
    """
    growth = count_growth(wh)
    if growth is None:
        return
    grid = runs_df.select("run_id", "run_ts", F.explode(F.array(*[F.lit(n) for n in AUDITED_TABLES])).alias("model_name"))
    # A row for each run and table on both sides.
    sizes = (grid.join(growth, "model_name", "left")
             .groupBy("run_id", "run_ts", "model_name")
             .agg(F.coalesce(F.sum(F.when(F.col("event_ts") <= F.col("run_ts"), F.col("added"))), F.lit(0)).alias("row_count")))
    audit = sizes.select(F.col("run_id").alias("invocation_id"), "model_name",
                         surrogate_key("run_id", "model_name").alias("audit_key"),
                         F.col("row_count").cast("bigint"), F.col("run_ts").alias("audited_at"))
    wh.write("row_count_audit", delete_insert(wh.read("row_count_audit"), audit.select(*ROW_COUNT_AUDIT_COLUMNS),
                                              "audit_key"))


def advance(wh: Warehouse, feed: DataFrame, runs: list[Run], *, history: bool = True, audit: bool = True,
            stop_after: str | None = None, gate=None, number_type: str = "int",
            validate: Validation = layers.validated_rows) -> None:
    """Apply the landing batches of ``runs`` (consecutive, in order) to the warehouse.

    The feed's columns may change from call to call. Every table that this call writes
    follows: an added column is NULL for rows loaded before, one that is no longer delivered
    leaves old rows too, and ``source_record_number`` is a ``number_type`` from now on.

    ``feed`` may hold more batches than the window; only the window's are read.
    Steps that don't need each other's tables run at the same time. ``stop_after`` names the
    last of ``STEPS`` to run, as in a run that was halted there. ``gate``, when given, is called with the warehouse after the six
    curated tables are written. Only if it returns True are history and audit written, and
    the dimension promoted: consumers read the table ``promoted``. ``validate`` applies to
    the rows that this call validates; ``upkeep.rebuild`` applies a changed one to all.
    """
    runs_df = runs_frame(wh.spark, runs)
    steps = {
        "bronze": lambda: load_bronze(wh, feed, runs, runs_df, number_type), "validated": lambda: load_validated(wh, runs, validate),
        "clean": lambda: merge_clean(wh, runs), "rejects": lambda: load_rejects(wh, runs),
        "file_quality": lambda: merge_file_quality(wh, runs), "dimension": lambda: merge_dimension(wh, runs, runs_df),
    }
    wanted = STEPS[:STEPS.index(stop_after) + 1] if stop_after else STEPS

    def in_turn(*names: str) -> Callable[[], None]:
        return lambda: [steps[name]() for name in names if name in wanted]

    in_turn("bronze", "validated")()
    side_by_side(wh.spark, curated=in_turn("clean", "dimension"), rejects=in_turn("rejects"), quality=in_turn("file_quality"))
    if "history" not in wanted:
        return
    if gate is not None and not gate(wh):
        return
    last = {}
    if gate is not None and wh.parts("dimension"):
        last["promotion"] = lambda: wh.write("promoted", wh.read("dimension"))
    if history:
        last["history"] = lambda: extend_history(wh, runs)
    if audit and stop_after is None:
        last |= {"audit": lambda: record_row_counts(wh, runs, runs_df), "summary": lambda: refresh_reject_summary(wh, runs)}
    side_by_side(wh.spark, **last)


def change_feed(wh: Warehouse) -> DataFrame:
    """The dimension's change feed: one row per run and NPI upserted, or deleted by a rebuild (batch_id NULL).

    After a clean-up it begins with the run after the oldest readable state.
    """
    events = wh.read("dimension_events")
    if (horizon := wh.read("horizon")) is not None:
        events = events.filter(F.col("event_ts") > ts_literal(horizon.first()["kept_from"]))
    kind = F.when(F.col("is_new"), "insert").when(F.col("row").isNull(), "delete").otherwise("update")
    changed = F.when(kind == "update", F.col("changed"))
    return events.select("batch_id", "npi", kind.alias("change_type"), changed.alias("changed_tracked"))
