"""Jobs that look back: past states of the dimension, history by source time, and what became of rejects."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rosterkit.operators.ranking import ranking_key
from rosterkit.operators.transforms import ts_literal
from rosterkit.plans import layers
from rosterkit.plans.curated import one_shot
from rosterkit.plans.runs import delivery_log, replay
from rosterkit.plans.warehouse import Warehouse
from rosterkit.schemas import CLEAN_COLUMNS, DIMENSION_COLUMNS, TRACKED_COLUMNS


def dimensions_at(wh: Warehouse, run_times: list[datetime]) -> DataFrame:
    """The dimension as it stood after each run of ``run_times`` (column ``as_of``), from one reading of its log of changes.

    A state that a clean-up has removed is an error.
    """
    if (horizon := wh.read("horizon")) is not None and min(run_times) < (oldest := horizon.first()["kept_from"]):
        raise ValueError(f"the state of {min(run_times)} was removed; the oldest one left is that of {oldest}")
    events = wh.read("dimension_events").filter(F.col("event_ts") <= ts_literal(max(run_times)))
    until = F.lead("event_ts").over(Window.partitionBy("npi").orderBy("event_ts"))
    # Whether there is a row is noted before, so that counting providers doesn't shuffle their rows.
    held = events.withColumn("_held", F.col("row").isNotNull()).withColumn("_until", until).filter("_held")
    times = F.explode(F.array(*[ts_literal(t) for t in run_times]))
    as_of = wh.spark.range(1).select(times.alias("as_of"))
    inside = (F.col("event_ts") <= F.col("as_of")) & (F.col("_until").isNull() | (F.col("as_of") < F.col("_until")))
    return held.join(F.broadcast(as_of), inside).select("as_of", "row.*").select("as_of", *DIMENSION_COLUMNS)


def dimension_at(wh: Warehouse, run_ts: datetime) -> DataFrame:
    """The dimension as it stood after the run at ``run_ts``."""
    return dimensions_at(wh, [run_ts]).drop("as_of")


def dimension_as_of_run(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """The dimension as it stood after a run, by default the one halfway through the log.

    An unknown run is an error.
    """
    runs = delivery_log(spark, folder)
    chosen = [r for r in runs if r.run_id == run_id] if run_id else runs[(len(runs) - 1) // 2:][:1]
    if not chosen:
        raise ValueError(f"run {run_id!r} was never applied")
    return dimension_at(replay(spark, folder), chosen[0].run_ts)


def _day_by_day(rows: DataFrame, value: Column, at: str, name: str, step: int) -> DataFrame:
    """``rows`` with the ``value`` of the NPI's neighbouring row by time: the one before (-1) or after (1).

    Placeholder NPIs hold a tenth of all rows, so rows are compared within a day (``_day``), and
    only a day's first or last row with the neighbouring days'. Rows that are in place by NPI and day
    stay there; ``value`` alone is shuffled, so it should be small.
    """
    within = Window.partitionBy("npi", "_day").orderBy(at)
    days = Window.partitionBy("npi").orderBy("_day")
    near, edge, across = (F.lag, F.max_by, F.lag) if step < 0 else (F.lead, F.min_by, F.lead)
    held = F.struct(value.alias("v"))
    edges = (rows.groupBy("npi", "_day").agg(edge(held, F.col(at)).alias("_edge"))
             .withColumn("_edge", across("_edge").over(days)))
    return (rows.withColumn(name, near(held).over(within)).join(edges, ["npi", "_day"])
            .withColumn(name, F.coalesce(name, "_edge")["v"]).drop("_edge"))


def source_time_versions(validated: DataFrame) -> DataFrame:
    """Type-2 history of valid records by the time their source took them.

    A version starts where a tracked column differs from the state just before. Of
    several records of an NPI at one time, the winner by the clean layer's order counts.
    States are told apart by a digest of their JSON form, which leaves NULL fields out.
    """
    valid = validated.filter(F.col("is_valid_record") & F.col("ingested_at").isNotNull()).select(*CLEAN_COLUMNS)
    best = ranking_key(layers.WINNER_ORDER, payload=list(CLEAN_COLUMNS), name="best")
    # Whole rows are shuffled here alone. What joins would filter out is left out before, so that all of them share this shuffle.
    placed = valid.withColumn("_day", F.to_date("ingested_at")).filter("npi is not null and _day is not null").repartition("npi", "_day")
    states = placed.groupBy("npi", "_day", F.col("ingested_at").alias("valid_from")).agg(F.max(best).alias("best"))
    states = states.select("npi", "_day", "valid_from", layers.tracked_values(F.col("best.row")).alias("state"))
    states = states.withColumn("_digest", F.unhex(F.sha2(F.to_json("state"), 256)))
    starts = _day_by_day(states, F.col("_digest"), "valid_from", "before", -1).filter(~F.col("_digest").eqNullSafe(F.col("before")))
    ends = _day_by_day(starts.drop("before", "_digest"), F.col("valid_from"), "valid_from", "valid_to", 1)
    return ends.select("npi", "valid_from", "valid_to", "state.*")


def history_from_source_time(spark: SparkSession, folder: str) -> DataFrame:
    """Provider history rebuilt from all valid records, whatever order they arrived in."""
    return source_time_versions(one_shot(spark, folder).validated).select("npi", "valid_from", "valid_to", *TRACKED_COLUMNS)


def resolutions(rejects: DataFrame, validated: DataFrame, runs: DataFrame) -> DataFrame:
    """Each reject with the first later run that loaded a valid record of its source's provider, if any."""
    provider = ["source_system", "provider_id"]
    # At most one entry per run, however many records a provider has.
    mended = (validated.filter("is_valid_record").dropna(subset=provider)
              .groupBy(*provider).agg(F.collect_set("batch_id").alias("_mended")))
    later = F.array_min(F.filter("_mended", lambda b: b > F.col("batch_id")))
    ends = runs.select(F.col("batch_id").alias("resolved_batch_id"), F.col("run_ts").alias("resolved_at"))
    return (rejects.join(mended, provider, "left").withColumn("resolved_batch_id", later)
            .join(ends, "resolved_batch_id", "left")
            .select("bronze_record_key", "batch_id", *provider, "reject_reason_text", "resolved_batch_id", "resolved_at"))


def reject_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Whether and when each rejected record's source later delivered a valid one of the same provider."""
    wh = replay(spark, folder)
    runs = spark.createDataFrame([(r.batch_id, r.run_ts.isoformat(sep=" ")) for r in delivery_log(spark, folder)],
                                 "batch_id bigint, run_ts string").withColumn("run_ts", F.col("run_ts").cast("timestamp_ntz"))
    stamps = runs.select("batch_id", F.col("run_ts").alias("rejected_at"))
    return resolutions(wh.read("rejects").join(stamps, "rejected_at"), wh.read("validated"), runs)
