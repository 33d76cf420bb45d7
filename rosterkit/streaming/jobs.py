"""Streaming ingest of landed roster files.

Landing files arrive in a folder, one or more per delivery; the stream reads them in
arrival order. Keyed appends and upserts run in ``foreachBatch`` through the same
restart-safe delivery steps as the batch job, so a micro-batch replayed after a
failure finds its rows already loaded and writes nothing twice. Running file counts
use Spark's streaming aggregation with state in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterkit.functions import safe_rate
from rosterkit.operators.transforms import ts_literal
from rosterkit.plans import layers
from rosterkit.plans.delivery import Run, advance
from rosterkit.plans.warehouse import Warehouse
from rosterkit.schemas import FEED_SCHEMA, FILE_QUALITY_COLUMNS
from pyspark.sql import types as T

LANDING_SCHEMA = T.StructType(FEED_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])

# The watermark of the daily reject counts: rows this much older than the newest
# ingest time of earlier micro-batches are dropped as late.
LATE_AFTER_HOURS = 48


def landing_stream(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """Landed feed rows as a stream, a bounded number of files per micro-batch."""
    return (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
                 .parquet(landing))


def _runs_in(df: DataFrame, batches: DataFrame) -> list[Run]:
    """The runs of the deliveries in a micro-batch; one that the delivery log lacks is an error."""
    ids = df.select("batch_id").distinct()
    rows = ids.join(batches, "batch_id", "left").orderBy("batch_id").collect()
    if missing := [r["batch_id"] for r in rows if r["run_id"] is None]:
        raise ValueError(f"deliveries {missing} aren't in the delivery log")
    return [Run(r["batch_id"], r["run_id"], r["run_ts"]) for r in rows]


def _apply(wh: Warehouse, batches: DataFrame, stop_after: str | None, history: bool, audit: bool):
    def apply(df: DataFrame, epoch_id: int) -> None:
        runs = _runs_in(df, batches)
        if runs:
            advance(wh, df, runs, stop_after=stop_after, history=history, audit=audit)
    return apply


def start_delivery_stream(spark: SparkSession, landing: str, batches: DataFrame, wh: Warehouse, checkpoint: str,
                          through: str | None = None, history: bool = True, audit: bool = True,
                          files_per_trigger: int = 1) -> StreamingQuery:
    """Apply arriving deliveries to the warehouse; ``through`` stops after that step.

    A micro-batch may hold several deliveries; they are applied as consecutive runs.
    """
    return (landing_stream(spark, landing, files_per_trigger).writeStream
            .foreachBatch(_apply(wh, batches, through, history, audit))
            .option("checkpointLocation", checkpoint).start())


def start_file_quality_stream(spark: SparkSession, validated_folder: str, checkpoint: str,
                              sink: str) -> StreamingQuery:
    """Running per-file totals over validated rows as they are appended (streaming aggregation)."""
    parts = f"{validated_folder}/*"
    rows = (spark.readStream.schema(spark.read.parquet(parts).schema).parquet(parts)
                 .filter(F.col("source_system").isNotNull() & F.col("source_file_name").isNotNull()))
    counts = rows.groupBy(*layers.FILE_KEYS).agg(
        F.count(F.lit(1)).alias("total_records"), F.count_if(F.col("is_valid_record")).alias("accepted_records"),
        F.count_if(~F.col("is_valid_record")).alias("rejected_records"))

    def write(df: DataFrame, epoch_id: int) -> None:
        out = df.withColumn("reject_rate", safe_rate("rejected_records", "total_records"))
        out.write.mode("overwrite").parquet(f"{sink}/epoch={epoch_id:08d}")

    return (counts.writeStream.outputMode("complete").foreachBatch(write)
                  .option("checkpointLocation", checkpoint).start())


def latest_epoch(spark: SparkSession, sink: str) -> DataFrame | None:
    """Rows of the newest committed epoch folder of a complete-output sink."""
    from rosterkit.sources.sinks import committed_folders
    done = committed_folders(spark, sink)
    return spark.read.parquet(f"{sink}/{done[-1]}") if done else None


def start_daily_reject_stream(spark: SparkSession, landing: str, batches: DataFrame, state: str,
                              checkpoint: str, files_per_trigger: int = 1) -> StreamingQuery:
    """Landed and rejected rows per source system and UTC ingest day, behind a 48-hour watermark.

    The watermark of a delivery is the newest ingest time of earlier deliveries minus
    48 hours; a row older than it is dropped as late. A micro-batch may hold several
    deliveries, each with its own watermark.

    Each micro-batch writes one version: the days that the watermark has passed by its
    end, marked final, and those still open with the newest time. The next one goes on
    from the open days alone, so a day is emitted as final once. A replayed micro-batch
    rewrites its own version from the one before.
    """
    late = F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")

    def apply(df: DataFrame, epoch_id: int) -> None:
        from rosterkit.sources.sinks import committed_folders
        earlier = [n for n in committed_folders(spark, state) if n < f"epoch={epoch_id:08d}"]
        prev = spark.read.parquet(f"{state}/{earlier[-1]}").filter("not is_final") if earlier else None
        _runs_in(df, batches)  # an unknown delivery stops the stream, it isn't dropped by the join
        runs = batches.select("batch_id", F.col("run_ts").alias("_run_ts"))
        rows = layers.validated_rows(layers.bronze_rows(df.join(runs, "batch_id"), F.col("_run_ts")),
                                     F.col("loaded_at")).filter(F.col("ingested_at").isNotNull())
        newest_before = prev.agg(F.max("newest_ingested_at")).collect()[0][0] if prev is not None else None
        # One row per delivery in this micro-batch: its newest ingest time.
        per_delivery = sorted((r["batch_id"], r["m"]) for r in
                              rows.groupBy("batch_id").agg(F.max("ingested_at").alias("m")).collect())
        limits, newest = [], newest_before
        for batch_id, m in per_delivery:
            limits.append((batch_id, None if newest is None else newest.isoformat(sep=" ")))
            newest = m if newest is None or (m is not None and m > newest) else newest
        kept = rows
        if limits:
            lim = spark.createDataFrame(limits, "batch_id bigint, _newest string").withColumn(
                "_newest", F.col("_newest").cast("timestamp_ntz"))
            kept = (rows.join(F.broadcast(lim), "batch_id", "left")
                        .filter(F.col("_newest").isNull() | (F.col("ingested_at") >= F.col("_newest") - late)))
        counts = kept.groupBy(F.date_trunc("day", "ingested_at").cast("timestamp_ntz").alias("window_start"),
                              "source_system").agg(F.count(F.lit(1)).alias("total_records"),
                                                   F.count_if(~F.col("is_valid_record")).alias("rejected_records"))
        if prev is not None:
            counts = (prev.select("window_start", "source_system", "total_records", "rejected_records")
                      .unionByName(counts).groupBy("window_start", "source_system")
                      .agg(F.sum("total_records").alias("total_records"),
                           F.sum("rejected_records").alias("rejected_records")))
        stamp = ts_literal(newest) if newest is not None else F.lit(None).cast("timestamp_ntz")
        # No later row of a day that ends at or before the watermark would be kept.
        passed = F.col("window_start") + F.expr("INTERVAL 1 DAY") <= F.col("newest_ingested_at") - late
        (counts.withColumn("newest_ingested_at", stamp).withColumn("is_final", F.coalesce(passed, F.lit(False)))
               .write.mode("overwrite").parquet(f"{state}/epoch={epoch_id:08d}"))

    return (landing_stream(spark, landing, files_per_trigger).writeStream.foreachBatch(apply)
            .option("checkpointLocation", checkpoint).start())


def daily_reject_counts(spark: SparkSession, state: str) -> DataFrame | None:
    """The final days of every committed micro-batch, and the days still open after the newest."""
    from rosterkit.sources.sinks import committed_folders
    done = [f"{state}/{name}" for name in committed_folders(spark, state)]
    if not done:
        return None
    days = spark.read.parquet(*done).filter("is_final").unionByName(spark.read.parquet(done[-1]).filter("not is_final"))
    return days.select("window_start", "source_system", F.col("total_records").cast("bigint"),
                       F.col("rejected_records").cast("bigint"))


__all__ = ["landing_stream", "start_delivery_stream", "start_file_quality_stream", "start_daily_reject_stream",
           "daily_reject_counts", "latest_epoch", "FILE_QUALITY_COLUMNS"]
