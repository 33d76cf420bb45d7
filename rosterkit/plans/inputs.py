"""Loading the landing tables of a roster folder and the run context of a build."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from rosterkit.operators.transforms import ts_literal
from rosterkit.session import apply_session_conf, new_work_folder
from rosterkit.sources.landing import read_batches, read_landing
from rosterkit.sources.sinks import write_full_refresh


@dataclass
class RosterInputs:
    """The landing feed, the delivery log and the run time of a one-shot build."""

    feed: DataFrame
    batches: DataFrame
    last_run_ts: datetime
    last_run_id: str

    @property
    def run_ts(self) -> Column:
        return ts_literal(self.last_run_ts)


def load_inputs(spark: SparkSession, folder: str, feed_table: str = "provider_feed") -> RosterInputs:
    """Read the feed table and the delivery log ``feed_batches`` from ``folder``."""
    apply_session_conf(spark)
    feed = read_landing(spark, f"{folder}/{feed_table}.parquet")
    batches = read_batches(spark, f"{folder}/feed_batches.parquet")
    stats = batches.agg(F.max_by(F.struct("run_ts", "run_id"), "batch_id").alias("last")).collect()[0]
    return RosterInputs(feed, batches, stats["last"]["run_ts"], stats["last"]["run_id"])


def materialize(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the checkpoint root and read it back.

    This is the table write of a build step and also cuts the plan's lineage, so a
    lost executor re-reads the written files instead of recomputing the chain.
    """
    folder = new_work_folder(spark, label)
    write_full_refresh(df, folder)
    return spark.read.parquet(folder)
