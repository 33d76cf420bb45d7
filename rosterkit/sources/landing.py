"""Landing-table scans with the declared feed contract."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from rosterkit.schemas import BATCH_COLUMN, FEED_COLUMNS


def read_landing(spark: SparkSession, location: str, contract: Sequence[str] = FEED_COLUMNS,
                 extra: Sequence[str] = (BATCH_COLUMN,), fmt: str = "parquet") -> DataFrame:
    """Scan a landing table (a path, or a catalog table name when ``fmt`` is ``table``).

    Only the contracted columns are selected, so the scan's read schema stays narrow
    and later filters are pushed into it.
    """
    df = spark.table(location) if fmt == "table" else spark.read.format(fmt).load(location)
    return df.select(*[F.col(c) for c in list(contract) + list(extra)])


def spread_for_cpu(df: DataFrame, key: str) -> DataFrame:
    """Hash-spread rows over the default parallelism when a scan yields fewer partitions.

    Validation is CPU-heavy per row; a landing of a few large row groups would
    otherwise run it on a few cores. A scan of many files is left as it is.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target, key) if df.rdd.getNumPartitions() < target else df


def read_batches(spark: SparkSession, location: str, fmt: str = "parquet") -> DataFrame:
    """The delivery log: one row per landing batch with its run id and run time."""
    df = spark.table(location) if fmt == "table" else spark.read.format(fmt).load(location)
    return df.select("batch_id", "run_id", "run_ts")
