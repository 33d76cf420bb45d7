"""Grouped counts used by the quality facts and audit tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, functions as F

from rosterkit.functions import safe_rate
from rosterkit.operators.transforms import union_all


def quality_counts(df: DataFrame, keys: Sequence[str], flag: str = "is_valid_record",
                   loaded_col: str = "silver_loaded_at") -> DataFrame:
    """Per group: total, accepted and rejected counts, latest load time and reject rate."""
    return (df.groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("total_records"),
                   F.count_if(F.col(flag)).alias("accepted_records"),
                   F.count_if(~F.col(flag)).alias("rejected_records"),
                   F.max(loaded_col).alias("max_" + loaded_col))
              .withColumn("reject_rate", safe_rate("rejected_records", "total_records")))


def count_by_reason(rejects: DataFrame, keys: Sequence[str] = ("source_system", "source_file_name",
                                                               "reject_reason_text"),
                    name: str = "rejected_record_count") -> DataFrame:
    """Rejected rows per system, file and reason combination; NULLs form their own groups."""
    return rejects.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def table_row_counts(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """One labelled row count per table; a missing or empty table counts 0."""
    frames = []
    for name, df in tables.items():
        if df is None:
            continue
        frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model_name"), F.col("row_count")))
    counted = union_all(frames) if frames else None
    missing = [n for n, df in tables.items() if df is None]
    if missing:
        spark = next(df for df in tables.values() if df is not None).sparkSession if counted is not None else None
        if spark is None:
            raise ValueError("at least one table is needed to count")
        zeros = spark.createDataFrame([(n, 0) for n in missing], "model_name string, row_count bigint")
        counted = counted.unionByName(zeros)
    return counted


def records_per_file(bronze: DataFrame) -> DataFrame:
    """Bronze rows per delivered file name, NULL as one group, in file-name order."""
    return (bronze.groupBy("source_file_name").agg(F.count(F.lit(1)).alias("record_count"))
                  .orderBy(F.col("source_file_name").asc_nulls_first()))
