"""Jobs that load delivered CSV files into the landing contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from rosterkit.plans.delivery import Run, advance
from rosterkit.plans.warehouse import Warehouse
from rosterkit.schemas import FEED_COLUMNS
from rosterkit.sources.csv_lines import header_drift, parse_feed_lines, read_feed_csv_files


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/feed_lines.parquet").select("source_file_name", "line_no", "line_text")


def read_feed_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Typed feed records of the delivered files that keep the contract."""
    records, _ = parse_feed_lines(_lines(spark, folder))
    return records


def csv_file_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered file that breaks the contract, with its first failing line and reason."""
    _, failed = parse_feed_lines(_lines(spark, folder))
    return failed


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files whose header differs from the 22-column contract."""
    return header_drift(_lines(spark, folder))


def load_csv_tree(wh: Warehouse, tree: str, run: Run) -> None:
    """Loads a folder tree of delivered CSV files as one delivery and carries it through all tables.

    A file that breaks the contract loads nothing: ``failed_files`` names it by full path, with
    its first failing line and reason. Records whose number isn't a whole one go to ``misnumbered``.
    """
    records, failed = read_feed_csv_files(wh.spark, tree)
    wh.append("failed_files", failed, wh.last("failed_files") + 1)
    number = F.col("source_record_number")
    whole = number.isNull() | (number.rlike(r"^[0-9]+\z") & number.try_cast("int").isNotNull())
    wh.append("misnumbered", records.where(~whole), wh.last("misnumbered") + 1)
    feed = records.where(whole).select(*FEED_COLUMNS, F.lit(run.batch_id).cast("long").alias("batch_id"))
    advance(wh, feed, [run])
