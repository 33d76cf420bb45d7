"""Delivered CSV files against the declared 22-column contract.

Files arrive either as files on storage (``read_feed_csv_files``) or as a table of
their lines (``parse_feed_lines``: one row per line, a quoted line break kept inside
the line). Parsing is built-in expressions per line, so files are parsed in
parallel; one grouped pass per file finds the files that break the contract, and
no row of a failed file is loaded.

Fields follow RFC 4180: comma separated, ``"`` quotes with ``""`` inside quotes,
and an empty field, quoted or not, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rosterkit.schemas import FEED_COLUMNS, FEED_WIDTHS

CONTRACT_HEADER = ",".join(FEED_COLUMNS)

# No record that keeps the contract is longer: 22 quoted fields of full width, all of it doubled quotes, and a time.
LONGEST_RECORD = sum(2 * width + 3 for width in FEED_WIDTHS.values()) + 22

# A field and the comma before it. Commas between quotes belong to the field; an open quote takes the rest of the line.
_FIELD = r',([^",]*+(?:"[^"]*+"?+[^",]*+)*+)'
# A field is either unquoted without quotes, or wholly quoted with doubled inner quotes.
_WELL_FORMED = r'^(?:[^"]*+|"(?:[^"]++|"")*+")\z'
_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def strip_line(c: Column) -> Column:
    """Remove one leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(c, "^﻿", ""), r"\r\z", "")


def split_fields(line: Column) -> Column:
    """The raw (still quoted) fields of a CSV line, found in one pass."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def unquote(field: Column) -> Column:
    """Field text: outer quotes removed and doubled quotes undone; empty becomes NULL."""
    text = F.when(field.rlike(r'(?s)^".*"\z') & (F.length(field) >= 2),
                  F.regexp_replace(F.regexp_extract(field, r'(?s)^"(.*)"\z', 1), '""', '"')).otherwise(field)
    return F.nullif(text, F.lit(""))


def parse_timestamp(text: Column) -> Column:
    """A real time written 'YYYY-MM-DD HH:MM:SS' or with a 'T', as timestamp_ntz; else NULL."""
    shaped = F.when(text.rlike(_TIMESTAMP_SHAPE), F.regexp_replace(text, "T", " "))
    return shaped.try_cast("timestamp_ntz")


def parse_feed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse a table of CSV lines (source_file_name, line_no, line_text).

    Returns (records of files that pass, failed files with their first failing line
    and reason). A file fails when its header (its first line) is not exactly the
    contract, when a record has other than 22 fields or misplaced quotes, when
    ingested_at is not a real time, or when a value exceeds its declared width.
    """
    stripped = lines.select(F.col("source_file_name").alias("landing_file"), "line_no",
                            strip_line(F.col("line_text")).alias("text"))
    first = stripped.groupBy("landing_file").agg(F.min("line_no").alias("header_no"))
    tagged = stripped.join(first, "landing_file").filter(
        (F.col("line_no") == F.col("header_no")) | (F.col("text") != ""))
    is_header = F.col("line_no") == F.col("header_no")
    fields = tagged.select("landing_file", "line_no", is_header.alias("is_header"),
                           (F.col("text") == F.lit(CONTRACT_HEADER)).alias("header_ok"),
                           split_fields(F.col("text")).alias("raw"))
    values = [unquote(F.get(F.col("raw"), i)).alias(c) for i, c in enumerate(FEED_COLUMNS)]
    parsed = fields.select("landing_file", "line_no", "is_header", "header_ok", "raw", *values)
    ts = parse_timestamp(F.col("ingested_at"))
    quoting_ok = F.forall("raw", lambda f: f.rlike(_WELL_FORMED))
    checks = [(F.size("raw") != len(FEED_COLUMNS), "field_count"), (~quoting_ok, "bad_quoting"),
              (F.col("ingested_at").isNotNull() & ts.isNull(), "bad_timestamp")]
    checks += [(F.length(c) > w, f"too_wide:{c}") for c, w in FEED_WIDTHS.items()]
    body_reason = F.coalesce(*[F.when(cond, F.lit(name)) for cond, name in checks])
    reason = F.when(F.col("is_header"), F.when(~F.col("header_ok"), F.lit("header"))).otherwise(body_reason)
    judged = parsed.withColumn("reason", reason).withColumn("ingested_at", ts)
    # Verdicts come from an aggregate over every line (no filter on the parsed values,
    # which the optimizer would otherwise re-evaluate line by line below the projection).
    first_bad = F.min_by(F.struct("line_no", "reason"), F.when(F.col("reason").isNotNull(), F.col("line_no")))
    verdicts = judged.groupBy("landing_file").agg(first_bad.alias("f"))
    failed = verdicts.filter(F.col("f").isNotNull()).select(
        "landing_file", F.col("f.line_no").alias("line_no"), F.col("f.reason").alias("reason"))
    records = (judged.filter(~F.col("is_header")).join(failed.select("landing_file"), "landing_file", "left_anti")
                     .select("landing_file", F.col("line_no").cast("int").alias("line_no"), *FEED_COLUMNS))
    return records, failed


def header_drift(lines: DataFrame) -> DataFrame:
    """Headers that differ from the contract: missing and extra names and order changes."""
    first = (lines.groupBy("source_file_name").agg(F.min_by("line_text", "line_no").alias("h"))
                  .select("source_file_name", F.split(strip_line(F.col("h")), ",", -1).alias("names")))
    contract = F.array(*[F.lit(c) for c in FEED_COLUMNS])
    names = F.col("names")
    missing = F.filter(contract, lambda c: ~F.array_contains(names, c))
    extra = F.filter(names, lambda c: ~F.array_contains(contract, c))
    shared_header_order = F.filter(names, lambda c: F.array_contains(contract, c))
    shared_contract_order = F.filter(contract, lambda c: F.array_contains(names, c))
    return (first.filter(F.array_join(names, ",") != F.lit(CONTRACT_HEADER))
                 .select("source_file_name", missing.alias("missing_columns"), extra.alias("extra_columns"),
                         (shared_header_order != shared_contract_order).alias("order_differs")))


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files below ``path`` (source_file_name, block, row, value) with ``line_no``, the record they belong to.

    ``offset`` is the length of the record before the line, as far as it lies in the same block.

    A line with an open quote goes on in the next one. Whether a line starts a record
    thus depends on all quotes before it: each block of a file is counted by itself for
    both cases, and the totals of the blocks before it tell which one holds.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("source_file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"), "value")
    in_block = Window.partitionBy("source_file_name", "block").orderBy("row")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    before = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    length = F.coalesce(F.sum(F.length("value") + 1).over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted = (lines.withColumn("quotes", quotes).withColumn("even", (before % 2 == 0).cast("int")).withColumn("length", length)
               .withColumn("if_closed", F.sum("even").over(in_block))
               .withColumn("if_open", F.sum(1 - F.col("even")).over(in_block))
               .withColumn("start_if_closed", F.max(F.when(F.col("even") == 1, F.col("length"))).over(in_block))
               .withColumn("start_if_open", F.max(F.when(F.col("even") == 0, F.col("length"))).over(in_block)))
    starts = F.when(F.col("open"), F.col("if_open")).otherwise(F.col("if_closed"))
    earlier = Window.partitionBy("source_file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counted.groupBy("source_file_name", "block")
              .agg(F.sum("quotes").alias("quotes"), F.max("if_closed").alias("if_closed"), F.max("if_open").alias("if_open"))
              .withColumn("open", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
              .select("source_file_name", "block", "open", F.coalesce(F.sum(starts).over(earlier), F.lit(0)).alias("records")))
    start = F.when(F.col("open"), F.col("start_if_open")).otherwise(F.col("start_if_closed"))
    return (counted.join(blocks, ["source_file_name", "block"])
            .select("source_file_name", "block", "row", "value", (F.col("records") + starts).cast("int").alias("line_no"),
                    (F.col("length") - F.coalesce(start, F.lit(0))).alias("offset")))


def read_feed_csv_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read delivered CSV files from storage and apply the same contract as ``parse_feed_lines``.

    Files are told apart by their full path. A line with an open quote goes on in the
    next one, so quoted line breaks stay inside their field. After a stray quote that may be
    the whole rest of a file: what lies beyond the longest record that can keep the
    contract isn't gathered, and the record fails by what is there.
    """
    line = F.when(F.col("offset") <= LONGEST_RECORD, F.struct("block", "row", "value"))
    records = (numbered_lines(spark, path).groupBy("source_file_name", "line_no")
               .agg(F.array_sort(F.collect_list(line)).alias("parts")))
    return parse_feed_lines(records.select("source_file_name", "line_no",
                                           F.array_join("parts.value", "\n").alias("line_text")))
