"""The provider layers as DataFrame functions: bronze, validated, rejects, clean,
dimension, file quality and reject summary.

Every function is lazy. Load stamps are passed in as columns, so one-shot builds
use a run-time literal and multi-run replays use each row's own run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from rosterkit.functions import reason_text, surrogate_key
from rosterkit.operators.aggregates import count_by_reason, quality_counts
from rosterkit.operators.ranking import latest_per_key
from rosterkit.operators.transforms import cast_columns, display_name, normalize_case, stamp_load, standardize
from rosterkit.operators.validation import apply_rules, split_valid
from rosterkit.schemas import (
    BRONZE_COLUMNS, CLEAN_COLUMNS, DIMENSION_COLUMNS, FEED_COLUMNS, FILE_QUALITY_COLUMNS, LOWER_CASED,
    REJECT_COLUMNS, REJECT_SUMMARY_COLUMNS, TRACKED_COLUMNS, UPPER_CASED, VALIDATED_COLUMNS, carried,
)

# Lineage fields that identify a landed record.
RECORD_KEY_FIELDS = ["source_system", "source_file_name", "source_record_number"]

# Order that picks the winning record of an NPI: newest ingest time, then file
# name, record number and record key, all descending with NULL first.
WINNER_ORDER = ["ingested_at", "source_file_name", "source_record_number", "bronze_record_key"]

FILE_KEYS = ["source_system", "source_file_name"]

# What a provider's display name is made of.
NAMING = ["provider_type", "provider_first_name", "provider_last_name", "organization_name"]


def bronze_key(feed: DataFrame) -> DataFrame:
    """Add ``bronze_record_key``: hash of system, file and the raw record-number text."""
    return feed.withColumn("bronze_record_key", surrogate_key(*RECORD_KEY_FIELDS))


def bronze_rows(feed: DataFrame, loaded_at: Column, number_type: str = "int") -> DataFrame:
    """Type and stamp landed rows (already keyed or not).

    Codes are upper-cased and email lower-cased without trimming; the record number
    becomes a ``number_type``, and under ANSI casts a non-integer fails the job. The key is
    computed from the raw text before that cast. Columns that the feed has beyond its
    contract are carried on unchanged, and those that it no longer has are left out.
    """
    keyed = feed if "bronze_record_key" in feed.columns else bronze_key(feed)
    upper = [c for c in UPPER_CASED if c in feed.columns]
    typed = stamp_load(cast_columns(normalize_case(keyed, upper, LOWER_CASED), {"source_record_number": number_type}),
                       "loaded_at", loaded_at)
    return typed.select(*carried(BRONZE_COLUMNS, typed.columns))


def validated_rows(bronze: DataFrame, silver_loaded_at: Column) -> DataFrame:
    """Standardise, apply the eleven rules, hash ``provider_sk`` and stamp the load."""
    std = standardize(bronze)
    checked = apply_rules(std)
    keyed = checked.withColumn("provider_sk", surrogate_key("npi", "tin", "provider_id"))
    stamped = stamp_load(keyed, "silver_loaded_at", silver_loaded_at)
    return stamped.select(*carried(VALIDATED_COLUMNS, stamped.columns))


def reject_rows(validated: DataFrame, rejected_at: Column) -> DataFrame:
    """Every invalid validated row with its reasons as a list and as pipe-joined text."""
    _, rejected = split_valid(validated)
    texts = rejected.withColumn("reject_reason_text", reason_text("reject_reasons"))
    return stamp_load(texts, "rejected_at", rejected_at).select(*REJECT_COLUMNS)


def clean_rows(validated: DataFrame) -> DataFrame:
    """The winning valid record per NPI; a newer invalid record never displaces a valid one."""
    valid, _ = split_valid(validated)
    return latest_per_key(valid.select(*carried(CLEAN_COLUMNS, valid.columns)), "npi", WINNER_ORDER)


def tracked_values(clean_row: Column) -> Column:
    """What history tracks of a provider, as a struct, from the struct of its clean row."""
    named = display_name(*(clean_row[c] for c in NAMING))
    return F.struct(*((named if c == "provider_display_name" else clean_row[c]).alias(c) for c in TRACKED_COLUMNS))


def dimension_rows(clean: DataFrame, gold_loaded_at: Column, keep: Sequence[str] = ()) -> DataFrame:
    """One current row per NPI with a display name; lineage columns are not carried, but those named in ``keep`` are."""
    named = (clean.withColumn("provider_display_name",
                              display_name(*NAMING))
                  .withColumnRenamed("ingested_at", "source_ingested_at")
                  .withColumn("gold_loaded_at", gold_loaded_at.cast("timestamp_ntz")))
    return named.select(*carried(DIMENSION_COLUMNS, named.columns), *keep)


def file_quality_rows(validated: DataFrame, gold_loaded_at: Column | None) -> DataFrame:
    """Counts and reject rate per (system, file); rows with either NULL are left out.

    ``gold_loaded_at`` None stamps each group with its own latest load time.
    """
    scoped = validated.filter(F.col("source_system").isNotNull() & F.col("source_file_name").isNotNull())
    counted = quality_counts(scoped, FILE_KEYS)
    stamp = F.col("max_silver_loaded_at") if gold_loaded_at is None else gold_loaded_at
    return (counted.withColumn("provider_quality_key", surrogate_key(*FILE_KEYS))
                   .withColumn("gold_loaded_at", stamp.cast("timestamp_ntz"))
                   .select(*FILE_QUALITY_COLUMNS))


def reject_summary_rows(rejects: DataFrame, audited_at: Column) -> DataFrame:
    """Rejects per system, file and reason combination; NULL system or file are groups too."""
    return (count_by_reason(rejects)
            .withColumn("audit_key", surrogate_key("source_system", "source_file_name", "reject_reason_text"))
            .withColumn("audited_at", audited_at.cast("timestamp_ntz"))
            .select(*REJECT_SUMMARY_COLUMNS))


def standardized_fields(bronze: DataFrame) -> DataFrame:
    """The standardised identifier, name, address, ZIP and phone fields of bronze rows."""
    return standardize(bronze).select(
        "bronze_record_key", "source_record_number", "npi", "tin", "provider_first_name",
        "provider_last_name", "organization_name", "address_line_1", "address_line_2", "city", "zip5", "phone")


__all__ = [
    "FEED_COLUMNS", "RECORD_KEY_FIELDS", "WINNER_ORDER", "FILE_KEYS", "bronze_key", "bronze_rows",
    "validated_rows", "reject_rows", "clean_rows", "dimension_rows", "file_quality_rows",
    "reject_summary_rows", "standardized_fields",
]
