"""Table contracts of the provider curation: column lists, widths and code lists."""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of the declared landing contract, in order.
FEED_COLUMNS = [
    "provider_id", "npi", "tin", "provider_first_name", "provider_last_name",
    "organization_name", "provider_type", "taxonomy_code", "credential", "gender",
    "address_line_1", "address_line_2", "city", "state", "zip_code", "phone", "email",
    "network_status", "source_system", "source_file_name", "source_record_number",
    "ingested_at",
]

# Declared widths (varchar(n)) of the landing contract; ingested_at is a timestamp.
FEED_WIDTHS = {
    "provider_id": 50, "npi": 20, "tin": 20, "provider_first_name": 100,
    "provider_last_name": 100, "organization_name": 255, "provider_type": 50,
    "taxonomy_code": 20, "credential": 20, "gender": 20, "address_line_1": 255,
    "address_line_2": 255, "city": 100, "state": 10, "zip_code": 20, "phone": 30,
    "email": 255, "network_status": 50, "source_system": 100, "source_file_name": 255,
    "source_record_number": 50,
}

FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[:-1]]
    + [T.StructField("ingested_at", T.TimestampNTZType())])

BATCH_COLUMN = "batch_id"

BRONZE_COLUMNS = [c for c in FEED_COLUMNS] + ["bronze_record_key", "loaded_at", "batch_id"]

# Codes are upper-cased and email lower-cased on the way into bronze (no trimming).
UPPER_CASED = ["provider_type", "taxonomy_code", "credential", "gender", "state", "network_status"]
LOWER_CASED = ["email"]

# Fields that get title-case standardisation.
NAME_FIELDS = ["provider_first_name", "provider_last_name", "organization_name"]
ADDRESS_FIELDS = ["address_line_1", "address_line_2", "city"]

VALIDATED_COLUMNS = [
    "provider_sk", "bronze_record_key", "provider_id", "npi", "tin",
    "provider_first_name", "provider_last_name", "organization_name", "provider_type",
    "taxonomy_code", "credential", "gender", "address_line_1", "address_line_2", "city",
    "state", "zip5", "phone", "email", "network_status", "source_system",
    "source_file_name", "source_record_number", "ingested_at", "loaded_at", "batch_id",
    "reject_reasons", "is_valid_record", "silver_loaded_at",
]

REJECT_COLUMNS = [
    "bronze_record_key", "provider_id", "npi", "tin", "provider_type", "source_system",
    "source_file_name", "source_record_number", "ingested_at", "reject_reasons",
    "reject_reason_text", "rejected_at",
]

CLEAN_COLUMNS = [
    "npi", "provider_sk", "provider_id", "tin", "provider_first_name", "provider_last_name",
    "organization_name", "provider_type", "taxonomy_code", "credential", "gender",
    "address_line_1", "address_line_2", "city", "state", "zip5", "phone", "email",
    "network_status", "source_system", "source_file_name", "source_record_number",
    "ingested_at", "bronze_record_key", "silver_loaded_at",
]

DIMENSION_COLUMNS = [
    "npi", "provider_sk", "tin", "provider_id", "provider_type", "provider_display_name",
    "provider_first_name", "provider_last_name", "organization_name", "taxonomy_code",
    "credential", "gender", "network_status", "address_line_1", "address_line_2", "city",
    "state", "zip5", "phone", "email", "source_system", "source_ingested_at",
    "silver_loaded_at", "gold_loaded_at",
]

FILE_QUALITY_COLUMNS = [
    "source_system", "source_file_name", "provider_quality_key", "total_records",
    "accepted_records", "rejected_records", "reject_rate", "max_silver_loaded_at",
    "gold_loaded_at",
]

REJECT_SUMMARY_COLUMNS = [
    "source_system", "source_file_name", "reject_reason_text", "audit_key",
    "rejected_record_count", "audited_at",
]

ROW_COUNT_AUDIT_COLUMNS = ["invocation_id", "model_name", "audit_key", "row_count", "audited_at"]

HISTORY_COLUMNS = DIMENSION_COLUMNS + ["scd_id", "updated_at", "valid_from", "valid_to"]

# Columns whose change opens a new history version, in the order changes are reported.
TRACKED_COLUMNS = [
    "tin", "provider_display_name", "taxonomy_code", "credential", "network_status",
    "address_line_1", "city", "state", "zip5", "phone", "email",
]

# Accepted code lists.
PROVIDER_TYPES = ["INDIVIDUAL", "ORGANIZATION"]
NETWORK_STATUSES = ["ACTIVE", "TERMINATED", "PENDING"]

# Names of the five curated tables in the row-count audit, in reporting order.
AUDITED_TABLES = ["bronze", "validated", "clean", "rejects", "dimension"]

_DECLARED = {*BRONZE_COLUMNS, *VALIDATED_COLUMNS, *REJECT_COLUMNS, *CLEAN_COLUMNS, *DIMENSION_COLUMNS}


def carried(declared: list[str], present: list[str]) -> list[str]:
    """A table's columns while the feed's change: ``declared`` as far as still present, then those the feed added.

    Names that start with an underscore are a step's own and never carried.
    """
    return [c for c in declared if c in present] + [c for c in present if c not in _DECLARED and not c.startswith("_")]
