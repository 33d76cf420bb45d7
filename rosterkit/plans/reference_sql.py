"""DuckDB SQL stating what the one-shot curated tables hold, used to test the Spark jobs.

The views ``provider_feed`` and ``feed_batches`` are the landing tables. Names are
title-cased with the same letter-run rule as the Spark expression; reasons are
compared as pipe-joined text.
"""

NULL_MARK = "'_dbt_utils_surrogate_key_null_'"


def _key(*cols: str) -> str:
    return "md5(concat_ws('-', " + ", ".join(f"coalesce(CAST({c} AS VARCHAR), {NULL_MARK})" for c in cols) + "))"


def _title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all(trim({c}, ' '), '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
            "lambda t: CASE WHEN regexp_matches(t, '^[\\p{L}\\p{Nd}]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')")


def _digits(c: str) -> str:
    return f"regexp_replace({c}, '[^0-9]', '', 'g')"


# Rows that tie on the winner order are told apart by their remaining columns, as the
# Spark job does (largest value first, NULL lowest).
_TIE_BREAK = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "npi", "provider_sk", "provider_id", "tin", "provider_first_name", "provider_last_name", "organization_name",
    "provider_type", "taxonomy_code", "credential", "gender", "address_line_1", "address_line_2", "city", "state",
    "zip5", "phone", "email", "network_status", "source_system", "source_file_name", "source_record_number",
    "ingested_at", "bronze_record_key", "silver_loaded_at"])

def _curation_cte(bronze_from: str, bronze_stamp: str, silver_stamp: str, gold_stamp: str) -> str:
    """CTEs bronze, std, checked, validated, clean and dimension over the rows of ``bronze_from``."""
    return f"""
WITH run AS (SELECT max(run_ts) AS run_ts FROM feed_batches),
{bronze_from}
bronze AS (
  SELECT provider_id, npi, tin, provider_first_name, provider_last_name, organization_name,
         upper(provider_type) AS provider_type, upper(taxonomy_code) AS taxonomy_code,
         upper(credential) AS credential, upper(gender) AS gender, address_line_1, address_line_2, city,
         upper(state) AS state, zip_code, phone, lower(email) AS email, upper(network_status) AS network_status,
         source_system, source_file_name, CAST(source_record_number AS INTEGER) AS source_record_number,
         ingested_at, bronze_record_key,
         {bronze_stamp} AS loaded_at, batch_id
  FROM landed),
std AS (
  SELECT bronze_record_key, provider_id, nullif({_digits('npi')}, '') AS npi, nullif({_digits('tin')}, '') AS tin,
         {_title('provider_first_name')} AS provider_first_name, {_title('provider_last_name')} AS provider_last_name,
         {_title('organization_name')} AS organization_name, provider_type, taxonomy_code, credential, gender,
         {_title('address_line_1')} AS address_line_1, {_title('address_line_2')} AS address_line_2,
         {_title('city')} AS city, state, substr({_digits('zip_code')}, 1, 5) AS zip5, {_digits('phone')} AS phone,
         email, network_status, source_system, source_file_name, source_record_number, ingested_at, loaded_at,
         batch_id
  FROM bronze),
checked AS (
  SELECT *, list_filter([
    CASE WHEN npi IS NULL THEN 'NPI_NULL' END,
    CASE WHEN NOT regexp_full_match(npi, '[0-9]{{10}}') THEN 'NPI_NOT_10_DIGITS' END,
    CASE WHEN tin IS NULL THEN 'TIN_NULL' END,
    CASE WHEN NOT regexp_full_match(tin, '[0-9]{{9}}') THEN 'TIN_NOT_9_DIGITS' END,
    CASE WHEN provider_type NOT IN ('INDIVIDUAL', 'ORGANIZATION') THEN 'INVALID_PROVIDER_TYPE' END,
    CASE WHEN provider_type = 'INDIVIDUAL' AND (provider_first_name IS NULL OR provider_last_name IS NULL)
         THEN 'INDIVIDUAL_NAME_MISSING' END,
    CASE WHEN provider_type = 'ORGANIZATION' AND organization_name IS NULL THEN 'ORGANIZATION_NAME_MISSING' END,
    CASE WHEN state IS NULL OR NOT regexp_full_match(state, '[A-Z]{{2}}') THEN 'INVALID_STATE' END,
    CASE WHEN zip5 IS NULL OR NOT regexp_full_match(zip5, '[0-9]{{5}}') THEN 'INVALID_ZIP' END,
    CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}', 'i')
         THEN 'INVALID_EMAIL' END,
    CASE WHEN network_status NOT IN ('ACTIVE', 'TERMINATED', 'PENDING') THEN 'INVALID_NETWORK_STATUS' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM std),
validated AS (
  SELECT {_key('npi', 'tin', 'provider_id')} AS provider_sk, *, array_to_string(reasons, '|') AS reason_text,
         len(reasons) = 0 AS is_valid_record, {silver_stamp} AS silver_loaded_at
  FROM checked),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT npi, provider_sk, provider_id, tin, provider_first_name, provider_last_name, organization_name,
           provider_type, taxonomy_code, credential, gender, address_line_1, address_line_2, city, state, zip5,
           phone, email, network_status, source_system, source_file_name, source_record_number, ingested_at,
           bronze_record_key, silver_loaded_at,
           row_number() OVER (PARTITION BY npi ORDER BY ingested_at DESC NULLS FIRST,
                              source_file_name DESC NULLS FIRST, source_record_number DESC NULLS FIRST,
                              bronze_record_key DESC, {_TIE_BREAK}) AS rn
    FROM validated WHERE is_valid_record) WHERE rn = 1),
dimension AS (
  SELECT npi, provider_sk, tin, provider_id, provider_type,
         CASE WHEN provider_type = 'INDIVIDUAL' THEN concat_ws(' ', provider_first_name, provider_last_name)
              ELSE organization_name END AS provider_display_name,
         provider_first_name, provider_last_name, organization_name, taxonomy_code, credential, gender,
         network_status, address_line_1, address_line_2, city, state, zip5, phone, email, source_system,
         ingested_at AS source_ingested_at, silver_loaded_at, {gold_stamp} AS gold_loaded_at
  FROM clean)
"""


_KEYED = f"""keyed AS (SELECT *, {_key('source_system', 'source_file_name', 'source_record_number')} AS bronze_record_key
               FROM provider_feed),"""

# The whole feed as one delivery at the latest run time.
ONE_SHOT_CTE = _curation_cte(_KEYED + "\nlanded AS (SELECT * FROM keyed),", "(SELECT run_ts FROM run)",
                             "(SELECT run_ts FROM run)", "(SELECT run_ts FROM run)")

# Every delivery in turn: a row is loaded by the first batch holding its key and
# stamped with that batch's run time; later layers keep the row's own stamp.
REPLAY_CTE = _curation_cte(_KEYED + """
firsts AS (SELECT bronze_record_key, min(batch_id) AS first_batch FROM keyed GROUP BY 1),
landed AS (SELECT k.*, b.run_ts AS _run_ts FROM keyed k
           JOIN firsts f ON k.bronze_record_key = f.bronze_record_key AND k.batch_id = f.first_batch
           JOIN feed_batches b ON b.batch_id = k.batch_id),""", "_run_ts", "loaded_at", "silver_loaded_at")

BRONZE_SQL = ONE_SHOT_CTE + "SELECT * FROM bronze"

STANDARDIZED_FIELDS_SQL = ONE_SHOT_CTE + """
SELECT bronze_record_key, source_record_number, npi, tin, provider_first_name, provider_last_name,
       organization_name, address_line_1, address_line_2, city, zip5, phone FROM std"""

VALIDATED_REASONS_SQL = ONE_SHOT_CTE + "SELECT bronze_record_key, batch_id, reason_text, is_valid_record FROM validated"

CLEAN_SQL = ONE_SHOT_CTE + "SELECT * FROM clean"

DIMENSION_SQL = ONE_SHOT_CTE + "SELECT * FROM dimension"

FILE_QUALITY_SQL = ONE_SHOT_CTE + f"""
SELECT source_system, source_file_name, {_key('source_system', 'source_file_name')} AS provider_quality_key,
       count(*) AS total_records, count(*) FILTER (WHERE is_valid_record) AS accepted_records,
       count(*) FILTER (WHERE NOT is_valid_record) AS rejected_records,
       CAST(((count(*) FILTER (WHERE NOT is_valid_record)) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
         AS reject_rate,
       max(silver_loaded_at) AS max_silver_loaded_at, (SELECT run_ts FROM run) AS gold_loaded_at
FROM validated WHERE source_system IS NOT NULL AND source_file_name IS NOT NULL
GROUP BY source_system, source_file_name"""

REJECT_SUMMARY_SQL = ONE_SHOT_CTE + f"""
SELECT source_system, source_file_name, reason_text AS reject_reason_text,
       {_key('source_system', 'source_file_name', 'reason_text')} AS audit_key,
       count(*) AS rejected_record_count, (SELECT run_ts FROM run) AS audited_at
FROM validated WHERE NOT is_valid_record GROUP BY source_system, source_file_name, reason_text"""

RECORDS_PER_FILE_SQL = ONE_SHOT_CTE + "SELECT source_file_name, count(*) AS record_count FROM bronze GROUP BY 1"

REJECT_DRILLDOWN_SQL = ONE_SHOT_CTE + """
SELECT source_system, source_file_name, reason_text AS reject_reason_text, count(*) AS rejected_records
FROM validated WHERE NOT is_valid_record GROUP BY 1, 2, 3"""

PROVIDER_LISTING_SQL = ONE_SHOT_CTE + """
SELECT npi, provider_display_name, address_line_1, city, state, zip5, phone, email, network_status FROM dimension"""

DIMENSION_COUNTS_SQL = ONE_SHOT_CTE + """
SELECT state, provider_type, network_status, count(*) AS n_providers FROM dimension GROUP BY 1, 2, 3"""

TOP_NPIS_SQL = ONE_SHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, npi) AS INTEGER) AS npi_rank, npi, n_rows, n_systems,
       n_provider_ids
FROM (SELECT npi, count(*) AS n_rows, count(DISTINCT source_system) AS n_systems,
             count(DISTINCT provider_id) AS n_provider_ids
      FROM validated WHERE npi IS NOT NULL GROUP BY npi)
QUALIFY npi_rank <= 20"""

RULE_HIT_COUNTS_SQL = ONE_SHOT_CTE + """
, codes AS (SELECT * FROM (VALUES ('NPI_NULL'), ('NPI_NOT_10_DIGITS'), ('TIN_NULL'), ('TIN_NOT_9_DIGITS'),
  ('INVALID_PROVIDER_TYPE'), ('INDIVIDUAL_NAME_MISSING'), ('ORGANIZATION_NAME_MISSING'), ('INVALID_STATE'),
  ('INVALID_ZIP'), ('INVALID_EMAIL'), ('INVALID_NETWORK_STATUS')) t(reason_code))
SELECT reason_code,
       (SELECT count(*) FROM validated WHERE list_contains(reasons, reason_code)) AS rows_fired,
       (SELECT count(*) FROM validated WHERE len(reasons) = 1 AND reasons[1] = reason_code) AS rows_sole
FROM codes
UNION ALL
SELECT 'MULTIPLE', (SELECT count(*) FROM validated WHERE len(reasons) >= 2), 0"""

REJECT_RATE_BY_SYSTEM_DAY_SQL = ONE_SHOT_CTE + """
SELECT v.source_system, v.batch_id, b.run_ts, count(*) AS total_records,
       count(*) FILTER (WHERE NOT is_valid_record) AS rejected_records,
       CAST(((count(*) FILTER (WHERE NOT is_valid_record)) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
         AS reject_rate
FROM validated v LEFT JOIN feed_batches b ON v.batch_id = b.batch_id GROUP BY 1, 2, 3"""

NPI_RECORD_PROFILE_SQL = ONE_SHOT_CTE + """
SELECT p.*, d.npi IS NOT NULL AS in_dimension, d.provider_display_name
FROM (SELECT npi, count(*) AS n_records, count(*) FILTER (WHERE is_valid_record) AS n_valid,
             count(*) FILTER (WHERE NOT is_valid_record) AS n_rejected, count(DISTINCT source_system) AS n_systems,
             min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
      FROM validated WHERE npi IS NOT NULL GROUP BY npi) p
LEFT JOIN dimension d ON p.npi = d.npi"""

CHECK_BRONZE_KEY_UNIQUE_SQL = ONE_SHOT_CTE + """
SELECT bronze_record_key, count(*) AS n_rows FROM bronze GROUP BY 1 HAVING count(*) > 1"""

CHECK_STATE_ZIP_FORMAT_SQL = ONE_SHOT_CTE + """
SELECT 'state' AS column_name, state AS bad_value, count(*) AS n_rows FROM validated
WHERE state IS NULL OR NOT regexp_full_match(state, '[A-Z]{2}') GROUP BY 2
UNION ALL
SELECT 'zip5', zip5, count(*) FROM validated WHERE zip5 IS NULL OR NOT regexp_full_match(zip5, '[0-9]{5}') GROUP BY 2"""

CHECK_ACCEPTED_VALUES_SQL = ONE_SHOT_CTE + """
SELECT 'provider_type' AS column_name, provider_type AS bad_value, count(*) AS n_rows FROM bronze
WHERE provider_type NOT IN ('INDIVIDUAL', 'ORGANIZATION') GROUP BY 2
UNION ALL
SELECT 'network_status', network_status, count(*) FROM bronze
WHERE network_status NOT IN ('ACTIVE', 'TERMINATED', 'PENDING') GROUP BY 2"""

CHECK_DISPLAY_NAME_SQL = ONE_SHOT_CTE + """
SELECT npi, provider_type, provider_display_name FROM dimension
WHERE coalesce(trim(provider_display_name, ' '), '') = ''"""

SUPERSEDED_COUNT_SQL = ONE_SHOT_CTE + """
SELECT (SELECT count(*) FROM validated WHERE is_valid_record) - (SELECT count(*) FROM clean) AS n"""

INCREMENTAL_BRONZE_SQL = REPLAY_CTE + "SELECT * FROM bronze"

INCREMENTAL_CLEAN_SQL = REPLAY_CTE + "SELECT * FROM clean"

INCREMENTAL_DIMENSION_SQL = REPLAY_CTE + "SELECT * FROM dimension"

INCREMENTAL_FILE_QUALITY_SQL = REPLAY_CTE + f"""
SELECT source_system, source_file_name, {_key('source_system', 'source_file_name')} AS provider_quality_key,
       count(*) AS total_records, count(*) FILTER (WHERE is_valid_record) AS accepted_records,
       count(*) FILTER (WHERE NOT is_valid_record) AS rejected_records,
       CAST(((count(*) FILTER (WHERE NOT is_valid_record)) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
         AS reject_rate,
       max(silver_loaded_at) AS max_silver_loaded_at, max(silver_loaded_at) AS gold_loaded_at
FROM validated WHERE source_system IS NOT NULL AND source_file_name IS NOT NULL
GROUP BY source_system, source_file_name"""

INCREMENTAL_REJECT_SUMMARY_SQL = REPLAY_CTE + f"""
SELECT source_system, source_file_name, reason_text AS reject_reason_text,
       {_key('source_system', 'source_file_name', 'reason_text')} AS audit_key,
       count(*) AS rejected_record_count, (SELECT run_ts FROM run) AS audited_at
FROM validated WHERE NOT is_valid_record GROUP BY source_system, source_file_name, reason_text"""

IMPACTED_NPIS_SQL = REPLAY_CTE + """
SELECT DISTINCT batch_id, npi FROM validated WHERE is_valid_record AND npi IS NOT NULL"""

ROW_COUNT_AUDIT_SQL = REPLAY_CTE + f"""
, per_run AS (
  SELECT b.run_id, b.run_ts,
         (SELECT count(*) FROM bronze x WHERE x.batch_id <= b.batch_id) AS bronze,
         (SELECT count(*) FROM validated x WHERE x.batch_id <= b.batch_id) AS validated,
         (SELECT count(DISTINCT npi) FROM validated x WHERE x.is_valid_record AND x.batch_id <= b.batch_id) AS clean,
         (SELECT count(*) FROM validated x WHERE NOT x.is_valid_record AND x.batch_id <= b.batch_id) AS rejects
  FROM feed_batches b)
SELECT run_id AS invocation_id, model_name, {_key('run_id', 'model_name')} AS audit_key, row_count,
       run_ts AS audited_at
FROM (SELECT run_id, run_ts, 'bronze' AS model_name, bronze AS row_count FROM per_run
      UNION ALL SELECT run_id, run_ts, 'validated', validated FROM per_run
      UNION ALL SELECT run_id, run_ts, 'clean', clean FROM per_run
      UNION ALL SELECT run_id, run_ts, 'rejects', rejects FROM per_run
      UNION ALL SELECT run_id, run_ts, 'dimension', clean FROM per_run)"""

INCREMENTAL_FILE_COUNTS_SQL = REPLAY_CTE + """
SELECT source_system, source_file_name, count(*) AS total_records,
       count(*) FILTER (WHERE is_valid_record) AS accepted_records,
       count(*) FILTER (WHERE NOT is_valid_record) AS rejected_records,
       CAST(((count(*) FILTER (WHERE NOT is_valid_record)) * 20000 + count(*)) // (2 * count(*)) AS DOUBLE) / 10000
         AS reject_rate
FROM validated WHERE source_system IS NOT NULL AND source_file_name IS NOT NULL
GROUP BY source_system, source_file_name"""

# Every landed row (no key rule) by UTC ingest day, dropping rows older than the
# newest ingest time of earlier batches minus 48 hours.
DAILY_REJECT_COUNTS_SQL = ONE_SHOT_CTE + """
, newest AS (SELECT batch_id, max(ingested_at) AS m FROM provider_feed GROUP BY 1),
marks AS (SELECT n.batch_id, (SELECT max(p.m) FROM newest p WHERE p.batch_id < n.batch_id) - INTERVAL 48 HOUR AS mark
          FROM newest n)
SELECT date_trunc('day', v.ingested_at) AS window_start, v.source_system, count(*) AS total_records,
       count(*) FILTER (WHERE NOT v.is_valid_record) AS rejected_records
FROM validated v LEFT JOIN marks k ON v.batch_id = k.batch_id
WHERE v.ingested_at IS NOT NULL AND (k.mark IS NULL OR v.ingested_at >= k.mark)
GROUP BY 1, 2"""
