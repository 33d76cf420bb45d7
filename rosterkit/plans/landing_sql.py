"""DuckDB SQL for checks and reports that read the landing tables directly."""

CHECK_NPI_FORMAT_SQL = """
SELECT npi, source_system, count(*) AS n_rows FROM provider_feed
WHERE npi IS NULL OR NOT regexp_full_match(npi, '[0-9]{10}') GROUP BY 1, 2"""

CHECK_TIN_FORMAT_SQL = """
SELECT tin, source_system, count(*) AS n_rows FROM provider_feed
WHERE tin IS NULL OR NOT regexp_full_match(tin, '[0-9]{9}') GROUP BY 1, 2"""

# Every column is grouped, so NULLs group together.
EXACT_DUPLICATE_ROWS_SQL = """
SELECT source_system, source_file_name, source_record_number, batch_id, npi, count(*) AS n_copies
FROM provider_feed
GROUP BY provider_id, npi, tin, provider_first_name, provider_last_name, organization_name, provider_type,
         taxonomy_code, credential, gender, address_line_1, address_line_2, city, state, zip_code, phone, email,
         network_status, source_system, source_file_name, source_record_number, ingested_at, batch_id
HAVING count(*) > 1"""

LATE_ARRIVALS_SQL = """
SELECT f.source_system, f.batch_id, count(*) AS late_rows,
       max(date_diff('second', f.ingested_at, b.run_ts)) AS max_lag_seconds
FROM provider_feed f JOIN feed_batches b ON f.batch_id = b.batch_id
JOIN feed_batches p ON p.batch_id = f.batch_id - 1
WHERE f.ingested_at < p.run_ts GROUP BY 1, 2"""

SOURCE_FRESHNESS_SQL = """
SELECT b.batch_id, b.run_ts, m.max_ingested_at,
       date_diff('second', m.max_ingested_at, b.run_ts) AS age_seconds,
       CASE WHEN m.max_ingested_at IS NULL OR date_diff('second', m.max_ingested_at, b.run_ts) > 172800 THEN 'error'
            WHEN date_diff('second', m.max_ingested_at, b.run_ts) > 86400 THEN 'warn' ELSE 'pass' END AS status
FROM feed_batches b
LEFT JOIN (SELECT batch_id, max(ingested_at) AS max_ingested_at FROM provider_feed GROUP BY 1) m
  ON b.batch_id = m.batch_id"""
