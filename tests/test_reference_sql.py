"""The one-shot jobs against DuckDB SQL that states their results, on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rosterkit.plans import curated
from rosterkit.plans import reference_sql as R
from tests.compare import assert_same


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_reasons_match_reference_sql(spark, folder):
    v = curated.one_shot(spark, folder).validated.select(
        "bronze_record_key", "batch_id", F.array_join("reject_reasons", "|").alias("reason_text"), "is_valid_record")
    assert_same(v, folder, R.VALIDATED_REASONS_SQL)


REPLAY_CASES = [
    ("incremental_bronze", R.INCREMENTAL_BRONZE_SQL),
    ("incremental_clean", R.INCREMENTAL_CLEAN_SQL),
    ("incremental_dimension", R.INCREMENTAL_DIMENSION_SQL),
    ("incremental_file_quality", R.INCREMENTAL_FILE_QUALITY_SQL),
    ("incremental_reject_summary", R.INCREMENTAL_REJECT_SUMMARY_SQL),
    ("impacted_npis_per_batch", R.IMPACTED_NPIS_SQL),
    ("row_count_audit", R.ROW_COUNT_AUDIT_SQL),
]


@pytest.mark.parametrize("name,sql", REPLAY_CASES, ids=[c[0] for c in REPLAY_CASES])
def test_replay_job_matches_reference_sql(spark, folder, name, sql):
    from rosterkit.plans import runs
    assert_same(getattr(runs, name)(spark, folder), folder, sql)
