"""Three made-up deliveries of an invented therapists' network, for end-to-end tests."""

from __future__ import annotations

from datetime import datetime

from rosterkit.plans.delivery import Run
from rosterkit.schemas import FEED_COLUMNS

PLAIN = dict(provider_type="individual", taxonomy_code="225100000X", credential="PT", gender="U", city="tarn hollow",
             state="OR", zip_code="970010000", network_status="active")
FEED_DDL = ", ".join(f"{c} string" for c in FEED_COLUMNS[:-1]) + ", ingested_at timestamp_ntz, batch_id bigint"


def record(batch: int, file: str, number: int, day: int, **values) -> tuple:
    """A landed row; what isn't given is as in ``PLAIN`` or NULL."""
    system = "portal_selfserve" if file.startswith("web") else "legacy_sftp"
    row = PLAIN | dict(source_system=system, source_file_name=file, source_record_number=str(number),
                       ingested_at=datetime(2027, 3, day, 12), batch_id=batch) | values
    return tuple(row.get(c) for c in [*FEED_COLUMNS, "batch_id"])


IVO = dict(provider_id="T-ivo", npi="2200000017", tin="44-0000017", provider_first_name="ivo", provider_last_name="quill")
LUMEN = dict(provider_id="T-lumen", npi="2200000025", tin="440000025", provider_type="organization",
             organization_name="lumen gait lab")
WREN = dict(provider_id="T-wren", npi="2200000033", tin="440000033", provider_first_name="wren", provider_last_name="osk")

DELIVERIES = [
    # Ivo twice, the later record counts; a state that is a word.
    record(1, "web-a.csv", 1, 1, **IVO, phone="503 555 0001"),
    record(1, "web-a.csv", 2, 2, **IVO, phone="503 555 0002"),
    record(1, "sftp-a.csv", 1, 1, **WREN | dict(state="Oregon")),
    # Lumen arrives; Ivo's first record is sent again, too late to count.
    record(2, "sftp-b.csv", 1, 5, **LUMEN),
    record(2, "web-a.csv", 1, 6, **IVO, phone="503 555 9999"),
    record(2, "web-b.csv", 1, 5, **IVO | dict(network_status="pending"), phone="503 555 0002"),
    # Wren is mended, Lumen renamed, and a nameless therapist rejected.
    record(3, "sftp-c.csv", 1, 9, **WREN),
    record(3, "sftp-c.csv", 2, 9, **LUMEN | dict(organization_name="lumen gait and balance")),
    record(3, "web-c.csv", 1, 9, provider_id="T-none", npi="2200000041", tin="440000041"),
]
RUNS = [Run(day, f"night-{day}", datetime(2027, 3, 4 * day, 3)) for day in (1, 2, 3)]


def feed(spark, rows=DELIVERIES):
    return spark.createDataFrame(rows, FEED_DDL)
