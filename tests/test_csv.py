"""Parsing delivered CSV lines against the contract; the lines are made up for the test."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from rosterkit.schemas import FEED_COLUMNS
from rosterkit.sources.csv_lines import (
    CONTRACT_HEADER, header_drift, numbered_lines, parse_feed_lines, read_feed_csv_files, split_fields,
)

GOOD = ('P1,1234567890,12-3456789,ANA,DIAZ,"CLINIC, LLC",INDIVIDUAL,207Q00000X,"MD, PHD",F,'
        '"1 ""MAIN"" ST",,BOSTON,MA,02110,6175550101,a@b.com,ACTIVE,sys,f.csv,1,2026-01-05 00:17:46')


def lines(spark, rows):
    return spark.createDataFrame(rows, "source_file_name string, line_no int, line_text string")


def test_good_file_with_bom_cr_and_quotes(spark):
    multi = GOOD.replace('"1 ""MAIN"" ST"', '"1 MAIN ST\nFLOOR 2"').replace("2026-01-05 00:17:46", "2026-01-05T00:17:46")
    df = lines(spark, [("a.csv", 1, "﻿" + CONTRACT_HEADER + "\r"), ("a.csv", 2, GOOD + "\r"), ("a.csv", 3, ""),
                       ("a.csv", 4, multi)])
    records, failed = parse_feed_lines(df)
    assert failed.count() == 0
    rows = {r["line_no"]: r for r in records.collect()}
    assert set(rows) == {2, 4}
    assert rows[2]["organization_name"] == "CLINIC, LLC" and rows[2]["credential"] == "MD, PHD"
    assert rows[2]["address_line_1"] == '1 "MAIN" ST' and rows[2]["address_line_2"] is None
    assert rows[4]["address_line_1"] == "1 MAIN ST\nFLOOR 2"
    assert str(rows[4]["ingested_at"]) == "2026-01-05 00:17:46"
    assert list(records.columns) == ["landing_file", "line_no"] + FEED_COLUMNS


def test_failing_files_load_nothing(spark):
    bad_ts = GOOD.replace("2026-01-05 00:17:46", "2026-02-30 10:00:00")
    wide = GOOD.replace(",MA,", ",MASSACHUSETTS,")
    short = GOOD.rsplit(",", 1)[0]
    df = lines(spark, [("ts.csv", 1, CONTRACT_HEADER), ("ts.csv", 2, GOOD), ("ts.csv", 3, bad_ts),
                       ("w.csv", 1, CONTRACT_HEADER), ("w.csv", 2, wide),
                       ("s.csv", 1, CONTRACT_HEADER), ("s.csv", 2, short),
                       ("h.csv", 1, CONTRACT_HEADER.upper()), ("h.csv", 2, GOOD),
                       ("ok.csv", 1, CONTRACT_HEADER), ("ok.csv", 2, GOOD)])
    records, failed = parse_feed_lines(df)
    verdicts = {r["landing_file"]: (r["line_no"], r["reason"]) for r in failed.collect()}
    assert verdicts == {"ts.csv": (3, "bad_timestamp"), "w.csv": (2, "too_wide:state"), "s.csv": (2, "field_count"),
                        "h.csv": (1, "header")}
    assert {r["landing_file"] for r in records.collect()} == {"ok.csv"}


def test_header_drift(spark):
    swapped = CONTRACT_HEADER.replace("npi,tin", "tin,npi")
    dropped = CONTRACT_HEADER.replace(",zip_code", "") + ",extra"
    df = lines(spark, [("a.csv", 1, swapped), ("b.csv", 1, dropped), ("c.csv", 1, "﻿" + CONTRACT_HEADER)])
    got = {r["source_file_name"]: r for r in header_drift(df).collect()}
    assert set(got) == {"a.csv", "b.csv"}
    assert got["a.csv"]["order_differs"] and not got["a.csv"]["missing_columns"]
    assert got["b.csv"]["missing_columns"] == ["zip_code"] and got["b.csv"]["extra_columns"] == ["extra"]
    assert not got["b.csv"]["order_differs"]


def test_a_very_long_quoted_value_fails_its_file_only(spark):
    long = GOOD.replace('"CLINIC, LLC"', '"' + 'x, ""y"" ' * 6000 + '"')
    records, failed = parse_feed_lines(lines(spark, [("long.csv", 1, CONTRACT_HEADER), ("long.csv", 2, long),
                                                     ("ok.csv", 1, CONTRACT_HEADER), ("ok.csv", 2, GOOD)]))
    assert [(r["landing_file"], r["reason"]) for r in failed.collect()] == [("long.csv", "too_wide:organization_name")]
    assert records.count() == 1


def test_files_of_one_name_in_two_folders(spark, tmp_path):
    broken = GOOD.replace('"1 ""MAIN"" ST"', '"1 MAIN ST\n\nFLOOR 2"')
    for folder, body in (("monday", [GOOD, broken, GOOD]), ("tuesday", [GOOD, GOOD.rsplit(",", 1)[0]])):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "roster.csv").write_bytes(("\n".join([CONTRACT_HEADER, *body]) + "\n").encode())
    records, failed = read_feed_csv_files(spark, str(tmp_path))
    rows = {r["line_no"]: r for r in records.collect()}
    assert set(rows) == {2, 3, 4} and rows[3]["address_line_1"] == "1 MAIN ST\n\nFLOOR 2"
    assert [(r["landing_file"].split("/")[-2], r["line_no"], r["reason"]) for r in failed.collect()] == [("tuesday", 3, "field_count")]


def test_a_large_file_is_read_in_blocks(spark, tmp_path):
    broken = GOOD.replace('"1 ""MAIN"" ST"', '"1 MAIN ST\n' + "\n" * 40 + 'FLOOR 2"')
    (tmp_path / "roster.csv").write_bytes(("\n".join([CONTRACT_HEADER, *[GOOD, broken] * 100]) + "\n").encode())
    small = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "0",
             "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        tasks = numbered_lines(spark, str(tmp_path)).select(F.spark_partition_id()).distinct().count()
        records, failed = read_feed_csv_files(spark, str(tmp_path))
        found, n_failed = {r["line_no"]: r["address_line_1"] for r in records.collect()}, failed.count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert tasks > 1 and n_failed == 0
    assert found == {i + 2: "1 MAIN ST\n" + "\n" * 40 + "FLOOR 2" if i % 2 else '1 "MAIN" ST' for i in range(200)}


def test_a_stray_quote_fails_its_file_in_seconds(spark, tmp_path):
    stray = GOOD.replace(",BOSTON,", ',"BOSTON,')
    (tmp_path / "stray").mkdir()
    with open(tmp_path / "stray" / "roster.csv", "w") as file:
        file.write("\n".join([CONTRACT_HEADER, GOOD, stray, *[GOOD] * 300_000]) + "\n")
    (tmp_path / "good").mkdir()
    (tmp_path / "good" / "roster.csv").write_text("\n".join([CONTRACT_HEADER, GOOD]) + "\n")
    start = time.monotonic()
    records, failed = read_feed_csv_files(spark, str(tmp_path))
    assert [(r["landing_file"].split("/")[-2], r["line_no"]) for r in failed.collect()] == [("stray", 3)]
    assert [r["landing_file"].split("/")[-2] for r in records.collect()] == ["good"]
    assert time.monotonic() - start < 60


def test_fields_are_split_at_commas_outside_quotes(spark):
    given = {"a,b": ["a", "b"], "": [""], ",": ["", ""], '"a,b",c': ['"a,b"', "c"], 'a"",""b,': ['a""', '""b', ""],
             '"a ""b,"" c",': ['"a ""b,"" c"', ""], 'a,"b,c': ["a", '"b,c'], '"x\n,y",z': ['"x\n,y"', "z"]}
    df = spark.createDataFrame([(k,) for k in given], "line string").select("line", split_fields(F.col("line")).alias("fields"))
    assert {r.line: r.fields for r in df.collect()} == given
