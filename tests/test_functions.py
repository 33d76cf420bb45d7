"""Scalar expressions and the eleven rules on small made-up rows."""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pytest

from rosterkit.functions import digits_or_null, is_blank, safe_rate, surrogate_key, title_case, zip5
from rosterkit.functions.keys import NULL_SENTINEL
from rosterkit.operators.transforms import standardize
from rosterkit.operators.validation import apply_rules


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("fields", [("sftp", "roster.csv", "07"), ("2200000017", None, "T-ivo"), (None, None, None)])
def test_surrogate_key_hashes_fields_and_a_null_marker(spark, fields):
    df = spark.createDataFrame([fields], "a string, b string, c string")
    text = "-".join(NULL_SENTINEL if f is None else f for f in fields)
    assert df.select(surrogate_key("a", "b", "c").alias("k")).first()["k"] == hashlib.md5(text.encode()).hexdigest()


def test_record_number_text_is_hashed_as_given(spark):
    df = spark.createDataFrame([("s", "f", "01"), ("s", "f", "1")], "a string, b string, c string")
    keys = {r["k"] for r in df.select(surrogate_key("a", "b", "c").alias("k")).collect()}
    assert len(keys) == 2


@pytest.mark.parametrize("raw,expected", [
    ("O'BRIEN-SMITH", "O'Brien-Smith"), ("  CLINIC LLC ", "Clinic Llc"), ("   ", ""), ("", ""), (None, None),
    ("3RD ST.LOUIS", "3rd St.Louis"), ("SØREN", "Søren"), ("mary\tjane", "Mary\tJane"),
])
def test_title_case(spark, raw, expected):
    assert one(spark, title_case("v"), raw) == expected


@pytest.mark.parametrize("raw,expected", [("NPI-1234567890", "1234567890"), ("N/A", None), (None, None),
                                          ("12-3456789", "123456789"), ("٣12", "12")])
def test_digits_or_null(spark, raw, expected):
    assert one(spark, digits_or_null("v"), raw) == expected


@pytest.mark.parametrize("raw,expected", [("02110-1234", "02110"), ("2110", "2110"), ("UNKNOWN", ""), (None, None)])
def test_zip5(spark, raw, expected):
    assert one(spark, zip5("v"), raw) == expected


@pytest.mark.parametrize("n,d,expected", [(1, 32, Decimal("0.0313")), (3, 20000, Decimal("0.0002")),
                                          (1, 2, Decimal("0.5000")), (0, 0, None), (5, 5, Decimal("1.0000"))])
def test_safe_rate_rounds_half_up_exactly(spark, n, d, expected):
    df = spark.createDataFrame([(n, d)], "n bigint, d bigint")
    assert df.select(safe_rate("n", "d").alias("r")).first()["r"] == expected


@pytest.mark.parametrize("raw,expected", [(None, True), ("", True), ("   ", True), ("\t", False), ("a", False)])
def test_is_blank(spark, raw, expected):
    assert one(spark, is_blank("v"), raw) is expected


# A made-up, valid provider row; each case below changes one thing in it.
BASE = dict(provider_id="P1", npi="1234567890", tin="123456789", provider_first_name="Ana", provider_last_name="Diaz",
            organization_name=None, provider_type="INDIVIDUAL", taxonomy_code="207Q00000X", credential="MD",
            gender="F", address_line_1="1 Main St", address_line_2=None, city="Boston", state="MA",
            zip_code="02110", phone="6175551234", email="a@b.com", network_status="ACTIVE")


@pytest.mark.parametrize("change,expected", [
    ({}, []),
    ({"npi": "N/A"}, ["NPI_NULL"]), ({"npi": "12345"}, ["NPI_NOT_10_DIGITS"]), ({"npi": "12345-67890"}, []),
    ({"tin": None}, ["TIN_NULL"]), ({"tin": "12-3456789"}, []), ({"tin": "1234567AB"}, ["TIN_NOT_9_DIGITS"]),
    ({"provider_type": "GROUP"}, ["INVALID_PROVIDER_TYPE"]), ({"provider_type": None}, []),
    ({"provider_last_name": None}, ["INDIVIDUAL_NAME_MISSING"]),
    ({"provider_type": "ORGANIZATION"}, ["ORGANIZATION_NAME_MISSING"]),
    ({"provider_first_name": "  ", "provider_last_name": "  "}, []),
    ({"state": " MA"}, ["INVALID_STATE"]), ({"state": "MA\n"}, ["INVALID_STATE"]), ({"state": None}, ["INVALID_STATE"]),
    ({"zip_code": "2110"}, ["INVALID_ZIP"]), ({"zip_code": "02110-1234"}, []),
    ({"email": None}, []), ({"email": "a@bxcom"}, ["INVALID_EMAIL"]), ({"email": "A.B@EXAMPLE.ORG"}, []),
    ({"network_status": "UNKNOWN"}, ["INVALID_NETWORK_STATUS"]), ({"network_status": None}, []),
    ({"tin": "12", "email": "bad"}, ["TIN_NOT_9_DIGITS", "INVALID_EMAIL"]),
])
def test_rules(spark, change, expected):
    row = {**BASE, **change}
    schema = ", ".join(f"{k} string" for k in row)
    df = apply_rules(standardize(spark.createDataFrame([tuple(row.values())], schema)))
    got = df.select("reject_reasons", "is_valid_record").first()
    assert list(got["reject_reasons"]) == expected
    assert got["is_valid_record"] is (not expected)


def test_standardize_keeps_row_count_and_nulls(spark):
    row = {**BASE, "provider_first_name": None, "phone": "(617) 555-1234 x2"}
    schema = ", ".join(f"{k} string" for k in row)
    out = standardize(spark.createDataFrame([tuple(row.values())] * 3, schema)).collect()
    assert len(out) == 3 and out[0]["provider_first_name"] is None and out[0]["phone"] == "61755512342"
    assert "zip_code" not in out[0].asDict() and out[0]["zip5"] == "02110"
