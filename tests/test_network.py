"""Organisations, locations, recovered NPIs and the census on made-up rows, against results worked out by hand."""

from datetime import datetime

from pyspark.sql import functions as F

from rosterkit.plans import network


def found(df, *columns):
    return sorted((tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=str)


def day(month, number):
    return datetime(2027, month, number)


def test_organisations_of_a_tin(spark):
    rows = [("1", "A", "ORGANIZATION", "lab"), ("2", "A", "INDIVIDUAL", "x"), ("3", "A", None, None),
            ("4", "B", "ORGANIZATION", "p"), ("5", "B", "ORGANIZATION", None), ("6", "B", "INDIVIDUAL", None), ("7", None, "INDIVIDUAL", None)]
    dimension = spark.createDataFrame(rows, "npi string, tin string, provider_type string, organization_name string")
    assert found(network.tin_members(dimension)) == [
        ("1", "A", "organization", 1, 2, "1", "lab"), ("2", "A", "provider", 1, 2, "1", "lab"), ("3", "A", "provider", 1, 2, "1", "lab"),
        ("4", "B", "organization", 2, 1, "4", "p"), ("5", "B", "organization", 2, 1, "5", None),
        ("6", "B", "provider", 2, 1, None, None), ("7", None, "provider", 0, 1, None, None)]


def test_locations_and_the_current_one(spark):
    address = "npi string, address_line_1 string, city string, state string, zip5 string"
    rows = [("1", "1 Elm", "Rye", "NY", None, "s", day(1, 2), True), ("1", "1 Elm", "Rye", "NY", None, "t", None, True),
            ("1", "1 Elm", "Rye", "NY", None, None, day(1, 1), True), ("1", "2 Oak", "Rye", "NY", "1", "s", None, True),
            ("1", "2 Oak", "Rye", "NY", "1", "s", day(3, 1), False), ("2", "  ", "Rye", "NY", "1", "s", day(1, 1), True)]
    validated = spark.createDataFrame(rows, address + ", source_system string, ingested_at timestamp_ntz, is_valid_record boolean")
    dimension = spark.createDataFrame([("1", "1 Elm", "Rye", "NY", None), ("2", "  ", "Rye", "NY", "1")], address)
    assert found(network.locations(validated, dimension)) == [
        ("1", "1 Elm", "Rye", "NY", None, 3, 2, day(1, 1), day(1, 2), True), ("1", "2 Oak", "Rye", "NY", "1", 1, 1, None, None, False)]


def test_npis_found_among_the_sources_own_records(spark):
    order = "ingested_at timestamp_ntz, source_file_name string, source_record_number int, bronze_record_key string"
    valid = [("s", "p1", "11", True), ("s", "p1", "11", True), ("s", "p2", "21", True), ("s", "p2", "22", True), ("s", "p3", "31", False),
             (None, "p4", "41", True)]
    validated = spark.createDataFrame(valid, "source_system string, provider_id string, npi string, is_valid_record boolean")
    clean = spark.createDataFrame([("11", day(2, 1), "f", 1, "k")], "npi string, " + order)
    rejects = [("s", "p1", "NPI_NULL", day(2, 2), "f", 1, "a"), ("s", "p1", "NPI_NOT_10_DIGITS", day(1, 2), "f", 1, "b"),
               ("s", "p1", "NPI_NULL", day(2, 1), "f", 1, "k"), ("s", "p1", "NPI_NULL", None, "f", 1, "c"),
               ("s", "p2", "NPI_NULL", day(2, 2), "f", 1, "d"), ("S", "p1", "NPI_NULL", day(2, 2), "f", 1, "e"),
               ("s", "p3", "NPI_NULL", day(2, 2), "f", 1, "f"), (None, "p4", "NPI_NULL", day(2, 2), "f", 1, "g"),
               ("s", "p1", "NPI_NULL|TIN_NULL", day(2, 2), "f", 1, "h")]
    table = spark.createDataFrame(rejects, "source_system string, provider_id string, reject_reason_text string, " + order)
    assert found(network.recovered(table, validated, clean), "bronze_record_key", "n_candidates", "recovered_npi", "becomes_current") == [
        ("a", 1, "11", True), ("b", 1, "11", False), ("c", 1, "11", True), ("d", 2, None, None), ("e", 0, None, None),
        ("f", 0, None, None), ("g", 0, None, None), ("k", 1, "11", False)]


def test_census_counts_who_joined_and_left(spark):
    rows = [("1", "NY", "t", "ACTIVE", day(1, 5), day(2, 10)), ("1", "MA", "t", "ACTIVE", day(2, 10), None),
            ("2", "NY", None, "ACTIVE", day(1, 5), day(2, 1)), ("2", "NY", None, "PENDING", day(2, 1), day(2, 2)),
            ("2", "NY", None, "ACTIVE", day(2, 2), None), ("3", "NY", "t", "ACTIVE", day(1, 5), day(3, 1)),
            ("3", "NY", "t", "TERMINATED", day(3, 1), None), ("4", "NY", "t", "ACTIVE", day(2, 3), None)]
    history = spark.createDataFrame(rows, "npi string, state string, taxonomy_code string, network_status string, "
                                          "valid_from timestamp_ntz, valid_to timestamp_ntz")
    assert found(network.census(history, [day(2, 1), day(3, 1)])) == sorted([
        (day(2, 1), "NY", "t", 2, 2, 0), (day(3, 1), "NY", "t", 1, 1, 2), (day(3, 1), "MA", "t", 1, 1, 0),
        (day(3, 1), "NY", None, 1, 1, 0)], key=str)
    assert found(network.census(history, [day(2, 1)])) == [(day(2, 1), "NY", "t", 2, 2, 0)]


def test_gaps_are_filled_from_older_valid_records(spark):
    fields = ("npi", "ingested_at", "is_valid_record", "provider_type", "provider_first_name", "provider_last_name", "organization_name",
              "address_line_1", "address_line_2", "city", "phone", "email", "tin")
    rows = [
        # The newest record has half an address, no phone and a blank email; the invalid one never counts.
        ("1", day(1, 9), False, "INDIVIDUAL", "No", "One", None, "9 Ash", None, "Ayr", "999", "x", "t9"),
        ("1", day(1, 5), True, "INDIVIDUAL", "Ada", None, None, "5 Elm", "Rear", " ", None, "  ", "t5"),
        ("1", day(1, 4), True, "ORGANIZATION", None, None, "lab", "4 Oak", None, "Rye", "", "four", "t4"),
        ("1", day(1, 3), True, "INDIVIDUAL", "Eve", "Poe", None, "3 Fir", "Top", "Ely", "333", "three", "t3"),
        # Nobody knows this one's name or phone.
        ("2", day(1, 2), True, "ORGANIZATION", "x", None, "", "2 Yew", None, "Rye", " ", "two", "t2"),
        ("2", day(1, 1), True, None, None, "y", None, None, None, None, None, None, "t1"),
        ("3", day(1, 2), True, "ORGANIZATION", "x", None, " ", None, None, "Rye", None, None, "t7"),
        ("3", day(1, 1), True, "INDIVIDUAL", None, "Kay", "old", "1 Bay", None, "Wye", None, None, "t6")]
    ddl = ", ".join(f"{c} " + {"ingested_at": "timestamp_ntz", "is_valid_record": "boolean"}.get(c, "string") for c in fields)
    rest = {c: F.lit(None).cast("string") for c in ("state", "zip5", "taxonomy_code", "credential", "gender", "network_status",
                                                   "source_file_name", "source_record_number", "bronze_record_key")}
    found_rows = network.without_gaps(spark.createDataFrame(rows, ddl).withColumns(rest)).orderBy("npi").collect()
    assert [(r.tin, r.provider_display_name, r.provider_type, r.address_line_1, r.address_line_2, r.city, r.phone, r.email, r.filled)
            for r in found_rows] == [
        ("t5", "Ada", "INDIVIDUAL", "4 Oak", None, "Rye", "333", "four", ["address", "phone", "email"]),
        ("t2", "", "ORGANIZATION", "2 Yew", None, "Rye", " ", "two", []),
        ("t7", "Kay", "INDIVIDUAL", "1 Bay", None, "Wye", None, None, ["name", "address"])]
