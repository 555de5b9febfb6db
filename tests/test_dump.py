"""Parsing single-line INSERT dumps into typed rows."""

from decimal import Decimal

from pyspark.sql import types as T

from starmart.sources.dump import parse_inserts

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("company", T.StringType()),
    T.StructField("cost", T.DecimalType(19, 4)), T.StructField("active", T.BooleanType()),
    T.StructField("seen", T.TimestampNTZType())])

# Made-up dump lines, including deliberately broken ones.
LINES = [
    "-- a comment line",
    "",
    "INSERT INTO `things` (`id`, `company`, `cost`, `active`, `seen`) VALUES "
    "(1, 'O''Brien, Sons', .5, 1, '2020-01-02 03:04:05');",
    "INSERT INTO `things` (`id`, `company`, `cost`, `active`, `seen`) VALUES "
    "(2, 'NULL', NULL, 0, NULL);",
    "INSERT INTO `things` (`id`, `company`, `cost`, `active`, `seen`) VALUES (3, 'Ação ''x''', 12.25, 1, NULL);",
    "INSERT INTO `things` (`id`, `company`, `cost`, `active`, `seen`) VALUES (4, '', 1, 0, NULL);",
    "INSERT INTO `other` (`id`) VALUES (9);",
    "INSERT INTO `things` (`id`, `company`) VALUES (5, 'a', 'b');",
    "INSERT INTO `things` (`id`, `cost`) VALUES ('abc', 1);",
]


def test_parse_rows_and_rejects(spark):
    lines = spark.createDataFrame([(v,) for v in LINES], "value string")
    rows, rejects = parse_inserts(lines, "things", SCHEMA)
    got = {r["id"]: r for r in rows.collect()}
    assert set(got) == {1, 2, 3, 4}
    assert got[1]["company"] == "O'Brien, Sons" and got[1]["cost"] == Decimal("0.5000")
    assert got[1]["active"] is True and str(got[1]["seen"]) == "2020-01-02 03:04:05"
    assert got[2]["company"] == "NULL" and got[2]["cost"] is None and got[2]["active"] is False
    assert got[3]["company"] == "Ação 'x'"
    assert got[4]["company"] == ""
    assert sorted(r["reason"] for r in rejects.collect()) == ["bad_value", "unparsable"]


def test_lines_are_parsed_once_however_many_columns(spark):
    rows, rejects = parse_inserts(spark.range(1).selectExpr("string(id) AS value"), "things", SCHEMA)
    for parsed in (rows, rejects):
        plan = parsed._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all(") <= 1 and plan.count("map_from_arrays(") <= 1
