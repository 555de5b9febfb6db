"""Properties of the building blocks, checked against brute-force versions."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_parts
from starmart.functions.expressions import line_amount
from starmart.operators.collation import collated_locations
from starmart.operators.constraints import duplicate_keys
from starmart.operators.keys import assign_ids, with_unknown_member
from starmart.operators.ranking import rank_within
from starmart.operators.reports import counted_groups
from starmart.operators.sequence import max_before


def test_ids_do_not_depend_on_partitioning(spark):
    rows = [(i * 7919 % 1000, f"k{i % 13}") for i in range(400)]
    base = spark.createDataFrame(rows, "v long, g string").distinct()
    expected = sorted(base.collect(), key=lambda r: (r["g"], r["v"]))
    for parts in (1, 3, 17):
        df = base.repartition(parts)
        got = assign_ids(df, ["g", "v"], start_after=100).orderBy("id").collect()
        assert [r["id"] for r in got] == list(range(101, 101 + len(expected)))
        assert [(r["g"], r["v"]) for r in got] == [(r["g"], r["v"]) for r in expected]


def test_unknown_member_added_once(spark):
    dim = spark.createDataFrame([(1, 10, "A", dt.datetime(2030, 1, 1))],
                                "id long, id_sh long, company string, last_update timestamp")
    once = with_unknown_member(dim, "id_sh", ["company"])
    twice = with_unknown_member(once, "id_sh", ["company"])
    assert once.count() == 2 and twice.count() == 2
    unknown = twice.where("id = -1").first()
    assert (unknown["id_sh"], unknown["company"]) == (-1, "Unknown")


def test_rank_within_matches_sql_rank(spark):
    random.seed(3)
    # One large group holding most rows, as a hot country would.
    rows = [("big" if i % 4 else f"g{i % 5}", i, random.randint(0, 40)) for i in range(600)]
    df = spark.createDataFrame(rows, "grp string, k long, v long").repartition(7)
    got = {(r["grp"], r["k"]): r["rank"] for r in
           rank_within(df, ["grp"], [F.desc("v")], ["v"], ["k"]).collect()}
    w = Window.partitionBy("grp").orderBy(F.desc("v"))
    want = {(r["grp"], r["k"]): r["r"] for r in df.select("grp", "k", F.rank().over(w).alias("r")).collect()}
    assert got == want


def test_max_before_matches_brute_force(spark):
    random.seed(5)
    base = dt.datetime(2025, 1, 1)
    rows = [(f, s, base + dt.timedelta(seconds=random.randint(0, 10_000)))
            for f in ("a", "b") for s in random.sample(range(10_000), 300)]
    df = spark.createDataFrame(rows, "feed string, seq long, at timestamp_ntz").repartition(5)
    got = {(r["feed"], r["seq"]): r["prev"] for r in
           max_before(df, ["feed"], "seq", "at", "prev").collect()}
    for f in ("a", "b"):
        ordered = sorted((s, at) for ff, s, at in rows if ff == f)
        best = None
        for s, at in ordered:
            assert got[(f, s)] == best
            best = at if best is None else max(best, at)


def test_calendar_parts_match_strftime(spark):
    days = [dt.datetime(1999, 12, 25) + dt.timedelta(days=i, hours=i % 24) for i in range(900)]
    df = spark.createDataFrame([(d,) for d in days], "d timestamp_ntz")
    for r in df.select("d", *calendar_parts(F.col("d"))).collect():
        d = r["d"]
        assert r["week"] == int(d.strftime("%U"))
        assert r["weekday"] == str(d.weekday())
        assert (r["day"], r["month"], r["year"], r["quarter"]) == (
            d.day, d.month, d.year, (d.month - 1) // 3 + 1)


def test_line_amount_rounds_half_up_exactly(spark):
    df = spark.createDataFrame(
        [(Decimal("6.4560"), Decimal("546.3900"), 0.05), (Decimal("0.0050"), Decimal("1.0000"), 0.0),
         (Decimal("1.0000"), None, 0.1), (Decimal("3.0000"), Decimal("0.0001"), 0.25),
         (Decimal("1.0000"), Decimal("0.0001"), 0.5)],
        "q decimal(18,4), p decimal(19,4), d double")
    got = [r[0] for r in df.select(line_amount("q", "p", "d")).collect()]
    # 6.456 x 546.39 x 0.95 = 3351.119148; 0.0001 x 0.5 = 0.00005 rounds up.
    assert got == [Decimal("3351.1191"), Decimal("0.0050"), None, Decimal("0.0002"),
                   Decimal("0.0001")]


def test_collated_locations(spark):
    # Made-up place names.
    rows = [(1, "Braga", "BR", "PT"), (2, "BRAGA ", "BR", "PT"), (3, "Bragá", "br", "pt"),
            (4, " Braga", "BR", "PT"), (5, None, "BR", "PT")]
    df = spark.createDataFrame(rows, "id long, city string, state_province string, country_region string")
    got = sorted(tuple(r) for r in collated_locations(df).collect())
    assert got == [(" Braga", "BR", "PT", 1), ("BRAGA ", "BR", "PT", 3), ("Unknown", "BR", "PT", 1)]


def test_duplicate_keys_tell_contents_apart_by_value_and_null(spark):
    rows = spark.createDataFrame(
        [(1, "a", None), (1, None, "a"), (2, "b", "c"), (2, "b", "c"), (2, "b", "d"), (3, "e", None), (None, "f", "g"),
         (None, "f", "g"), (4, None, None), (4, None, None)], "id long, x string, y string")
    got = {(r.id, r.rows, r.distinct_rows) for r in duplicate_keys(rows, "t").collect()}
    assert got == {(1, 2, 2), (2, 3, 2), (4, 2, 1)}


def test_counted_groups_read_the_facts_once(spark):
    facts = spark.createDataFrame([(1, 2), (1, 3), (None, 4)], "product_id long, quantity int")
    per, total = counted_groups(facts, "product_id")
    assert total == 3
    assert {tuple(r) for r in per.collect()} == {(1, 2, 5), (None, 1, 4)}
    assert counted_groups(facts.limit(0), "product_id")[1] == 0
    assert "Scan ExistingRDD" in per._jdf.queryExecution().executedPlan().toString()
