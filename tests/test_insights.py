"""Analyses of the fact, values as of an earlier time, and differences between extracts."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starmart.jobs import insights as ji
from starmart.jobs.common import sources
from starmart.operators import facts as FX
from starmart.operators.differences import table_differences
from starmart.operators.history import as_of, by_category_as_ordered, restatement
from starmart.operators.insights import (customers_by_span, forecast_revenue, monthly_revenue,
                                         store_customer_summaries)


def test_spans_are_estimated_from_stored_years(spark, tmp_path):
    rng, path = random.Random(5), str(tmp_path / "summaries")
    bought = {(year, rng.randrange(30_000)) for year in (2020, 2021, 2022) for _ in range(12_000)} | {(2023, 1), (2023, 2)}
    rows = [(year, order, customer) for order, (year, customer) in enumerate(sorted(bought))]
    facts = spark.createDataFrame([r[:2] for r in rows], "order_year int, order_id bigint")
    orders = spark.createDataFrame([r[1:] for r in rows], "id bigint, customer_id bigint")
    store_customer_summaries(facts, orders, path)
    first = {(r[0], r[1]): r[2] for r in customers_by_span(spark, path).collect()}
    assert len(first) == 10 and first[2023, 2023] == 2
    for (a, b), estimate in first.items():
        exact = len({c for y, c in bought if a <= y <= b})
        assert abs(estimate - exact) <= 0.1 * exact
    # one year again, in another order and with a new customer: the other years' summaries stay
    store_customer_summaries(facts.where("order_year = 2023").repartition(3).union(
        spark.createDataFrame([(2023, -1)], facts.schema)),
        orders.union(spark.createDataFrame([(-1, 99_999)], orders.schema)), path)
    again = {(r[0], r[1]): r[2] for r in customers_by_span(spark, path).collect()}
    assert again[2023, 2023] == 3
    assert {s: e for s, e in again.items() if s[1] < 2023} == {s: e for s, e in first.items() if s[1] < 2023}


def test_forecast_beats_the_year_before(spark, small_dir):
    src = sources(spark, small_dir)
    monthly = monthly_revenue(FX.load_fact(src), src.catalog_products)
    revenue = {(r.category_name, r.month): r.revenue for r in monthly.collect()}
    rows = ji.category_revenue_forecast(spark, small_dir).collect()
    assert len(rows) == 12 * len({c for c, m in revenue if m < ji.FIRST_FORECAST})
    assert all(r.forecast is not None and r.forecast >= 0 for r in rows)
    year_before = {(r.category_name, r.month): revenue.get((r.category_name, r.month.replace(year=r.month.year - 1)), 0)
                   for r in rows}
    own = sum(abs(r.forecast - revenue.get((r.category_name, r.month), 0)) for r in rows)
    assert own <= sum(abs(y - revenue.get(k, 0)) for k, y in year_before.items())


def test_forecast_uses_earlier_months_only(spark):
    schema = "category_name string, month date, revenue double"
    past = [("a", dt.date(2020 + m // 12, m % 12 + 1, 1), 100.0) for m in range(24)] + [("b", dt.date(2021, 12, 1), 0.0)]
    later = [("a", dt.date(2022, 3, 1), 1e9), ("c", dt.date(2022, 3, 1), 5.0)]
    start = dt.date(2022, 1, 1)
    got = forecast_revenue(spark.createDataFrame(past + later, schema), start, 3).collect()
    assert {(r[0], r[1], round(r[2], 6)) for r in got} == \
        {(c, dt.date(2022, m, 1), v) for c, v in (("a", 100.0), ("b", 0.0)) for m in (1, 2, 3)}
    assert forecast_revenue(spark.createDataFrame(later, schema), start).isEmpty()


def test_as_of_equals_a_search_of_the_history(spark):
    rng = random.Random(7)
    def moment():
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(400))
    changes = [(rng.randrange(4), moment(), seq, rng.choice(["x", "y", None])) for seq in range(120)]
    instants = [(rng.randrange(6), moment()) for _ in range(300)]
    got = as_of(spark.createDataFrame(instants, "k int, at timestamp_ntz"),
                spark.createDataFrame(changes, "k int, at timestamp_ntz, change_seq bigint, v string"), "k", "at", ["v"]).collect()
    assert len(got) == len(set(instants))
    for k, at, state in got:
        known = [(seq, v) for key, when, seq, v in changes if key == k and when <= at]
        assert (tuple(state) if state else None) == (max(known, key=lambda c: c[0]) if known else None)


def test_sales_take_category_and_cost_of_their_time(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 10)]
    facts = spark.createDataFrame([(1, day[0], 2, 10), (1, day[4], 2, 10), (2, day[4], 1, 5), (3, day[4], 1, None)],
                                  "product_id bigint, order_date timestamp_ntz, quantity int, line_amount int") \
        .selectExpr("product_id", "order_date", "cast(quantity as decimal(18,4)) quantity",
                    "cast(line_amount as decimal(19,4)) line_amount")
    products = spark.sql("select 1L id, 'old' category, cast(1 as decimal(19,4)) standard_cost union all select 3L, 'old', null")
    feed = spark.createDataFrame([(5, day[2], "upsert", "product", 1, "new", 3), (9, day[6], "upsert", "product", 2, "late", 1),
                                  (9, day[6], "upsert", "product", 2, "late", 1), (6, day[3], "delete", "product", 1, None, None)],
                                 "change_seq bigint, changed_at timestamp_ntz, op string, entity string, entity_id bigint,"
                                 " category string, cost int")\
        .withColumn("standard_cost", F.col("cost").cast("decimal(19,4)"))
    got = {r[0]: tuple(None if v is None else float(v) for v in r[1:])
           for r in by_category_as_ordered(facts, products, feed).collect()}
    assert got == {"old": (2, 3, 10, 8), "new": (1, 2, 10, 4), "Unknown": (1, 1, 5, None)}


def test_restatement_explains_every_category(spark):
    def facts(values: str):
        return spark.sql(f"select line_id, category_name, cast(amount as decimal(19,4)) line_amount"
                         f" from values {values} t(line_id, category_name, amount)")

    before = facts("(1L, 'a', 10.0), (2L, 'a', 5.0), (3L, 'b', 7.0), (4L, 'b', null)")
    after = facts("(1L, 'a', 12.0), (2L, 'b', 6.0), (4L, 'b', 1.0), (5L, 'c', 2.0)")
    rows = restatement(before, after).collect()
    got = {r[0]: tuple(map(float, r[1:])) for r in rows}
    assert got == {"a": (15, 0, 0, 0, 5, 2, 12), "b": (7, 0, 7, 6, 0, 1, 7), "c": (0, 2, 0, 0, 0, 0, 2)}


def test_differences_between_extracts(spark):
    long = "x" * 500
    schema = "id bigint, text string, n double, at timestamp_ntz"
    old = [(1, "same", float("nan"), None), (2, "é", 1.0, None), (3, long, 0.0, None), (4, "gone", None, None), (5, None, 2.0, None)]
    new = [(1, "same", float("nan"), None), (2, "É", 1.0, dt.datetime(2024, 1, 1)), (3, long + "y", -0.0, None),
           (5, "", 2.0, None), (6, "new", None, None)]
    old, new = (spark.createDataFrame(rows, schema) for rows in (old, new))
    assert {(r[0], r[1], tuple(r[2]) if r[2] is not None else None) for r in table_differences(old, new).collect()} == {
        (2, "update", ("at", "text")), (3, "update", ("text",)), (4, "delete", None), (5, "update", ("text",)), (6, "insert", None)}
    assert table_differences(old, old).isEmpty()
