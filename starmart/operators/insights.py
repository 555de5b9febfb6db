"""Analyses over the sales fact that go beyond sums: baskets, distinct customers by span, forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.reports import with_customer
from starmart.session import shared_dir

#: Customers that a yearly summary names; spans are then estimated with a standard error of 1.6 %.
SUMMARY_SIZE = 4096
#: Products in orders that one task pairs up: a task keeps its pairs in memory to sum them.
PAIRED_ROWS = 100_000
SUMMARY_SCHEMA = "hashes array<bigint>, order_year int"
#: After this many months a month's revenue counts half as much for a forecast.
HALF_LIFE = 18


def bought_together(facts: DataFrame, min_orders: int = 1) -> DataFrame:
    """Pairs of products that share more orders than chance would give, with their lift.

    A lift of 1 means independent products.  An order holds a product once,
    however many lines it has.  Pairs are made within an order only and summed
    in each task before they are shuffled, so a product that is in a tenth of
    all orders is one row per task and partner.  The number of tasks follows
    the rows, so that the pairs of one task do not grow with the data.
    """
    shared_dir(facts.sparkSession)
    held = facts.select("order_id", "product_id").distinct().checkpoint()
    rows, orders = held.agg(F.count(F.lit(1)), F.count_distinct("order_id")).first()
    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    by_order = held.repartition(1 + rows // PAIRED_ROWS, "order_id")
    a, b = (by_order.select("order_id", F.col("product_id").alias(f"product_{side}")) for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b") \
        .agg(F.count(F.lit(1)).alias("orders_together")).where(F.col("orders_together") >= min_orders)
    for side in "ab":
        pairs = pairs.join(single.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")),
                           f"product_{side}")

    def product(x, y, kind: str):
        return x.cast(kind) * y.cast(kind)

    together, apart = (F.col("orders_together"), F.lit(orders)), (F.col("orders_a"), F.col("orders_b"))
    return pairs.where(product(*together, "decimal(18,0)") > product(*apart, "decimal(18,0)")) \
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                (product(*together, "double") / product(*apart, "double")).alias("lift"))


def store_customer_summaries(facts: DataFrame, orders: DataFrame, path: str) -> None:
    """Write one summary of the buying customers per order year of ``facts``; other years at ``path`` stay.

    A summary holds the smallest hashes of the year's customer ids.  Unlike
    other sketches it depends on the set of customers alone, not on the order
    in which tasks saw them.
    """
    seen = with_customer(facts.select("order_year", "order_id").distinct(), orders) \
        .select("order_year", F.xxhash64("customer_id").alias("hash")).distinct()
    least = F.row_number().over(Window.partitionBy("order_year").orderBy("hash"))
    seen.withColumn("place", least).where(F.col("place") <= SUMMARY_SIZE) \
        .groupBy("order_year").agg(F.sort_array(F.collect_list("hash")).alias("hashes")) \
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("order_year").parquet(path)


def customers_by_span(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct customers of every span of years, from the stored summaries alone.

    The smallest hashes of a span are among those of its years.  The share of
    the hash range that they fill tells how many customers there are; below
    the size of a summary the number is exact.
    """
    years = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    first, last = (years.select(F.col("order_year").alias(c)) for c in ("from_year", "to_year"))
    merged = first.join(last, F.col("from_year") <= F.col("to_year")) \
        .join(years, F.col("order_year").between(F.col("from_year"), F.col("to_year"))) \
        .groupBy("from_year", "to_year") \
        .agg(F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("hashes")))), 1, SUMMARY_SIZE).alias("hashes"))
    filled = (F.element_at("hashes", -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    known = F.size("hashes")
    return merged.select("from_year", "to_year", F.when(known < SUMMARY_SIZE, known.cast("double"))
                         .otherwise((SUMMARY_SIZE - 1) / filled).alias("customers_estimate"))


def monthly_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product category and calendar month (its first day); unknown amounts count as 0."""
    month = F.trunc(F.col("order_date").cast("date"), "month").alias("month")
    names = products.select(F.col("id").alias("product_id"), F.coalesce("category", F.lit("Unknown")).alias("category_name"))
    return facts.groupBy("product_id", month).agg(F.sum("line_amount").alias("revenue")) \
        .join(names, "product_id", "left").groupBy("category_name", "month") \
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))


def forecast_revenue(monthly: DataFrame, first_month: dt.date, months: int = 12) -> DataFrame:
    """Expected revenue of each category in the ``months`` from ``first_month`` on.

    ``monthly`` is what ``monthly_revenue`` gives; only months before the first
    one to forecast are used.  The season is shared: how far all categories
    together are above or below an average month, drawn half way to the average
    because few years are known.  A category's level is its mean revenue after
    the season is taken out, recent months counting more.
    """
    shared_dir(monthly.sparkSession)
    start = F.lit(first_month)
    past = monthly.where(F.col("month") < start).checkpoint()
    # one row per calendar month: a table that grows with time only
    calendar = past.agg(F.min("month").alias("a")).where("a is not null") \
        .select(F.explode(F.sequence("a", F.add_months(start, -1), F.expr("interval 1 month"))).alias("month"))
    totals = calendar.join(past.groupBy("month").agg(F.sum("revenue").alias("total")), "month", "left") \
        .select("month", F.month("month").alias("season"), F.coalesce("total", F.lit(0.0)).alias("total"))
    mean = totals.agg(F.avg("total").alias("mean"))
    factor = F.when(F.col("mean") > 0, (F.avg("total") / F.col("mean") + 1) / 2).otherwise(F.lit(1.0))
    seasons = totals.join(F.broadcast(mean)).groupBy("season", "mean").agg(factor.alias("factor")).drop("mean")
    weight = F.pow(F.lit(0.5), F.months_between(start, "month") / HALF_LIFE)
    expected = totals.join(seasons, "season").agg(F.sum(weight * F.col("factor")).alias("expected"))
    levels = past.groupBy("category_name").agg(F.sum(weight * F.col("revenue")).alias("level"))
    ahead = monthly.sparkSession.range(months) \
        .select(F.add_months(start, F.col("id").cast("int")).alias("month")).withColumn("season", F.month("month")) \
        .join(seasons, "season", "left").join(F.broadcast(expected)) \
        .select("month", (F.coalesce("factor", F.lit(1.0)) / F.col("expected")).alias("share"))
    return levels.join(F.broadcast(ahead)) \
        .select("category_name", "month", F.greatest(F.col("level") * F.col("share"), F.lit(0.0)).alias("forecast"))
