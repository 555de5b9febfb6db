"""Sales reports over the fact.

Every report aggregates the fact in natural form (dimension keys shown by
natural key) with partial, map-side aggregation, so hot groups (a product
with a tenth of all lines, the unknown supplier) are combined before the
shuffle.  The standard measures are the line count, the quantity sum and the
revenue (sum of line_amount, NULLs skipped, NULL when all are NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_parts
from starmart.functions.expressions import full_name, or_unknown
from starmart.operators.ranking import rank_within
from starmart.session import shared_dir


def measures() -> list[Column]:
    return [F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("quantity"),
            F.sum("line_amount").alias("revenue")]


def pre_aggregate(facts: DataFrame, keys: list[str | Column]) -> DataFrame:
    """The standard measures per ``keys``, before a join to a lookup.

    Joining the fact to a lookup and then grouping moves every fact row;
    grouping first (combined map-side) moves one row per key instead.
    """
    return facts.groupBy(*keys).agg(*measures())


def roll_up(partial: DataFrame, keys: list[str]) -> DataFrame:
    """Re-aggregate pre-aggregated measures; a sum stays NULL only if every part is."""
    return partial.groupBy(*keys).agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("quantity").cast("decimal(28,4)").alias("quantity"),
        F.sum("revenue").cast("decimal(29,4)").alias("revenue"))


def _filtered(df: DataFrame, col: str, keep: list[str] | None) -> DataFrame:
    return df if keep is None else df.where(F.col(col).isin(list(keep)))


def by_category(facts: DataFrame, products: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per product category of the dimension row the fact points at."""
    x = pre_aggregate(facts, ["product_id"]).join(_categories(products), "product_id", "left")
    return roll_up(_filtered(x, "category_name", keep), ["category_name"])


def _categories(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"),
                           or_unknown("category").alias("category_name"))


def by_country(facts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return _filtered(facts, "country", keep).groupBy("country").agg(*measures())


def by_customer(facts: DataFrame, orders: DataFrame, customers: DataFrame,
                keep: list[str] | None = None) -> DataFrame:
    """Per customer reached through the order; company NULL stays NULL."""
    per_order = pre_aggregate(facts, ["order_id"])
    agg = roll_up(with_customer(per_order, orders), ["customer_id"])
    named = agg.join(customers.select(F.col("id").alias("customer_id"), "company"),
                     "customer_id", "left")
    return _filtered(named, "company", keep).select("customer_id", "company", "lines",
                                                    "quantity", "revenue")


def with_customer(rows: DataFrame, orders: DataFrame) -> DataFrame:
    """Rows keyed by order_id with their order's customer_id (the fact has no customer key)."""
    return rows.join(orders.select(F.col("id").alias("order_id"), "customer_id"),
                     "order_id", "left")


def by_employee(facts: DataFrame, employees: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per employee version the fact points at, with its stored name."""
    agg = facts.groupBy(F.col("employee_id").alias("id_e")).agg(*measures())
    named = agg.join(employees.select("id_e", "name"), "id_e", "left")
    return _filtered(named, "name", keep).select("id_e", "name", "lines", "quantity", "revenue")


def by_shipper(facts: DataFrame, shippers: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per shipper, with its mean preparation time; unknown times (-1) are left out of the mean."""
    known = F.when(F.col("preparation_time") != -1, F.col("preparation_time"))
    agg = facts.groupBy("shipper_id").agg(*measures(), F.avg(known).alias("avg_preparation_days"))
    named = agg.join(shippers.select(F.col("id_sh").alias("shipper_id"), "company"), "shipper_id", "left")
    return _filtered(named, "company", keep).select("shipper_id", "company", "lines", "quantity", "revenue",
                                                    "avg_preparation_days")


def margin_by_product(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, revenue over standard cost; unknown (NULL or 0) costs give no margin."""
    costs = products.select(F.col("id").alias("product_id"), "product_name",
                            F.coalesce("standard_cost", F.lit(0)).cast("decimal(19,4)").alias("unit_cost"))
    cost = F.round(F.col("quantity") * F.col("unit_cost"), 4).cast("decimal(19,4)")
    sums = facts.where("line_amount is not null").select("product_id", "quantity", "line_amount") \
        .join(costs, "product_id").groupBy("product_id") \
        .agg(F.first("product_name").alias("product_name"), F.sum("line_amount").alias("revenue"),
             F.when(F.first("unit_cost") != 0, F.sum(cost)).alias("cost"))
    margin = (F.col("revenue") - F.col("cost")).cast("decimal(30,4)")
    return sums.select("product_id", "product_name", "revenue", "cost", margin.alias("margin"),
                       F.when(F.col("revenue") != 0, margin.cast("double") / F.col("revenue").cast("double"))
                       .alias("margin_rate"))


def by_product(facts: DataFrame, products: DataFrame, keep: list[str] | None = None) -> DataFrame:
    agg = facts.groupBy("product_id").agg(*measures())
    named = agg.join(products.select(F.col("id").alias("product_id"), "product_name"),
                     "product_id", "left")
    return _filtered(named, "product_name", keep).select("product_id", "product_name", "lines",
                                                         "quantity", "revenue")


def with_calendar(facts: DataFrame) -> DataFrame:
    """Facts with the calendar parts of their order datetime."""
    return facts.select("*", *calendar_parts(F.col("order_date")))


def by_category_quarter(facts: DataFrame, products: DataFrame) -> DataFrame:
    keys = ["product_id", F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter")]
    x = pre_aggregate(facts, keys).join(_categories(products), "product_id", "left")
    return roll_up(x, ["category_name", "year", "quarter"])


def cube(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by order year, country and category with every subtotal; NULL marks a column totalled over.

    An order has one year and one country but any number of categories.  So
    facts are summed per order and category first, and one row of each order is
    marked: totals over all categories count the marked rows, the others count
    all rows.  Distinct orders then add up like the other measures, and every
    task combines all levels before the shuffle.
    """
    facts = facts.select("order_id", "order_year", "country", "product_id", "quantity", "line_amount")
    per_order = facts.join(_categories(products), "product_id", "left").repartition("order_id") \
        .groupBy("order_id", "order_year", "country", "category_name").agg(*measures())
    one = F.row_number().over(Window.partitionBy("order_id").orderBy("category_name")) == 1
    orders = F.when(F.grouping("category_name") == 1, F.count_if("one")).otherwise(F.count(F.lit(1)))
    return per_order.withColumn("one", one).cube("order_year", "country", "category_name").agg(
        F.sum("lines").cast("bigint").alias("lines"), orders.alias("orders"),
        F.sum("quantity").cast("decimal(28,4)").alias("quantity"),
        F.sum("revenue").cast("decimal(29,4)").alias("revenue"))


def by_week(facts: DataFrame) -> DataFrame:
    return with_calendar(facts).groupBy("year", "week").agg(*measures())


def by_weekday(facts: DataFrame) -> DataFrame:
    return with_calendar(facts).groupBy("weekday").agg(*measures())


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Revenue per month with the running total within the year.

    The running total is a window over at most twelve monthly rows per year.
    """
    monthly = (with_calendar(facts).groupBy("year", "month")
               .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
                    F.coalesce(F.sum("line_amount"), F.lit(0).cast("decimal(29,4)"))
                    .cast("decimal(29,4)").alias("revenue")))
    ytd = F.sum("revenue").over(Window.partitionBy("year").orderBy("month")
                                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.withColumn("year_to_date", ytd.cast("decimal(29,4)"))


def top_products(facts: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue in each category.

    ``row_number() <= n`` lets Spark keep only the top ``n`` per category in
    each partition before the shuffle, so a large category is never sorted
    whole in one task.
    """
    per_product = (facts.groupBy("product_id")
                   .agg(F.sum(F.coalesce(F.col("line_amount"), F.lit(0))).alias("revenue"))
                   .join(_categories(products), "product_id", "left"))
    w = Window.partitionBy("category_name").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (per_product.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("category_name", "rank", "product_id",
                    F.col("revenue").cast("decimal(29,4)").alias("revenue")))


def customer_ranking(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers ranked by revenue within each country, with their share.

    A customer whose facts carry several countries is ranked in each.  Facts
    are summed per (country, order) before the join to the orders, and the
    rank comes from a distributed sort, not a per-country window, so a
    country holding most customers is still spread over many tasks.
    """
    per_order = facts.groupBy("country", "order_id").agg(
        F.sum(F.coalesce(F.col("line_amount"), F.lit(0))).alias("revenue"))
    per = (with_customer(per_order, orders).groupBy("country", "customer_id")
           .agg(F.sum("revenue").cast("decimal(29,4)").alias("revenue")))
    ranked = rank_within(per, ["country"], [F.desc("revenue")], ["revenue"], ["customer_id"])
    totals = ranked.groupBy("country").agg(F.sum("revenue").alias("__total"))  # from the stored ranks
    return ranked.join(totals, "country").select(
        "country", "customer_id", "revenue", "rank",
        F.when(F.col("__total") == 0, F.lit(None).cast("double"))
         .otherwise(F.col("revenue").cast("double") / F.col("__total").cast("double"))
         .alias("share"))


def counted_groups(facts: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Lines and quantity per ``key``, and the number of all lines.

    The groups are stored first, so the total comes from them and the fact is built once.
    """
    shared_dir(facts.sparkSession)
    per = facts.groupBy(key).agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")).checkpoint()
    return per, per.agg(F.sum("lines").alias("n")).first()["n"] or 0


def supplier_share(facts: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Per supplier (the unknown one included): lines, quantity, share of all lines."""
    per, total = counted_groups(facts, "supplier_id")
    named = per.join(suppliers.select(F.col("id_su").alias("supplier_id"), "company"),
                     "supplier_id", "left")
    return named.select("supplier_id", F.coalesce("company", F.lit("Unknown")).alias("company"),
                        "lines", "quantity",
                        (F.col("lines").cast("double") / F.lit(float(total))).alias("share"))


def shipped_orders(facts: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct fact orders that have a shipped date, with preparation time and shipper."""
    shipped = orders.where(F.col("shipped_date").isNotNull()).select(F.col("id").alias("order_id"))
    per_order = facts.groupBy("order_id").agg(F.first("preparation_time").alias("preparation_time"),
                                              F.first("shipper_id").alias("shipper_id"))
    return per_order.join(shipped, "order_id", "left_semi")


def preparation_by_shipper(facts: DataFrame, orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Per shipper: shipped orders, mean/min/max and lower-median preparation days.

    The median comes from a histogram of (shipper, days) counts; days are
    few distinct values, so the cumulative count runs over a small table and
    a shipper holding a third of all orders is never gathered in one task.
    """
    o = shipped_orders(facts, orders)
    hist = o.groupBy("shipper_id", "preparation_time").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("shipper_id").orderBy("preparation_time") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("n").over(Window.partitionBy("shipper_id"))
    cum = hist.select("shipper_id", "preparation_time", "n",
                      F.sum("n").over(w).alias("cum"), total.alias("total"))
    median = (cum.where(F.col("cum") >= F.ceil(F.col("total") / 2))
              .groupBy("shipper_id").agg(F.min("preparation_time").alias("median_days")))
    stats = hist.groupBy("shipper_id").agg(
        F.sum("n").alias("orders"),
        (F.sum(F.col("n") * F.col("preparation_time")) / F.sum("n")).cast("double").alias("avg_days"),
        F.min("preparation_time").alias("min_days"), F.max("preparation_time").alias("max_days"))
    names = shippers.select(F.col("id_sh").alias("shipper_id"), "company")
    return (stats.join(median, "shipper_id").join(names, "shipper_id", "left")
            .select("shipper_id", F.coalesce("company", F.lit("Unknown")).alias("company"),
                    "orders", "avg_days", "min_days", "max_days",
                    F.col("median_days").cast("int").alias("median_days")))


def unshipped_backlog(facts: DataFrame, orders: DataFrame, employees: DataFrame) -> DataFrame:
    """Per employee: unshipped orders with facts, their lines, revenue and oldest order.

    Facts are summed per order first; the per-order rows then meet the
    unshipped orders and are grouped by employee.
    """
    per_order = facts.groupBy("order_id", "employee_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_amount").alias("revenue"))
    unshipped = orders.where(F.col("shipped_date").isNull()).select(F.col("id").alias("order_id"))
    agg = per_order.join(unshipped, "order_id", "left_semi").groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast("decimal(29,4)").alias("revenue"),
        F.min("order_date").alias("oldest_order"))
    names = employees.select(F.col("id_e").alias("employee_id"), "name")
    return agg.join(names, "employee_id", "left").select(
        "employee_id", "name", "orders", "lines", "revenue", "oldest_order")


REPORT_SOURCES = ("category", "country", "customer", "employee", "product")


def filter_values(products: DataFrame, customers: DataFrame, staff: DataFrame) -> DataFrame:
    """For each report, its sorted distinct filter values, numbered from 1 (NULL first)."""
    values = (
        products.select(F.lit("category").alias("report"), F.col("category").alias("value"))
        .unionByName(customers.select(F.lit("country").alias("report"),
                                      F.col("country_region").alias("value")))
        .unionByName(customers.select(F.lit("customer").alias("report"),
                                      F.col("company").alias("value")))
        .unionByName(staff.select(F.lit("employee").alias("report"),
                                  full_name("first_name", "last_name").alias("value")))
        .unionByName(products.select(F.lit("product").alias("report"),
                                     F.col("product_name").alias("value")))
    ).distinct()
    # Positions by a distributed sort; each report's NULL (if any) comes first.
    ordered = values.withColumn("__isnull", F.col("value").isNull().cast("int"))
    ranked = rank_within(ordered, ["report"], [F.desc("__isnull"), F.asc("value")], [],
                         [], rank_col="position", dense_ties=False)
    return ranked.select("report", "position", "value")
