"""The sales fact: one row per valid order line, and the lines it leaves out.

Every order line (re-delivered copies once) is resolved against its order,
customer, product, purchase order, supplier, shipper and employee.  A line
that fails a test becomes a reject with the first failing reason; the rest
become facts with three measures and six dimension keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.expressions import (line_amount, or_none_key, or_unknown,
                                            preparation_days)
from starmart.operators import dimensions as D
from starmart.operators.joins import left_join_nullable, lookup
from starmart.schemas import MONEY
from starmart.sources.tables import Sources, distinct_lines

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("order_missing", "order_date_missing", "customer_missing", "product_missing",
                  "purchase_order_missing", "supplier_missing", "shipper_missing",
                  "employee_missing", "price_missing")

FACT_COLUMNS = ["line_id", "order_id", "order_date", "order_year", "total_price", "quantity",
                "line_amount", "preparation_time", "city", "state", "country", "supplier_id",
                "shipper_id", "employee_id", "product_id"]


def order_totals(lines: DataFrame) -> DataFrame:
    """Per order_id with lines: distinct line count and the sum of unit prices.

    ``total_price`` ignores quantity and discount and skips NULL prices; it
    is NULL when every price of the order is NULL.
    """
    return distinct_lines(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("unit_price").cast(MONEY).alias("total_price"))


def resolve_supplier(lines: DataFrame, purchase_orders: DataFrame) -> DataFrame:
    """Per line, the supplier reached through its purchase order.

    -1 without a purchase order; the purchase order's supplier_id when it
    exists (NULL if that is NULL); NULL when the purchase order is missing.
    """
    pos = purchase_orders.select(F.col("id").alias("purchase_order_id"),
                                 F.col("supplier_id").alias("po_supplier_id"),
                                 F.lit(True).alias("po_exists"))
    joined = left_join_nullable(lines.dropDuplicates(["id"]), pos, "purchase_order_id", "id")
    return joined.select(
        F.col("id").alias("line_id"), "purchase_order_id",
        F.when(F.col("purchase_order_id").isNull(), F.lit(-1).cast("bigint"))
         .otherwise(F.col("po_supplier_id")).alias("supplier_id"))


def order_roles(orders: DataFrame) -> DataFrame:
    """Per order, the shipper and employee keys the fact uses (-1 for none)."""
    return orders.select(F.col("id").alias("order_id"),
                         or_none_key("shipper_id").alias("shipper_id"),
                         or_none_key("employee_id").alias("employee_id"))


def order_preparation_time(orders: DataFrame) -> DataFrame:
    """Per order, calendar days from order to shipment, -1 when either is missing."""
    return orders.select(F.col("id").alias("order_id"),
                         preparation_days("order_date", "shipped_date").alias("preparation_time"))


def _exists(flag: str):
    return F.coalesce(F.col(flag), F.lit(False))


def _current(dims: dict[str, DataFrame], spec: D.DimensionSpec, key: str, out: str) -> DataFrame:
    return D.current_keys(dims[spec.table], spec).select(
        F.col(spec.natural_key[0]).alias(key), F.col("key").alias(out))


def resolved_lines(src: Sources, dims: dict[str, DataFrame] | None = None,
                   collation: str | None = None) -> DataFrame:
    """Every distinct order line with everything the fact needs and its reject reason.

    Lines are shuffled once by order_id: the copy removal, the order-level
    price total and the join to the order all run on that partitioning.
    Customer, carrier and staff checks are joined to the orders first, and the
    supplier check to the purchase orders, so the lines themselves meet only
    three lookups.  Products and purchase orders come first, while a line is a
    few numbers; the order, which is wide, comes last, so what it adds is not
    shuffled again.  Carriers and staff are of
    fixed size and always broadcast; the other tables grow with the data and
    are broadcast only while their number of rows allows, else
    shuffled (adaptive execution splits a hot product).  Keys that are often
    NULL (the purchase order) are spread by line id instead of piling into
    one task.

    With ``dims``, each line also carries the surrogate keys of the newest
    dimension rows (``KEY_COLUMNS``); ``collation`` matches the customer's
    location to the location dimension as the dimension was built.  They are resolved where the rows are
    few: the location key on the customers, time, employee and shipper keys on the orders, the
    supplier key on the purchase orders, the product key on the products, so
    the lines pick them up through joins they make anyway.
    """
    # Order-level lookups are joined to the orders, not to the (larger) lines.
    customers = src.customer_accounts.select(
        F.col("id").alias("customer_id"), or_unknown("city").alias("city"),
        or_unknown("state_province").alias("state"),
        or_unknown("country_region").alias("country"), F.lit(True).alias("customer_exists"))
    carriers = F.broadcast(src.carriers.select(F.col("id").alias("shipper_id"),
                                               F.lit(True).alias("shipper_exists")))
    staff = F.broadcast(src.staff.select(F.col("id").alias("employee_id"),
                                         F.lit(True).alias("employee_exists")))
    orders = src.sales_orders.select(
        F.col("id").alias("order_id"), "customer_id", "employee_id", "shipper_id",
        "order_date", F.year("order_date").alias("order_year"),
        preparation_days("order_date", "shipped_date").alias("preparation_time"), F.lit(True).alias("order_exists"))
    if dims is not None:
        local_keys = dims["dim_local"].select(*[F.col(c).alias(f"__d_{c}") for c in D.LOCAL_PARTS],
                                              F.col("id").alias("l_key"))
        customers = customers.join(local_keys, D.same_location(customers, local_keys, "__d_", collation), "left") \
            .drop(*[f"__d_{c}" for c in D.LOCAL_PARTS])
    orders = left_join_nullable(orders, customers, "customer_id", "order_id")
    orders = orders.join(carriers, "shipper_id", "left").join(staff, "employee_id", "left")
    if dims is not None:
        time_keys = dims["dim_time"].select(F.col("date").alias("order_date"),
                                            F.col("id").alias("t_key"))
        orders = (orders.join(lookup(time_keys), "order_date", "left")
                  .withColumn("__emp", or_none_key("employee_id"))
                  .withColumn("__ship", or_none_key("shipper_id"))
                  .join(F.broadcast(_current(dims, D.EMPLOYEE, "__emp", "e_key")), "__emp", "left")
                  .join(F.broadcast(_current(dims, D.SHIPPER, "__ship", "sh_key")), "__ship", "left")
                  .drop("__emp", "__ship"))

    # Likewise the supplier check runs on purchase orders before they meet lines.
    providers = src.providers.select(F.col("id").alias("po_supplier_id"),
                                     F.lit(True).alias("supplier_exists"))
    pos = src.purchase_orders.select(F.col("id").alias("purchase_order_id"),
                                     F.col("supplier_id").alias("po_supplier_id"),
                                     F.lit(True).alias("po_exists"))
    pos = left_join_nullable(pos, providers, "po_supplier_id", "purchase_order_id")
    products = src.catalog_products.select(F.col("id").alias("product_id"),
                                           F.lit(True).alias("product_exists"))
    if dims is not None:
        pos = left_join_nullable(pos, _current(dims, D.SUPPLIER, "po_supplier_id", "s_key"),
                                 "po_supplier_id", "purchase_order_id")
        products = products.join(_current(dims, D.PRODUCT, "product_id", "p_key"),
                                 "product_id", "left")

    lines = src.order_lines.select(
        F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "unit_price",
        "discount", "purchase_order_id")
    lines = left_join_nullable(lines, lookup(products, src.catalog_products), "product_id", "line_id")
    lines = left_join_nullable(lines, lookup(pos, src.purchase_orders), "purchase_order_id", "line_id")
    # What is known of a line by now takes the place of its keys, which then need not be shuffled.
    lines = distinct_lines(lines.withColumn("po_set", F.col("purchase_order_id").isNotNull()), "line_id")
    per_order = Window.partitionBy("order_id")
    lines = lines.withColumn("total_price", F.sum("unit_price").over(per_order).cast(MONEY))
    x = lines.join(orders, "order_id", "left")

    # A NULL key finds no row, so what exists also tells which keys are NULL.
    po_set = F.col("po_set")
    reason = (
        F.when(~_exists("order_exists"), "order_missing")
        .when(F.col("order_year").isNull(), "order_date_missing")
        .when(~_exists("customer_exists"), "customer_missing")
        .when(~_exists("product_exists"), "product_missing")
        .when(po_set & ~_exists("po_exists"), "purchase_order_missing")
        .when(po_set & ~_exists("supplier_exists"), "supplier_missing")
        .when(F.col("shipper_id").isNotNull() & ~_exists("shipper_exists"), "shipper_missing")
        .when(F.col("employee_id").isNotNull() & ~_exists("employee_exists"),
              "employee_missing")
        .when(F.col("total_price").isNull(), "price_missing"))

    keys = []
    if dims is not None:
        # Lines without a purchase order point at the unknown supplier (id -1).
        keys = [F.col("t_key"), F.col("l_key"),
                F.when(po_set, F.col("s_key")).otherwise(F.lit(-1).cast("bigint")).alias("s_key"),
                F.col("sh_key"), F.col("e_key"), F.col("p_key")]
    return x.select(
        *keys,
        "line_id", "order_id", "order_date",
        "order_year", "total_price", "quantity",
        line_amount("quantity", "unit_price", "discount").alias("line_amount"),
        F.when(F.col("order_exists"), F.col("preparation_time")).otherwise(F.lit(-1)).alias("preparation_time"),
        "city", "state", "country",
        F.when(po_set, F.col("po_supplier_id")).otherwise(F.lit(-1).cast("bigint"))
         .alias("supplier_id"),
        or_none_key("shipper_id").alias("shipper_id"),
        or_none_key("employee_id").alias("employee_id"),
        "product_id", "customer_id",
        reason.alias("reason"))


KEY_COLUMNS = ["t_key", "l_key", "s_key", "sh_key", "e_key", "p_key"]


def without_names(resolved: DataFrame) -> DataFrame:
    """Resolved lines with what the stored fact and the rejects hold: surrogate keys in place of natural ones."""
    return resolved.select(*KEY_COLUMNS, "line_id", "order_id", "order_year", "total_price", "quantity",
                           "line_amount", "preparation_time", "reason")


def facts_of(resolved: DataFrame) -> DataFrame:
    """Facts in natural form (dimension keys shown by natural key).

    Surrogate keys resolved alongside (``KEY_COLUMNS``) are kept when present,
    and natural ones left out where ``without_names`` dropped them.
    """
    return resolved.where(F.col("reason").isNull()) \
        .select(*[c for c in FACT_COLUMNS + KEY_COLUMNS if c in resolved.columns])


def rejects_of(resolved: DataFrame) -> DataFrame:
    """Rejected lines with the first failing reason."""
    return resolved.where(F.col("reason").isNotNull()).select("line_id", "order_id", "reason")


def load_fact(src: Sources) -> DataFrame:
    """The sales fact in natural form."""
    return facts_of(resolved_lines(src))


def load_rejects(src: Sources) -> DataFrame:
    return rejects_of(resolved_lines(src))


# Natural form <-> stored form -------------------------------------------------

def to_stored(facts: DataFrame, dims: dict[str, DataFrame], run_ts: dt.datetime,
              keep: tuple[str, ...] = ()) -> DataFrame:
    """Swap natural keys for the surrogate ids of the newest dimension versions.

    The fact's own id is its line id: unique, stable across refreshes, and
    needing no global numbering pass over the largest table.  Facts that
    already carry their surrogate keys (``KEY_COLUMNS``) need no join at all.
    Columns named in ``keep`` stay besides.
    """
    if all(c in facts.columns for c in KEY_COLUMNS):
        return facts.select(
            F.col("line_id").alias("id"), "line_id", "order_id", "total_price", "quantity",
            "line_amount", "preparation_time",
            F.col("t_key").alias("order_date"), F.col("l_key").alias("client_local"),
            F.col("s_key").alias("supplier"), F.col("sh_key").alias("shipper"),
            F.col("e_key").alias("employee"), F.col("p_key").alias("product"),
            F.lit(run_ts).cast("timestamp").alias("last_update"), "order_year", *keep)
    t = dims["dim_time"].select(F.col("date").alias("order_date"), F.col("id").alias("t_key"))
    loc = dims["dim_local"].select("city", "state", "country", F.col("id").alias("l_key"))
    x = facts.join(t, "order_date", "left").join(loc, ["city", "state", "country"], "left")
    for spec, col, key in ((D.SUPPLIER, "supplier_id", "s_key"), (D.SHIPPER, "shipper_id", "sh_key"),
                           (D.EMPLOYEE, "employee_id", "e_key"), (D.PRODUCT, "product_id", "p_key")):
        cur = D.current_keys(dims[spec.table], spec).select(
            F.col(spec.natural_key[0]).alias(col), F.col("key").alias(key))
        x = x.join(cur, col, "left")
    return x.select(
        F.col("line_id").alias("id"), "line_id", "order_id", "total_price", "quantity",
        "line_amount", "preparation_time",
        F.col("t_key").alias("order_date"), F.col("l_key").alias("client_local"),
        F.col("s_key").alias("supplier"), F.col("sh_key").alias("shipper"),
        F.col("e_key").alias("employee"), F.col("p_key").alias("product"),
        F.lit(run_ts).cast("timestamp").alias("last_update"), "order_year", *keep)


def to_natural(stored: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Show a stored fact's surrogate keys by natural key."""
    t = dims["dim_time"].select(F.col("id").alias("order_date"), F.col("date").alias("_date"))
    loc = dims["dim_local"].select(F.col("id").alias("client_local"), "city", "state", "country")
    x = stored.join(lookup(t), "order_date", "left").drop("order_date") \
        .withColumnRenamed("_date", "order_date").join(lookup(loc), "client_local", "left")
    for spec, col, out in ((D.SUPPLIER, "supplier", "supplier_id"), (D.SHIPPER, "shipper", "shipper_id"),
                           (D.EMPLOYEE, "employee", "employee_id"), (D.PRODUCT, "product", "product_id")):
        m = dims[spec.table].select(F.col("id").alias(col), F.col(spec.natural_key[0]).alias(out))
        x = x.join(lookup(m), col, "left")
    return x.select(*FACT_COLUMNS)
