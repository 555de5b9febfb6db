"""Jobs that build the sales fact, its rejects and the per-order lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import run_start, sources
from starmart.operators import facts as FX
from starmart.plans.load import initial_load
from starmart.plans.warehouse import FACT, REJECTS, Warehouse
from starmart.schemas import DIMENSIONS
from starmart.session import scratch_path


def _loaded(spark: SparkSession, source_dir: str) -> Warehouse:
    """A new warehouse folder holding the star loaded from the sources."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    initial_load(wh, sources(spark, source_dir), run_start())
    return wh


def load_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star (dimensions first, then the fact by order year and its rejects).

    Returns the written fact with its dimension keys shown by natural key.
    """
    wh = _loaded(spark, source_dir)
    return FX.to_natural(wh.read(FACT), {t: wh.read(t) for t in DIMENSIONS})


def fact_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star and return the written rejects: lines left out, with the first reason."""
    return _loaded(spark, source_dir).read(REJECTS).select("line_id", "order_id", "reason")


def order_total_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order with lines: distinct line count and the sum of unit prices."""
    return FX.order_totals(sources(spark, source_dir).order_lines)


def resolve_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order line, the supplier reached through its purchase order."""
    src = sources(spark, source_dir)
    return FX.resolve_supplier(src.order_lines, src.purchase_orders)


def resolve_order_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, shipper and employee keys with -1 for none."""
    return FX.order_roles(sources(spark, source_dir).sales_orders)


def preparation_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order, calendar days from order to shipment (-1 when unknown)."""
    return FX.order_preparation_time(sources(spark, source_dir).sales_orders)


# Reference SQL (DuckDB, tables registered as views under their names) -----------

def resolved_lines_sql(lines: str = "order_lines", orders: str = "sales_orders",
                       customers: str = "customer_accounts", products: str = "catalog_products",
                       purchase_orders: str = "purchase_orders", providers: str = "providers",
                       carriers: str = "carriers", staff: str = "staff", prefix: str = "") -> str:
    """CTEs ``src_lines`` (distinct lines), ``resolved`` (every line with its reject
    reason) and ``facts``, each name preceded by ``prefix``."""
    sql = f"""
src_lines AS (SELECT DISTINCT * FROM {lines}),
order_totals AS (
  SELECT order_id, count(*) AS lines, CAST(sum(unit_price) AS DECIMAL(19,4)) AS total_price
  FROM src_lines GROUP BY order_id),
joined AS (
  SELECT l.id AS line_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount,
         l.purchase_order_id, o.id IS NOT NULL AS order_exists, o.order_date, o.shipped_date,
         o.customer_id, c.id IS NOT NULL AS customer_exists,
         coalesce(c.city, 'Unknown') AS city, coalesce(c.state_province, 'Unknown') AS state,
         coalesce(c.country_region, 'Unknown') AS country,
         p.id IS NOT NULL AS product_exists, po.id IS NOT NULL AS po_exists,
         po.supplier_id AS po_supplier_id, pr.id IS NOT NULL AS supplier_exists,
         o.shipper_id, ca.id IS NOT NULL AS shipper_exists,
         o.employee_id, st.id IS NOT NULL AS employee_exists, t.total_price
  FROM src_lines l
  LEFT JOIN {orders} o ON o.id = l.order_id
  LEFT JOIN {customers} c ON c.id = o.customer_id
  LEFT JOIN {products} p ON p.id = l.product_id
  LEFT JOIN {purchase_orders} po ON po.id = l.purchase_order_id
  LEFT JOIN {providers} pr ON pr.id = po.supplier_id
  LEFT JOIN {carriers} ca ON ca.id = o.shipper_id
  LEFT JOIN {staff} st ON st.id = o.employee_id
  LEFT JOIN order_totals t ON t.order_id = l.order_id),
resolved AS (
  SELECT line_id, order_id, order_date, CAST(year(order_date) AS INTEGER) AS order_year,
         total_price, quantity,
         CAST(round(CAST(quantity * unit_price AS DECIMAL(24,8)) * CAST(1 - CAST(discount AS DECIMAL(13,12)) AS DECIMAL(13,12)), 4)
              AS DECIMAL(19,4)) AS line_amount,
         CAST(coalesce(date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)), -1)
              AS INTEGER) AS preparation_time,
         city, state, country,
         CASE WHEN purchase_order_id IS NULL THEN -1 ELSE po_supplier_id END AS supplier_id,
         coalesce(shipper_id, -1) AS shipper_id, coalesce(employee_id, -1) AS employee_id,
         product_id, customer_id,
         CASE WHEN NOT order_exists THEN 'order_missing'
              WHEN order_date IS NULL THEN 'order_date_missing'
              WHEN customer_id IS NULL OR NOT customer_exists THEN 'customer_missing'
              WHEN product_id IS NULL OR NOT product_exists THEN 'product_missing'
              WHEN purchase_order_id IS NOT NULL AND NOT po_exists THEN 'purchase_order_missing'
              WHEN purchase_order_id IS NOT NULL
                   AND (po_supplier_id IS NULL OR NOT supplier_exists) THEN 'supplier_missing'
              WHEN shipper_id IS NOT NULL AND NOT shipper_exists THEN 'shipper_missing'
              WHEN employee_id IS NOT NULL AND NOT employee_exists THEN 'employee_missing'
              WHEN total_price IS NULL THEN 'price_missing' END AS reason
  FROM joined),
facts AS (
  SELECT line_id, order_id, order_date, order_year, total_price, quantity, line_amount,
         preparation_time, city, state, country, supplier_id, shipper_id, employee_id, product_id,
         customer_id
  FROM resolved WHERE reason IS NULL)"""
    for name in ("src_lines", "order_totals", "joined", "resolved", "facts"):
        sql = sql.replace(f"{name} AS (", f"{prefix}{name} AS (")
        sql = sql.replace(f"FROM {name} ", f"FROM {prefix}{name} ")
        sql = sql.replace(f"FROM {name})", f"FROM {prefix}{name})")
        sql = sql.replace(f"JOIN {name} ", f"JOIN {prefix}{name} ")
    return sql


FACT_COLUMNS_SQL = ("line_id, order_id, order_date, order_year, total_price, quantity, "
                    "line_amount, preparation_time, city, state, country, supplier_id, "
                    "shipper_id, employee_id, product_id")

LOAD_FACT_SALES_SQL = f"WITH {resolved_lines_sql()} SELECT {FACT_COLUMNS_SQL} FROM facts"

FACT_LOAD_REJECTS_SQL = (f"WITH {resolved_lines_sql()} "
                         "SELECT line_id, order_id, reason FROM resolved WHERE reason IS NOT NULL")

ORDER_TOTAL_PRICE_SQL = """
SELECT order_id, count(*) AS lines, CAST(sum(unit_price) AS DECIMAL(19,4)) AS total_price
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id"""

RESOLVE_SUPPLIER_SQL = """
SELECT l.id AS line_id, l.purchase_order_id,
       CASE WHEN l.purchase_order_id IS NULL THEN -1 ELSE po.supplier_id END AS supplier_id
FROM (SELECT DISTINCT * FROM order_lines) l
LEFT JOIN purchase_orders po ON po.id = l.purchase_order_id"""

RESOLVE_ORDER_ROLES_SQL = """
SELECT id AS order_id, coalesce(shipper_id, -1) AS shipper_id,
       coalesce(employee_id, -1) AS employee_id
FROM sales_orders"""

PREPARATION_TIME_SQL = """
SELECT id AS order_id,
       CAST(coalesce(date_diff('day', CAST(order_date AS DATE), CAST(shipped_date AS DATE)), -1)
            AS INTEGER) AS preparation_time
FROM sales_orders"""
