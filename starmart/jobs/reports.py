"""Sales report jobs over the fact the load builds from the base tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import sources
from starmart.jobs.facts import resolved_lines_sql
from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.operators import reports as R
from starmart.operators.keys import with_unknown_member
from starmart.sources.tables import Sources


def _facts(spark: SparkSession, source_dir: str) -> tuple[Sources, DataFrame]:
    src = sources(spark, source_dir)
    return src, FX.load_fact(src)


def _members_with_unknown(spec: D.DimensionSpec, src: Sources) -> DataFrame:
    rows = D.members(spec, src).withColumn("id", F.col(spec.natural_key[0])) \
        .withColumn("last_update", F.current_timestamp())
    return with_unknown_member(rows, spec.natural_key[0], spec.text_attributes)


def sales_by_category(spark: SparkSession, source_dir: str,
                      categories: list[str] | None = None) -> DataFrame:
    """Lines, quantity and revenue per product category (optionally only some)."""
    src, facts = _facts(spark, source_dir)
    return R.by_category(facts, src.catalog_products, categories)


def sales_by_country(spark: SparkSession, source_dir: str,
                     countries: list[str] | None = None) -> DataFrame:
    """Lines, quantity and revenue per customer country."""
    _, facts = _facts(spark, source_dir)
    return R.by_country(facts, countries)


def sales_by_customer(spark: SparkSession, source_dir: str,
                      companies: list[str] | None = None) -> DataFrame:
    """Lines, quantity and revenue per customer, reached through the order."""
    src, facts = _facts(spark, source_dir)
    return R.by_customer(facts, src.sales_orders, src.customer_accounts, companies)


def sales_by_employee(spark: SparkSession, source_dir: str,
                      names: list[str] | None = None) -> DataFrame:
    """Lines, quantity and revenue per employee, the unknown one included."""
    src, facts = _facts(spark, source_dir)
    return R.by_employee(facts, _members_with_unknown(D.EMPLOYEE, src), names)


def sales_by_shipper(spark: SparkSession, source_dir: str,
                     companies: list[str] | None = None) -> DataFrame:
    """Lines, quantity, revenue and mean preparation time per shipper, the unknown one included."""
    src, facts = _facts(spark, source_dir)
    return R.by_shipper(facts, _members_with_unknown(D.SHIPPER, src), companies)


def gross_margin_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each product's sales earned over its standard cost."""
    src, facts = _facts(spark, source_dir)
    return R.margin_by_product(facts, src.catalog_products)


def sales_by_product(spark: SparkSession, source_dir: str,
                     product_names: list[str] | None = None) -> DataFrame:
    """Lines, quantity and revenue per product with its name (the default report)."""
    src, facts = _facts(spark, source_dir)
    return R.by_product(facts, src.catalog_products, product_names)


def sales_by_category_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and revenue by category, year and quarter of the order."""
    src, facts = _facts(spark, source_dir)
    return R.by_category_quarter(facts, src.catalog_products)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by order year, customer country and product category, with every subtotal."""
    src, facts = _facts(spark, source_dir)
    return R.cube(facts, src.catalog_products)


def sales_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and revenue per year and Sunday-based week."""
    return R.by_week(_facts(spark, source_dir)[1])


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, quantity and revenue per weekday ('0' Monday to '6' Sunday)."""
    return R.by_weekday(_facts(spark, source_dir)[1])


def monthly_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per month with its running total within the year."""
    return R.monthly_trend(_facts(spark, source_dir)[1])


def top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest-revenue products of each category."""
    src, facts = _facts(spark, source_dir)
    return R.top_products(facts, src.catalog_products, 10)


def customer_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers ranked by revenue within their country, with their share."""
    src, facts = _facts(spark, source_dir)
    return R.customer_ranking(facts, src.sales_orders)


def supplier_line_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines per supplier (the unknown one included) and their share."""
    src, facts = _facts(spark, source_dir)
    return R.supplier_share(facts, _members_with_unknown(D.SUPPLIER, src))


def preparation_time_by_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipped orders per shipper and how many days they took (mean, min, max, median)."""
    src, facts = _facts(spark, source_dir)
    return R.preparation_by_shipper(facts, src.sales_orders, _members_with_unknown(D.SHIPPER, src))


def unshipped_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per employee: unshipped orders with facts, lines, revenue and oldest order date."""
    src, facts = _facts(spark, source_dir)
    return R.unshipped_backlog(facts, src.sales_orders, _members_with_unknown(D.EMPLOYEE, src))


def report_filter_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted distinct filter values of each of the five reports."""
    src = sources(spark, source_dir)
    return R.filter_values(src.catalog_products, src.customer_accounts, src.staff)


def approx_distinct_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per country (HyperLogLog++, 2% standard error)."""
    src, facts = _facts(spark, source_dir)
    x = R.with_customer(facts.select("country", "order_id").distinct(), src.sales_orders)
    return x.groupBy("country").agg(
        F.approx_count_distinct("customer_id", 0.02).cast("double").alias("customers_estimate"))


def approx_preparation_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipper: shipped orders and estimated 50th, 90th and 99th percentile days.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    work is partial-aggregated; accuracy 10000 bounds the rank error by n/10000.
    """
    src, facts = _facts(spark, source_dir)
    o = R.shipped_orders(facts, src.sales_orders)
    q = F.percentile_approx("preparation_time", [0.5, 0.9, 0.99], 10000)
    return o.groupBy("shipper_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "shipper_id", "orders", F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products holding at least one percent of all fact lines, with their line counts.

    Per-product counts are a partial aggregation (one small row per product
    and task), which is exact and cheaper than a sketch; the threshold is a
    share of the total fact count.
    """
    _, facts = _facts(spark, source_dir)
    per, total = R.counted_groups(facts, "product_id")
    return per.where(F.col("lines") >= F.lit(0.01 * total)).select(
        "product_id", F.col("lines").cast("double").alias("lines_estimate"))


# Reference SQL (DuckDB) ----------------------------------------------------------



_FACTS = f"WITH {resolved_lines_sql()}"
_MEASURES = ("count(*) AS lines, CAST(sum(quantity) AS DECIMAL(28,4)) AS quantity, "
             "CAST(sum(line_amount) AS DECIMAL(29,4)) AS revenue")
_CATEGORY = "coalesce(p.category, 'Unknown')"

SALES_BY_CATEGORY_SQL = f"""{_FACTS}
SELECT {_CATEGORY} AS category_name, {_MEASURES}
FROM facts f LEFT JOIN catalog_products p ON p.id = f.product_id GROUP BY 1"""

SALES_BY_COUNTRY_SQL = f"{_FACTS} SELECT country, {_MEASURES} FROM facts GROUP BY country"

SALES_BY_CUSTOMER_SQL = f"""{_FACTS}
SELECT f.customer_id, c.company, {_MEASURES}
FROM facts f LEFT JOIN customer_accounts c ON c.id = f.customer_id
GROUP BY f.customer_id, c.company"""

SALES_BY_EMPLOYEE_SQL = f"""{_FACTS}
SELECT f.employee_id AS id_e,
       CASE WHEN f.employee_id = -1 THEN 'Unknown'
            ELSE coalesce(s.first_name || ' ' || s.last_name, 'Unknown') END AS name,
       {_MEASURES}
FROM facts f LEFT JOIN staff s ON s.id = f.employee_id GROUP BY 1, 2"""

SALES_BY_SHIPPER_SQL = f"""{_FACTS}
SELECT f.shipper_id, coalesce(any_value(c.company), 'Unknown') AS company, {_MEASURES},
       avg(CASE WHEN preparation_time <> -1 THEN preparation_time END) AS avg_preparation_days
FROM facts f LEFT JOIN carriers c ON c.id = f.shipper_id GROUP BY f.shipper_id"""

GROSS_MARGIN_BY_PRODUCT_SQL = f"""{_FACTS},
sums AS (
  SELECT f.product_id, any_value(p.product_name) AS product_name, sum(line_amount) AS revenue,
         CASE WHEN coalesce(any_value(p.standard_cost), 0) <> 0
              THEN sum(round(quantity * p.standard_cost, 4)) END AS cost
  FROM facts f JOIN catalog_products p ON p.id = f.product_id
  WHERE line_amount IS NOT NULL GROUP BY f.product_id)
SELECT *, revenue - cost AS margin,
       CASE WHEN revenue <> 0 THEN CAST(revenue - cost AS DOUBLE) / CAST(revenue AS DOUBLE) END AS margin_rate
FROM sums"""

SALES_BY_PRODUCT_SQL = f"""{_FACTS}
SELECT f.product_id, p.product_name, {_MEASURES}
FROM facts f LEFT JOIN catalog_products p ON p.id = f.product_id GROUP BY 1, 2"""

SALES_BY_CATEGORY_QUARTER_SQL = f"""{_FACTS}
SELECT {_CATEGORY} AS category_name, CAST(year(order_date) AS INTEGER) AS year,
       CAST(quarter(order_date) AS INTEGER) AS quarter, {_MEASURES}
FROM facts f LEFT JOIN catalog_products p ON p.id = f.product_id GROUP BY 1, 2, 3"""

SALES_CUBE_SQL = f"""{_FACTS}
SELECT order_year, country, {_CATEGORY} AS category_name, {_MEASURES}, count(DISTINCT order_id) AS orders
FROM facts f LEFT JOIN catalog_products p ON p.id = f.product_id
GROUP BY CUBE (order_year, country, {_CATEGORY})"""

SALES_BY_WEEK_SQL = f"""{_FACTS}
SELECT CAST(year(order_date) AS INTEGER) AS year,
       CAST(strftime(order_date, '%U') AS INTEGER) AS week, {_MEASURES}
FROM facts GROUP BY 1, 2"""

SALES_BY_WEEKDAY_SQL = f"""{_FACTS}
SELECT CAST(isodow(order_date) - 1 AS VARCHAR) AS weekday, {_MEASURES}
FROM facts GROUP BY 1"""

MONTHLY_SALES_TREND_SQL = f"""{_FACTS},
monthly AS (
  SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
         count(*) AS lines, CAST(sum(quantity) AS DECIMAL(28,4)) AS quantity,
         CAST(coalesce(sum(line_amount), 0) AS DECIMAL(29,4)) AS revenue
  FROM facts GROUP BY 1, 2)
SELECT year, month, lines, quantity, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(29,4)) AS year_to_date
FROM monthly"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""{_FACTS},
per_product AS (
  SELECT {_CATEGORY} AS category_name, f.product_id,
         CAST(sum(coalesce(f.line_amount, 0)) AS DECIMAL(29,4)) AS revenue
  FROM facts f LEFT JOIN catalog_products p ON p.id = f.product_id GROUP BY 1, 2),
ranked AS (
  SELECT category_name, CAST(row_number() OVER (PARTITION BY category_name
                                ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
         product_id, revenue FROM per_product)
SELECT * FROM ranked WHERE rank <= 10"""

CUSTOMER_SALES_RANKING_SQL = f"""{_FACTS},
per AS (
  SELECT country, customer_id,
         CAST(sum(coalesce(line_amount, 0)) AS DECIMAL(29,4)) AS revenue
  FROM facts GROUP BY 1, 2)
SELECT country, customer_id, revenue,
       CAST(rank() OVER (PARTITION BY country ORDER BY revenue DESC) AS INTEGER) AS rank,
       CASE WHEN sum(revenue) OVER (PARTITION BY country) = 0 THEN NULL
            ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY country) AS DOUBLE)
       END AS share
FROM per"""

SUPPLIER_LINE_SHARE_SQL = f"""{_FACTS}
SELECT f.supplier_id, coalesce(pr.company, 'Unknown') AS company, count(*) AS lines,
       CAST(sum(quantity) AS DECIMAL(28,4)) AS quantity,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM facts) AS share
FROM facts f LEFT JOIN providers pr ON pr.id = f.supplier_id GROUP BY 1, 2"""

_SHIPPED_ORDERS = """
shipped AS (
  SELECT DISTINCT f.order_id, f.preparation_time, f.shipper_id
  FROM facts f JOIN sales_orders o ON o.id = f.order_id WHERE o.shipped_date IS NOT NULL)"""

PREPARATION_TIME_BY_SHIPPER_SQL = f"""{_FACTS}, {_SHIPPED_ORDERS},
ordered AS (
  SELECT shipper_id, preparation_time,
         row_number() OVER (PARTITION BY shipper_id ORDER BY preparation_time) AS pos,
         count(*) OVER (PARTITION BY shipper_id) AS n
  FROM shipped)
SELECT o.shipper_id, coalesce(c.company, 'Unknown') AS company, count(*) AS orders,
       avg(o.preparation_time) AS avg_days, CAST(min(o.preparation_time) AS INTEGER) AS min_days,
       CAST(max(o.preparation_time) AS INTEGER) AS max_days,
       CAST(max(CASE WHEN o.pos = CAST(ceil(o.n / 2.0) AS BIGINT) THEN o.preparation_time END)
            AS INTEGER) AS median_days
FROM ordered o LEFT JOIN carriers c ON c.id = o.shipper_id GROUP BY 1, 2"""

UNSHIPPED_ORDER_BACKLOG_SQL = f"""{_FACTS}
SELECT f.employee_id,
       CASE WHEN f.employee_id = -1 THEN 'Unknown'
            ELSE coalesce(s.first_name || ' ' || s.last_name, 'Unknown') END AS name,
       count(DISTINCT f.order_id) AS orders, count(*) AS lines,
       CAST(sum(f.line_amount) AS DECIMAL(29,4)) AS revenue, min(f.order_date) AS oldest_order
FROM facts f JOIN sales_orders o ON o.id = f.order_id
LEFT JOIN staff s ON s.id = f.employee_id
WHERE o.shipped_date IS NULL GROUP BY 1, 2"""

REPORT_FILTER_VALUES_SQL = """
WITH v AS (
  SELECT DISTINCT 'category' AS report, category AS value FROM catalog_products
  UNION SELECT DISTINCT 'country', country_region FROM customer_accounts
  UNION SELECT DISTINCT 'customer', company FROM customer_accounts
  UNION SELECT DISTINCT 'employee', first_name || ' ' || last_name FROM staff
  UNION SELECT DISTINCT 'product', product_name FROM catalog_products)
SELECT report, CAST(row_number() OVER (PARTITION BY report
                    ORDER BY value COLLATE "binary" ASC NULLS FIRST) AS INTEGER) AS position, value
FROM v"""
