"""Jobs that analyse the fact: baskets, customers by span of years, forecasts, history and restatements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.changes import APPLY_MASTER_CHANGES_SQL
from starmart.jobs.common import feeds, sources
from starmart.jobs.facts import resolved_lines_sql
from starmart.jobs.lasting import refreshed_warehouse
from starmart.jobs.warehouse import REFRESH_FACT_SALES_SQL
from starmart.operators import facts as FX
from starmart.operators import history as H
from starmart.operators import insights as I
from starmart.plans.warehouse import FACT
from starmart.schemas import DIMENSIONS
from starmart.session import scratch_path

FIRST_FORECAST = dt.date(2024, 1, 1)


def products_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 1) -> DataFrame:
    """Pairs of products that customers order together more often than chance."""
    return I.bought_together(FX.load_fact(sources(spark, source_dir)), min_orders)


def customers_by_year_span(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Estimated distinct customers in every span of order years, from yearly summaries stored at ``path``."""
    src = sources(spark, source_dir)
    path = path or scratch_path(spark, "customer-summaries")
    I.store_customer_summaries(FX.load_fact(src), src.sales_orders, path)
    return I.customers_by_span(spark, path)


def category_revenue_forecast(spark: SparkSession, source_dir: str, first_month: dt.date = FIRST_FORECAST) -> DataFrame:
    """Each category's expected revenue in the twelve months from ``first_month`` on."""
    src = sources(spark, source_dir)
    facts = FX.load_fact(src).where(F.col("order_date") < F.lit(first_month))
    return I.forecast_revenue(I.monthly_revenue(facts, src.catalog_products), first_month)


def sales_as_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and margin of the refreshed star by the category and cost that products had when ordered."""
    wh = refreshed_warehouse(spark, source_dir)
    facts = FX.to_natural(wh.read(FACT), {t: wh.read(t) for t in DIMENSIONS})
    return H.by_category_as_ordered(facts, sources(spark, source_dir).catalog_products,
                                    feeds(spark, source_dir).master_changes)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why a refresh changed each category's revenue: facts added, removed, changed or moved."""
    src = sources(spark, source_dir)
    names = src.catalog_products.select(F.col("id").alias("product_id"),
                                        F.coalesce("category", F.lit("Unknown")).alias("category_name"))
    before = FX.load_fact(src).join(names, "product_id", "left")
    wh = refreshed_warehouse(spark, source_dir)
    newest = wh.read("dim_product").select(F.col("id").alias("product"), "category_name")
    return H.restatement(before, wh.read(FACT).join(newest, "product", "left"))


# Reference SQL (DuckDB) ----------------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""WITH {resolved_lines_sql()},
held AS (SELECT DISTINCT order_id, product_id FROM facts),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY 1),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       orders_together * (SELECT count(DISTINCT order_id) FROM held) / (x.n * y.n) AS lift
FROM pairs JOIN single x ON x.product_id = product_a JOIN single y ON y.product_id = product_b
WHERE orders_together * (SELECT count(DISTINCT order_id) FROM held) > x.n * y.n"""

SALES_AS_ORDERED_SQL = f"""WITH refreshed AS ({REFRESH_FACT_SALES_SQL}),
states AS (SELECT DISTINCT change_seq, changed_at, entity_id, category, standard_cost
           FROM master_changes WHERE entity = 'product' AND op = 'upsert'),
found AS (SELECT f.line_id, arg_max(struct_pack(category := s.category, cost := s.standard_cost), s.change_seq) AS known
          FROM refreshed f JOIN states s ON s.entity_id = f.product_id AND s.changed_at <= f.order_date GROUP BY 1),
valued AS (SELECT f.quantity, f.line_amount,
                  coalesce(CASE WHEN known IS NOT NULL THEN known.category ELSE p.category END, 'Unknown') AS category_name,
                  nullif(CASE WHEN known IS NOT NULL THEN known.cost ELSE p.standard_cost END, 0) AS cost
           FROM refreshed f LEFT JOIN found USING (line_id) LEFT JOIN catalog_products p ON p.id = f.product_id)
SELECT category_name, count(*) AS lines, sum(quantity) AS quantity, sum(line_amount) AS revenue,
       sum(line_amount - round(quantity * cost, 4)) AS margin
FROM valued GROUP BY 1"""

REVENUE_RESTATEMENT_SQL = f"""WITH {resolved_lines_sql(prefix="o_")},
old_names AS (SELECT id, coalesce(category, 'Unknown') AS name FROM catalog_products),
new_names AS (SELECT entity_id AS id, coalesce(category, 'Unknown') AS name
              FROM ({APPLY_MASTER_CHANGES_SQL}) WHERE entity = 'product'),
b AS (SELECT line_id, name, coalesce(line_amount, 0) AS amount FROM o_facts f JOIN old_names p ON p.id = f.product_id),
a AS (SELECT line_id, coalesce(n.name, p.name) AS name, coalesce(line_amount, 0) AS amount
      FROM ({REFRESH_FACT_SALES_SQL}) f
      LEFT JOIN new_names n ON n.id = f.product_id LEFT JOIN old_names p ON p.id = f.product_id),
parts AS (
  SELECT name, amount AS revenue_before, 0 AS added, 0 AS removed, 0 AS moved_in, 0 AS moved_out, 0 AS changed,
         0 AS revenue_after FROM b
  UNION ALL SELECT name, 0, 0, 0, 0, 0, 0, amount FROM a
  UNION ALL SELECT name, 0, amount, 0, 0, 0, 0, 0 FROM a WHERE line_id NOT IN (SELECT line_id FROM b)
  UNION ALL SELECT name, 0, 0, amount, 0, 0, 0, 0 FROM b WHERE line_id NOT IN (SELECT line_id FROM a)
  UNION ALL SELECT a.name, 0, 0, 0, a.amount, 0, 0, 0 FROM a JOIN b USING (line_id) WHERE a.name <> b.name
  UNION ALL SELECT b.name, 0, 0, 0, 0, b.amount, 0, 0 FROM a JOIN b USING (line_id) WHERE a.name <> b.name
  UNION ALL SELECT a.name, 0, 0, 0, 0, 0, a.amount - b.amount, 0 FROM a JOIN b USING (line_id) WHERE a.name = b.name)
SELECT name AS category_name, sum(revenue_before) AS revenue_before, sum(added) AS added, sum(removed) AS removed,
       sum(moved_in) AS moved_in, sum(moved_out) AS moved_out, sum(changed) AS changed, sum(revenue_after) AS revenue_after
FROM parts GROUP BY 1"""
