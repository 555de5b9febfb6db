"""Streaming jobs over the change feeds, each run until the available input is consumed.

Each job keeps its checkpoint in a new folder below the shared folder and
returns the final contents of what it maintains.  Running the same stream
object again, or restarting it on the same folder, resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import run_start, sources
from starmart.plans.load import initial_load
from starmart.plans.warehouse import FACT, Warehouse
from starmart.operators import facts as FX
from starmart.schemas import DIMENSIONS
from starmart.session import scratch_path
from starmart.streaming.aggregates import ProductLineTotals, shipped_orders_by_day
from starmart.streaming.ingest import land_feeds, landed_summary, quarantined
from starmart.streaming.refresh import StreamRefresh


def ingest_change_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the three feeds as streams, each distinct change once; a summary of the landed rows."""
    target = scratch_path(spark, "landing")
    land_feeds(spark, source_dir, target)
    return landed_summary(spark, target)


def stream_change_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows set aside while streaming, with the first rule they break."""
    target = scratch_path(spark, "landing")
    land_feeds(spark, source_dir, target, quarantine=True)
    return quarantined(spark, target)


def stream_product_line_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product totals of current order lines, kept up to date from the line feed."""
    totals = ProductLineTotals(spark, scratch_path(spark, "line-totals"))
    totals.seed(sources(spark, source_dir).order_lines)
    totals.run(source_dir)
    return totals.totals()


def stream_shipped_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event-time day: ship events and distinct shipped orders, late rows included."""
    return shipped_orders_by_day(spark, source_dir, scratch_path(spark, "shipped"))


def stream_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, then keep it current from the three feeds; the fact in natural form."""
    src = sources(spark, source_dir)
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    initial_load(wh, src, run_start())
    StreamRefresh(spark, wh, src, scratch_path(spark, "stream-refresh")).run(source_dir)
    return FX.to_natural(wh.read(FACT), {t: wh.read(t) for t in DIMENSIONS})


# Reference SQL (DuckDB) ----------------------------------------------------------

INGEST_CHANGE_STREAMS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{f}' AS feed, change_seq, changed_at, op FROM {f}"
    for f in ("master_changes", "order_changes", "line_changes"))

STREAM_CHANGE_QUARANTINE_SQL = """
SELECT DISTINCT 'master_changes' AS feed, change_seq,
       CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op' ELSE 'bad_entity' END AS reason
FROM master_changes
WHERE op IS NULL OR op NOT IN ('upsert', 'delete') OR entity IS NULL
   OR entity NOT IN ('product', 'customer', 'supplier', 'employee', 'shipper')
UNION ALL
SELECT DISTINCT 'order_changes', change_seq, 'bad_op' FROM order_changes
WHERE op IS NULL OR op NOT IN ('upsert', 'delete')
UNION ALL
SELECT DISTINCT 'line_changes', change_seq,
       CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op' ELSE 'missing_required' END
FROM line_changes
WHERE op IS NULL OR op NOT IN ('upsert', 'delete')
   OR (op = 'upsert' AND (order_id IS NULL OR quantity IS NULL OR discount IS NULL))"""

STREAM_PRODUCT_LINE_TOTALS_SQL = """
WITH ch AS (
  SELECT id AS k, op, product_id, quantity, unit_price, discount
  FROM (SELECT DISTINCT * FROM line_changes)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_seq DESC) = 1),
b AS (SELECT DISTINCT * FROM order_lines),
cur AS (
  SELECT CASE WHEN ch.op = 'upsert' THEN ch.product_id ELSE b.product_id END AS product_id,
         CASE WHEN ch.op = 'upsert' THEN ch.quantity ELSE b.quantity END AS quantity,
         CASE WHEN ch.op = 'upsert' THEN ch.unit_price ELSE b.unit_price END AS unit_price,
         CASE WHEN ch.op = 'upsert' THEN ch.discount ELSE b.discount END AS discount
  FROM b FULL OUTER JOIN ch ON b.id = ch.k WHERE ch.op IS NULL OR ch.op = 'upsert')
SELECT product_id, count(*) AS lines, CAST(sum(quantity) AS DECIMAL(28,4)) AS quantity,
       CAST(sum(round(CAST(quantity * unit_price AS DECIMAL(24,8)) * CAST(1 - CAST(discount AS DECIMAL(13,12)) AS DECIMAL(13,12)), 4))
            AS DECIMAL(29,4)) AS gross
FROM cur WHERE product_id IS NOT NULL GROUP BY product_id"""

STREAM_SHIPPED_ORDERS_BY_DAY_SQL = """
SELECT CAST(changed_at AS DATE) AS day, count(*) AS events, count(DISTINCT id) AS orders
FROM (SELECT DISTINCT * FROM order_changes)
WHERE op = 'upsert' AND shipped_date IS NOT NULL GROUP BY 1"""
