"""Jobs that merge the change feeds into the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.common import feeds, sources
from starmart.operators import changes as C
from starmart.schemas import ENTITY_TABLES, LINE_CHANGE_COLUMNS, ORDER_CHANGE_COLUMNS
from starmart.session import scratch_path


def _written(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a merged source table to a new folder and read it back."""
    path = f"{scratch_path(spark, 'merged')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def apply_master_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five reference tables after the master-data feed, as one long table.

    The merged tables (all columns kept) are written; the tracked columns of
    every surviving (entity, entity_id) are returned.
    """
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    merged = C.apply_master_changes({t: src.table(t) for t in ENTITY_TABLES.values()},
                                    fd.master_changes)
    written = {t: _written(spark, t, df) for t, df in merged.items()}
    return C.master_rows(written)


def apply_order_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """sales_orders after the order feed (the merged table keeps every column)."""
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    merged = _written(spark, "sales_orders",
                      C.apply_order_changes(src.sales_orders, fd.order_changes))
    return merged.select("id", *ORDER_CHANGE_COLUMNS)


def apply_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """order_lines after the line feed (the merged table keeps every column)."""
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    merged = _written(spark, "order_lines",
                      C.apply_line_changes(src.order_lines, fd.line_changes))
    return merged.select("id", *LINE_CHANGE_COLUMNS)


def apply_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products first created by the feed, with declared defaults for omitted columns."""
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    latest = C.master_latest(fd.master_changes)
    merged = C.apply_entity_changes(src.catalog_products, latest, "product")
    new = merged.join(src.catalog_products.select("id"), "id", "left_anti")
    return new.select("id", "standard_cost", "category", "list_price", "discontinued",
                      "product_name")


# Reference SQL (DuckDB) ----------------------------------------------------------

def _merge_sql(base: str, feed: str, key: str, cols: tuple[str, ...], base_cols: str) -> str:
    latest = (f"SELECT {key} AS k, op, " + ", ".join(cols)
              + f" FROM (SELECT DISTINCT * FROM {feed})"
              + f" QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_seq DESC) = 1")
    picked = ", ".join(f"CASE WHEN ch.op = 'upsert' THEN ch.{c} ELSE b.{c} END AS {c}"
                       for c in cols)
    return f"""
WITH ch AS ({latest}), b AS ({base_cols})
SELECT coalesce(b.id, ch.k) AS id, {picked}
FROM b FULL OUTER JOIN ch ON b.id = ch.k
WHERE ch.op IS NULL OR ch.op = 'upsert'"""


APPLY_ORDER_CHANGES_SQL = _merge_sql("sales_orders", "order_changes", "id", ORDER_CHANGE_COLUMNS,
                                     "SELECT * FROM sales_orders")

APPLY_LINE_CHANGES_SQL = _merge_sql("order_lines", "line_changes", "id", LINE_CHANGE_COLUMNS,
                                    "SELECT DISTINCT * FROM order_lines")


def _master_sql() -> str:
    from starmart.schemas import ENTITY_COLUMNS, MASTER_VALUE_COLUMNS
    base = []
    for entity, table in ENTITY_TABLES.items():
        vals = ", ".join((c if c in ENTITY_COLUMNS[entity] else
                          ("CAST(NULL AS DECIMAL(19,4))" if c == "standard_cost"
                           else "CAST(NULL AS VARCHAR)")) + f" AS {c}"
                         for c in MASTER_VALUE_COLUMNS)
        base.append(f"SELECT '{entity}' AS entity, id AS entity_id, {vals} FROM {table}")
    latest = ("SELECT entity, entity_id, op, " + ", ".join(MASTER_VALUE_COLUMNS)
              + " FROM (SELECT DISTINCT * FROM master_changes) QUALIFY row_number() OVER "
              "(PARTITION BY entity, entity_id ORDER BY change_seq DESC) = 1")
    cols = []
    for c in MASTER_VALUE_COLUMNS:
        tracked = " OR ".join(f"(coalesce(b.entity, ch.entity) = '{e}')"
                              for e, cs in ENTITY_COLUMNS.items() if c in cs)
        cols.append(f"CASE WHEN ch.op = 'upsert' AND ({tracked}) THEN ch.{c} "
                    f"WHEN ch.op = 'upsert' THEN NULL ELSE b.{c} END AS {c}")
    return f"""
WITH b AS ({" UNION ALL ".join(base)}), ch AS ({latest})
SELECT coalesce(b.entity, ch.entity) AS entity, coalesce(b.entity_id, ch.entity_id) AS entity_id,
       {", ".join(cols)}
FROM b FULL OUTER JOIN ch ON b.entity = ch.entity AND b.entity_id = ch.entity_id
WHERE ch.op IS NULL OR ch.op = 'upsert'"""


APPLY_MASTER_CHANGES_SQL = _master_sql()

APPLY_DEFAULTS_SQL = """
WITH latest AS (
  SELECT entity_id AS id, op, standard_cost, category
  FROM (SELECT DISTINCT * FROM master_changes) WHERE entity = 'product'
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY change_seq DESC) = 1)
SELECT id, standard_cost, category, CAST(0 AS DECIMAL(19,4)) AS list_price,
       false AS discontinued, CAST(NULL AS VARCHAR) AS product_name
FROM latest WHERE op = 'upsert' AND id NOT IN (SELECT id FROM catalog_products)"""
