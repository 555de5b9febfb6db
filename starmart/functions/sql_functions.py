"""The per-order lookups registered as SQL functions.

Each function is a SQL function whose body is a scalar subquery; Spark
decorrelates a call into a join or an aggregation, so calling one per row in
SELECT or WHERE does not run one query per row.  Parameters are named
``p_...`` because inside the body a column of the same name would win.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

FUNCTION_BODIES = {
    "order_total_price": (
        "p_order_id BIGINT", "DECIMAL(19,4)",
        "SELECT CAST(sum(unit_price) AS DECIMAL(19,4)) FROM {lines} WHERE order_id = p_order_id"),
    "line_supplier": (
        "p_line_id BIGINT", "BIGINT",
        "SELECT CASE WHEN max(l.purchase_order_id) IS NULL THEN -1 ELSE max(p.supplier_id) END "
        # lines without a purchase order match nothing, but are spread by their id instead of meeting in one task
        "FROM {lines} l LEFT JOIN {purchase_orders} p "
        "ON p.id = coalesce(l.purchase_order_id, l.id) AND l.purchase_order_id IS NOT NULL "
        "WHERE l.id = p_line_id"),
    "order_shipper": (
        "p_order_id BIGINT", "BIGINT",
        "SELECT coalesce(max(shipper_id), -1) FROM {orders} WHERE id = p_order_id"),
    "order_employee": (
        "p_order_id BIGINT", "BIGINT",
        "SELECT coalesce(max(employee_id), -1) FROM {orders} WHERE id = p_order_id"),
    "order_preparation_time": (
        "p_order_id BIGINT", "INT",
        "SELECT coalesce(max(datediff(shipped_date, order_date)), -1) FROM {orders} "
        "WHERE id = p_order_id"),
}


def register_lookups(spark: SparkSession, lines_view: str, orders_view: str,
                     purchase_orders_view: str) -> list[str]:
    """Create the five lookups as temporary SQL functions over the named views."""
    names = {"lines": lines_view, "orders": orders_view, "purchase_orders": purchase_orders_view}
    for name, (params, returns, body) in FUNCTION_BODIES.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} "
                  f"RETURN ({body.format(**names)})")
    return list(FUNCTION_BODIES)
