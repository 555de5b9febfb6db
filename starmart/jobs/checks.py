"""Integrity-check jobs over the source tables and the staged star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import feeds, run_start, sources
from starmart.operators import changes as C
from starmart.operators import constraints as K
from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.jobs.facts import resolved_lines_sql
from starmart.schemas import REQUIRED_COLUMNS, SOURCE_FOREIGN_KEYS, SOURCE_SCHEMAS, SOURCE_TABLES
from starmart.session import scratch_path


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source primary-key values on two or more rows, with their distinct contents."""
    src = sources(spark, source_dir)
    return _union([K.duplicate_keys(src.table(t), t) for t in SOURCE_TABLES])


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every source column, flagging required columns that have any."""
    src = sources(spark, source_dir)
    return _union([K.null_counts(src.table(t), t, REQUIRED_COLUMNS[t]) for t in SOURCE_TABLES])


def check_source_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source rows whose non-NULL foreign key has no parent row."""
    src = sources(spark, source_dir)

    def child(t: str) -> DataFrame:
        return src.order_lines.dropDuplicates(["id"]) if t == "order_lines" else src.table(t)
    return _union([K.orphans(child(c), c, col, src.table(p)) for c, col, p in SOURCE_FOREIGN_KEYS])


def check_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension values over 45 characters or not fitting decimal(19,4)."""
    src = sources(spark, source_dir)
    frames = []
    for spec in D.SPECS.values():
        rows = D.members(spec, src)
        if spec is D.LOCAL:
            key = F.concat_ws("|", "city", "state", "country")
        elif spec is D.TIME:
            key = F.col("date").cast("string")
        else:
            key = F.col(spec.natural_key[0])
        texts = [c for c in rows.columns if dict(rows.dtypes)[c] == "string" and c != "weekday"]
        if texts:
            frames.append(K.over_long_text(rows, spec.table, key, texts))
        decimals = [c for c, t in rows.dtypes if t.startswith("decimal")]
        if decimals:
            frames.append(K.decimal_overflow(rows, spec.table, key, decimals))
    return _union(frames)


def check_restrict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference rows the feed deletes while source rows still point at them."""
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    latest = C.master_latest(fd.master_changes)
    removed = latest.where(F.col("op") == "delete").select("entity", "entity_id")
    lines = src.order_lines.dropDuplicates(["id"])
    children = [
        ("customer", src.sales_orders, "customer_id", "sales_orders.customer_id"),
        ("employee", src.sales_orders, "employee_id", "sales_orders.employee_id"),
        ("employee", src.purchase_orders, "created_by", "purchase_orders.created_by"),
        ("shipper", src.sales_orders, "shipper_id", "sales_orders.shipper_id"),
        ("supplier", src.purchase_orders, "supplier_id", "purchase_orders.supplier_id"),
        ("product", lines, "product_id", "order_lines.product_id"),
    ]
    return _union([K.referenced(removed.where(F.col("entity") == e), t, col, label)
                   for e, t, col, label in children])


def validated_write(spark: SparkSession, source_dir: str, enforce: bool = True) -> DataFrame:
    """Write the staged employee and supplier dimensions only if they break no rule.

    Rules: unique id and natural key, no NULL column, text at most 45
    characters.  Returns every violation; a table with any violation is not
    written at all, unless ``enforce=False``, which writes both regardless.
    """
    src = sources(spark, source_dir)
    ts = run_start()
    root = scratch_path(spark, "validated")
    frames = []
    for spec in (D.EMPLOYEE, D.SUPPLIER):
        staged_path = f"{root}/staged/{spec.table}"
        D.load_dimension(spec, D.members(spec, src), ts).write.parquet(staged_path)
        staged = spark.read.parquet(staged_path)
        v_path = f"{root}/violations/{spec.table}"
        K.dimension_violations(staged, spec.table, spec.natural_key[0],
                               spec.text_attributes).write.parquet(v_path)
        violations = spark.read.parquet(v_path)
        if not enforce or violations.isEmpty():
            staged.write.parquet(f"{root}/{spec.table}")
        frames.append(violations)
    return _union(frames)


def reconcile_star_to_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order year: source lines against facts plus rejects, lines and quantity.

    The resolved lines hold every distinct source line once, with its order
    year (NULL when the order or its date is missing) and its reject reason,
    so one grouped pass gives both sides of the balance.
    """
    resolved = FX.resolved_lines(sources(spark, source_dir))
    is_fact = F.col("reason").isNull()
    per_year = resolved.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("source_lines"),
        F.count_if(is_fact).alias("facts"),
        F.count_if(~is_fact).alias("rejects"),
        F.sum("quantity").cast("decimal(28,4)").alias("source_quantity"),
        F.sum(F.when(is_fact, F.col("quantity"))).cast("decimal(28,4)").alias("fact_quantity"))
    return per_year.withColumn(
        "balanced", F.col("source_lines") == F.col("facts") + F.col("rejects"))


def orders_without_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that contribute no fact, with their line and rejected-line counts."""
    src = sources(spark, source_dir)
    resolved = FX.resolved_lines(src)
    per_order = resolved.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reason").isNull()).alias("facts"))
    orders = src.sales_orders.select(F.col("id").alias("order_id"))
    j = orders.join(per_order, "order_id", "left")
    return j.where(F.coalesce("facts", F.lit(0)) == 0).select(
        "order_id", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"))


# Reference SQL (DuckDB) ----------------------------------------------------------

def _check_not_null_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        for f in SOURCE_SCHEMAS[t].fields:
            req = "true" if f.name in REQUIRED_COLUMNS[t] else "false"
            parts.append(
                f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                f"count(*) - count(\"{f.name}\") AS nulls, {req} AS required, "
                f"{req} AND count(*) - count(\"{f.name}\") > 0 AS violated FROM {t}")
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_SQL = """
WITH """ + ",\n".join(
    f"""u_{t} AS (SELECT '{t}' AS table_name, id, sum(n) AS rows, count(*) AS distinct_rows
  FROM (SELECT *, count(*) AS n FROM {t} WHERE id IS NOT NULL GROUP BY ALL)
  GROUP BY id HAVING sum(n) > 1)""" for t in SOURCE_TABLES) + "\n" + "\nUNION ALL\n".join(
    f"SELECT * FROM u_{t}" for t in SOURCE_TABLES)

CHECK_NOT_NULL_SQL = _check_not_null_sql()

CHECK_SOURCE_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, ch.id AS child_id,
       ch.{col} AS missing_key
FROM (SELECT DISTINCT * FROM {c}) ch
WHERE ch.{col} IS NOT NULL AND ch.{col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"""
    for c, col, p in SOURCE_FOREIGN_KEYS)

CHECK_DOMAIN_SQL = """
SELECT 'dim_shipper' AS table_name, CAST(id AS VARCHAR) AS row_key, 'company' AS column_name,
       CAST(length(coalesce(company, 'Unknown')) AS INTEGER) AS length
FROM carriers WHERE length(coalesce(company, 'Unknown')) > 45
UNION ALL
SELECT 'dim_supplier', CAST(id AS VARCHAR), 'company', CAST(length(coalesce(company, 'Unknown')) AS INTEGER)
FROM providers WHERE length(coalesce(company, 'Unknown')) > 45
UNION ALL
SELECT 'dim_employee', CAST(id AS VARCHAR), 'name',
       CAST(length(coalesce(first_name || ' ' || last_name, 'Unknown')) AS INTEGER)
FROM staff WHERE length(coalesce(first_name || ' ' || last_name, 'Unknown')) > 45
UNION ALL
SELECT 'dim_employee', CAST(id AS VARCHAR), 'company', CAST(length(coalesce(company, 'Unknown')) AS INTEGER)
FROM staff WHERE length(coalesce(company, 'Unknown')) > 45
UNION ALL
SELECT 'dim_product', CAST(id AS VARCHAR), 'category_name',
       CAST(length(coalesce(category, 'Unknown')) AS INTEGER)
FROM catalog_products WHERE length(coalesce(category, 'Unknown')) > 45
UNION ALL
SELECT DISTINCT 'dim_local', city || '|' || state || '|' || country, col, CAST(length(v) AS INTEGER)
FROM (SELECT coalesce(city, 'Unknown') AS city, coalesce(state_province, 'Unknown') AS state,
             coalesce(country_region, 'Unknown') AS country FROM customer_accounts) l,
     (VALUES ('city'), ('state'), ('country')) AS c(col),
     LATERAL (SELECT CASE col WHEN 'city' THEN city WHEN 'state' THEN state ELSE country END AS v)
WHERE length(v) > 45"""

CHECK_RESTRICT_SQL = """
WITH latest AS (
  SELECT entity, entity_id, arg_max(op, change_seq) AS op
  FROM master_changes GROUP BY entity, entity_id),
removed AS (SELECT entity, entity_id FROM latest WHERE op = 'delete'),
refs AS (
  SELECT 'customer' AS entity, customer_id AS k, 'sales_orders.customer_id' AS child_column FROM sales_orders
  UNION ALL SELECT 'employee', employee_id, 'sales_orders.employee_id' FROM sales_orders
  UNION ALL SELECT 'employee', created_by, 'purchase_orders.created_by' FROM purchase_orders
  UNION ALL SELECT 'shipper', shipper_id, 'sales_orders.shipper_id' FROM sales_orders
  UNION ALL SELECT 'supplier', supplier_id, 'purchase_orders.supplier_id' FROM purchase_orders
  UNION ALL SELECT 'product', product_id, 'order_lines.product_id'
            FROM (SELECT DISTINCT * FROM order_lines))
SELECT r.entity, r.entity_id, f.child_column, count(*) AS children
FROM removed r JOIN refs f ON f.entity = r.entity AND f.k = r.entity_id
GROUP BY 1, 2, 3"""

RECONCILE_STAR_TO_SOURCE_SQL = f"""WITH {resolved_lines_sql()}
SELECT order_year, count(*) AS source_lines,
       count(*) FILTER (WHERE reason IS NULL) AS facts,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejects,
       CAST(sum(quantity) AS DECIMAL(28,4)) AS source_quantity,
       CAST(sum(quantity) FILTER (WHERE reason IS NULL) AS DECIMAL(28,4)) AS fact_quantity,
       count(*) = count(*) FILTER (WHERE reason IS NULL) + count(*) FILTER (WHERE reason IS NOT NULL)
         AS balanced
FROM resolved GROUP BY order_year"""

ORDERS_WITHOUT_FACTS_SQL = f"""WITH {resolved_lines_sql()}
SELECT o.id AS order_id, count(r.line_id) AS lines,
       count(r.line_id) FILTER (WHERE r.reason IS NOT NULL) AS rejected
FROM sales_orders o LEFT JOIN resolved r ON r.order_id = o.id
GROUP BY o.id HAVING count(r.line_id) FILTER (WHERE r.reason IS NULL) = 0"""

VALIDATED_WRITE_SQL = """
WITH emp AS (
  SELECT id AS natural_key, coalesce(first_name || ' ' || last_name, 'Unknown') AS name,
         coalesce(company, 'Unknown') AS company FROM staff),
sup AS (SELECT id AS natural_key, coalesce(company, 'Unknown') AS company FROM providers)
SELECT DISTINCT * FROM (
  SELECT 'dim_employee' AS table_name, natural_key, 'id_e' AS column_name, 'unique' AS rule
  FROM emp WHERE natural_key IN (SELECT natural_key FROM emp GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_employee', natural_key, 'id_e', 'not_null' FROM emp WHERE natural_key IS NULL
  UNION ALL SELECT 'dim_employee', natural_key, 'name', 'max_length' FROM emp WHERE length(name) > 45
  UNION ALL SELECT 'dim_employee', natural_key, 'company', 'max_length' FROM emp WHERE length(company) > 45
  UNION ALL
  SELECT 'dim_supplier', natural_key, 'id_su', 'unique'
  FROM sup WHERE natural_key IN (SELECT natural_key FROM sup GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'dim_supplier', natural_key, 'id_su', 'not_null' FROM sup WHERE natural_key IS NULL
  UNION ALL SELECT 'dim_supplier', natural_key, 'company', 'max_length' FROM sup WHERE length(company) > 45)"""
