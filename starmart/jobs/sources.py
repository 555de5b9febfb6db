"""Jobs over the raw source extracts: staging, collation and SQL lookups."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.sql_functions import register_lookups
from starmart.jobs.common import sources
from starmart.operators.collation import collated_locations as group_locations
from starmart.schemas import REQUIRED_COLUMNS, SOURCE_TABLES
from starmart.session import scratch_path
from starmart.sources.dump import parse_inserts
from starmart.sources.staging import classify_rows, stage_summary
from starmart.sources.tables import distinct_lines


def stage_source_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the eight source tables: copies once, invalid rows quarantined with a reason.

    Writes ``staged/<table>`` and ``quarantine/<table>`` below a new folder and
    returns, per table, rows read, copies dropped, rows quarantined and rows staged.
    """
    src = sources(spark, source_dir)
    root = scratch_path(spark, "staged-sources")
    summaries = []
    for t in SOURCE_TABLES:
        path = f"{root}/classified/{t}"
        classify_rows(src.table(t), REQUIRED_COLUMNS[t]).write.parquet(path)
        classified = spark.read.parquet(path)
        cols = src.table(t).columns
        classified.where(F.col("reason").isNull()).select(*cols).write.parquet(f"{root}/staged/{t}")
        classified.where(F.col("reason").isNotNull()).select(*cols, "reason") \
            .write.parquet(f"{root}/quarantine/{t}")
        summaries.append(stage_summary(classified, t))
    return reduce(lambda a, b: a.unionByName(b), summaries)


def collated_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations with text compared ignoring case, accents and trailing blanks."""
    return group_locations(sources(spark, source_dir).customer_accounts)


def sql_functions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Register the five per-order lookups as SQL functions and use them in SELECT and WHERE.

    Returns every order line with its order total, supplier, shipper,
    employee and preparation time as the functions compute them, keeping the
    lines whose order exists.
    """
    src = sources(spark, source_dir)
    distinct_lines(src.order_lines).createOrReplaceTempView("starmart_order_lines")
    src.sales_orders.createOrReplaceTempView("starmart_sales_orders")
    src.purchase_orders.createOrReplaceTempView("starmart_purchase_orders")
    register_lookups(spark, "starmart_order_lines", "starmart_sales_orders",
                     "starmart_purchase_orders")
    return spark.sql("""
        SELECT l.id AS line_id, l.order_id,
               order_total_price(l.order_id) AS total_price,
               line_supplier(l.id) AS supplier_id,
               order_shipper(l.order_id) AS shipper_id,
               order_employee(l.order_id) AS employee_id,
               order_preparation_time(l.order_id) AS preparation_time
        FROM starmart_order_lines l
        WHERE l.order_id IN (SELECT id FROM starmart_sales_orders)
          AND order_shipper(l.order_id) IS NOT NULL
    """)


def ingest_sql_dump(spark: SparkSession, dump_path: str, table: str) -> DataFrame:
    """Typed rows of ``table`` from a text dump; failing lines go to a rejects folder."""
    from starmart.schemas import SOURCE_SCHEMAS
    rows, rejects = parse_inserts(spark.read.text(dump_path), table, SOURCE_SCHEMAS[table])
    rejects.write.parquet(f"{scratch_path(spark, 'dump-rejects')}/{table}")
    return rows


# Reference SQL (DuckDB) ----------------------------------------------------------

def _stage_sql() -> str:
    parts = []
    for t in SOURCE_TABLES:
        missing = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS[t])
        parts.append(f"""
SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read,
       (SELECT count(*) FROM {t}) - count(*) AS exact_copies,
       count(*) FILTER (WHERE bad) AS quarantined, count(*) FILTER (WHERE NOT bad) AS staged
FROM (SELECT ({missing}) OR (id IS NOT NULL AND count(*) OVER (PARTITION BY id) > 1) AS bad
      FROM (SELECT DISTINCT * FROM {t}))""")
    return " UNION ALL ".join(parts)


STAGE_SOURCE_EXTRACT_SQL = _stage_sql()
