"""What the source looked like when the star was last brought up to date.

A refresh that gets a whole new source, without a change feed, must find out
what changed.  After every load and refresh the warehouse keeps a digest of each
source table, cut into buckets by key.  The next refresh takes the digests of
its own source in one pass, which moves no row but a digest of each line, and
compares tables first, then their buckets.  Only orders that a changed bucket can affect are rebuilt.

Buckets are a superset of what changed: rebuilding an order that did not change
reproduces its stored rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.plans.warehouse import Warehouse
from starmart.sources.tables import Sources

DIGESTS = "source_digests"
SCHEMA = "table_name string, bucket int, digest decimal(38,0), buckets int, collation string"
#: Source rows of the largest table for each bucket.
ROWS_PER_BUCKET = 200
#: Above this share of changed order buckets all orders are rebuilt, which saves the search for them.
MOST = 0.5

# Source columns the star reads, per table (the staged copy keeps only these).
STAR_COLUMNS = {
    "order_lines": ["id", "order_id", "product_id", "quantity", "unit_price", "discount",
                    "purchase_order_id"],
    "sales_orders": ["id", "customer_id", "employee_id", "shipper_id", "order_date",
                     "shipped_date"],
    "customer_accounts": ["id", "city", "state_province", "country_region"],
    "staff": ["id", "first_name", "last_name", "company"],
    "carriers": ["id", "company"],
    "providers": ["id", "company"],
    "catalog_products": ["id", "standard_cost", "category"],
    "purchase_orders": ["id", "supplier_id"],
}


def bucket_count(rows: int) -> int:
    return 1 + rows // ROWS_PER_BUCKET


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def source_digests(src: Sources, buckets: int, collation: str | None = None) -> DataFrame:
    """The digests of the columns that the star reads; orders and their lines share buckets."""
    frames = []
    for table, used in STAR_COLUMNS.items():
        key = "order_id" if table == "order_lines" else "id"
        # the digest passes over NULLs, so it also takes which columns are NULL
        row = F.xxhash64(*used, *[F.col(c).isNull() for c in used])
        rows = src.table(table).select(_bucket(key, buckets).alias("bucket"), row.alias("row"))
        if table == "order_lines":  # may be delivered twice, which changes nothing
            rows = rows.distinct()
        frames.append(rows.groupBy("bucket").agg(F.sum(F.col("row").cast("decimal(38,0)")).cast("decimal(38,0)").alias("digest"))
                      .select(F.lit(table).alias("table_name"), "bucket", "digest", F.lit(buckets).alias("buckets"),
                              F.lit(collation).cast("string").alias("collation")))
    return reduce(DataFrame.unionAll, frames)


def stored_digests(wh: Warehouse, collation: str | None = None) -> DataFrame | None:
    """The digests of the last source, if the star still is what that source made it with this collation."""
    if wh.exists(DIGESTS):
        known = wh.spark.read.schema(SCHEMA).parquet(wh.path(DIGESTS)) \
            .where(F.col("collation").eqNullSafe(F.lit(collation)))
        return None if known.isEmpty() else known
    return None


def remember(wh: Warehouse, digests: DataFrame) -> None:
    digests.write.mode("overwrite").parquet(wh.path(DIGESTS))


def forget(wh: Warehouse) -> None:
    """To be called before the star is changed by anything but a whole source."""
    if wh.exists(DIGESTS):
        remember(wh, wh.spark.createDataFrame([], SCHEMA))


def changed_buckets(before: DataFrame, now: DataFrame) -> DataFrame:
    """(table_name, bucket) that differ, searched only in tables whose digests differ as a whole."""
    def total(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("table_name").agg(F.sum("digest").alias(name))

    tables = [r.table_name for r in total(before, "b").join(total(now, "n"), "table_name", "full")
              .where("not b <=> n").collect()]
    old = before.where(F.col("table_name").isin(tables)).select("table_name", "bucket", F.col("digest").alias("old"))
    return now.where(F.col("table_name").isin(tables)).join(old, ["table_name", "bucket"], "full") \
        .where("not old <=> digest").select("table_name", "bucket")


def sources_to_rebuild(src: Sources, changed: DataFrame, buckets: int) -> Sources:
    """The new source with only those orders and lines that a changed bucket can affect."""
    def touching(rows: DataFrame, column: str, *tables: str) -> DataFrame:
        keys = changed.where(F.col("table_name").isin(*tables)).select(F.col("bucket").alias("__bucket")).distinct()
        return rows.withColumn("__bucket", _bucket(column, buckets)).where(F.col(column).isNotNull()) \
            .join(keys, "__bucket", "left_semi")

    orders, lines = src.sales_orders, src.order_lines
    purchases = touching(src.purchase_orders, "supplier_id", "providers").select(F.col("id").alias("purchase_order_id"))
    parts = [touching(orders.select(F.col("id").alias("order_id")), "order_id", "order_lines", "sales_orders"),
             touching(lines.select("order_id"), "order_id", "order_lines", "sales_orders"),
             *(touching(orders.select(F.col("id").alias("order_id"), column), column, table)
               for column, table in (("customer_id", "customer_accounts"), ("employee_id", "staff"), ("shipper_id", "carriers"))),
             touching(lines.select("order_id", "product_id"), "product_id", "catalog_products"),
             touching(lines.select("order_id", "purchase_order_id"), "purchase_order_id", "purchase_orders"),
             lines.select("order_id", "purchase_order_id").join(purchases, "purchase_order_id", "left_semi")]
    scope = reduce(DataFrame.unionAll, [p.select("order_id") for p in parts]).distinct()
    return src.with_tables(order_lines=lines.join(scope, "order_id", "left_semi"),
                           sales_orders=orders.join(scope.withColumnRenamed("order_id", "id"), "id", "left_semi"))
