"""The stored star as catalog tables, so that SQL can name its tables instead of their folders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.warehouse import FACT, Warehouse
from starmart.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES


class NotOurs(RuntimeError):
    """A table of the namespace keeps its own rows, so it was not published by this library."""


def _drop(spark: SparkSession, namespace: str) -> None:
    """Take the star out of the catalog; its files stay, and so does any namespace with other tables."""
    held = [t for t in WAREHOUSE_TABLES if spark.catalog.tableExists(f"{namespace}.{t}")]
    owned = [t for t in held if spark.catalog.getTable(f"{namespace}.{t}").tableType != "EXTERNAL"]
    if owned:
        raise NotOurs(f"{namespace} holds tables with rows of their own: {', '.join(owned)}")
    for table in held:
        spark.sql(f"DROP TABLE {namespace}.{table}")
    spark.sql(f"DROP NAMESPACE IF EXISTS {namespace} RESTRICT")


def publish_star(wh: Warehouse, namespace: str, replace: bool = False) -> None:
    """Publish the six dimensions and the fact of a warehouse as typed tables of ``namespace``.

    The tables read the warehouse's own files, so nothing is copied.  Missing
    tables are created and existing ones stay as they are; only order years
    that the fact gained since are added.  With ``replace`` the tables and their
    namespace are dropped first, which a changed warehouse folder needs.
    """
    spark = wh.spark
    if replace:
        _drop(spark, namespace)
    if not spark.catalog.databaseExists(namespace):
        spark.sql(f"CREATE NAMESPACE {namespace} LOCATION '{wh.path('namespace')}'")
    for table in WAREHOUSE_TABLES:
        name = f"{namespace}.{table}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in WAREHOUSE_SCHEMAS[table])
        years = "PARTITIONED BY (order_year)" if table == FACT else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {years} LOCATION '{wh.path(table)}'")
        if table == FACT:
            spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)


def filled_columns(spark: SparkSession, namespace: str) -> DataFrame:
    """(table_name, column_name, data_type, filled) of the published tables, read by name; one pass over each."""
    def of(table: str) -> DataFrame:
        rows = spark.table(f"{namespace}.{table}")
        counts = rows.agg(*[F.count(F.col(c)).alias(c) for c in rows.columns])
        each = [F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f.name).alias("filled"))
                for f in rows.schema]
        return counts.select(F.inline(F.array(*each)))

    return reduce(DataFrame.unionAll, map(of, WAREHOUSE_TABLES))
