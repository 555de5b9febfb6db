"""Read the source extracts and change feeds with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS
from starmart.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table, read with its declared schema."""
    schema = SOURCE_SCHEMAS.get(name) or FEED_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def distinct_lines(lines: DataFrame, key: str = "id") -> DataFrame:
    """Order lines with re-delivered copies counted once.

    Rows that share a line id are copies, so the id alone decides.  Copies
    also share their order_id, so the lines are shuffled once by order_id and
    de-duplicated on (order_id, id) within that partitioning: every later
    per-order step (price totals, the join to the order) reuses it instead of
    shuffling again.  Those steps need the lines sorted by order, so copies are
    found in that sort too and a task holds its lines once.
    """
    place = F.row_number().over(Window.partitionBy("order_id", key).orderBy(key))
    return lines.repartition("order_id").withColumn("__place", place).where("__place = 1").drop("__place")


def distinct_changes(feed: DataFrame) -> DataFrame:
    """Change rows with re-delivered copies counted once (copies share change_seq)."""
    return feed.dropDuplicates(["change_seq"])


@dataclass(frozen=True)
class Sources:
    """The eight source tables the sales star is built from."""

    order_lines: DataFrame
    sales_orders: DataFrame
    customer_accounts: DataFrame
    staff: DataFrame
    carriers: DataFrame
    providers: DataFrame
    catalog_products: DataFrame
    purchase_orders: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Sources":
        return cls(**{name: read_table(spark, root, name) for name in SOURCE_SCHEMAS})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "Sources":
        return replace(self, **tables)


@dataclass(frozen=True)
class Feeds:
    """The three change feeds."""

    master_changes: DataFrame
    order_changes: DataFrame
    line_changes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Feeds":
        return cls(**{name: read_table(spark, root, name) for name in FEED_SCHEMAS})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)
