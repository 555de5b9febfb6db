"""A warehouse: a folder of Parquet tables, one per dimension plus the fact.

Parquet has no UPDATE, MERGE or transactions, so writes follow one rule:
compute and stage everything first, check it, then write dimensions before
the fact.  A table being read is never overwritten in place: new contents
are staged to a separate folder and copied from there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.schemas import WAREHOUSE_SCHEMAS

FACT = "fact_sales"
REJECTS = "fact_rejects"
QUARANTINE = "change_quarantine"
RUN_LOG = "refresh_log"
WRITE_LOG = "write_log"
#: Of the star's files, staged ones included: a third smaller than Spark's default.
COMPRESSION = "zstd"
WRITE_LOG_SCHEMA = "staged string, table_name string, years array<int>, done boolean, at timestamp"


def _by_year(fact: DataFrame) -> DataFrame:
    """Facts as they are written: by year, which the partitions need, and by order, so that equal values lie together."""
    return fact.sortWithinPartitions("order_year", "order_id", "line_id")


@dataclass
class Warehouse:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, table: str) -> bool:
        fs, p = self._fs(self.path(table))
        return bool(fs.exists(p))

    def create_missing(self) -> None:
        """Create every warehouse table that does not exist yet, typed.

        A new dimension that carries an unknown member starts with that row,
        so facts without a shipper, supplier or employee always have a key.
        """
        from starmart.operators.dimensions import SPECS
        from starmart.operators.keys import with_unknown_member
        for table, schema in WAREHOUSE_SCHEMAS.items():
            if not self.exists(table):
                rows = self.spark.createDataFrame([], schema)
                spec = SPECS.get(table)
                if spec is not None and spec.unknown_member:
                    rows = with_unknown_member(rows, spec.natural_key[0], spec.text_attributes)
                writer = rows.write.mode("overwrite")
                if table == FACT:
                    writer = writer.partitionBy("order_year")
                writer.parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS.get(table)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))

    def is_empty(self, table: str) -> bool:
        return (not self.exists(table)) or self.read(table).isEmpty()

    def write(self, table: str, df: DataFrame, mode: str = "overwrite") -> None:
        schema = WAREHOUSE_SCHEMAS.get(table)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        # A full write replaces every partition, including ones it leaves empty.
        if table == FACT:
            df = _by_year(df)
        writer = df.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
        if table == FACT:
            writer = writer.partitionBy("order_year")
        writer.parquet(self.path(table))

    def overwrite_partitions(self, table: str, df: DataFrame) -> None:
        """Replace only the fact partitions (order years) present in ``df``."""
        schema = WAREHOUSE_SCHEMAS[table]
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        (_by_year(df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
         .partitionBy("order_year").parquet(self.path(table)))

    def replace(self, table: str, staged: str, years: list[int] | None = None) -> None:
        """Replace a table, or some years of the fact, by rows staged at ``staged``.

        The write is noted before it begins and after it ends.  If it stops in
        between, :meth:`finish_writes` repeats it from the staged rows.
        """
        self._note(table, staged, years, False)
        self._replace(table, staged, years)
        self._note(table, staged, years, True)

    def finish_writes(self) -> None:
        """Repeat the writes that an earlier run began and did not end."""
        if self.exists(WRITE_LOG):
            log = self.spark.read.schema(WRITE_LOG_SCHEMA).parquet(self.path(WRITE_LOG))
            begun = log.groupBy("staged", "table_name", "years").agg(F.max("done").alias("done"), F.min("at").alias("at")) \
                .where("not done").orderBy("at").collect()
            for w in begun:
                self._replace(w.table_name, w.staged, w.years)
                self._note(w.table_name, w.staged, w.years, True)

    def _note(self, table: str, staged: str, years: list[int] | None, done: bool) -> None:
        now = dt.datetime.now(dt.timezone.utc)
        self.spark.createDataFrame([(staged, table, years, done, now)], WRITE_LOG_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self.path(WRITE_LOG))

    def _replace(self, table: str, staged: str, years: list[int] | None) -> None:
        rows = self.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(staged)
        if years is None:
            self.write(table, rows)
            return
        rows = rows.where(F.col("order_year").isin(years))
        present = {r[0] for r in rows.select("order_year").distinct().collect()}
        if present:
            self.overwrite_partitions(table, rows)
        for year in set(years) - present:  # nothing is left of it: an empty file takes the place of its rows
            rows.limit(0).drop("order_year").write.mode("overwrite") \
                .parquet(f"{self.path(table)}/order_year={year}")

    def set_aside(self, changes: DataFrame) -> None:
        """Keep malformed changes (feed, change_seq, reason) that are not in the quarantine table yet."""
        if self.exists(QUARANTINE):
            known = self.spark.read.schema(changes.schema).parquet(self.path(QUARANTINE))
            changes = changes.join(known, ["feed", "change_seq"], "left_anti")
        changes.write.mode("append").parquet(self.path(QUARANTINE))

    def count(self, table: str) -> int:
        return self.read(table).count() if self.exists(table) else 0
