"""Streaming aggregates over the change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.expressions import line_amount
from starmart.operators.changes import latest_changes
from starmart.schemas import LINE_CHANGE_COLUMNS
from starmart.session import path_exists
from starmart.sources.streams import feed_stream
from starmart.streaming.ingest import use_rocksdb_state


def _overwrite_each_batch(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def shipped_orders_by_day(spark: SparkSession, source_root: str, target: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per day of event time: ship events and distinct shipped orders.

    Two streaming aggregations with state, without watermark, so a late row
    still counts in its own day.  Each keeps one row per day, so the complete
    result written each batch stays small.
    """
    use_rocksdb_state(spark)

    def ships() -> DataFrame:
        return (feed_stream(spark, source_root, "order_changes", max_files_per_trigger)
                .where((F.col("op") == "upsert") & F.col("shipped_date").isNotNull())
                .withColumn("day", F.to_date("changed_at")))

    events = (ships().dropDuplicates(["change_seq"]).groupBy("day")
              .agg(F.count(F.lit(1)).alias("events")))
    orders = (ships().dropDuplicates(["day", "id"]).groupBy("day")
              .agg(F.count(F.lit(1)).alias("orders")))
    for name, df in (("events", events), ("orders", orders)):
        q = (df.writeStream.outputMode("complete")
             .foreachBatch(_overwrite_each_batch(f"{target}/{name}"))
             .option("checkpointLocation", f"{target}/checkpoints/{name}")
             .trigger(availableNow=True).start())
        q.awaitTermination()
    e = spark.read.parquet(f"{target}/events")
    o = spark.read.parquet(f"{target}/orders")
    return e.join(o, "day", "full_outer").select(
        "day", F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("orders", F.lit(0)).alias("orders"))


# Product line totals -------------------------------------------------------------

_STATE = ["id", "product_id", "quantity", "unit_price", "discount", "change_seq", "alive"]


def _contribution(df: DataFrame, sign: int) -> DataFrame:
    """One line's signed contribution to its product's totals."""
    amount = line_amount("quantity", "unit_price", "discount")
    s = F.lit(sign)
    return df.where(F.col("alive") & F.col("product_id").isNotNull()).select(
        "product_id",
        s.alias("d_lines"),
        (F.col("quantity") * s).cast("decimal(28,4)").alias("d_quantity"),
        F.when(F.col("quantity").isNotNull(), s).otherwise(0).alias("d_quantity_n"),
        (amount * s).cast("decimal(29,4)").alias("d_gross"),
        F.when(amount.isNotNull(), s).otherwise(0).alias("d_gross_n"))


def _per_product(deltas: DataFrame) -> DataFrame:
    """Signed contributions summed per product, with fixed column types."""
    return deltas.groupBy("product_id").agg(
        F.sum("d_lines").cast("bigint").alias("d_lines"),
        F.sum("d_quantity").cast("decimal(28,4)").alias("d_quantity"),
        F.sum("d_quantity_n").cast("bigint").alias("d_quantity_n"),
        F.sum("d_gross").cast("decimal(29,4)").alias("d_gross"),
        F.sum("d_gross_n").cast("bigint").alias("d_gross_n"))


class ProductLineTotals:
    """Per-product totals of current order lines, maintained from the line feed.

    State lives in two tables partitioned by micro-batch epoch: ``lines``
    (the latest values of every line a batch touched) and ``deltas`` (the
    signed change each batch made to each product).  Batch N reads only
    epochs below N and overwrites its own epoch partition, so a replayed
    batch writes exactly the same rows again.  Epoch -1 holds the base lines.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target
        self.lines_path = f"{target}/lines"
        self.deltas_path = f"{target}/deltas"

    def _write(self, df: DataFrame, path: str, epoch: int) -> None:
        (df.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(path))

    def seed(self, base_lines: DataFrame) -> None:
        """Write the base lines (copies once) as epoch -1, once.

        Deltas come last, so a seed that was stopped before they were complete is
        written again.
        """
        if path_exists(self.spark, f"{self.deltas_path}/_SUCCESS"):
            return
        state = base_lines.dropDuplicates(["id"]).select(
            "id", "product_id", "quantity", "unit_price", "discount",
            F.lit(-1).cast("bigint").alias("change_seq"), F.lit(True).alias("alive"))
        self._write(state, self.lines_path, -1)
        self._write(_per_product(_contribution(state, 1)), self.deltas_path, -1)

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        latest = latest_changes(batch.dropDuplicates(["change_seq"]), ["id"],
                                list(LINE_CHANGE_COLUMNS))
        touched = latest.select("id")
        prior = (self.spark.read.parquet(self.lines_path).where(F.col("epoch") < epoch_id)
                 .join(touched, "id", "left_semi"))
        current = prior.groupBy("id").agg(F.max_by(F.struct(*_STATE[1:]), "change_seq").alias("s")) \
            .select("id", "s.*")
        newer = latest.join(current.select("id", F.col("change_seq").alias("old_seq")), "id", "left") \
            .where(F.col("old_seq").isNull() | (F.col("change_seq") > F.col("old_seq")))
        new_state = newer.select("id", "product_id", "quantity", "unit_price", "discount",
                                 "change_seq", (F.col("op") == "upsert").alias("alive"))
        replaced = current.join(newer.select("id"), "id", "left_semi")
        deltas = _contribution(new_state, 1).unionByName(_contribution(replaced, -1))
        self._write(new_state, self.lines_path, epoch_id)
        self._write(_per_product(deltas), self.deltas_path, epoch_id)

    def totals(self) -> DataFrame:
        d = self.spark.read.parquet(self.deltas_path)
        agg = d.groupBy("product_id").agg(
            F.sum("d_lines").alias("lines"), F.sum("d_quantity").alias("quantity"),
            F.sum("d_quantity_n").alias("qn"), F.sum("d_gross").alias("gross"),
            F.sum("d_gross_n").alias("gn"))
        return agg.where(F.col("lines") > 0).select(
            "product_id", F.col("lines").cast("bigint").alias("lines"),
            F.when(F.col("qn") > 0, F.col("quantity")).cast("decimal(28,4)").alias("quantity"),
            F.when(F.col("gn") > 0, F.col("gross")).cast("decimal(29,4)").alias("gross"))

    def run(self, source_root: str, max_files_per_trigger: int | None = None) -> None:
        q = (feed_stream(self.spark, source_root, "line_changes", max_files_per_trigger)
             .writeStream.foreachBatch(self.apply_batch)
             .option("checkpointLocation", f"{self.target}/checkpoints/lines")
             .trigger(availableNow=True).start())
        q.awaitTermination()
