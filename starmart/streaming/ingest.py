"""Landing the change feeds: each distinct change once, across batches and restarts.

``dropDuplicates`` on change_seq keeps the seen keys in the state store
(RocksDB when configured), so a copy is dropped however late it arrives, and
the Parquet file sink commits each batch exactly once against the checkpoint.
No watermark is set: a late row is never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import FEED_SCHEMAS, FEEDS
from starmart.sources.streams import feed_stream
from starmart.operators.quarantine import quarantine_reason

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to disk) unless another store is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or spark.conf.get(key) == "":
        spark.conf.set(key, ROCKSDB)


def land_feed(spark: SparkSession, source_root: str, feed: str, out_path: str,
              checkpoint: str, max_files_per_trigger: int | None = None,
              quarantine_path: str | None = None) -> None:
    """Run the landing stream of one feed until all available input is consumed."""
    use_rocksdb_state(spark)
    distinct = feed_stream(spark, source_root, feed, max_files_per_trigger) \
        .dropDuplicates(["change_seq"])
    if quarantine_path:  # malformed rows are set aside, the rest flow on
        distinct = distinct.where(quarantine_reason(feed).isNull())
    q = (distinct.writeStream.format("parquet").option("path", out_path)
         .option("checkpointLocation", f"{checkpoint}/landed")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if quarantine_path:
        bad = (feed_stream(spark, source_root, feed, max_files_per_trigger)
               .dropDuplicates(["change_seq"])
               .withColumn("reason", quarantine_reason(feed))
               .where(F.col("reason").isNotNull()))
        q = (bad.writeStream.format("parquet").option("path", quarantine_path)
             .option("checkpointLocation", f"{checkpoint}/quarantine")
             .trigger(availableNow=True).start())
        q.awaitTermination()


def land_feeds(spark: SparkSession, source_root: str, target: str,
               max_files_per_trigger: int | None = None, quarantine: bool = False) -> None:
    """Land all three feeds below ``target`` (``landed/<feed>``, ``quarantine/<feed>``)."""
    for feed in FEEDS:
        land_feed(spark, source_root, feed, f"{target}/landed/{feed}",
                  f"{target}/checkpoints/{feed}", max_files_per_trigger,
                  f"{target}/quarantine/{feed}" if quarantine else None)


def landed_summary(spark: SparkSession, target: str) -> DataFrame:
    """(feed, change_seq, changed_at, op) over the three landed tables."""
    frames = [spark.read.schema(FEED_SCHEMAS[feed]).parquet(f"{target}/landed/{feed}")
              .select(F.lit(feed).alias("feed"), "change_seq", "changed_at", "op")
              for feed in FEEDS]
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


def quarantined(spark: SparkSession, target: str) -> DataFrame:
    """(feed, change_seq, reason) over the three quarantine tables."""
    frames = []
    for feed in FEEDS:
        path = f"{target}/quarantine/{feed}"
        schema = T.StructType(FEED_SCHEMAS[feed].fields + [T.StructField("reason", T.StringType())])
        frames.append(spark.read.schema(schema).parquet(path).select(F.lit(feed).alias("feed"),
                                                      "change_seq", "reason"))
    return frames[0].unionByName(frames[1]).unionByName(frames[2])
