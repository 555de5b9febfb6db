"""Keeping the star current as change rows arrive on the three feeds.

The three feeds are read as one stream (a union with a ``feed`` column).
Each micro-batch:

1. sets malformed rows aside in a quarantine table;
2. lands the other rows in one table per feed, skipping change_seq values
   already landed (so copies, replays and restarts add nothing);
3. finds the orders the batch's changes can affect and refreshes the
   warehouse for those orders only, from the base tables with every landed
   change applied; dimensions are refreshed whole (they are reference data),
   every stored fact is re-keyed to the newest versions.

The refresh is idempotent, so a replayed batch changes nothing, and a
batch's cost follows the orders it touches rather than the whole fact.
Changes apply in change_seq order, never by event time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.plans.refresh import incremental_refresh
from starmart.plans.staging import Stage
from starmart.plans.warehouse import FACT, REJECTS, Warehouse
from starmart.schemas import FEED_SCHEMAS, FEEDS
from starmart.session import path_exists
from starmart.sources.streams import feed_stream
from starmart.sources.tables import Feeds, Sources
from starmart.operators.quarantine import quarantine_reason
from starmart.streaming.scope import affected_orders, scoped_sources


class StreamRefresh:
    def __init__(self, spark: SparkSession, warehouse: Warehouse, base: Sources, target: str):
        self.spark = spark
        self.wh = warehouse
        self.base = base
        self.target = target

    def _path(self, kind: str, feed: str) -> str:
        return f"{self.target}/{kind}/{feed}"

    def _read(self, kind: str, feed: str) -> DataFrame:
        fields = list(FEED_SCHEMAS[feed].fields)
        if kind == "quarantine":
            fields.append(T.StructField("reason", T.StringType()))
        schema = T.StructType(fields)
        if not path_exists(self.spark, self._path(kind, feed)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(kind, feed))

    def _land(self, kind: str, feed: str, rows: DataFrame) -> None:
        """Append rows whose change_seq is not stored yet."""
        keys = rows.select("change_seq").distinct()
        stored = self._read(kind, feed).join(keys, "change_seq", "left_semi") \
            .select("change_seq")
        fresh = rows.join(stored, "change_seq", "left_anti")
        fresh.write.mode("append").parquet(self._path(kind, feed))

    def apply_batch(self, batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            valid = {}
            for feed in FEEDS:
                cols = [F.col(f.name).cast(f.dataType) for f in FEED_SCHEMAS[feed].fields]
                rows = batch.where(F.col("feed") == feed).select(*cols) \
                    .dropDuplicates(["change_seq"])
                tagged = rows.withColumn("reason", quarantine_reason(feed))
                self._land("quarantine", feed, tagged.where(F.col("reason").isNotNull()))
                valid[feed] = tagged.where(F.col("reason").isNull()).drop("reason")
                self._land("landed", feed, valid[feed])
            landed = Feeds(**{feed: self._read("landed", feed) for feed in FEEDS})
            with Stage(self.spark, "scope") as stage:  # the search for orders runs once, not in every use of them
                scope = stage.put("orders", affected_orders(Feeds(**valid), self.base, landed,
                                                            self.wh.read(FACT), self.wh.read(REJECTS)))
                incremental_refresh(self.wh, scoped_sources(self.base, landed, scope),
                                    dt.datetime.now(dt.timezone.utc), scoped=True)
        finally:
            batch.unpersist()

    def run(self, source_root: str, max_files_per_trigger: int | None = None) -> None:
        streams = [feed_stream(self.spark, source_root, feed, max_files_per_trigger)
                   .withColumn("feed", F.lit(feed)) for feed in FEEDS]
        union = streams[0]
        for s in streams[1:]:
            union = union.unionByName(s, allowMissingColumns=True)
        q = (union.writeStream.foreachBatch(self.apply_batch)
             .option("checkpointLocation", f"{self.target}/checkpoints/refresh")
             .trigger(availableNow=True).start())
        q.awaitTermination()
