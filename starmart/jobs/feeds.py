"""Batch jobs over the change feeds: arrival order and daily volumes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import feeds
from starmart.operators.sequence import max_before
from starmart.schemas import FEEDS
from starmart.sources.tables import distinct_changes


def _all_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    fd = feeds(spark, source_dir)
    frames = [distinct_changes(fd.table(f)).select(F.lit(f).alias("feed"), "change_seq",
                                                    "changed_at", "op") for f in FEEDS]
    return reduce(lambda a, b: a.unionByName(b), frames)


def late_change_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change rows that arrive after a row of the same feed with a later event time.

    lateness_seconds is the gap to the latest earlier-arrived event time, in
    whole seconds (truncated).  Equal times are not late.
    """
    changes = _all_changes(spark, source_dir)
    scanned = max_before(changes, ["feed"], "change_seq", "changed_at", "latest_before")
    late = scanned.where(F.col("latest_before") > F.col("changed_at"))
    micros = (F.unix_micros(F.col("latest_before").cast("timestamp"))
              - F.unix_micros(F.col("changed_at").cast("timestamp")))
    return late.select("feed", "change_seq", "changed_at",
                       F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"))


def daily_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per feed and event-time day: distinct changes, upserts and deletes."""
    changes = _all_changes(spark, source_dir)
    return changes.groupBy("feed", F.to_date("changed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == "upsert").alias("upserts"),
        F.count_if(F.col("op") == "delete").alias("deletes"))


# Reference SQL (DuckDB) ----------------------------------------------------------

_ALL_CHANGES = " UNION ALL ".join(
    f"SELECT DISTINCT '{f}' AS feed, change_seq, changed_at, op FROM {f}" for f in FEEDS)

LATE_CHANGE_ROWS_SQL = f"""
WITH c AS ({_ALL_CHANGES}),
s AS (
  SELECT *, max(changed_at) OVER (PARTITION BY feed ORDER BY change_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM c)
SELECT feed, change_seq, changed_at,
       CAST((epoch_us(latest_before) - epoch_us(changed_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM s WHERE latest_before > changed_at"""

DAILY_CHANGE_COUNTS_SQL = f"""
WITH c AS ({_ALL_CHANGES})
SELECT feed, CAST(changed_at AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE op = 'upsert') AS upserts,
       count(*) FILTER (WHERE op = 'delete') AS deletes
FROM c GROUP BY 1, 2"""
