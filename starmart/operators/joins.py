"""Join helpers: keys that are often NULL or concentrated on a few values, and small tables to look things up in."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A lookup of up to so many rows (of a few numbers each, some 50 MB) is sent to every executor.
LOOKUP_ROWS = 1_000_000


@contextmanager
def joined_where_they_lie(spark: SparkSession) -> Iterator[None]:
    """Let joins on several keys use rows that are already dealt out by one of them, instead of dealing both sides anew."""
    key = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def lookup(rows: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """``rows``, to be broadcast if there are at most ``LOOKUP_ROWS`` of them.

    Spark guesses the size of joined and grouped tables far too high and then
    shuffles the large table that looks something up in them.  Counting is cheap
    where the rows, or the ``source`` that has as many at least, lie in files.
    Where the session forbids broadcasts, there are none.
    """
    forbidden = rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    if forbidden or (rows if source is None else source).count() > LOOKUP_ROWS:
        return rows
    return F.broadcast(rows)


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str, spread: str,
                       right_key: str | None = None) -> DataFrame:
    """Left join on a key that is NULL on many left rows.

    A shuffle join hashes every NULL key to the same task although none can
    match.  Here a NULL key is replaced, for partitioning only, by the row's
    ``spread`` column (for example its line id), and the join condition
    requires a non-NULL key, so those rows still match nothing but are spread
    evenly over all tasks.  The plan keeps a single branch.
    """
    right_key = right_key or left_key
    rk = f"__rk_{right_key}"
    r = right.withColumnRenamed(right_key, rk)
    cond = ((F.coalesce(left[left_key], left[spread]) == r[rk]) & left[left_key].isNotNull())
    return left.join(r, cond, "left").drop(rk)
