"""Scans along a sequence: values of all earlier rows, computed in parallel.

A window ordered over a whole table without a partition key runs in a
single task.  Here the rows are range-partitioned by the sequence, each
partition computes its own running value, and a small per-partition summary
supplies what all earlier partitions contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

_PID = "__pid"


def max_before(df: DataFrame, group: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same group with a lower ``order``.

    ``order`` must be unique within a group.  NULL when there is no earlier row.
    """
    shared_dir(df.sparkSession)
    ranged = (df.repartitionByRange(*[F.col(c) for c in group], F.col(order))
              .withColumn(_PID, F.spark_partition_id())
              .checkpoint(eager=True))
    per_part = ranged.groupBy(*group, _PID).agg(F.max(value).alias("__pmax"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_part.select(*group, _PID, F.max("__pmax").over(earlier).alias("__before"))
    within = Window.partitionBy(*group, _PID).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    scanned = ranged.withColumn("__within", F.max(value).over(within))
    joined = scanned.join(F.broadcast(prefix), [*group, _PID], "left")
    return joined.withColumn(out, F.greatest("__before", "__within")) \
        .drop(_PID, "__before", "__within")
