"""Surrogate keys and unknown members.

Parquet tables have no identity columns, so ids are computed.  New rows are
numbered in a stated order, above every id already stored, so the newest
version of a natural key always has the highest id.  The numbering is a
distributed rank: a range-partitioned sort, a per-partition count, and an
offset per partition.  No step gathers the rows into one task, and the ids do
not depend on how the input happens to be partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import shared_dir

UNKNOWN_STAMP = dt.datetime(1975, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

_PID = "__pid"
_POS = "__pos"
_OFFSET = "__offset"


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest stored id, or 0 when there is none (ids start above 0)."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return max(int(row["m"]) if row and row["m"] is not None else 0, 0)


def assign_ids(df: DataFrame, order_by: list[str | Column], start_after: int = 0,
               id_col: str = "id") -> DataFrame:
    """Number rows start_after+1, start_after+2, ... in ``order_by`` order.

    ``order_by`` must be a strict total order over ``df`` for the ids to be
    reproducible.  The sorted rows are checkpointed to the shared folder so the
    positions are computed once and survive executor loss.
    """
    spark = df.sparkSession
    shared_dir(spark)
    sorted_rows = (df.orderBy(*order_by)
                   .withColumn(_PID, F.spark_partition_id())
                   .withColumn(_POS, F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    # One row per partition: how many rows come before it in the global order.
    per_partition = sorted_rows.groupBy(_PID).agg(F.count(F.lit(1)).alias("n"))
    offsets = per_partition.select(
        _PID,
        (F.sum("n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias(_OFFSET))
    offsets = offsets.fillna(0, subset=[_OFFSET])
    # monotonically_increasing_id puts the partition index in the upper 31 bits
    # and the row's position within the partition in the lower 33.
    within = F.col(_POS) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    numbered = sorted_rows.join(F.broadcast(offsets), _PID).withColumn(
        id_col, (F.lit(start_after) + F.col(_OFFSET) + within + F.lit(1)).cast("bigint"))
    return numbered.drop(_PID, _POS, _OFFSET)


def with_unknown_member(dim: DataFrame, natural_key: str, text_columns: list[str],
                        id_col: str = "id") -> DataFrame:
    """Add the unknown row (id -1, natural key -1, text 'Unknown') unless id -1 exists."""
    spark = dim.sparkSession
    values = {id_col: F.lit(-1).cast("bigint"), natural_key: F.lit(-1).cast("bigint"),
              "last_update": F.lit(UNKNOWN_STAMP).cast("timestamp")}
    for c in text_columns:
        values[c] = F.lit("Unknown")
    unknown = spark.range(1).select(*[values[f.name].cast(f.dataType).alias(f.name)
                                      for f in dim.schema.fields])
    missing = unknown.join(dim.where(F.col(id_col) == -1).select(id_col), id_col, "left_anti")
    return dim.unionByName(missing)
