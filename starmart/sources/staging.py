"""Staging the raw source extracts: copies once, invalid rows set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def classify_rows(rows: DataFrame, required: tuple[str, ...], key: str = "id") -> DataFrame:
    """Distinct rows with ``copies`` (how many were delivered) and a quarantine ``reason``.

    A row is quarantined when a required column is NULL, or when its key also
    appears on a row with different content (every such row goes).
    """
    cols = rows.columns
    copies = F.count(F.lit(1)).alias("copies")
    # Equal rows and rows of one key meet in the same task, so whole rows are shuffled once.
    keyed = rows.where(F.col(key).isNotNull()).repartition(key).groupBy(*cols).agg(copies) \
        .withColumn("__conflict", F.count(F.lit(1)).over(Window.partitionBy(key)) > 1)
    unkeyed = rows.where(F.col(key).isNull()).groupBy(*cols).agg(copies).withColumn("__conflict", F.lit(False))
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    reason = (F.when(missing, F.lit("missing_required"))
              .when(F.col("__conflict"), F.lit("conflicting_key")))
    return keyed.unionByName(unkeyed).select(*cols, "copies", reason.alias("reason"))


def stage_summary(classified: DataFrame, table: str) -> DataFrame:
    """rows_read = exact_copies + quarantined + staged, in one aggregation."""
    return classified.agg(
        F.sum("copies").alias("rows_read"),
        F.sum(F.col("copies") - 1).alias("exact_copies"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
        F.count_if(F.col("reason").isNull()).alias("staged"),
    ).select(F.lit(table).alias("table_name"),
             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
               for c in ("rows_read", "exact_copies", "quarantined", "staged")])
