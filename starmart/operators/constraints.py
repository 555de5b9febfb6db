"""Integrity checks that return the violating rows.

Parquet tables neither enforce keys nor NOT NULL, so each declared
constraint is a Spark job that finds its violations.  A write can then be
refused when any check reports a row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.schemas import TEXT_LIMIT


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(rows: DataFrame, table: str, key: str = "id") -> DataFrame:
    """Key values on two or more rows: rows, and how many different contents they have.

    Rows of one key are told apart by a 64-bit digest of their contents, so no
    text is shuffled.  Grouping by key and digest first collapses exact copies
    map-side, so a key repeated on very many rows costs one partial aggregate.
    """
    # the digest passes over NULLs, so it also takes which columns are NULL
    contents = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    per_content = (rows.where(F.col(key).isNotNull())
                   .groupBy(F.col(key).alias("id"), contents.alias("contents"))
                   .agg(F.count(F.lit(1)).alias("n")))
    return (per_content.groupBy("id")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "id", "rows", "distinct_rows"))


def null_counts(rows: DataFrame, table: str, required: tuple[str, ...]) -> DataFrame:
    """Per column: rows, NULLs, whether required, and whether violated. One pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(rows.columns)]
    counted = rows.agg(*aggs)
    stack = ", ".join(f"'{c}', __n{i}" for i, c in enumerate(rows.columns))
    long = counted.selectExpr("__rows", f"stack({len(rows.columns)}, {stack}) as (column_name, nulls)")
    req = F.col("column_name").isin(list(required)) if required else F.lit(False)
    return long.select(F.lit(table).alias("table_name"), "column_name",
                       F.col("__rows").alias("rows"), F.col("nulls").cast("bigint").alias("nulls"),
                       req.alias("required"), (req & (F.col("nulls") > 0)).alias("violated"))


def orphans(child: DataFrame, child_table: str, column: str, parent: DataFrame,
            parent_key: str = "id", child_id: str = "id") -> DataFrame:
    """Child rows whose non-NULL key matches no parent row."""
    keys = parent.select(F.col(parent_key).alias("__pk")).distinct()
    c = child.where(F.col(column).isNotNull()).select(
        F.col(child_id).alias("child_id"), F.col(column).alias("missing_key"))
    return (c.join(keys, c["missing_key"] == keys["__pk"], "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                    "child_id", "missing_key"))


def over_long_text(rows: DataFrame, table: str, row_key: Column, columns: list[str],
                   limit: int = TEXT_LIMIT) -> DataFrame:
    """Text values longer than ``limit`` code points (blanks included)."""
    frames = [rows.where(F.char_length(c) > limit).select(
        F.lit(table).alias("table_name"), row_key.cast("string").alias("row_key"),
        F.lit(c).alias("column_name"), F.char_length(c).cast("int").alias("length"))
        for c in columns]
    return _union(frames)


def decimal_overflow(rows: DataFrame, table: str, row_key: Column, columns: list[str],
                     precision: int = 19, scale: int = 4) -> DataFrame:
    """Decimal values that do not fit decimal(precision, scale)."""
    frames = [rows.where(F.col(c).isNotNull()
                         & F.expr(f"try_cast(`{c}` as decimal({precision},{scale}))").isNull())
              .select(F.lit(table).alias("table_name"), row_key.cast("string").alias("row_key"),
                      F.lit(c).alias("column_name"), F.lit(None).cast("int").alias("length"))
              for c in columns]
    return _union(frames)


def referenced(removed: DataFrame, child: DataFrame, child_column: str, label: str) -> DataFrame:
    """Removed keys that child rows still refer to, with the number of such rows."""
    counts = (child.where(F.col(child_column).isNotNull())
              .groupBy(F.col(child_column).alias("entity_id")).agg(F.count(F.lit(1)).alias("children")))
    return removed.join(counts, "entity_id").select(
        "entity", "entity_id", F.lit(label).alias("child_column"), "children")


def dimension_violations(dim: DataFrame, table: str, natural_key: str,
                         text_columns: list[str], limit: int = TEXT_LIMIT) -> DataFrame:
    """Staged dimension rows breaking uniqueness, NOT NULL or text length.

    One row per (natural_key, column_name, rule).
    """
    nk = F.col(natural_key)
    frames = []
    for col in ("id", natural_key):
        dup = dim.groupBy(col).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(col)
        frames.append(dim.join(dup, col, "left_semi").select(
            nk.alias("natural_key"), F.lit(col).alias("column_name"), F.lit("unique").alias("rule")))
    for col in dim.columns:
        frames.append(dim.where(F.col(col).isNull()).select(
            nk.alias("natural_key"), F.lit(col).alias("column_name"),
            F.lit("not_null").alias("rule")))
    for col in text_columns:
        frames.append(dim.where(F.char_length(col) > limit).select(
            nk.alias("natural_key"), F.lit(col).alias("column_name"),
            F.lit("max_length").alias("rule")))
    return _union(frames).distinct().select(F.lit(table).alias("table_name"), "*")
