"""Merging change feeds into the current source tables.

Each feed row is one change in ``change_seq`` order; re-delivered copies share
their change_seq.  Per key the change with the highest change_seq wins,
whatever its event time: a delete removes the row, an upsert replaces the
tracked columns with its after-image (NULLs included) or adds the row.

The winning change per key is found with ``max_by`` in a grouped
aggregation, which combines partially on the map side, so a key with very
many changes never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.schemas import (ENTITY_COLUMNS, ENTITY_TABLES, LINE_CHANGE_COLUMNS,
                              MASTER_VALUE_COLUMNS, ORDER_CHANGE_COLUMNS, PRODUCT_DEFAULTS,
                              SOURCE_SCHEMAS)


def latest_changes(feed: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """The highest-change_seq change per key: keys, op, change_seq and values."""
    payload = F.struct(F.col("change_seq"), F.col("op"), *[F.col(c) for c in value_cols])
    return (feed.groupBy(*keys)
            .agg(F.max_by(payload, F.col("change_seq")).alias("c"))
            .select(*keys, "c.*"))


def merge_changes(base: DataFrame, latest: DataFrame, key: str, value_cols: list[str],
                  base_key: str = "id") -> DataFrame:
    """Apply winning changes to ``base`` (all of its columns kept).

    Upserts overwrite ``value_cols`` and add unseen keys (other columns NULL);
    deletes remove the row; untouched rows and rows with an unknown operation
    pass through.  The base is only probed with the changes, so a small feed
    does not shuffle it; new keys are found among its keys alone.
    """
    ch = latest.withColumnRenamed(key, "__key").select(
        "__key", F.col("op").alias("__op"), *[F.col(c).alias(f"__v_{c}") for c in value_cols])
    upsert = F.col("__op").eqNullSafe("upsert")
    changed = base.join(ch, base[base_key] == ch["__key"], "left") \
        .where(~F.col("__op").eqNullSafe("delete"))
    merged = changed.select(*[
        F.when(upsert, F.col(f"__v_{f.name}").cast(f.dataType)).otherwise(base[f.name]).alias(f.name)
        if f.name in value_cols and f.name != base_key else base[f.name] for f in base.schema.fields])
    known = base.select(F.col(base_key).alias("__known"))
    added = ch.where(upsert & F.col("__key").isNotNull()) \
        .join(known, F.col("__key") == F.col("__known"), "left_anti") \
        .select(*[(F.col("__key") if f.name == base_key else
                   F.col(f"__v_{f.name}") if f.name in value_cols else F.lit(None))
                  .cast(f.dataType).alias(f.name) for f in base.schema.fields])
    return merged.unionByName(added)


def apply_order_changes(orders: DataFrame, order_changes: DataFrame) -> DataFrame:
    """sales_orders after the order feed (all columns; new orders NULL elsewhere)."""
    latest = latest_changes(order_changes, ["id"], list(ORDER_CHANGE_COLUMNS))
    return merge_changes(orders, latest, "id", list(ORDER_CHANGE_COLUMNS))


def apply_line_changes(lines: DataFrame, line_changes: DataFrame) -> DataFrame:
    """order_lines (copies once) after the line feed."""
    latest = latest_changes(line_changes, ["id"], list(LINE_CHANGE_COLUMNS))
    base = lines.dropDuplicates(["id"])
    return merge_changes(base, latest, "id", list(LINE_CHANGE_COLUMNS))


def master_latest(master_changes: DataFrame) -> DataFrame:
    """Winning change per (entity, entity_id) of the reference-data feed."""
    return latest_changes(master_changes, ["entity", "entity_id"], list(MASTER_VALUE_COLUMNS))


def apply_entity_changes(base: DataFrame, latest: DataFrame, entity: str) -> DataFrame:
    """One source table (``ENTITY_TABLES[entity]``) after its master changes."""
    cols = list(ENTITY_COLUMNS[entity])
    mine = latest.where(F.col("entity") == entity).drop("entity") \
        .withColumnRenamed("entity_id", "id").select("id", "op", *cols)
    merged = merge_changes(base, mine, "id", cols)
    if entity == "product":
        merged = with_product_defaults(merged, base)
    return merged


def with_product_defaults(merged: DataFrame, base: DataFrame) -> DataFrame:
    """Declared defaults for product columns a change omits, on products it created."""
    known = base.select(F.col("id").alias("__known"), F.lit(True).alias("__was"))
    x = merged.join(known, merged["id"] == known["__known"], "left")
    new = F.col("__was").isNull()
    fields = {f.name: f.dataType for f in SOURCE_SCHEMAS["catalog_products"].fields}
    return x.select(*[
        F.when(new, F.coalesce(F.col(c), F.lit(PRODUCT_DEFAULTS[c]).cast(fields[c])))
         .otherwise(F.col(c)).alias(c) if c in PRODUCT_DEFAULTS else F.col(c)
        for c in merged.columns])


def apply_master_changes(tables: dict[str, DataFrame], master_changes: DataFrame) -> dict[str, DataFrame]:
    """All five reference tables after the master feed, keyed by source table name."""
    latest = master_latest(master_changes)
    return {ENTITY_TABLES[e]: apply_entity_changes(tables[ENTITY_TABLES[e]], latest, e)
            for e in ENTITY_TABLES}


def master_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The tracked columns of the five reference tables as one long table."""
    out = None
    for entity, table in ENTITY_TABLES.items():
        cols = ENTITY_COLUMNS[entity]
        t = tables[table].select(
            F.lit(entity).alias("entity"), F.col("id").alias("entity_id"),
            *[(F.col(c) if c in cols else F.lit(None)).cast(_master_type(c)).alias(c)
              for c in MASTER_VALUE_COLUMNS])
        out = t if out is None else out.unionByName(t)
    return out


def _master_type(c: str) -> str:
    return "decimal(19,4)" if c == "standard_cost" else "string"


def apply_feeds(src, fd):
    """A ``Sources`` bundle after all three feeds of a ``Feeds`` bundle."""
    master = apply_master_changes({t: src.table(t) for t in ENTITY_TABLES.values()},
                                  fd.master_changes)
    return src.with_tables(
        order_lines=apply_line_changes(src.order_lines, fd.line_changes),
        sales_orders=apply_order_changes(src.sales_orders, fd.order_changes),
        **master)
