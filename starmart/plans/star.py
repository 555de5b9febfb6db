"""The star as DataFrames: building it from sources and bringing it up to date.

These functions compute tables without writing them; ``load`` and
``refresh`` stage, check and write their results.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.operators.joins import lookup
from starmart.operators.rekey import FACT_KEY, rekey_all
from starmart.plans.parallel import run_all
from starmart.sources.tables import Sources


def build_dimension(table: str, src: Sources, run_ts: dt.datetime,
                    collation: str | None = None) -> DataFrame:
    """One dimension loaded from the sources, with ids and its unknown row."""
    spec = D.SPECS[table]
    return D.load_dimension(spec, D.members(spec, src, collation), run_ts)


def build_dimensions(src: Sources, run_ts: dt.datetime) -> dict[str, DataFrame]:
    """The six dimensions loaded from the sources (built side by side)."""
    return run_all({t: (lambda t=t: build_dimension(t, src, run_ts)) for t in D.SPECS})


def refresh_dimension(table: str, stored: DataFrame, src: Sources, run_ts: dt.datetime,
                      compare: str = "latest", collation: str | None = None) -> DataFrame:
    spec = D.SPECS[table]
    return D.refresh_dimension(spec, stored, D.members(spec, src, collation), run_ts, compare,
                               collation)


def refresh_dimensions(stored: dict[str, DataFrame], src: Sources, run_ts: dt.datetime,
                       compare: str = "latest") -> dict[str, DataFrame]:
    """Every dimension after appending new members and versions from ``src``."""
    return run_all({t: (lambda t=t: refresh_dimension(t, stored[t], src, run_ts, compare))
                    for t in D.SPECS})


FACT_VALUE_COLUMNS = ["order_id", "total_price", "quantity", "line_amount", "preparation_time",
                      "order_date", "client_local", "supplier", "shipper", "employee", "product",
                      "order_year"]


def refresh_fact(stored_fact: DataFrame, dims: dict[str, DataFrame], resolved: DataFrame,
                 run_ts: dt.datetime, moved: dict[str, DataFrame] | None = None) -> DataFrame:
    """Upsert facts by line id against the refreshed dimensions; every row says what became of it.

    ``resolved`` holds the lines to rebuild: every line of the new source, or
    only the lines of the orders a change can affect.  Then:

    * stored facts are re-keyed to the newest dimension versions;
    * every rebuilt line the load would keep gets the values it computes now;
      an unchanged line keeps its stored row and stamp;
    * a rebuilt line that is now rejected loses its stored fact;
    * every other stored fact stays as stored (re-keyed): lines that left the
      source, and lines outside the rebuilt orders.

    Besides the fact's columns there are ``kind`` ('appended', 'updated' for new
    values or keys, 'removed', or NULL) and ``old_year``.  A removed line has
    only these and its line id.  All of it takes one join by line id.
    """
    names = [c for c in stored_fact.columns if c != "line_id"]
    keys = F.struct(*FACT_KEY.values())
    # Each side is shuffled whole, so it carries every value once, and none that the other columns give.
    old = rekey_all(stored_fact.withColumn("was", keys), dims, D.VERSIONED, moved) \
        .select("line_id", *[F.col(c).alias(f"old_{c}") for c in names], (~F.col("was").eqNullSafe(keys)).alias("rekeyed"))
    new = FX.to_stored(resolved, dims, run_ts, keep=("reason",)) \
        .select("line_id", *[F.col(c).alias(f"new_{c}") for c in FACT_VALUE_COLUMNS],
                F.col("reason").isNotNull().alias("rejected"))
    stored, rebuilt = F.col("rekeyed").isNotNull(), F.col("rejected").isNotNull()

    def values(side: str) -> Column:
        return F.struct(*[F.col(f"{side}_{c}").alias(c) for c in FACT_VALUE_COLUMNS])

    differs = F.col("differs")
    kind = F.when(F.col("rejected"), "removed").when(~stored, "appended").when(F.col("rekeyed") | differs, "updated")
    fresh = {"id": F.col("line_id"), "last_update": F.lit(run_ts).cast("timestamp")} \
        | {c: F.col(f"new_{c}") for c in FACT_VALUE_COLUMNS}
    row = {c: F.when(F.col("rejected"), F.lit(None)).when(differs, fresh[c]).otherwise(F.col(f"old_{c}")).alias(c) for c in names}
    return old.join(new, "line_id", "full_outer").where(stored | ~F.col("rejected")) \
        .withColumn("differs", rebuilt & ~(stored & values("new").eqNullSafe(values("old")))) \
        .select(*[row.get(c, c) for c in stored_fact.columns], kind.alias("kind"), F.col("old_order_year").alias("old_year"))


def matched_lines(stored_fact: DataFrame, dims: dict[str, DataFrame], resolved: DataFrame, run_ts: dt.datetime,
                  moved: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every line of a whole source as it would be stored, beside what is known of its stored fact.

    ``resolved`` lies by order after it was computed, and most lines stay in
    their order.  So only the stored facts are moved to it, and of them no more
    than a 64-bit digest of the values, the year and the stamp.  Stored facts
    without such a line are rows of their own, where ``rebuilt`` is false.
    ``joined_where_they_lie`` must hold when the result is computed.
    """
    keys = F.struct(*FACT_KEY.values())
    types = {f.name: f.dataType for f in stored_fact.schema}

    def digest() -> Column:
        values = [F.col(c).cast(types[c]) for c in FACT_VALUE_COLUMNS]
        return F.xxhash64(*values, *[v.isNull() for v in values])  # it passes over NULLs

    old = rekey_all(stored_fact.withColumn("was", keys), dims, D.VERSIONED, moved) \
        .select(F.col("line_id").alias("old_line"), F.col("order_id").alias("old_order"), digest().alias("old_digest"),
                F.col("last_update").alias("old_update"), F.col("order_year").alias("old_year"),
                (~F.col("was").eqNullSafe(keys)).alias("rekeyed"))
    new = FX.to_stored(resolved, dims, run_ts, keep=("reason",)).withColumn("digest", digest())
    return new.join(old, (F.col("order_id") == F.col("old_order")) & (F.col("line_id") == F.col("old_line")), "full_outer") \
        .select(F.coalesce("line_id", "old_line").alias("line_id"), F.col("line_id").isNotNull().alias("rebuilt"),
                *FACT_VALUE_COLUMNS, "reason",
                (F.col("digest") == F.col("old_digest")).alias("same"), "old_update", "old_year", "rekeyed")


def left_lines(matched: DataFrame) -> DataFrame:
    """(line_id) of the stored facts whose line is no longer in the source, under any order."""
    found = matched.where(F.col("rebuilt") & F.col("rekeyed").isNull()).select("line_id")
    return matched.where(~F.col("rebuilt")).select("line_id").join(found, "line_id", "left_anti")


def rebuild_fact(stored_fact: DataFrame, dims: dict[str, DataFrame], matched: DataFrame, left: DataFrame,
                 run_ts: dt.datetime, moved: dict[str, DataFrame] | None = None) -> DataFrame:
    """What ``refresh_fact`` gives for a whole source, from its stored ``matched_lines`` and ``left_lines``.

    Only lines that are new or changed their order are joined by line id.
    """
    known, keys = ["old_year", "rekeyed"], F.struct(*FACT_KEY.values())
    elsewhere = matched.where(~F.col("rebuilt")).select("line_id", *known)
    lines, stored, rejected = matched.where("rebuilt"), F.col("rekeyed").isNotNull(), F.col("reason").isNotNull()
    lines = lines.where(stored).unionByName(lines.where(~stored).drop(*known).join(elsewhere, "line_id", "left"))
    same = F.coalesce("same", F.lit(False))
    kind = F.when(rejected, "removed").when(~stored, "appended").when(F.col("rekeyed") | ~same, "updated")
    stamp = F.when(same, F.col("old_update")).otherwise(F.lit(run_ts).cast("timestamp"))
    given = {"id": F.col("line_id"), "last_update": stamp}
    row = {c: F.when(~rejected, given.get(c, F.col(c))).alias(c) for c in (*given, *FACT_VALUE_COLUMNS)}
    rebuilt = lines.where(stored | ~rejected) \
        .select(*[row.get(c, c) for c in stored_fact.columns], kind.alias("kind"), "old_year")
    kept = rekey_all(stored_fact.join(lookup(left), "line_id", "left_semi").withColumn("was", keys), dims, D.VERSIONED, moved) \
        .select(*stored_fact.columns, F.when(~F.col("was").eqNullSafe(keys), "updated").alias("kind"),
                F.col("order_year").alias("old_year"))
    return rebuilt.unionByName(kept)


def touched_lines(stored_fact: DataFrame, resolved: DataFrame, moved: dict[str, DataFrame]) -> DataFrame:
    """(line_id, order_year) of every fact row a refresh can change.

    That is a stored fact pointing at a superseded dimension version (it will
    be re-keyed), the stored row of a rebuilt line (its old year), and the
    new fact of a rebuilt line (its new year).  ``moved`` holds the stored map of
    superseded ids of each versioned dimension; like the rebuilt lines these are
    usually small, so Spark can broadcast them and find these rows without
    shuffling the stored fact.
    """
    keys = stored_fact.select("line_id", "order_year", *FACT_KEY.values())
    superseded = None
    for spec in D.VERSIONED:
        col = FACT_KEY[spec.table]
        old_ids = moved[spec.table].select(F.col("id").alias(f"__old_{col}"))
        keys = keys.join(old_ids.withColumn(f"__hit_{col}", F.lit(True)),
                         keys[col] == old_ids[f"__old_{col}"], "left")
        hit = F.col(f"__hit_{col}").isNotNull()
        superseded = hit if superseded is None else superseded | hit
    rebuilt = resolved.select("line_id")
    return (keys.where(superseded).select("line_id", "order_year")
            .unionByName(stored_fact.join(rebuilt, "line_id", "left_semi")
                         .select("line_id", "order_year"))
            .unionByName(FX.facts_of(resolved).select("line_id", "order_year")))


def refresh_rejects(stored_rejects: DataFrame, resolved: DataFrame,
                    run_ts: dt.datetime) -> DataFrame:
    """Rejects of the rebuilt lines, plus stored rejects of lines not rebuilt.

    A line rejected for the same reason as before keeps its time stamp.
    """
    known = stored_rejects.select("line_id", F.col("order_id").alias("__order"),
                                  F.col("reason").alias("__reason"), F.col("last_update").alias("__at"))
    same = F.col("order_id").eqNullSafe(F.col("__order")) & F.col("reason").eqNullSafe(F.col("__reason"))
    new = FX.rejects_of(resolved).join(known, "line_id", "left") \
        .withColumn("last_update", F.when(same & F.col("__at").isNotNull(), F.col("__at"))
                    .otherwise(F.lit(run_ts).cast("timestamp"))).drop("__order", "__reason", "__at")
    kept = stored_rejects.join(resolved.select("line_id"), "line_id", "left_anti")
    return new.unionByName(kept.select(*new.columns))
