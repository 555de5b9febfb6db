"""Incremental refresh: bring a loaded star up to date with a changed source.

Steps, all computed and staged before anything is written:

1. stage the changed source tables once (every later step reads them);
2. append new versions to the four tracked dimensions and new members to
   location and time;
3. re-key stored facts to the newest versions;
4. find the fact rows the refresh can change (rebuilt lines, and facts of
   superseded versions) and their order years; rebuild only those years:
   upsert facts by line id, keep lines that left the source, remove lines
   that became rejects;
5. check keys, required columns and foreign keys.

Then dimensions get their new rows appended, and only the fact partitions
(order years) holding a changed row are rewritten.  A write that fails is
finished from its staged rows by the next refresh.  Years no change can
reach are neither read beyond the touched-row search nor staged.  A failed check changes
no table.  Running it again with an unchanged source changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.operators.joins import joined_where_they_lie
from starmart.operators.rekey import FACT_KEY, rekey_all
from starmart.plans import digests
from starmart.plans.digests import STAR_COLUMNS
from starmart.plans.checks import CheckFailed, dimension_problems, star_violations
from starmart.plans.parallel import run_all, step
from starmart.plans.staging import Stage
from starmart.plans.star import (left_lines, matched_lines, rebuild_fact, refresh_dimension, refresh_fact, refresh_rejects,
                                 touched_lines)
from starmart.plans.warehouse import COMPRESSION, FACT, REJECTS, RUN_LOG, Warehouse
from starmart.schemas import DIMENSIONS, SOURCE_TABLES
from starmart.sources.tables import Sources

LOG_SCHEMA = "run_at timestamp, table_name string, appended bigint, updated bigint, removed bigint"


def _stage_sources(stage: Stage, src: Sources, once: tuple[str, ...] = ()) -> Sources:
    """The source tables, staged with the columns that the star reads; those that are read ``once`` only are not copied."""
    tables = run_all({t: (lambda t=t: stage.put(f"source_{t}", src.table(t).select(*STAR_COLUMNS[t])))
                      for t in SOURCE_TABLES if t not in once})
    return src.with_tables(**tables)


def incremental_refresh(wh: Warehouse, new_src: Sources, run_ts: dt.datetime,
                        compare: str = "latest", scoped: bool = False,
                        collation: str | None = None, changes_path: str | None = None,
                        search: bool = True) -> DataFrame:
    """Refresh the star; returns (table_name, rows_before, rows_after).

    At ``changes_path``, if named, the facts that the refresh changes are
    written as they were before, each with its kind of change.

    With ``scoped=True``, ``new_src`` may hold the order lines and orders of
    only some orders (a scope that covers every order a change can affect, as
    the streaming refresh builds it): the facts and rejects of other orders
    stay as stored, re-keyed to the newest dimension versions, and only the
    order years holding a touched row are rebuilt.  A whole new source is
    compared with the digests that the warehouse keeps of the last one: if
    nothing changed, no table is read or written, and otherwise only the orders
    that a change can affect are rebuilt.  Without ``search`` all orders are, for
    callers who know that most of them changed.  Reference tables (customers,
    products, suppliers, carriers, staff, purchase orders) are always whole.
    Missing warehouse tables are created empty first, so refreshing an empty
    warehouse loads it.
    """
    tables = DIMENSIONS + (FACT,)
    if scoped or changes_path or not search:
        digests.forget(wh)
        return _refresh(wh, new_src, run_ts, compare, scoped, collation, changes_path)
    if not all(wh.exists(t) for t in tables):
        digests.forget(wh)
    wh.create_missing()
    wh.finish_writes()
    known = digests.stored_digests(wh, collation)
    buckets = known.first()["buckets"] if known is not None else digests.bucket_count(wh.count(FACT))
    with Stage(wh.spark, "digests", compression=COMPRESSION) as stage:
        with step("refresh: stage changed sources"):
            new_src = _stage_sources(stage, new_src)
        with step("refresh: compare digests of the source"):
            now = stage.put("now", digests.source_digests(new_src, buckets, collation))
            changed = None if known is None else stage.put("changed", digests.changed_buckets(known, now))
            found = -1 if changed is None else changed.count()
        if found == 0:
            rows = run_all({t: (lambda t=t: wh.count(t)) for t in tables})
            _log(wh, run_ts, [(t, 0, 0, 0) for t in tables])
            return _summary(wh, rows, rows)
        if changed is not None:
            orders = changed.where(F.col("table_name").isin("order_lines", "sales_orders")).select("bucket").distinct().count()
            scoped = orders <= digests.MOST * buckets
        digests.forget(wh)
        src = digests.sources_to_rebuild(new_src, changed, buckets) if scoped else new_src
        summary = _refresh(wh, src, run_ts, compare, scoped, collation, None, not scoped)
        digests.remember(wh, now)
    return summary


def _superseded(stage: Stage, dims: dict[str, DataFrame], specs) -> dict[str, DataFrame]:
    """The ids that a newer version of their member took over, with the newest one, stored by dimension."""
    return run_all({s.table: (lambda s=s: stage.put(f"superseded_{s.table}", D.newest_id_map(dims[s.table], s)))
                    for s in specs})


def _log(wh: Warehouse, run_ts: dt.datetime, counts: list[tuple]) -> None:
    wh.spark.createDataFrame([(run_ts, *c) for c in counts], LOG_SCHEMA).write.mode("append").parquet(wh.path(RUN_LOG))


def _summary(wh: Warehouse, before: dict[str, int], after: dict[str, int]) -> DataFrame:
    return wh.spark.createDataFrame([(t, before[t], after[t]) for t in before],
                                    "table_name string, rows_before bigint, rows_after bigint")


def _refresh(wh: Warehouse, new_src: Sources, run_ts: dt.datetime, compare: str, scoped: bool,
             collation: str | None, changes_path: str | None, staged: bool = False) -> DataFrame:
    spark, tables = wh.spark, DIMENSIONS + (FACT,)
    wh.create_missing()
    wh.finish_writes()
    with step("refresh: count rows before"):
        before = run_all({t: (lambda t=t: wh.count(t)) for t in tables})
    with Stage(spark, "refresh", compression=COMPRESSION) as stage:
        with step("refresh: stage changed sources"):
            src = new_src if staged else _stage_sources(stage, new_src, once=("order_lines",))
        stored = {t: wh.read(t) for t in DIMENSIONS}
        with step("refresh: dimensions"):
            dims = run_all({t: (lambda t=t: stage.put(t, refresh_dimension(
                t, stored[t], src, run_ts, compare, collation))) for t in DIMENSIONS})
        with step("refresh: resolved lines with their keys"):
            moved = _superseded(stage, dims, D.VERSIONED)
            stored_fact, stored_rejects = wh.read(FACT), wh.read(REJECTS)
            resolved = FX.without_names(FX.resolved_lines(src, dims, collation))
            if not scoped:
                resolved = matched_lines(stored_fact, dims, resolved, run_ts, moved)
            with joined_where_they_lie(spark):
                resolved = stage.put("resolved_lines", resolved)

        if scoped:
            with step("refresh: touched fact years"):
                touched = stage.put("touched_lines", touched_lines(stored_fact, resolved, moved))
                years = sorted(r[0] for r in touched.select("order_year").distinct().collect()
                               if r[0] is not None)
            # Only the order years holding a touched row are rebuilt, diffed and rewritten.
            stored_years = stored_fact.where(F.col("order_year").isin(years))
            fact = refresh_fact(stored_years, dims, resolved, run_ts, moved)
        else:
            stored_years, left = stored_fact, stage.put("left_lines", left_lines(resolved))
            fact = rebuild_fact(stored_fact, dims, resolved, left, run_ts, moved)
            resolved = resolved.where("rebuilt")
        with step("refresh: fact and rejects"):
            put = run_all({
                "fact": lambda: stage.put(FACT, fact),
                "rejects": lambda: stage.put(REJECTS, refresh_rejects(stored_rejects, resolved,
                                                                      run_ts))})
        # Removed lines are staged without an order year, so that no year gets them back.
        kept = put["fact"].where("not kind <=> 'removed'").select(*stored_fact.columns)
        changed = put["fact"].where("kind is not null")
        with step("refresh: changed lines"):
            summary = changed.groupBy("kind", "old_year", F.col("order_year").alias("new_year")) \
                .agg(F.count(F.lit(1)).alias("n")).collect()
        with step("refresh: checks"):
            problems = star_violations(dims, kept)
        if problems:
            raise CheckFailed(problems)
        if changes_path:
            changed.select("line_id", "kind").join(stored_years, "line_id", "left").write.parquet(changes_path)

        def append_new(t: str) -> int:
            last = stored[t].agg(F.max("id")).first()[0]  # new rows are numbered after all stored ones
            added = stage.put(f"added_{t}", dims[t] if last is None else dims[t].where(F.col("id") > last))
            n = added.count()
            if n:
                wh.write(t, added, mode="append")
            return n

        with step("refresh: append dimension rows"):
            appended = run_all({t: (lambda t=t: append_new(t)) for t in DIMENSIONS})

        with step("refresh: rewrite changed fact years"):
            changed_years = sorted({y for r in summary for y in (r["old_year"], r["new_year"])
                                    if y is not None})
            if changed_years:
                stage.keep = True  # until the write has ended, its rows must outlive a failure
                wh.replace(FACT, stage.path(FACT), changed_years)
        kinds = {}
        for r in summary:
            kinds[r["kind"]] = kinds.get(r["kind"], 0) + r["n"]
        log = [(t, appended[t], 0, 0) for t in DIMENSIONS]
        log.append((FACT, kinds.get("appended", 0), kinds.get("updated", 0),
                    kinds.get("removed", 0)))
        with step("refresh: rejects and run log"):
            rejects = put["rejects"]
            new = rejects.where(F.col("last_update") == F.lit(run_ts).cast("timestamp"))
            if rejects.count() != stored_rejects.count() or not new.isEmpty():
                stage.keep = True
                wh.replace(REJECTS, stage.path(REJECTS))
            stage.keep = False
            _log(wh, run_ts, log)

    after = {t: before[t] + (appended[t] if t in appended else 0) for t in DIMENSIONS}
    after[FACT] = before[FACT] + kinds.get("appended", 0) - kinds.get("removed", 0)
    return _summary(wh, before, after)


def last_run_log(wh: Warehouse) -> DataFrame:
    """The log rows of the most recent refresh."""
    log = wh.spark.read.parquet(wh.path(RUN_LOG))
    latest = log.agg(F.max("run_at").alias("run_at"))
    return log.join(latest, "run_at").select("table_name", "appended", "updated", "removed")


def refresh_dimension_table(wh: Warehouse, table: str, new_src: Sources, run_ts: dt.datetime,
                            compare: str = "latest") -> int:
    """Append new versions or members of one dimension; returns how many rows were appended."""
    digests.forget(wh)
    with Stage(wh.spark, f"refresh-{table}") as stage:
        stored = wh.read(table)
        refreshed = stage.put(table, refresh_dimension(table, stored, new_src, run_ts, compare))
        problems = dimension_problems(table, refreshed)
        if problems:
            raise CheckFailed(problems)
        added = stage.put("added", refreshed.join(stored.select("id"), "id", "left_anti"))
        n = added.count()
        if n:
            wh.write(table, added, mode="append")
    return n


def rekey_fact_table(wh: Warehouse, tables: tuple[str, ...]) -> int:
    """Point stored facts at the newest versions of the given dimensions.

    Only the order-year partitions holding a re-keyed row are rewritten;
    returns the number of re-keyed facts.
    """
    digests.forget(wh)
    wh.finish_writes()
    with Stage(wh.spark, "rekey", compression=COMPRESSION) as stage:
        specs = [D.SPECS[t] for t in tables]
        dims = {t: wh.read(t) for t in tables}
        keys = [FACT_KEY[t] for t in tables]
        before = wh.read(FACT).withColumn("was", F.struct(*keys))
        fact = stage.put(FACT, rekey_all(before, dims, specs, _superseded(stage, dims, specs))
                         .withColumn("rekeyed", ~F.col("was").eqNullSafe(F.struct(*keys))).drop("was"))
        changed = {r["order_year"]: r["count"] for r in fact.where("rekeyed").groupBy("order_year").count().collect()}
        if changed:
            stage.keep = True
            wh.replace(FACT, stage.path(FACT), list(changed))
            stage.keep = False
        return sum(changed.values())
