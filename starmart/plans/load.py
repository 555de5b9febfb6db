"""Initial load: write the whole star from the sources.

Order of work: build and stage every table, check the staged tables, then
write dimensions, the fact (partitioned by order year) and the rejects.  A
failed check writes nothing.  A target that already holds rows is refused
unless replacement is asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import facts as FX
from starmart.plans import digests
from starmart.plans.checks import CheckFailed, dimension_problems, star_violations
from starmart.plans.parallel import run_all, step
from starmart.plans.staging import Stage
from starmart.plans.star import build_dimension
from starmart.plans.warehouse import COMPRESSION, FACT, REJECTS, Warehouse
from starmart.schemas import DIMENSIONS
from starmart.sources.tables import Sources


class TargetNotEmpty(RuntimeError):
    """The warehouse already holds rows and replacement was not asked for."""


def initial_load(wh: Warehouse, src: Sources, run_ts: dt.datetime,
                 replace: bool = False, collation: str | None = None, search: bool = True) -> DataFrame:
    """Load the star; returns (table_name, rows) for every written table.

    Every warehouse table is written by the load, so missing ones are created
    by it; the emptiness test runs only on tables that already exist.  Text
    is compared byte for byte unless a ``collation`` is named, which then
    groups locations (see ``local_members``).  Without ``search`` no digests of
    the source are kept, for callers who refresh the star by change feeds and so
    never have to search a whole source for changes.
    """
    tables = DIMENSIONS + (FACT, REJECTS)
    if not replace:
        with step("load: target emptiness"):
            empty = run_all({t: (lambda t=t: wh.is_empty(t)) for t in tables})
        full = [t for t in tables if not empty[t]]
        if full:
            raise TargetNotEmpty(f"warehouse tables already hold rows: {', '.join(full)}")
    with Stage(wh.spark, "load", compression=COMPRESSION) as stage:
        with step("load: dimensions"):
            dims = run_all({t: (lambda t=t: stage.put(t, build_dimension(t, src, run_ts,
                                                                         collation)))
                            for t in DIMENSIONS})
        with step("load: resolved lines with their keys"):
            resolved = stage.put("resolved_lines", FX.without_names(FX.resolved_lines(src, dims, collation)))
        # Both only choose and name columns of the staged lines, so they need no copy of their own.
        fact = FX.to_stored(FX.facts_of(resolved), dims, run_ts)
        rejects = FX.rejects_of(resolved).withColumn("last_update", F.lit(run_ts).cast("timestamp"))
        with step("load: checks"):
            problems = star_violations(dims, fact)
        if problems:
            raise CheckFailed(problems)
        digests.forget(wh)
        with step("load: write dimensions"):
            run_all({t: (lambda t=t: wh.write(t, dims[t])) for t in DIMENSIONS})
        with step("load: write fact and rejects"):
            writes = {FACT: lambda: wh.write(FACT, fact), REJECTS: lambda: wh.write(REJECTS, rejects)}
            if search:
                buckets = digests.bucket_count(fact.count())
                writes["digests"] = lambda: stage.put("digests", digests.source_digests(src, buckets, collation))
            run_all(writes)
        if search:
            digests.remember(wh, wh.spark.read.schema(digests.SCHEMA).parquet(stage.path("digests")))
        with step("load: count rows"):
            counts = run_all({t: (lambda t=t: wh.count(t)) for t in tables})
    return wh.spark.createDataFrame([(t, counts[t]) for t in tables],
                                    "table_name string, rows bigint")


def load_dimension_table(wh: Warehouse, table: str, src: Sources, run_ts: dt.datetime,
                         replace: bool = False) -> DataFrame:
    """Build, check and write one dimension; refuses a non-empty target unless replacing."""
    if not replace and not wh.is_empty(table):
        raise TargetNotEmpty(f"{table} already holds rows")
    with Stage(wh.spark, f"load-{table}") as stage:
        dim = stage.put(table, build_dimension(table, src, run_ts))
        problems = dimension_problems(table, dim)
        if problems:
            raise CheckFailed(problems)
        wh.write(table, dim)
    return wh.read(table)
