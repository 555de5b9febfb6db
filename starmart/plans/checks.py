"""Checks a staged star must pass before it is written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.dimensions import SPECS
from starmart.plans.parallel import run_all

FACT_KEYS = {"order_date": "dim_time", "client_local": "dim_local", "supplier": "dim_supplier",
             "shipper": "dim_shipper", "employee": "dim_employee", "product": "dim_product"}


class CheckFailed(RuntimeError):
    """A staged table broke a key, required-column or foreign-key rule."""

    def __init__(self, problems: list[str]):
        super().__init__("; ".join(problems))
        self.problems = problems


def fact_orphans(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(line_id, column_name, key_value) for fact keys matching no dimension row."""
    frames = []
    for col, table in FACT_KEYS.items():
        ids = dims[table].select(F.col("id").alias("__id"))
        frames.append(fact.join(ids, fact[col] == ids["__id"], "left_anti").select(
            "line_id", F.lit(col).alias("column_name"), F.col(col).cast("bigint").alias("key_value")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def dimension_problems(table: str, d: DataFrame) -> list[str]:
    spec = SPECS[table]
    row = d.agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids"),
                F.count_distinct(*spec.natural_key).alias("keys"),
                *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in d.columns]).first()
    problems = []
    if row["ids"] != row["n"]:
        problems.append(f"{table}: duplicate id")
    if not spec.versioned and row["keys"] != row["n"]:
        problems.append(f"{table}: duplicate natural key")
    for c in d.columns:
        if row[f"null_{c}"]:
            problems.append(f"{table}.{c}: {row[f'null_{c}']} NULL values")
    return problems


def _orphans(fact: DataFrame, ids: DataFrame, key: str) -> int:
    """How many facts have a key that ``ids`` lacks; only the distinct keys meet the dimension."""
    used = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return used.join(ids.select("id"), "id", "left_anti").agg(F.sum("n")).first()[0] or 0


def _fact_problems(fact: DataFrame, dims: dict[str, DataFrame]) -> list[str]:
    """NULL keys and keys without a dimension row."""
    required = [c for c in fact.columns if c != "line_amount"]  # unknown where a line has no price
    nulls = fact.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first()
    orphans = run_all({c: (lambda c=c, t=t: _orphans(fact, dims[t], c)) for c, t in FACT_KEYS.items()})
    return [f"fact_sales.{c}: {nulls[c]} NULL values" for c in required if nulls[c]] \
        + [f"fact_sales.{c}: {orphans[c]} keys without a dimension row" for c in FACT_KEYS if orphans[c]]


def star_violations(dims: dict[str, DataFrame], fact: DataFrame) -> list[str]:
    """Unique ids and natural keys per dimension, no NULLs, every fact key resolvable.

    One aggregation per table, run side by side.
    """
    tasks = {t: (lambda t=t: dimension_problems(t, dims[t])) for t in SPECS}
    tasks["fact_sales"] = lambda: _fact_problems(fact, dims)
    return [p for problems in run_all(tasks).values() for p in problems]
