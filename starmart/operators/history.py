"""Values as they were at an earlier time, and why reported sums changed since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(instants: DataFrame, changes: DataFrame, key: str, at: str, values: list[str],
          order: str = "change_seq") -> DataFrame:
    """Each distinct (key, at) of ``instants`` with ``state``: the values in force then.

    ``changes`` holds the same key and time columns, ``values`` and a unique
    ``order``.  Of the changes up to and at an instant the one with the highest
    ``order`` counts, also when it came late; ``state`` is NULL before the
    first.  Days are worked on one by one, each starting from what the days
    before left, so a key with very many instants is spread over many tasks.
    """
    day = F.to_date(at).alias("__day")
    none = F.lit(None)
    known = changes.select(key, at, day, F.struct(order, *values).alias("__state"), F.lit(False).alias("__asked"))
    asked = instants.select(key, at).distinct() \
        .select(key, at, day, none.cast(known.schema["__state"].dataType).alias("__state"), F.lit(True).alias("__asked"))
    rows = known.unionByName(asked)
    before = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    start = rows.groupBy(key, "__day").agg(F.max("__state").alias("__state")) \
        .select(key, F.col("__day").cast(instants.schema[at].dataType).alias(at), "__day",
                F.max("__state").over(before).alias("__state"), F.lit(False).alias("__asked")) \
        .where("__state is not null")
    so_far = Window.partitionBy(key, "__day").orderBy(at, "__asked") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.unionByName(start).withColumn("state", F.max("__state").over(so_far)).where("__asked") \
        .select(key, at, "state")


def by_category_as_ordered(facts: DataFrame, products: DataFrame, master_changes: DataFrame) -> DataFrame:
    """Lines, quantity, revenue and margin per category, with each product's category and cost at order time.

    ``products`` holds what was true before the first change.  A product not
    known by then is in the category ``Unknown``; without a cost (NULL or 0) a
    fact has no margin.
    """
    changes = master_changes.where("entity = 'product' and op = 'upsert'").dropDuplicates(["change_seq"]) \
        .select(F.col("entity_id").alias("product_id"),
                F.col("changed_at").cast(facts.schema["order_date"].dataType).alias("order_date"),
                "change_seq", "category", "standard_cost")
    # products without changes need no look into the past
    changed = changes.select("product_id").distinct()
    then = as_of(facts.join(changed, "product_id", "left_semi"), changes, "product_id", "order_date",
                 ["category", "standard_cost"]).where("state is not null")
    first = products.select(F.col("id").alias("product_id"), F.struct("category", "standard_cost").alias("first"))
    x = facts.select("product_id", "order_date", "quantity", "line_amount") \
        .join(then, ["product_id", "order_date"], "left").join(first, "product_id", "left")

    def value(name: str):
        return F.when(F.col("state").isNotNull(), F.col(f"state.{name}")).otherwise(F.col(f"first.{name}"))

    cost = F.when(F.col("cost") != 0, F.round(F.col("quantity") * F.col("cost"), 4).cast("decimal(19,4)"))
    return x.select(F.coalesce(value("category"), F.lit("Unknown")).alias("category_name"),
                    value("standard_cost").alias("cost"), "quantity", "line_amount") \
        .groupBy("category_name").agg(
            F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("decimal(28,4)").alias("quantity"),
            F.sum("line_amount").cast("decimal(29,4)").alias("revenue"),
            F.sum(F.col("line_amount") - cost).cast("decimal(30,4)").alias("margin"))


RESTATED = ("revenue_before", "added", "removed", "moved_in", "moved_out", "changed", "revenue_after")


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per category, how its revenue came from ``before`` to ``after``.

    Both hold one row per fact: line_id, category_name and line_amount, whose
    NULL counts as 0.  In every row revenue_before + added - removed + moved_in
    - moved_out + changed = revenue_after.
    """
    def side(facts: DataFrame, name: str) -> DataFrame:
        amount = F.coalesce("line_amount", F.lit(0).cast("decimal(19,4)"))
        return facts.select("line_id", F.struct("category_name", amount.alias("amount")).alias(name))

    old, new = F.col("old.amount"), F.col("new.amount")
    is_new, is_gone = F.col("old").isNull(), F.col("new").isNull()
    stays = F.col("old.category_name") == F.col("new.category_name")
    moves = ~stays

    def part(category: str, **amounts: Column) -> Column:
        return F.struct(F.col(category).alias("category_name"),
                        *(amounts.get(c, F.lit(None)).cast("decimal(20,4)").alias(c) for c in RESTATED))

    out = part("old.category_name", revenue_before=old, removed=F.when(is_gone, old), moved_out=F.when(moves, old),
               changed=F.when(stays, new - old))
    into = part("new.category_name", revenue_after=new, added=F.when(is_new, new), moved_in=F.when(moves, new))
    return side(before, "old").join(side(after, "new"), "line_id", "full") \
        .select(F.explode(F.array(out, into)).alias("p")).select("p.*").where("category_name is not null") \
        .groupBy("category_name") \
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("decimal(29,4)").alias(c) for c in RESTATED))
