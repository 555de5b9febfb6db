"""What changed between two full extracts of a source that sends no change feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

#: Longer texts are compared by their SHA-256, so that they are not shuffled.
LONG_TEXT = 64


def _comparable(field: StructField) -> Column:
    col = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType):
        return F.when(F.length(col) > LONG_TEXT, F.sha2(col, 256)).otherwise(col)
    return col


def table_differences(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """(key, action, changed_columns) for every key whose row differs.

    ``action`` is ``insert``, ``delete`` or ``update``; ``changed_columns`` names
    an update's differing columns in ascending order.  Both tables have the
    same columns and each key once.  Text is compared byte for byte; NULL
    equals NULL, and NaN equals NaN.
    """
    fields = sorted((f for f in old.schema.fields if f.name != key), key=lambda f: f.name)

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(key, F.struct(F.lit(True).alias("here"),
                                          *(_comparable(f).alias(f"c{i}") for i, f in enumerate(fields))).alias(name))

    names = F.array_compact(F.array(*(F.when(~F.col(f"old.c{i}").eqNullSafe(F.col(f"new.c{i}")), F.lit(f.name))
                                      for i, f in enumerate(fields))))
    action = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return side(old, "old").join(side(new, "new"), key, "full") \
        .select(key, action.alias("action"), F.when(action == "update", names).alias("changed_columns")) \
        .where("action <> 'update' or size(changed_columns) > 0")


def extract_differences(old: dict[str, DataFrame], new: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """The differences of all tables of two extracts, with their table_name."""
    return reduce(DataFrame.unionByName, (
        table_differences(old[t], new[t], key).select(F.lit(t).alias("table_name"), key, "action", "changed_columns")
        for t in old))
