"""Ranks within groups that may be very large.

A window partitioned by a group sorts each group in one task; a group holding
a third of all rows would then run alone.  Here the rows are numbered by one
range-partitioned sort over (group, order), which spreads a large group over
many tasks, and each row's rank is its position minus the group's first
position.  Ties share the position of their first member, as SQL ``rank()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.keys import assign_ids


def rank_within(df: DataFrame, group: list[str], order: list[Column], tie_key: list[str],
                unique: list[str], rank_col: str = "rank", dense_ties: bool = True) -> DataFrame:
    """Add ``rank_col``: 1 + rows of the same group ordered strictly before.

    ``order`` is the ranking order, ``tie_key`` the columns whose equality
    makes a tie, ``unique`` a key that breaks ties to make the numbering
    reproducible.  With ``dense_ties=False`` ties get distinct consecutive
    positions (``row_number``).
    """
    pos = "__position"
    numbered = assign_ids(df, [F.col(c) for c in group] + order + [F.col(c) for c in unique],
                          0, pos)
    first = numbered.groupBy(*group).agg(F.min(pos).alias("__first"))
    out = numbered.join(first, group)
    if dense_ties:
        tie_first = numbered.groupBy(*group, *tie_key).agg(F.min(pos).alias("__tie"))
        out = out.join(tie_first, group + tie_key)
        rank = F.col("__tie") - F.col("__first") + 1
    else:
        rank = F.col(pos) - F.col("__first") + 1
    return out.withColumn(rank_col, rank.cast("int")).drop(pos, "__first", "__tie")
