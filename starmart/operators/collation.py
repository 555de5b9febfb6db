"""Comparing text the way a case- and accent-insensitive collation does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.expressions import or_unknown

# Unicode root collation at primary strength (case and accents ignored),
# with trailing blanks ignored; leading blanks still count.
LOOSE = "UNICODE_CI_AI_RTRIM"


def collated_locations(customers: DataFrame, collation: str = LOOSE) -> DataFrame:
    """Locations grouped by collated (city, state, country).

    Each group is spelled by its smallest member triple in binary (code
    point) order and counts its customers.  Spark groups collated strings by
    their collation key, with partial aggregation like any other grouping.
    """
    x = customers.select(or_unknown("city").alias("city"),
                         or_unknown("state_province").alias("state"),
                         or_unknown("country_region").alias("country"))
    keys = [F.collate(F.col(c), collation).alias(f"__k{i}")
            for i, c in enumerate(("city", "state", "country"))]
    grouped = x.groupBy(*keys).agg(F.min(F.struct("city", "state", "country")).alias("s"),
                                   F.count(F.lit(1)).alias("customers"))
    return grouped.select("s.city", "s.state", "s.country", "customers")
