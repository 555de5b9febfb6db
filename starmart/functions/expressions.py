"""Row-level expressions of the star: names, defaults, measures and lookups."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"
NONE_KEY = -1


def or_unknown(col: Column | str) -> Column:
    """Text with NULL replaced by 'Unknown'."""
    return F.coalesce(_col(col), F.lit(UNKNOWN))


def or_none_key(col: Column | str) -> Column:
    """A key with NULL replaced by -1, the 'none' key."""
    return F.coalesce(_col(col), F.lit(NONE_KEY).cast("bigint"))


def full_name(first: Column | str, last: Column | str) -> Column:
    """First name, one space, last name; NULL if either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def line_amount(quantity: Column | str, unit_price: Column | str,
                discount: Column | str) -> Column:
    """quantity x unit_price x (1 - discount), rounded half-up to 4 places.

    Computed in exact decimals over the whole range of the source columns:
    quantity x price keeps every digit (decimal(38,8)), the discount double is
    converted through its shortest decimal text with 12 places, and only the
    final product is rounded.  Any amount that fits the result is exact.
    """
    factor = (F.lit(1) - _col(discount).cast("decimal(13,12)")).cast("decimal(13,12)")
    gross = _col(quantity).cast("decimal(18,4)") * _col(unit_price).cast("decimal(19,4)")
    exact = gross.cast("decimal(24,8)") * factor
    return F.round(exact, 4).cast("decimal(19,4)")


def preparation_days(order_date: Column | str, shipped_date: Column | str) -> Column:
    """Calendar days from order to shipment, ignoring time of day; -1 if unknown."""
    return F.coalesce(F.datediff(_col(shipped_date), _col(order_date)), F.lit(-1)).cast("int")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
