"""The six dimensions: what each holds, how it is loaded and refreshed.

Four dimensions are versioned (supplier, shipper, employee, product): a change
of a tracked column appends a new row with a higher id, and facts follow the
newest one.  Location and time are members that are only ever added.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_parts
from starmart.functions.expressions import full_name, or_unknown
from starmart.operators.keys import assign_ids, max_id, with_unknown_member
from starmart.schemas import MONEY, WAREHOUSE_SCHEMAS


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension is keyed and tracked."""

    table: str                      # warehouse table name
    natural_key: tuple[str, ...]    # columns naming the real-world member
    attributes: tuple[str, ...]     # tracked columns (compared on refresh)
    versioned: bool                 # True: changes append versions
    unknown_member: bool            # True: carries the id -1 'Unknown' row
    entity: str                     # short name used in reports and logs

    @property
    def columns(self) -> list[str]:
        return [f.name for f in WAREHOUSE_SCHEMAS[self.table].fields]

    @property
    def text_attributes(self) -> list[str]:
        schema = WAREHOUSE_SCHEMAS[self.table]
        return [c for c in self.attributes if schema[c].dataType.typeName() == "string"]


SHIPPER = DimensionSpec("dim_shipper", ("id_sh",), ("company",), True, True, "shipper")
SUPPLIER = DimensionSpec("dim_supplier", ("id_su",), ("company",), True, True, "supplier")
EMPLOYEE = DimensionSpec("dim_employee", ("id_e",), ("name", "company"), True, True, "employee")
PRODUCT = DimensionSpec("dim_product", ("id_p",), ("standard_cost", "category_name"), True,
                        False, "product")
LOCAL = DimensionSpec("dim_local", ("city", "state", "country"), (), False, False, "local")
TIME = DimensionSpec("dim_time", ("date",),
                     ("day", "month", "year", "week", "quarter", "weekday"), False, False, "time")

SPECS = {s.table: s for s in (SHIPPER, SUPPLIER, EMPLOYEE, PRODUCT, LOCAL, TIME)}
VERSIONED = (SUPPLIER, SHIPPER, EMPLOYEE, PRODUCT)


# Member rows (natural key + attributes) from the source tables ---------------

def shipper_members(carriers: DataFrame) -> DataFrame:
    return carriers.select(F.col("id").alias("id_sh"), or_unknown("company").alias("company"))


def supplier_members(providers: DataFrame) -> DataFrame:
    return providers.select(F.col("id").alias("id_su"), or_unknown("company").alias("company"))


def employee_members(staff: DataFrame) -> DataFrame:
    return staff.select(F.col("id").alias("id_e"),
                        or_unknown(full_name("first_name", "last_name")).alias("name"),
                        or_unknown("company").alias("company"))


def product_members(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("id").alias("id_p"),
        F.coalesce(F.col("standard_cost"), F.lit(0).cast(MONEY)).cast(MONEY).alias("standard_cost"),
        or_unknown("category").alias("category_name"))


LOCAL_PARTS = ("city", "state", "country")


def local_members(customers: DataFrame, collation: str | None = None) -> DataFrame:
    """Distinct (city, state, country) of all customers.

    Comparison is binary unless a ``collation`` is named (for example
    ``UNICODE_CI_AI_RTRIM``); then triples equal under it are one member,
    spelled by its smallest triple in binary order.
    """
    rows = customers.select(or_unknown("city").alias("city"),
                            or_unknown("state_province").alias("state"),
                            or_unknown("country_region").alias("country"))
    if collation is None:
        return rows.distinct()
    keys = [F.collate(F.col(c), collation).alias(f"__k_{c}") for c in LOCAL_PARTS]
    return rows.groupBy(*keys).agg(F.min(F.struct(*LOCAL_PARTS)).alias("s")).select("s.*")


def same_location(left: DataFrame, right: DataFrame, right_prefix: str,
                  collation: str | None) -> Column:
    """Join condition: a location triple of ``left`` equals one of ``right``."""
    cond = None
    for c in LOCAL_PARTS:
        lc, rc = left[c], right[f"{right_prefix}{c}"]
        if collation is not None:
            lc, rc = F.collate(lc, collation), F.collate(rc, collation)
        cond = (lc == rc) if cond is None else cond & (lc == rc)
    return cond


def time_members(orders: DataFrame) -> DataFrame:
    """Distinct non-null order datetimes with their calendar parts."""
    dates = orders.select(F.col("order_date").alias("date")).where(F.col("date").isNotNull())
    return dates.distinct().select("date", *calendar_parts(F.col("date")))


def members(spec: DimensionSpec, sources, collation: str | None = None) -> DataFrame:
    """Member rows of ``spec`` from a ``Sources`` bundle (``collation`` applies to locations)."""
    if spec is SHIPPER:
        return shipper_members(sources.carriers)
    if spec is SUPPLIER:
        return supplier_members(sources.providers)
    if spec is EMPLOYEE:
        return employee_members(sources.staff)
    if spec is PRODUCT:
        return product_members(sources.catalog_products)
    if spec is LOCAL:
        return local_members(sources.customer_accounts, collation)
    return time_members(sources.sales_orders)


# Load and refresh ------------------------------------------------------------

def _stamp(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp")


def add_ids(spec: DimensionSpec, rows: DataFrame, run_ts: dt.datetime, start_after: int = 0,
            order_by: list | None = None) -> DataFrame:
    """Give member rows ids above ``start_after`` and the run's stamp."""
    keyed = assign_ids(rows, order_by or list(spec.natural_key), start_after)
    return keyed.withColumn("last_update", _stamp(run_ts)).select(*spec.columns)


def load_dimension(spec: DimensionSpec, rows: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """A freshly loaded dimension: one row per member, plus the unknown row if any."""
    dim = add_ids(spec, rows, run_ts)
    if spec.unknown_member:
        dim = with_unknown_member(dim, spec.natural_key[0], spec.text_attributes)
    return dim


def latest_versions(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The newest (highest id) row of every natural key."""
    others = [c for c in spec.columns if c not in spec.natural_key]
    newest = F.max_by(F.struct(*others), F.col("id")).alias("v")
    return dim.groupBy(*spec.natural_key).agg(newest).select(*spec.natural_key, "v.*") \
        .select(*spec.columns)


def _same(cols: list[str]):
    return [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in cols]


def changed_members(spec: DimensionSpec, stored: DataFrame, rows: DataFrame,
                    compare: str = "latest", collation: str | None = None) -> DataFrame:
    """Member rows that are new or differ from what is stored.

    ``compare="latest"`` compares with each key's newest version, so a value
    that returns to an older one (A -> B -> A) appends again.
    ``compare="history"`` compares with every stored version.
    Location and time only add unseen members.
    """
    if spec is LOCAL and collation is not None:
        known = stored.select(*[F.col(c).alias(f"__s_{c}") for c in LOCAL_PARTS])
        return rows.join(known, same_location(rows, known, "__s_", collation), "left_anti")
    if not spec.versioned:
        return rows.join(stored.select(*spec.natural_key), list(spec.natural_key), "left_anti")
    target = latest_versions(stored, spec) if compare == "latest" else stored
    cols = list(spec.natural_key) + list(spec.attributes)
    cond = _same(cols)
    match = cond[0]
    for c in cond[1:]:
        match = match & c
    return rows.alias("l").join(target.select(*cols).alias("r"), match, "left_anti")


def refresh_dimension(spec: DimensionSpec, stored: DataFrame, rows: DataFrame,
                      run_ts: dt.datetime, compare: str = "latest",
                      collation: str | None = None) -> DataFrame:
    """Stored rows plus one appended row per new or changed member."""
    added = add_ids(spec, changed_members(spec, stored, rows, compare, collation), run_ts,
                    start_after=max_id(stored))
    return stored.select(*spec.columns).unionByName(added)


def newest_id_map(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(id, newest_id) for every superseded id: the newest id of its natural key.

    Ids that are already the newest are left out, so the map only grows with
    the number of versions ever replaced, not with the dimension.
    """
    newest = dim.groupBy(*spec.natural_key).agg(F.max("id").alias("newest_id"))
    return (dim.select("id", *spec.natural_key).join(newest, list(spec.natural_key))
            .where(F.col("id") != F.col("newest_id")).select("id", "newest_id"))


def current_keys(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(natural key..., key): the newest id of every natural key."""
    return dim.groupBy(*spec.natural_key).agg(F.max("id").alias("key"))
