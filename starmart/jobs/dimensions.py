"""Jobs that build the six dimensions from the base source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.expressions import full_name
from starmart.jobs.common import run_start, sources
from starmart.operators import dimensions as D
from starmart.operators.keys import with_unknown_member
from starmart.plans.load import load_dimension_table
from starmart.plans.warehouse import Warehouse
from starmart.session import scratch_path


def _load(spec: D.DimensionSpec, spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dimension, write it to a new warehouse folder and return the written table."""
    wh = Warehouse(spark, scratch_path(spark, "warehouse"))
    return load_dimension_table(wh, spec.table, sources(spark, source_dir), run_start())


def load_dim_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipper dimension from carriers, with the unknown member."""
    return _load(D.SHIPPER, spark, source_dir)


def load_dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension from providers, with the unknown member."""
    return _load(D.SUPPLIER, spark, source_dir)


def load_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension from staff: full name and company, with the unknown member."""
    return _load(D.EMPLOYEE, spark, source_dir)


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension: product id, standard cost (NULL as 0) and category."""
    return _load(D.PRODUCT, spark, source_dir)


def load_dim_local(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension: distinct customer city, state and country (binary comparison)."""
    return _load(D.LOCAL, spark, source_dir)


def load_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension: distinct order datetimes with their calendar parts."""
    return _load(D.TIME, spark, source_dir)


def unknown_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The unknown rows of the shipper, supplier and employee dimensions.

    Adds each only when no id -1 row is present, so running it twice adds nothing.
    """
    src = sources(spark, source_dir)
    ts = run_start()
    out = []
    for spec in (D.SHIPPER, D.SUPPLIER, D.EMPLOYEE):
        dim = D.add_ids(spec, D.members(spec, src), ts)
        once = with_unknown_member(dim, spec.natural_key[0], spec.text_attributes)
        twice = with_unknown_member(once, spec.natural_key[0], spec.text_attributes)
        out.append(twice.where(F.col("id") == -1).select(
            F.lit(spec.entity).alias("dimension"), "id",
            F.col(spec.natural_key[0]).alias("natural_key"), "company", "last_update"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def employee_full_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per employee, the stored full name (NULL if a part is missing) and its length."""
    staff = sources(spark, source_dir).staff
    name = full_name("first_name", "last_name")
    return staff.select("id", name.alias("full_name"),
                        F.char_length(name).cast("int").alias("length"))


# Reference SQL (DuckDB) ----------------------------------------------------------

EMPLOYEE_FULL_NAMES_SQL = """
SELECT id, first_name || ' ' || last_name AS full_name,
       CAST(length(first_name || ' ' || last_name) AS INTEGER) AS length
FROM staff"""

UNKNOWN_MEMBERS_SQL = """
SELECT * FROM (VALUES
  ('shipper', -1, -1, 'Unknown', TIMESTAMP '1975-01-01 00:00:00'),
  ('supplier', -1, -1, 'Unknown', TIMESTAMP '1975-01-01 00:00:00'),
  ('employee', -1, -1, 'Unknown', TIMESTAMP '1975-01-01 00:00:00'))
  AS t(dimension, id, natural_key, company, last_update)"""
