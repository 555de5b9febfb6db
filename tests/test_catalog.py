"""The star under table names: what SQL finds there, and what publishing leaves alone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans.catalog import NotOurs, filled_columns, publish_star
from starmart.plans.load import initial_load
from starmart.plans.refresh import incremental_refresh
from starmart.plans.warehouse import Warehouse
from starmart.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from tests import fixture_data as fx

RUN = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


def test_star_is_published_by_name(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    initial_load(wh, fx.sources(spark), RUN)
    for _ in range(2):  # publishing again changes nothing
        publish_star(wh, "sales")
        got = {(r.table_name, r.column_name): (r.data_type, r.filled) for r in filled_columns(spark, "sales").collect()}
        want = {(t, f.name): (f.dataType.simpleString(), wh.read(t).where(F.col(f.name).isNotNull()).count())
                for t in WAREHOUSE_TABLES for f in WAREHOUSE_SCHEMAS[t]}
        assert got == want
    named = spark.sql("SELECT s.company, count(*) n FROM sales.fact_sales f JOIN sales.dim_supplier s ON s.id = f.supplier GROUP BY 1")
    assert sum(r.n for r in named.collect()) == wh.count("fact_sales")

    # a new order year is found by publishing again
    later = fx.replace_row(fx.ORDERS, 10, order_date=dt.datetime(2031, 5, 1))
    incremental_refresh(wh, fx.sources(spark, sales_orders=later), RUN)
    publish_star(wh, "sales")
    assert spark.table("sales.fact_sales").where("order_year = 2031").count() > 0

    other = Warehouse(spark, str(tmp_path / "other"))
    initial_load(other, fx.sources(spark), RUN)
    publish_star(other, "sales")  # existing tables stay those of the first warehouse
    assert spark.table("sales.fact_sales").where("order_year = 2031").count() > 0
    publish_star(other, "sales", replace=True)
    assert spark.table("sales.fact_sales").where("order_year = 2031").count() == 0
    assert wh.count("fact_sales") > 0  # its files are still there


def test_tables_with_rows_of_their_own_are_never_dropped(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    spark.sql(f"CREATE NAMESPACE foreign_sales LOCATION '{tmp_path / 'db'}'")
    spark.range(3).write.saveAsTable("foreign_sales.dim_time")
    with pytest.raises(NotOurs):
        publish_star(wh, "foreign_sales", replace=True)
    assert spark.table("foreign_sales.dim_time").count() == 3
