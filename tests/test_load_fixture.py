"""The initial load on the hand-made fixture: facts, rejects and dimensions."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.operators import facts as FX
from starmart.plans.load import TargetNotEmpty, initial_load
from starmart.plans.warehouse import Warehouse
from tests import fixture_data as fx

RUN = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
    counts = {r["table_name"]: r["rows"]
              for r in initial_load(wh, fx.sources(spark), RUN).collect()}
    return wh, counts


def test_counts(loaded):
    _, counts = loaded
    assert counts == {"dim_shipper": 2, "dim_supplier": 2, "dim_employee": 2, "dim_product": 2,
                      "dim_local": 1, "dim_time": 4, "fact_sales": 4, "fact_rejects": 3}


def test_facts_in_natural_form(spark):
    rows = {r["line_id"]: r for r in FX.load_fact(fx.sources(spark)).collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["total_price"] == Decimal("11.0000") and rows[2]["total_price"] == Decimal("11.0000")
    assert rows[1]["preparation_time"] == 1 and rows[1]["supplier_id"] == 1
    assert rows[2]["supplier_id"] == -1
    r3 = rows[3]
    assert (r3["total_price"], r3["preparation_time"], r3["supplier_id"], r3["shipper_id"],
            r3["employee_id"]) == (Decimal("3.0000"), -1, -1, -1, -1)
    # Rejected siblings still count in the order total.
    assert rows[4]["total_price"] == Decimal("20.0000") and rows[4]["preparation_time"] == 3
    assert rows[1]["line_amount"] == Decimal("12.0000")


def test_rejects(spark):
    rej = {r["line_id"]: r["reason"] for r in FX.load_rejects(fx.sources(spark)).collect()}
    assert rej == {5: "supplier_missing", 6: "purchase_order_missing", 7: "product_missing"}


def test_time_dimension(loaded):
    wh, _ = loaded
    t = {r["date"]: (r["week"], r["weekday"]) for r in wh.read("dim_time").collect()}
    assert t[dt.datetime(2005, 1, 1, 23, 59)] == (0, "5")
    assert t[dt.datetime(2005, 1, 1, 0, 0)] == (0, "5")
    assert t[dt.datetime(2006, 12, 31)] == (53, "6")
    assert t[dt.datetime(2024, 12, 30)] == (52, "0")


def test_unknown_members_and_keys(loaded):
    wh, _ = loaded
    for table, key in (("dim_shipper", "id_sh"), ("dim_supplier", "id_su"),
                       ("dim_employee", "id_e")):
        unknown = wh.read(table).where("id = -1").collect()
        assert len(unknown) == 1 and unknown[0][key] == -1
        assert unknown[0]["last_update"] == dt.datetime(1975, 1, 1)
    fact = wh.read("fact_sales")
    assert fact.where(F.col("employee") == -1).count() == 1
    assert sorted(r["order_year"] for r in fact.select("order_year").distinct().collect()) == [2005, 2006]


def test_refuses_non_empty_target(spark, loaded):
    wh, counts = loaded
    with pytest.raises(TargetNotEmpty):
        initial_load(wh, fx.sources(spark), RUN)
    assert wh.count("fact_sales") == counts["fact_sales"]


def test_replace_gives_same_rows(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    initial_load(wh, fx.sources(spark), RUN)
    first = sorted(tuple(r) for r in wh.read("fact_sales").drop("last_update").collect())
    initial_load(wh, fx.sources(spark), RUN, replace=True)
    again = sorted(tuple(r) for r in wh.read("fact_sales").drop("last_update").collect())
    assert len(first) == 4 and [r[1:] for r in first] == [r[1:] for r in again]


def test_deleted_dimension_row_shows_orphans(loaded):
    from starmart.plans.checks import fact_orphans
    wh, _ = loaded
    tables = ("dim_time", "dim_local", "dim_supplier", "dim_shipper", "dim_employee",
              "dim_product")
    dims = {t: wh.read(t) for t in tables}
    assert fact_orphans(wh.read("fact_sales"), dims).count() == 0
    dims["dim_product"] = dims["dim_product"].where("id_p <> 1")
    orphans = fact_orphans(wh.read("fact_sales"), dims).collect()
    assert sorted(r["line_id"] for r in orphans) == [1, 3, 4]
    assert {r["column_name"] for r in orphans} == {"product"}


def test_report_filters_keep_listed_groups(spark):
    from starmart.operators import reports as R
    src = fx.sources(spark)
    facts = FX.load_fact(src)
    everything = {r["category_name"]: r for r in R.by_category(facts, src.catalog_products).collect()}
    only_tea = R.by_category(facts, src.catalog_products, ["Tea"]).collect()
    assert [tuple(r) for r in only_tea] == [tuple(everything["Tea"])]
    assert everything["Tea"]["lines"] == 3 and everything["Jam"]["lines"] == 1
