"""Refresh scenarios on the hand-made fixture: versioning, re-keying and upserts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.jobs.checks import validated_write
from starmart.operators import facts as FX
from starmart.operators.joins import joined_where_they_lie
from starmart.plans.load import initial_load
from starmart.plans.refresh import incremental_refresh, last_run_log
from starmart.plans.star import matched_lines
from starmart.plans.warehouse import Warehouse
from starmart.schemas import DIMENSIONS
from tests import fixture_data as fx

RUN = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2030, 1, 2, tzinfo=dt.timezone.utc)


def _loaded(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    initial_load(wh, fx.sources(spark), RUN)
    return wh


def _snapshot(wh):
    return {t: sorted(tuple(r) for r in wh.read(t).collect())
            for t in ("dim_shipper", "dim_supplier", "dim_employee", "dim_product", "dim_local",
                      "dim_time", "fact_sales", "fact_rejects")}


def _fact_keys(wh, column):
    return {r["line_id"]: r[column] for r in wh.read("fact_sales").collect()}


def test_no_change_changes_nothing(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    before = _snapshot(wh)
    incremental_refresh(wh, fx.sources(spark), LATER)
    assert _snapshot(wh) == before
    log = {r["table_name"]: tuple(r)[1:] for r in last_run_log(wh).collect()}
    assert all(v == (0, 0, 0) for v in log.values())


def test_renamed_supplier_gets_a_version_and_facts_follow(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    renamed = fx.replace_row(fx.SUPPLIERS, 1, company="Acme Two")
    incremental_refresh(wh, fx.sources(spark, providers=renamed), LATER)
    sup = wh.read("dim_supplier").where("id_su = 1").orderBy("id").collect()
    assert [r["company"] for r in sup] == ["Acme", "Acme Two"]
    keys = _fact_keys(wh, "supplier")
    assert keys[1] == keys[4] == sup[-1]["id"]
    assert wh.count("fact_sales") == 4
    # Running again appends nothing.
    before = _snapshot(wh)
    incremental_refresh(wh, fx.sources(spark, providers=renamed), LATER)
    assert _snapshot(wh) == before


@pytest.mark.parametrize("compare,versions", [("latest", 3), ("history", 2)])
def test_value_returning_to_an_older_one(spark, tmp_path, compare, versions):
    wh = _loaded(spark, tmp_path)
    renamed = fx.replace_row(fx.SUPPLIERS, 1, company="Acme Two")
    incremental_refresh(wh, fx.sources(spark, providers=renamed), LATER, compare)
    incremental_refresh(wh, fx.sources(spark), LATER, compare)
    assert wh.read("dim_supplier").where("id_su = 1").count() == versions


def test_shipper_and_employee_renamed(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    before_ship, before_emp = _fact_keys(wh, "shipper"), _fact_keys(wh, "employee")
    incremental_refresh(wh, fx.sources(
        spark, carriers=fx.replace_row(fx.SHIPPERS, 1, company="Swifter"),
        staff=fx.replace_row(fx.EMPLOYEES, 1, last_name="Reis-Silva")), LATER)
    ship, emp = _fact_keys(wh, "shipper"), _fact_keys(wh, "employee")
    for line in (1, 2, 4):
        assert ship[line] != before_ship[line] and emp[line] != before_emp[line]
    assert ship[3] == -1 and emp[3] == -1


def test_null_category_versions_once(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    changed = fx.replace_row(fx.PRODUCTS, 2, category=None)
    incremental_refresh(wh, fx.sources(spark, catalog_products=changed), LATER)
    incremental_refresh(wh, fx.sources(spark, catalog_products=changed), LATER)
    versions = wh.read("dim_product").where("id_p = 2").orderBy("id").collect()
    assert [r["category_name"] for r in versions] == ["Jam", "Unknown"]
    assert _fact_keys(wh, "product")[2] == versions[-1]["id"]


def test_new_order_with_new_date_city_and_no_employee(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    customers = fx.CUSTOMERS + [{"id": 3, "city": "Porto", "state_province": "PO",
                                 "country_region": "PT"}]
    orders = fx.ORDERS + [{"id": 14, "customer_id": 3, "employee_id": None, "shipper_id": 1,
                           "order_date": dt.datetime(2025, 3, 3, 10, 0), "shipped_date": None}]
    lines = fx.LINES + [fx._line(8, 14, 1, "2", "3.00", None)]
    incremental_refresh(wh, fx.sources(spark, customer_accounts=customers, sales_orders=orders,
                                       order_lines=lines), LATER)
    assert wh.count("dim_local") == 2 and wh.count("dim_time") == 5
    fact = {r["line_id"]: r for r in wh.read("fact_sales").collect()}
    assert len(fact) == 5 and fact[8]["employee"] == -1 and fact[8]["order_year"] == 2025


def test_shipping_an_order_updates_in_place(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    orders = fx.replace_row(fx.ORDERS, 11, shipped_date=dt.datetime(2005, 1, 4), shipper_id=1)
    incremental_refresh(wh, fx.sources(spark, sales_orders=orders), LATER)
    fact = {r["line_id"]: r for r in wh.read("fact_sales").collect()}
    assert len(fact) == 4 and fact[3]["preparation_time"] == 3 and fact[3]["id"] == 3
    log = {r["table_name"]: tuple(r)[1:] for r in last_run_log(wh).collect()}
    assert log["fact_sales"] == (0, 1, 0)


def test_added_line_changes_sibling_totals(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    lines = fx.LINES + [fx._line(9, 10, 1, "1", "2.00", None)]
    incremental_refresh(wh, fx.sources(spark, order_lines=lines), LATER)
    fact = wh.read("fact_sales")
    assert fact.count() == 5
    totals = {r["line_id"]: r["total_price"] for r in fact.where("order_id = 10").collect()}
    assert totals == {1: Decimal("13.0000"), 2: Decimal("13.0000"), 9: Decimal("13.0000")}


def test_deleted_order_keeps_its_fact(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    orders = [o for o in fx.ORDERS if o["id"] != 11]
    lines = [line for line in fx.LINES if line["id"] != 3]
    incremental_refresh(wh, fx.sources(spark, sales_orders=orders, order_lines=lines), LATER)
    assert wh.read("fact_sales").where("line_id = 3").count() == 1


def test_line_that_becomes_a_reject_is_removed(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    lines = fx.replace_row(fx.LINES, 2, purchase_order_id=99)
    incremental_refresh(wh, fx.sources(spark, order_lines=lines), LATER)
    assert wh.read("fact_sales").where("line_id = 2").count() == 0
    assert wh.read("fact_rejects").where("line_id = 2").first()["reason"] == "purchase_order_missing"


def test_long_supplier_name_is_refused(spark, tmp_path):
    root = fx.write(spark, str(tmp_path / "src"),
                    providers=fx.replace_row(fx.SUPPLIERS, 1, company="A" * 46))
    violations = validated_write(spark, root).collect()
    assert [(v["table_name"], v["natural_key"], v["column_name"], v["rule"])
            for v in violations] == [("dim_supplier", 1, "company", "max_length")]


def test_stored_keys_all_resolve(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    incremental_refresh(wh, fx.sources(
        spark, providers=fx.replace_row(fx.SUPPLIERS, 1, company="Acme Two")), LATER)
    from starmart.plans.checks import fact_orphans
    dims = {t: wh.read(t) for t in ("dim_time", "dim_local", "dim_supplier", "dim_shipper",
                                    "dim_employee", "dim_product")}
    assert fact_orphans(wh.read("fact_sales"), dims).count() == 0
    assert wh.read("fact_sales").where(F.col("supplier").isNull()).count() == 0


def test_year_left_without_facts_is_emptied(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    # Line 4 is the only fact of 2006; moving it to a 2005 order empties 2006.
    lines = fx.replace_row(fx.LINES, 4, order_id=11)
    incremental_refresh(wh, fx.sources(spark, order_lines=lines), LATER)
    fact = wh.read("fact_sales")
    assert fact.where("line_id = 4").count() == 1
    assert fact.where("order_year = 2006").count() == 0


def test_refresh_of_an_empty_warehouse_loads_it(spark, tmp_path):
    loaded = _loaded(spark, tmp_path / "loaded")
    empty = Warehouse(spark, str(tmp_path / "empty"))
    incremental_refresh(empty, fx.sources(spark), RUN)

    def rows(wh, table, drop=("id", "last_update")):
        return sorted(tuple(r) for r in wh.read(table).drop(*drop).collect())
    for table in ("dim_shipper", "dim_supplier", "dim_employee", "dim_product", "dim_local",
                  "dim_time"):
        assert rows(empty, table) == rows(loaded, table)
    fact_cols = ("id", "last_update", "order_date", "client_local", "supplier", "shipper",
                 "employee", "product")
    assert rows(empty, "fact_sales", fact_cols) == rows(loaded, "fact_sales", fact_cols)


def test_collation_merges_location_spellings(spark, tmp_path):
    loose = "UNICODE_CI_AI_RTRIM"
    customers = fx.CUSTOMERS + [{"id": 3, "city": "BRAGA ", "state_province": "BR",
                                 "country_region": "PT"}]
    orders = fx.ORDERS + [{"id": 14, "customer_id": 3, "employee_id": 1, "shipper_id": 1,
                           "order_date": dt.datetime(2005, 1, 1), "shipped_date": None}]
    lines = fx.LINES + [fx._line(8, 14, 1, "1", "3.00", None)]
    changed = fx.sources(spark, customer_accounts=customers, sales_orders=orders,
                         order_lines=lines)

    binary = _loaded(spark, tmp_path / "binary")
    incremental_refresh(binary, changed, LATER)
    assert binary.count("dim_local") == 2

    collated = Warehouse(spark, str(tmp_path / "collated"))
    initial_load(collated, fx.sources(spark), RUN, collation=loose)
    incremental_refresh(collated, changed, LATER, collation=loose)
    assert [r["city"] for r in collated.read("dim_local").collect()] == ["Braga"]
    keys = _fact_keys(collated, "client_local")
    assert keys[8] == keys[1]


def test_whole_source_meets_the_stored_fact_by_order(spark, tmp_path):
    wh = _loaded(spark, tmp_path)
    before = {r["line_id"]: r for r in wh.read("fact_sales").collect()}
    # Line 1 moves to another order, line 2 leaves the source, the others stay.
    lines = [r for r in fx.replace_row(fx.LINES, 1, order_id=12) if r["id"] != 2]
    src, dims = fx.sources(spark, order_lines=lines), {t: wh.read(t) for t in DIMENSIONS}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with joined_where_they_lie(spark):
            resolved = FX.without_names(FX.resolved_lines(src, dims))
            plan = matched_lines(wh.read("fact_sales"), dims, resolved, LATER)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    dealt = [p.split(")")[0] for p in plan.split("hashpartitioning(")[1:]]
    assert any("old_order" in p for p in dealt)
    assert not any("old_line" in p for p in dealt)
    incremental_refresh(wh, src, LATER, search=False)
    after = {r["line_id"]: r for r in wh.read("fact_sales").collect()}
    assert after.keys() == before.keys()
    assert (after[1]["order_id"], after[1]["order_year"], after[1]["last_update"] != before[1]["last_update"]) == (12, 2006, True)
    assert after[2] == before[2] and after[3] == before[3]
    assert {r["table_name"]: tuple(r)[1:] for r in last_run_log(wh).collect()}["fact_sales"] == (0, 2, 0)
