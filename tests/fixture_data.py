"""A hand-made source of four orders and seven lines, and variations of it.

All names, places and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS
from starmart.sources.tables import Feeds, Sources

D = Decimal
T = dt.datetime

SHIPPERS = [{"id": 1, "company": "Swift"}]
SUPPLIERS = [{"id": 1, "company": "Acme"}]
EMPLOYEES = [{"id": 1, "first_name": "Sam", "last_name": "Reis", "company": "Shop"}]
PRODUCTS = [
    {"id": 1, "standard_cost": D("2.00"), "category": "Tea", "product_name": "Green tea",
     "list_price": D("0"), "discontinued": False},
    {"id": 2, "standard_cost": D("5.00"), "category": "Jam", "product_name": "Fig jam",
     "list_price": D("0"), "discontinued": False},
]
CUSTOMERS = [
    {"id": 1, "company": "Casa", "city": "Braga", "state_province": "BR", "country_region": "PT"},
    {"id": 2, "company": "Loja", "city": "Braga", "state_province": "BR", "country_region": "PT"},
]
PURCHASE_ORDERS = [
    {"id": 50, "supplier_id": 1, "shipping_fee": D("0"), "taxes": D("0")},
    {"id": 51, "supplier_id": None, "shipping_fee": D("0"), "taxes": D("0")},
]
ORDERS = [
    {"id": 10, "customer_id": 1, "employee_id": 1, "shipper_id": 1,
     "order_date": T(2005, 1, 1, 23, 59), "shipped_date": T(2005, 1, 2, 0, 1)},
    {"id": 11, "customer_id": 2, "employee_id": None, "shipper_id": None,
     "order_date": T(2005, 1, 1, 0, 0), "shipped_date": None},
    {"id": 12, "customer_id": 1, "employee_id": 1, "shipper_id": 1,
     "order_date": T(2006, 12, 31, 0, 0), "shipped_date": T(2007, 1, 3, 0, 0)},
    {"id": 13, "customer_id": 1, "employee_id": 1, "shipper_id": 1,
     "order_date": T(2024, 12, 30, 0, 0), "shipped_date": None},
]


def _line(i, order, product, qty, price, po):
    return {"id": i, "order_id": order, "product_id": product, "quantity": D(qty),
            "unit_price": D(price), "discount": 0.0, "purchase_order_id": po}


LINES = [
    _line(1, 10, 1, "4", "3.00", 50),
    _line(2, 10, 2, "4", "8.00", None),
    _line(3, 11, 1, "0", "3.00", None),
    _line(4, 12, 1, "1", "3.00", 50),
    _line(5, 12, 2, "1", "8.00", 51),
    _line(6, 12, 2, "1", "8.00", 99),
    _line(7, 12, None, "1", "1.00", None),
]

BASE = {
    "carriers": SHIPPERS, "providers": SUPPLIERS, "staff": EMPLOYEES,
    "catalog_products": PRODUCTS, "customer_accounts": CUSTOMERS,
    "purchase_orders": PURCHASE_ORDERS, "sales_orders": ORDERS, "order_lines": LINES,
}


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SOURCE_SCHEMAS.get(table) or FEED_SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def sources(spark: SparkSession, **changes: list[dict]) -> Sources:
    """The fixture, with whole tables replaced by ``changes``."""
    tables = {**BASE, **changes}
    return Sources(**{t: frame(spark, t, rows) for t, rows in tables.items()})


def write(spark: SparkSession, root: str, feeds: dict[str, list[dict]] | None = None,
          skip_feeds: tuple[str, ...] = (), **changes: list[dict]) -> str:
    """Write the fixture (and feeds, empty unless given) as Parquet tables below ``root``."""
    src = sources(spark, **changes)
    for t in BASE:
        src.table(t).write.parquet(f"{root}/{t}.parquet")
    for f in FEED_SCHEMAS:
        if f not in skip_feeds:
            frame(spark, f, (feeds or {}).get(f, [])).write.parquet(f"{root}/{f}.parquet")
    return root


def replace_row(rows: list[dict], key: int, **values) -> list[dict]:
    return [{**r, **values} if r["id"] == key else r for r in rows]


def empty_feeds(spark: SparkSession) -> Feeds:
    return Feeds(**{f: frame(spark, f, []) for f in FEED_SCHEMAS})
