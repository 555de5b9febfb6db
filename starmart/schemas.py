"""Declared schemas of the source extracts, change feeds and warehouse tables.

Sources are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
TINYINT = T.ByteType()
STRING = T.StringType()
DOUBLE = T.DoubleType()
BOOLEAN = T.BooleanType()
DATETIME = T.TimestampNTZType()   # wall-clock, no zone
STAMP = T.TimestampType()         # last_update run stamps
MONEY = T.DecimalType(19, 4)
QUANTITY = T.DecimalType(18, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "order_lines": _struct(
        ("id", BIGINT), ("order_id", BIGINT), ("product_id", BIGINT), ("quantity", QUANTITY),
        ("unit_price", MONEY), ("discount", DOUBLE), ("status_id", INT),
        ("date_allocated", DATETIME), ("purchase_order_id", BIGINT), ("inventory_id", BIGINT)),
    "sales_orders": _struct(
        ("id", BIGINT), ("employee_id", BIGINT), ("customer_id", BIGINT), ("order_date", DATETIME),
        ("shipped_date", DATETIME), ("shipper_id", BIGINT), ("ship_name", STRING),
        ("ship_address", STRING), ("ship_city", STRING), ("ship_state_province", STRING),
        ("ship_zip_postal_code", STRING), ("ship_country_region", STRING), ("shipping_fee", MONEY),
        ("taxes", MONEY), ("payment_type", STRING), ("paid_date", DATETIME), ("notes", STRING),
        ("tax_rate", DOUBLE), ("tax_status_id", TINYINT), ("status_id", TINYINT)),
    "customer_accounts": _struct(
        ("id", BIGINT), ("company", STRING), ("last_name", STRING), ("first_name", STRING),
        ("email_address", STRING), ("job_title", STRING), ("business_phone", STRING),
        ("address", STRING), ("city", STRING), ("state_province", STRING),
        ("zip_postal_code", STRING), ("country_region", STRING), ("notes", STRING)),
    "staff": _struct(
        ("id", BIGINT), ("company", STRING), ("last_name", STRING), ("first_name", STRING),
        ("email_address", STRING), ("job_title", STRING), ("business_phone", STRING),
        ("city", STRING), ("state_province", STRING), ("country_region", STRING)),
    "carriers": _struct(
        ("id", BIGINT), ("company", STRING), ("business_phone", STRING), ("address", STRING),
        ("city", STRING), ("country_region", STRING)),
    "providers": _struct(
        ("id", BIGINT), ("company", STRING), ("last_name", STRING), ("first_name", STRING),
        ("email_address", STRING), ("job_title", STRING), ("city", STRING),
        ("country_region", STRING)),
    "catalog_products": _struct(
        ("id", BIGINT), ("supplier_ids", STRING), ("product_code", STRING),
        ("product_name", STRING), ("description", STRING), ("standard_cost", MONEY),
        ("list_price", MONEY), ("reorder_level", INT), ("target_level", INT),
        ("quantity_per_unit", STRING), ("discontinued", BOOLEAN),
        ("minimum_reorder_quantity", INT), ("category", STRING)),
    "purchase_orders": _struct(
        ("id", BIGINT), ("supplier_id", BIGINT), ("created_by", BIGINT),
        ("submitted_date", DATETIME), ("creation_date", DATETIME), ("status_id", INT),
        ("expected_date", DATETIME), ("shipping_fee", MONEY), ("taxes", MONEY),
        ("payment_date", DATETIME), ("payment_amount", MONEY), ("payment_method", STRING),
        ("notes", STRING), ("approved_by", BIGINT), ("approved_date", DATETIME),
        ("submitted_by", BIGINT)),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

FEED_SCHEMAS: dict[str, T.StructType] = {
    "master_changes": _struct(
        ("change_seq", BIGINT), ("changed_at", DATETIME), ("op", STRING), ("entity", STRING),
        ("entity_id", BIGINT), ("company", STRING), ("first_name", STRING),
        ("last_name", STRING), ("city", STRING), ("state_province", STRING),
        ("country_region", STRING), ("standard_cost", MONEY), ("category", STRING)),
    "order_changes": _struct(
        ("change_seq", BIGINT), ("changed_at", DATETIME), ("op", STRING), ("id", BIGINT),
        ("customer_id", BIGINT), ("employee_id", BIGINT), ("shipper_id", BIGINT),
        ("order_date", DATETIME), ("shipped_date", DATETIME), ("status_id", TINYINT)),
    "line_changes": _struct(
        ("change_seq", BIGINT), ("changed_at", DATETIME), ("op", STRING), ("id", BIGINT),
        ("order_id", BIGINT), ("product_id", BIGINT), ("quantity", QUANTITY),
        ("unit_price", MONEY), ("discount", DOUBLE), ("purchase_order_id", BIGINT),
        ("status_id", INT)),
}

FEEDS = tuple(FEED_SCHEMAS)

# Columns the source declares NOT NULL, per table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "order_lines": ("id", "order_id", "quantity", "discount"),
    "sales_orders": ("id",),
    "customer_accounts": ("id",),
    "staff": ("id",),
    "carriers": ("id",),
    "providers": ("id",),
    "catalog_products": ("id", "list_price", "discontinued"),
    "purchase_orders": ("id", "shipping_fee", "taxes"),
}

# Declared source foreign keys: (child table, child column, parent table).
SOURCE_FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("order_lines", "order_id", "sales_orders"),
    ("order_lines", "product_id", "catalog_products"),
    ("sales_orders", "customer_id", "customer_accounts"),
    ("sales_orders", "employee_id", "staff"),
    ("sales_orders", "shipper_id", "carriers"),
    ("purchase_orders", "supplier_id", "providers"),
    ("purchase_orders", "created_by", "staff"),
)

# Tracked columns per master-data entity, and the source table holding it.
ENTITY_TABLES: dict[str, str] = {
    "product": "catalog_products",
    "customer": "customer_accounts",
    "supplier": "providers",
    "employee": "staff",
    "shipper": "carriers",
}
ENTITY_COLUMNS: dict[str, tuple[str, ...]] = {
    "product": ("standard_cost", "category"),
    "customer": ("company", "city", "state_province", "country_region"),
    "supplier": ("company",),
    "employee": ("company", "first_name", "last_name"),
    "shipper": ("company",),
}
MASTER_VALUE_COLUMNS = ("company", "first_name", "last_name", "city", "state_province",
                        "country_region", "standard_cost", "category")

ORDER_CHANGE_COLUMNS = ("customer_id", "employee_id", "shipper_id", "order_date",
                        "shipped_date", "status_id")
LINE_CHANGE_COLUMNS = ("order_id", "product_id", "quantity", "unit_price", "discount",
                       "purchase_order_id", "status_id")

# Declared defaults for product columns a change omits.
PRODUCT_DEFAULTS = {"list_price": "0.0000", "discontinued": False}

# Warehouse text columns hold at most this many characters.
TEXT_LIMIT = 45

# Warehouse table schemas (every table also has id and last_update).
WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "dim_shipper": _struct(("id", BIGINT), ("id_sh", BIGINT), ("company", STRING),
                           ("last_update", STAMP)),
    "dim_supplier": _struct(("id", BIGINT), ("id_su", BIGINT), ("company", STRING),
                            ("last_update", STAMP)),
    "dim_employee": _struct(("id", BIGINT), ("id_e", BIGINT), ("name", STRING),
                            ("company", STRING), ("last_update", STAMP)),
    "dim_product": _struct(("id", BIGINT), ("id_p", BIGINT), ("standard_cost", MONEY),
                           ("category_name", STRING), ("last_update", STAMP)),
    "dim_local": _struct(("id", BIGINT), ("city", STRING), ("state", STRING),
                         ("country", STRING), ("last_update", STAMP)),
    "dim_time": _struct(("id", BIGINT), ("date", DATETIME), ("day", INT), ("month", INT),
                        ("year", INT), ("week", INT), ("quarter", INT), ("weekday", STRING),
                        ("last_update", STAMP)),
    "fact_sales": _struct(("id", BIGINT), ("line_id", BIGINT), ("order_id", BIGINT),
                          ("total_price", MONEY), ("quantity", QUANTITY),
                          ("line_amount", MONEY), ("preparation_time", INT),
                          ("order_date", BIGINT), ("client_local", BIGINT),
                          ("supplier", BIGINT), ("shipper", BIGINT), ("employee", BIGINT),
                          ("product", BIGINT), ("last_update", STAMP), ("order_year", INT)),
    "fact_rejects": _struct(("line_id", BIGINT), ("order_id", BIGINT), ("reason", STRING),
                            ("last_update", STAMP)),
}

DIMENSIONS = ("dim_shipper", "dim_supplier", "dim_employee", "dim_product", "dim_local",
              "dim_time")
WAREHOUSE_TABLES = DIMENSIONS + ("fact_sales",)
