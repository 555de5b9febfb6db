"""Jobs that load, version, re-key and refresh the star.

Jobs that write work on a new warehouse folder below the shared folder, so
each run starts from the star the initial load writes from the base tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.jobs.changes import (APPLY_LINE_CHANGES_SQL, APPLY_MASTER_CHANGES_SQL,
                                   APPLY_ORDER_CHANGES_SQL)
from starmart.jobs.common import changed_sources, feeds, run_start, sources
from starmart.jobs.facts import FACT_COLUMNS_SQL, resolved_lines_sql
from starmart.operators import changes as C
from starmart.operators import dimensions as D
from starmart.operators import facts as FX
from starmart.operators.joins import lookup
from starmart.operators.keys import assign_ids, max_id
from starmart.operators.quarantine import quarantined_changes
from starmart.operators.rekey import FACT_KEY, rekey_all
from starmart.plans.catalog import filled_columns, publish_star
from starmart.plans.checks import fact_orphans
from starmart.plans.load import initial_load as load_star
from starmart.plans.load import load_dimension_table
from starmart.plans.refresh import incremental_refresh as refresh_star
from starmart.plans.refresh import last_run_log, refresh_dimension_table, rekey_fact_table
from starmart.plans.star import build_dimensions
from starmart.plans.warehouse import FACT, Warehouse
from starmart.schemas import DIMENSIONS, ENTITY_COLUMNS, ENTITY_TABLES, MASTER_VALUE_COLUMNS
from starmart.session import scratch_path
from starmart.sources.tables import Sources


def _new_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def _master_applied(src: Sources, master_changes: DataFrame) -> Sources:
    merged = C.apply_master_changes({t: src.table(t) for t in ENTITY_TABLES.values()},
                                    master_changes)
    return src.with_tables(**merged)


# Writing jobs ------------------------------------------------------------------

def initial_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the whole star into a new warehouse; (table_name, rows) per table."""
    wh = _new_warehouse(spark)
    return load_star(wh, sources(spark, source_dir), run_start())


def catalog_star(spark: SparkSession, source_dir: str, namespace: str | None = None,
                 replace: bool = False) -> DataFrame:
    """Load the star and publish it under table names; the non-null values of every column, by name.

    Without a ``namespace`` the star gets a new one of its own.
    """
    wh = _new_warehouse(spark)
    load_star(wh, sources(spark, source_dir), run_start())
    namespace = namespace or f"star_{wh.root.rsplit('-', 1)[-1]}"
    publish_star(wh, namespace, replace)
    return filled_columns(spark, namespace)


def _loaded_and_refreshed(spark: SparkSession, source_dir: str) -> tuple[Warehouse, DataFrame]:
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    wh = _new_warehouse(spark)
    load_star(wh, src, run_start())
    wh.set_aside(quarantined_changes(fd))
    summary = refresh_star(wh, changed_sources(src, fd), run_start())
    return wh, summary


def incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load from the base tables, refresh with all three feeds; rows before and after."""
    return _loaded_and_refreshed(spark, source_dir)[1]


def refresh_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the refresh did to each warehouse table: appended, updated, removed."""
    wh, _ = _loaded_and_refreshed(spark, source_dir)
    return last_run_log(wh)


def refresh_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The refreshed fact in natural form (dimension keys by natural key)."""
    wh, _ = _loaded_and_refreshed(spark, source_dir)
    dims = {t: wh.read(t) for t in DIMENSIONS}
    return FX.to_natural(wh.read(FACT), dims)


def check_warehouse_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact keys of the loaded star that match no dimension row (none after a correct load)."""
    wh = _new_warehouse(spark)
    load_star(wh, sources(spark, source_dir), run_start())
    return fact_orphans(wh.read(FACT), {t: wh.read(t) for t in DIMENSIONS})


# Dimension refresh jobs (computed, not written) --------------------------------

def _refreshed_dimension(spec: D.DimensionSpec, spark: SparkSession, source_dir: str,
                         compare: str = "latest") -> DataFrame:
    """Write the dimension loaded from the base tables, append what the changed source adds."""
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    if spec is D.TIME:
        new_src = src.with_tables(sales_orders=C.apply_order_changes(src.sales_orders,
                                                                     fd.order_changes))
    else:
        new_src = _master_applied(src, fd.master_changes)
    wh = _new_warehouse(spark)
    load_dimension_table(wh, spec.table, src, run_start())
    refresh_dimension_table(wh, spec.table, new_src, run_start(), compare)
    return wh.read(spec.table)


def refresh_dim_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension after appending versions for new or renamed suppliers."""
    return _refreshed_dimension(D.SUPPLIER, spark, source_dir)


def refresh_dim_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipper dimension after appending versions for new or renamed carriers."""
    return _refreshed_dimension(D.SHIPPER, spark, source_dir)


def refresh_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension after appending versions for new or changed employees."""
    return _refreshed_dimension(D.EMPLOYEE, spark, source_dir)


def refresh_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension after appending versions for new or changed products."""
    return _refreshed_dimension(D.PRODUCT, spark, source_dir)


def refresh_dim_local(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension with the new customer source's unseen locations added."""
    return _refreshed_dimension(D.LOCAL, spark, source_dir)


def refresh_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension with the new order source's unseen datetimes added."""
    return _refreshed_dimension(D.TIME, spark, source_dir)


def current_dimension_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of each product after the refresh, with its version count."""
    dim = refresh_dim_product(spark, source_dir)
    latest = D.latest_versions(dim, D.PRODUCT)
    counts = dim.groupBy("id_p").agg(F.count(F.lit(1)).alias("versions"))
    return latest.join(counts, "id_p").select("id_p", "id", "standard_cost", "category_name",
                                              "versions")


def dimension_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per versioned dimension and natural key with several versions: the count."""
    frames = []
    for spec in D.VERSIONED:
        dim = _refreshed_dimension(spec, spark, source_dir)
        frames.append(dim.groupBy(F.col(spec.natural_key[0]).alias("natural_key"))
                      .agg(F.count(F.lit(1)).alias("versions")).where("versions > 1")
                      .select(F.lit(spec.entity).alias("dimension"), "natural_key", "versions"))
    return reduce(lambda a, b: a.unionByName(b), frames)


def dimension_validity_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension as a history: version numbers, current flag, validity range."""
    dim = refresh_dim_product(spark, source_dir)
    w = Window.partitionBy("id_p").orderBy("id")
    last = F.max("id").over(Window.partitionBy("id_p"))
    return dim.select(
        "id_p", F.row_number().over(w).cast("int").alias("version_no"), "standard_cost",
        "category_name", (F.col("id") == last).alias("is_current"),
        F.col("last_update").alias("valid_from"),
        F.lead("last_update").over(w).alias("valid_to"))


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids for one new product row per product upsert, above every stored id, in change order."""
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    stored = D.load_dimension(D.PRODUCT, D.members(D.PRODUCT, src), run_start())
    changes = fd.master_changes.dropDuplicates(["change_seq"]).where(
        (F.col("entity") == "product") & (F.col("op") == "upsert"))
    rows = changes.select(
        "change_seq", F.col("entity_id").alias("id_p"),
        F.coalesce("standard_cost", F.lit(0).cast("decimal(19,4)")).cast("decimal(19,4)")
         .alias("standard_cost"),
        F.coalesce("category", F.lit("Unknown")).alias("category_name"))
    return assign_ids(rows, ["change_seq"], max_id(stored)).select(
        "id", "change_seq", "id_p", "standard_cost", "category_name")


# Re-keying jobs (computed, not written) ----------------------------------------

def _rekeyed(spec: D.DimensionSpec, spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star, append the dimension's new versions, re-key the stored fact.

    Returns every fact's key after re-keying with the natural key it stands for.
    """
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    wh = _new_warehouse(spark)
    load_star(wh, src, run_start())
    refresh_dimension_table(wh, spec.table, _master_applied(src, fd.master_changes), run_start())
    rekey_fact_table(wh, (spec.table,))
    col = FACT_KEY[spec.table]
    names = wh.read(spec.table).select(F.col("id").alias(col),
                                       F.col(spec.natural_key[0]).alias(f"{spec.entity}_id"))
    return wh.read(FACT).join(lookup(names), col, "left").select(
        "line_id", f"{spec.entity}_id", F.col(col).alias(f"{spec.entity}_key"))


def rekey_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact's supplier key after re-keying to the newest supplier version."""
    return _rekeyed(D.SUPPLIER, spark, source_dir)


def rekey_shipper(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact's shipper key after re-keying to the newest shipper version."""
    return _rekeyed(D.SHIPPER, spark, source_dir)


def rekey_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact's employee key after re-keying to the newest employee version."""
    return _rekeyed(D.EMPLOYEE, spark, source_dir)


def rekey_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact's product key after re-keying to the newest product version."""
    return _rekeyed(D.PRODUCT, spark, source_dir)


def resolve_latest_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """New lines' facts with supplier, shipper, employee and product keys swapped to the newest."""
    src, fd = sources(spark, source_dir), feeds(spark, source_dir)
    ts = run_start()
    new_src = _master_applied(src, fd.master_changes).with_tables(
        order_lines=C.apply_line_changes(src.order_lines, fd.line_changes))
    dims = build_dimensions(src, ts)
    dims.update({s.table: D.refresh_dimension(s, dims[s.table], D.members(s, new_src), ts)
                 for s in D.VERSIONED})
    incoming = FX.load_fact(new_src).join(src.order_lines.select(F.col("id").alias("line_id")),
                                          "line_id", "left_anti")
    # Incoming rows carry the oldest version of each member before the swap.
    oldest = {s.table: dims[s.table].groupBy(*s.natural_key).agg(F.min("id").alias("key"))
              for s in D.VERSIONED}
    x = incoming
    for s in D.VERSIONED:
        col = FACT_KEY[s.table]
        x = x.join(oldest[s.table].select(F.col(s.natural_key[0]).alias(f"{s.entity}_id"),
                                          F.col("key").alias(col)), f"{s.entity}_id", "left")
    swapped = rekey_all(x, dims, D.VERSIONED)
    return swapped.select("line_id", "supplier_id", F.col("supplier").alias("supplier_key"),
                          "shipper_id", F.col("shipper").alias("shipper_key"),
                          "employee_id", F.col("employee").alias("employee_key"),
                          "product_id", F.col("product").alias("product_key"))


# Reference SQL (DuckDB) ----------------------------------------------------------

_MASTER_VALUES = """
SELECT entity, entity_id,
       CASE WHEN entity IN ('supplier', 'shipper') THEN coalesce(company, 'Unknown')
            WHEN entity = 'employee' THEN coalesce(first_name || ' ' || last_name, 'Unknown')
            ELSE coalesce(category, 'Unknown') END AS v1,
       CASE WHEN entity = 'employee' THEN coalesce(company, 'Unknown')
            WHEN entity = 'product' THEN CAST(coalesce(standard_cost, 0) AS VARCHAR) END AS v2
FROM {rows} WHERE entity IN ('supplier', 'shipper', 'employee', 'product')"""

_BASE_MASTER = " UNION ALL ".join(
    f"SELECT '{e}' AS entity, id AS entity_id, "
    + ", ".join((c if c in ENTITY_COLUMNS[e] else
                 ("CAST(NULL AS DECIMAL(19,4))" if c == "standard_cost" else "CAST(NULL AS VARCHAR)"))
                + f" AS {c}" for c in MASTER_VALUE_COLUMNS)
    + f" FROM {t}" for e, t in ENTITY_TABLES.items())

DIMENSION_CHANGE_HISTORY_SQL = f"""
WITH newrows AS ({APPLY_MASTER_CHANGES_SQL}),
baserows AS ({_BASE_MASTER}),
nv AS ({_MASTER_VALUES.format(rows="newrows")}),
bv AS ({_MASTER_VALUES.format(rows="baserows")})
SELECT bv.entity AS dimension, bv.entity_id AS natural_key, CAST(2 AS BIGINT) AS versions
FROM bv JOIN nv ON nv.entity = bv.entity AND nv.entity_id = bv.entity_id
WHERE bv.v1 IS DISTINCT FROM nv.v1 OR bv.v2 IS DISTINCT FROM nv.v2"""

CHECK_WAREHOUSE_FOREIGN_KEYS_SQL = """
SELECT CAST(NULL AS BIGINT) AS line_id, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS BIGINT) AS key_value
WHERE false"""

INITIAL_LOAD_SQL = f"""WITH {resolved_lines_sql()}
SELECT 'dim_shipper' AS table_name, (SELECT count(*) + 1 FROM carriers) AS rows
UNION ALL SELECT 'dim_supplier', (SELECT count(*) + 1 FROM providers)
UNION ALL SELECT 'dim_employee', (SELECT count(*) + 1 FROM staff)
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM catalog_products)
UNION ALL SELECT 'dim_local', (SELECT count(*) FROM (SELECT DISTINCT coalesce(city, 'Unknown'),
            coalesce(state_province, 'Unknown'), coalesce(country_region, 'Unknown')
            FROM customer_accounts))
UNION ALL SELECT 'dim_time', (SELECT count(DISTINCT order_date) FROM sales_orders)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM resolved WHERE reason IS NULL)
UNION ALL SELECT 'fact_rejects', (SELECT count(*) FROM resolved WHERE reason IS NOT NULL)"""

_NEW_SOURCE_TABLES = f"""
new_master AS ({APPLY_MASTER_CHANGES_SQL}),
new_customers AS (SELECT entity_id AS id, city, state_province, country_region
                  FROM new_master WHERE entity = 'customer'),
new_products AS (SELECT entity_id AS id FROM new_master WHERE entity = 'product'),
new_providers AS (SELECT entity_id AS id FROM new_master WHERE entity = 'supplier'),
new_staff AS (SELECT entity_id AS id FROM new_master WHERE entity = 'employee'),
new_carriers AS (SELECT entity_id AS id FROM new_master WHERE entity = 'shipper'),
new_orders AS ({APPLY_ORDER_CHANGES_SQL}),
valid_line_changes AS (SELECT * FROM line_changes
                       WHERE op <> 'upsert' OR (order_id IS NOT NULL AND quantity IS NOT NULL AND discount IS NOT NULL)),
new_lines AS ({APPLY_LINE_CHANGES_SQL.replace("line_changes", "valid_line_changes")})"""

REFRESH_FACT_SALES_SQL = f"""WITH {_NEW_SOURCE_TABLES},
{resolved_lines_sql("new_lines", "new_orders", "new_customers", "new_products", "purchase_orders",
                    "new_providers", "new_carriers", "new_staff", prefix="n_")},
{resolved_lines_sql(prefix="b_")}
SELECT {FACT_COLUMNS_SQL} FROM n_facts
UNION ALL
SELECT {FACT_COLUMNS_SQL} FROM b_facts WHERE line_id NOT IN (SELECT id FROM new_lines)"""
