"""Physical plans stay on the JVM, prune columns and never pair all rows."""

import pytest
from pyspark.sql import functions as F

from starmart.jobs import reports, sources
from starmart.operators import facts as FX
from starmart.operators import insights
from starmart.schemas import REQUIRED_COLUMNS, WAREHOUSE_SCHEMAS
from starmart.sources.staging import classify_rows
from starmart.sources.tables import Sources, distinct_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def fact_build(spark, source_dir):
    return FX.load_fact(Sources.read(spark, source_dir))


@pytest.mark.parametrize("job", [fact_build, reports.sales_by_category,
                                 reports.customer_sales_ranking, reports.top_products_by_revenue])
def test_no_cartesian_product_or_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    df = fact_build(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    # The line scan never reads status, allocation or inventory columns.
    assert "inventory_id" not in plan and "date_allocated" not in plan
    # Orders are read without their free-text columns.
    assert "notes" not in plan and "ship_address" not in plan


def test_lines_are_shuffled_once_by_order(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(fact_build(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    by_order = [ln for ln in plan.splitlines() if "Exchange hashpartitioning(order_id" in ln]
    # One exchange for the lines (copy removal, price window and order join
    # share it) and one for the orders side of the join.
    assert len(by_order) == 2
    assert sum("REPARTITION_BY_COL" in ln for ln in by_order) == 1
    # Lines meet only the product and purchase-order lookups after the order join.
    line_lookups = [ln for ln in plan.splitlines()
                    if "Exchange hashpartitioning(coalesce(" in ln and "line_id" in ln]
    assert len(line_lookups) == 2


def test_staging_shuffles_whole_rows_once(spark, small_dir):
    rows = classify_rows(Sources.read(spark, small_dir).sales_orders, REQUIRED_COLUMNS["sales_orders"])
    # One exchange for rows with an id and one for those without.
    assert _plan(rows).count("Exchange") <= 2


def test_lines_without_purchase_order_are_spread(spark, small_dir):
    plan = sources.sql_functions(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "coalesce(purchase_order_id" in plan


def test_lines_look_up_small_tables_without_a_shuffle(spark, small_dir):
    # Spark's own guess of the size of products and purchase orders is above this limit.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = _plan(fact_build(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert not [ln for ln in plan.splitlines() if "Exchange hashpartitioning(coalesce(" in ln and "line_id" in ln]


def test_copies_of_lines_are_found_in_the_sort_by_order(spark, small_dir):
    plan = _plan(distinct_lines(Sources.read(spark, small_dir).order_lines))
    assert "Aggregate" not in plan


def test_tasks_that_pair_products_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(insights, "PAIRED_ROWS", 3)
    facts = spark.createDataFrame([(order, product) for order in range(10) for product in (1, 2)],
                                  "order_id bigint, product_id bigint")
    plan = insights.bought_together(facts)._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [order_id" in plan and "], 7" in plan


def test_stored_facts_show_natural_keys_without_a_shuffle(spark):
    tables = {t: spark.createDataFrame([], s) for t, s in WAREHOUSE_SCHEMAS.items()}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        # Rows of a table that is known to be empty would be planned away.
        dims = {t: df.unionByName(spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema]))
                for t, df in tables.items()}
        plan = _plan(FX.to_natural(dims["fact_sales"], dims))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning" not in plan
