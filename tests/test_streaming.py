"""Streaming jobs: any batch sizes, restarts and replays give the batch result."""

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.operators.changes import apply_line_changes
from starmart.streaming.aggregates import ProductLineTotals
from starmart.streaming.ingest import land_feeds, landed_summary
from tests import fixture_data as fx

T0 = dt.datetime(2025, 1, 1)


def _line_change(seq, op, line, order=None, product=None, qty=None, price=None, minutes=0):
    return {"change_seq": seq, "changed_at": T0 + dt.timedelta(minutes=minutes), "op": op,
            "id": line, "order_id": order, "product_id": product,
            "quantity": None if qty is None else Decimal(qty),
            "unit_price": None if price is None else Decimal(price),
            "discount": None if op == "delete" else 0.0, "purchase_order_id": None}


# A made-up line feed: a repricing, a move to another product, a delete, a new
# line, a late row and a re-delivered copy.
LINE_FEED = [
    _line_change(1, "upsert", 1, 10, 1, "4", "3.50", 1),
    _line_change(2, "upsert", 2, 10, 1, "4", "8.00", 2),
    _line_change(3, "delete", 3, minutes=3),
    _line_change(4, "upsert", 8, 12, 2, "2", "8.00", 4),
    _line_change(5, "upsert", 1, 10, 1, "5", "3.50", -60),
    _line_change(4, "upsert", 8, 12, 2, "2", "8.00", 4),
]


ARROW_LINE_FEED = pa.schema([
    ("change_seq", pa.int64()), ("changed_at", pa.timestamp("us")), ("op", pa.string()),
    ("id", pa.int64()), ("order_id", pa.int64()), ("product_id", pa.int64()),
    ("quantity", pa.decimal128(18, 4)), ("unit_price", pa.decimal128(19, 4)),
    ("discount", pa.float64()), ("purchase_order_id", pa.int64()), ("status_id", pa.int32())])


def _feed_dir(spark, root, per_file):
    """A source folder whose line feed is a folder of files, one file per batch."""
    fx.write(spark, root, feeds={"line_changes": []}, skip_feeds=("line_changes",))
    folder = f"{root}/line_changes.parquet"
    os.makedirs(folder)
    for i in range(0, len(LINE_FEED), per_file):
        rows = [{f.name: r.get(f.name) for f in ARROW_LINE_FEED} for r in LINE_FEED[i:i + per_file]]
        pq.write_table(pa.Table.from_pylist(rows, ARROW_LINE_FEED), f"{folder}/batch-{i:03d}.parquet")
    return root


@pytest.mark.parametrize("per_file", [1, 2, 6])
def test_product_totals_match_batch(spark, tmp_path, per_file):
    root = str(tmp_path / "src")
    _feed_dir(spark, root, per_file)
    totals = ProductLineTotals(spark, str(tmp_path / "totals"))
    totals.seed(fx.sources(spark).order_lines)
    totals.run(root, max_files_per_trigger=1)
    totals.run(root, max_files_per_trigger=1)   # a restart with nothing new changes nothing
    got = sorted(tuple(r) for r in totals.totals().collect())

    feed = spark.read.parquet(f"{root}/line_changes.parquet")
    lines = apply_line_changes(fx.sources(spark).order_lines, feed)
    amount = F.round(F.col("quantity") * F.col("unit_price") * (1 - F.col("discount").cast("decimal(5,4)")), 4)
    want = sorted(tuple(r) for r in lines.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("bigint"), F.sum("quantity").cast("decimal(28,4)"),
        F.sum(amount).cast("decimal(29,4)")).collect())
    assert got == want


def test_replayed_batch_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "src")
    fx.write(spark, root, feeds={"line_changes": LINE_FEED})
    totals = ProductLineTotals(spark, str(tmp_path / "totals"))
    totals.seed(fx.sources(spark).order_lines)
    batch = spark.read.parquet(f"{root}/line_changes.parquet")
    totals.apply_batch(batch, 0)
    first = sorted(tuple(r) for r in totals.totals().collect())
    totals.apply_batch(batch, 0)
    totals.apply_batch(batch, 1)
    assert sorted(tuple(r) for r in totals.totals().collect()) == first


def test_landing_keeps_each_change_once_across_restarts(spark, tmp_path):
    root = str(tmp_path / "src")
    _feed_dir(spark, root, 2)
    target = str(tmp_path / "landing")
    land_feeds(spark, root, target, max_files_per_trigger=1)
    land_feeds(spark, root, target, max_files_per_trigger=1)
    landed = landed_summary(spark, target).where("feed = 'line_changes'")
    assert landed.count() == 5
    assert sorted(r["change_seq"] for r in landed.collect()) == [1, 2, 3, 4, 5]


def test_stream_refresh_equals_batch_refresh(spark, small_dir):
    from starmart.jobs import streams, warehouse
    from tests.compare import duck
    streamed = {r["line_id"]: tuple(r) for r in streams.stream_refresh(spark, small_dir).collect()}
    batch = {r["line_id"]: tuple(r) for r in warehouse.refresh_fact_sales(spark, small_dir).collect()}
    final_lines = {r[0] for r in duck(small_dir).sql(
        "SELECT id FROM order_lines UNION SELECT id FROM line_changes").fetchall()}
    present = {k for k in batch if k in final_lines}
    assert present
    assert {k: streamed.get(k) for k in present} == {k: batch[k] for k in present}


ARROW_FEEDS = {
    "master_changes": pa.schema([
        ("change_seq", pa.int64()), ("changed_at", pa.timestamp("us")), ("op", pa.string()),
        ("entity", pa.string()), ("entity_id", pa.int64()), ("company", pa.string()),
        ("first_name", pa.string()), ("last_name", pa.string()), ("city", pa.string()),
        ("state_province", pa.string()), ("country_region", pa.string()),
        ("standard_cost", pa.decimal128(19, 4)), ("category", pa.string())]),
    "order_changes": pa.schema([
        ("change_seq", pa.int64()), ("changed_at", pa.timestamp("us")), ("op", pa.string()),
        ("id", pa.int64()), ("customer_id", pa.int64()), ("employee_id", pa.int64()),
        ("shipper_id", pa.int64()), ("order_date", pa.timestamp("us")),
        ("shipped_date", pa.timestamp("us")), ("status_id", pa.int8())]),
    "line_changes": ARROW_LINE_FEED,
}

# Made-up changes, one per file, so each arrives in its own micro-batch.
MULTI = {
    "master_changes": [
        {"change_seq": 1, "changed_at": T0, "op": "upsert", "entity": "supplier", "entity_id": 1,
         "company": "Acme Two"},
        {"change_seq": 2, "changed_at": T0, "op": "delete", "entity": "product", "entity_id": 2},
        {"change_seq": 3, "changed_at": T0, "op": "upsert", "entity": "customer", "entity_id": 2,
         "city": "Porto", "state_province": "PO", "country_region": "PT"},
    ],
    "order_changes": [
        {"change_seq": 1, "changed_at": T0, "op": "upsert", "id": 11, "customer_id": 2,
         "employee_id": 1, "shipper_id": 1, "order_date": dt.datetime(2005, 1, 1),
         "shipped_date": dt.datetime(2005, 1, 5)},
    ],
    "line_changes": [
        {"change_seq": 1, "changed_at": T0, "op": "upsert", "id": 9, "order_id": 10,
         "product_id": 1, "quantity": Decimal("1"), "unit_price": Decimal("2.00"), "discount": 0.0},
        {"change_seq": 2, "changed_at": T0, "op": "upsert", "id": 4, "order_id": 11,
         "product_id": 1, "quantity": Decimal("1"), "unit_price": Decimal("3.00"), "discount": 0.0,
         "purchase_order_id": 50},
    ],
}


def test_stream_refresh_in_many_batches_equals_batch_refresh(spark, tmp_path):
    from starmart.jobs.common import changed_sources
    from starmart.operators import facts as FX
    from starmart.plans.load import initial_load
    from starmart.plans.refresh import incremental_refresh
    from starmart.plans.warehouse import Warehouse
    from starmart.sources.tables import Feeds
    from starmart.streaming.refresh import StreamRefresh
    root = str(tmp_path / "src")
    fx.write(spark, root, skip_feeds=tuple(MULTI))
    for feed, rows in MULTI.items():
        os.makedirs(f"{root}/{feed}.parquet")
        for i, row in enumerate(rows):
            full = {f.name: row.get(f.name) for f in ARROW_FEEDS[feed]}
            pq.write_table(pa.Table.from_pylist([full], ARROW_FEEDS[feed]),
                           f"{root}/{feed}.parquet/part-{i:03d}.parquet")
    run = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
    base = fx.sources(spark)

    streamed = Warehouse(spark, str(tmp_path / "streamed"))
    initial_load(streamed, base, run)
    job = StreamRefresh(spark, streamed, base, str(tmp_path / "stream"))
    job.run(root, max_files_per_trigger=1)
    job.run(root, max_files_per_trigger=1)     # a restart finds nothing new

    batch = Warehouse(spark, str(tmp_path / "batch"))
    initial_load(batch, base, run)
    incremental_refresh(batch, changed_sources(base, Feeds.read(spark, root)), run)

    def natural(wh):
        dims = {t: wh.read(t) for t in ("dim_time", "dim_local", "dim_supplier", "dim_shipper",
                                        "dim_employee", "dim_product")}
        return sorted(tuple(r) for r in FX.to_natural(wh.read("fact_sales"), dims).collect())

    got, want = natural(streamed), natural(batch)
    assert got == want
    lines = {r[0]: r for r in got}
    assert 2 not in lines and 9 in lines and lines[4][1] == 11


def test_malformed_change_rows_are_quarantined(spark, tmp_path):
    from starmart.streaming.ingest import quarantined
    root = str(tmp_path / "src")
    # Made-up, deliberately malformed change rows.
    master = [{"change_seq": 1, "changed_at": T0, "op": "Upsert", "entity": "product",
               "entity_id": 1},
              {"change_seq": 2, "changed_at": T0, "op": "upsert", "entity": "warehouse",
               "entity_id": 1},
              {"change_seq": 3, "changed_at": T0, "op": "delete", "entity": "product",
               "entity_id": 2}]
    lines = [_line_change(1, "upsert", 1, None, 1, "1", "1.00"),
             _line_change(2, "upsert", 2, 10, 1, None, "1.00"),
             _line_change(3, "delete", 3),
             _line_change(3, "delete", 3)]
    fx.write(spark, root, feeds={"master_changes": master, "line_changes": lines})
    target = str(tmp_path / "landing")
    land_feeds(spark, root, target, quarantine=True)
    got = sorted(tuple(r) for r in quarantined(spark, target).collect())
    assert got == [("line_changes", 1, "missing_required"), ("line_changes", 2, "missing_required"),
                   ("master_changes", 1, "bad_op"), ("master_changes", 2, "bad_entity")]
