"""Writes that stop midway, exact amounts over the whole column range, and unknown operations."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starmart.functions.expressions import line_amount
from starmart.operators.changes import merge_changes
from starmart.plans.load import initial_load
from starmart.plans.refresh import incremental_refresh
from starmart.plans.warehouse import Warehouse
from starmart.session import build_session
from starmart.streaming.aggregates import ProductLineTotals
from tests import fixture_data as fx

RUN = dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)
LATER = dt.datetime(2030, 1, 2, tzinfo=dt.timezone.utc)


def _natural(wh):
    return sorted(tuple(r) for r in wh.read("fact_sales").drop("last_update").collect())


def test_next_refresh_finishes_a_stopped_write(spark, tmp_path, monkeypatch):
    moved = fx.replace_row(fx.SUPPLIERS, 1, company="Acme Two")
    expected = Warehouse(spark, str(tmp_path / "undisturbed"))
    initial_load(expected, fx.sources(spark), RUN)
    incremental_refresh(expected, fx.sources(spark, providers=moved), LATER)

    wh = Warehouse(spark, str(tmp_path / "stopped"))
    initial_load(wh, fx.sources(spark), RUN)
    # the write is stopped after Spark has already emptied the fact's folders
    def stop(self, table, staged, years):
        for year in years or []:
            self.spark.createDataFrame([], self.read(table).drop("order_year").schema) \
                .write.mode("overwrite").parquet(f"{self.path(table)}/order_year={year}")
        raise OSError("disk full")
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_replace", stop)
        with pytest.raises(OSError):
            incremental_refresh(wh, fx.sources(spark, providers=moved), LATER)
    assert _natural(wh) != _natural(expected)
    incremental_refresh(wh, fx.sources(spark, providers=moved), LATER)
    assert _natural(wh) == _natural(expected)


@pytest.mark.parametrize("quantity,price,discount,amount", [
    ("1", "1000", 0.33333, "666.6700"),
    ("20000000000", "3", 0.0, "60000000000.0000"),
    ("3", "0.3333", 0.125, "0.8749"),
    ("99999999999999.9999", "1", 0.1, "89999999999999.9999"),
])
def test_line_amount_is_exact(spark, quantity, price, discount, amount):
    row = spark.range(1).select(line_amount(
        F.lit(Decimal(quantity)).cast("decimal(18,4)"), F.lit(Decimal(price)).cast("decimal(19,4)"), F.lit(discount)))
    assert row.first()[0] == Decimal(amount)


def test_only_deletes_remove_rows(spark):
    base = spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "c", "x")], "id long, v string, other string")
    latest = spark.createDataFrame([(1, "Upsert", "z"), (2, "delete", None), (3, "upsert", None), (4, "upsert", "n"),
                                    (5, "Upsert", "n"), (6, "delete", None)], "key long, op string, v string")
    got = sorted(tuple(r) for r in merge_changes(base, latest, "key", ["v"]).collect())
    assert got == [(1, "a", "x"), (3, None, "x"), (4, "n", None)]


def test_stopped_seed_is_written_again(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(1, 7, Decimal(2), Decimal(3), 0.0)],
                                  "id long, product_id long, quantity decimal(18,4), unit_price decimal(19,4), discount double")
    totals = ProductLineTotals(spark, str(tmp_path))
    write = ProductLineTotals._write
    with monkeypatch.context() as m:
        m.setattr(ProductLineTotals, "_write",
                  lambda self, df, path, epoch: write(self, df, path, epoch) if path.endswith("lines") else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            totals.seed(lines)
    totals.seed(lines)
    totals.seed(lines)
    assert [r.product_id for r in totals.totals().collect()] == [7]


def test_session_keeps_existing_settings(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions"), spark.sparkContext.master
    again = build_session()
    assert (again.conf.get("spark.sql.shuffle.partitions"), again.sparkContext.master) == before
