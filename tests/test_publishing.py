"""Publishing: commits that are whole or absent, results that follow their inputs, and jobs that build on each other."""

import glob
import tempfile
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from stockpulse.config import DEFAULT_CONFIG
from stockpulse.operators.alerts import refresh_open_alerts
from stockpulse.operators.history import alert_accuracy
from stockpulse.plans.publish import default_store, run_analysis
from stockpulse.sources.store import TableStore
from tests.shop import SCHEMAS, product, sale, snapshot, write_shop

LAST = date(2025, 3, 31)


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def _shop(spark, **more):
    # a made-up shop: A1 sells four a day and runs out, B1 has stock for long
    sales = [sale(f"T{sku}{d}", sku, qty, 10, LAST - timedelta(days=d)) for d in range(60) for sku, qty in (("A1", 4), ("B1", 1))]
    tables = {
        "product_catalog": [product("A1", "Food", 5, 10), product("B1", "Toys", 5, 10)],
        "sales_ledger": sales,
        "stock_snapshots": [snapshot("A1", 12, LAST), snapshot("B1", 900, LAST)],
    }
    return write_shop(spark, **(tables | more))


def test_a_commit_of_several_tables_is_one_file(spark):
    store = _store(spark)
    entries = [(name, "k", store.write_attempt(spark.range(3), name, "k")) for name in ("one", "two")]
    assert store.read("one") is None and store.latest("two") is None  # written, but a stop here publishes nothing
    store.commit(entries)
    assert len(glob.glob(f"{store.root}/_manifest/**/*.parquet", recursive=True)) == 1
    assert store.read("one").count() == store.latest("two").count() == 3


def test_a_run_follows_its_settings_and_tables(spark):
    folder, store = _shop(spark), _store(spark)
    first = run_analysis(spark, folder, store=store).collect()
    assert run_analysis(spark, folder, store=store).collect() == first
    assert [r["sku"] for r in first if r["alert_type"] == "INVENTORY_STOCK_OUT"] == ["A1"]
    published = store.manifest().count()
    run_analysis(spark, folder, cfg=replace(DEFAULT_CONFIG, priority_list_size=9), store=store)
    assert store.manifest().count() == 2 * published
    spark.createDataFrame([snapshot("A1", 5000, LAST + timedelta(days=1))], SCHEMAS["stock_snapshots"]).write.mode(
        "append").parquet(f"{folder}/stock_snapshots.parquet")
    again = run_analysis(spark, folder, store=store).collect()
    assert not [r for r in again if r["alert_type"] == "INVENTORY_STOCK_OUT"]


def test_store_of_a_remote_folder_does_not_depend_on_the_working_folder(spark, monkeypatch):
    here = default_store(spark, "s3a://bucket/shop/").root
    monkeypatch.chdir(tempfile.mkdtemp(prefix="elsewhere-"))
    assert default_store(spark, "s3a://bucket/shop").root == here


def test_refreshed_alerts_hold_large_impacts(spark):
    row = ("i", "REVENUE", "HIGH", None, Decimal("1.00"), 1, "act", None, datetime(2025, 1, 1), "RESOLVED")
    stored = spark.createDataFrame([row, ("o", *row[1:9], "OPEN")], SCHEMAS["alert_log"])
    wide = SCHEMAS["alert_log"].replace("decimal(12,2)", "decimal(18,2)")
    fresh = spark.createDataFrame([("n", *row[1:4], Decimal("20000000000.00"), *row[5:9], "OPEN")], wide)
    got = refresh_open_alerts(stored, fresh)
    assert {(r["alert_id"], r["estimated_impact"]) for r in got.collect()} == {("i", Decimal("1.00")), ("n", Decimal("20000000000.00"))}
    assert dict(got.dtypes)["estimated_impact"] == "decimal(18,2)"


def test_accuracy_counts_only_stock_outs_the_log_could_foresee(spark):
    def alert(i, sku, day):
        return (i, "INVENTORY_STOCK_OUT", "HIGH", sku, Decimal("1"), 1, "", None, datetime.combine(day, datetime.min.time()), "OPEN")

    start = date(2025, 3, 1)
    alerts = spark.createDataFrame([alert("a", "A1", start), alert("b", "B1", start + timedelta(days=20))], SCHEMAS["alert_log"])
    outs = [snapshot("A1", 0, start + timedelta(days=3)), snapshot("B1", 0, start + timedelta(days=18)), snapshot("A1", 0, start + timedelta(days=7))]
    daily = spark.createDataFrame([], "sku string, sale_date date, units long")
    got = {r["metric"]: r for r in alert_accuracy(alerts, spark.createDataFrame(outs, SCHEMAS["stock_snapshots"]), daily, LAST).collect()}
    assert (got["stockout_recall"]["numerator"], got["stockout_recall"]["denominator"]) == (1, 2)
