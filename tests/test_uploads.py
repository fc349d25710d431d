"""Upload validation, merges, stubs, resumable ingest, export layouts and CSV round trips."""

import csv
import glob
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpulse.functions.frames import spread_rows
from stockpulse.plans import export_jobs as X
from tests.shop import product, sale, write_shop

PRODUCT_HEADER = ["sku", "name", "category", "supplier_id", "cost_price", "selling_price", "supplier_lead_time_days"]
SALE_HEADER = ["transaction_id", "sku", "quantity", "unit_price", "total_amount", "sale_date", "channel"]


def upload(uid, kind, day, header):
    return (uid, kind, f"{kind}.csv", datetime(2025, 1, day), header)


@pytest.fixture(scope="module")
def upload_shop(spark):
    # made-up uploads with planted defects
    uploads = [
        upload(1, "products", 1, PRODUCT_HEADER),
        upload(2, "inventory", 2, ["sku", "current_stock", "snapshot_date"]),
        upload(3, "sales", 3, SALE_HEADER),
        upload(4, "products", 4, PRODUCT_HEADER),
        upload(5, "sales", 5, SALE_HEADER),
        upload(6, "sales", 6, SALE_HEADER),
    ]
    product_rows = [
        (1, 1, "A1", "Alpha", "Food", "", "10", "15.5", ""),
        (1, 2, " A2 ", "Beta", "Food", "S9", "5.0", "7", "2.5"),        # fractional lead time
        (1, 3, "A3", "", "Food", None, "1", "2", None),                  # missing name
        (1, 4, "A4", "Gamma", "Toys", None, "NaN", "2", "4"),            # bad cost
        (1, 5, "A5", "Delta", "Toys", None, "", "-3", "abc"),           # blank cost is 0, lead 7
        (4, 1, "A1", "Alpha v2", "Food", "S1", "11", "16", "5.0"),       # later row wins
        (4, 2, "A6", "x" * 256, "Food", None, "1", "1", None),          # name too long
    ]
    stock_rows = [
        (2, 1, "A1", "5.0", "2025-01-02"),
        (2, 2, "Z9", "3", ""),                                            # unknown sku, today
        (2, 3, "A5", "-3", "2025-01-02"),                                 # negative stock
        (2, 4, "A5", "4", "2025-02-30"),                                  # impossible date
        (2, 5, "A5", "", "1/2/25"),                                       # blank stock is 0
    ]
    sale_rows = [
        (3, 1, "T1", "A1", "2", "10", "", "2025-01-03", ""),              # total from qty x price
        (3, 2, "", "N7", "1", "4.5", "0", "1/3/2025", "web"),             # generated id, unknown sku
        (3, 3, "T2", "A1", "0", "10", "", "2025-01-03", ""),              # quantity 0
        (3, 4, "T1", "A1", "9", "10", "", "2025-01-03", ""),              # repeats T1: first wins
        (5, 1, "OLD", "A1", "1", "10", "", "2025-01-05", ""),             # already in the ledger
        (5, 2, "T3", "N7", "1", "9.99", "12", "2025-01-05", ""),          # later mention of N7
        (6, 1, "T3", "A1", "1", "1", "", "2025-01-06", ""),              # T3 taken by upload 5
        (6, 2, "T4", "N8", "2", "1,299.00", "", "2025-01-06", ""),        # bad price
    ]
    ledger = [sale("OLD", "A1", 1, 10, date(2024, 12, 30))]
    catalogue = [product("A9", "Food", 1, 2)]
    return write_shop(spark, upload_files=uploads, product_rows=product_rows, stock_rows=stock_rows,
                      sale_rows=sale_rows, sales_ledger=ledger, product_catalog=catalogue)


@pytest.fixture(scope="module")
def export_shop(spark):
    uploads = [
        (10, "combined", "a.csv", datetime(2025, 1, 1),
         ["Invoice ID", "Product line", "Unit price", "Quantity", "Total", "Date", "Payment", "Cost of goods sold"]),
        (11, "combined", "b.csv", datetime(2025, 1, 2),
         ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]),
        (12, "combined", "c.csv", datetime(2025, 1, 3),
         ["sku", "quantity", "sale_date", "unit_price", "total_amount", "transaction_id"]),
        (13, "combined", "d.csv", datetime(2025, 1, 4), ["foo", "bar"]),
        (14, "combined", "e.csv", datetime(2025, 1, 5), ["sku", "qty", "date"]),
    ]
    lines = [
        (10, 1, ["A-1", "Home & garden", "12.5", "4", "52.5", "3/8/2019", "Ewallet", "36"]),
        (11, 1, ["900", "X1", "Tin mug", "6", "12/1/2010 8:26", "2.50", "1", "UK"]),
        (11, 2, ["C901", "X1", "Tin mug", "-6", "12/1/2010 9:00", "2.50", "1", "UK"]),
        (12, 1, ["K1", "10", "2024-02-03", "5", "", ""]),
        (13, 1, ["x", "y"]),
    ]
    return write_shop(spark, upload_files=uploads, export_lines=lines)


def test_layouts(spark, export_shop):
    got = {r["upload_id"]: (r["format"], r["data_rows"]) for r in X.detect_export_layout_job(spark, export_shop).collect()}
    assert got == {10: ("supermarket", 1), 11: ("online_retail", 2), 12: ("sales_only", 1), 13: (None, 1), 14: (None, 0)}


def test_one_row_exports(spark, export_shop):
    sm_p = X.split_supermarket_products_job(spark, export_shop).first()
    assert sm_p["sku"] == "home--garden-12_50" and sm_p["cost_price"] == Decimal("9.00")
    sm_s = X.split_supermarket_sales_job(spark, export_shop).first()
    assert (sm_s["transaction_id"], sm_s["total_amount"], sm_s["sale_date"], sm_s["channel"]) == (
        "A-1", Decimal("52.50"), date(2019, 3, 8), "online")
    or_s = X.split_online_retail_sales_job(spark, export_shop).collect()
    assert [(r["transaction_id"], r["total_amount"], r["sale_date"]) for r in or_s] == [
        ("900-0", Decimal("15.00"), date(2010, 12, 1))]
    assert X.split_online_retail_products_job(spark, export_shop).first()["cost_price"] == Decimal("1.75")
    so_s = X.split_sales_only_sales_job(spark, export_shop).first()
    assert (so_s["transaction_id"], so_s["total_amount"], so_s["channel"]) == ("tx-1", Decimal("50.00"), "offline")
    assert X.split_sales_only_products_job(spark, export_shop).first()["cost_price"] == Decimal("3.50")
    stock = {r["upload_id"]: r["current_stock"]
             for r in X.split_export_inventory_job(spark, export_shop, today=date(2025, 1, 9)).collect()}
    assert stock == {10: 21, 11: 16, 12: 23}


def test_large_tables_are_dealt_out_in_small_parts(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = spark.range(100 * cores).coalesce(1)
    assert spread_rows(rows, ["id"], rows_per_task=100).rdd.getNumPartitions() == 1
    parts = spread_rows(rows, ["id"], rows_per_task=20)
    assert max(parts.groupBy(F.spark_partition_id()).count().toPandas()["count"]) <= 60 and parts.count() == 100 * cores
