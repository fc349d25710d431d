"""The last-sale index refreshed in steps equals a scan of the whole ledger."""

import tempfile
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from stockpulse.operators.inventory import days_since_last_sale
from stockpulse.plans.indexes import refresh_last_sale_index
from stockpulse.sources.store import TableStore
from tests.shop import write_shop


def _row(tid, sku, day, landed):
    return (tid, sku, 1, Decimal("1.00"), Decimal("1.00"), day, "offline", landed)


def test_index_refreshes_incrementally(spark):
    early = [_row("a", "S1", date(2025, 1, 5), datetime(2025, 1, 5)), _row("b", "S2", date(2025, 1, 6), datetime(2025, 1, 6))]
    later = [_row("c", "S1", date(2025, 2, 1), datetime(2025, 2, 1)),
             _row("d", "S2", date(2025, 1, 2), datetime(2025, 2, 2)),   # lands late, older sale: no change
             _row("a", "S1", date(2025, 1, 5), datetime(2025, 2, 3))]   # re-delivered copy
    store = TableStore(spark, tempfile.mkdtemp())
    first = write_shop(spark, sales_ledger=early)
    got1 = {r["sku"]: r["last_sale_date"] for r in refresh_last_sale_index(spark, first, store).collect()}
    assert got1 == {"S1": date(2025, 1, 5), "S2": date(2025, 1, 6)}
    second = write_shop(spark, sales_ledger=early + later)
    index = refresh_last_sale_index(spark, second, store)
    got2 = {r["sku"]: r["last_sale_date"] for r in index.collect()}
    assert got2 == {"S1": date(2025, 2, 1), "S2": date(2025, 1, 6)}
    assert refresh_last_sale_index(spark, second, store).count() == 2
    skus = spark.createDataFrame([("S1",), ("S2",), ("S3",)], "sku string")
    ledger = spark.read.parquet(f"{second}/sales_ledger.parquet")
    via_index = days_since_last_sale(skus, index.select("sku", F.col("last_sale_date").alias("sale_date")), date(2025, 2, 3))
    via_scan = days_since_last_sale(skus, ledger, date(2025, 2, 3))
    assert sorted(map(tuple, via_index.collect())) == sorted(map(tuple, via_scan.collect()))
