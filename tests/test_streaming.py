"""Streams resume from their checkpoint without losing or repeating rows."""

import tempfile
from datetime import date, datetime
from decimal import Decimal

from stockpulse.operators.ledger import clean_sales_ledger, daily_sku_sales
from stockpulse.sources.store import TableStore
from stockpulse.streaming import jobs
from tests.shop import SCHEMAS


def _ledger_rows(ids, day, landed):
    return [(f"T{i}", f"S{i % 3}", 1 + i % 4, Decimal("2.50"), Decimal("2.50") * (1 + i % 4), day, "offline", landed)
            for i in ids]


def test_daily_units_resume_after_a_stop(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    schema = SCHEMAS["sales_ledger"]
    first = _ledger_rows(range(0, 20), date(2025, 3, 1), datetime(2025, 3, 1, 9))
    second = _ledger_rows(range(20, 30), date(2025, 3, 2), datetime(2025, 3, 2, 9))
    # late rows for a day long past, and a re-delivered copy of T3
    late = _ledger_rows(range(30, 35), date(2025, 1, 15), datetime(2025, 3, 3, 9)) + first[3:4]
    store = TableStore(spark, f"{root}/store")

    def land(rows, name):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/landing/{name}")

    def run():
        return jobs.daily_units_stream(spark, f"{root}/landing/*", spark.createDataFrame([], schema).schema,
                                       store, f"{root}/checkpoint")

    land(first, "a")
    land(second, "b")
    run()
    land(late, "c")
    got = run()
    everything = spark.createDataFrame(first + second + late, schema)
    want = daily_sku_sales(clean_sales_ledger(everything))
    cols = ["sku", "sale_date", "units", "revenue", "transactions"]
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.select(*cols).collect()))
    again = run()
    assert again.count() == got.count()


def test_sale_uploads_landing_together_count_in_their_order_and_resume(spark):
    # made-up uploads: 5 is earlier than 4, and 6 lands after a stop
    root = tempfile.mkdtemp(prefix="stream-")
    uploads = spark.createDataFrame(
        [(n, "sales", "s.csv", datetime(2025, 1, day), []) for n, day in ((4, 3), (5, 2), (6, 4))], SCHEMAS["upload_files"]
    )
    ledger = spark.createDataFrame(_ledger_rows([0], date(2025, 1, 1), datetime(2025, 1, 1)), SCHEMAS["sales_ledger"])
    landed = {
        4: [(4, 1, "X", "A", "1", "2", "", "2025-01-02", ""), (4, 2, "T0", "A", "1", "2", "", "2025-01-02", "")],
        5: [(5, 1, "X", "A", "3", "2", "", "2025-01-02", ""), (5, 2, "", "A", "0", "2", "", "2025-01-02", "")],
        6: [(6, 1, "X", "A", "9", "2", "", "2025-01-02", ""), (6, 2, "Y", "B", "1", "2", "", "2025-01-02", "")],
    }
    schema = spark.createDataFrame([], SCHEMAS["sale_rows"]).schema
    store = TableStore(spark, f"{root}/store")

    def run(*numbers):
        for n in numbers:
            spark.createDataFrame(landed[n], schema).coalesce(1).write.parquet(f"{root}/landing/{n}")
        rows = jobs.sale_uploads_stream(spark, f"{root}/landing/*", schema, uploads, ledger, store, f"{root}/checkpoint")
        return sorted((r["upload_id"], r["row_no"], r["transaction_id"], r["quantity"]) for r in rows.collect())

    assert run(4, 5) == [(5, 1, "X", 3)]
    assert run(6) == run() == [(5, 1, "X", 3), (6, 2, "Y", 1)]
    assert [(r["upload_id"], r["row_no"]) for r in store.read("streamed_sale_rejects").collect()] == [(5, 2)]
