"""Loads that add up, and datasets that replace each other.  Shops and files are made up for the tests."""

import os
import subprocess
import sys
import tempfile
from datetime import date, datetime, timedelta

from stockpulse.plans import analysis_jobs, export_jobs, refresh_jobs
from stockpulse.plans.publish import run_analysis
from stockpulse.sources.store import TableStore
from stockpulse.sources.tables import PRODUCT_COLUMNS, SALE_COLUMNS, STOCK_COLUMNS, ShopTables
from tests.shop import product, sale, write_shop

DAY = date(2025, 3, 31)
SALES = "transaction_id,sku,quantity,unit_price,sale_date\n"
MONDAY = {
    ("products", 1): "sku,name,category,cost_price,selling_price\nA1,Apples,Food,5,10\nB1,Bread,Food,2,4\n",
    ("inventory", 2): "sku,current_stock,snapshot_date\nA1,3,2025-03-31\nB1,900,2025-03-31\nC1,7,2025-03-31\n",
    ("sales", 3): SALES + "".join(f"M{i},A1,4,10,{DAY - timedelta(days=i)}\n" for i in range(40)) + ",A1,1,10,2025-03-31\n",
}
TUESDAY = {
    ("products", 4): "sku,name,category,cost_price,selling_price\nA1,Apples red,Food,6,11\nC1,Cocoa,Food,3,9\n",
    ("sales", 5): SALES + "M3,A1,99,10,2025-03-30\nGEN-3-41,B1,2,4,2025-03-30\nT1,D1,5,8,2025-03-31\nT2,A1,x,10,2025-03-31\n",
}


def csv_folder(*days):
    folder = tempfile.mkdtemp(prefix="uploads-")
    for kind in ("products", "inventory", "sales"):
        os.makedirs(f"{folder}/{kind}")
    for (kind, upload_id), text in {k: v for day in days for k, v in day.items()}.items():
        os.makedirs(f"{folder}/{kind}/upload_id={upload_id}")
        with open(f"{folder}/{kind}/upload_id={upload_id}/f.csv", "w") as out:
            out.write(text)
    return folder


def state(spark, folder, store):
    tables = ShopTables(spark, folder, store)
    columns = {"product_catalog": PRODUCT_COLUMNS, "stock_snapshots": STOCK_COLUMNS, "sales_ledger": SALE_COLUMNS}
    return {name: sorted(map(str, getattr(tables, name).select(*c).collect())) for name, c in columns.items()}


def test_loads_in_turn_equal_one_load_of_all_files(spark):
    kinds = {i: kind for day in (MONDAY, TUESDAY) for kind, i in day}
    folder = write_shop(
        spark, upload_files=[(i, kind, "f.csv", datetime(2025, 4, i), []) for i, kind in kinds.items()],
        product_catalog=[product("Z1", "Food", 5, 10)], sales_ledger=[sale("M5", "Z1", 1, 10, DAY)],
    )
    turns, once = (TableStore(spark, tempfile.mkdtemp(prefix="store-")) for _ in range(2))
    refresh_jobs.load_csv_uploads(spark, folder, csv_folder(MONDAY), turns)
    second = csv_folder(TUESDAY)
    alerts = refresh_jobs.refresh_shop(spark, folder, second, store=turns).collect()
    all_alerts = refresh_jobs.refresh_shop(spark, folder, csv_folder(MONDAY, TUESDAY), store=once).collect()
    found = state(spark, folder, turns)
    assert found == state(spark, folder, once) and sorted(alerts) == sorted(all_alerts)
    assert {r["product_name"] for r in alerts} >= {"Apples red"}
    assert len(found["sales_ledger"]) == 1 + 40 + 2 and len(found["product_catalog"]) == 5  # M5 and M3 are known, D1 is a stub
    commits = turns.manifest().count()
    refresh_jobs.load_csv_uploads(spark, folder, second, turns)
    assert turns.manifest().count() == commits


def test_a_loaded_export_is_what_later_jobs_analyse(spark):
    header = ["sku", "quantity", "sale_date", "unit_price"]
    lines = [(7, i + 1, ["EXP", "9", str(DAY - timedelta(days=i)), "20"]) for i in range(60)]
    folder = write_shop(
        spark, product_catalog=[product("OLD", "Food", 5, 10)], sales_ledger=[sale("T1", "OLD", 1, 10, DAY)],
        upload_files=[(7, "combined", "a.csv", datetime(2025, 4, 1), header), (8, "combined", "b.csv", datetime(2025, 4, 2), header)],
        export_lines=lines,  # the newer upload is empty and is passed over
    )
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    assert export_jobs.load_combined_upload_job(spark, folder, store=store).count() == 60
    tables = ShopTables(spark, folder, store)
    assert {r["sku"] for r in tables.product_catalog.collect()} == {r["sku"] for r in tables.sales_ledger.collect()} == {"EXP"}
    alerts = run_analysis(spark, folder, store=store, use_published=True)
    shown = analysis_jobs.priority_alerts_job(spark, folder, published=store)
    assert {r["sku"] for r in shown.collect()} <= {"EXP", None} and shown.count() == min(5, alerts.count()) > 0


def test_a_plain_local_session_works():
    code = (
        "from pyspark.sql import SparkSession\n"
        "from stockpulse.session import shared_work_dir\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "assert shared_work_dir(spark) and shared_work_dir(spark) and spark.range(3).checkpoint().count() == 3\n"
    )
    env = {k: v for k, v in os.environ.items() if k not in ("SPARK_CONF_DIR", "PYSPARK_SUBMIT_ARGS", "PYSPARK_GATEWAY_PORT", "PYSPARK_GATEWAY_SECRET")}
    env["SPARK_CONF_DIR"] = tempfile.mkdtemp(prefix="no-settings-")
    subprocess.run([sys.executable, "-c", code], check=True, env=env, timeout=300)
