"""From CSV files to alerts: load the uploads, publish the shop's tables, analyse them."""

from __future__ import annotations

import uuid
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import ingest as ig
from stockpulse.operators.ledger import resolve_reference_date
from stockpulse.plans.context import utc_today
from stockpulse.plans.ingest_jobs import UploadBatch
from stockpulse.plans.publish import default_store, run_analysis
from stockpulse.sources.csv_files import scan_csv_files
from stockpulse.sources.store import TableStore
from stockpulse.sources.tables import PRODUCT_COLUMNS, SALE_COLUMNS, STOCK_COLUMNS, ShopTables

CSV_COLUMNS = {"products": PRODUCT_COLUMNS, "inventory": STOCK_COLUMNS, "sales": SALE_COLUMNS}


def read_csv_uploads(spark: SparkSession, csv_folder: str) -> dict[str, DataFrame]:
    """The rows of every upload file in ``csv_folder/<kind>/upload_id=<id>/``, by kind."""
    rows = {}
    for kind, columns in CSV_COLUMNS.items():
        scanned = scan_csv_files(spark, f"{csv_folder}/{kind}", columns)
        if "upload_id" not in scanned.columns:  # a folder without files has no partitions
            scanned = scanned.withColumn("upload_id", F.lit(None))
        rows[kind] = scanned.select(F.col("upload_id").cast("long").alias("upload_id"), "row_no", *columns)
    return rows


def load_csv_uploads(spark: SparkSession, data_dir: str, csv_folder: str, store: TableStore,
                     today: date | None = None) -> None:
    """Add upload files to the shop's tables: catalogue, stock, new sales and rejects are published as one commit.

    The first load starts from the tables in ``data_dir``, each later one from
    what the loads before it left in ``store``.  A commit names the uploads it
    holds, and these are skipped from then on: loading a file again changes
    nothing.  Within a load, files count in the order of their upload times in
    ``upload_files``.  Loads in that order give the same tables as one load of
    all files.
    """
    known = {i for _, covers in store.commits_since("loaded_sales", "sales_ledger").values() for i in covers or []}
    rows = {kind: df.filter(~F.col("upload_id").isin(*known)) if known else df
            for kind, df in read_csv_uploads(spark, csv_folder).items()}
    today = today or resolve_reference_date(ShopTables(spark, data_dir).sales_ledger, utc_today())
    b = UploadBatch(spark, data_dir, today, rows=rows, published=store)
    checked = b.checked()
    ids = reduce(DataFrame.union, [df.select("upload_id") for df in checked.values()]).distinct()
    new = sorted(r["upload_id"] for r in ids.collect())
    if not new:
        return
    valid = {kind: df.filter(F.col("reason").isNull()) for kind, df in checked.items()}
    # every id generated here gets its hash, so that an id given in a later file cannot equal it
    sales = ig.sales_to_append(b.tables.sales_ledger, valid["sales"], valid["sales"].select("transaction_id"))
    store.publish(
        {
            "product_catalog": ig.merge_products(b.tables.product_catalog, valid["products"]),
            "stub_products": b.stubs(),
            "stock_snapshots": ig.merge_stock(b.tables.stock_snapshots, valid["inventory"]),
            "loaded_sales": sales,
            "upload_rejects": ig.rejects(checked),
        },
        f"load-{new[0]}-{uuid.uuid4().hex[:12]}",
        covers=new,
    )


def refreshed_shop_store(spark: SparkSession, data_dir: str) -> TableStore:
    """Where ``refresh_shop`` publishes; pass it as ``published`` to the jobs that show alerts and forecasts."""
    return TableStore(spark, f"{default_store(spark, data_dir).root}/refreshed-shop")


def refresh_shop(spark: SparkSession, data_dir: str, csv_folder: str, run_ts: datetime | None = None,
                 today: date | None = None, store: TableStore | None = None) -> DataFrame:
    """Add the upload files to what earlier loads left, rerun the analysis on the loaded tables and list its alerts by product name."""
    store = store or refreshed_shop_store(spark, data_dir)
    load_csv_uploads(spark, data_dir, csv_folder, store, today)
    alerts = run_analysis(spark, data_dir, run_ts, store=store, use_published=True)
    names = ShopTables(spark, data_dir, store).product_catalog.select("sku", F.col("name").alias("product_name"))
    return alerts.join(names, "sku", "left").select(
        "alert_type", "severity", "sku", "product_name", "estimated_impact", "urgency_days"
    )
