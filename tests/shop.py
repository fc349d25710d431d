"""Writing small made-up shops as Parquet table folders for tests."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal

from pyspark.sql import SparkSession

SCHEMAS = {
    "product_catalog": "sku string, name string, category string, supplier_id string, cost_price decimal(10,2), "
    "selling_price decimal(10,2), supplier_lead_time_days int, created_at timestamp",
    "sales_ledger": "transaction_id string, sku string, quantity int, unit_price decimal(10,2), "
    "total_amount decimal(10,2), sale_date date, channel string, created_at timestamp",
    "stock_snapshots": "sku string, current_stock int, snapshot_date date, created_at timestamp",
    "stored_forecasts": "sku string, forecast_date date, predicted_sales decimal(12,2), lower_bound decimal(12,2), "
    "upper_bound decimal(12,2), trend_direction string, generated_at timestamp",
    "alert_log": "alert_id string, alert_type string, severity string, sku string, estimated_impact decimal(12,2), "
    "urgency_days int, recommended_action string, details string, created_at timestamp, status string",
    "upload_files": "upload_id bigint, kind string, file_name string, uploaded_at timestamp, header array<string>",
    "product_rows": "upload_id bigint, row_no int, sku string, name string, category string, supplier_id string, "
    "cost_price string, selling_price string, supplier_lead_time_days string",
    "stock_rows": "upload_id bigint, row_no int, sku string, current_stock string, snapshot_date string",
    "sale_rows": "upload_id bigint, row_no int, transaction_id string, sku string, quantity string, "
    "unit_price string, total_amount string, sale_date string, channel string",
    "export_lines": "upload_id bigint, row_no int, fields array<string>",
}

T0 = datetime(2024, 1, 1)


def write_shop(spark: SparkSession, **tables) -> str:
    """Write the given tables (lists of tuples) and empty ones for the rest; return the folder."""
    folder = tempfile.mkdtemp(prefix="shop-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def product(sku, category, cost, price, lead=7, name=None):
    return (sku, name or f"Item {sku}", category, "SUP", Decimal(str(cost)), Decimal(str(price)), lead, T0)


def sale(tid, sku, qty, price, day, total=None):
    price = Decimal(str(price))
    total = Decimal(str(total)) if total is not None else price * qty
    return (tid, sku, qty, price, total, day, "offline", datetime.combine(day, datetime.min.time()))


def snapshot(sku, stock, day):
    return (sku, stock, day, datetime.combine(day, datetime.min.time()))
