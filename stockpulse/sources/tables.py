"""Reading the shop's stored tables and raw uploads from a folder of Parquet files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.sources.store import TableStore

# the columns each table carries, in table order
TABLE_COLUMNS: dict[str, list[str]] = {
    "product_catalog": [
        "sku", "name", "category", "supplier_id", "cost_price", "selling_price",
        "supplier_lead_time_days", "created_at",
    ],
    "sales_ledger": [
        "transaction_id", "sku", "quantity", "unit_price", "total_amount", "sale_date",
        "channel", "created_at",
    ],
    "stock_snapshots": ["sku", "current_stock", "snapshot_date", "created_at"],
    "stored_forecasts": [
        "sku", "forecast_date", "predicted_sales", "lower_bound", "upper_bound",
        "trend_direction", "generated_at",
    ],
    "alert_log": [
        "alert_id", "alert_type", "severity", "sku", "estimated_impact", "urgency_days",
        "recommended_action", "details", "created_at", "status",
    ],
    "upload_files": ["upload_id", "kind", "file_name", "uploaded_at", "header"],
    "product_rows": [
        "upload_id", "row_no", "sku", "name", "category", "supplier_id", "cost_price",
        "selling_price", "supplier_lead_time_days",
    ],
    "stock_rows": ["upload_id", "row_no", "sku", "current_stock", "snapshot_date"],
    "sale_rows": [
        "upload_id", "row_no", "transaction_id", "sku", "quantity", "unit_price",
        "total_amount", "sale_date", "channel",
    ],
    "export_lines": ["upload_id", "row_no", "fields"],
}

PRODUCT_COLUMNS = TABLE_COLUMNS["product_catalog"][:7]
STOCK_COLUMNS = TABLE_COLUMNS["stock_snapshots"][:3]
SALE_COLUMNS = TABLE_COLUMNS["sales_ledger"][:7]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; only the columns a plan uses are scanned."""
    return spark.read.parquet(table_path(data_dir, name))


def files_version(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A digest of the tables' files (name, size, time of change) that changes whenever a table does.

    Only the file listing is read, never the data.
    """
    digest = hashlib.sha1()
    for name in sorted(names):
        files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(table_path(data_dir, name))
        row = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
        digest.update(f"{name}:{row[0]}:{row[1]}".encode())
    return digest.hexdigest()[:16]


def content_version(df: DataFrame) -> str:
    """A digest of a table's rows that does not depend on their order."""
    columns = [F.to_json(F.struct("*"))]
    row = df.agg(F.count("*"), F.bit_xor(F.xxhash64(*columns)), F.sum(F.xxhash64(*columns) % 1_000_003)).first()
    return hashlib.sha1(str(tuple(row)).encode()).hexdigest()[:16]


# where jobs publish the new state of a stored table
PUBLISHED_AS = {
    "product_catalog": "product_catalog", "stock_snapshots": "stock_snapshots",
    "stored_forecasts": "forecasts", "alert_log": "alerts",
}


def dataset_tables(tables: ShopTables, products: DataFrame, stock: DataFrame, sales: DataFrame) -> dict[str, DataFrame]:
    """What to publish, as one commit, for a dataset to replace the shop's: later readers see only this."""
    return {
        "product_catalog": products,
        "stub_products": products.limit(0),
        "stock_snapshots": stock,
        "sales_ledger": sales,
        "ledger_appends": sales.limit(0),
        "forecasts": tables.stored_forecasts.limit(0),
        "alerts": tables.alert_log.limit(0),
    }


class ShopTables:
    """Lazy access to the tables of one data folder.

    With a ``store``, a table that jobs have published there is read in its
    newest published state.  The ledger is the folder's, or that of the last
    dataset to replace it (see ``dataset_tables``), with all sales loaded since.
    """

    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.store = store

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_COLUMNS:
            raise AttributeError(name)
        table = read_table(self.spark, self.data_dir, name)
        if self.store is None:
            return table
        if name == "sales_ledger":
            replaced = self.store.latest("sales_ledger")
            parts = [replaced, self.store.latest("ledger_appends"), self.store.read_since("loaded_sales", "sales_ledger")]
            ledger = table if replaced is None else table.limit(0)
            for part in parts:
                if part is not None:
                    ledger = ledger.unionByName(part.select(*SALE_COLUMNS), allowMissingColumns=True)
            return ledger
        published = self.store.latest(PUBLISHED_AS[name]) if name in PUBLISHED_AS else None
        if published is None:
            return table
        published = published.select(*(c for c in TABLE_COLUMNS[name] if c in published.columns))
        if name == "product_catalog" and (stubs := self.store.latest("stub_products")) is not None:
            # products that stock or sales files mentioned before anybody catalogued them
            published = published.unionByName(stubs.join(published, "sku", "left_anti").select(*published.columns))
        return published
