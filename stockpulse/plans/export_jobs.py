"""Jobs over combined uploads: detect layouts, split them, load the newest one."""

from __future__ import annotations

from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.frames import combine_one_row
from stockpulse.operators import exports as ex
from stockpulse.operators.ledger import resolve_reference_date
from stockpulse.plans.context import utc_today
from stockpulse.plans.publish import default_store
from stockpulse.session import shared_work_dir
from stockpulse.sources.store import TableStore
from stockpulse.sources.tables import ShopTables, dataset_tables, files_version

FORMATS = ["supermarket", "online_retail", "sales_only"]


class ExportBatch:
    """The combined uploads of one data folder, or one of them, with cells located and typed once."""

    def __init__(self, spark: SparkSession, data_dir: str, today: date | None = None, upload_id: int | None = None):
        self.spark = spark
        self.tables = ShopTables(spark, data_dir)
        self._today = today
        self.upload_id = upload_id
        self._kept: dict[str, DataFrame] = {}

    @property
    def today(self) -> date:
        if self._today is None:
            self._today = resolve_reference_date(self.tables.sales_ledger, utc_today())
        return self._today

    @cached_property
    def layouts(self) -> DataFrame:
        chosen = F.lit(True) if self.upload_id is None else F.col("upload_id") == self.upload_id
        return ex.detect_layouts(self.tables.upload_files.filter(chosen), self.tables.export_lines.filter(chosen))

    @cached_property
    def cells(self) -> DataFrame:
        shared_work_dir(self.spark)
        lines = self.tables.export_lines
        if self.upload_id is not None:
            lines = lines.filter(F.col("upload_id") == self.upload_id)
        return ex.export_cells(self.layouts, lines).checkpoint(eager=True)

    def kept(self, fmt: str) -> DataFrame:
        """The lines of one layout that count as sales; other layouts are not computed."""
        if fmt not in self._kept:
            keep = {
                "supermarket": ex.supermarket_kept,
                "online_retail": ex.online_retail_kept,
                "sales_only": ex.sales_only_kept,
            }[fmt]
            self._kept[fmt] = keep(self.cells)
        return self._kept[fmt]

    def products(self, fmt: str) -> DataFrame:
        if fmt == "supermarket":
            return ex.split_supermarket_products(self.cells)
        if fmt == "online_retail":
            return ex.split_online_retail_products(self.kept(fmt))
        return ex.split_sales_only_products(self.kept(fmt))

    def sales(self, fmt: str) -> DataFrame:
        split = {
            "supermarket": ex.split_supermarket_sales,
            "online_retail": ex.split_online_retail_sales,
            "sales_only": ex.split_sales_only_sales,
        }[fmt]
        return split(self.kept(fmt))

    def all_products(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.products(f).withColumn("format", F.lit(f)) for f in FORMATS])

    def all_sales(self) -> DataFrame:
        return reduce(DataFrame.unionByName, [self.sales(f) for f in FORMATS])

    def all_kept(self) -> DataFrame:
        cols = ["upload_id", "sku", "_qty"]
        return reduce(DataFrame.unionByName, [self.kept(f).select(*cols) for f in FORMATS])

    def inventory(self) -> DataFrame:
        return ex.estimate_inventory(self.all_products(), self.all_kept(), self.today)


def detect_export_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout and data row count of every combined upload (null format: not loadable)."""
    return ExportBatch(spark, data_dir).layouts.select("upload_id", "format", "data_rows")


def export_layout_errors(layouts: DataFrame) -> DataFrame:
    """Combined uploads that cannot be loaded, with the reason."""
    return layouts.filter(F.col("format").isNull()).select(
        "upload_id",
        F.when(F.col("data_rows") == 0, "no data rows").otherwise("no recognised export layout").alias("error"),
    )


def normalize_export_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date cell of every recognised export line read as a date, month first."""
    return ex.normalize_export_dates(ExportBatch(spark, data_dir).cells)


def split_supermarket_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product per product line and price of each supermarket export, costed from cost of goods sold."""
    return ExportBatch(spark, data_dir).products("supermarket")


def split_supermarket_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical sales of each supermarket export, one per invoice id."""
    return ExportBatch(spark, data_dir).sales("supermarket")


def split_online_retail_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One product per stock code of each online-retail export, from its first kept line."""
    return ExportBatch(spark, data_dir).products("online_retail")


def split_online_retail_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical sales of each online-retail export; returns and unpriced lines drop out."""
    return ExportBatch(spark, data_dir).sales("online_retail")


def split_sales_only_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A placeholder product per sku of each sales-only export."""
    return ExportBatch(spark, data_dir).products("sales_only")


def split_sales_only_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical sales of each sales-only export with default prices, totals and ids."""
    return ExportBatch(spark, data_dir).sales("sales_only")


def split_export_inventory_job(spark: SparkSession, data_dir: str, today: date | None = None,
                               store: TableStore | None = None) -> DataFrame:
    """Split every combined upload, publish the three tables and return the estimated starting stock.

    An upload that yields no products or no sales is refused: it gives no rows
    and is published with the reason.  ``today`` dates the snapshots; it
    defaults to the latest sale date of the stored ledger, so reruns over the
    same data agree.
    """
    b = ExportBatch(spark, data_dir, today)
    store = store or default_store(spark, data_dir)
    key = f"split-{b.today:%Y%m%d}-{files_version(spark, data_dir, ['upload_files', 'export_lines'])}"
    if not store.is_committed("split_inventory", key):
        products, sales = b.all_products(), b.all_sales()
        found = products.select("upload_id", F.lit(1).alias("p"), F.lit(0).alias("s")).unionByName(
            sales.select("upload_id", F.lit(0).alias("p"), F.lit(1).alias("s"))
        ).groupBy("upload_id").agg(F.max("p").alias("p"), F.max("s").alias("s")).checkpoint()
        whole = found.filter("p = 1 and s = 1").select("upload_id")
        refused = b.layouts.filter(F.col("format").isNotNull()).join(found, "upload_id", "left").filter(
            "coalesce(p, 0) = 0 or coalesce(s, 0) = 0"
        ).select("upload_id", F.when(F.coalesce("p", F.lit(0)) == 0, "no products").otherwise("no sales").alias("error"))
        store.publish(
            {
                "split_products": products.join(whole, "upload_id", "left_semi"),
                "split_sales": sales.join(whole, "upload_id", "left_semi"),
                "split_inventory": b.inventory().join(whole, "upload_id", "left_semi"),
                "split_refusals": export_layout_errors(b.layouts).unionByName(refused),
            },
            key,
        )
    return store.read("split_inventory", key)


def load_combined_upload_job(spark: SparkSession, data_dir: str, today: date | None = None,
                             store: TableStore | None = None) -> DataFrame:
    """Replace the dataset with the newest loadable combined export; returns its sales.

    An upload qualifies when its layout is recognised and its split yields at
    least one product and one sale.  Uploads are tried from the newest by
    (uploaded_at, upload_id), and only those tried are split.  The products,
    estimated stock and sales of the first that qualifies are published as the
    shop's dataset with empty forecasts and alerts, together with a load report
    (format and counts before ids collapse).  Jobs that read published tables
    then start from it.  Nothing qualifies: no rows, and only the layout errors
    are published.
    """
    every = ExportBatch(spark, data_dir, today)
    store = store or default_store(spark, data_dir)
    version = files_version(spark, data_dir, ["upload_files", "export_lines"])
    newest_first = every.layouts.filter(F.col("format").isNotNull()).orderBy(F.desc("uploaded_at"), F.desc("upload_id"))
    for upload_id, fmt in newest_first.select("upload_id", "format").toLocalIterator():
        b = ExportBatch(spark, data_dir, every.today, upload_id)
        products, sales = b.products(fmt), b.sales(fmt)
        if products.isEmpty() or sales.isEmpty():
            continue
        key = f"combined-{upload_id}-{b.today:%Y%m%d}-{version}"
        stock = b.inventory()
        dataset = dataset_tables(b.tables, products, stock, sales)
        if not store.make_current(list(dataset), key):
            report = combine_one_row(
                products.agg(F.count(F.lit(1)).alias("products")),
                stock.agg(F.count(F.lit(1)).alias("inventory")),
                b.kept(fmt).agg(F.count(F.lit(1)).alias("sales_before_dedup")),
            ).select(F.lit(upload_id).alias("upload_id"), F.lit(fmt).alias("format"), "*")
            errors = export_layout_errors(every.layouts)
            store.publish(dataset | {"combined_load_report": report, "combined_layout_errors": errors}, key)
        return store.read("sales_ledger", key).select(*ex.SALE_OUT)
    errors = f"combined-none-{version}"
    if not store.is_committed("combined_layout_errors", errors):
        store.publish({"combined_layout_errors": export_layout_errors(every.layouts)}, errors)
    return every.all_sales().limit(0)
