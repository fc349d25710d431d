"""The shared pieces of one analysis: date, daily aggregate, moments, position."""

from __future__ import annotations

import hashlib
from datetime import date, datetime, time, timedelta, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, RiskConfig
from stockpulse.operators import inventory as inv
from stockpulse.operators.ledger import clean_sales_ledger, daily_sku_sales, resolve_reference_date
from stockpulse.operators.revenue import previous_month
from stockpulse.operators.series import sku_moments
from stockpulse.session import shared_work_dir
from stockpulse.sources.store import TableStore
from stockpulse.sources.tables import ShopTables, content_version, files_version


def utc_today() -> date:
    return datetime.now(timezone.utc).date()


class ShopAnalysis:
    """Lazily built, shared inputs of the risk rules for one data folder.

    The analysis date is resolved once (one scalar aggregate) and used as a
    literal, so every date filter reaches the Parquet scan.  The ledger is
    cleaned and aggregated per (sku, day) once over the window the rules need
    (the 91-day history and the previous month); with ``materialize=True``
    that aggregate is checkpointed to the shared work folder so later jobs of
    the same run read it instead of the ledger.

    ``last_sales`` - a maintained (sku, last_sale_date) index (see
    ``stockpulse.plans.indexes``) - replaces the whole-history scan for the
    days since each SKU's last sale.

    ``daily_table`` - a maintained per-(sku, sale_date) aggregate of clean
    ledger rows with units and revenue, such as the one the daily-units
    stream keeps current - replaces the ledger entirely: the analysis date,
    the rules' window and the last sale per SKU all come from it, so a run
    never rescans the ledger.
    """

    def __init__(self, spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG,
                 today: date | None = None, as_of: date | None = None, materialize: bool = False,
                 daily_table: DataFrame | None = None, last_sales: DataFrame | None = None,
                 published: TableStore | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.cfg = cfg
        self.today = today or utc_today()
        self.as_of = as_of
        self.materialize = materialize
        self.tables = ShopTables(spark, data_dir, published)
        self.daily_table = daily_table
        self.last_sales = last_sales

    @cached_property
    def version(self) -> str:
        """A digest of everything a run's results depend on: tables, settings and given aggregates."""
        names = ["product_catalog", "sales_ledger", "stock_snapshots", "stored_forecasts", "alert_log"]
        parts = [files_version(self.spark, self.data_dir, names), repr(self.cfg), str(self.as_of)]
        parts += [content_version(df) for df in (self.daily_table, self.last_sales) if df is not None]
        if (store := self.tables.store) is not None:
            inputs = ["product_catalog", "stock_snapshots", "stub_products", "ledger_appends", "sales_ledger", "loaded_sales"]
            parts += [str(store.latest_attempt(name)) for name in inputs]
        return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]

    # -- inputs ------------------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        return self.tables.product_catalog

    @cached_property
    def ledger(self) -> DataFrame:
        """Sales rows, or the maintained daily aggregate when one is given (it has sku and sale_date too)."""
        rows = self.tables.sales_ledger if self.daily_table is None else self.daily_table
        if self.as_of is not None:
            rows = rows.filter(F.col("sale_date") <= F.lit(self.as_of))
        return rows

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.tables.stock_snapshots

    @cached_property
    def ref(self) -> date:
        return resolve_reference_date(self.ledger, self.as_of or self.today)

    @cached_property
    def window_start(self) -> date:
        history_start = self.ref - timedelta(days=self.cfg.history_days - 1)
        return min(history_start, previous_month(self.ref)[0])

    def clean(self, start: date | None = None, end: date | None = None) -> DataFrame:
        return clean_sales_ledger(self.ledger, start, end if end is not None else self.ref)

    def daily_between(self, start: date | None, end: date) -> DataFrame:
        """Units and revenue per (sku, day) over any date range, from either source."""
        if self.daily_table is not None:
            rows = self.ledger.filter(F.col("sale_date") <= F.lit(end))
            return rows if start is None else rows.filter(F.col("sale_date") >= F.lit(start))
        return daily_sku_sales(self.clean(start, end))

    @cached_property
    def daily(self) -> DataFrame:
        """Units and revenue per (sku, day) over the rules' window, from clean rows."""
        if self.daily_table is not None:
            return self.ledger.filter(F.col("sale_date").between(F.lit(self.window_start), F.lit(self.ref)))
        agg = daily_sku_sales(self.clean(self.window_start, self.ref))
        if self.materialize:
            shared_work_dir(self.spark)
            agg = agg.checkpoint(eager=True)
        return agg

    # -- derived -----------------------------------------------------------
    @cached_property
    def moments(self) -> DataFrame:
        return sku_moments(self.products, self.daily, self.ref, self.cfg.history_days)

    @cached_property
    def latest(self) -> DataFrame:
        return inv.latest_inventory(self.snapshots)

    @cached_property
    def idle(self) -> DataFrame:
        if self.last_sales is not None and self.as_of is None:
            # a maintained (sku, last_sale_date) index replaces the scan of the whole history
            index = self.last_sales.select("sku", F.col("last_sale_date").alias("sale_date"))
            return inv.days_since_last_sale(self.products, index, self.ref)
        return inv.days_since_last_sale(self.products, self.ledger, self.ref)

    @cached_property
    def position(self) -> DataFrame:
        pos = inv.inventory_position(self.products, self.latest, self.moments, self.idle, self.cfg)
        if self.materialize:
            shared_work_dir(self.spark)
            pos = pos.checkpoint(eager=True)
        return pos

    @cached_property
    def valuation(self) -> DataFrame:
        return inv.inventory_valuation(self.latest, self.products)

    @cached_property
    def threshold(self) -> dict:
        return inv.dead_stock_threshold_values(self.valuation, self.cfg)

    def default_run_ts(self) -> datetime:
        """Midnight after the analysis date: a fixed run time for repeatable runs."""
        return datetime.combine(self.ref + timedelta(days=1), time(0, 0))
