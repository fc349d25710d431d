"""Jobs that write: forecasts, refreshed alerts and the full analysis run.

Results go to a versioned store (``stockpulse.sources.store``) in the shared
work folder, never over the tables being read.  A run's forecasts and alerts
are published by one manifest append, so readers see both or neither, and a
run repeated with the same run time - also after a failure part-way - finds
its version already published or writes it afresh with identical content.
"""

from __future__ import annotations

import hashlib
import os
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, RiskConfig
from stockpulse.functions.ordering import with_position
from stockpulse.operators import alerts as al
from stockpulse.operators import forecast as fc
from stockpulse.operators import inventory as inv
from stockpulse.operators.purchasing import ORDER_LINE_COLUMNS, supplier_orders
from stockpulse.plans.analysis_jobs import fresh_alerts, fresh_forecast_rows
from stockpulse.plans.context import ShopAnalysis
from stockpulse.session import shared_work_dir
from stockpulse.sources.store import TableStore


def default_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The store for results derived from one data folder, in the shared work folder."""
    # an address such as s3a://... is the same from everywhere; a local path depends on the working folder
    folder = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_work_dir(spark)}/stockpulse-store/{tag}")


def _version(prefix: str, run_ts: datetime, c: ShopAnalysis) -> str:
    """A key that repeats only if the run time and everything the run reads and is set to are unchanged."""
    return f"{prefix}-{run_ts:%Y%m%dT%H%M%S}-ref{c.ref:%Y%m%d}-{c.version}"


def forecast_window(c: ShopAnalysis) -> tuple[date, date]:
    """The dates a run's forecasts cover: the day after the analysis date to the horizon."""
    return c.ref + timedelta(days=1), c.ref + timedelta(days=c.cfg.horizon_days)


def upsert_forecasts_job(spark: SparkSession, data_dir: str, run_ts: datetime | None = None,
                         store: TableStore | None = None) -> DataFrame:
    """Merge this run's 30-day forecasts into the stored forecasts and publish the result."""
    c = ShopAnalysis(spark, data_dir, materialize=True)
    run_ts = run_ts or c.default_run_ts()
    store = store or default_store(spark, data_dir)
    key = _version("forecasts", run_ts, c)
    if not store.is_committed("forecasts", key):
        merged = fc.upsert_forecasts(c.tables.stored_forecasts, fresh_forecast_rows(c, run_ts), forecast_window(c))
        store.publish({"forecasts": merged}, key)
    return store.read("forecasts", key).select(*fc.FORECAST_COLUMNS)


def refresh_open_alerts_job(spark: SparkSession, data_dir: str, run_ts: datetime | None = None,
                            store: TableStore | None = None) -> DataFrame:
    """Replace all OPEN stored alerts with this run's alerts and publish the table."""
    c = ShopAnalysis(spark, data_dir, materialize=True)
    run_ts = run_ts or c.default_run_ts()
    store = store or default_store(spark, data_dir)
    key = _version("alerts", run_ts, c)
    if not store.is_committed("alerts", key):
        refreshed = al.refresh_open_alerts(c.tables.alert_log, fresh_alerts(c, run_ts))
        store.publish({"alerts": refreshed}, key)
    return store.read("alerts", key).select(*al.ALERT_COLUMNS)


RUN_COLUMNS = ["alert_id", "alert_type", "severity", "sku", "estimated_impact", "urgency_days", "created_at", "status"]


def run_analysis(spark: SparkSession, data_dir: str, run_ts: datetime | None = None, as_of: date | None = None,
                 cfg: RiskConfig = DEFAULT_CONFIG, store: TableStore | None = None,
                 daily_table: DataFrame | None = None, last_sales: DataFrame | None = None,
                 use_published: bool = False) -> DataFrame:
    """The whole analysis: date, forecasts, all alert kinds, refreshed alert table.

    Shared intermediates (the daily aggregate and the stock position) are
    checkpointed once and reused by every rule.  Forecasts, the refreshed
    alert table and this run's alerts are published together.  Returns this
    run's alerts, read back from the published version.  With ``daily_table``
    (a maintained per-(sku, day) aggregate) the ledger is not read at all;
    with ``last_sales`` (see ``stockpulse.plans.indexes``) only the rules'
    window of the ledger is read.  With ``use_published`` the run starts from
    what ingest jobs and earlier runs have published in the store.
    """
    store = store or default_store(spark, data_dir)
    c = ShopAnalysis(spark, data_dir, cfg, as_of=as_of, materialize=True, daily_table=daily_table,
                     last_sales=last_sales, published=store if use_published else None)
    run_ts = run_ts or c.default_run_ts()
    key = _version("run", run_ts, c)
    if not store.make_current(["forecasts", "alerts", "run_alerts"], key):
        # this run's alerts are written first; the refreshed table reads that copy
        fresh_attempt = store.write_attempt(fresh_alerts(c, run_ts), "run_alerts", key)
        fresh = store.read_attempt("run_alerts", key, fresh_attempt)
        merged = fc.upsert_forecasts(c.tables.stored_forecasts, fresh_forecast_rows(c, run_ts), forecast_window(c))
        entries = [
            ("forecasts", key, store.write_attempt(merged, "forecasts", key)),
            ("alerts", key, store.write_attempt(al.refresh_open_alerts(c.tables.alert_log, fresh), "alerts", key)),
            ("run_alerts", key, fresh_attempt),
        ]
        store.commit(entries, note="analysis run")
    return store.read("run_alerts", key).select(*RUN_COLUMNS)


WATCHLIST_COLUMNS = [
    "position", "sku", "name", "category", "lead_time_days", "current_stock", "demand30", "days_until_stockout",
    "severity", "recommended_qty", "order_within_days", "estimated_impact",
]


def stockout_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which SKUs run out within 14 days and how much to order, most urgent first.

    From the raw ledger and stock snapshots to a ranked list in one job: the
    ledger is cleaned and aggregated per (sku, day), reduced to per-SKU
    moments, joined with the latest stock and the catalogue by sku, and the
    alerts are placed by a distributed sort.
    """
    c = ShopAnalysis(spark, data_dir)
    pos = c.position
    alerts = inv.stockout_alerts(pos).join(
        pos.select("sku", "lead_time_days"), "sku"
    ).join(c.products.select("sku", "name", "category"), "sku")
    ranked = with_position(
        alerts.withColumnRenamed("urgency_days", "days_until_stockout"),
        [F.asc("days_until_stockout"), F.desc("estimated_impact"), F.asc("sku")],
    )
    return ranked.select(*WATCHLIST_COLUMNS)


def supplier_orders_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """A purchase order for each supplier, written as one folder of lines per supplier."""
    c = ShopAnalysis(spark, data_dir)
    store = store or default_store(spark, data_dir)
    key = f"orders-ref{c.ref:%Y%m%d}-{c.version}"
    if not store.is_committed("supplier_orders", key):
        lines = supplier_orders(c.position, c.products, c.ref)
        # folder names have a length limit, so a long supplier id is replaced by its digest
        folder = F.when(F.length("supplier_id") <= 60, F.col("supplier_id")).otherwise(F.sha2("supplier_id", 256))
        attempt = store.write_attempt(lines.withColumn("order", folder), "supplier_orders", key, partition_by=["order"])
        store.commit([("supplier_orders", key, attempt)])
    return store.read("supplier_orders", key).select(*ORDER_LINE_COLUMNS)
