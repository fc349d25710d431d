"""The sales ledger: de-duplication, the analysis date and shop counts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.frames import combine_one_row
from stockpulse.sources.tables import TABLE_COLUMNS


def clean_sales_ledger(ledger: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """One row per transaction id: re-delivered copies collapse to one.

    Copies of a transaction are exact, so any copy may be kept.  Optional
    ``start``/``end`` bounds on sale_date are applied *before* the
    de-duplication: that is equivalent (copies share the date) and lets the
    date filter reach the Parquet scan.  Orphan SKUs, zero totals and late
    rows all stay.
    """
    rows = ledger
    if start is not None:
        rows = rows.filter(F.col("sale_date") >= F.lit(start))
    if end is not None:
        rows = rows.filter(F.col("sale_date") <= F.lit(end))
    return rows.select(*TABLE_COLUMNS["sales_ledger"]).dropDuplicates(["transaction_id"])


def reference_date(ledger: DataFrame, today: date) -> DataFrame:
    """One row: the latest sale date, or ``today`` for an empty ledger."""
    return ledger.agg(F.coalesce(F.max("sale_date"), F.lit(today)).alias("ref_date"))


def resolve_reference_date(ledger: DataFrame, today: date) -> date:
    """The analysis date as a Python value, so later date filters are literals.

    Only ``max(sale_date)`` is computed (one column, partial aggregation,
    Parquet statistics), not the ledger itself.
    """
    return reference_date(ledger, today).first()["ref_date"]


def daily_sku_sales(clean: DataFrame) -> DataFrame:
    """Units, revenue and transaction count per (sku, sale_date) of clean rows."""
    return clean.groupBy("sku", "sale_date").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum("total_amount").cast("decimal(20,2)").alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
    )


def dataset_summary(products: DataFrame, snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Counts of products, stock snapshots and distinct sales, in one row."""
    return combine_one_row(
        products.agg(F.count(F.lit(1)).alias("products")),
        snapshots.agg(F.count(F.lit(1)).alias("inventory_snapshots")),
        ledger.agg(F.count_distinct("transaction_id").alias("sales")),
    )


def merge_last_sales(previous: DataFrame | None, landed: DataFrame) -> DataFrame:
    """(sku, last_sale_date): a previous index extended by newly landed ledger rows.

    A maximum ignores copies and repeats, so rows seen twice change nothing.
    """
    fresh = landed.groupBy("sku").agg(F.max("sale_date").alias("last_sale_date"))
    if previous is None:
        return fresh
    both = previous.select("sku", "last_sale_date").unionByName(fresh)
    return both.groupBy("sku").agg(F.max("last_sale_date").alias("last_sale_date"))
