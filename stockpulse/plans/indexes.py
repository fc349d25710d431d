"""Incrementally maintained indexes over the ledger.

The last-sale date of a SKU needs the ledger's whole history.  Rather than
rescanning it every run, the index keeps (sku, last_sale_date) and each
refresh reads only rows that landed since its high-water mark: the ledger is
kept in landing order, so the ``created_at`` bound prunes all older row
groups at the scan.  Rows landing exactly at the mark are read again, which
a maximum absorbs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators.ledger import merge_last_sales
from stockpulse.plans.publish import default_store
from stockpulse.sources.store import TableStore
from stockpulse.sources.tables import read_table

INDEX = "last_sale"


def refresh_last_sale_index(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Bring the last-sale index up to date with the ledger and return it."""
    store = store or TableStore(spark, f"{default_store(spark, data_dir).root}/last-sale-index")
    marks = store.committed_marks(INDEX)
    mark = max(marks) if marks else None
    previous = store.read(INDEX, mark) if mark else None
    ledger = read_table(spark, data_dir, "sales_ledger").select("sku", "sale_date", "created_at")
    landed = ledger if mark is None else ledger.filter(F.col("created_at") >= F.lit(mark).cast("timestamp"))
    newest = landed.agg(F.max("created_at")).first()[0]
    if newest is None:
        return previous if previous is not None else spark.createDataFrame([], "sku string, last_sale_date date")
    key = newest.strftime("%Y-%m-%dT%H:%M:%S.%f")
    if key != mark:
        store.publish({INDEX: merge_last_sales(previous, landed.select("sku", "sale_date"))}, key)
    return store.read(INDEX, key)
