"""Streaming jobs over landing folders of Parquet files.

Each job reads a folder as a file stream (new files are picked up in arrival
order), keeps its state in the streaming checkpoint, and writes through a
``ChangeLog``.  ``run_until_caught_up`` processes everything that has landed
and stops (``availableNow``); the same query started with a processing-time
trigger runs continuously.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.operators import ingest as ig
from stockpulse.operators.ledger import daily_sku_sales
from stockpulse.session import shared_work_dir
from stockpulse.sources.store import TableStore
from stockpulse.streaming.seen import SeenTransactions
from stockpulse.streaming.sink import ChangeLog, batch_key

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_SETTINGS = {
    # counting the keys takes a look-up more for every row
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # a batch saves what it changed, not the files of the whole state
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def use_rocksdb(spark: SparkSession) -> None:
    # large keyed state belongs on disk, not on the heap
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    for name, value in ROCKSDB_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def run_until_caught_up(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


DAILY_COLUMNS = ["units", "revenue", "transactions"]


def daily_units_stream(spark: SparkSession, landing: str, schema: T.StructType, store: TableStore,
                       checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Per-SKU daily units, revenue and transactions, kept current as ledger files land.

    Re-delivered copies are dropped by comparing transaction ids with those of
    earlier batches (a copy may arrive arbitrarily late), so each transaction
    counts once.  Every batch publishes its ids and the sums of its new
    transactions under its batch id, and the current aggregate adds them up; a
    row landing weeks after its sale adds to that old day.  Returns the
    current aggregate after the landed files are processed.
    """
    log = ChangeLog(store, "daily_units_landed")
    seen = SeenTransactions(store, "daily_units_transactions")
    rows = file_stream(spark, landing, schema, files_per_batch).select(
        "transaction_id", "sku", "sale_date", "quantity", "total_amount", "created_at"
    )

    def add(batch: DataFrame, batch_id: int) -> None:
        if not log.has(batch_id):
            new = seen.fresh(batch, batch_key(batch_id))
            log.append(daily_sku_sales(new.rows), batch_id, new.days, [new.written])

    run_until_caught_up(rows.writeStream.foreachBatch(add), checkpoint)
    landed = log.all_rows()
    if landed is None:
        return spark.createDataFrame([], "sku string, sale_date date, units bigint, revenue decimal(20,2), transactions bigint")
    return landed.groupBy("sku", "sale_date").agg(
        *[F.sum(c).cast(landed.schema[c].dataType).alias(c) for c in DAILY_COLUMNS])


def latest_inventory_stream(spark: SparkSession, landing: str, schema: T.StructType, store: TableStore,
                            checkpoint: str, files_per_batch: int = 1) -> DataFrame:
    """Each SKU's newest-dated stock snapshot, kept current as snapshot files land.

    The state holds the greatest (snapshot_date, stock) per SKU, so a
    snapshot that arrives after a newer-dated one never replaces it.
    """
    use_rocksdb(spark)
    log = ChangeLog(store, "latest_inventory_changes")
    rows = file_stream(spark, landing, schema, files_per_batch)
    agg = rows.groupBy("sku").agg(F.max(F.struct("snapshot_date", "current_stock")).alias("_s")).select(
        "sku", F.col("_s.current_stock").alias("current_stock"), F.col("_s.snapshot_date").alias("snapshot_date")
    )
    run_until_caught_up(agg.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)
    current = log.current(["sku"], ["current_stock", "snapshot_date"])
    if current is None:
        return spark.createDataFrame([], "sku string, current_stock int, snapshot_date date")
    return current


def _has_generated_id() -> Column:
    own = ig.generated_transaction_id(F.col("upload_id"), F.col("row_no"))
    return (F.col("transaction_id") == own) | F.startswith("transaction_id", F.concat(own, F.lit("-")))


def sale_uploads_stream(spark: SparkSession, landing: str, schema: T.StructType, uploads: DataFrame,
                        ledger: DataFrame, store: TableStore, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Validate and append sales uploads as their files land, every upload whole in one file.

    Each micro-batch is checked against the ledger extended by every batch
    committed before it, and within a batch the uploads count in their order,
    so an id first seen in an earlier upload wins.  A batch scans the ledger's
    ids, so it takes all files that have landed, up to ``files_per_batch``.
    The batch's appended rows and its rejects are committed together, keyed by
    batch id, so a restart neither loses nor repeats an upload.
    """
    appends = ChangeLog(store, "streamed_ledger_appends")
    rejected = "streamed_sale_rejects"

    def process(batch: DataFrame, batch_id: int) -> None:
        key = f"{batch_id:012d}"
        if store.is_committed(appends.table, key):
            return
        shared_work_dir(spark)
        checked = ig.validate_sales(ig.with_upload_order(batch, uploads, "sales")).checkpoint(eager=True)
        earlier = appends.all_rows()
        known = ledger.select("transaction_id")
        if earlier is not None:
            # an id generated for an earlier sale does not hold back a sale that brings the same id
            known = known.unionByName(earlier.filter(~_has_generated_id()).select("transaction_id"))
        valid = checked.filter(F.col("reason").isNull())
        store.publish(
            {appends.table: ig.sales_to_append(known, valid), rejected: ig.rejects({"sales": checked})},
            key,
            note="stream batch",
        )

    rows = file_stream(spark, landing, schema, files_per_batch)
    run_until_caught_up(rows.writeStream.foreachBatch(process), checkpoint)
    out = appends.all_rows()
    if out is None:
        return spark.createDataFrame([], "upload_id bigint, row_no int, transaction_id string, sku string, "
                                     "quantity int, unit_price decimal(10,2), total_amount decimal(10,2), "
                                     "sale_date date, channel string")
    # which ids are taken is known only now, after all batches
    generated = out.filter(_has_generated_id()).withColumn(
        "transaction_id", ig.generated_transaction_id(F.col("upload_id"), F.col("row_no")))
    given = out.filter(~_has_generated_id())
    taken = given.select("transaction_id").unionByName(ledger.select("transaction_id"))
    separate = ig.with_separate_generated_ids(generated, taken)
    return given.select(*ig.APPEND_COLUMNS).unionByName(separate.select(*ig.APPEND_COLUMNS))
