"""Sales spike and drop alerts raised live, at the end of each day."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.functions.dates import utc_date
from stockpulse.operators.history import velocity_alerts_as_known
from stockpulse.sources.store import TableStore
from stockpulse.streaming.jobs import file_stream, run_until_caught_up
from stockpulse.streaming.seen import Fresh, SeenTransactions
from stockpulse.streaming.sink import batch_key

ALERTS = "live_velocity_alerts"
RECENT = "recent_daily_units"  # what days still to be judged need, as of the last day that was closed
LANDED = "landed_daily_units"  # what has landed since
SEEN = "velocity_transactions"
CLOCK = "velocity_clock"
ALERT_SCHEMA = "sku string, day date, expected double, actual bigint, z double, anomaly_type string"
WINDOW = 31


def velocity_alerts_stream(spark: SparkSession, landing: str, schema: T.StructType, products: DataFrame,
                           store: TableStore, checkpoint: str, through: date, threshold: float = 2.5,
                           files_per_batch: int = 1) -> DataFrame:
    """Judge every day up to ``through`` once, at the UTC midnight that ends it; returns all alerts raised so far.

    Ledger rows must land in the order of ``created_at``.  A row from a later
    day closes all days before it; when all landed files are read, the days up
    to ``through`` (yesterday, in daily use) are closed too.  Sales that land
    after their day was judged count in later baselines and never change an
    alert.  The first ``WINDOW`` days have no full baseline and are not judged.

    Alerts, recent sales, the ids taken and the last judged day are published
    together under the batch's id, so a restart neither loses nor repeats an
    alert.  Closing a day rewrites the recent sales; other batches only add what
    has landed.
    """
    seen = SeenTransactions(store, SEEN)

    def advance(key: str, fresh: DataFrame | None, landings: tuple[date, date] | None, closed: date,
                taken: Fresh | None = None) -> None:
        clock = store.latest(CLOCK)
        first, judged = clock.first() if clock is not None else (landings[0], landings[0] + timedelta(days=WINDOW - 1))
        closed = min(closed, through)
        tables = {}
        if closed > judged:
            parts = [store.latest(RECENT), store.read_since(LANDED, RECENT), fresh]
            units = None
            for part in parts:
                if part is not None:
                    units = part if units is None else units.unionByName(part)
            start = judged + timedelta(days=1)
            tables[ALERTS] = velocity_alerts_as_known(products, units, start, closed, threshold, WINDOW)
            oldest = closed - timedelta(days=WINDOW - 1)
            tables[RECENT] = units.filter(F.col("sale_date") >= F.lit(oldest)).groupBy(
                "sku", "sale_date", "landed_on").agg(F.sum("units").alias("units"))
            judged = closed
        elif fresh is not None:
            tables[LANDED] = fresh
        tables[CLOCK] = spark.createDataFrame([(first, judged)], "first_day date, judged_through date").coalesce(1)
        store.publish(tables, key, "velocity stream", *((taken.days, [taken.written]) if taken else ()))

    def process(batch: DataFrame, batch_id: int) -> None:
        key = batch_key(batch_id)
        if store.is_committed(CLOCK, key):
            return
        taken = seen.fresh(batch, key)
        # summed per day before anything else, so a best-seller is no larger than any other SKU
        noted = Observation()
        fresh = taken.rows.groupBy("sku", "sale_date", utc_date(F.col("created_at")).alias("landed_on")).agg(
            F.sum("quantity").cast("long").alias("units")
        ).observe(noted, F.min("landed_on").alias("first"), F.max("landed_on").alias("last")).checkpoint(eager=True)
        first, last = noted.get["first"], noted.get["last"]
        if first is not None:
            advance(key, fresh, (first, last), last - timedelta(days=1), taken)

    rows = file_stream(spark, landing, schema, files_per_batch).select(
        "transaction_id", "sku", "sale_date", "quantity", "created_at"
    )
    run_until_caught_up(rows.writeStream.foreachBatch(process), checkpoint)
    clock = store.latest(CLOCK)
    if clock is not None and clock.first()["judged_through"] < through:
        advance(f"closed-{through}", None, None, through)
    alerts = store.read(ALERTS)
    return spark.createDataFrame([], ALERT_SCHEMA) if alerts is None else alerts
