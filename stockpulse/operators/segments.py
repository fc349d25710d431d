"""Where revenue fell: combinations of category, supplier and channel against the month before."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.text import trim_cell

# each with the bit that grouping_id sets where a segment leaves it free
SEGMENT_BITS = {"category": 4, "supplier_id": 2, "channel": 1}
ALL_FREE = 7
SEGMENT_COLUMNS = ["month", *SEGMENT_BITS, "current_revenue", "earlier_revenue", "drop"]


def segment_totals(clean: DataFrame, products: DataFrame, ref: date) -> DataFrame:
    """Revenue per (month, category, supplier, channel), beside that of the month before.

    The month of ``ref`` is not over, so the month before it counts only up to
    the same day.  Sales are summed per SKU, channel and month before the join
    with the catalogue, which leaves a best-seller few rows.  Sales of unknown
    SKUs drop out; a missing supplier is UNKNOWN and a missing channel offline.
    """
    month = F.trunc("sale_date", "month")
    channel = F.lower(trim_cell(F.col("channel")))
    in_time = F.when(F.dayofmonth("sale_date") <= ref.day, F.col("total_amount"))
    per_sku = clean.groupBy("sku", month.alias("month"), channel.alias("channel")).agg(
        F.sum("total_amount").alias("revenue"), F.sum(in_time).alias("revenue_in_time")
    )
    supplier = trim_cell(F.col("supplier_id"))
    known = products.select("sku", "category", F.when(supplier != "", supplier).alias("supplier_id"))
    this_month = F.lit(ref.replace(day=1))
    following = F.add_months("month", 1)
    compared = F.when(following == this_month, F.col("revenue_in_time")).otherwise(F.col("revenue"))
    sides = F.array(
        F.struct(F.col("month"), F.col("revenue").alias("current"), F.lit(None).alias("earlier")),
        F.struct(following.alias("month"), F.lit(None).alias("current"), compared.alias("earlier")),
    )
    return (
        per_sku.join(known, "sku")
        .select(
            "category",
            F.coalesce("supplier_id", F.lit("UNKNOWN")).alias("supplier_id"),
            F.when(F.col("channel") != "", F.col("channel")).otherwise("offline").alias("channel"),
            F.inline(sides),
        )
        .filter(F.col("month") <= this_month)
        .groupBy("month", *SEGMENT_BITS)
        .agg(*[F.coalesce(F.sum(side), F.lit(0)).cast("decimal(20,2)").alias(f"{side}_revenue")
               for side in ("current", "earlier")])
    )


def revenue_drop_segments(totals: DataFrame, min_drop_pct: int = 30, min_share_per_mille: int = 5) -> DataFrame:
    """The broadest segments that lost sharply against the month before.

    A segment fixes one, two or all of category, supplier and channel; what it
    leaves free is null.  It counts if it lost ``min_drop_pct`` percent of its
    own earlier revenue and ``min_share_per_mille`` thousandths of the shop's,
    and no broader segment that holds it counts too.  ``totals`` (see
    ``segment_totals``) is read several times, so it should be materialised.
    """
    fixed = list(SEGMENT_BITS)
    sets = [["month", *[c for c in fixed if not free & SEGMENT_BITS[c]]] for free in range(ALL_FREE)]
    shop = totals.groupBy("month").agg(F.sum("earlier_revenue").alias("_shop"))
    drop = F.col("earlier_revenue") - F.col("current_revenue")
    falling = (
        totals.groupingSets(sets, "month", *fixed)
        .agg(
            F.grouping_id().cast("int").alias("_free"),
            F.sum("current_revenue").cast("decimal(20,2)").alias("current_revenue"),
            F.sum("earlier_revenue").cast("decimal(20,2)").alias("earlier_revenue"),
        )
        .withColumn("drop", drop.cast("decimal(20,2)"))
        .filter((F.col("earlier_revenue") > 0) & (F.col("drop") * 100 >= F.col("earlier_revenue") * min_drop_pct))
        .join(F.broadcast(shop), "month")  # one row per calendar month
        .filter(F.col("drop") * 1000 >= F.col("_shop") * min_share_per_mille)
    )
    # name every broader segment that would hold a segment, and look it up among those that count
    frees_more = F.filter(
        F.sequence(F.lit(1), F.lit(ALL_FREE - 1)),
        lambda free: (free.bitwiseAND(F.col("_free")) == F.col("_free")) & (free != F.col("_free")),
    )
    key = ["month", "_free", *fixed]
    named = falling.select(*key, F.explode(frees_more).alias("_wider")).select(
        *key, "_wider", *[F.when(F.col("_wider").bitwiseAND(bit) == 0, F.col(c)).alias(f"_wider_{c}")
                          for c, bit in SEGMENT_BITS.items()])
    wider = falling.select(*[F.col(c).alias(f"_found_{c}") for c in key])
    same = (F.col("month") == F.col("_found_month")) & (F.col("_wider") == F.col("_found__free"))
    for c in fixed:
        same &= F.col(f"_wider_{c}").eqNullSafe(F.col(f"_found_{c}"))
    held = named.join(wider, same, "left_semi").select(*[F.col(c).alias(f"_held_{c}") for c in key])
    is_held = F.lit(True)
    for c in key:
        is_held &= F.col(c).eqNullSafe(F.col(f"_held_{c}"))
    return falling.join(held, is_held, "left_anti").select(*SEGMENT_COLUMNS)
