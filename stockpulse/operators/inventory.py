"""Inventory risk: stock position, stock-outs, reorders, dead stock and velocity.

All rules read one row per stocked SKU (``inventory_position``), built once
from the latest snapshot, the catalogue and the per-SKU series moments.  The
stock-out day and reorder quantity are closed forms on whole numbers: with
``S`` units sold over the last 30 days the flat forecast sells ``k S / 30`` by
day ``k``, so the stock-out day is ``ceil(30 stock / S)`` and the order is
``ceil((6 S - 5 stock) / 5)`` - no running sums, no floating-point edges.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockpulse.config import RiskConfig

NEVER = 999  # days reported when a SKU never runs out, or never sold


def lead_time(col: Column, default: int = 7) -> Column:
    """Supplier lead time; null or 0 reads as the default."""
    return F.when(col.isNull() | (col == 0), F.lit(default)).otherwise(col).cast("int")


def latest_inventory(snapshots: DataFrame) -> DataFrame:
    """Each SKU's newest snapshot, even when it is dated after the analysis date."""
    newest = F.max(F.struct("snapshot_date", "current_stock"))
    return snapshots.groupBy("sku").agg(newest.alias("_s")).select(
        "sku", F.col("_s.current_stock").alias("current_stock"), F.col("_s.snapshot_date").alias("snapshot_date")
    )


def inventory_valuation(latest: DataFrame, products: DataFrame) -> DataFrame:
    """Stock x cost price for SKUs both stocked and in the catalogue (exact decimal)."""
    return latest.join(products.select("sku", "cost_price"), "sku").select(
        "sku",
        "current_stock",
        "cost_price",
        (F.col("current_stock").cast("decimal(11,0)") * F.col("cost_price")).cast("decimal(21,2)").alias("inv_value"),
    )


# ---------------------------------------------------------------------------
# dead-stock threshold


def shop_tier(n: int, cfg: RiskConfig) -> tuple[str, float]:
    if n < cfg.tier_small_below:
        return "small", cfg.tier_percentiles[0]
    if n < cfg.tier_medium_below:
        return "medium", cfg.tier_percentiles[1]
    return "large", cfg.tier_percentiles[2]


def kth_smallest(values: DataFrame, column: str, k: int, n: int, exact_below: int = 50_000) -> float:
    """The 0-based ``k``-th smallest of ``n`` values, found without a global sort.

    Equal values are counted first, so they are one candidate however many
    there are.  While more than ``exact_below`` distinct values remain, 256
    approximate quantiles cut them into ranges, one pass counts the values in
    each, and only the range that holds the rank is kept.  The last candidates
    are summed up in order.
    """
    counts = values.groupBy(F.col(column).cast("double").alias("v")).agg(F.count("*").alias("c"))
    while counts.count() > exact_below:
        cuts = sorted(set(counts.agg(F.percentile_approx("v", [i / 256 for i in range(1, 256)], 10_000)).first()[0]))
        part = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut < F.col("v")))
        sizes = dict(tuple(r) for r in counts.groupBy(part.alias("part")).agg(F.sum("c")).collect())
        for at in sorted(sizes):
            if k < sizes[at]:
                break
            k -= sizes[at]
        counts = counts.filter(part == at)
        if len(sizes) == 1:  # a single range cannot shrink further
            break
    before = F.sum("c").over(Window.orderBy("v"))
    return float(counts.withColumn("upto", before).filter(F.col("upto") > k).agg(F.min("v")).first()[0])


def exact_percentile(values: DataFrame, column: str, p: float, n: int) -> float:
    """Linear interpolation at 0-based rank ``p (n - 1)`` of the sorted values; 0 when empty."""
    if n == 0:
        return 0.0
    rank = Fraction(str(p)) * (n - 1)
    lo = floor(rank)
    frac = float(rank - lo)
    v_lo = kth_smallest(values, column, lo, n)
    if frac == 0:
        return v_lo
    v_hi = kth_smallest(values, column, lo + 1, n)
    return v_lo + frac * (v_hi - v_lo)


THRESHOLD_SCHEMA = T.StructType(
    [
        T.StructField("n_valued", T.LongType()),
        T.StructField("tier", T.StringType()),
        T.StructField("percentile_value", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
    ]
)


def dead_stock_threshold_values(valuation: DataFrame, cfg: RiskConfig, approximate: bool = False) -> dict:
    """Shop tier, percentile and clamped threshold over non-negative stock values."""
    if cfg.dead_stock_min_value is not None:
        return {"n_valued": None, "tier": None, "percentile_value": None,
                "threshold": float(cfg.dead_stock_min_value)}
    values = valuation.filter(F.col("inv_value") >= 0).select(F.col("inv_value").cast("double").alias("v"))
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n = values.count()
        tier, p = shop_tier(n, cfg)
        if n == 0:
            pct = 0.0
        elif approximate:
            pct = float(values.agg(F.percentile_approx("v", p, 10_000)).first()[0])
        else:
            pct = exact_percentile(values, "v", p, n)
    finally:
        values.unpersist()
    threshold = min(max(pct, cfg.dead_stock_threshold_floor), cfg.dead_stock_threshold_cap)
    return {"n_valued": n, "tier": tier, "percentile_value": pct, "threshold": threshold}


def dead_stock_threshold(spark: SparkSession, valuation: DataFrame, cfg: RiskConfig,
                         approximate: bool = False) -> DataFrame:
    """One row: n_valued, tier, percentile_value, threshold."""
    row = dead_stock_threshold_values(valuation, cfg, approximate)
    return spark.createDataFrame([row], THRESHOLD_SCHEMA)


# ---------------------------------------------------------------------------
# per-SKU rules


def stockout_day(stock: Column, demand30: Column) -> Column:
    """First day k in 1..30 with k S >= 30 stock; 1 at zero stock; else 999."""
    k = stock.cast("long") * 30 + demand30 - 1
    ceil_k = F.when(demand30 > 0, _int_div(k, demand30))
    return (
        F.when(stock <= 0, F.lit(1))
        .when((demand30 > 0) & (ceil_k <= 30), ceil_k)
        .otherwise(F.lit(NEVER))
        .cast("int")
    )


def _int_div(a: Column, b: Column) -> Column:
    # floor division of non-negative whole numbers, exact in decimal arithmetic
    a = a.cast("decimal(38,0)")
    b = b.cast("decimal(38,0)")
    return ((a - F.pmod(a, b)) / b).cast("long")


def severity_for_days(days: Column) -> Column:
    return F.when(days <= 7, "HIGH").when(days <= 14, "MEDIUM").otherwise("LOW")


def reorder_qty(stock: Column, demand30: Column) -> Column:
    """max(0, ceil(1.2 demand30 - stock)), exactly: ceil((6 S - 5 stock) / 5)."""
    x = demand30.cast("long") * 6 - stock.cast("long") * 5
    return F.when(x <= 0, F.lit(0)).otherwise(_int_div(x + 4, F.lit(5))).cast("long")


def velocity_columns(moments: DataFrame) -> DataFrame:
    """expected, actual, z from the 31-day baseline (population deviation)."""
    b = F.col("base_sum").cast("decimal(38,0)")
    q = F.col("base_sq").cast("decimal(38,0)")
    spread = q * 31 - b * b  # 31^2 times the population variance, exact
    sd = F.sqrt(spread.cast("double")) / 31.0
    expected = F.col("base_sum") / 31.0
    z = F.when(spread <= 0, F.lit(0.0)).otherwise((F.col("actual") - expected) / sd)
    return moments.select(
        "sku",
        expected.alias("expected"),
        F.col("actual").cast("long").alias("actual"),
        z.alias("z"),
        spread.alias("_spread"),
        (F.col("actual").cast("decimal(38,0)") * 31 - b).alias("_dev31"),
        F.col("tail_sum").cast("long").alias("demand30"),
    )


def velocity_zscore(moments: DataFrame) -> DataFrame:
    """expected, actual and z of every SKU in ``moments``."""
    return velocity_columns(moments).select("sku", "expected", "actual", "z")


def exceeds_threshold(dev31: Column, spread: Column, threshold: float) -> Column:
    """abs(z) > threshold decided on whole numbers: (31a - B)^2 > th^2 (31Q - B^2)."""
    th = Decimal(str(threshold))
    th2 = F.lit(str(th * th)).cast("decimal(20,10)")
    return (spread > 0) & (dev31 * dev31 > spread * th2)


def days_since_last_sale(skus: DataFrame, ledger: DataFrame, ref: date) -> DataFrame:
    """Days from each catalogue SKU's last sale to ``ref``; 999 if it never sold.

    The maximum is the same with or without re-delivered copies, so the raw
    ledger is read (two columns) and no de-duplication shuffle is needed.
    """
    last = ledger.filter(F.col("sale_date") <= F.lit(ref)).groupBy("sku").agg(F.max("sale_date").alias("last_sale_date"))
    return skus.select("sku").join(last, "sku", "left").select(
        "sku",
        "last_sale_date",
        F.coalesce(F.datediff(F.lit(ref), "last_sale_date"), F.lit(NEVER)).cast("int").alias("idle_days"),
    )


POSITION_COLUMNS = [
    "sku", "current_stock", "snapshot_date", "cost_price", "lead_time_days", "inv_value", "demand30",
    "days_until_stockout", "severity", "recommended_qty", "idle_days", "expected", "actual", "z",
]


def inventory_position(products: DataFrame, latest: DataFrame, moments: DataFrame, idle: DataFrame,
                       cfg: RiskConfig) -> DataFrame:
    """One row per stocked catalogue SKU with every measure the inventory rules use.

    All inputs are keyed by sku, so the joins share one hash partitioning.
    Extra columns ``_dev31``/``_spread`` carry the exact velocity test.
    """
    # one projection of the moments carries both demand and velocity, so they are computed once
    stats = velocity_columns(moments)
    base = latest.join(
        products.select("sku", "cost_price", lead_time(F.col("supplier_lead_time_days"), cfg.default_lead_time_days).alias("lead_time_days")),
        "sku",
    )
    joined = base.join(stats, "sku", "left").join(idle.select("sku", "idle_days"), "sku", "left")
    s = F.coalesce(F.col("demand30"), F.lit(0).cast("long"))
    days = stockout_day(F.col("current_stock"), s)
    return joined.select(
        "sku",
        "current_stock",
        "snapshot_date",
        "cost_price",
        "lead_time_days",
        (F.col("current_stock").cast("decimal(11,0)") * F.col("cost_price")).cast("decimal(21,2)").alias("inv_value"),
        s.alias("demand30"),
        days.alias("days_until_stockout"),
        severity_for_days(days).alias("severity"),
        reorder_qty(F.col("current_stock"), s).alias("recommended_qty"),
        F.coalesce("idle_days", F.lit(NEVER)).alias("idle_days"),
        F.coalesce("expected", F.lit(0.0)).alias("expected"),
        F.coalesce("actual", F.lit(0).cast("long")).alias("actual"),
        F.coalesce("z", F.lit(0.0)).alias("z"),
        F.coalesce("_dev31", F.lit(0).cast("decimal(38,0)")).alias("_dev31"),
        F.coalesce("_spread", F.lit(0).cast("decimal(38,0)")).alias("_spread"),
    )


def days_to_stockout(position: DataFrame) -> DataFrame:
    return position.select("sku", "current_stock", "demand30", "days_until_stockout", "severity")


def reorder_quantity(position: DataFrame) -> DataFrame:
    return position.select("sku", "demand30", "current_stock", "recommended_qty")


def stockout_alerts(position: DataFrame) -> DataFrame:
    """Alerts for SKUs predicted to run out within 14 days."""
    shortfall = F.greatest(F.col("demand30") - F.col("current_stock"), F.lit(0)).cast("decimal(20,0)")
    return position.filter(F.col("severity").isin("HIGH", "MEDIUM")).select(
        "sku",
        F.lit("INVENTORY_STOCK_OUT").alias("alert_type"),
        "severity",
        "current_stock",
        "demand30",
        F.col("days_until_stockout").alias("urgency_days"),
        F.greatest(F.col("days_until_stockout") - F.col("lead_time_days"), F.lit(1)).cast("int").alias("order_within_days"),
        "recommended_qty",
        (shortfall * F.col("cost_price")).cast("decimal(18,2)").alias("estimated_impact"),
    )


def proactive_reorder_alert(position: DataFrame) -> DataFrame:
    """The single low-urgency SKU with the largest positive order (ties: smallest sku)."""
    return (
        position.filter((F.col("severity") == "LOW") & (F.col("recommended_qty") > 0))
        .orderBy(F.desc("recommended_qty"), F.asc("sku"))
        .limit(1)
        .select(
            "sku",
            F.lit("REORDER_RECOMMENDATION").alias("alert_type"),
            F.lit("LOW").alias("severity"),
            "recommended_qty",
            (F.col("recommended_qty").cast("decimal(20,0)") * F.col("cost_price")).cast("decimal(18,2)").alias("estimated_impact"),
            F.greatest(F.lit(3), F.col("lead_time_days")).cast("int").alias("urgency_days"),
            "lead_time_days",
            "current_stock",
            "demand30",
        )
    )


def dead_stock_alerts(position: DataFrame, threshold: float, cfg: RiskConfig) -> DataFrame:
    """Stocked SKUs idle for 30+ days whose stock value reaches the threshold."""
    seasonal = F.col("demand30") > 0
    return position.filter(
        (F.col("idle_days") >= cfg.dead_stock_idle_days) & (F.col("inv_value").cast("double") >= F.lit(float(threshold)))
    ).select(
        "sku",
        F.lit("INVENTORY_DEAD_STOCK").alias("alert_type"),
        F.when(seasonal, "MEDIUM").otherwise("HIGH").alias("severity"),
        F.when(seasonal, "SEASONAL_SLOW").otherwise("DEAD").alias("outlook"),
        "idle_days",
        "current_stock",
        F.col("inv_value").cast("decimal(18,2)").alias("estimated_impact"),
        F.lit(20).alias("urgency_days"),
    )


def velocity_alerts(position: DataFrame, cfg: RiskConfig) -> DataFrame:
    """Stocked SKUs whose sales on the analysis date lie beyond the z threshold."""
    return position.filter(exceeds_threshold(F.col("_dev31"), F.col("_spread"), cfg.velocity_z_threshold)).select(
        "sku",
        F.lit("INVENTORY_VELOCITY").alias("alert_type"),
        F.lit("MEDIUM").alias("severity"),
        F.when(F.col("z") > 0, "SPIKE").otherwise("DROP").alias("anomaly_type"),
        "z",
        "expected",
        "actual",
        (F.abs(F.col("actual") - F.col("expected")) * F.col("cost_price").cast("double")).alias("estimated_impact"),
        F.lit(10).alias("urgency_days"),
    )


def reorder_report(products: DataFrame, latest: DataFrame, stored_forecasts: DataFrame, today: date,
                   cfg: RiskConfig) -> DataFrame:
    """Every catalogue SKU with stock, stored 30-day demand and order quantity, in sku order."""
    demand = (
        stored_forecasts.filter(
            F.col("forecast_date").between(F.date_add(F.lit(today), 1), F.date_add(F.lit(today), 30))
        )
        .groupBy("sku")
        .agg(F.sum("predicted_sales").alias("demand_30"))
    )
    rows = (
        products.select("sku", "supplier_lead_time_days")
        .join(latest.select("sku", "current_stock"), "sku", "left")
        .join(demand, "sku", "left")
    )
    stock = F.coalesce("current_stock", F.lit(0)).cast("int")
    d30 = F.coalesce("demand_30", F.lit(0)).cast("decimal(22,2)")
    need = F.ceil(d30 * F.lit(1.2).cast("decimal(2,1)") - stock.cast("decimal(11,0)"))
    return rows.select(
        "sku",
        stock.alias("current_stock"),
        d30.alias("demand_30"),
        F.greatest(need, F.lit(0)).cast("long").alias("recommended_qty"),
        lead_time(F.col("supplier_lead_time_days"), cfg.default_lead_time_days).alias("lead_time_days"),
    ).orderBy("sku")
