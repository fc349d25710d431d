"""Alerts: one stored schema for all six kinds, capping, scoring and ranking."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from stockpulse.config import RiskConfig
from stockpulse.functions.ordering import with_position
from stockpulse.functions.text import short_money

ALERT_COLUMNS = [
    "alert_id", "alert_type", "severity", "sku", "estimated_impact", "urgency_days",
    "recommended_action", "details", "created_at", "status",
]

DEAD_STOCK = "INVENTORY_DEAD_STOCK"


def alert_id(alert_type: Column, sku: Column, run_ts: datetime) -> Column:
    """A uuid-shaped id fixed by (type, sku, run time): reruns give the same ids."""
    h = F.sha2(F.concat_ws("|", alert_type, F.coalesce(sku, F.lit("")), F.lit(run_ts.isoformat())), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def _stockout(df: DataFrame) -> DataFrame:
    return df.select(
        "alert_type", "severity", "sku", F.col("estimated_impact").alias("_impact"), F.col("urgency_days").alias("_urgency"),
        F.to_json(F.struct(
            F.col("current_stock").alias("currentStock"), F.col("demand30").alias("predictedDemand30"),
            F.col("urgency_days").alias("daysUntilStockOut"), F.col("recommended_qty").alias("recommendedQty"),
        )).alias("details"),
        F.format_string(
            "Stock runs out in %d days. Order %d units within %d days to avoid about %s of lost sales.",
            "urgency_days", "recommended_qty", "order_within_days", short_money(F.col("estimated_impact")),
        ).alias("recommended_action"),
    )


def _reorder(df: DataFrame) -> DataFrame:
    return df.select(
        "alert_type", "severity", "sku", F.col("estimated_impact").alias("_impact"), F.col("urgency_days").alias("_urgency"),
        F.to_json(F.struct(
            F.col("current_stock").alias("currentStock"), F.col("demand30").alias("predictedDemand30"),
            F.col("recommended_qty").alias("recommendedQty"),
        )).alias("details"),
        F.format_string(
            "Plan a reorder of %d units; the supplier needs %d days.", "recommended_qty", "lead_time_days"
        ).alias("recommended_action"),
    )


def _dead(df: DataFrame) -> DataFrame:
    action = F.when(
        F.col("outlook") == "SEASONAL_SLOW",
        F.lit("Sales have paused but demand is expected; run a promotion to move the stock."),
    ).otherwise(
        F.format_string("No sale for %d days; clear the stock with a markdown or bundle.", "idle_days")
    )
    return df.select(
        "alert_type", "severity", "sku", F.col("estimated_impact").alias("_impact"), F.col("urgency_days").alias("_urgency"),
        F.to_json(F.struct(
            F.col("idle_days").alias("daysSinceLastSale"), "outlook", F.col("current_stock").alias("currentStock"),
        )).alias("details"),
        action.alias("recommended_action"),
    )


def _velocity(df: DataFrame) -> DataFrame:
    action = F.when(
        F.col("anomaly_type") == "SPIKE",
        F.format_string("Sales spiked (z = %.2f); raise safety stock and check supply.", F.round("z", 2)),
    ).otherwise(F.format_string("Sales dropped (z = %.2f); slow replenishment and investigate.", F.round("z", 2)))
    return df.select(
        "alert_type", "severity", "sku", F.col("estimated_impact").alias("_impact"), F.col("urgency_days").alias("_urgency"),
        F.to_json(F.struct(
            F.round("z", 2).alias("zScore"), F.col("anomaly_type").alias("anomalyType"),
            F.round("expected", 4).alias("expected"), "actual",
        )).alias("details"),
        action.alias("recommended_action"),
    )


def _revenue(df: DataFrame) -> DataFrame:
    action = F.format_string(
        "Month-end revenue is projected %.1f%% below target. Focus on %s; promote %s; review %s.",
        F.round("gap_pct", 1),
        F.when(F.size("weak_categories") > 0, F.array_join("weak_categories", " and ")).otherwise(
            F.lit("the weakest categories")
        ),
        F.when(F.size("promotion_products") > 0, F.array_join("promotion_products", ", ")).otherwise(F.lit("top sellers")),
        F.when(F.size("slow_products") > 0, F.array_join("slow_products", ", ")).otherwise(F.lit("slow sellers")),
    )
    return df.select(
        "alert_type", "severity", "sku", F.col("estimated_impact").alias("_impact"), F.col("urgency_days").alias("_urgency"),
        F.to_json(F.struct(
            F.col("day").alias("actualDaysToDate"), F.col("actual").alias("actualRevenueToDate"),
            F.round("projected", 2).alias("projectedMonthEndRevenue"), F.col("target").alias("monthlyTarget"),
            F.round("gap_pct", 2).alias("gapPct"), F.col("weak_categories").alias("underperformingCategories"),
            F.col("promotion_skus").alias("promotionCandidates"), F.col("slow_skus").alias("droppingSkus"),
        )).alias("details"),
        action.alias("recommended_action"),
    )


def _margin(df: DataFrame) -> DataFrame:
    change = F.when(
        F.col("growth_pct") >= 0, F.format_string("rose %.1f%%", F.round("growth_pct", 1))
    ).otherwise(F.format_string("fell %.1f%%", F.round(-F.col("growth_pct"), 1)))
    action = F.format_string(
        "Gross margin fell from %.0f%% to %.0f%% while revenue %s; review prices, discounts and supplier costs.",
        F.round("margin_last_pct", 0), F.round("margin_this_pct", 0), change,
    )
    return df.select(
        "alert_type", "severity", "sku", F.col("estimated_impact").alias("_impact"), F.col("urgency_days").alias("_urgency"),
        F.to_json(F.struct(
            F.round("margin_this_pct", 2).alias("marginThisPct"), F.round("margin_last_pct", 2).alias("marginLastPct"),
            F.round("drop_ppt", 2).alias("marginDropPpt"), F.round("growth_pct", 2).alias("revenueGrowthPct"),
            F.col("revenue_this").alias("revenueThisMonth"), F.col("revenue_last").alias("revenueLastMonth"),
        )).alias("details"),
        action.alias("recommended_action"),
    )


def assemble_alerts(stockout: DataFrame, reorder: DataFrame, dead: DataFrame, velocity: DataFrame,
                    revenue: DataFrame, margin: DataFrame, run_ts: datetime) -> DataFrame:
    """All fresh alerts of one run in the stored alert schema.

    Impact is rounded half-up to cents (0 when missing); urgency is at least 1
    (30 when missing); ids are fixed by (type, sku, run time), so a repeated
    run - also after a failure part-way - yields the same rows.
    """
    parts = [_stockout(stockout), _reorder(reorder), _dead(dead), _velocity(velocity), _revenue(revenue), _margin(margin)]
    parts = [p.withColumn("_impact", F.col("_impact").cast("double")) for p in parts]
    union = reduce(DataFrame.unionByName, parts)
    return union.select(
        alert_id(F.col("alert_type"), F.col("sku"), run_ts).alias("alert_id"),
        "alert_type",
        "severity",
        "sku",
        F.round(F.coalesce("_impact", F.lit(0.0)), 2).cast("decimal(18,2)").alias("estimated_impact"),
        F.greatest(F.coalesce("_urgency", F.lit(30)), F.lit(1)).cast("int").alias("urgency_days"),
        "recommended_action",
        "details",
        F.lit(run_ts).cast("timestamp").alias("created_at"),
        F.lit("OPEN").alias("status"),
    )


def refresh_open_alerts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored alerts whose status is not exactly OPEN, plus this run's alerts."""
    kept = stored.filter(~F.col("status").eqNullSafe("OPEN")).select(*ALERT_COLUMNS)
    types = {c: stored.schema[c].dataType for c in ALERT_COLUMNS} | {"estimated_impact": DecimalType(18, 2)}
    return kept.withColumn("estimated_impact", F.col("estimated_impact").cast(types["estimated_impact"])).unionByName(
        fresh.select(*[F.col(c).cast(types[c]) for c in ALERT_COLUMNS])
    )


def dead_stock_limit(n_products: int, cfg: RiskConfig) -> int:
    if cfg.dead_stock_max_alerts is not None:
        return cfg.dead_stock_max_alerts
    if n_products < cfg.tier_small_below:
        limit = cfg.tier_alert_limits[0]
    elif n_products < cfg.tier_medium_below:
        limit = cfg.tier_alert_limits[1]
    else:
        limit = cfg.tier_alert_limits[2]
    return min(limit, cfg.dead_stock_alert_cap)


def cap_dead_stock(alerts: DataFrame, limit: int) -> DataFrame:
    """Keep every other alert and the ``limit`` most valuable dead-stock alerts.

    The top-``limit`` selection is a bounded distributed top-k, never a sort
    of all dead-stock alerts in one task.
    """
    dead = alerts.filter(F.col("alert_type") == DEAD_STOCK)
    others = alerts.filter(~F.col("alert_type").eqNullSafe(DEAD_STOCK))
    kept = dead.orderBy(F.desc("estimated_impact"), F.asc_nulls_first("sku"), F.asc("alert_id")).limit(max(limit, 0))
    return others.unionByName(kept)


def with_product_name(alerts: DataFrame, products: DataFrame) -> DataFrame:
    return alerts.join(products.select("sku", F.col("name").alias("product_name")), "sku", "left")


def severity_order(col: Column) -> Column:
    return F.when(col == "HIGH", 1).when(col == "MEDIUM", 2).when(col == "LOW", 3).otherwise(4)


def scored(alerts: DataFrame, products: DataFrame) -> DataFrame:
    return with_product_name(alerts, products).select(
        "*",
        (F.col("estimated_impact").cast("double") / F.greatest(F.col("urgency_days"), F.lit(1))).alias("priority_score"),
        severity_order(F.col("severity")).alias("severity_order"),
    )


def score_order() -> list[Column]:
    return [F.asc("severity_order"), F.desc("priority_score"), F.desc("created_at"), F.asc("alert_id")]


def score_alerts(alerts: DataFrame, products: DataFrame) -> DataFrame:
    """Every alert scored (impact per urgency day) and placed in priority order."""
    return with_position(scored(alerts, products), score_order()).select(
        "position", "alert_id", "alert_type", "severity", "sku", "product_name", "priority_score",
        "severity_order", "created_at",
    )


def alert_feed(capped: DataFrame, products: DataFrame) -> DataFrame:
    """Capped alerts with product names, newest first."""
    return with_position(
        with_product_name(capped, products), [F.desc("created_at"), F.asc("alert_id")]
    ).select(
        "position", "alert_id", "alert_type", "severity", "sku", "product_name", "estimated_impact",
        "urgency_days", "status", "created_at",
    )


PRIORITY_COLUMNS = [
    "position", "alert_id", "alert_type", "severity", "sku", "product_name", "estimated_impact",
    "urgency_days", "priority_score",
]


def priority_alerts(capped: DataFrame, products: DataFrame, size: int = 5) -> DataFrame:
    """Every HIGH alert, topped up to ``size`` with the best of the rest.

    HIGH alerts sort first, so they take positions 1..h; the others fill
    h+1..size from a bounded top-k.
    """
    rows = scored(capped, products)
    high = rows.filter(F.col("severity") == "HIGH")
    h = high.count()
    placed_high = with_position(high, score_order())
    rest = (
        rows.filter(~F.col("severity").eqNullSafe("HIGH"))
        .orderBy(*score_order())
        .limit(max(size - h, 0))
    )
    # the window numbers at most `size` rows
    placed_rest = rest.withColumn("position", (F.row_number().over(Window.orderBy(*score_order())) + h).cast("int"))
    return placed_high.select(*PRIORITY_COLUMNS).unionByName(placed_rest.select(*PRIORITY_COLUMNS))


def impact_overview(priority: DataFrame) -> DataFrame:
    """Counts per severity, total impact and distinct SKUs of the priority list."""
    return priority.agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_if(F.col("severity") == "HIGH").alias("high"),
        F.count_if(F.col("severity") == "MEDIUM").alias("medium"),
        F.count_if(F.col("severity") == "LOW").alias("low"),
        F.coalesce(F.sum("estimated_impact"), F.lit(0)).cast("decimal(22,2)").alias("total_impact"),
        F.count_distinct("sku").alias("skus"),
    )
