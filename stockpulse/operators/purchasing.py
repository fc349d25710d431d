"""Purchase orders from the stock position: one per supplier, or what a limited budget is best spent on."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_FLOOR, Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.frames import broadcast_if_small
from stockpulse.functions.ordering import with_position, with_total_before
from stockpulse.functions.text import trim_cell
from stockpulse.operators.inventory import NEVER

ORDER_LINE_COLUMNS = [
    "supplier_id", "line_no", "sku", "name", "quantity", "line_cost", "stockout_date", "order_by_date", "order_cost",
]


def supplier_orders(position: DataFrame, products: DataFrame, ref: date) -> DataFrame:
    """One line per SKU to reorder, numbered within its supplier's order by urgency.

    A line must be ordered its lead time before the predicted stock-out, but
    no earlier than tomorrow; SKUs that do not run out within the forecast
    have no deadline and come last.  Products without a supplier share the
    order UNKNOWN.  Line numbers come from a distributed sort, so a supplier
    with a large share of all lines is numbered by many tasks.
    """
    supplier = trim_cell(F.col("supplier_id"))
    named = products.select(
        "sku", "name", F.when(supplier == "", None).otherwise(supplier).alias("supplier_id")
    ).fillna("UNKNOWN", ["supplier_id"])
    stockout = F.when(F.col("days_until_stockout") != NEVER, F.date_add(F.lit(ref), F.col("days_until_stockout")))
    lines = (
        position.filter(F.col("recommended_qty") > 0)
        .select(
            "sku",
            F.col("recommended_qty").alias("quantity"),
            (F.col("recommended_qty").cast("decimal(20,0)") * F.col("cost_price")).cast("decimal(24,2)").alias("line_cost"),
            stockout.alias("stockout_date"),
            "lead_time_days",
        )
        .join(named, "sku")
        .withColumn(
            "order_by_date",
            F.when(
                F.col("stockout_date").isNotNull(),
                F.greatest(F.date_add(F.lit(ref), 1), F.date_sub("stockout_date", F.col("lead_time_days"))),
            ),
        )
    )
    urgency = [F.asc("supplier_id"), F.asc_nulls_last("order_by_date"), F.desc("line_cost"), F.asc("sku")]
    placed = with_position(lines, urgency, "_place", "long")
    orders = placed.groupBy("supplier_id").agg(
        F.min("_place").alias("_first"), F.sum("line_cost").cast("decimal(28,2)").alias("order_cost")
    )
    return (
        placed.join(broadcast_if_small(orders), "supplier_id")
        .withColumn("line_no", (F.col("_place") - F.col("_first") + 1).cast("int"))
        .select(*ORDER_LINE_COLUMNS)
    )


def profitable_shortages(position: DataFrame, products: DataFrame) -> DataFrame:
    """SKUs whose stock falls short of 30 days of demand and that sell above a known cost."""
    return (
        position.join(products.select("sku", "selling_price"), "sku")
        .select(
            "sku",
            (F.col("demand30") - F.col("current_stock")).cast("long").alias("shortage"),
            (F.col("selling_price") - F.col("cost_price")).cast("decimal(11,2)").alias("unit_gain"),
            "cost_price",
        )
        .filter((F.col("shortage") > 0) & (F.col("cost_price") > 0) & (F.col("unit_gain") > 0))
    )


def budget_orders(shortages: DataFrame, budget: Decimal | float | None = None) -> DataFrame:
    """How many units of each shortage to buy so that ``budget`` saves the most profit.

    Money goes first to the SKUs that gain the most for each unit of money.
    Every SKU knows what those before it cost and takes what is left, up to its
    shortage, so only the last SKU that gets money may be cut.  The gain is
    less than one unit of that SKU below the best possible.  By default the
    budget covers half the cost of all shortages.
    """
    whole = (F.col("shortage").cast("decimal(14,0)") * F.col("cost_price")).cast("decimal(24,2)")
    gain_rate = F.col("unit_gain").cast("double") / F.col("cost_price").cast("double")
    placed = with_total_before(
        shortages.withColumn("_whole", whole), [gain_rate.desc(), F.asc("sku")], "_whole", "_spent"
    )
    if budget is None:
        budget = (placed.agg(F.sum("_whole")).first()[0] or Decimal(0)) / 2
    cents = Decimal(str(budget)).quantize(Decimal("0.01"), ROUND_FLOOR)
    left = F.lit(cents).cast("decimal(36,2)") - F.col("_spent")
    usable = F.greatest(F.least(left, F.col("_whole")), F.lit(0))
    return placed.withColumn("quantity", F.call_function("div", usable, F.col("cost_price"))).select(
        "sku", "shortage", "unit_gain", "quantity",
        (F.col("quantity").cast("decimal(14,0)") * F.col("cost_price")).cast("decimal(24,2)").alias("line_cost"),
    )
