"""Shop-wide revenue projection, weak spots and gross-margin erosion.

The month-to-date figures are read from a daily per-SKU aggregate, so the
ledger is aggregated before any join with the catalogue (partial aggregation
keeps the shuffle small whatever a SKU's share of sales).
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.config import RiskConfig
from stockpulse.functions.dates import utc_date
from stockpulse.functions.frames import combine_one_row
from stockpulse.functions.ordering import with_position


def month_start(ref: date) -> date:
    return ref.replace(day=1)


def previous_month(ref: date) -> tuple[date, date]:
    last = month_start(ref) - timedelta(days=1)
    return last.replace(day=1), last


def days_in_month(ref: date) -> int:
    return calendar.monthrange(ref.year, ref.month)[1]


def mtd_sku_revenue(daily: DataFrame, ref: date) -> DataFrame:
    """(sku, revenue) over the month to date, for SKUs that sold."""
    return (
        daily.filter(F.col("sale_date").between(F.lit(month_start(ref)), F.lit(ref)))
        .groupBy("sku")
        .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )


def revenue_projection(mtd_series: DataFrame, ref: date, target: float) -> DataFrame:
    """Month-end projection from the month to date and the gap to target (one row).

    The rest of the month is forecast flat at the mean of the last
    ``min(30, day)`` days (clamped at 0); on the last day nothing is added.
    """
    day = ref.day
    dim = days_in_month(ref)
    tail_n = min(30, day)
    actual = F.sum("revenue").cast("decimal(20,2)")
    tail = F.sum(F.when(F.col("t") >= day - tail_n, F.col("revenue"))).cast("double") / tail_n
    row = mtd_series.agg(actual.alias("actual"), F.coalesce(tail, F.lit(0.0)).alias("_mean"))
    projected = F.col("actual").cast("double") + (dim - day) * F.greatest(F.col("_mean"), F.lit(0.0))
    target_lit = F.lit(float(target))
    return row.select(
        F.lit(ref).alias("ref_date"),
        F.lit(day).alias("day"),
        F.lit(dim).alias("days_in_month"),
        F.coalesce("actual", F.lit(0).cast("decimal(20,2)")).alias("actual"),
        projected.alias("projected"),
    ).select(
        "*",
        target_lit.alias("target"),
        F.when(F.col("projected") < target_lit, 100.0 * (target_lit - F.col("projected")) / target_lit)
        .otherwise(F.lit(0.0))
        .alias("gap_pct"),
    )


def weakest_categories(sku_revenue: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k categories with the lowest month-to-date revenue (rank 1 lowest)."""
    per_category = (
        sku_revenue.join(products.select("sku", "category"), "sku")
        .groupBy("category")
        .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    )
    top = per_category.orderBy("revenue", "category").limit(k)
    # the window runs over at most k rows
    return top.select(
        F.row_number().over(Window.orderBy("revenue", "category")).cast("int").alias("rank"), "category", "revenue"
    )


def slowest_skus(sku_revenue: DataFrame, k: int = 5) -> DataFrame:
    """The k SKUs with the lowest month-to-date revenue among those that sold."""
    top = sku_revenue.orderBy("revenue", "sku").limit(k)
    return top.select(F.row_number().over(Window.orderBy("revenue", "sku")).cast("int").alias("rank"), "sku", "revenue")


def promotion_candidates(sku_revenue: DataFrame, products: DataFrame, weak: DataFrame, k: int = 3) -> DataFrame:
    """Top k SKUs by month-to-date revenue within each weak category.

    The rank filter becomes a per-partition group limit before the shuffle,
    so a category holding a large share of SKUs sends only k rows per task.
    """
    ranked = (
        sku_revenue.join(products.select("sku", "category"), "sku")
        .join(F.broadcast(weak.select("category")), "category", "left_semi")
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue"), F.asc("sku"))),
        )
        .filter(F.col("rank") <= k)
    )
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "sku", "revenue")


def revenue_alert(projection: DataFrame, weak: DataFrame, promo: DataFrame, slow: DataFrame,
                  cfg: RiskConfig) -> DataFrame:
    """One shop-wide alert when the projected month falls far enough short.

    Gated on the day of month and the gap.  Names the two weakest categories,
    the first three promotion candidates of those categories (category by
    category, each by rank) and the three slowest SKUs.
    """
    gated = projection.filter(
        (F.col("day") >= cfg.revenue_first_day) & (F.col("gap_pct") >= cfg.revenue_min_gap_pct)
    )
    head = gated.select(
        F.lit("REVENUE_PROJECTION").alias("alert_type"),
        F.when(F.col("gap_pct") >= cfg.revenue_high_gap_pct, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.lit(None).cast("string").alias("sku"),
        "gap_pct",
        "projected",
        (F.col("target") - F.col("projected")).alias("estimated_impact"),
        F.greatest(F.col("days_in_month") - F.col("day"), F.lit(1)).cast("int").alias("urgency_days"),
        "actual",
        "day",
        "target",
    )
    two = weak.filter(F.col("rank") <= 2)
    weak_list = two.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "category"))), lambda s: s["category"]).alias(
            "weak_categories"
        )
    )
    promo_list = (
        promo.join(two.select("category", F.col("rank").alias("_crank")), "category")
        .agg(F.sort_array(F.collect_list(F.struct("_crank", "rank", "sku"))).alias("_p"))
        .select(F.slice(F.transform("_p", lambda s: s["sku"]), 1, 3).alias("promotion_skus"))
    )
    slow_list = slow.filter(F.col("rank") <= 3).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "sku"))), lambda s: s["sku"]).alias("slow_skus")
    )
    merged = combine_one_row(head, weak_list, promo_list, slow_list).filter(F.col("alert_type").isNotNull())
    empty = F.array().cast("array<string>")
    return merged.select(
        "alert_type",
        "severity",
        "sku",
        "gap_pct",
        "projected",
        "estimated_impact",
        "urgency_days",
        F.coalesce("weak_categories", empty).alias("weak_categories"),
        F.coalesce("promotion_skus", empty).alias("promotion_skus"),
        F.coalesce("slow_skus", empty).alias("slow_skus"),
        "actual",
        "day",
        "target",
    )


def with_advised_products(alert: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``promotion_products`` and ``slow_products``: the alert's SKUs, each as 'name (sku)'.

    A SKU that the catalogue lacks stands by itself.
    """
    advised = alert.select(F.explode(F.array_distinct(F.concat("promotion_skus", "slow_skus"))).alias("sku"))
    label = F.concat("name", F.lit(" ("), "sku", F.lit(")"))
    labels = (
        products.select("sku", "name").join(F.broadcast(advised), "sku")  # at most six SKUs
        .dropDuplicates(["sku"])
        .agg(F.map_from_entries(F.collect_list(F.struct("sku", label.alias("label")))).alias("_labels"))
    )
    both = combine_one_row(alert, labels).filter(F.col("alert_type").isNotNull())
    return both.withColumns({
        f"{kind}_products": F.transform(f"{kind}_skus", lambda sku: F.coalesce(F.try_element_at("_labels", sku), sku))
        for kind in ("promotion", "slow")
    }).drop("_labels")


def pace_by_sku(daily: DataFrame, products: DataFrame, ref: date) -> DataFrame:
    """Revenue of every catalogue SKU this month to date and on the same days of the month before."""
    first, last = previous_month(ref)
    same_day = min(last, first + timedelta(days=ref.day - 1))
    this_month = F.col("sale_date").between(F.lit(month_start(ref)), F.lit(ref))
    month_before = F.col("sale_date").between(F.lit(first), F.lit(same_day))
    zero = F.lit(0).cast("decimal(20,2)")
    per_sku = daily.filter(this_month | month_before).groupBy("sku").agg(
        F.coalesce(F.sum(F.when(this_month, F.col("revenue"))).cast("decimal(20,2)"), zero).alias("current"),
        F.coalesce(F.sum(F.when(month_before, F.col("revenue"))).cast("decimal(20,2)"), zero).alias("expected"),
    )
    return per_sku.join(products.select("sku", "name", "category"), "sku")


def revenue_root_cause(pace: DataFrame, top: int = 5) -> DataFrame:
    """How far each category is behind last month's pace, furthest first, and its ``top`` falling products.

    ``pace`` (see ``pace_by_sku``) is read twice, so it should be materialised.
    The rank filter drops all but ``top`` SKUs of a category before the shuffle.
    """
    money = "decimal(20,2)"
    categories = pace.groupBy("category").agg(
        F.sum("current").cast(money).alias("current_revenue"), F.sum("expected").cast(money).alias("expected_revenue")
    )
    fall = F.col("expected") - F.col("current")
    by_fall = Window.partitionBy("category").orderBy(F.desc("_fall"), F.asc("sku"))
    falling = (
        pace.select("category", "sku", "name", fall.alias("_fall"))
        .filter(F.col("_fall") > 0)
        .withColumn("_rank", F.row_number().over(by_fall))
        .filter(F.col("_rank") <= top)
        .groupBy("category")
        .agg(F.sort_array(F.collect_list(F.struct("_rank", F.format_string("%s (%s)", "name", "sku").alias("text")))).alias("_top"))
    )
    gap = (F.col("expected_revenue") - F.col("current_revenue")).cast(money)
    rows = categories.join(falling, "category", "left").withColumn("gap", gap)
    return with_position(rows, [F.desc("gap"), F.asc("category")]).select(
        "position", "category", "current_revenue", "expected_revenue", "gap",
        F.when(F.col("expected_revenue") > 0, 100.0 * F.col("gap").cast("double") / F.col("expected_revenue").cast("double"))
        .alias("gap_pct"),
        F.coalesce(F.transform("_top", lambda t: t["text"]), F.array().cast("array<string>")).alias("dropping_products"),
    )


def revenue_check_history(clean: DataFrame, first_day: date, ref: date, cfg: RiskConfig,
                          check_days: tuple[int, ...] = (10, 20)) -> DataFrame:
    """The projection each past month's checks would have made, against what the month brought.

    A check on day d knows the sales of days 1 to d that had landed by the end
    of day d, and projects their daily mean over the rest of the month.  Only
    months that are over by ``ref`` are replayed; months without sales count 0.
    """
    money = "decimal(20,2)"
    month = F.trunc("sale_date", "month")

    def known(day: int):
        check = F.date_add(month, day - 1)
        return F.sum(F.when((F.col("sale_date") <= check) & (utc_date(F.col("created_at")) <= check), F.col("total_amount")))

    sums = clean.groupBy(month.alias("month")).agg(
        F.sum("total_amount").alias("month_revenue"),
        F.map_from_arrays(F.array(*[F.lit(d) for d in check_days]), F.array(*[known(d) for d in check_days])).alias("_known"),
    )
    last_over = month_start(ref + timedelta(days=1)) - timedelta(days=1)  # the last final day of a month up to ref
    spark = clean.sparkSession
    months = max(0, (last_over.year - first_day.year) * 12 + last_over.month - first_day.month + 1)
    checks = spark.range(months).select(
        F.add_months(F.lit(month_start(first_day)), F.col("id").cast("int")).alias("month"),
        F.explode(F.array(*[F.lit(d) for d in check_days])).alias("check_day"),
    )
    zero = F.lit(0).cast(money)
    seen = checks.join(sums, "month", "left").select(
        "month", "check_day",
        F.coalesce(F.try_element_at("_known", F.col("check_day")).cast(money), zero).alias("known_revenue"),
        F.coalesce(F.col("month_revenue").cast(money), zero).alias("month_revenue"),
    )
    so_far, total = F.col("known_revenue").cast("double"), F.col("month_revenue").cast("double")
    rest = F.day(F.last_day("month")) - F.col("check_day")
    target = F.lit(float(cfg.monthly_revenue_target))
    gap = F.when(F.col("projected") < target, 100.0 * (target - F.col("projected")) / target).otherwise(0.0)
    return (
        seen.withColumn("projected", so_far + rest * F.greatest(F.lit(0.0), so_far / F.col("check_day")))
        .withColumn("gap_pct", gap)
        .select(
            "month", "check_day", "known_revenue", "projected", "gap_pct",
            F.when(F.col("gap_pct") >= cfg.revenue_high_gap_pct, "HIGH")
            .when(F.col("gap_pct") >= cfg.revenue_min_gap_pct, "MEDIUM").alias("severity"),
            "month_revenue",
            F.when(F.col("month_revenue") > 0, 100.0 * (F.col("projected") - total) / total).alias("error_pct"),
        )
    )


def monthly_margin(daily: DataFrame, products: DataFrame, ref: date) -> DataFrame:
    """Gross margin of the month to date against the whole previous month.

    Both periods are costed at today's cost price, so a supplier price rise
    shows up only through selling prices.  Revenue and
    units are summed per (sku, period) first; then each SKU's units are costed
    once.  Zero rows when either period's revenue is not positive.
    """
    prev_first, prev_last = previous_month(ref)
    this_first = month_start(ref)
    period = F.when(F.col("sale_date") >= F.lit(this_first), "this").otherwise("last")
    per_sku = (
        daily.filter(F.col("sale_date").between(F.lit(prev_first), F.lit(ref)))
        .groupBy("sku", period.alias("period"))
        .agg(F.sum("revenue").alias("rev"), F.sum("units").alias("qty"))
        .join(products.select("sku", "cost_price"), "sku")
    )
    cost = F.col("qty").cast("decimal(20,0)") * F.col("cost_price")
    totals = per_sku.agg(
        F.sum(F.when(F.col("period") == "this", F.col("rev"))).cast("decimal(20,2)").alias("revenue_this"),
        F.sum(F.when(F.col("period") == "this", cost)).cast("decimal(22,2)").alias("cost_this"),
        F.sum(F.when(F.col("period") == "last", F.col("rev"))).cast("decimal(20,2)").alias("revenue_last"),
        F.sum(F.when(F.col("period") == "last", cost)).cast("decimal(22,2)").alias("cost_last"),
    ).filter((F.col("revenue_this") > 0) & (F.col("revenue_last") > 0))

    def pct(rev: str, cst: str):
        return 100.0 * (F.col(rev).cast("double") - F.col(cst).cast("double")) / F.col(rev).cast("double")

    return totals.select(
        "revenue_this",
        "cost_this",
        "revenue_last",
        "cost_last",
        pct("revenue_this", "cost_this").alias("margin_this_pct"),
        pct("revenue_last", "cost_last").alias("margin_last_pct"),
    ).select(
        "*",
        (F.col("margin_last_pct") - F.col("margin_this_pct")).alias("drop_ppt"),
        (100.0 * (F.col("revenue_this").cast("double") - F.col("revenue_last").cast("double"))
         / F.col("revenue_last").cast("double")).alias("growth_pct"),
    )


def margin_alert(margin: DataFrame, ref: date, cfg: RiskConfig) -> DataFrame:
    """One alert when the margin fell by min_drop points without matching growth."""
    if ref.day < cfg.margin_first_day:
        margin = margin.filter(F.lit(False))
    return margin.filter(
        (F.col("drop_ppt") >= cfg.margin_min_drop_ppt) & (F.col("growth_pct") < cfg.margin_max_growth_pct)
    ).select(
        F.lit("MARGIN_EROSION").alias("alert_type"),
        F.when(F.col("drop_ppt") >= cfg.margin_high_drop_ppt, "HIGH").otherwise("MEDIUM").alias("severity"),
        F.lit(None).cast("string").alias("sku"),
        "margin_this_pct",
        "margin_last_pct",
        "drop_ppt",
        "growth_pct",
        (F.col("drop_ppt") / 100.0 * F.col("revenue_this").cast("double")).alias("estimated_impact"),
        F.lit(7).alias("urgency_days"),
        "revenue_this",
        "revenue_last",
    )
