"""Looking back: the velocity rule replayed over history, and alert accuracy."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.operators.inventory import exceeds_threshold


VELOCITY_COLUMNS = ["sku", "day", "expected", "actual", "z", "anomaly_type"]


def beyond_threshold(sums: DataFrame, threshold: float, window: int) -> DataFrame:
    """The rows whose ``actual`` lies too far from the mean of the ``window`` days before, with z and its direction.

    ``base_sum`` and ``base_sq`` are the sum and sum of squares over those days.
    Most rows are far from the threshold: floating point numbers, with room for
    their errors, rule them out, and exact decimals decide on the others.
    """
    total, squares, units = (F.coalesce(c, F.lit(0)).cast("double") for c in ("base_sum", "base_sq", "actual"))
    deviation, room = units * window - total, 1e-9
    near = deviation * deviation + room * (units * units * window * window + total * total) > threshold * threshold * (
        squares * window * (1 - room) - total * total
    )
    sums = sums.filter((squares > 0) & near)
    b = F.coalesce("base_sum", F.lit(0)).cast("decimal(38,0)")
    q = F.coalesce("base_sq", F.lit(0)).cast("decimal(38,0)")
    a = F.coalesce("actual", F.lit(0)).cast("long")
    scored = sums.withColumns({
        "expected": b.cast("double") / window,
        "actual": a,
        "_spread": q * window - b * b,
        "_dev": a.cast("decimal(38,0)") * window - b,
    }).withColumn(
        "z",
        F.when(F.col("_spread") <= 0, F.lit(0.0)).otherwise(
            F.col("_dev").cast("double") / F.sqrt(F.col("_spread").cast("double"))
        ),
    )
    return scored.filter(exceeds_threshold(F.col("_dev"), F.col("_spread"), threshold)).withColumn(
        "anomaly_type", F.when(F.col("z") > 0, "SPIKE").otherwise("DROP")
    )


def velocity_alert_history(skus: DataFrame, daily: DataFrame, first_day, ref, threshold: float = 2.5,
                           window: int = 31) -> DataFrame:
    """Every (sku, day) from ``first_day + window`` to ``ref`` whose sales break the z threshold.

    Each SKU's daily rows get their baseline from a range window over the
    ``window`` days before, so a SKU's part of the window sort holds at most
    its days.  Of the days without sales only those that can be flagged are
    added: with n days of sales in the baseline, z is beyond the threshold t
    only if n > window * t^2 / (1 + t^2), so the last sale is a few days ago.
    """
    t2 = threshold * threshold
    longest_gap = window - math.floor(window * t2 / (1 + t2))
    sold = daily.join(skus.select("sku"), "sku", "left_semi").select("sku", "sale_date", F.col("units").cast("long").alias("units"))
    following = F.lead("sale_date", 1).over(Window.partitionBy("sku").orderBy("sale_date"))
    free = F.date_diff(F.coalesce(following, F.date_add(F.lit(ref), 1)), "sale_date") - 1
    days = sold.withColumn("_free", F.least(free, F.lit(longest_gap))).select(
        "sku", "sale_date", "units", F.explode(F.sequence(F.lit(0), "_free")).alias("_k")
    ).select("sku", F.date_add("sale_date", F.col("_k")).alias("day"), F.when(F.col("_k") == 0, F.col("units")).otherwise(0).alias("actual"))
    baseline = Window.partitionBy("sku").orderBy(F.unix_date("day")).rangeBetween(-window, -1)
    sums = days.select(
        "sku", "day", "actual",
        F.sum("actual").over(baseline).alias("base_sum"),
        F.sum(F.col("actual") * F.col("actual")).over(baseline).alias("base_sq"),
    ).filter(F.col("day").between(F.date_add(F.lit(first_day), window), F.lit(ref)))
    return beyond_threshold(sums, threshold, window).select(*VELOCITY_COLUMNS)


def velocity_alerts_as_known(skus: DataFrame, landed: DataFrame, start: date, end: date, threshold: float = 2.5,
                             window: int = 31) -> DataFrame:
    """The velocity rule for every day from ``start`` to ``end``, from what had landed when each day ended.

    ``landed`` holds units per (sku, sale_date, landed_on).  A sale that lands
    late is missing on its own day and counts in the baselines of the days from
    its landing on.  Each landing changes a SKU's baseline twice, when it
    starts to count and ``window`` days after its sale, so running sums of the
    changes give the baseline of every day without copying sales to the days
    they count for.
    """
    known = F.greatest("landed_on", "sale_date")
    landings = (
        landed.filter(F.col("sale_date").between(F.date_sub(F.lit(start), window), F.lit(end)))
        .filter((F.col("landed_on") <= F.lit(end)) & (F.date_diff(known, "sale_date") <= window))
        .join(skus.select("sku"), "sku", "left_semi")
        .repartition("sku")  # once for all steps below; a SKU has few rows, as sales are summed
        .groupBy("sku", "sale_date", known.alias("known"))
        .agg(F.sum("units").cast("long").alias("units"))
    )
    after = F.sum("units").over(Window.partitionBy("_hash", "sku", "sale_date").orderBy("known"))
    # SKUs often begin alike, and their hashes sort faster
    landings = landings.withColumn("_hash", F.xxhash64("sku")).withColumn("_after", after).withColumn(
        "_squares", F.col("_after") * F.col("_after") - (F.col("_after") - F.col("units")) * (F.col("_after") - F.col("units"))
    )
    zero = F.lit(0).cast("long")
    on_time = F.when(F.col("known") == F.col("sale_date"), F.col("units")).otherwise(zero)

    def change(day, total, squares, actual):
        return F.struct(day.alias("day"), total.alias("total"), squares.alias("squares"), actual.alias("actual"))

    changes = landings.select("_hash", "sku", F.inline(F.array(
        change(F.col("sale_date"), zero, zero, on_time),
        change(F.greatest(F.col("known"), F.date_add("sale_date", 1)), F.col("units"), F.col("_squares"), zero),
        change(F.date_add("sale_date", window + 1), -F.col("units"), -F.col("_squares"), zero),
    ))).groupBy("_hash", "sku", "day").agg(*[F.sum(c).alias(c) for c in ("total", "squares", "actual")])
    in_order = Window.partitionBy("_hash", "sku").orderBy("day")
    # nothing changes until the next row's day; a day with sales is followed by a change on the next
    steady = changes.select(
        "sku",
        F.greatest("day", F.lit(start)).alias("_from"),
        F.least(F.date_sub(F.lead("day").over(in_order), 1), F.lit(end)).alias("_to"),
        "actual",
        F.sum("total").over(in_order).alias("base_sum"),
        F.sum("squares").over(in_order).alias("base_sq"),
    ).filter(F.col("_from") <= F.col("_to"))
    return beyond_threshold(steady, threshold, window).withColumn(
        "day", F.explode(F.sequence("_from", "_to"))).select(*VELOCITY_COLUMNS)


def alert_accuracy(alerts: DataFrame, snapshots: DataFrame, daily: DataFrame, ref,
                   stockout_lead_days: int = 7, dead_days: int = 30, follow_days: int = 7) -> DataFrame:
    """How well past alerts matched what happened next.

    * stock-out recall: of the stock-outs seen in the snapshots (stock 0),
      the share preceded by a stock-out alert for that SKU in the
      ``stockout_lead_days`` before, all of which the alert log must cover;
    * dead-stock precision: of dead-stock alerts whose next ``dead_days`` lie
      within the data, the share after which the SKU indeed did not sell;
    * velocity false positives: of spike/drop alerts whose next
      ``follow_days`` lie within the data, the share after which sales went
      back across the expected level (a spike followed by at most the
      expected daily units, a drop by at least them).

    Targets are those the application was designed for.
    """
    alert_day = F.to_date("created_at")
    sold = daily.select("sku", F.col("sale_date").alias("day"), "units")

    def days_after(start: str, first: int, last: int):
        # expand each row into the days of its window, so windows meet sales by an equi-join
        return F.explode(F.sequence(F.date_add(start, first), F.date_add(start, last))).alias("day")

    # stock-outs seen in the snapshots, each with the days in which a warning counts
    outs = snapshots.filter(F.col("current_stock") == 0).select("sku", F.col("snapshot_date").alias("out_day")).distinct()
    log_days = alerts.agg(F.min(alert_day), F.max(alert_day)).first()
    outs = outs.filter(
        (F.date_sub("out_day", stockout_lead_days) >= F.lit(log_days[0]).cast("date"))
        & (F.col("out_day") <= F.lit(log_days[1]).cast("date"))
    )
    warned = (
        alerts.filter(F.col("alert_type") == "INVENTORY_STOCK_OUT")
        .select("sku", alert_day.alias("day"), F.lit(1).alias("_warned"))
        .distinct()
    )
    hits = (
        outs.select("sku", "out_day", days_after("out_day", -stockout_lead_days, 0))
        .join(warned, ["sku", "day"], "left")
        .groupBy("sku", "out_day")
        .agg(F.max(F.coalesce("_warned", F.lit(0))).alias("hit"))
    )
    recall = hits.agg(
        F.lit("stockout_recall").alias("metric"), F.sum("hit").alias("numerator"), F.count(F.lit(1)).alias("denominator")
    ).withColumn("target", F.lit(0.90))

    dead = alerts.filter(F.col("alert_type") == "INVENTORY_DEAD_STOCK").select(
        "alert_id", "sku", alert_day.alias("alert_day")
    ).filter(F.date_add("alert_day", dead_days) <= F.lit(ref))
    sold_after = (
        dead.select("alert_id", "sku", days_after("alert_day", 1, dead_days))
        .join(sold, ["sku", "day"], "left")
        .groupBy("alert_id")
        .agg(F.sum("units").alias("_sold"))
    )
    precision = sold_after.agg(
        F.lit("dead_stock_precision").alias("metric"),
        F.count_if(F.coalesce("_sold", F.lit(0)) == 0).alias("numerator"),
        F.count(F.lit(1)).alias("denominator"),
    ).withColumn("target", F.lit(0.85))

    velocity = alerts.filter(F.col("alert_type") == "INVENTORY_VELOCITY").select(
        "alert_id", "sku", alert_day.alias("alert_day"),
        F.get_json_object("details", "$.anomalyType").alias("kind"),
        F.get_json_object("details", "$.expected").cast("double").alias("expected"),
    ).filter(F.col("expected").isNotNull() & (F.date_add("alert_day", follow_days) <= F.lit(ref)))
    after = (
        velocity.select("alert_id", "sku", "kind", "expected", days_after("alert_day", 1, follow_days))
        .join(sold, ["sku", "day"], "left")
        .groupBy("alert_id", "kind", "expected")
        .agg(F.sum("units").alias("_units"))
    )
    mean_after = F.coalesce("_units", F.lit(0)) / follow_days
    false_positive = F.when(F.col("kind") == "SPIKE", mean_after <= F.col("expected")).otherwise(
        mean_after >= F.col("expected")
    )
    fp = after.agg(
        F.lit("velocity_false_positive_rate").alias("metric"),
        F.count_if(false_positive).alias("numerator"),
        F.count(F.lit(1)).alias("denominator"),
    ).withColumn("target", F.lit(0.15))

    return recall.unionByName(precision).unionByName(fp).select(
        "metric",
        F.coalesce("numerator", F.lit(0)).cast("long").alias("numerator"),
        F.col("denominator").cast("long").alias("denominator"),
        F.try_divide(F.col("numerator").cast("double"), F.col("denominator")).alias("value"),
        "target",
    )
