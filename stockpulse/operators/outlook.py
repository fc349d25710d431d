"""Demand over the next 30 days, with a range that has held in the past.

The forecast of a SKU estimates apart how much a day with sales brings and how
often such days come, so it also suits SKUs that rarely sell.  Its range is not
derived from a model of the errors but from the errors themselves: earlier
forecasts of SKUs with similar demand are compared with what was sold, and the
range holds the middle four fifths (conformal prediction).  Only forecasts whose
30 days had passed at the time count, so every past range is one that could have
been given then.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 30
HISTORY = 90
ORIGINS = 12
LEARNT_FROM = 8  # weekly forecasts before each origin whose errors are known by then
_WAIT = -(-HORIZON // 7)  # weeks until a forecast can be judged
DAYS_READ = HORIZON + 7 * (ORIGINS + _WAIT + LEARNT_FROM) + HISTORY


def _per_origin(daily: DataFrame, origins: list[date]) -> DataFrame:
    """Per (sku, origin): sales of the 90 days before, and ``actual`` units of the 30 days after."""
    day = F.col("sale_date")
    all_origins = F.array(*(F.lit(o) for o in origins))
    near = F.filter(all_origins, lambda o: (day > F.date_sub(o, HISTORY)) & (day <= F.date_add(o, HORIZON)))
    rows = daily.withColumn("origin", F.explode(near))
    before, recent = day <= F.col("origin"), day > F.date_sub("origin", 30)
    return rows.groupBy("sku", "origin").agg(
        F.coalesce(F.sum(F.when(before, F.col("units"))), F.lit(0)).alias("units"),
        F.count_if(before).alias("days"),
        F.coalesce(F.sum(F.when(before & recent, F.col("units"))), F.lit(0)).alias("recent"),
        F.max(F.when(before, day)).alias("last_day"),
        F.coalesce(F.sum(F.when(~before, F.col("units"))), F.lit(0)).alias("actual"),
    )


def _with_forecast(stats: DataFrame) -> DataFrame:
    """Add ``forecast`` and ``class``, which SKUs with similar demand share."""
    idle = F.datediff("origin", "last_day") + 1
    # a pause of more than twice the usual gap makes further sales less likely
    chance = F.least(F.col("days") / HISTORY, 2 / idle)
    steady = HORIZON * chance * F.col("units") / F.greatest("days", F.lit(1))
    # a SKU that sells on most days shows its level within 30 days
    weight = F.least(F.lit(0.7), F.col("days") / HISTORY)
    forecast = F.when(F.col("days") > 0, weight * F.col("recent") + (1 - weight) * steady).otherwise(0.0)
    return stats.withColumn("forecast", forecast).withColumn(
        "class", F.when(F.col("days") > 0, F.floor(2 * F.log2(F.col("forecast") + 0.25)).cast("int"))
    )


def demand_outlook(skus: DataFrame, daily: DataFrame, ref: date) -> DataFrame:
    """(sku, origin, forecast, lower, upper, actual) for ``ref`` and twelve weekly origins up to 30 days before.

    ``daily`` holds units per (sku, sale_date).  ``actual`` is what was sold in
    the 30 days after the origin, null for ``ref``.
    """
    past = [ref - timedelta(days=HORIZON + 7 * week) for week in range(ORIGINS + _WAIT + LEARNT_FROM)]
    shown = [ref, *past[:ORIGINS]]
    stats = _with_forecast(_per_origin(daily.filter(F.col("sale_date") <= F.lit(ref)), [ref, *past])).join(
        skus.select("sku").distinct(), "sku", "left_semi"
    ).checkpoint()

    known_at = F.filter(F.array(*(F.lit(o) for o in shown)), lambda o: F.datediff(o, "origin").between(
        HORIZON, HORIZON + 7 * LEARNT_FROM + 6))
    error = (F.col("actual") - F.col("forecast")) / (F.col("forecast") + 1)
    judged = stats.where("days > 0").select("class", error.alias("error"), F.explode(known_at).alias("origin"))
    ends = F.percentile_approx("error", [0.1, 0.9], 10_000)
    by_class = judged.groupBy("origin", "class").agg(ends.alias("ends"), F.count("*").alias("n")).where("n >= 30").drop("n")
    overall = judged.groupBy("origin").agg(ends.alias("all_ends"))

    asked = skus.select("sku").distinct().withColumn("origin", F.explode(F.array(*(F.lit(o) for o in shown))))
    found = asked.join(stats, ["sku", "origin"], "left").join(F.broadcast(by_class), ["origin", "class"], "left").join(
        F.broadcast(overall), "origin", "left"
    )
    forecast = F.coalesce("forecast", F.lit(0.0))
    reach = F.coalesce("ends", "all_ends", F.array(F.lit(-1.0), F.lit(1.0)))  # a new shop has no errors to learn from
    sold = F.coalesce("days", F.lit(0)) > 0
    # sales are whole units, so the range need not reach beyond the last whole number in it
    lower = F.when(sold, F.ceil(forecast + reach[0] * (forecast + 1) - 1e-9)).otherwise(0)
    upper = F.when(sold, F.floor(forecast + reach[1] * (forecast + 1) + 1e-9)).otherwise(0)
    return found.select(
        "sku",
        "origin",
        forecast.alias("forecast"),
        F.greatest(F.lit(0.0), F.least(lower.cast("double"), forecast)).alias("lower"),
        F.greatest(upper.cast("double"), forecast).alias("upper"),
        F.when(F.col("origin") < F.lit(ref), F.coalesce("actual", F.lit(0))).cast("long").alias("actual"),
    )
