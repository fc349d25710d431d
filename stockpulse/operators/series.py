"""Daily series and the per-SKU moments the forecasts and rules are built from.

A SKU's 91-day series is dense (zero-filled), but every statistic the rules
need - weekday sums, sums of squares, the last 30 days, the analysis day and
the 31 days before it - is a sum in which the zero days contribute nothing.
``sku_moments`` therefore computes them from the sparse daily aggregate in
one grouped aggregation, and the dense series is only produced when it is
itself the output.  After daily aggregation a SKU has at most 91 rows, so a
SKU that holds a large share of all sales is no hotter than any other.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def sku_daily_series(skus: DataFrame, daily: DataFrame, ref: date, history: int = 91) -> DataFrame:
    """(sku, day, t, units) for every SKU and every day of ``[ref-history+1, ref]``.

    ``skus`` holds the catalogue SKUs; ``daily`` the per-(sku, sale_date)
    units.  Days without sales are 0; SKUs outside ``skus`` get no series.
    """
    start = ref - timedelta(days=history - 1)
    calendar = skus.select(
        "sku", F.explode(F.sequence(F.lit(start), F.lit(ref))).alias("day")
    )
    sold = daily.filter(F.col("sale_date").between(F.lit(start), F.lit(ref))).select(
        "sku", F.col("sale_date").alias("day"), "units"
    )
    return calendar.join(sold, ["sku", "day"], "left").select(
        "sku",
        "day",
        F.datediff("day", F.lit(start)).cast("int").alias("t"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
    )


def mtd_revenue_series(daily: DataFrame, ref: date) -> DataFrame:
    """(day, t, revenue) for every day of ref's month up to ref, zero-filled.

    ``daily`` may be per SKU; it is summed over all SKUs, including those
    missing from the catalogue.
    """
    first = ref.replace(day=1)
    per_day = (
        daily.filter(F.col("sale_date").between(F.lit(first), F.lit(ref)))
        .groupBy("sale_date")
        .agg(F.sum("revenue").alias("revenue"))
    )
    calendar = per_day.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(ref))).alias("day")
    )
    return (
        calendar.join(per_day.withColumnRenamed("sale_date", "day"), "day", "left")
        .select(
            "day",
            (F.dayofmonth("day") - 1).cast("int").alias("t"),
            F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        )
    )


def sku_moments(skus: DataFrame, daily: DataFrame, ref: date, history: int = 91) -> DataFrame:
    """Sums over each SKU's zero-filled series ``y(t), t = 0..history-1``.

    Columns: ``n`` (points), ``wsum`` (array of the 7 weekday-class sums,
    class ``t mod 7``), ``syy`` (sum of squares), ``sty`` (sum of t*y),
    ``tail_sum``/``tail_n`` (last 30 points), ``actual`` (units on ref),
    ``base_sum``/``base_sq`` (sum and sum of squares over the 31 days before
    ref).  Every catalogue SKU gets a row, zeros when it never sold.
    """
    start = ref - timedelta(days=history - 1)
    t = F.datediff("sale_date", F.lit(start))
    y = F.col("units").cast("long")
    tail_from = max(0, history - 30)
    window = daily.filter(F.col("sale_date").between(F.lit(start), F.lit(ref)))
    sums = window.groupBy("sku").agg(
        *[F.sum(F.when(t % 7 == w, y)).alias(f"_w{w}") for w in range(7)],
        F.sum(y * y).alias("syy"),
        F.sum(t * y).alias("sty"),
        F.sum(F.when(t >= tail_from, y)).alias("tail_sum"),
        F.sum(F.when(t == history - 1, y)).alias("actual"),
        F.sum(F.when(t.between(history - 32, history - 2), y)).alias("base_sum"),
        F.sum(F.when(t.between(history - 32, history - 2), y * y)).alias("base_sq"),
    )
    zero = F.lit(0).cast("long")
    return skus.select("sku").join(sums, "sku", "left").select(
        "sku",
        F.lit(history).alias("n"),
        F.array(*[F.coalesce(f"_w{w}", zero) for w in range(7)]).alias("wsum"),
        *[F.coalesce(c, zero).alias(c) for c in ["syy", "sty", "tail_sum", "actual", "base_sum", "base_sq"]],
        F.lit(history - tail_from).alias("tail_n"),
    )


def series_moments(series: DataFrame, keys: list[str], t_col: str = "t", value_col: str = "value") -> DataFrame:
    """The same sums as ``sku_moments`` for any dense long-form series.

    ``series`` has one row per point; ``n`` is the number of points of each
    key and t runs 0..n-1.  An empty key list treats the frame as one series.
    """
    group = keys or ["_series"]
    rows = series if keys else series.withColumn("_series", F.lit(0))
    y = F.col(value_col).cast("double")
    t = F.col(t_col)
    sums = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(F.when(t % 7 == w, y)).alias(f"_w{w}") for w in range(7)],
        F.sum(y * y).alias("syy"),
        F.sum(t * y).alias("sty"),
    )
    in_tail = t >= F.col("n") - 30
    tail = (
        rows.join(sums.select(*group, "n"), group)
        .groupBy(*group)
        .agg(F.sum(F.when(in_tail, y)).alias("tail_sum"), F.sum(F.when(in_tail, 1)).alias("tail_n"))
    )
    zero = F.lit(0.0)
    return sums.join(tail, group).select(
        *keys,
        "n",
        F.array(*[F.coalesce(f"_w{w}", zero) for w in range(7)]).alias("wsum"),
        F.coalesce("syy", zero).alias("syy"),
        F.coalesce("sty", zero).alias("sty"),
        F.coalesce("tail_sum", zero).alias("tail_sum"),
        F.coalesce("tail_n", F.lit(0)).alias("tail_n"),
    )
