"""Closed-form inventory rules and the forecast fit, on made-up rows."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from stockpulse.operators.inventory import exceeds_threshold, reorder_qty, severity_for_days, stockout_day


def brute_days(stock, s):
    if stock == 0:
        return 1
    for k in range(1, 31):
        if k * s >= 30 * stock:
            return k
    return 999


def test_stockout_day_and_order_match_brute_force(spark):
    cases = [(st, s) for st in (0, 1, 2, 5, 7, 14, 15, 40, 120) for s in (0, 1, 3, 14, 15, 30, 35, 57, 60, 210)]
    df = spark.createDataFrame(cases, "stock int, s long")
    rows = df.select("stock", "s", stockout_day(F.col("stock"), F.col("s")).alias("k"),
                     reorder_qty(F.col("stock"), F.col("s")).alias("q")).collect()
    for r in rows:
        assert r["k"] == brute_days(r["stock"], r["s"]), (r["stock"], r["s"])
        want_q = max(0, -(-(6 * r["s"] - 5 * r["stock"]) // 5))
        assert r["q"] == want_q


def test_float_edges_are_exact(spark):
    df = spark.createDataFrame([(0, 35), (1, 3)], "stock int, s long")
    rows = df.select(stockout_day(F.col("stock"), F.col("s")).alias("k"),
                     reorder_qty(F.col("stock"), F.col("s")).alias("q")).collect()
    assert rows[0]["q"] == 42  # 1.2 x 35, not 43
    assert rows[1]["k"] == 10  # one unit at 0.1 a day lasts 10 days


def test_severity_bounds(spark):
    df = spark.createDataFrame([(d,) for d in (1, 7, 8, 14, 15, 999)], "d int")
    got = [r[0] for r in df.select(severity_for_days(F.col("d"))).collect()]
    assert got == ["HIGH", "HIGH", "MEDIUM", "MEDIUM", "LOW", "LOW"]


def test_velocity_threshold_is_strict(spark):
    # z = dev / sqrt(spread): dev 5 over spread 4 is exactly 2.5 and must not alert
    df = spark.createDataFrame([(5, 4), (6, 4), (-6, 4), (0, 0)], "dev long, spread long")
    got = [r[0] for r in df.select(
        exceeds_threshold(F.col("dev").cast("decimal(38,0)"), F.col("spread").cast("decimal(38,0)"), 2.5)
    ).collect()]
    assert got == [False, True, True, False]


def _series_frame(spark, series):
    rows = [(k, t, float(v)) for k, ys in series.items() for t, v in enumerate(ys)]
    return spark.createDataFrame(rows, "key string, t int, value double")
