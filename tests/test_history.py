"""Replayed rules on made-up sales with answers worked out by hand."""

import random
from datetime import date, timedelta

from stockpulse.operators.history import beyond_threshold, velocity_alert_history

START = date(2025, 1, 1)


def test_velocity_history_flags_a_spike_and_a_day_without_sales(spark):
    # 10 and 12 units on alternate days: mean about 11, deviation about 1
    units = {START + timedelta(days=i): 10 + 2 * (i % 2) for i in range(60)}
    units[START + timedelta(days=40)] = 30
    rows = [("A1", d, n) for d, n in units.items()]
    rows += [("B1", d, n) for d, n in units.items() if d not in (START + timedelta(days=40), START + timedelta(days=35))]
    rows += [("C1", START + timedelta(days=50), 5), ("gone", START + timedelta(days=45), 99)]
    daily = spark.createDataFrame(rows, "sku string, sale_date date, units long")
    skus = spark.createDataFrame([("A1",), ("B1",), ("C1",)], "sku string")
    got = velocity_alert_history(skus, daily, START, START + timedelta(days=59)).collect()
    assert sorted((r["sku"], (r["day"] - START).days, r["actual"], r["anomaly_type"]) for r in got) == [
        ("A1", 40, 30, "SPIKE"), ("B1", 35, 0, "DROP"), ("B1", 40, 0, "DROP")]


def test_the_threshold_is_exact_for_small_and_very_large_sums(spark):
    rng = random.Random(3)
    rows = []
    for scale in (1, 40, 10**6):
        for _ in range(300):
            days = [rng.randrange(3) * scale for _ in range(31)]
            b, q = sum(days), sum(d * d for d in days)
            edge = round((b + 2.5 * max(31 * q - b * b, 0) ** 0.5) / 31)  # the units at which an alert begins
            rows += [(a, b, q) for a in (0, edge - 1, edge, edge + 1)]
    # made-up sums of which some are exactly at the threshold: (31 a - b)^2 = 6.25 (31 q - b^2)
    rows += [(5, 0, 124), (6, 0, 124), (4, 0, 124), (0, 0, 0), (3, 0, 0), (None, None, None)]
    got = beyond_threshold(spark.createDataFrame(rows, "actual long, base_sum long, base_sq long"), 2.5, 31)
    want = [(a, b, q) for a, b, q in rows if q and 31 * q > b * b and 4 * (31 * a - b) ** 2 > 25 * (31 * q - b * b)]
    assert sorted((r["actual"], r["base_sum"], r["base_sq"]) for r in got.collect()) == sorted(want)
