"""The demand outlook on made-up shops: ranges hold, and the future never leaks into the past."""

from datetime import date, timedelta

import numpy as np

from stockpulse.operators.outlook import demand_outlook

REF = date(2025, 6, 30)


def shop(spark, skus=300, changed_from=None):
    rng = np.random.default_rng(13)
    rows = []
    for i in range(skus):
        # a third sell on nearly every day, the others once in ten to forty days
        chance, size = (0.9, 5) if i % 3 == 0 else (1 / (10 + i % 30), 1 + i % 4)
        for back in range(330):
            day, units = REF - timedelta(days=back), int(rng.random() < chance) * int(1 + rng.poisson(size))
            if units:
                rows.append((f"S{i}", day, units * (50 if changed_from and day >= changed_from else 1)))
    daily = spark.createDataFrame(rows, "sku string, sale_date date, units long")
    return spark.createDataFrame([(f"S{i}",) for i in range(skus)] + [("NEVER",)], "sku string"), daily


def test_ranges_hold_four_fifths_of_outcomes(spark):
    found = demand_outlook(*shop(spark), REF).toPandas()
    assert len(found) == 301 * 13 and found[found.origin == REF].actual.isna().all()
    assert ((0 <= found.lower) & (found.lower <= found.forecast) & (found.forecast <= found.upper)).all()
    assert (found[found.sku == "NEVER"].upper == 0).all()
    past = found[found.actual.notna() & (found.sku != "NEVER")]
    rare = past.sku.str[1:].astype(int) % 3 > 0
    inside = (past.lower <= past.actual) & (past.actual <= past.upper)
    assert 0.7 <= inside.mean() <= 0.92 and 0.7 <= inside[rare].mean() <= 0.92


def test_later_sales_change_no_earlier_forecast(spark):
    origin = REF - timedelta(days=58)
    columns = ["sku", "origin", "forecast", "lower", "upper"]
    plain, changed = (demand_outlook(*shop(spark, 60, day), REF).select(*columns).where(f"origin <= '{origin}'").toPandas()
                      for day in (None, origin + timedelta(days=1)))
    order = ["sku", "origin"]
    assert plain.sort_values(order).values.tolist() == changed.sort_values(order).values.tolist() and len(plain) > 0


def test_a_shop_without_sales_expects_none(spark):
    skus, daily = shop(spark, 2)
    assert demand_outlook(skus, daily.limit(0), REF).agg({"upper": "max"}).first()[0] == 0
