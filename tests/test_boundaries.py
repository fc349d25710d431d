"""Both sides of each rule threshold, on rows built here."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockpulse.config import RiskConfig
from stockpulse.operators import alerts as al
from stockpulse.operators import inventory as inv
from stockpulse.operators import revenue as rv

CFG = RiskConfig()


def _position(spark, rows):
    return spark.createDataFrame(
        rows, "sku string, idle_days int, inv_value decimal(21,2), demand30 long, current_stock int"
    )


def test_dead_stock_edges(spark):
    pos = _position(spark, [
        ("idle29", 29, Decimal("30000"), 0, 5),
        ("idle30", 30, Decimal("30000"), 0, 5),
        ("never", 999, Decimal("30000"), 0, 5),
        ("equal", 40, Decimal("25000"), 0, 5),
        ("below", 40, Decimal("24999.99"), 0, 5),
        ("seasonal", 40, Decimal("30000"), 3, 5),
    ])
    got = {r["sku"]: r for r in inv.dead_stock_alerts(pos, 25000.0, CFG).collect()}
    assert set(got) == {"idle30", "never", "equal", "seasonal"}
    assert got["seasonal"]["outlook"] == "SEASONAL_SLOW" and got["seasonal"]["severity"] == "MEDIUM"
    assert got["never"]["outlook"] == "DEAD" and got["never"]["severity"] == "HIGH"


def _valuation(spark, values):
    return spark.createDataFrame([(f"s{i}", Decimal(str(v))) for i, v in enumerate(values)], "sku string, inv_value decimal(21,2)")


@pytest.mark.parametrize("n,tier", [(199, "small"), (200, "medium"), (1999, "medium"), (2000, "large")])
def test_tiers_switch_at_their_bounds(spark, n, tier):
    values = [1000 * (i % 37) for i in range(n)] + [-5, -1]  # negative values are not counted
    row = inv.dead_stock_threshold_values(_valuation(spark, values), CFG)
    assert row["n_valued"] == n and row["tier"] == tier
    assert CFG.dead_stock_threshold_floor <= row["threshold"] <= CFG.dead_stock_threshold_cap


def test_empty_inventory_and_override(spark):
    empty = inv.dead_stock_threshold_values(_valuation(spark, []), CFG)
    assert (empty["n_valued"], empty["percentile_value"], empty["threshold"]) == (0, 0.0, 2000.0)
    fixed = inv.dead_stock_threshold_values(_valuation(spark, [5]), RiskConfig(dead_stock_min_value=0))
    assert fixed["threshold"] == 0.0


def _projection(spark, day, gap, dim=31):
    row = (date(2025, 1, day), day, dim, Decimal("100.00"), 1_500_000 * (1 - gap / 100), 1_500_000.0, gap)
    return spark.createDataFrame([row], "ref_date date, day int, days_in_month int, actual decimal(20,2), "
                                        "projected double, target double, gap_pct double")


@pytest.mark.parametrize("day,gap,severity", [(9, 50.0, None), (10, 19.99, None), (10, 20.0, "MEDIUM"),
                                              (10, 29.99, "MEDIUM"), (10, 30.0, "HIGH"), (31, 40.0, "HIGH")])
def test_revenue_gates(spark, day, gap, severity):
    weak = spark.createDataFrame([(1, "A", Decimal("1")), (2, "B", Decimal("2")), (3, "C", Decimal("3"))],
                                 "rank int, category string, revenue decimal(20,2)")
    promo = spark.createDataFrame([("B", 1, "b1", Decimal("9")), ("A", 1, "a1", Decimal("5")), ("A", 2, "a2", Decimal("4")),
                                   ("C", 1, "c1", Decimal("8"))], "category string, rank int, sku string, revenue decimal(20,2)")
    slow = spark.createDataFrame([(i, f"s{i}", Decimal(i)) for i in range(1, 6)], "rank int, sku string, revenue decimal(20,2)")
    rows = rv.revenue_alert(_projection(spark, day, gap), weak, promo, slow, CFG).collect()
    if severity is None:
        assert rows == []
        return
    (row,) = rows
    assert row["severity"] == severity and row["urgency_days"] == max(1, 31 - day)
    assert row["weak_categories"] == ["A", "B"] and row["promotion_skus"] == ["a1", "a2", "b1"]
    assert row["slow_skus"] == ["s1", "s2", "s3"]


def test_margin_compares_january_with_december(spark):
    daily = spark.createDataFrame([
        ("m", date(2025, 12, 5), 10, Decimal("100.00")),
        ("m", date(2025, 11, 30), 99, Decimal("999.00")),   # two months back: ignored
        ("m", date(2026, 1, 3), 10, Decimal("80.00")),
    ], "sku string, sale_date date, units long, revenue decimal(20,2)")
    products = spark.createDataFrame([("m", Decimal("6.00"))], "sku string, cost_price decimal(10,2)")
    row = rv.monthly_margin(daily, products, date(2026, 1, 25)).first()
    assert float(row["revenue_last"]) == 100 and float(row["revenue_this"]) == 80
    assert row["margin_last_pct"] == pytest.approx(40.0) and row["margin_this_pct"] == pytest.approx(25.0)
    assert row["growth_pct"] == pytest.approx(-20.0)
    (alert,) = rv.margin_alert(rv.monthly_margin(daily, products, date(2026, 1, 25)), date(2026, 1, 25), CFG).collect()
    assert alert["severity"] == "HIGH" and alert["estimated_impact"] == pytest.approx(12.0)
    assert rv.margin_alert(rv.monthly_margin(daily, products, date(2026, 1, 24)), date(2026, 1, 24), CFG).count() == 0


def _alerts(spark, rows):
    full = [(f"id{i}", t, sev, sku, Decimal(str(imp)), urg, "", None, datetime(2025, 1, 1, 0, i), "OPEN")
            for i, (t, sev, sku, imp, urg) in enumerate(rows)]
    return spark.createDataFrame(full, "alert_id string, alert_type string, severity string, sku string, "
                                       "estimated_impact decimal(12,2), urgency_days int, recommended_action string, "
                                       "details string, created_at timestamp, status string")


@pytest.mark.parametrize("highs", [0, 4, 5, 6])
def test_priority_list_size(spark, highs):
    rows = [("INVENTORY_STOCK_OUT", "HIGH", f"h{i}", 10 + i, 1) for i in range(highs)]
    rows += [("INVENTORY_VELOCITY", "MEDIUM", f"m{i}", 100 + i, 1) for i in range(4)]
    rows += [("REORDER_RECOMMENDATION", "LOW", f"l{i}", 1000, 1) for i in range(2)]
    products = spark.createDataFrame([], "sku string, name string")
    got = al.priority_alerts(_alerts(spark, rows), products).orderBy("position").collect()
    assert len(got) == max(highs, 5)
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    assert sum(r["severity"] == "HIGH" for r in got) == highs
    if highs < 5:
        assert got[highs]["sku"] == "m3"  # best of the rest: highest score among MEDIUM


def test_cap_can_drop_a_high_dead_stock_alert(spark):
    rows = [("INVENTORY_DEAD_STOCK", "HIGH", "small", 10, 20), ("INVENTORY_DEAD_STOCK", "MEDIUM", "big", 99, 20),
            ("INVENTORY_DEAD_STOCK", "HIGH", None, 99, 20), ("INVENTORY_VELOCITY", "MEDIUM", "v", 1, 10)]
    capped = al.cap_dead_stock(_alerts(spark, rows), 1).collect()
    assert {(r["alert_type"], r["sku"]) for r in capped} == {("INVENTORY_DEAD_STOCK", None), ("INVENTORY_VELOCITY", "v")}
    products = spark.createDataFrame([], "sku string, name string")
    prio = al.priority_alerts(al.cap_dead_stock(_alerts(spark, rows), 2), products).collect()
    assert "small" not in {r["sku"] for r in prio}
    assert al.dead_stock_limit(199, CFG) == 20 and al.dead_stock_limit(200, CFG) == 50
    assert al.dead_stock_limit(5000, CFG) == 100 and al.dead_stock_limit(5, RiskConfig(dead_stock_max_alerts=3)) == 3
