"""Spending a purchase budget, and finding the combination of columns behind a loss of revenue."""

from datetime import date
from decimal import Decimal
from itertools import product as combinations

import numpy as np
import pytest

from stockpulse.operators.purchasing import budget_orders
from stockpulse.operators.segments import revenue_drop_segments, segment_totals
from stockpulse.plans.analysis_jobs import budget_orders_job
from tests.shop import SCHEMAS, T0, sale

SHORTAGES = "sku string, shortage long, unit_gain decimal(11,2), cost_price decimal(10,2)"


def best_gain(shortages, budget):
    """The greatest gain of any choice, from the best gain for every amount of whole money."""
    best = [0] * (budget + 1)
    for _, shortage, gain, cost in shortages:
        for _ in range(shortage):
            for money in range(budget, int(cost) - 1, -1):
                best[money] = max(best[money], best[money - int(cost)] + int(gain))
    return best[budget]


@pytest.mark.parametrize("seed", range(4))
def test_the_gain_is_within_one_unit_of_the_best(spark, seed):
    rng = np.random.default_rng(seed)
    rows = [(f"S{i}", int(rng.integers(1, 6)), Decimal(int(rng.integers(1, 30))), Decimal(int(rng.integers(1, 20))))
            for i in range(12)]
    everything = sum(r[1] * r[3] for r in rows)
    shortages = spark.createDataFrame(rows, SHORTAGES)
    for budget in (0, int(everything) // 3, int(everything)):
        orders = budget_orders(shortages, budget).collect()
        assert len(orders) == len(rows) and all(0 <= r.quantity <= r.shortage for r in orders)
        assert sum(r.line_cost for r in orders) <= budget
        gain = sum(r.quantity * r.unit_gain for r in orders)
        assert best_gain(rows, budget) - max(r[2] for r in rows) <= gain <= best_gain(rows, budget)
    assert all(r.quantity == r.shortage for r in orders)


def test_half_of_all_costs_is_spent_by_default(spark, data_root):
    orders = budget_orders_job(spark, f"{data_root}/sf0.01").toPandas()
    everything = budget_orders_job(spark, f"{data_root}/sf0.01", 10**12).toPandas()
    assert (everything.quantity == everything.shortage).all() and len(everything) == len(orders) > 0
    assert 0 <= everything.line_cost.sum() / 2 - orders.line_cost.sum() < everything.line_cost.max()
    assert budget_orders(spark.createDataFrame([], SHORTAGES)).count() == 0


def test_a_cause_that_no_single_column_shows_is_found(spark):
    # made-up shop: one supplier's tea stops selling online in February, all else stays
    cells = list(combinations(["Tea", "Jam", "Rice", "Soap"], ["S1", "S2", " s3 ", None], ["online", " Offline ", "app", None]))
    catalogue, sales = {}, []
    for n, (category, supplier, channel) in enumerate(cells):
        sku = f"{category}-{supplier}"
        catalogue[sku] = (sku, sku, category, supplier, Decimal(1), Decimal(2), 7, T0)
        for month in (1, 2, 3):
            lost = (category, supplier, channel) == ("Tea", "S1", "online") and month > 1
            row = sale(f"T{n}-{month}", sku, 1 if lost else 10, 10, date(2025, month, 10))
            sales.append((*row[:6], channel, row[7]))
    sales.append(sale("late", "Jam-S2", 900, 10, date(2025, 2, 20)))  # after the day of the month that March has reached
    sales.append(sale("stray", "unknown", 900, 10, date(2025, 1, 20)))
    ledger = spark.createDataFrame(sales, SCHEMAS["sales_ledger"])
    products = spark.createDataFrame(list(catalogue.values()), SCHEMAS["product_catalog"])
    found = revenue_drop_segments(segment_totals(ledger, products, date(2025, 3, 10)))
    assert [tuple(r) for r in found.collect()] == [
        (date(2025, 2, 1), "Tea", "S1", "online", Decimal("10.00"), Decimal("100.00"), Decimal("90.00"))]
