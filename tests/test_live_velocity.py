"""Live velocity alerts: late sales, stops between files, and days without landings."""

import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np

from stockpulse.sources.store import TableStore
from stockpulse.streaming.velocity import velocity_alerts_stream
from tests.shop import SCHEMAS, product

FIRST = date(2025, 1, 1)


def made_up_sales():
    """Sales in landing order; one in eight lands up to 40 days late, and most SKUs have a week without landings."""
    rng = np.random.default_rng(5)
    rows = []
    for n in range(900):
        sold = int(rng.integers(0, 80))
        late = int(rng.integers(1, 40)) if n % 8 == 0 else 0
        if not 60 <= sold + late < 67:
            units = int(rng.integers(1, 4)) * (15 if rng.random() < 0.05 else 1)
            rows.append((f"S{n % 6}", FIRST + timedelta(days=sold), units, FIRST + timedelta(days=sold + late)))
    # a SKU that sells steadily, but for two days
    rows += [("EVEN", FIRST + timedelta(days=d), 9, FIRST + timedelta(days=d)) for d in range(80) if d not in (63, 75)]
    rows.sort(key=lambda r: r[3])
    return [(f"T{i}", sku, units, Decimal(1), Decimal(units), day, "online",
             datetime.combine(landed, datetime.min.time()) + timedelta(seconds=i))
            for i, (sku, day, units, landed) in enumerate(rows)]


def expected_alerts(rows, skus, through):
    found = {}
    for d in range(31, (through - FIRST).days + 1):
        day = FIRST + timedelta(days=d)
        for sku in skus:
            units = np.zeros(32)
            for _, s, quantity, _, _, sold, _, landed in rows:
                if s == sku and 0 <= (day - sold).days <= 31 and landed.date() <= day:
                    units[(day - sold).days] += quantity
            mean, deviation = units[1:].mean(), units[1:].std()
            if deviation > 0 and abs(units[0] - mean) / deviation > 2.5:
                found[sku, day] = (int(units[0]), round((units[0] - mean) / deviation, 6))
    return found


def test_alerts_equal_the_rule_at_each_midnight_however_the_stream_is_stopped(spark):
    rows, skus, through = made_up_sales(), ["EVEN", *(f"S{i}" for i in range(5))], FIRST + timedelta(days=85)
    products = spark.createDataFrame([product(s, "C", 1, 2) for s in skus], SCHEMAS["product_catalog"])
    schema = spark.createDataFrame([], SCHEMAS["sales_ledger"]).schema
    root = tempfile.mkdtemp(prefix="stream-")
    store = TableStore(spark, f"{root}/store")
    parts = [rows[:400], rows[400:410], rows[410:] + rows[300:360]]  # the last file repeats rows

    def run(until):
        return velocity_alerts_stream(spark, f"{root}/landing/*", schema, products, store, f"{root}/checkpoint", until)

    for n, part in enumerate(parts):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{root}/landing/{n}")
        # a stop after the first file closes no day that is not over yet
        alerts = run(through if n == len(parts) - 1 else part[-1][7].date() - timedelta(days=1))
    found = [((r.sku, r.day), (r.actual, round(r.z, 6))) for r in alerts.collect()]
    assert len(found) == len(dict(found)) and dict(found) == expected_alerts(rows, skus, through)
    assert {r.anomaly_type for r in alerts.collect()} == {"SPIKE", "DROP"}
    assert run(through).count() == len(found)


def test_sums_are_not_read_again_to_learn_when_sales_landed(spark, monkeypatch):
    kind, asked = type(spark.range(0)), []
    first = kind.first
    monkeypatch.setattr(kind, "first", lambda frame: asked.append(frame.columns) or first(frame))
    rows = made_up_sales()[:20]
    untimed = ("NO TIME", *rows[0][1:7], None)  # made up: a sale without created_at
    schema = spark.createDataFrame([], SCHEMAS["sales_ledger"]).schema
    products = spark.createDataFrame([product("S0", "C", 1, 2)], SCHEMAS["product_catalog"])
    root = tempfile.mkdtemp(prefix="stream-")
    store = TableStore(spark, f"{root}/store")
    for n, part in enumerate([rows, [*rows[5:9], untimed]]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{root}/landing/{n}")
        velocity_alerts_stream(spark, f"{root}/landing/*", schema, products, store, f"{root}/checkpoint", FIRST)
    assert {tuple(columns) for columns in asked} == {("key", "attempt"), ("first_day", "judged_through")}
    # copies and sales without a time move no clock
    assert store.committed_marks("velocity_clock") == ["000000000000"]
    assert store.latest("velocity_clock").first()["first_day"] == FIRST
