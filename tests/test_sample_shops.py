"""End-to-end rules on two small shops built here: three SKUs over two months, and a falling margin."""

from datetime import date, datetime, timedelta

import pytest

from stockpulse.config import RiskConfig
from stockpulse.plans import analysis_jobs as J
from tests.shop import product, sale, snapshot, write_shop

JAN = [date(2026, 1, d) for d in range(20, 26)]
FEB = [date(2026, 2, d) for d in (10, 11, 12)]
UNITS = {
    "SKU-001": [5, 6, 5, 4, 7, 6, 8, 7, 9],
    "SKU-002": [2, 3, 2, 2, 1, 2, 1, 1, 2],
    "SKU-003": [8, 7, 10, 6, 9, 5, 11, 8, 7],
}
PRICE = {"SKU-001": 799, "SKU-002": 1999, "SKU-003": 149}


@pytest.fixture(scope="module")
def three_sku_shop(spark):
    products = [
        product("SKU-001", "Apparel", 450, 799, 7),
        product("SKU-002", "Footwear", 1200, 1999, 10),
        product("SKU-003", "Cosmetics", 80, 149, 5),
    ]
    sales = []
    for sku, units in UNITS.items():
        for day, q in zip(JAN + FEB, units):
            sales.append(sale(f"{sku}-{day}", sku, q, PRICE[sku], day))
    stock = [snapshot("SKU-001", 120, date(2026, 2, 20)), snapshot("SKU-002", 60, date(2026, 2, 20)),
             snapshot("SKU-003", 300, date(2026, 2, 20))]
    return write_shop(spark, product_catalog=products, sales_ledger=sales, stock_snapshots=stock)


def test_reference_date_is_last_sale(spark, three_sku_shop):
    assert J.reference_date_job(spark, three_sku_shop).first()["ref_date"] == date(2026, 2, 12)


def test_revenue_projection(spark, three_sku_shop):
    row = J.revenue_projection_job(spark, three_sku_shop).first()
    assert float(row["actual"]) == 31046
    assert row["projected"] == pytest.approx(72440.6667, abs=1e-3)
    assert row["gap_pct"] == pytest.approx(95.17, abs=5e-3)


def test_weakest_categories(spark, three_sku_shop):
    rows = J.weakest_categories_job(spark, three_sku_shop).orderBy("rank").collect()
    assert [(r["category"], float(r["revenue"])) for r in rows] == [
        ("Cosmetics", 3874), ("Footwear", 7996), ("Apparel", 19176)
    ]


def test_exactly_two_alerts(spark, three_sku_shop):
    run_ts = datetime(2026, 2, 13)
    rows = {r["alert_type"]: r for r in J.assemble_alerts_job(spark, three_sku_shop, run_ts).collect()}
    assert set(rows) == {"REVENUE_PROJECTION", "INVENTORY_VELOCITY"}
    rev = rows["REVENUE_PROJECTION"]
    assert rev["severity"] == "HIGH" and rev["sku"] is None
    assert float(rev["estimated_impact"]) == pytest.approx(1427559.33, abs=0.01)
    assert rev["urgency_days"] == 16
    vel = rows["INVENTORY_VELOCITY"]
    assert vel["sku"] == "SKU-001" and vel["severity"] == "MEDIUM" and vel["urgency_days"] == 10
    assert float(vel["estimated_impact"]) == pytest.approx(3353.23, abs=0.01)
    assert all(r["status"] == "OPEN" and r["created_at"] == run_ts for r in rows.values())


def test_velocity_and_demand(spark, three_sku_shop):
    z = {r["sku"]: r for r in J.velocity_zscore_job(spark, three_sku_shop).collect()}
    assert z["SKU-001"]["expected"] == pytest.approx(1.5484, abs=1e-4)
    assert z["SKU-001"]["actual"] == 9
    assert z["SKU-001"]["z"] == pytest.approx(2.7618, abs=1e-4)
    assert z["SKU-002"]["z"] == pytest.approx(1.8516, abs=1e-4)
    assert z["SKU-003"]["z"] == pytest.approx(1.3607, abs=1e-4)
    demand = {r["sku"]: r["demand30"] for r in J.reorder_quantity_job(spark, three_sku_shop).collect()}
    assert demand == {"SKU-001": 57, "SKU-002": 16, "SKU-003": 71}


def test_dead_stock_threshold_is_capped(spark, three_sku_shop):
    row = J.dead_stock_threshold_job(spark, three_sku_shop).first()
    assert row["tier"] == "small" and row["percentile_value"] == pytest.approx(48000)
    assert row["threshold"] == 25000


@pytest.fixture(scope="module")
def margin_shop(spark):
    skus = ["M-1", "M-2", "M-3"]
    products = [product(s, "Grocery", 72, 100) for s in skus]
    sales, i = [], 0
    for d in range(28):
        day = date(2026, 2, 1) + timedelta(days=d)
        sales.append(sale(f"F{d}", skus[i % 3], 20 + d % 15, 100, day))
        i += 1
    for d in range(5):
        day = date(2026, 3, 1) + timedelta(days=d)
        sales.append(sale(f"M{d}", skus[i % 3], 18 + d, 85, day))
        i += 1
    stock = [snapshot(s, 80, date(2026, 3, 5)) for s in skus]
    return write_shop(spark, product_catalog=products, sales_ledger=sales, stock_snapshots=stock)


def test_monthly_margin(spark, margin_shop):
    row = J.monthly_margin_job(spark, margin_shop).first()
    assert float(row["revenue_last"]) == 74300 and float(row["cost_last"]) == 53496
    assert float(row["revenue_this"]) == 8500 and float(row["cost_this"]) == 7200
    assert row["margin_last_pct"] == pytest.approx(28.0)
    assert row["margin_this_pct"] == pytest.approx(15.2941, abs=1e-4)
    assert row["drop_ppt"] == pytest.approx(12.7059, abs=1e-4)
    assert row["growth_pct"] == pytest.approx(-88.56, abs=5e-3)


def test_margin_alert_gated_by_day(spark, margin_shop):
    assert J.margin_alert_job(spark, margin_shop).count() == 0
    row = J.margin_alert_job(spark, margin_shop, RiskConfig(margin_first_day=1)).first()
    assert row["severity"] == "MEDIUM" and row["urgency_days"] == 7
    assert row["estimated_impact"] == pytest.approx(1080.0, abs=0.01)


def test_a_maintained_daily_aggregate_gives_the_same_run(spark, data_root):
    import tempfile

    from stockpulse.operators.ledger import clean_sales_ledger, daily_sku_sales
    from stockpulse.plans import publish as P
    from stockpulse.sources.store import TableStore
    from stockpulse.sources.tables import read_table

    d = f"{data_root}/sf0.01"
    daily = daily_sku_sales(clean_sales_ledger(read_table(spark, d, "sales_ledger")))
    run_ts = datetime(2025, 12, 28)
    from_ledger = P.run_analysis(spark, d, run_ts, store=TableStore(spark, tempfile.mkdtemp()))
    from_daily = P.run_analysis(spark, d, run_ts, store=TableStore(spark, tempfile.mkdtemp()), daily_table=daily)
    assert sorted(map(tuple, from_ledger.collect())) == sorted(map(tuple, from_daily.collect()))
    from stockpulse.plans.indexes import refresh_last_sale_index

    index = refresh_last_sale_index(spark, d, TableStore(spark, tempfile.mkdtemp()))
    from_index = P.run_analysis(spark, d, run_ts, store=TableStore(spark, tempfile.mkdtemp()), last_sales=index)
    assert sorted(map(tuple, from_ledger.collect())) == sorted(map(tuple, from_index.collect()))


def test_revenue_advice_names_products(spark):
    # made-up shop with two categories that sells far below its target
    goods = [product("A1", "Tea", 1, 2, name="Green tea"), product("B1", "Jam", 1, 2, name="Plum jam")]
    sales = [sale("T1", "A1", 3, 2, date(2025, 3, 14)), sale("T2", "B1", 9, 2, date(2025, 3, 15)),
             sale("T3", "stray", 1, 1, date(2025, 3, 15))]
    alerts = J.assemble_alerts_job(spark, write_shop(spark, product_catalog=goods, sales_ledger=sales))
    [action] = [r.recommended_action for r in alerts.collect() if r.alert_type == "REVENUE_PROJECTION"]
    assert "promote Green tea (A1), Plum jam (B1); review stray, Green tea (A1), Plum jam (B1)." in action
