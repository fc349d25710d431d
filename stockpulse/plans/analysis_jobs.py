"""Analysis jobs over a folder of shop tables; each takes (spark, data_dir).

Each job reads the stored tables, composes the operators and returns a lazy
DataFrame (jobs whose parameters need a scalar first - the analysis date, a
percentile, a count - compute that scalar with one small aggregate).
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.config import DEFAULT_CONFIG, RiskConfig
from stockpulse.operators import alerts as al
from stockpulse.operators import forecast as fc
from stockpulse.operators import history as hist
from stockpulse.operators import inventory as inv
from stockpulse.operators import margins as mg
from stockpulse.operators import purchasing as buy
from stockpulse.operators import revenue as rv
from stockpulse.operators import segments as seg
from stockpulse.operators.ledger import clean_sales_ledger, dataset_summary, reference_date
from stockpulse.operators.series import mtd_revenue_series, sku_daily_series
from stockpulse.operators.outlook import DAYS_READ, demand_outlook
from stockpulse.plans.context import ShopAnalysis, utc_today
from stockpulse.session import shared_work_dir
from stockpulse.sources.store import TableStore


def _ctx(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG, **kw) -> ShopAnalysis:
    return ShopAnalysis(spark, data_dir, cfg, **kw)


# -- ledger and series -------------------------------------------------------

def clean_sales_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction once, however often it was delivered."""
    return clean_sales_ledger(_ctx(spark, data_dir).ledger)


def reference_date_job(spark: SparkSession, data_dir: str, today: date | None = None) -> DataFrame:
    """The analysis date: the latest sale date (today for an empty ledger)."""
    return reference_date(_ctx(spark, data_dir).ledger, today or utc_today())


def dataset_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of products, stock snapshots and distinct sales."""
    c = _ctx(spark, data_dir)
    return dataset_summary(c.products, c.snapshots, c.ledger)


def sku_daily_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled 91-day unit series of every catalogue SKU."""
    c = _ctx(spark, data_dir)
    return sku_daily_series(c.products, c.daily, c.ref, c.cfg.history_days)


def mtd_revenue_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's zero-filled daily revenue for the month to date."""
    c = _ctx(spark, data_dir)
    return mtd_revenue_series(c.daily, c.ref)


# -- forecasts ---------------------------------------------------------------

def forecast_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat 30-day forecast per SKU at the mean of its last 30 days."""
    c = _ctx(spark, data_dir)
    return fc.forecast_baseline(c.moments, c.ref, c.cfg.horizon_days)


def forecast_seasonal_linear_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday levels plus linear trend per SKU, with an 80 % band."""
    c = _ctx(spark, data_dir)
    return fc.forecast_seasonal_linear(c.moments, c.ref, c.cfg.horizon_days)


def forecast_batch_job(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Forecast of every SKU series: fitted model with enough history, flat mean otherwise."""
    c = _ctx(spark, data_dir)
    return fc.forecast_batch(c.moments, ["sku"], horizon, c.ref, c.cfg.min_fit_points)


def trend_direction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """INCREASING / STABLE / DECREASING per SKU from its 30-day forecast."""
    return fc.trend_direction(forecast_batch_job(spark, data_dir, 30))


def forecast_changepoint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise-linear trend with changepoints plus weekly seasonality, per SKU."""
    c = _ctx(spark, data_dir)
    arrays = fc.dense_series_arrays(c.products, c.daily, c.ref, c.cfg.history_days)
    out = fc.forecast_changepoint(arrays, c.cfg.horizon_days)
    return out.select(
        "sku", "step", F.date_add(F.lit(c.ref), F.col("step")).alias("forecast_date"), "yhat", "lower", "upper"
    )


def fresh_forecast_rows(c: ShopAnalysis, run_ts: datetime) -> DataFrame:
    forecast = fc.forecast_batch(c.moments, ["sku"], c.cfg.horizon_days, c.ref, c.cfg.min_fit_points)
    return fc.forecast_rows_for_storage(forecast, run_ts)


def forecast_lookup_job(spark: SparkSession, data_dir: str, published: TableStore | None = None) -> DataFrame:
    """Each SKU's stored forecast as date-ordered arrays; with a store, the forecasts last published there."""
    return fc.forecast_lookup(_ctx(spark, data_dir, published=published).tables.stored_forecasts)


def demand_outlook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units every SKU will sell in the next 30 days, with a range that held in the past, also as it was given then."""
    c = _ctx(spark, data_dir)
    shared_work_dir(spark)
    return demand_outlook(c.products, c.daily_between(c.ref - timedelta(days=DAYS_READ), c.ref), c.ref)


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band coverage and absolute error of the baseline over 12 weekly origins."""
    c = _ctx(spark, data_dir)
    start = c.ref - timedelta(days=30 + 7 * 11 + 29)
    daily = c.daily_between(start, c.ref)
    return fc.forecast_backtest(c.products, daily, c.ref)


def seasonal_forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval coverage and error of the fitted weekly-level + trend forecast over 12 weekly origins."""
    c = _ctx(spark, data_dir)
    start = c.ref - timedelta(days=30 + 7 * 11 + 90)
    return fc.seasonal_backtest(c.products, c.daily_between(start, c.ref), c.ref)


# -- inventory -----------------------------------------------------------------

def latest_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's newest stock snapshot."""
    return _ctx(spark, data_dir).latest


def inventory_valuation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock value at cost of every stocked catalogue SKU."""
    return _ctx(spark, data_dir).valuation


def dead_stock_threshold_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Minimum stock value for a dead-stock alert (exact percentile)."""
    c = _ctx(spark, data_dir, cfg)
    return inv.dead_stock_threshold(spark, c.valuation, cfg)


def approx_dead_stock_threshold_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Minimum stock value for a dead-stock alert from a quantile sketch."""
    c = _ctx(spark, data_dir, cfg)
    return inv.dead_stock_threshold(spark, c.valuation, cfg, approximate=True)


def days_to_stockout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stock-out day and urgency of every stocked SKU."""
    return inv.days_to_stockout(_ctx(spark, data_dir).position)


def reorder_quantity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order quantity covering 30 days of demand plus 20 %."""
    return inv.reorder_quantity(_ctx(spark, data_dir).position)


def inventory_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stocked SKU with all measures the inventory rules use."""
    return _ctx(spark, data_dir).position.select(*inv.POSITION_COLUMNS)


def stockout_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for SKUs running out within 14 days."""
    return inv.stockout_alerts(_ctx(spark, data_dir).position)


def proactive_reorder_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single low-urgency SKU that most needs a reorder."""
    return inv.proactive_reorder_alert(_ctx(spark, data_dir).position).select(
        "sku", "alert_type", "severity", "recommended_qty", "estimated_impact", "urgency_days"
    )


def days_since_last_sale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each catalogue SKU last sold (999 if never)."""
    return _ctx(spark, data_dir).idle


def dead_stock_alerts_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Idle, valuable stock (before the display cap)."""
    c = _ctx(spark, data_dir, cfg)
    return inv.dead_stock_alerts(c.position, c.threshold["threshold"], cfg)


def velocity_zscore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each SKU's sales on the analysis date are."""
    return inv.velocity_zscore(_ctx(spark, data_dir).moments)


def velocity_alerts_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Spikes and drops beyond the z threshold on stocked SKUs."""
    return inv.velocity_alerts(_ctx(spark, data_dir, cfg).position, cfg)


def reorder_report_job(spark: SparkSession, data_dir: str, today: date | None = None) -> DataFrame:
    """Stock, stored 30-day demand and order quantity of every catalogue SKU."""
    c = _ctx(spark, data_dir)
    return inv.reorder_report(c.products, c.latest, c.tables.stored_forecasts, today or c.ref, c.cfg)


def budget_orders_job(spark: SparkSession, data_dir: str, budget: Decimal | float | None = None) -> DataFrame:
    """What to buy of each profitable shortage with a limited budget (default: half of what all of them cost)."""
    c = _ctx(spark, data_dir)
    return buy.budget_orders(buy.profitable_shortages(c.position, c.products), budget)


# -- revenue and margin --------------------------------------------------------

def _target(c: ShopAnalysis) -> float:
    return c.cfg.monthly_revenue_target


def revenue_projection_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Projected month-end revenue and the gap to target."""
    c = _ctx(spark, data_dir, cfg)
    return rv.revenue_projection(mtd_revenue_series(c.daily, c.ref), c.ref, _target(c))


def weakest_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three categories with the lowest revenue this month."""
    c = _ctx(spark, data_dir)
    return rv.weakest_categories(rv.mtd_sku_revenue(c.daily, c.ref), c.products, c.cfg.weakest_category_count)


def slowest_skus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five SKUs with the lowest revenue this month among those that sold."""
    c = _ctx(spark, data_dir)
    return rv.slowest_skus(rv.mtd_sku_revenue(c.daily, c.ref), c.cfg.slowest_sku_count)


def promotion_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best sellers of each weakest category."""
    c = _ctx(spark, data_dir)
    sku_rev = rv.mtd_sku_revenue(c.daily, c.ref)
    weak = rv.weakest_categories(sku_rev, c.products, c.cfg.weakest_category_count)
    return rv.promotion_candidates(sku_rev, c.products, weak, c.cfg.promotion_per_category)


def revenue_alert_frame(c: ShopAnalysis) -> DataFrame:
    sku_rev = rv.mtd_sku_revenue(c.daily, c.ref)
    weak = rv.weakest_categories(sku_rev, c.products, c.cfg.weakest_category_count)
    promo = rv.promotion_candidates(sku_rev, c.products, weak, c.cfg.promotion_per_category)
    slow = rv.slowest_skus(sku_rev, c.cfg.slowest_sku_count)
    projection = rv.revenue_projection(mtd_revenue_series(c.daily, c.ref), c.ref, _target(c))
    return rv.revenue_alert(projection, weak, promo, slow, c.cfg)


def revenue_alert_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One shop-wide alert when month-end revenue falls far short of target."""
    return revenue_alert_frame(_ctx(spark, data_dir, cfg)).select(
        "alert_type", "severity", "sku", "gap_pct", "projected", "estimated_impact", "urgency_days",
        "weak_categories", "promotion_skus", "slow_skus",
    )


def monthly_margin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin this month to date against the whole previous month."""
    c = _ctx(spark, data_dir)
    return rv.monthly_margin(c.daily, c.products, c.ref)


def margin_alert_frame(c: ShopAnalysis) -> DataFrame:
    return rv.margin_alert(rv.monthly_margin(c.daily, c.products, c.ref), c.ref, c.cfg)


def margin_alert_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """One shop-wide alert when the margin fell without matching growth."""
    return margin_alert_frame(_ctx(spark, data_dir, cfg)).select(
        "alert_type", "severity", "sku", "margin_this_pct", "margin_last_pct", "drop_ppt", "growth_pct",
        "estimated_impact", "urgency_days",
    )


def revenue_root_cause_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories behind last month's pace, furthest first, with their falling products by name."""
    c = _ctx(spark, data_dir)
    shared_work_dir(spark)
    return rv.revenue_root_cause(rv.pace_by_sku(c.daily, c.products, c.ref).checkpoint())


def revenue_check_history_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """The day-10 and day-20 revenue checks of every past month, as known then, against the month's end."""
    c = _ctx(spark, data_dir, cfg)
    return rv.revenue_check_history(c.clean(), _first_sale_date(c), c.ref, cfg)


def revenue_drop_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The broadest combinations of category, supplier and channel that lost sharply, month by month."""
    c = _ctx(spark, data_dir)
    shared_work_dir(spark)
    return seg.revenue_drop_segments(seg.segment_totals(c.clean(), c.products, c.ref).checkpoint())


def category_margin_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross margin of every category month by month, and its part in the shop's drop."""
    c = _ctx(spark, data_dir)
    daily, first = _full_history(c)
    shared_work_dir(spark)
    return mg.category_margin_trend(mg.category_month_totals(daily, c.products, first, c.ref).checkpoint())


# -- alerts --------------------------------------------------------------------

def fresh_alerts(c: ShopAnalysis, run_ts: datetime) -> DataFrame:
    pos = c.position
    return al.assemble_alerts(
        inv.stockout_alerts(pos),
        inv.proactive_reorder_alert(pos),
        inv.dead_stock_alerts(pos, c.threshold["threshold"], c.cfg),
        inv.velocity_alerts(pos, c.cfg),
        rv.with_advised_products(revenue_alert_frame(c), c.products),
        margin_alert_frame(c),
        run_ts,
    )


def assemble_alerts_job(spark: SparkSession, data_dir: str, run_ts: datetime | None = None) -> DataFrame:
    """All six kinds of fresh alert of one run in the stored alert schema."""
    c = _ctx(spark, data_dir, materialize=True)
    return fresh_alerts(c, run_ts or c.default_run_ts())


def _capped(c: ShopAnalysis) -> DataFrame:
    n = c.products.count()
    return al.cap_dead_stock(c.tables.alert_log, al.dead_stock_limit(n, c.cfg))


def cap_dead_stock_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stored alerts with dead stock limited to the most valuable few."""
    return _capped(_ctx(spark, data_dir, cfg))


def alert_feed_job(spark: SparkSession, data_dir: str, published: TableStore | None = None) -> DataFrame:
    """All stored alerts, dead stock capped, newest first, with product names; with a store, those last published."""
    c = _ctx(spark, data_dir, published=published)
    return al.alert_feed(_capped(c), c.products)


def score_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert scored and placed in priority order."""
    c = _ctx(spark, data_dir)
    return al.score_alerts(c.tables.alert_log, c.products)


def priority_alerts_job(spark: SparkSession, data_dir: str, published: TableStore | None = None) -> DataFrame:
    """Every HIGH alert, topped up to five with the best of the rest; with a store, of those last published."""
    c = _ctx(spark, data_dir, published=published)
    return al.priority_alerts(_capped(c), c.products, c.cfg.priority_list_size)


def impact_overview_job(spark: SparkSession, data_dir: str, published: TableStore | None = None) -> DataFrame:
    """Counts, total impact and SKUs of the priority list."""
    return al.impact_overview(priority_alerts_job(spark, data_dir, published))


# -- history ---------------------------------------------------------------------

def _first_sale_date(c: ShopAnalysis) -> date:
    return c.ledger.agg(F.min("sale_date")).first()[0] or c.ref


def _full_history(c: ShopAnalysis) -> tuple[DataFrame, date]:
    return c.daily_between(None, c.ref), _first_sale_date(c)


def velocity_alert_history_job(spark: SparkSession, data_dir: str, cfg: RiskConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every past spike and drop of every catalogue SKU under the velocity rule."""
    c = _ctx(spark, data_dir, cfg)
    daily, first = _full_history(c)
    return hist.velocity_alert_history(c.products, daily, first, c.ref, cfg.velocity_z_threshold)


def alert_accuracy_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-out recall, dead-stock precision and velocity false positives of past alerts."""
    c = _ctx(spark, data_dir)
    daily, _ = _full_history(c)
    return hist.alert_accuracy(c.tables.alert_log, c.snapshots, daily, c.ref)
