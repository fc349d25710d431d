"""Analysis parameters, kept in one frozen dataclass."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RiskConfig:
    """Tunable thresholds of the risk rules.

    The defaults: a monthly revenue target checked from day 10, a velocity z threshold of 2.5, a margin-erosion
    check from day 25, and shop-size tiers that pick the dead-stock percentile
    and the number of dead-stock alerts shown.
    """

    monthly_revenue_target: float = 1_500_000.0
    revenue_first_day: int = 10
    revenue_min_gap_pct: float = 20.0
    revenue_high_gap_pct: float = 30.0

    velocity_z_threshold: float = 2.5

    margin_min_drop_ppt: float = 10.0
    margin_high_drop_ppt: float = 15.0
    margin_max_growth_pct: float = 5.0
    margin_first_day: int = 25

    dead_stock_min_value: float | None = None
    dead_stock_max_alerts: int | None = None
    dead_stock_threshold_floor: float = 2_000.0
    dead_stock_threshold_cap: float = 25_000.0
    dead_stock_alert_cap: int = 100
    dead_stock_idle_days: int = 30

    # shop tier by number of SKUs: small below 200, medium below 2,000, else large
    tier_small_below: int = 200
    tier_medium_below: int = 2_000
    # dead-stock percentile per tier (small, medium, large)
    tier_percentiles: tuple[float, float, float] = (0.40, 0.60, 0.75)
    # dead-stock alert limit per tier (small, medium, large)
    tier_alert_limits: tuple[int, int, int] = (20, 50, 100)

    history_days: int = 91
    horizon_days: int = 30
    min_fit_points: int = 60
    reorder_safety_factor: float = 1.2
    default_lead_time_days: int = 7

    priority_list_size: int = 5
    weakest_category_count: int = 3
    slowest_sku_count: int = 5
    promotion_per_category: int = 3


DEFAULT_CONFIG = RiskConfig()
