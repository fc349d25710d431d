"""stockpulse: retail risk analytics on Spark.

Loads a shop's catalogue, stock snapshots and sales ledger, forecasts 30 days
of demand for every SKU, and turns the results into reorder quantities and
ranked alerts (stock-outs, dead stock, sales-velocity anomalies, revenue
shortfalls and margin erosion).  Every operator is a DataFrame -> DataFrame
function; jobs in ``stockpulse.plans`` read Parquet tables from a folder and
compose the operators.
"""

from stockpulse.config import RiskConfig

__all__ = ["RiskConfig"]
