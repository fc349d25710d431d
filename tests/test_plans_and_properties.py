"""Plan shape checks and properties that must hold for any input."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockpulse.operators.inventory import reorder_qty, stockout_day
from stockpulse.plans import analysis_jobs as J
from stockpulse.plans import publish as P


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_reach_the_scan(spark, data_root):
    plan = _plan(J.inventory_position_job(spark, f"{data_root}/sf0.01"))
    assert "GreaterThanOrEqual(sale_date," in plan and "LessThanOrEqual(sale_date," in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_ledger_window_is_scanned_once_for_the_position(spark, data_root):
    plan = J.inventory_position_job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("GreaterThanOrEqual(sale_date,") == 1


def test_watchlist_gathers_only_partition_counts(spark, data_root):
    # the only single-partition step may be the offsets over per-partition row counts
    lines = _plan(P.stockout_watchlist(spark, f"{data_root}/sf0.01")).splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "_pos_part" in lines[i + 1], lines[i + 1]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 500), st.integers(0, 3000), st.integers(0, 200)), min_size=1, max_size=30))
def test_more_stock_never_runs_out_sooner(spark, cases):
    rows = [(stock, extra, s) for stock, s, extra in cases]
    df = spark.createDataFrame(rows, "stock int, extra int, s long")
    out = df.select(
        stockout_day(F.col("stock"), F.col("s")).alias("k0"),
        stockout_day(F.col("stock") + F.col("extra"), F.col("s")).alias("k1"),
        reorder_qty(F.col("stock"), F.col("s")).alias("q0"),
        reorder_qty(F.col("stock") + F.col("extra"), F.col("s")).alias("q1"),
    ).collect()
    for r in out:
        assert r["k1"] >= r["k0"] and r["q1"] <= r["q0"]


cell = st.one_of(st.none(), st.sampled_from(["", " ", "5", "5.0", "2.5", "-3", "NaN", "12abc", "x", "1,299.00", ".5"]))


def test_results_ignore_partitioning(spark, data_root):
    d = f"{data_root}/sf0.01"
    base = sorted(map(tuple, J.inventory_position_job(spark, d).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = sorted(map(tuple, J.inventory_position_job(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base == again


def test_reference_date_literal(spark, data_root):
    assert J.reference_date_job(spark, f"{data_root}/sf0.01").first()[0] == date(2025, 12, 27)
