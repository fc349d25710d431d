"""Column helpers: dates, numbers, text, positions, percentile selection."""

import random
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockpulse.functions.dates import with_parsed_date
from stockpulse.functions.numeric import (
    is_whole_numeral,
    prefix_decimal,
    prefix_integer,
    strict_decimal,
    strict_whole,
)
from stockpulse.functions.ordering import running_count_within, with_position
from stockpulse.functions.text import header_name, slug, trim_cell
from stockpulse.operators.inventory import exact_percentile, kth_smallest

DATES = [
    ("2019-01-05T10:00", date(2019, 1, 5)),
    ("2019/1/5", date(2019, 1, 5)),
    ("1.5.2019", date(2019, 1, 5)),
    ("1/5/19", date(2019, 1, 5)),
    ("1/5/99", date(2099, 1, 5)),
    ("25/12/2019", None),
    ("05-Jan-2019", date(2019, 1, 5)),
    ("3-nov-2025", date(2025, 11, 3)),
    ("3/8/2019", date(2019, 3, 8)),
    ("3.11.2025", date(2025, 3, 11)),
    ("2025-02-30", None),
    ("12/1/2010 8:26", date(2010, 12, 1)),
    ("  2025-11-03  ", date(2025, 11, 3)),
    ("", None),
    (None, None),
    ("next tuesday", None),
    ("2025-11-3", date(2025, 11, 3)),
    ("03/Nov/2025", None),
    ("3.Nov.2025", None),
]


def test_dates(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(DATES)], "i int, raw string")
    staged = {r["i"]: r["d"] for r in with_parsed_date(df, "raw", "d").collect()}
    for i, (raw, want) in enumerate(DATES):
        assert staged[i] == want, raw


def test_numbers(spark):
    cells = ["5", "5.0", ".5", "-3", "", "NaN", "12abc", "1,299.00", "₹450", "1e3", "2.5", "+7"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select(
        "c",
        strict_decimal(F.col("c")).cast("double").alias("strict"),
        is_whole_numeral(F.col("c")).alias("whole"),
        strict_whole(F.col("c")).alias("whole_value"),
        prefix_decimal(F.col("c")).cast("double").alias("prefix"),
        prefix_integer(F.col("c")).alias("prefix_int"),
    ).collect()
    got = {r["c"]: r for r in rows}
    assert got["5"]["strict"] == 5 and got["5.0"]["whole"] and got["5.0"]["whole_value"] == 5
    assert got[".5"]["strict"] == 0.5 and not got[".5"]["whole"]
    assert got["-3"]["strict"] == -3 and got["-3"]["whole_value"] == -3
    assert got[""]["strict"] == 0 and got[""]["whole_value"] == 0
    for bad in ["NaN", "12abc", "1,299.00", "₹450", "1e3"]:
        assert got[bad]["strict"] is None, bad
    assert got["2.5"]["whole"] is False
    assert got["12abc"]["prefix"] == 12 and got["12abc"]["prefix_int"] == 12
    assert got["2.5"]["prefix_int"] == 2 and got["NaN"]["prefix"] is None
    assert got["+7"]["strict"] == 7


def test_text(spark):
    df = spark.createDataFrame([("  Home & garden\t",), ("  Product   Line ",)], "c string")
    rows = df.select(trim_cell(F.col("c")).alias("t"), slug(F.col("c")).alias("s"), header_name(F.col("c")).alias("h")).collect()
    assert rows[0]["t"] == "Home & garden" and rows[0]["s"] == "home--garden"
    assert rows[1]["h"] == "product_line"


def test_positions_follow_a_total_order(spark):
    random.seed(7)
    data = [(random.randint(0, 50), f"k{i:04d}") for i in range(2000)]
    df = spark.createDataFrame(data, "v int, k string").repartition(7)
    got = with_position(df, [F.desc("v"), F.asc("k")]).collect()
    want = sorted(data, key=lambda r: (-r[0], r[1]))
    assert sorted((r["position"], r["v"], r["k"]) for r in got) == [(i + 1, v, k) for i, (v, k) in enumerate(want)]


def test_running_count_within_groups(spark):
    data = [(g, n) for g in range(3) for n in range(1, 200 * (g + 1), 3)]
    df = spark.createDataFrame(data, "g int, n int").repartition(5)
    for r in running_count_within(df, "g", "n", "c").collect():
        assert r["c"] == (r["n"] - 1) // 3 + 1


@pytest.mark.parametrize("p", [0.4, 0.6, 0.75])
def test_exact_percentile_by_selection(spark, p):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.exponential(5000, 3000), np.zeros(400), np.full(200, 1234.5)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = exact_percentile(df, "v", p, len(values))
    assert got == pytest.approx(float(np.quantile(values, p)), rel=1e-12)


def test_kth_smallest_brackets_large_inputs(spark):
    rng = np.random.default_rng(11)
    values = rng.normal(100, 30, 20000).round(2)
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (0, 777, 15000, 19999):
        assert kth_smallest(df, "v", k, len(values), exact_below=500) == float(np.sort(values)[k])


def test_kth_smallest_beside_large_groups_of_equal_values(spark):
    values = np.concatenate([np.zeros(20000), np.full(19000, 5.0), np.arange(1000) + 10.5])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    for k in (0, 19999, 20000, 38999, 39000, 39999):
        assert kth_smallest(df, "v", k, len(values), exact_below=100) == float(np.sort(values)[k])
