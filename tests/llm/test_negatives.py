"""Hard negatives against a ranking of all rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from stockpulse.llm import negatives as mining
from stockpulse.llm.threshold_search import products_from

SCHEMA = "vec_id long, label int, vector array<double>"


def negatives_by_ranking(rows, is_anchor):
    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    result = set()
    for anchor, label, vector in filter(lambda r: is_anchor(r[0]), rows):
        ranked = sorted((-score(vector, v), i, l) for i, l, v in rows if i != anchor)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:5]
            result |= {(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(hard, 1)}
    return result


def mined(spark, rows, every):
    vectors = spark.createDataFrame(rows, SCHEMA)
    return {tuple(r) for r in mining.mine_hard_negatives(vectors, F.col("vec_id") % every == 0).collect()}


def test_negatives_equal_those_of_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS_A_BLOCK", 40)  # several blocks of anchors and parts of vectors
    rng = np.random.default_rng(7)
    centres = rng.normal(0, 6, (9, 20))
    rows = [(i, int(rng.integers(4)), np.round(centres[rng.integers(9)] + rng.normal(0, 3, 20)).tolist()) for i in range(3000)]
    rows += [(5000 + i, 1, rows[0][2]) for i in range(12)] + [(6000, 77, rows[1][2]), (6020, 2, [0.0] * 20)]
    want = negatives_by_ranking(rows, lambda i: i % 20 == 0)
    assert len(want) > 2000 and mined(spark, rows, 20) == want


def test_short_vectors_lone_labels_repeats_and_empty_tables(spark):
    rows = [(0, 1, [3.0, 4.0]), (1, 1, [2.0]), (2, 2, [1.0, 0.5, 9.0]), (3, 3, [-5.0]), (4, 2, [2.0, 0.0]), (10, 9, [1.0, 1.0])]
    assert mined(spark, rows + rows[:2], 10) == {(0, 1, 1, 4, 6, 6), (0, 1, 2, 2, 6, 5)}
    assert mined(spark, rows[1:5], 10) == mined(spark, [], 10) == set()


def test_rows_with_missing_or_infinite_numbers_are_left_out(spark):
    rows = [(1, 1, [0.5, -0.001]), (2, None, [1.0]), (3, 1, None), (4, 1, [None, 1.0]), (5, 1, [math.nan]), (6, 1, [-math.inf])]
    got = mining.whole_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(1, 1, [128, -1])]


def test_thresholds_lose_no_product():
    rng = random.Random(8)
    a, b = (np.array([[rng.randrange(-99, 99) // (1 + d) for d in range(21)] for _ in range(n)], float) for n in (30, 400))
    exact = a @ b.T
    for least in (-np.inf, 0, 3000, 12_000, 10**6):
        who, row, product = products_from(a, b, np.full(30, least, float))
        assert set(zip(who.tolist(), row.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(exact >= least))))
        assert np.array_equal(product, exact[who, row])
