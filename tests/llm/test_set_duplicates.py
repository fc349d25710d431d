"""Near-duplicate classes by word sets against a comparison of all pairs."""

import random

import numpy as np
import pytest

from stockpulse.llm import shingles
from stockpulse.llm.bbit_minhash import estimate, linked_sets, minima, near_duplicate_classes, packed_bits

SCHEMA = "doc_id long, text string, node long, `text_hash` string"  # extra columns named like internal ones


def words_of(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in lowered.replace("\t", " ").replace("\n", " ").split(" ") if w]


def classes_by_pairs(rows, width, percent):
    sets = []
    for _, text in rows:
        words = words_of(text)
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = {r: min(rows[i][0] for i in range(len(rows)) if root[i] == r) for r in set(root)}
    return sorted((rows[i][0], len(sets[i]), smallest[root[i]]) for i in range(len(rows)))


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_those_of_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    rows = []
    for family in range(12):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([4, 30, 120, 300]))]
        for _ in range(25):
            rows.append((len(rows) * 7 % 301, edited(base, rng.randrange(1 + len(base) // 12), rng)))
    rows += [(1000, "a b"), (1001, "A\tb "), (1002, "a b c"), (1003, ""), (1004, None), (1005, " \n"), (1006, "x")]
    found = near_duplicate_classes(spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA), shingle_words=3, percent=85)
    got = found.collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == classes_by_pairs(rows, 3, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_a_group_of_many_blocks_stays_whole(spark):
    rng = random.Random(4)
    base = [f"w{i}" for i in range(100)]
    rows = [(i, edited(base, 1, rng)) for i in range(5000)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=3, percent=85)
    assert found.groupBy("component_id").count().collect() == [(0, 5000)]


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(4, "one two three"), (4, "one two three"), (None, "one two three"), (None, "other")],
                                 "doc_id long, text string")
    got = sorted(near_duplicate_classes(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in got] == [(4, 4), (4, 4), (None, 4), (None, None)]
    assert near_duplicate_classes(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        near_duplicate_classes(docs, percent=50)


def test_estimates_lie_near_the_true_similarity():
    rng = np.random.default_rng(5)
    errors = []
    for share in (0.5, 0.8, 0.9):
        for _ in range(60):
            both = shingles.mixed(rng.integers(0, 2**63, 1000, dtype=np.uint64))
            own = round(1000 * (1 - share) / (2 * share))
            a, b = (np.append(both, shingles.mixed(rng.integers(0, 2**63, own, dtype=np.uint64))) for _ in range(2))
            bits = [packed_bits(minima(s)).view(np.uint64)[None] for s in (a, b)]
            errors.append(estimate(*bits)[0] - share)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.08


def test_intersections_of_long_sets_are_exact():
    sets = [np.arange(n, n + 300_000, dtype=np.uint64) for n in (0, 24_324, 48_649)]  # 85 percent shared, then just less
    assert linked_sets(sets, 85).links == [(0, 1)]


def test_long_texts_are_read_in_slices(monkeypatch):
    text = " ".join(f"w{i % 50}" for i in range(500))
    whole = shingles.shingle_set(text, 3)
    monkeypatch.setattr(shingles, "SLICE_BYTES", 7)
    assert np.array_equal(shingles.shingle_set(text, 3), whole) and len(whole) == 50
    assert np.array_equal(shingles.shingle_set("a b", 3), shingles.shingle_set("A  b", 3))
