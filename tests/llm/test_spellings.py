"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from stockpulse.llm.spellings import spelling_variants, word_counts


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants_by_pairs(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return sorted((w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items())


def found(spark, counts):
    rows = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    return sorted((r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows)


def sort_key(row):
    return tuple(str(x) for x in row)


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(6)
    counts = {}
    for _ in range(700):  # few letters, so that runs of equal letters and ties are frequent
        counts["".join(rng.choice("abé") for _ in range(rng.randint(5, 8)))] = 3 * 2 ** rng.randrange(8)
    long = "xy" * 40
    counts |= {long: 50, long + "y": 9, long[:30] + long[31:]: 4, long[:-1] + "é": 20, "x" * 48: 7, "x" * 47: 70, "x" * 49: 3}
    assert sorted(found(spark, counts), key=sort_key) == sorted(variants_by_pairs(counts), key=sort_key)


def test_a_very_long_word_takes_little_space(spark):
    long = "ab" * 3000
    assert {r[4] for r in found(spark, {long: 5, long[1:]: 3, "other": 4})} == {0, 1}


def test_words_are_runs_of_letters(spark):
    text = "Straße STRAßE straße, cafés-Cafés x1cafÉs Écoles écoles tiny tiny tiny cafés"
    docs = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    want = Counter({"straße": 3, "cafés": 3})
    assert {r["word"]: r["n"] for r in word_counts(docs).collect()} == want


def test_no_words_and_a_low_factor(spark):
    assert found(spark, {"alone": 3}) == [("alone", None, "alone", 3, 0, None)]
    counts = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(counts).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(counts, times=1)
