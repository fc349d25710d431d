"""Passages found through the FM-index against a plain search."""

import numpy as np

from stockpulse.llm import contamination
from stockpulse.llm.fm_index import FMIndex


def test_index_finds_every_place():
    rng = np.random.default_rng(0)
    for _ in range(40):
        runs = [rng.integers(1, rng.integers(2, 6), rng.integers(1, 40)) for _ in range(rng.integers(1, 10))]
        text = np.concatenate([np.append(run, 0) for run in runs])
        index = FMIndex(text)
        for length in (1, 3, 10):
            phrases = rng.integers(1, 7, (20, length))
            for phrase, low, high in zip(phrases, *index.search(phrases)):
                want = [i for i in range(len(text) - length + 1) if (text[i : i + length] == phrase).all()]
                assert sorted(index.locate(np.arange(low, max(low, high))).tolist()) == want


def _plain(text, items):
    words = [w.decode() for w in contamination.plain_words(text)]
    hit, found = set(), set()
    for item_id, item in items:
        item_words = [w.decode() for w in contamination.plain_words(item)]
        size = min(10, len(item_words))
        for start in range(len(item_words) - size + 1 if size else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == item_words[start : start + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(words), hit, sorted(found)


def test_hits_equal_a_plain_search_in_one_pass_or_several(spark, monkeypatch):
    passage = "the quick brown fox jumps over the lazy dog and runs away from it"
    items = [(1, passage), (2, "Short item"), (3, None), (4, "!!"), (10, passage.upper() + " again"), (5, "é-ü ö")]
    texts = [
        passage, "x " * 30 + passage.replace("fox", "FOX,") + " tail", "short ITEM short item", None, "",
        "the quick brown fox jumps over the lazy cat", "é ü ö é", passage[:50] + " " + passage,
    ]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, found_items string")
    table = spark.createDataFrame(items, "item_id long, text string")
    for limit in (10**6, 40):
        monkeypatch.setattr(contamination, "ITEM_BLOCK_CHARS", limit)
        for row in contamination.mark_contamination(docs, table, keep=["doc_id", "text"]).collect():
            n_words, hit, found = _plain(row["text"], items)
            assert row["n_words"] == n_words and row["found_items"] == found
            assert {w for s, e in row["hit_words"] for w in range(s, e)} == hit
    assert contamination.removal_spans("Ab, SHORT item!", [(1, 3)]) == [(4, 14)]
    kept = contamination.drop_contaminated(docs, table)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == {3, 4, 5}
    assert contamination.drop_contaminated(docs, table.limit(0)).count() == len(texts)
    assert contamination.drop_contaminated(docs.limit(0), table).count() == 0
