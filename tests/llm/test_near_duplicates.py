"""SimHash groups against a comparison of all pairs, and the key promises behind them."""

import numpy as np
import xxhash

from stockpulse.llm import golay
from stockpulse.llm.components import connected_components
from stockpulse.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links, simhash

SCHEMA = "doc_id long, text string, simhash string, `group` long"  # extra columns named like results


def test_words_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 5000)
    other = words ^ (1 << rng.integers(0, 23, 5000))
    assert (golay.near_codewords(other) == golay.near_codewords(words)[:, :1]).any(axis=1).all()


def test_simhash_of_one_shingle_is_its_hash():
    assert simhash("Ab  c\tD") & (2**64 - 1) == xxhash.xxh64_intdigest(b"ab c d", 42)
    assert simhash("one") & (2**64 - 1) == xxhash.xxh64_intdigest(b"one", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_links_equal_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(-(2**63), 2**63 - 1, 40)
    prints = set(seeds.tolist())
    for seed in seeds:
        for flips in range(1, 6):
            bits = rng.choice(64, flips, replace=False)
            prints.add(int(np.bitwise_xor.reduce([np.uint64(seed.view(np.uint64)), *(np.uint64(1) << np.uint64(b) for b in bits)]).view(np.int64)))
    prints = sorted(prints)
    want = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1 :] if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    got = near_links(spark.createDataFrame([(p,) for p in prints], "print long"))
    assert {tuple(r) for r in got.collect()} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, n) for n in range(101, 120)] + [(7, 7)]
    roots = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 31)}, **{n: 100 for n in range(101, 120)}}


def test_groups_and_removal_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long.upper()), (3, long.upper()), (9, None), (8, ""), (7, "other words here now"), (None, "lonely text")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    groups = {(r["doc_id"], r["component_id"]) for r in near_duplicate_groups(docs).collect()}
    assert groups == {(5, 3), (3, 3), (9, 8), (8, 8), (7, 7), (None, None)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["3", "7", "8", "None"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0
