"""Mixes meet their targets; shards are even and complete."""

from collections import Counter, defaultdict

from stockpulse.llm.mixing import mix_sources, plan_copies, source_targets, word_count
from stockpulse.llm.sharding import find_splitters, shard_documents

SCHEMA = "doc_id long, text string, source string, size long, shard string"


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "own") for i, t, s in rows], SCHEMA)


def _filled(sizes, weights=(5, 2, 1), share=1.5, most=2):
    # raise the level step by step: fix full sources, divide the rest by weight, repeat
    total = share * sum(sizes.values())
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full = set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_ = sum(weight[s] for s in sizes if s not in full)
        over = {s for s in sizes if s not in full and rest * weight[s] / open_ > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else rest * weight[s] / open_ for s in sizes}
        full |= over


def test_targets_equal_a_stepwise_division(spark):
    sizes = {"a": 100, "b": 9000, "c": 50, "d": 800, "é": 30, None: 4000}
    table = spark.createDataFrame([(s is None, s or "", n) for s, n in sizes.items()], "no_source boolean, source_key string, source_size long")
    got = {None if r["no_source"] else r["source_key"]: r["target"] for r in source_targets(table).collect()}
    want = _filled(sizes)
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_mix_takes_about_the_target_and_never_more_than_two_copies(spark):
    rows = [(i, "w " * (1 + i * i % 40), ["hot", "hot", "b", "c", None][i % 5]) for i in range(3000)]
    rows += [(1, "same row", "hot")] * 50 + [(9001, None, "b"), (9002, "", "empty source")]
    docs = _docs(spark, rows)
    plan = plan_copies(docs, word_count("text")).collect()
    assert len(plan) == len(rows) and {r["copies"] for r in plan} <= {0, 1, 2}
    taken, target = defaultdict(int), {}
    for r in plan:
        taken[r["row"]["source"]] += r["size"] * r["copies"]
        target[r["row"]["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 60 + 0.01 * target[s] for s in target)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    again = Counter(r["doc_id"] for r in mix_sources(docs.repartition(5)).collect())
    assert again == Counter(r["doc_id"] for r in mixed.collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_small_sources_with_a_few_long_documents_meet_their_targets(spark):
    # sizes grow by a sixth from one document to the next, so the longest holds a seventh of its source
    rows = [(100 * n + i, "w " * int(1.17**i), f"source {n:02}") for n in range(20) for i in range(40)]
    taken, target = defaultdict(int), {}
    for r in plan_copies(_docs(spark, rows), word_count("text")).collect():
        assert r["copies"] in (0, 1, 2)
        taken[r["row"]["source"]] += r["size"] * r["copies"]
        target[r["row"]["source"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 0.05 * target[s] for s in target)


def test_shards_are_even_with_a_large_group_of_copies(spark):
    rows = [(i, "copy " * 20, "s") for i in range(2000)] + [(i, "x" * (i % 300), None) for i in range(2000, 6000)]
    rows += [(None, None, None)]
    docs = _docs(spark, rows)
    for piece_bytes in (10**9, 5000):
        shards = defaultdict(list)
        sizes = Counter()
        for r in shard_documents(docs, shards=7, piece_bytes=piece_bytes).collect():
            shards[r["shard"]].append(r["slot"])
            sizes[r["shard"]] += len(r["text"] or "") + 16
        assert sorted(shards) == list(range(7)) and sum(map(len, shards.values())) == len(rows)
        assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
        assert max(sizes.values()) - min(sizes.values()) <= 700
    assert shard_documents(docs.limit(0)).count() == 0


def test_splitters_count_exactly(spark):
    keys = [(k * k * 10**13, 1 + k % 7) for k in range(900)]
    splits = find_splitters(spark.createDataFrame(keys, "key long, size long"), 5)
    assert splits.rows[1:] == [sum(k < cut for k, _ in keys) for cut in splits.keys]
    shares = [sum(s for k, s in keys if k < cut) for cut in splits.keys]
    assert all(abs(share - sum(s for _, s in keys) * (i + 1) / 5) <= 7 for i, share in enumerate(shares))
