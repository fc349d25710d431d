"""Finding passages of benchmark items in training documents.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
with A-Z in lower case.  A window is ten consecutive words of an item; an item
with fewer words is one window.  Each training shard gets an FM-index, which is
searched for all windows at once.  Words that no item contains cannot be part
of a window, so the index leaves them out, along with stretches shorter than
the shortest window.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from stockpulse.llm.batches import plain_words, with_computed
from stockpulse.llm.fm_index import FMIndex
from stockpulse.session import shared_work_dir

WINDOW_WORDS = 10
SHARD_WORDS = 2_000_000  # indexed words per training shard, unless one document has more
ITEM_BLOCK_CHARS = 4_000_000  # item text searched for in one pass; its windows take about 100 bytes a character
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


@dataclass
class Phrases:
    """Windows of a block of items as word numbers, by length, with the items that contain each."""

    numbers: dict[bytes, int]
    windows: list[np.ndarray]
    items: list[list[str]]  # of each window, in the order of ``windows``

    @property
    def shortest(self) -> int:
        return min((w.shape[1] for w in self.windows), default=0)


def phrases_of(items: Sequence[tuple[object, str | None]], window_words: int = WINDOW_WORDS) -> Phrases:
    """Number the items' words and collect their distinct windows."""
    numbers: dict[bytes, int] = {}
    holders: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        ids = [numbers.setdefault(w, len(numbers) + 1) for w in plain_words(text)]
        size = min(len(ids), window_words)
        for start in range(len(ids) - size + 1 if size else 0):
            holders[size][tuple(ids[start : start + size])].add(str(item_id))
    return Phrases(
        numbers,
        [np.array(list(windows), dtype=np.int64) for windows in holders.values()],
        [sorted(ids) for windows in holders.values() for ids in windows.values()],
    )


def find_in_shard(words: Sequence[np.ndarray], phrases: Phrases) -> list[tuple[list[tuple[int, int]], set[str]]]:
    """Per document, given its word numbers (0: in no item): merged hit spans of words, and the items found."""
    found: list[tuple[list[tuple[int, int]], set[str]]] = [([], set()) for _ in words]
    lengths = np.array([len(w) + 1 for w in words])
    doc_start = np.cumsum(lengths) - lengths
    joined = np.zeros(lengths.sum(), dtype=np.int64)
    for start, w in zip(doc_start, words):
        joined[start : start + len(w)] = w
    kept = _long_runs(joined, phrases.shortest)
    if not len(kept):
        return found
    index = FMIndex(joined[kept])
    depth = np.zeros(len(joined) + 1, dtype=np.int64)
    first = 0
    for windows in phrases.windows:
        low, high = index.search(windows)
        hits = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(windows)), hits)
        rows = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
        at = kept[index.locate(rows)]
        np.add.at(depth, at, 1)
        np.add.at(depth, at + windows.shape[1], -1)
        docs = np.searchsorted(doc_start, at, side="right") - 1
        for doc, window in np.unique(np.stack([docs, which], axis=1), axis=0).tolist():
            found[doc][1].update(phrases.items[first + window])
        first += len(windows)
    edges = np.flatnonzero(np.diff((np.cumsum(depth) > 0).astype(np.int8), prepend=0))
    for start, end in edges.reshape(-1, 2).tolist():  # a span never leaves its document: a 0 follows each
        doc = int(np.searchsorted(doc_start, start, side="right")) - 1
        found[doc][0].append((start - int(doc_start[doc]), end - int(doc_start[doc])))
    return found


def _long_runs(joined: np.ndarray, shortest: int) -> np.ndarray:
    """Positions of runs of known words with ``shortest`` words or more, and of the 0 that ends each."""
    edges = np.flatnonzero(np.diff((joined > 0).astype(np.int8), prepend=0))
    runs = edges.reshape(-1, 2)
    runs = runs[runs[:, 1] - runs[:, 0] >= max(shortest, 1)]
    sizes = runs[:, 1] - runs[:, 0] + 1
    return np.repeat(runs[:, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))
_FIELDS = [
    StructField("n_words", LongType()),
    StructField("hit_words", _SPANS),
    StructField("found_items", ArrayType(StringType())),
]
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def mark_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window_words: int = WINDOW_WORDS,
                       keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (merged spans of word positions) and ``found_items`` to ``docs``.

    ``found_items`` are the ids, as strings in binary order, of items with a
    window in the document.  Null texts have no words; items without words are
    never found.  Items are searched for in blocks of bounded size, one pass
    each and written before the next, so a large benchmark takes more passes
    and not more memory.
    """
    chars = items.agg(F.coalesce(F.sum(F.length(item_text)), F.lit(0))).first()[0]
    blocks = chars // ITEM_BLOCK_CHARS + 1
    names = [f.name for f in _FIELDS]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    docs = docs.drop(*names)
    for block in range(blocks):
        mine = items.where(F.pmod(F.xxhash64(item_id, item_text), F.lit(blocks)) == block)
        phrases = phrases_of([tuple(r) for r in mine.select(item_id, item_text).toLocalIterator()], window_words)
        inputs = [text] if block == 0 else [text, "hit_words", "found_items"]
        through = kept if block == blocks - 1 else list(dict.fromkeys([*kept, text]))
        docs = with_computed(docs, inputs, _finder(phrases), _FIELDS, through)
        if block < blocks - 1:
            shared_work_dir(docs.sparkSession)
            docs = docs.checkpoint()
    return docs


def _finder(phrases: Phrases):
    def compute(texts: pa.Array, spans: pa.Array | None = None, items: pa.Array | None = None) -> list[pa.Array]:
        counts: list[int] = []
        results: list[tuple[list[tuple[int, int]], set[str]]] = []
        shard: list[np.ndarray] = []
        size = 0
        number = phrases.numbers.get
        for text in texts:
            words = plain_words(text.as_py())
            counts.append(len(words))
            shard.append(np.fromiter((number(w, 0) for w in words), dtype=np.int64, count=len(words)))
            size += len(words)
            if size >= SHARD_WORDS:
                results += find_in_shard(shard, phrases)
                shard, size = [], 0
        if shard:
            results += find_in_shard(shard, phrases)
        if spans is not None:
            earlier = zip(spans.to_pylist(), items.to_pylist())
            results = [
                (_merge([*hits, *((s["start"], s["end"]) for s in old)]), ids | set(old_ids))
                for (hits, ids), (old, old_ids) in zip(results, earlier)
            ]
        return [
            pa.array(counts, pa.int64()),
            pa.array([[{"start": s, "end": e} for s, e in hits] for hits, _ in results], _ARROW_SPANS),
            pa.array([sorted(ids) for _, ids in results], pa.list_(pa.string())),
        ]

    return compute


def removal_spans(text: str | None, hit_words: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Code-point spans (end exclusive) of the hit words, to cut the passages from the text."""
    if not hit_words:
        return []
    places = [m.span() for m in _WORD.finditer(text)]
    return [(places[start][0], places[end - 1][1]) for start, end in hit_words]


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Keep the documents that contain no window of any item, with their columns unchanged."""
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return mark_contamination(packed, items, keep=["row"]).where(F.size("hit_words") == 0).select("row.*")


def contamination_report(spark, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of ``benchmark`` items, and in which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    marked = mark_contamination(docs, items, keep=["doc_id"])
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("found_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found_items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
