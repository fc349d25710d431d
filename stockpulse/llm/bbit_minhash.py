"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets.

Each distinct set of word shingles has 128 minima under random hash functions.
Groups of five minima are the keys of 25 bands, and only the two lowest bits of
each minimum are stored, packed in four longs.  A link of similarity 0.85 is in
no common band once in two million times.

1. Sets that share a band key are compared by counting equal bits.  The
   estimate is corrected for minima that agree by chance.  Sets that look alike
   form clusters; the limit lies five standard deviations below the similarity
   asked for, so that clusters hold every link.
2. Within clusters, the sizes of all intersections are counted exactly.

Both steps work in blocks (see ``blocks``), so a cluster of any size is divided
among tasks and its pairs are never emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from stockpulse.functions.frames import broadcast_if_small
from stockpulse.llm.batches import with_computed
from stockpulse.llm.blocks import Forest, spread_in_blocks, whole_blocks
from stockpulse.llm.components import connected_components
from stockpulse.llm.shingles import shingle_set
from stockpulse.session import shared_work_dir

SHINGLE_WORDS = 5
PERCENT = 80
MINIMA = 128
BAND_ROWS = 5
BANDS = MINIMA // BAND_ROWS
BITS = 2
MARGIN = 0.2
_ODD_BITS = np.uint64(0x5555555555555555)
_rng = np.random.default_rng(128)
_FACTORS = _rng.integers(0, 2**63, (MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 2**63, (MINIMA, 1), dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    least = np.full(MINIMA, 2**64 - 1, dtype=np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start : start + 1024] * _FACTORS + _SHIFTS).min(axis=1), out=least)
    return least


def packed_bits(least: np.ndarray) -> np.ndarray:
    """Two bits of each minimum, packed in longs.  The top bits of a minimum are nearly always 0, so low ones are taken."""
    low = ((least >> np.uint64(8)) & np.uint64(2**BITS - 1)).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=1).view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed rows ``a`` and ``b``, corrected for bits equal by chance."""
    differ = a ^ b
    differ = (differ | differ >> np.uint64(1)) & _ODD_BITS
    equal = 1 - np.bitwise_count(differ).sum(axis=1, dtype=np.int64) / MINIMA
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def add_signatures(docs: DataFrame, text: str, shingle_words: int, keep: list[str]) -> DataFrame:
    """Add n_shingles, ``node`` (a hash of the whole set; null if empty), ``bands`` and ``bits``."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = []
        for value in texts:
            shingles = shingle_set(value.as_py(), shingle_words)
            if not len(shingles):
                rows.append((0, None, None, None))
                continue
            least = minima(shingles)
            bands = [xxhash.xxh64_intdigest(least[i * BAND_ROWS : (i + 1) * BAND_ROWS].tobytes(), i) for i in range(BANDS)]
            node = xxhash.xxh64_intdigest(shingles.tobytes())
            signed = np.array([node, *bands], dtype=np.uint64).view(np.int64).tolist()
            rows.append((len(shingles), signed[0], signed[1:], packed_bits(least).tolist()))
        sizes, nodes, bands, bits = zip(*rows) if rows else ((), (), (), ())
        longs = pa.list_(pa.int64())
        return [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(bands, longs), pa.array(bits, longs)]

    fields = [StructField("n_shingles", LongType()), StructField("node", LongType()),
              StructField("bands", ArrayType(LongType())), StructField("bits", ArrayType(LongType()))]
    return with_computed(docs, [text], compute, fields, keep)


def _look_alike(least: float):
    """Join the sets of each block whose estimated similarity is ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches, 20_000):
            blocks, nodes = (table.column(c).to_numpy() for c in ("block", "node"))
            bits = table.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
            forest = Forest(len(nodes))
            places = np.arange(len(nodes))
            for apart in range(1, len(nodes)):
                places = places[: np.searchsorted(places, len(nodes) - apart)]
                places = places[blocks[places] == blocks[places + apart]]
                if not len(places):
                    break
                open_ = places[forest.part[places] != forest.part[places + apart]]
                near = open_[estimate(bits[open_], bits[open_ + apart]) >= least]
                forest.add(near, near + apart)
            yield forest.rows(nodes)

    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> Forest:
    """Join all sets with 100 * intersection >= percent * union, counting every intersection exactly."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    owner, first = owner[order], np.diff(shingles[order], prepend=~shingles[order[:1]]) != 0
    column = np.cumsum(first) - 1
    shared = np.bincount(column)[column] > 1  # a shingle of one set only is in no intersection
    owner, column = owner[shared], np.cumsum(first[shared]) - 1
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = max(64, 4_000_000 // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, [start, start + width]))
        has = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        has[owner[here], column[here] - start] = 1
        common += (has @ has.T).astype(np.int64)
    forest = Forest(len(sets))
    for i in range(1, len(sets)):
        union = sizes[i] + sizes[:i] - common[i, :i]
        near = np.flatnonzero(100 * common[i, :i] >= percent * union)
        forest.add(near, np.full(len(near), i))
    return forest


def _confirmed(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            sets = [shingle_set(t.as_py(), shingle_words) for t in table.column("text")]
            yield linked_sets(sets, percent).rows(table.column("node").to_numpy())

    return run


def near_duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their sets of distinct shingles have
    100 * intersection >= ``percent`` * union.  ``component_id`` is the smallest
    id reachable over links, and ``kept`` marks the document with that id.
    Texts with fewer words than a shingle are one shingle.  Null, empty and
    blank texts have no shingles and are linked with nothing.  Repeated rows are
    returned as often as they occur.  Null ids name a component only if it has
    no other.  An empty table gives an empty result.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the bands find sets of a similarity of 80 percent or more")
    shared_work_dir(docs.sparkSession)
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = add_signatures(slim, "text", shingle_words, ["doc_id", "text_hash"]).checkpoint()
    sets = rows.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("text_hash").alias("text_hash"),
        *(F.first(c).alias(c) for c in ("n_shingles", "bands", "bits")),
    ).checkpoint()

    banded = sets.select("node", "bits", F.explode("bands").alias("band"))
    met = spread_in_blocks(banded, "band", "node", F.lit(1), 2048)
    alike = met.select("block", "node", "bits").mapInArrow(_look_alike(percent / 100 - MARGIN), "a long, b long")
    clusters = connected_components(alike)
    members = clusters.union(clusters.select("root", "root")).distinct().toDF("node", "cluster")

    wanted = sets.select("node", "text_hash", "n_shingles").join(members, "node").checkpoint()
    texts = slim.select("text", "text_hash").join(broadcast_if_small(wanted, 300_000), "text_hash")
    texts = texts.groupBy("cluster", "node").agg(F.first("text").alias("text"))  # copies meet once
    compared = spread_in_blocks(texts, "cluster", "node", F.col("n_shingles") + 1000, 1_000_000, wanted)
    links = compared.select("block", "node", "text").mapInArrow(_confirmed(shingle_words, percent), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "linked")

    rooted = sets.join(roots, F.col("node") == F.col("linked"), "left").select(
        "node", "first_id", F.coalesce("root", "node").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = rows.where("node is not null").join(rooted.select("node", "root").join(smallest, "root"), "node")
    alone = rows.where("node is null").withColumn("component_id", F.col("doc_id"))
    columns = ["doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")]
    return found.select(*columns).union(alone.select(*columns))


def near_duplicate_class_report(spark, data_dir: str) -> DataFrame:
    """Classes of ``documents`` that share 85 percent of their three-word shingles."""
    return near_duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=3, percent=85)
