"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

A fingerprint bit is set if more than half of a text's word shingles set it in
their 64-bit hash.  Two documents are linked if their fingerprints differ in at
most three bits, and linked documents form groups.

Finding the links without comparing all pairs: a fingerprint has four blocks of
16 bits, so three errors leave at least one block untouched.  Two 23-bit
segments of the other 48 bits share at most three errors, so one of them has
one error at most and meets its partner in a common nearby codeword of the
Golay code (see ``golay``).  The untouched block together with the codeword is
the join key; the join itself then checks the true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from stockpulse.llm.batches import space_words, with_computed
from stockpulse.llm.components import connected_components
from stockpulse.llm.golay import near_codewords
from stockpulse.session import shared_work_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit number; a text without words has 0.

    Repeated shingles count as often as they occur.  A text with fewer words
    than a shingle is one shingle.
    """
    words = space_words(text)
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_simhash(docs: DataFrame, text: str = "text", name: str = "simhash", shingle_words: int = SHINGLE_WORDS,
                keep: list[str] | None = None) -> DataFrame:
    """Add the fingerprint of ``text`` as a long column."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())]

    return with_computed(docs, [text], compute, [StructField(name, LongType())], keep)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has one long column of distinct fingerprints.  The keys promise
    every link of up to three bits.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find fingerprints up to three bits apart")
    column = prints.columns[0]
    probes = prints.mapInArrow(_key_rows(1), "a long, key long")
    index = prints.mapInArrow(_key_rows(None), "b long, key long")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(index, (probes["key"] == index["key"]) & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def _key_rows(nearest: int | None):
    """Rows (fingerprint, key), with all nearby codewords of a segment or only its ``nearest``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 10_000):
                prints = batch.column(0).slice(start, 10_000).to_numpy(zero_copy_only=False).astype(np.int64)
                keys = segment_keys(prints)[:, :, :nearest]
                at, kind, place = np.nonzero(keys >= 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[at]), pa.array(keys[at, kind, place])], names=["print", "key"]
                )

    return run


def segment_keys(prints: np.ndarray) -> np.ndarray:
    """Join keys by fingerprint, kind (block times segment) and nearby codeword; -1 where there is none."""
    blocks = [(prints >> (16 * i)) & 0xFFFF for i in range(4)]
    keys = []
    for exact in range(4):
        x, y, z = (blocks[i] for i in range(4) if i != exact)
        rest = x | y << 16 | z << 32
        for half in range(2):
            codes = near_codewords((rest >> (24 * half)) & 0x7FFFFF)
            base = (2 * exact + half) << 28 | blocks[exact] << 12
            keys.append(np.where(codes < 0, -1, base[:, None] | codes))
    return np.stack(keys, axis=1)


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``text_hash``, ``simhash``, ``group`` and ``component_id``.

    ``component_id`` is the smallest document id reachable over links, and
    ``group`` identifies the component.  Null, empty and blank texts share
    fingerprint 0.  Repeated rows are kept; null ids never name a component
    unless it has no other.  An empty table gives an empty result.
    """
    shared_work_dir(docs.sparkSession)
    slim = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    rows = add_simhash(slim, shingle_words=shingle_words, keep=["doc_id", "text_hash"]).checkpoint()
    prints = rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(near_links(prints.select("simhash"), max_bits))
    groups = prints.join(roots.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("root", "simhash").alias("group")
    )
    smallest = groups.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return rows.join(groups.select("simhash", "group").join(smallest, "group"), "simhash")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group: that with the smallest id, once if its row is repeated."""
    rows = near_duplicate_groups(docs, doc_id, text, shingle_words, max_bits)
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = rows.groupBy("group").agg(F.min(first).alias("k")).select("k.doc_id", "k.text_hash").distinct()
    packed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"))
    same = packed["doc_id"].eqNullSafe(kept["doc_id"]) & (packed["text_hash"] == kept["text_hash"])
    once = Window.partitionBy("text_hash", "doc_id").orderBy("text_hash")
    return (
        packed.join(kept, same, "left_semi")
        .withColumn("copy", F.row_number().over(once))
        .where("copy = 1")
        .select("row.*")
    )


def near_duplicate_report(spark, data_dir: str) -> DataFrame:
    """Fingerprint and group of every document in ``documents``."""
    groups = near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
