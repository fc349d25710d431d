"""Document fingerprints by one-permutation MinHash.

Every shingle of five words is hashed once.  The hash's top bits choose one of
256 bins, and each bin keeps its smallest hash.  An empty bin borrows from the
first filled bin in its own fixed random order (optimal densification), so
short texts get full fingerprints too.  Only the lowest four bits of each bin
are stored.  Unequal bins agree in those bits by chance once in 16 times, and
``likeness`` corrects for that.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from stockpulse.llm.batches import space_words, with_computed

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
_BIN_SHIFT = np.uint64(56)
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


@lru_cache(maxsize=1)
def _borrow_order() -> np.ndarray:
    """For each bin, all bins in the random order in which it looks for a filled one."""
    return np.random.default_rng(256).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


@lru_cache(maxsize=200_000)
def _word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word, 5)


def _shingle_hashes(words: list[bytes]) -> np.ndarray:
    """One hash for each run of five words, or one for all words if there are fewer."""
    hashes = np.fromiter(map(_word_hash, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(max(1, len(words) - width + 1), len(words) if width < SHINGLE_WORDS else SHINGLE_WORDS, dtype=np.uint64)
    for i in range(width):
        total = total * _MIX[0] + hashes[i : i + len(total)]
        total ^= total >> np.uint64(29)
    return _mixed(total)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(30))) * _MIX[1]
    hashes = (hashes ^ (hashes >> np.uint64(27))) * _MIX[2]
    return hashes ^ (hashes >> np.uint64(31))


def fingerprint(text: str | None) -> np.ndarray:
    """Fingerprint of a text as 16 packed longs; all texts without words share one."""
    hashes = np.sort(_shingle_hashes(space_words(text)))
    bins = (hashes >> _BIN_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = np.zeros(BINS, dtype=bool)
    filled[bins[first]] = True
    smallest = np.zeros(BINS, dtype=np.uint64)
    smallest[bins[first]] = hashes[first]
    if len(first) < BINS:
        order = _borrow_order()
        empty = np.flatnonzero(~filled)
        lender = order[empty, filled[order[empty]].argmax(axis=1)]
        # hashed again with the bin's number: else a text of one shingle would repeat the same bits in all bins
        smallest[empty] = _mixed(smallest[lender] + empty.astype(np.uint64))
    low = (smallest & np.uint64(2**BITS - 1)).astype(np.uint8)
    return (low[::2] << 4 | low[1::2]).view(">i8").astype(np.int64)


def likeness(a: str | Column, b: str | Column) -> Column:
    """Estimated share of common shingles (0 to 1) of two fingerprints.

    The share of equal bins is corrected for those that agree by chance.
    """
    ones = F.lit(0x1111111111111111)

    def unequal(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        return F.bit_count(bits.bitwiseOR(F.shiftrightunsigned(bits, 2)).bitwiseAND(ones))

    differ = F.aggregate(F.zip_with(a, b, unequal), F.lit(0), lambda total, n: total + n)
    chance = 1 / 2**BITS
    return F.greatest(F.lit(0.0), (1 - differ / BINS - chance) / (1 - chance))


def as_hex(print_: str | Column) -> Column:
    """A fingerprint as 256 hexadecimal digits, one for each bin."""
    return F.lower(F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def add_fingerprints(docs: DataFrame, columns: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Add a fingerprint column for each text column; ``columns`` maps text columns to new names.

    A fingerprint is an array of 16 longs.  Null, empty and blank texts have
    equal fingerprints; equal texts always do.
    """

    def compute(*texts: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(t.as_py()) for t in column], pa.list_(pa.int64())) for column in texts]

    fields = [StructField(name, ArrayType(LongType())) for name in columns.values()]
    return with_computed(docs, list(columns), compute, fields, keep)


def fingerprint_neighbours(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with that of its edited text and of the next document.

    ``docs`` has the columns doc_id, text and edited_text, and says what is
    next by ``part`` and ``place``: the row with the following place in the
    same part.  Rows marked ``borrowed`` only serve as the next of others.
    """
    measured = docs.withColumns({
        "n_chars": F.length("text").cast("long"),
        "edited_sha256": F.sha2("edited_text", 256),
    })
    keep = ["doc_id", "part", "place", "borrowed", "n_chars", "edited_sha256"]
    prints = add_fingerprints(measured, {"text": "print", "edited_text": "edited_print"}, keep)
    following = F.lead("print").over(Window.partitionBy("part").orderBy("place"))
    return prints.withColumn("next_print", following).where(~F.col("borrowed")).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_hex("print").alias("fingerprint"),
        as_hex("edited_print").alias("edited_fingerprint"),
        likeness("print", "edited_print").alias("near_edited"),
        likeness("print", "next_print").alias("near_next"),
    )
