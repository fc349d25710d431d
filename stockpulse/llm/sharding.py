"""Dividing documents into shards of near-equal bytes by a histogram sort.

Documents are ordered by a 63-bit key: a hash of the text, so that equal texts
lie together, then a hash of the id, so that a large group of copies can still
be divided.  Splitters are found without sorting: a histogram counts the exact
bytes and rows in even steps of the key range, every step that holds a wanted
boundary is divided further, and so on until each boundary is within the
tolerance or the step is a single key.  Then the documents are exchanged once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField

from stockpulse.llm.batches import with_computed
from stockpulse.session import shared_work_dir

SHARDS = 40
TOLERANCE = 0.001  # of a piece's bytes
PIECE_BYTES = 256 * 1024 * 1024
ROW_BYTES = 16
_KEY_BITS = 63
_TEXT_BITS = 40
_HISTOGRAM_BITS = 17  # a histogram has at most 2 ** 17 steps, or twice the open boundaries


@dataclass
class Splitters:
    """Piece ``i`` holds the keys from ``keys[i - 1]`` on, up to ``keys[i]``; ``rows[i]`` rows lie before it."""

    keys: list[int]
    rows: list[int]


def shard_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """63-bit order key; documents with equal texts share its upper 40 bits."""
    low = _KEY_BITS - _TEXT_BITS
    upper = F.shiftleft(F.shiftrightunsigned(F.xxhash64(text), 64 - _TEXT_BITS), low)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("shard")), 64 - low))


def find_splitters(sizes: DataFrame, pieces: int, tolerance: float = TOLERANCE) -> Splitters:
    """Splitters that divide the bytes of ``sizes`` (key, size) into ``pieces`` near-equal parts.

    Each round is one aggregation.  The more boundaries are still open, the
    fewer steps each gets, so the driver never holds more than 131,072 steps
    or two for every boundary.  Rows with the same key stay together, so only a key that alone
    holds more than the tolerance can make a piece uneven.
    """
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    wanted = [total * i / pieces for i in range(1, pieces)]
    found: dict[int, tuple[int, int]] = {}
    # ranges of keys (as key >> shift) that hold open boundaries, with the bytes and rows before them
    shift = _KEY_BITS
    ranges = {0: (0, 0)}
    open_ = {0: list(range(len(wanted)))}
    while any(open_.values()):
        finer = max(0, shift - max(1, _HISTOGRAM_BITS - (len(open_) - 1).bit_length()))
        inside = sizes if shift == _KEY_BITS else sizes.where(_shifted(shift).isin(list(open_)))
        steps = inside.groupBy(_shifted(finer).alias("step")).agg(F.sum("size"), F.count("*"))
        by_range: dict[int, list[tuple[int, int, int]]] = {}
        for step, size, rows in sorted(tuple(r) for r in steps.collect()):
            by_range.setdefault(step >> (shift - finer), []).append((step, size, rows))
        next_ranges, next_open = {}, {}
        for at, boundaries in open_.items():
            size_before, rows_before = ranges[at]
            todo = list(boundaries)
            for step, size, rows in by_range.get(at, []):
                while todo and wanted[todo[0]] <= size_before + size:
                    goal = wanted[todo[0]]
                    near_start, near_end = goal - size_before, size_before + size - goal
                    if min(near_start, near_end) <= tolerance * total / pieces or finer == 0:
                        after = near_end < near_start
                        found[todo[0]] = ((step + after) << finer, rows_before + rows * after)
                    else:
                        next_ranges[step] = (size_before, rows_before)
                        next_open.setdefault(step, []).append(todo[0])
                    todo.pop(0)
                size_before, rows_before = size_before + size, rows_before + rows
        shift, ranges, open_ = finer, next_ranges, next_open
    splits = [found[i] for i in range(len(wanted)) if i in found]
    return Splitters([k for k, _ in splits], [0, *(r for _, r in splits)])


def _shifted(bits: int) -> Column:
    # a shift by 63 or more would wrap around
    return F.lit(0).cast("long") if bits >= _KEY_BITS else F.shiftrightunsigned("key", bits)


def shard_documents(docs: DataFrame, shards: int = SHARDS, doc_id: str = "doc_id", text: str = "text",
                    tolerance: float = TOLERANCE, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place in the shard, from 0) to every document.

    A document weighs the UTF-8 bytes of its text plus 16; a null text has no
    bytes.  Shards larger than ``piece_bytes`` are exchanged in several pieces,
    so no task holds a whole shard of a large corpus.  An empty table gives an
    empty result, and shards can be empty if there are fewer keys than shards.
    """
    shared_work_dir(docs.sparkSession)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    key = shard_key(doc_id, text)
    sizes = docs.select(key.alias("key"), size.alias("size")).checkpoint()
    total = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    per_shard = max(1, -(-total // (shards * piece_bytes)))
    splits = find_splitters(sizes, shards * per_shard, tolerance)
    keys = np.array(splits.keys, dtype=np.int64)

    # rows of the same shard that lie before each piece
    starts = np.array([rows - splits.rows[i - i % per_shard] for i, rows in enumerate(splits.rows)], dtype=np.int64)

    def compute(found: pa.Array) -> list[pa.Array]:
        piece = np.searchsorted(keys, found.to_numpy(), side="right")
        return [pa.array(piece, pa.int32()), pa.array(starts[piece], pa.int64())]

    packed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    placed = with_computed(
        packed, ["key"], compute, [StructField("piece", IntegerType()), StructField("before", LongType())]
    )
    slot = F.col("before") + F.row_number().over(Window.partitionBy("piece").orderBy("key")) - 1
    added = {"shard": F.floor(F.col("piece") / per_shard).cast("int"), "slot": slot}
    others = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() not in added]
    return placed.select(*others, *(c.alias(name) for name, c in added.items()))


def sharding_report(spark, data_dir: str) -> DataFrame:
    """Shard and slot of every document in ``documents``, with its size and checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    measured = docs.withColumns(
        {"size": F.octet_length(text).cast("long") + ROW_BYTES, "text_crc32": F.crc32(text.cast("binary"))}
    )
    return shard_documents(measured).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
