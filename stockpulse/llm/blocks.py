"""Comparing the members of groups of any size, without emitting their pairs.

A group too large for one task is cut into blocks, and every two blocks meet in
a task of their own.  Tasks return only links that join separate parts of a
group (a spanning forest), so results grow with the members and not with the
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.frames import broadcast_if_small


def spread_in_blocks(rows: DataFrame, group: str, member: str, weight: Column, limit: int,
                     counted: DataFrame | None = None) -> DataFrame:
    """Rows of groups with two or more rows, sorted by a new column ``block`` within partitions.

    Every two members of a group share at least one ``block``, whose rows lie
    together and weigh about twice ``limit`` at most.  Members of groups with
    more than one block are repeated once for each other block.  ``counted`` may
    give the groups and weights of the same rows if that is cheaper to read.
    """
    sizes = (
        (counted or rows).groupBy(group)
        .agg(F.count("*").alias("_n"), F.ceil(F.sum(weight) / limit).alias("_blocks"))
        .where("_n > 1")
        .drop("_n")
        .checkpoint()
    )
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), lambda j: j != own)
    meetings = F.transform(others, lambda j: F.xxhash64(group, F.least(own, j), F.greatest(own, j)))
    return (
        rows.join(broadcast_if_small(sizes, 300_000), group)
        .withColumn("block", F.explode(F.when(F.col("_blocks") > 1, meetings).otherwise(F.array(F.xxhash64(group)))))
        .drop("_blocks")
        .repartition("block")
        .sortWithinPartitions("block")
    )


def whole_blocks(batches: Iterator[pa.RecordBatch], least_rows: int = 1) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that hold complete blocks and at least ``least_rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        ends = np.flatnonzero(np.diff(blocks)) + 1
        if held and len(blocks) and held[-1].column("block")[-1].as_py() != blocks[0]:
            ends = np.insert(ends, 0, 0)
        start = 0
        for end in ends.tolist():
            if sum(b.num_rows for b in held) + end - start >= least_rows:
                yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
                held, start = [], end
        if start < len(blocks):
            held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


class Forest:
    """Keeps of many links only those that join parts not yet connected."""

    def __init__(self, size: int) -> None:
        self.part = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Offer the links (a[i], b[i]) between places 0 to size - 1."""
        new = np.flatnonzero(self.part[a] != self.part[b])
        if not len(new):
            return
        above: dict[int, int] = {}

        def top(part: int) -> int:
            while part in above:
                part = above[part]
            return part

        for i, j in zip(a[new].tolist(), b[new].tolist()):
            p, q = top(int(self.part[i])), top(int(self.part[j]))
            if p != q:
                above[max(p, q)] = min(p, q)
                self.links.append((i, j))
        renamed = np.arange(len(self.part))
        for part in above:
            renamed[part] = top(part)
        self.part = renamed[self.part]

    def rows(self, names: np.ndarray) -> pa.RecordBatch:
        """The links kept, as columns a and b of ``names``."""
        places = np.array(self.links, dtype=np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(names[places[:, 0]]), pa.array(names[places[:, 1]])], names=["a", "b"])
