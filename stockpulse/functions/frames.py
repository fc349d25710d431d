"""Combining one-row results without joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """Merge frames of at most one row, with disjoint columns, into one row.

    The frames are stacked with the missing columns as null and collapsed by
    taking each column's non-null value; no join is needed.  Columns of an
    empty frame come out null.
    """
    columns = [c for f in frames for c in f.columns]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it has at most ``max_rows`` rows.

    Otherwise the join stays a shuffled join, where adaptive execution splits
    skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def spread_rows(df: DataFrame, keys: list[str], rows_per_task: int = 250_000) -> DataFrame:
    """Deal out a stored table by ``keys`` if its files would give tasks many more than ``rows_per_task`` rows.

    Reading divides files by their size, and well compressed rows need many
    times that in memory once they are sorted.  A table that all cores can
    share in small enough parts stays as it is.
    """
    parts = -(-df.count() // rows_per_task)
    return df if parts <= df.sparkSession.sparkContext.defaultParallelism else df.repartition(parts, *keys)
