"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import shared_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every linked node except the roots themselves.

    ``links`` holds pairs of long node ids in its first two columns; a root is
    the smallest id of its component.  Large-star and small-star steps
    alternate until the links form stars around the roots, in a number of
    rounds that grows with the logarithm of the component size.  Each round is
    checkpointed to shared storage.
    """
    shared_work_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root").distinct()
    edges = edges.checkpoint()
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.col("root") % 1_000_003)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    # every node hands its larger neighbours to its smallest neighbour
    both = edges.union(edges.select("root", "node")).toDF("at", "to")
    least = both.groupBy("at").agg(F.min("to").alias("least"))
    return both.where("to > at").join(least, "at").select(
        F.col("to").alias("node"), F.least("at", "least").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    # every node hands its smaller neighbours, and itself, to the smallest of them
    least = edges.groupBy("node").agg(F.min("root").alias("least"))
    moved = edges.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least).distinct()
