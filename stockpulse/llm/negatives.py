"""Mining hard negatives: vectors of another label nearly as close to an anchor as its positives.

Anchors are searched against all vectors in two passes, the first for
positives and the second for negatives in a window below each positive's score
(see ``threshold_search``).  Anchors are cut into blocks that fit one task, and
the vectors into parts that each meet every block of anchors.  A part is
streamed, so thresholds rise with what its task has found so far.  The number
of parts grows with the root of the table, which balances the copies of anchors
against the work of a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.threshold_search import WindowSearch
from stockpulse.session import shared_work_dir

ANCHORS_A_BLOCK = 20_000


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Turn ``vector`` into whole numbers, floor(scale * x); drop rows with nulls or numbers that are not finite."""
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vectors.where("label is not null and vector is not null").where(finite).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(scale * x.cast("double")))
    )


def _matrix(column: pa.Array, fill: float = 0.0) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.full((len(lengths), max(1, lengths.max(initial=0))), fill)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _same_width(a: np.ndarray, width: int) -> np.ndarray:
    return np.pad(a, ((0, 0), (0, max(0, width - a.shape[1]))))


def _search(same_label: bool, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, heads, search = None, [], None

        def started() -> WindowSearch | None:
            if not heads:
                return None
            anchors = pa.Table.from_batches(heads).combine_chunks()
            ids, labels = (anchors.column(c).to_numpy() for c in ("vec_id", "label"))
            filled = {"vector": 0.0, "low": np.inf, "high": -np.inf}  # a missing window takes nothing in
            vectors, low, high = (_matrix(anchors.column(c).chunk(0), fill) for c, fill in filled.items())
            return WindowSearch(ids, labels, vectors, low, high, same_label, k)

        def found() -> pa.RecordBatch:
            who, window, product, ids = search.best
            return pa.RecordBatch.from_arrays(
                [pa.array(search.ids[who]), pa.array(window, pa.int32()), pa.array(ids), pa.array(product.astype(np.int64))],
                names=["anchor_id", "window", "vec_id", "score"],
            )

        for batch in batches:
            cells = batch.column("cell").to_numpy()
            is_row = batch.column("is_row").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(cells) != 0) | (np.diff(is_row.astype(int)) != 0)) + 1
            for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(cells)]):
                if start == end:
                    continue
                piece = batch.slice(start, end - start)
                if cells[start] != cell:
                    if search is not None:
                        yield found()
                    cell, heads, search = cells[start], [], None
                if not is_row[start]:
                    heads.append(piece)
                    continue
                search = search or started()
                if search is None:
                    continue
                rows = _matrix(piece.column("vector"))
                width = max(rows.shape[1], search.vectors.shape[1])
                search.vectors = _same_width(search.vectors, width)
                search.add(piece.column("vec_id").to_numpy(), piece.column("label").to_numpy(), _same_width(rows, width))
        if search is not None:
            yield found()

    return run


def _best_in_windows(anchors: DataFrame, vectors: DataFrame, blocks: int, parts: int, same_label: bool, k: int) -> DataFrame:
    """(anchor_id, window, vec_id, score, rank): the best ``k`` vectors of every window."""
    block, part = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts))
    columns = ["vec_id", "label", "vector", "low", "high"]
    heads = anchors.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).select(
        (block * parts + F.col("part")).alias("cell"), F.lit(False).alias("is_row"), *columns
    )
    none = F.array().cast("array<double>")
    rows = vectors.withColumns({"low": none, "high": none, "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}).select(
        (F.col("block") * parts + part).alias("cell"), F.lit(True).alias("is_row"), *columns
    )
    met = heads.union(rows).repartition("cell").sortWithinPartitions("cell", "is_row")
    found = met.mapInArrow(_search(same_label, k), "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        percent: int = 80) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label and ``vector``, an array of whole numbers (see
    ``whole_vectors``); scores are inner products.  An anchor's positives are
    the other rows of its label with the highest scores.  The negatives of a
    positive are the highest-scoring rows of other labels from ``percent`` of
    its score up to the whole of it.  Ties go to the smaller id.

    Rows without an id or label take no part.  Of rows with the same id, that
    with the smallest label and vector counts.  Shorter vectors are filled up
    with zeros.  A positive with a negative score has no window.  An empty
    table, or one without anchors, gives an empty result.
    """
    shared_work_dir(vectors.sparkSession)
    named = vectors.where("vec_id is not null and label is not null and vector is not null")
    once = named.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector"))).alias("v")
    )
    rows = once.select("vec_id", "v.*").checkpoint()
    anchors = rows.where(is_anchor)
    blocks = max(1, math.ceil(anchors.count() / ANCHORS_A_BLOCK))
    parts = max(1, math.ceil(math.sqrt(rows.count() / 1000)))

    anywhere = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    near = _best_in_windows(anywhere, rows, blocks, parts, True, positives).groupBy("anchor_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), "score"))).alias("positives")
    ).checkpoint()
    windows = anchors.join(near.withColumnRenamed("anchor_id", "vec_id"), "vec_id").withColumns({
        "low": F.transform("positives", lambda p: F.ceil(percent * p["score"] / 100).cast("double")),
        "high": F.transform("positives", lambda p: p["score"].cast("double")),
    })
    hard = _best_in_windows(windows, rows, blocks, parts, False, negatives)
    positive = F.element_at("positives", F.col("window") + 1)
    return hard.join(near, "anchor_id").select(
        "anchor_id",
        positive["positive_id"].alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
