"""Text quality by the vote of the nearest labelled texts.

A text is described by the trigrams of its character shapes (small letters,
capitals, digits, and every other sign as itself), weighted by rarity and
reduced to a few latent dimensions by a singular value decomposition of the
labelled texts.  Every document is compared with all labelled vectors, block by
block, and the most similar ones vote for their label, each by its similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField

from stockpulse.llm.batches import with_computed
from stockpulse.llm.languages import held_out

FIT_TEXTS = 3_000  # about so many labelled texts of each label
DIMENSIONS = 32
NEIGHBOURS = 25
THRESHOLD = 0.3
_BLOCK = 512
# shapes of bytes: 0 small letter, 1 capital, 2 digit, 3 part of a non-ASCII character, 4 space, 5 line break, then other signs
_SHAPE = np.full(256, 3, dtype=np.int64)
_SHAPE[:128] = 6 + np.arange(128) % 32
_SHAPE[97:123], _SHAPE[65:91], _SHAPE[48:58], _SHAPE[32], _SHAPE[10] = 0, 1, 2, 4, 5
_SHAPES = 38
TERMS = _SHAPES**3


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The terms of a text and how often each occurs; its edges count as line breaks."""
    shapes = _SHAPE[np.frombuffer(f"\n{text or ''}\n\n".encode(), dtype=np.uint8)]
    codes = (shapes[:-2] * _SHAPES + shapes[1:-1]) * _SHAPES + shapes[2:]
    counts = np.bincount(codes)
    terms = np.flatnonzero(counts)
    return terms, counts[terms]


@dataclass
class Neighbourhood:
    """Labelled vectors and how to place a text among them."""

    projection: np.ndarray  # terms x dimensions, rarity included
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Unit vector of each text, given its terms and counts."""
        placed = np.zeros((len(texts), self.projection.shape[1]), dtype=np.float32)
        for row, (terms, counts) in zip(placed, texts):
            row[:] = _damped(counts) @ self.projection[terms]
        return placed / np.maximum(np.linalg.norm(placed, axis=1, keepdims=True), 1e-9)

    def vote(self, placed: np.ndarray) -> np.ndarray:
        """Share of the label 1 among each text's nearest neighbours, weighted by similarity."""
        cosines = placed @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        near = np.argpartition(cosines, -k, axis=1)[:, -k:]
        weights = np.clip(np.take_along_axis(cosines, near, axis=1), 0.01, 1).astype(np.float64) ** 8
        return (weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1)


def _damped(counts: np.ndarray) -> np.ndarray:
    weights = np.log1p(counts).astype(np.float32)
    return weights / np.linalg.norm(weights)


def fit_neighbourhood(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      label: str = "quality", fit_texts: int = FIT_TEXTS) -> Neighbourhood | None:
    """Latent dimensions and vectors of about ``fit_texts`` texts of each label, chosen by a hash of the id.

    ``labels`` has the columns ``doc_id`` and ``label``; of several labels for
    one id the smallest counts.  The ids are chosen before the texts are read,
    so only their short list is sent to the documents.  Returns None if no
    document has a label.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(doc_id).agg(F.min(label).alias(label))
    shares = {r[0]: min(1.0, fit_texts / r[1]) for r in known.groupBy(label).count().collect()}
    share = F.when(F.col(label) == 1, F.lit(shares.get(1, 0.0))).otherwise(F.lit(shares.get(0, 0.0)))
    chosen = known.where(F.pmod(F.xxhash64(doc_id, F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000)
    # an id that very many rows share gives one text, the first in order
    sample = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).groupBy(doc_id, label).agg(F.min(text).alias(text))

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [term_counts(t.as_py()) for t in texts]
        return [pa.array([x[i] for x in found], pa.list_(pa.int32())) for i in range(2)]

    fields = [StructField("terms", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))]
    rows = with_computed(sample, [text], compute, fields, keep=[doc_id, label]).collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r[0] is None, r[0], r[1], r[2], r[3]))
    texts = [(np.array(r["terms"]), np.array(r["counts"])) for r in rows]
    in_texts = np.bincount(np.concatenate([terms for terms, _ in texts]), minlength=TERMS)
    seen = np.flatnonzero(in_texts)
    rarity = np.log((1 + len(texts)) / (1 + in_texts[seen])) + 1
    # the latent dimensions are the leading eigenvectors of the terms' covariance, found by repeated projection
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(seen), min(DIMENSIONS, len(seen)))))[0]
    column = np.zeros(TERMS, dtype=np.int64)
    column[seen] = np.arange(len(seen))
    sparse = [(column[terms], _damped(counts) * rarity[column[terms]]) for terms, counts in texts]
    for _ in range(6):
        image = np.zeros_like(basis)
        for terms, weights in sparse:
            image[terms] += np.outer(weights, weights @ basis[terms])
        basis = np.linalg.qr(image)[0]
    projection = np.zeros((TERMS, basis.shape[1]), dtype=np.float32)
    projection[seen] = basis * rarity[:, None]
    model = Neighbourhood(projection, projection[:0], np.array([r[1] for r in rows], dtype=np.float64))
    model.vectors = model.place(texts)
    return model


def score_quality(docs: DataFrame, model: Neighbourhood | None, text: str = "text", name: str = "score",
                  keep: list[str] | None = None) -> DataFrame:
    """Add the quality score (0 to 1) of every text; null counts as empty.  Without a model all score 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of fitted texts

    def compute(texts: pa.Array) -> list[pa.Array]:
        if shared.value is None:
            return [pa.array(np.full(len(texts), 0.5))]
        scores = [np.zeros(0)]
        for start in range(0, len(texts), _BLOCK):
            block = [term_counts(t.as_py()) for t in texts.slice(start, _BLOCK)]
            scores.append(shared.value.vote(shared.value.place(block)))
        return [pa.array(np.round(np.concatenate(scores), 6), pa.float64())]

    return with_computed(docs, [text], compute, [StructField(name, DoubleType())], keep)


def quality_report(spark, data_dir: str) -> DataFrame:
    """Quality score of every document in ``documents``; a fifth of the labels is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", held_out("doc_id", 5, 0))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    model = fit_neighbourhood(docs, labels.where(~held_out("doc_id", 5, 0)))
    scored = score_quality(docs, model, keep=["doc_id", "held_out"])
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
