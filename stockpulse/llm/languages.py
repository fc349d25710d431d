"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A trigram's vector binds
(multiplies) those of its letters, rotated by their place, and a text's vector
bundles (adds) those of its trigrams.  A language's prototype is the mean
direction of its training texts; a text gets the language whose prototype has
the highest cosine with its vector.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from stockpulse.llm.batches import with_computed

DIMENSIONS = 1024
FIT_TEXTS = 2_000  # about so many training texts of each language
UNKNOWN = "und"
_CHUNK_CHARS = 1_000_000
_GRAM_BLOCK = 16_384  # trigrams whose vectors are held at a time
_SCALE = 10_000  # prototypes add whole numbers, so their sum does not depend on the order


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


@lru_cache(maxsize=100_000)
def _letter_vector(code_point: int) -> np.ndarray:
    return np.random.default_rng([code_point, 7]).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def _dense(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes and each code's number among them."""
    if codes.max(initial=0) > 20_000_000:
        return np.unique(codes, return_inverse=True)
    distinct = np.flatnonzero(np.bincount(codes))
    number = np.zeros(codes.max(initial=0) + 1, dtype=np.int64)
    number[distinct] = np.arange(len(distinct))
    return distinct, number[codes]


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Unit vector of each text; a text without letters has the zero vector.

    Letters count in lower case; everything else separates words, and the
    edges of a word are part of its trigrams.
    """
    lower = [(t or "").lower() + "\n" for t in texts]
    chars = np.frombuffer(("\n" + "".join(lower) + "\n").encode("utf-32-le"), dtype="<u4").astype(np.int64)
    chars = np.where(_is_letter()[chars], chars, 0)
    letters, codes = _dense(chars)
    middle = np.flatnonzero(chars[1:-1]) + 1
    if not len(middle):
        return np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in lower])[middle - 1]
    pairs, pair = _dense(codes[middle - 1] * len(letters) + codes[middle])
    grams, gram = _dense(pair * len(letters) + codes[middle + 1])
    table = np.stack([_letter_vector(int(c)) for c in letters])
    rotated, twice = np.roll(table, 1, axis=1), np.roll(table, 2, axis=1)
    first, second = np.divmod(pairs[grams // len(letters)], len(letters))
    vectors = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for start in range(0, len(grams), _GRAM_BLOCK):
        block = slice(start, start + _GRAM_BLOCK)
        width = len(grams[block])
        inside = (gram >= start) & (gram < start + width)
        counts = np.bincount(owner[inside] * width + gram[inside] - start, minlength=len(texts) * width)
        bound = twice[first[block]] * rotated[second[block]] * table[grams[block] % len(letters)]
        vectors += counts.reshape(len(texts), width).astype(np.float32) @ bound.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _in_chunks(texts: pa.Array) -> np.ndarray:
    """Vectors of a whole batch, computed for up to 256 texts or a million characters at a time."""
    parts, chunk, size = [], [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1] or "")
        if len(chunk) == 256 or size > _CHUNK_CHARS:
            parts.append(text_vectors(chunk))
            chunk, size = [], 0
    return np.concatenate([*parts, text_vectors(chunk)]) if chunk else np.concatenate(parts or [np.zeros((0, DIMENSIONS))])


def fit_prototypes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                   fit_texts: int = FIT_TEXTS) -> dict[str, np.ndarray]:
    """Unit prototype of every language among the rows of ``docs`` with a language.

    Uses about ``fit_texts`` texts of each language, chosen by a hash of the
    id, or all if there are fewer.
    """
    known = docs.where(F.col(lang).isNotNull())
    shares = {r[0]: min(1.0, fit_texts / r[1]) for r in known.groupBy(lang).count().toLocalIterator()}
    if not shares:
        return {}
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col(lang)]
    sample = known.where(F.pmod(F.xxhash64(doc_id, F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(list(np.rint(_in_chunks(texts) * _SCALE).astype(np.int64)), pa.list_(pa.int64()))]

    vectors = with_computed(sample, [text], compute, [StructField("vector", ArrayType(LongType()))], keep=[lang])
    sums = vectors.select(lang, F.posexplode("vector")).groupBy(lang, "pos").agg(F.sum("col")).collect()
    prototypes = {name: np.zeros(DIMENSIONS) for name in shares}
    for name, place, total in sums:
        prototypes[name][place] = total
    return {k: v / n for k, v in sorted(prototypes.items()) if (n := np.linalg.norm(v))}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text: str = "text",
                      keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (cosine with its prototype, 0 if negative).

    A null text, or one without a letter, gets ``und`` and score 0, and so does
    every text if there are no prototypes.  Of equally near languages the first
    by name wins.
    """
    names = [*prototypes, UNKNOWN]
    matrix = np.array(list(prototypes.values()), dtype=np.float32).reshape(len(prototypes), DIMENSIONS)

    def compute(texts: pa.Array) -> list[pa.Array]:
        vectors = _in_chunks(texts)
        near = np.round((vectors @ matrix.T).astype(np.float64), 6)  # equal texts agree whatever their neighbours
        near = np.column_stack([near, np.full(len(near), -2.0)])
        best = np.where(vectors.any(axis=1), near.argmax(axis=1), len(prototypes))
        scores = np.clip(near[np.arange(len(near)), best], 0, 1)
        return [pa.array([names[b] for b in best], pa.string()), pa.array(scores, pa.float64())]

    fields = [StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())]
    return with_computed(docs, [text], compute, fields, keep)


def drop_unidentified(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Keep the documents whose text has a letter, with their columns unchanged.

    Only texts that are ``und`` go.  How near a text is to the learned languages
    does not matter: one in a language without labelled documents is as good.
    """
    # without labelled documents, all texts with letters count as one unnamed language
    prototypes = fit_prototypes(docs, doc_id, text, lang) or {"": np.zeros(DIMENSIONS)}
    packed = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    found = identify_language(packed, prototypes, keep=["row"])
    return found.where(F.col("lang_pred") != UNKNOWN).select("row.*")


def held_out(doc_id: str | Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the held-out part: CRC-32 of its id as text, modulo ``parts``.

    A null id counts as an empty text.
    """
    key = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % parts == part


def language_report(spark, data_dir: str) -> DataFrame:
    """Predicted language of every document in ``documents``; a quarter of them is never learned from."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", held_out("doc_id", 4, 2))
    prototypes = fit_prototypes(docs.where(~F.col("held_out")))
    found = identify_language(docs, prototypes, keep=["doc_id", "held_out"])
    return found.withColumnRenamed("lang_score", "score")
