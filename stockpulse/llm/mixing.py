"""Mixing sources to target weights by systematic sampling.

A source's target says how many copies of each of its documents the mix
expects, for example 0.4 or 1.7.  The running sum of these expected copies,
plus one random offset per source, crosses a whole number once for each copy to
emit.  Documents are taken in order of size, so short and long ones are drawn
evenly.  What the few longest documents of a source give too much or too little
changes the expected copies of the others, so that the words taken come close
to the target in small sources too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_COPIES = 2
SEED = 20_240
_PARTS = 16  # of each size class, so that equal documents of one source are ranked by several tasks
_DOCS_PER_PART = 500_000  # one more part for so many documents
_OFFSET_STEPS = 1 << 20
_LONG_PART = 32  # a document is long if it holds more than this part of its source's words


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_copies: float = MAX_COPIES) -> DataFrame:
    """Add ``target`` to rows (no_source, source_key, source_size).

    Sources ordered by code point, null last, take the ``weights`` in turn and
    divide ``share`` times all sizes by weight.  A target stops at
    ``max_copies`` times its source's size, and what is left over is divided
    among the others by weight again.  So there is one level: a target is its
    weight times the level, or its limit if that is lower.  Sources are few
    next to documents; only their sums are ordered here.
    """
    place = F.row_number().over(Window.orderBy("no_source", "source_key")) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(max_copies))
    fills = Window.orderBy(F.col("most") / F.col("weight"), "no_source", "source_key")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    rest = fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * float(share)
    levels = limits.withColumn(
        "level", (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    )
    # the level of the first source, by how soon it is full, that does not reach its limit
    open_ = F.when(F.col("level") * F.col("weight") < F.col("most"), F.struct(F.col("most") / F.col("weight"), "level"))
    final = F.min(open_).over(everything)["level"]
    return levels.withColumn(
        "target", F.coalesce(F.least("most", final * F.col("weight")), F.col("most"))
    ).select("no_source", "source_key", "source_size", "target")


def _size_class(size: Column) -> Column:
    return F.floor(F.log2(size + 1) * 8).cast("int")


def _crossed(start: Column, docs: Column) -> Column:
    """Copies that ``docs`` documents after the first ``start`` of their source get."""
    return F.floor((start + docs) * F.col("rate") + F.col("offset")) - F.floor(start * F.col("rate") + F.col("offset"))


def _evened_rate(max_copies: float) -> Column:
    """Expected copies for each part of a source, so that short documents make up for the long ones.

    Long documents keep the source's rate.  A part's documents have nearly
    equal sizes, so its copies tell how many words it gives.
    """
    source = Window.partitionBy("no_source", "source_key")
    is_long = F.col("size_class") > _size_class(F.col("source_size") / _LONG_PART)
    given = _crossed(F.col("start"), F.col("docs")) * F.col("words") / F.col("docs")
    left = F.col("target") - F.sum(F.when(is_long, given).otherwise(0.0)).over(source)
    short_words = F.sum(F.when(is_long, 0).otherwise(F.col("words"))).over(source)
    evened = F.least(F.greatest(F.try_divide(left, short_words), F.lit(0.0)), F.lit(float(max_copies)))
    return F.when(is_long, F.col("rate")).otherwise(F.coalesce(evened, F.col("rate")))


def plan_copies(docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE, max_copies: float = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """Return (row, size, source_size, target, copies) for every document; ``row`` holds its columns.

    The choice depends only on the rows and the ``seed``.  Documents of size 0
    are drawn like others of their source; a source without any words has
    target 0 and gives nothing.  Repeated rows are separate documents.
    """
    packed = docs.select(
        F.struct("*").alias("row"),
        size.alias("size"),
        F.col(source).isNull().alias("no_source"),
        F.coalesce(source, F.lit("")).alias("source_key"),
        F.xxhash64(doc_id, F.lit(seed)).alias("draw"),
    )
    packed = packed.withColumn("size_class", _size_class(F.col("size")))
    parts_of_class = _PARTS + docs.count() // _DOCS_PER_PART
    packed = packed.withColumn("salt", F.pmod("draw", F.lit(parts_of_class)).cast("int"))
    part = ["no_source", "source_key", "size_class", "salt"]

    parts = packed.groupBy(*part).agg(F.count("*").alias("docs"), F.sum("size").alias("words"))
    sizes = parts.groupBy("no_source", "source_key").agg(
        F.sum("words").alias("source_size"), F.sum("docs").alias("source_docs")
    )
    targets = source_targets(sizes, weights, share, max_copies).withColumnsRenamed(
        {"no_source": "target_no_source", "source_key": "target_source_key"}
    )
    ahead = Window.partitionBy("no_source", "source_key").orderBy("size_class", "salt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = parts.withColumn("start", F.coalesce(F.sum("docs").over(ahead), F.lit(0))).join(
        targets,
        (F.col("no_source") == F.col("target_no_source")) & (F.col("source_key") == F.col("target_source_key")),
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("no_source", "source_key", F.lit(seed)), F.lit(_OFFSET_STEPS)) / _OFFSET_STEPS
    starts = starts.withColumns({"rate": rate, "offset": offset})
    starts = starts.select(*part, "start", "source_size", "target", _evened_rate(max_copies).alias("rate"), "offset")

    rank = F.row_number().over(Window.partitionBy(*part).orderBy("size", "draw"))
    ranked = packed.withColumn("rank", rank).join(starts, part)
    copies = _crossed(F.col("start") + F.col("rank") - 1, F.lit(1))
    return ranked.select("row", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source", **options) -> DataFrame:
    """The mix itself: every document as often as it was drawn, with its columns unchanged."""
    plan = plan_copies(docs, word_count(text), doc_id, source, **options)
    times = F.sequence(F.lit(1), F.col("copies").cast("int"))
    return plan.where("copies > 0").select("row", F.explode(times)).select("row.*")


def mixing_report(spark, data_dir: str) -> DataFrame:
    """How many words of each document in ``documents`` the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count("text").alias("words"))
    plan = plan_copies(sized, F.col("words"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
