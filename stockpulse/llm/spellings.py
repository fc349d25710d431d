"""Grouping the spelling variants of a corpus by permuterm rotations.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  A word marked with a terminator has one rotation for each
place.  Rotations of words that differ only in their last character share the
prefix before it, and that prefix is the whole rotation of the word without the
character.  So after sorting the rotations by prefix, near words lie together.
A group holds at most one word for each letter, and every member takes from it
a count and its most frequent neighbour; pairs are never listed.

Words are numbered by falling frequency first.  The rotations carry only that
number, which also decides which neighbour is the most frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.ordering import with_position
from stockpulse.session import shared_work_dir

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASHED_FROM = 48


def word_counts(docs: DataFrame, text: str = "text", least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """Columns word and n: runs of letters, with A-Z in lower case, that are long and frequent enough."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{least_chars},}}"), F.lit(0))
    # written forms are counted first, so that few words are left to put in lower case
    written = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    lowered = F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")
    return written.groupBy(lowered).agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _rotations(words: DataFrame) -> DataFrame:
    """Rows (prefix, number, skips, opens): rotations with and without their last character.

    ``skips`` marks prefixes that leave out a character, and ``opens`` those
    whose character differs from the one before it.  Leaving out any of several
    equal characters in a row gives the same word, so only the first one counts
    for insertions and deletions.
    """
    at = F.col("at")
    placed = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length("word"))))
    both = placed.withColumn("skips", F.explode(F.when(at < F.length("word"), F.array(F.lit(True), F.lit(False)))
                                                .otherwise(F.array(F.lit(False)))))
    head = F.substring("word", F.lit(1), at)
    tail = F.substring("word", at + 1 + F.col("skips").cast("int"), F.length("word"))
    # rotations of a long word would take space by the square of its length: hashes of both parts stand for them
    hashed = F.concat_ws("$", F.hex(F.xxhash64(tail)), F.hex(F.xxhash64(head)), at)
    length = F.length("word") - F.col("skips").cast("int")
    return both.select(
        F.when(length < HASHED_FROM, F.concat(tail, F.lit("$"), head)).otherwise(hashed).alias("prefix"),
        "number",
        "skips",
        (F.col("skips") & ((at == 0) | (F.substring("word", at, F.lit(1)) != F.substring("word", at + 1, F.lit(1))))).alias("opens"),
    )


def _neighbours(words: DataFrame) -> DataFrame:
    """Columns number, n_near and form: how many near words there are, and the number of the most frequent."""
    together = Window.partitionBy("prefix")
    met = _rotations(words).repartition("prefix").withColumn("size", F.count("*").over(together)).where("size > 1")
    number = F.col("number")
    alike = Window.partitionBy("prefix", "skips").orderBy("number")
    scanned = met.withColumns({
        "first": F.first("number").over(alike),
        "next": F.lead("number").over(alike),
    }).withColumns({
        "replaced": F.count_if("skips").over(together) - 1,
        "longer": F.count_if("opens").over(together),
        "best_longer": F.min(F.when(F.col("opens"), number)).over(together),
        "shorter": F.min(F.when(~F.col("skips"), number)).over(together),
    })
    shorter = F.when(F.col("opens"), F.col("shorter"))
    other = F.when(F.col("first") == number, F.col("next")).otherwise(F.col("first"))
    near = F.when(F.col("skips"), F.col("replaced") + shorter.isNotNull().cast("long")).otherwise(F.col("longer"))
    best = F.when(F.col("skips"), F.least(other, shorter)).otherwise(F.col("best_longer"))
    return scanned.groupBy("number").agg(F.sum(near).alias("n_near"), F.min(best).alias("form")).where("n_near > 0")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow (number, form) to the end, in steps that double; forms grow in frequency, so there are no circles."""
    steps = forms.select("number", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while not steps.where("moved").isEmpty():
        further = steps.select(F.col("number").alias("root"), F.col("root").alias("further"))
        steps = steps.join(further, "root", "left").select(
            "number", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")
        ).checkpoint()
    return steps.select("number", "root")


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for the distinct words of ``counts`` (word, n).

    ``n_near`` counts the near words.  ``form`` is the most frequent of them (of
    equals, the first in code-point order), if it occurs at least ``times``
    times as often as the word.  ``root`` is the last form reached from form to
    form, or the word itself.  Words may be of any length.  An empty table
    gives an empty result.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    shared_work_dir(counts.sparkSession)
    words = with_position(counts.select("word", "n"), [F.desc("n"), F.col("word")], "number", "long").checkpoint()
    near = _neighbours(words).checkpoint()
    named = words.select(F.col("number").alias("form"), F.col("word").alias("form_word"), F.col("n").alias("form_n"))
    known = words.join(near, "number", "left").join(named, "form", "left").withColumn(
        "has_form", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))
    ).checkpoint()
    roots = _last_forms(known.where("has_form").select("number", "form")).join(
        words.select(F.col("number").alias("root"), F.col("word").alias("root_word")), "root"
    )
    return known.join(roots.select("number", "root_word"), "number", "left").select(
        "word",
        F.when(F.col("has_form"), F.col("form_word")).alias("form"),
        F.coalesce("root_word", "word").alias("root"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(F.col("has_form"), F.col("form_n")).alias("form_n"),
    )
