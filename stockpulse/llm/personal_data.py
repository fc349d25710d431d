"""Finding personal data and secrets in texts.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed
patterns, whose matches always count.  A semi-Markov conditional random field
adds what the patterns miss: it looks at the stretches around digits, ``@`` and
words such as ``password``, scores every candidate span as a whole (shape,
length, mix of letters and digits, the words before it) and chooses the best set
of disjoint spans.  An entity may be of any length but has a bounded number of
tokens.  The field learns from a bounded sample of the texts themselves, drawn
evenly by type and labelled by the patterns and by well-known forms of keys and
passwords.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from stockpulse.llm.batches import with_computed
from stockpulse.llm.semi_markov import Segment, SemiMarkovField

KINDS = ("email", "ip", "card", "phone")
TYPES = (*KINDS, "secret")
FIT_TEXTS = 20_000  # about so many texts are searched for examples
FIT_EXAMPLES = 120  # of each type, and as many without any
MAX_TOKENS = 14  # of an entity
AROUND = 30  # characters looked at on both sides of a trigger

_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")  # a try inside a run of digits would end as its first did
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# forms of secrets to learn from: access key ids, and long values assigned to telling names
_NAMES = "password|passwd|pwd|token|secret|api_key|apikey"
_SECRET = re.compile(rf"\b(AKIA[0-9A-Z]{{16}})\b|\b(?:{_NAMES})\s*[=:]\s*[\"']?([0-9A-Za-z_+/-]{{12,}})", re.I)
# a long run of the characters of keys is one token, so that signs inside a key don't use up an entity's tokens
_TOKEN = re.compile(r"[0-9A-Za-z_+/-]{24,}|[^\W_]+|[^\w\s]|_")
_TRIGGER = re.compile(rf"[0-9@]|\b(?:{_NAMES})\b", re.I)
_TELLING = frozenset([*_NAMES.split("|"), "key"])
_GAP = re.compile(r"\s")


def passes_luhn(digits: str) -> bool:
    """Whether a digit string has a valid Luhn check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # the pattern is tried only where an @ follows: trying it at every letter would be slow
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text, start - 1, start):
            start -= 1
        match = _EMAIL.match(text, start) if start < at else None
        if match:
            yield match.span()
            free = match.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) of the fixed patterns, in order of start, then kind as in ``KINDS``.

    Matches of a kind do not overlap, and a match that fails its check is
    dropped without another try.
    """
    found = [(*span, "email") for span in _emails(text)]
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*match.span(), "card"))
    for match in _PHONE.finditer(text):
        if 10 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            found.append((*match.span(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _at_most_255(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") <= 255


def zones(text: str) -> Iterator[list[tuple[int, int]]]:
    """Token spans of the stretches of a line around triggers.

    A stretch reaches 30 characters beyond its triggers and ends between words,
    so it never cuts a token.
    """
    start = end = -1
    for trigger in _TRIGGER.finditer(text):
        at = trigger.start()
        if at > end:
            if end >= 0:
                yield [m.span() for m in _TOKEN.finditer(text, start, end)]
            start = max(at - AROUND, text.rfind("\n", max(0, at - AROUND), at) + 1, end, 0)
            while start > max(end, 0) and not text[start - 1].isspace():
                start -= 1
        if trigger.end() + AROUND > end:
            line_end = text.find("\n", trigger.end(), trigger.end() + AROUND)
            gap = _GAP.search(text, trigger.end() + AROUND) if line_end < 0 else None
            end = max(end, line_end if line_end >= 0 else gap.start() if gap else len(text))
    if end >= 0:
        yield [m.span() for m in _TOKEN.finditer(text, start, end)]


@lru_cache(maxsize=100_000)
def _signs(shape: str) -> str:
    return "".join(sorted(set(re.sub(r"\w", "", shape))))


@lru_cache(maxsize=100_000)
def _bucket(n: int) -> int:
    return n if n < 4 else 4 + int(np.log2(n / 4) * 3)


def _token_facts(token: str) -> tuple[str, str, bool, bool]:
    """Shape, digits, whether there are letters, and whether any is not a capital; of a long token, its first 16 signs of each."""
    shape = re.sub("[^\\W\\d_]+", "a", re.sub("[0-9]+", "9", token))
    return shape[:16], re.sub("[^0-9]", "", token), "a" in shape, token != token.upper()


def candidate_segments(text: str, tokens: list[tuple[int, int]]) -> Iterator[Segment]:
    """All spans that could be an entity, in order of their start, each with features of the whole span."""
    facts = [_token_facts(text[start:end]) for start, end in tokens]
    for i, (start, _) in enumerate(tokens):
        if not (text[start].isalnum() or text[start] == "+"):
            continue
        before = text[max(0, start - 16) : start]
        words = re.findall(r"[^\W\d]+", before)
        assigned = words[-1].lower() if words and any(sign in before for sign in "=:\"'") else ""
        glued = before[-1:] if before[-1:].strip() else " "
        shape, numbers, letters, small, at = "", "", False, False, start
        for j in range(i, min(i + MAX_TOKENS, len(tokens))):
            gap = text[at : at + 1] if tokens[j][0] > at else ""
            at = end = tokens[j][1]
            shape = (shape + gap + facts[j][0])[:16]
            if len(numbers) < 64:
                numbers += facts[j][1][:64]
            letters, small = letters or facts[j][2], small or facts[j][3]
            if not text[end - 1].isalnum() or not (numbers or "@" in shape or assigned in _TELLING):
                continue
            after = text[end : end + 1]
            mixed = bool(numbers) and letters
            yield i, j + 1, (
                "span",
                ("shape", shape if len(shape) < 16 else "long"),
                ("digits", _bucket(len(numbers))),
                ("length", _bucket(end - start)),
                ("signs", _signs(shape)),
                ("mixed", mixed, j == i, _bucket(end - start)),
                ("case", mixed and not small, j == i),
                ("left", glued),
                ("right", after if after.strip() else " "),
                ("word before", assigned),
                ("letters only", assigned in _TELLING and not numbers, j == i, glued),
                ("luhn", 12 <= len(numbers) < 64 and passes_luhn(numbers)),
            )


def _labels(text: str) -> list[tuple[int, int, str]]:
    known = pattern_spans(text)
    for match in _SECRET.finditer(text):
        known.append((*match.span(1 if match[1] else 2), "secret"))
    return known


def _kind_of_line(lines: pa.Array) -> list[pa.Array]:
    """The rarest type that a line holds; types are listed from frequent to rare."""
    kinds = [max((TYPES.index(kind) for _, _, kind in _labels(line.as_py())), default=-1) for line in lines]
    return [pa.array(kinds, pa.int32())]


def fit_field(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", fit_texts: int = FIT_TEXTS,
              fit_examples: int = FIT_EXAMPLES) -> SemiMarkovField:
    """Learn the field from ``fit_examples`` lines for each type, and as many without any.

    The lines come from about ``fit_texts`` texts, chosen by a hash of the id.
    A type that these don't hold is not learned; its pattern still counts.
    """
    model = SemiMarkovField(TYPES)
    rows = docs.count()
    if not rows:
        return model
    share = min(1.0, fit_texts / rows)
    sample = docs.where(F.pmod(F.xxhash64(doc_id, F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000)
    # lines are cut into pieces before the triggers are looked for: one pattern for both would try every place many times
    pieces = F.regexp_extract_all(text, F.lit(r"[^\n]{1,120}(?!\S)"), F.lit(0))
    lines = sample.select(F.explode(pieces).alias("line")).where(F.rlike("line", F.lit(rf"[0-9@]|(?i:{_NAMES})"))).distinct()
    typed = with_computed(lines, ["line"], _kind_of_line, [StructField("kind", IntegerType())])
    drawn = typed.withColumn("place", F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("line"), "line")))
    examples = []
    for (line,) in sorted(drawn.where(F.col("place") <= fit_examples).select("line").collect()):
        known = _labels(line)
        for tokens in zones(line):
            first = {start: i for i, (start, _) in enumerate(tokens)}
            last = {end: i + 1 for i, (_, end) in enumerate(tokens)}
            truth = {(first[s], last[e], kind) for s, e, kind in known if s in first and e in last}
            examples.append((len(tokens), list(candidate_segments(line, tokens)), truth))
    model.fit(examples)
    return model


def find_spans(text: str, model: SemiMarkovField) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Pattern spans, and all spans: those and the model's where they do not overlap a pattern's."""
    base = pattern_spans(text)
    starts = [start for start, _, _ in base]
    furthest = list(accumulate((end for _, end, _ in base), max))
    added = []
    for tokens in zones(text):
        for i, j, kind in model.best(len(tokens), candidate_segments(text, tokens)):
            start, end = tokens[i][0], tokens[j - 1][1]
            earlier = bisect_left(starts, end)  # spans that start before this one ends
            if not earlier or furthest[earlier - 1] <= start:
                added.append((start, end, kind))
    return base, sorted([*base, *added], key=lambda s: (s[0], TYPES.index(s[2])))


_SPANS = ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType()), StructField("kind", StringType())]))
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def find_personal_data(docs: DataFrame, model: SemiMarkovField, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``pattern_spans`` and ``spans`` (start, end, kind; code points) of every whole text; null counts as empty."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = [find_spans(t.as_py() or "", model) for t in texts]
        names = ("start", "end", "kind")
        return [pa.array([[dict(zip(names, s)) for s in f[i]] for f in found], _ARROW_SPANS) for i in range(2)]

    return with_computed(docs, [text], compute, [StructField("pattern_spans", _SPANS), StructField("spans", _SPANS)], keep)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark, data_dir: str) -> DataFrame:
    """Personal data in every document of ``documents``: counts by kind and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_field(docs), keep=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(kind) for kind in KINDS), F.sha2(_listed("pattern_spans"), 256).alias("base_sha256"),
        _listed("spans").alias("spans"),
    )
