"""Word rules and Arrow plumbing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LETTERS_DIGITS = bytes(c if 48 <= c <= 57 or c >= 97 and c not in range(123, 128) else 32 for c in _LOWER)


def space_words(text: str | None) -> list[bytes]:
    """Lower-case A-Z and split at ASCII white space; a null text has no words."""
    return (text or "").encode().translate(_LOWER).split()


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case A-Z and keep runs of ASCII letters, digits and all non-ASCII characters."""
    return (text or "").encode().translate(_LETTERS_DIGITS).split()


def with_computed(
    df: DataFrame,
    inputs: Sequence[str],
    compute: Callable[..., Sequence[pa.Array]],
    fields: Sequence[StructField],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns that ``compute`` makes, batch by batch, from the Arrow columns ``inputs``.

    ``keep`` names the input columns to return, all by default.  A new column
    replaces an input column of the same name.
    """
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    read = list(dict.fromkeys([*kept, *inputs]))
    names = [*kept, *(f.name for f in fields)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = compute(*(batch.column(read.index(c)) for c in inputs))
            yield pa.RecordBatch.from_arrays([*(batch.column(read.index(c)) for c in kept), *made], names=names)

    schema = StructType([*(df.schema[c] for c in kept), *fields])
    return df.select(*(F.col(f"`{c}`") for c in read)).mapInArrow(run, schema)
