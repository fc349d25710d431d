"""Number parsing and rounding as column expressions.

Uploaded files carry every value as text.  Two readings are used:

* strict: the whole trimmed cell must be a plain decimal numeral
  (``5``, ``5.0``, ``.5``, ``-3``); a blank cell reads as 0 and anything else
  (``NaN``, ``12abc``, ``1,299.00``, exponents) is invalid;
* prefix: the leading numeric part of the cell (``12abc`` is 12, ``3.9`` is
  3 when a whole number is wanted), as point-of-sale exports are read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_NUMERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
WHOLE_NUMERAL = r"^[+-]?([0-9]+(\.0*)?|\.0+)$"
NUMBER_PREFIX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_PREFIX = r"^[+-]?[0-9]+"

# the largest magnitude a decimal(10,2) column holds
DECIMAL_10_2_LIMIT = 100_000_000



def strict_decimal(cell: Column) -> Column:
    """Exact decimal value of a plain numeral cell (blank is 0); null if invalid."""
    return (
        F.when(cell == "", F.lit(0).cast("decimal(38,10)"))
        .when(cell.rlike(PLAIN_NUMERAL), _to_decimal(cell))
    )


def is_whole_numeral(cell: Column) -> Column:
    """True when the cell is blank or a whole number written plainly (5, 5.0, -3)."""
    return (cell == "") | cell.rlike(WHOLE_NUMERAL)


def strict_whole(cell: Column) -> Column:
    """Whole-number value of a cell as a long; null when not whole or out of range."""
    body = F.regexp_extract(cell, r"^([+-]?[0-9]*)", 1)
    body = F.when(body.isin("", "+", "-"), F.lit("0")).otherwise(body)
    return F.when(cell == "", F.lit(0).cast("long")).when(
        cell.rlike(WHOLE_NUMERAL), _to_long(body)
    )


def prefix_decimal(cell: Column) -> Column:
    """Leading numeric prefix of a cell as an exact decimal; null when there is none."""
    text = F.regexp_extract(cell, NUMBER_PREFIX, 0)
    return F.when(text != "", _to_decimal(text))


def prefix_integer(cell: Column) -> Column:
    """Leading whole-number prefix of a cell (``3.9`` is 3); null when there is none."""
    text = F.regexp_extract(cell, INTEGER_PREFIX, 0)
    return F.when(text != "", _to_long(text))



def money(value: Column, precision: int = 10) -> Column:
    """Round half-up to cents and cast to decimal(precision, 2)."""
    return F.round(value, 2).try_cast(f"decimal({precision},2)")



def _to_decimal(text: Column) -> Column:
    return text.try_cast("decimal(38,10)")


def _to_long(text: Column) -> Column:
    return text.try_cast("long")
