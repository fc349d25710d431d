"""Reading mixed-format date cells, month first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.text import trim_cell

# English month abbreviations, January to December
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def utc_date(moment: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86_400).cast("int"))


def _ymd(year: Column, month: Column, day: Column) -> Column:
    ok = (year >= 1) & (year <= 9999) & (month >= 1) & (month <= 12) & (day >= 1) & (day <= 31)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def with_parsed_date(df: DataFrame, source: str, target: str) -> DataFrame:
    """Add ``target``: the date that the cell ``source`` holds, in any common export style.

    Everything from the first space, or from a 'T' right after a digit, is
    dropped (times).  A
    ``yyyy-mm-dd`` prefix is read as such; ``d-MMM-yyyy`` takes an English
    month abbreviation in any case.  Otherwise the text must be three whole
    numbers a, b, c separated by '/', '-' or '.': a > 31 means year, month,
    day; else month, day, year.  Years below 100 get 2000 added.  Anything
    else, and impossible dates such as 2025-02-30, give null.

    The cell is cut and split once into intermediate columns, so each regular
    expression runs once per row and the generated code stays small when many
    columns are parsed together.
    """
    head = "_d_head"
    parts = "_d_parts"
    staged = df.withColumn(head, F.regexp_extract(trim_cell(F.col(source)), r"^(?:(?<![0-9])T|[^ T])*", 0)).withColumn(
        parts, F.split(F.col(head), "[/.-]")
    )
    p = [F.get(F.col(parts), i) for i in range(3)]
    three = F.size(parts) == 3
    digits = [x.rlike("^[0-9]+$") for x in p]
    staged = staged.select(
        *df.columns,
        F.col(head).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}").alias("_d_is_iso"),
        F.substring(F.col(head), 1, 10).alias("_d_iso"),
        F.col(head).rlike("^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$").alias("_d_is_named"),
        (three & digits[0] & digits[1] & digits[2]).alias("_d_is_triple"),
        F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.lower(p[1])).alias("_d_month"),
        *[x.try_cast("long").alias(f"_d_{n}") for x, n in zip(p, "abc")],
    )
    a, b, c = F.col("_d_a"), F.col("_d_b"), F.col("_d_c")
    year_first = a > 31
    year = F.when(year_first, a).otherwise(c)
    triple = _ymd(
        F.when(year < 100, year + 2000).otherwise(year),
        F.when(year_first, b).otherwise(a),
        F.when(year_first, c).otherwise(b),
    )
    value = (
        F.when(F.col("_d_is_iso"), F.try_to_date(F.col("_d_iso"), "yyyy-MM-dd"))
        .when(F.col("_d_is_named"), _ymd(c, F.col("_d_month"), a))
        .when(F.col("_d_is_triple"), triple)
    )
    return staged.select(*[x for x in df.columns if x != target], value.alias(target))
