"""Text helpers: trimming, header names, slugs and money wording."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# white space as removed by JavaScript-style trim: ASCII spaces and controls,
# no-break space, the Unicode space separators, line/paragraph separators and BOM
_WS = "\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF"
_EDGE_WS = f"^[{_WS}]+|[{_WS}]+$"
_WS_RUN = f"[{_WS}]+"


def trim_cell(cell: Column) -> Column:
    """Strip leading and trailing white space of every kind; null stays null."""
    return F.regexp_replace(cell, _EDGE_WS, "")



def header_name(cell: Column) -> Column:
    """Normalise a header cell: trimmed, lower-cased, white-space runs as '_'."""
    return F.regexp_replace(F.lower(trim_cell(cell)), _WS_RUN, "_")


def slug(cell: Column) -> Column:
    """Lower-case, white-space runs to '-', then keep only a-z, 0-9 and '-'."""
    dashed = F.regexp_replace(F.lower(trim_cell(cell)), _WS_RUN, "-")
    return F.regexp_replace(dashed, "[^a-z0-9-]", "")


def short_money(amount: Column) -> Column:
    """Compact rupee wording: lakhs from 1,00,000, thousands from 1,000, else whole rupees."""
    value = amount.cast("double")
    return (
        F.when(value >= 100_000, F.format_string("₹%.1f lakh", F.round(value / 100_000, 1)))
        .when(value >= 1_000, F.format_string("₹%.1fk", F.round(value / 1_000, 1)))
        .otherwise(F.format_string("₹%d", F.round(value, 0).cast("long")))
    )
