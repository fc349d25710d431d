"""Splitting point-of-sale exports (combined uploads) into products, sales and stock.

A combined upload is one CSV in a foreign layout.  Its header alone decides
the layout; each field is then found by the first alias present in the
normalised header.  Lines are read by position from the ``fields`` array, so
short or long rows simply yield null cells.  Numbers are read by their
leading numeric prefix (``12abc`` is 12; ``3.9`` is 3 as a quantity).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.dates import with_parsed_date
from stockpulse.functions.frames import broadcast_if_small
from stockpulse.functions.numeric import money, prefix_decimal, prefix_integer
from stockpulse.functions.ordering import running_count_within
from stockpulse.functions.text import header_name, slug, trim_cell

# Layouts in detection order.  Each field lists its header aliases in order of preference.
LAYOUTS: dict[str, dict[str, dict[str, list[str]]]] = {
    "supermarket": {
        "required": {
            "line": ["product_line", "productline"],
            "price": ["unit_price", "unitprice"],
            "qty": ["quantity", "qty"],
            "date": ["date", "sale_date", "saledate"],
        },
        "optional": {
            "total": ["total", "total_amount"],
            "cogs": ["cost_of_goods_sold", "cost_of_goods", "cogs"],
            "invoice": ["invoice_id", "invoiceid", "transaction_id"],
            "payment": ["payment", "channel"],
        },
    },
    "online_retail": {
        "required": {
            "code": ["stockcode", "stock_code"],
            "desc": ["description"],
            "qty": ["quantity", "qty"],
            "date": ["invoicedate", "invoice_date"],
            "price": ["unit_price", "unitprice"],
        },
        "optional": {"invoice": ["invoiceno", "invoice_no"]},
    },
    "sales_only": {
        "required": {
            "sku": ["sku"],
            "date": ["sale_date", "saledate", "date"],
            "qty": ["quantity", "qty"],
        },
        "optional": {
            "price": ["unit_price", "unitprice"],
            "total": ["total_amount", "total"],
            "invoice": ["transaction_id", "invoice_id"],
        },
    },
}

FIELDS = sorted({f for spec in LAYOUTS.values() for group in spec.values() for f in group})


def _position(names: Column, aliases: list[str]) -> Column:
    """1-based header position of the first alias present; null if none is."""
    return F.coalesce(*[F.nullif(F.array_position(names, a), F.lit(0)) for a in aliases])


def detect_layouts(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per combined upload: layout, data row count and the position of every field.

    ``format`` is null when no layout's required fields are all present or
    the upload has no data rows; both are load errors.
    """
    combined = uploads.filter(F.col("kind") == "combined").select(
        "upload_id", "uploaded_at", F.transform("header", header_name).alias("_names")
    )
    names = F.col("_names")
    matches = {
        fmt: _all([_position(names, aliases).isNotNull() for aliases in spec["required"].values()])
        for fmt, spec in LAYOUTS.items()
    }
    fmt = None
    for name, ok in matches.items():
        fmt = F.when(ok, F.lit(name)) if fmt is None else fmt.when(ok, F.lit(name))
    counts = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("data_rows"))
    detected = combined.join(counts, "upload_id", "left").select(
        "upload_id", "uploaded_at", "_names", F.coalesce("data_rows", F.lit(0)).cast("long").alias("data_rows"), fmt.alias("_fmt")
    )
    fmt_col = F.when(F.col("data_rows") > 0, F.col("_fmt"))
    positions = []
    for field in FIELDS:
        pos = None
        for name, spec in LAYOUTS.items():
            aliases = {**spec["required"], **spec["optional"]}.get(field)
            if aliases is None:
                continue
            here = F.when(F.col("_fmt") == name, _position(names, aliases))
            pos = here if pos is None else F.coalesce(pos, here)
        positions.append(pos.alias(f"pos_{field}"))
    return detected.select("upload_id", "uploaded_at", fmt_col.alias("format"), "data_rows", *positions)


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def export_cells(layouts: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line of a recognised upload with its trimmed cells and parsed date."""
    known = layouts.filter(F.col("format").isNotNull())
    # one row per upload: broadcast when counted small, so one very large upload cannot skew the join
    joined = lines.join(broadcast_if_small(known), "upload_id")
    cells = [
        trim_cell(F.get(F.col("fields"), (F.col(f"pos_{f}") - 1).cast("int"))).alias(f) for f in FIELDS
    ]
    rows = joined.select("upload_id", "uploaded_at", "format", "row_no", *cells)
    return with_parsed_date(rows, "date", "sale_date").withColumnRenamed("date", "raw_date")


def normalize_export_dates(cells: DataFrame) -> DataFrame:
    return cells.select("upload_id", "row_no", "raw_date", "sale_date")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def _typed(cells: DataFrame, fmt: str) -> DataFrame:
    return cells.filter(F.col("format") == fmt).select(
        "*",
        prefix_decimal(F.col("price")).alias("_price"),
        prefix_integer(F.col("qty")).alias("_qty"),
        prefix_decimal(F.col("total")).alias("_total"),
        prefix_decimal(F.col("cogs")).alias("_cogs"),
    )


def _first_by_row(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    first = F.min_by(F.struct(*columns), F.col("row_no"))
    return df.groupBy(*keys).agg(first.alias("_r")).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in columns])


SALE_OUT = ["upload_id", "transaction_id", "sku", "quantity", "unit_price", "total_amount", "sale_date", "channel"]
PRODUCT_OUT = [
    "upload_id", "sku", "name", "category", "supplier_id", "cost_price", "selling_price", "supplier_lead_time_days",
]


def _with_tx_count(kept: DataFrame) -> DataFrame:
    """'tx-<n>' fallback ids need the running count of kept rows per upload."""
    return running_count_within(kept, "upload_id", "row_no", "_kept_no")


# -- supermarket -------------------------------------------------------------

def supermarket_sku(line: Column, price: Column) -> Column:
    cents = F.round(price, 2).cast("decimal(20,2)").cast("string")
    return F.concat(slug(line), F.lit("-"), F.translate(cents, ".", "_"))


def supermarket_kept(cells: DataFrame) -> DataFrame:
    """Supermarket lines kept as sales (before ids collapse), with sku and id."""
    typed = _typed(cells, "supermarket")
    kept = typed.filter(
        ~_blank(F.col("line")) & (F.col("_price") > 0) & (F.col("_qty") > 0) & F.col("sale_date").isNotNull()
    ).withColumn("sku", supermarket_sku(F.col("line"), F.col("_price")))
    counted = _with_tx_count(kept)
    return counted.select(
        "*",
        F.when(_blank(F.col("invoice")), F.concat(F.lit("tx-"), F.col("_kept_no").cast("string")))
        .otherwise(F.col("invoice"))
        .alias("transaction_id"),
    )


def split_supermarket_sales(kept: DataFrame) -> DataFrame:
    """One sale per (upload, invoice id): lines sharing an id collapse to the first."""
    total = F.when(F.col("_total").isNotNull() & (F.col("_total") != 0), F.col("_total")).otherwise(
        F.col("_qty") * F.col("_price")
    )
    channel = F.when(F.lower(F.col("payment")).contains("wallet"), "online").otherwise("offline")
    rows = kept.select(
        "upload_id", "row_no", "transaction_id", "sku",
        F.col("_qty").try_cast("int").alias("quantity"), money(F.col("_price")).alias("unit_price"),
        money(total).alias("total_amount"), "sale_date", channel.alias("channel"),
    )
    return _first_by_row(rows, ["upload_id", "transaction_id"], ["row_no", *SALE_OUT[2:]]).select(*SALE_OUT)


def split_supermarket_products(cells: DataFrame) -> DataFrame:
    """One product per (upload, product line and price), costed from cost of goods sold."""
    typed = _typed(cells, "supermarket").filter(~_blank(F.col("line")) & (F.col("_price") > 0))
    typed = typed.withColumn("sku", supermarket_sku(F.col("line"), F.col("_price")))
    costed = (F.col("_qty") > 0) & F.col("_cogs").isNotNull() & (F.col("_cogs") >= 0)
    grouped = typed.groupBy("upload_id", "sku").agg(
        F.max_by(F.struct("line", "_price"), "row_no").alias("_last"),
        F.sum(F.when(costed, F.col("_cogs"))).alias("_cogs_sum"),
        F.sum(F.when(costed, F.col("_qty"))).alias("_qty_sum"),
    )
    cost = F.coalesce(F.round(F.try_divide(F.col("_cogs_sum"), F.col("_qty_sum")), 2), F.lit(0))
    return grouped.select(
        "upload_id", "sku", F.col("_last.line").alias("name"), F.col("_last.line").alias("category"),
        F.lit("SUP-1").alias("supplier_id"), cost.try_cast("decimal(10,2)").alias("cost_price"),
        money(F.col("_last._price")).alias("selling_price"), F.lit(7).alias("supplier_lead_time_days"),
    )


# -- online retail -------------------------------------------------------------

def online_retail_kept(cells: DataFrame) -> DataFrame:
    """Online-retail lines kept as sales: returns, unpriced and undated lines drop out."""
    typed = _typed(cells, "online_retail")
    kept = typed.filter(
        ~_blank(F.col("code")) & ~_blank(F.col("desc")) & F.col("sale_date").isNotNull()
        & (F.col("_qty") > 0) & (F.col("_price") > 0)
    )
    tid = F.when(
        _blank(F.col("invoice")), F.concat(F.lit("tx-"), F.col("row_no").cast("string"))
    ).otherwise(F.concat(F.col("invoice"), F.lit("-"), (F.col("row_no") - 1).cast("string")))
    return kept.drop("sku").select("*", F.col("code").alias("sku"), tid.alias("transaction_id"))


def split_online_retail_sales(kept: DataFrame) -> DataFrame:
    rows = kept.select(
        "upload_id", "row_no", "transaction_id", "sku",
        F.col("_qty").try_cast("int").alias("quantity"), money(F.col("_price")).alias("unit_price"),
        money(F.col("_qty") * F.col("_price")).alias("total_amount"), "sale_date", F.lit("online").alias("channel"),
    )
    return _first_by_row(rows, ["upload_id", "transaction_id"], ["row_no", *SALE_OUT[2:]]).select(*SALE_OUT)


def split_online_retail_products(kept: DataFrame) -> DataFrame:
    """One product per stock code, named and priced by its first kept line."""
    first = _first_by_row(kept, ["upload_id", "sku"], ["desc", "_price"])
    price = F.round(F.col("_price"), 2)
    return first.select(
        "upload_id", "sku", F.col("desc").alias("name"), F.lit("Giftware").alias("category"),
        F.lit("SUP-1").alias("supplier_id"), F.round(price * F.lit(0.7).cast("decimal(2,1)"), 2).try_cast("decimal(10,2)").alias("cost_price"),
        price.try_cast("decimal(10,2)").alias("selling_price"), F.lit(7).alias("supplier_lead_time_days"),
    )


# -- sales only ------------------------------------------------------------------

def sales_only_kept(cells: DataFrame) -> DataFrame:
    typed = _typed(cells, "sales_only")
    kept = typed.filter(~_blank(F.col("sku")) & (F.col("_qty") > 0) & F.col("sale_date").isNotNull())
    counted = _with_tx_count(kept)
    return counted.select(
        "*",
        F.when(_blank(F.col("invoice")), F.concat(F.lit("tx-"), F.col("_kept_no").cast("string")))
        .otherwise(F.col("invoice"))
        .alias("transaction_id"),
        F.coalesce(F.col("_price"), F.lit(0)).alias("_unit"),
    )


def split_sales_only_sales(kept: DataFrame) -> DataFrame:
    total = F.coalesce(F.col("_total"), F.col("_qty") * F.col("_unit"))
    rows = kept.select(
        "upload_id", "row_no", "transaction_id", "sku",
        F.col("_qty").try_cast("int").alias("quantity"), money(F.col("_unit")).alias("unit_price"),
        money(total).alias("total_amount"), "sale_date", F.lit("offline").alias("channel"),
    )
    return _first_by_row(rows, ["upload_id", "transaction_id"], ["row_no", *SALE_OUT[2:]]).select(*SALE_OUT)


def split_sales_only_products(kept: DataFrame) -> DataFrame:
    """A placeholder product per sku, priced by its first kept line (cost not clamped)."""
    first = _first_by_row(kept, ["upload_id", "sku"], ["_unit"])
    p = F.round(F.col("_unit"), 2)
    return first.select(
        "upload_id", "sku", F.concat(F.lit("Product "), F.col("sku")).alias("name"),
        F.lit("UNCATEGORIZED").alias("category"), F.lit("UNKNOWN").alias("supplier_id"),
        F.round(p * F.lit(0.7).cast("decimal(2,1)"), 2).try_cast("decimal(10,2)").alias("cost_price"),
        p.try_cast("decimal(10,2)").alias("selling_price"), F.lit(7).alias("supplier_lead_time_days"),
    )


# -- stock estimate ----------------------------------------------------------------

def _div(a: Column, b: int) -> Column:
    # floor division of a non-negative whole number, exact
    return ((a - F.pmod(a, F.lit(b))) / b).cast("long")


def estimate_inventory(products: DataFrame, kept: DataFrame, today: date) -> DataFrame:
    """Starting stock per derived product from the units its upload sold.

    Units are counted over kept lines before ids collapse.  Online retail:
    ``min(200, floor(u / 4) + 15)``; other layouts ``min(150, floor(3 u / 10) + 20)``.
    """
    units = kept.groupBy("upload_id", "sku").agg(F.sum("_qty").alias("_u"))
    u = F.coalesce(F.col("_u"), F.lit(0)).cast("long")
    online = F.col("format") == "online_retail"
    stock = F.when(online, F.least(F.lit(200), _div(u, 4) + 15)).otherwise(
        F.least(F.lit(150), _div(u * 3, 10) + 20)
    )
    return products.join(units, ["upload_id", "sku"], "left").select(
        "upload_id", "sku", stock.cast("int").alias("current_stock"), F.lit(today).alias("snapshot_date")
    )
