"""Reading CSV files in byte ranges, against Python's reader of whole files."""

import csv
import io
import random
import tempfile

import pytest

from stockpulse.functions.dates import with_parsed_date


def written(rows, end="\r\n"):
    out = io.StringIO()
    csv.writer(out, lineterminator=end).writerows(rows)
    return out.getvalue()


def folder_with(**texts):
    folder = tempfile.mkdtemp()
    for name, text in texts.items():
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            file.write(text)
    return folder


def test_month_names_in_capitals_keep_their_t(spark):
    cells = ["03-OCT-2025", "2025-11-03T10:05", "11/3/2025T9", "1/5/19 8:00", "T", "2025-02-30"]
    df = with_parsed_date(spark.createDataFrame([(c,) for c in cells], "cell string"), "cell", "day")
    assert [str(r["day"]) for r in df.collect()] == ["2025-10-03", "2025-11-03", "2025-11-03", "2019-01-05", "None", "None"]
