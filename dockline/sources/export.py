"""The hub system's station export: a CSV file landed as a table of lines.

The table has ``line_no`` (1 is the header) and ``line``.  Every reader here
works line by line with column expressions (``from_csv`` or a comma split), so
its result does not depend on which columns are selected later: a row with the
wrong field count is dropped whether the caller reads one column, all of them,
or only counts rows.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.text import empty_to_null

BLANK = r"\A\s*\z"


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("line_no", "line")


def header_columns(lines: DataFrame) -> list[str]:
    """Column names from the header line (one short row read on the driver)."""
    first = lines.where(F.col("line_no") == 1).select("line").first()
    if first is None:
        raise ValueError("the export has no header line")
    return next(csv.reader([first[0].lstrip("﻿")]))


def _data_lines(lines: DataFrame, skip_header: bool) -> DataFrame:
    out = lines.where(~F.col("line").rlike(BLANK))
    return out.where(F.col("line_no") != 1) if skip_header else out


def read_csv_lines(lines: DataFrame, columns: list[str], header: bool = True,
                   drop_malformed: bool = True) -> DataFrame:
    """Parse lines as CSV with double-quote quoting; all columns as text.

    With ``drop_malformed`` a line whose field count differs from
    ``len(columns)`` is dropped; otherwise missing fields are NULL and extra
    fields ignored.  Empty fields are NULL.  Blank lines are skipped and, with
    ``header``, line 1 is not a row.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    opts = {"mode": "PERMISSIVE", "escape": '"'}
    if drop_malformed:
        schema += ", `_corrupt` STRING"
        opts["columnNameOfCorruptRecord"] = "_corrupt"
    parsed = _data_lines(lines, header).select(
        "line_no", F.from_csv("line", schema, opts).alias("r"))
    if drop_malformed:
        parsed = parsed.where(F.col("r._corrupt").isNull())
    return parsed.select("line_no", *[F.col("r").getField(c).alias(c) for c in columns])


def split_lines(lines: DataFrame, n_fields: int, skip_header: bool = True,
                skip_blank: bool = True, empty_as_null: bool = False) -> DataFrame:
    """Split lines on every comma (quotes are ordinary characters).

    Returns ``line_no`` and ``f0..f{n-1}``; missing fields are NULL, extra
    fields ignored.
    """
    out = _data_lines(lines, skip_header) if skip_blank else (
        lines.where(F.col("line_no") != 1) if skip_header else lines)
    parts = F.split("line", ",", -1)
    cols = []
    for i in range(n_fields):
        v = F.get(parts, i)
        cols.append((empty_to_null(v) if empty_as_null else v).alias(f"f{i}"))
    return out.select("line_no", *cols)
