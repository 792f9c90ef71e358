"""Arranging enriched rows into output record contracts.

A contract is an ordered list of typed fields (contract A keeps the short
name as text and capacity as int; contract B has them as int and text).
Columns are taken by name, converted to the contract's types, and rows with a
NULL in any field are refused: by default the job fails, on request they go to
a reject output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions.text import trimmed_int
from dockline.operators.rows import keep_if, require


def convert(c: Column, source_type: str, target_type: str) -> Column:
    """Convert between contract types: text to int by the strict rule, else cast."""
    if source_type == target_type:
        return c
    if source_type == "string" and target_type in ("int", "bigint"):
        return trimmed_int(c, target_type)
    return c.cast(target_type)


def conform(df: DataFrame, fields: list[tuple[str, str]], on_error: str = "fail",
            keep: tuple[str, ...] = ()):
    """Rows in contract order and types; ``on_error`` is fail, drop or reject.

    ``keep`` names extra columns (such as the message position) carried in
    front of the contract fields.  With ``reject`` it returns
    ``(rows, rejects)``; rejects carry ``reason``.
    """
    types = dict(df.dtypes)
    cols = [convert(F.col(n), types[n], t).alias(n) for n, t in fields]
    typed = df.select(*keep, *cols)
    nulls = [F.when(F.col(n).isNull(), F.lit(n)) for n, _ in fields]
    typed = typed.withColumn("_null_field", F.coalesce(*nulls))
    names = [n for n, _ in fields]
    if on_error == "fail":
        return require(typed, F.col("_null_field").isNull(),
                       F.concat(F.lit("NULL in contract field "), F.col("_null_field")), [*keep, *names])
    rows = keep_if(typed, F.col("_null_field").isNull(), [*keep, *names])
    if on_error == "drop":
        return rows
    if on_error == "reject":
        rejects = typed.where(F.col("_null_field").isNotNull()).select(
            *keep, *names, F.concat(F.lit("null:"), F.col("_null_field")).alias("reason"))
        return rows, rejects
    raise ValueError(f"unknown on_error: {on_error}")
