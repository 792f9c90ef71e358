"""Reshaping operators: type inference, schema-driven flattening, CSV lines.

These walk a DataFrame's schema (or compute one pass of statistics) on the
driver and emit a single ``select``; the data itself never leaves the
executors.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from dockline.functions.json import DECIMAL_TEXT, INT_TEXT

BOOL_TEXT = r"(?i)\A(true|false)\z"


def infer_column_types(df: DataFrame) -> DataFrame:
    """Cast each text column to the narrowest of int, bigint, double, boolean or
    string that every non-null value fits.

    One aggregation pass over the data (partial per task, so it scales with the
    table) decides the types; a second ``select`` applies them.
    """
    checks = []
    for c in df.columns:
        col = F.col(c)
        checks += [
            F.bool_and(col.isNull() | (col.rlike(INT_TEXT) & col.try_cast("int").isNotNull()))
             .alias(f"{c}__int"),
            F.bool_and(col.isNull() | (col.rlike(INT_TEXT) & col.try_cast("bigint").isNotNull()))
             .alias(f"{c}__bigint"),
            F.bool_and(col.isNull() | col.rlike(DECIMAL_TEXT)).alias(f"{c}__double"),
            F.bool_and(col.isNull() | col.rlike(BOOL_TEXT)).alias(f"{c}__boolean"),
            F.count(col).alias(f"{c}__n"),
        ]
    stats = df.agg(*checks).first()
    out = []
    for c in df.columns:
        if not stats[f"{c}__n"]:
            t = "string"
        elif stats[f"{c}__int"]:
            t = "int"
        elif stats[f"{c}__bigint"]:
            t = "bigint"
        elif stats[f"{c}__double"]:
            t = "double"
        elif stats[f"{c}__boolean"]:
            t = "boolean"
        else:
            t = "string"
        out.append(F.col(c).cast(t).alias(c) if t != "string" else F.col(c))
    return df.select(*out)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def variant_schema(found: str) -> str:
    """The type of a VARIANT as a DDL type to read it with.

    ``found`` comes from ``schema_of_variant_agg``.  Names of fields, which a
    colon follows, stay as they are, even if they are also names of types.
    """
    types = {"OBJECT": "STRUCT", "VOID": "STRING", "VARIANT": "STRING"}
    return re.sub(r"(`(?:[^`]|``)*`|\w+)(:?)", lambda t: t[0] if t[2] else types.get(t[1], t[1]), found)


def _free_name(name: str, taken: set[str]) -> str:
    """``name``, or with the first number that no column of any case has."""
    free, n = name, 1
    while free.lower() in taken:
        n += 1
        free = f"{name}_{n}"
    taken.add(free.lower())
    return free


def flatten_schema(df: DataFrame, explode: list[str] | None = None, sep: str = "_") -> DataFrame:
    """Flatten nested structs into leaf columns named by their path.

    Arrays listed in ``explode`` (by flattened name) become one row per element
    (``explode_outer``, so empty arrays keep the row); other arrays are kept as
    JSON text.  Leaves come out in path order.  Where two differ in case only,
    or meet in one name, the later one ends in ``_2``.
    """
    explode = list(explode or [])
    while True:
        cols, changed = [], False
        taken = {f.name.lower() for f in df.schema.fields if not isinstance(f.dataType, StructType)}
        for field in df.schema.fields:
            name = field.name
            dt = field.dataType
            if isinstance(dt, StructType):
                changed = True
                # By place, since names that differ in case only are one to Spark.
                placed = StructType([StructField(f"f{i}", sub.dataType) for i, sub in enumerate(dt.fields)])
                for i, sub in enumerate(dt.fields):
                    cols.append(F.col(_quoted(name)).cast(placed).getField(f"f{i}").alias(_free_name(f"{name}{sep}{sub.name}", taken)))
            elif isinstance(dt, ArrayType) and name in explode:
                changed = True
                explode.remove(name)
                cols.append(F.explode_outer(F.col(_quoted(name))).alias(name))
            else:
                cols.append(F.col(_quoted(name)))
        df = df.select(*cols)
        if not changed:
            break
    out = []
    for field in sorted(df.schema.fields, key=lambda f: f.name):
        c = F.col(_quoted(field.name))
        out.append(F.to_json(c).alias(field.name) if isinstance(field.dataType, ArrayType) else c)
    return df.select(*out)


CSV_WRITE_OPTIONS = {
    "nullValue": "", "quote": '"', "escape": '"', "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def csv_line(df: DataFrame, columns: list[str], array_sep: str = ";"):
    """One CSV line of ``columns`` in order: arrays joined by ``array_sep``,
    booleans as true/false, NULL as an empty field, empty text as ``""``, and
    double quotes around fields that hold a comma, quote or line break (inner
    quotes doubled).  Text is written unchanged, spaces included."""
    types = dict(df.dtypes)
    parts = []
    for c in columns:
        col = F.col(c)
        if types[c].startswith("array"):
            col = F.array_join(col, array_sep)
        parts.append(col.alias(c))
    return F.to_csv(F.struct(*parts), CSV_WRITE_OPTIONS)
