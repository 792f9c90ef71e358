"""Profile which fields JSON documents hold, at any depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions import json as J
from dockline.storage import materialize

#: Levels that one pass over the documents descends.
LEVELS = 8


def _children(path: Column, value: Column) -> Column:
    """Path and value of every member of an object or element of an array."""
    members = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    inside = F.when(path == "", "").otherwise(F.concat(path, F.lit(".")))
    return F.coalesce(F.transform(members, lambda m: F.struct(F.concat(inside, m["key"]).alias("path"), m["value"].alias("value"))),
                      F.transform(elements, lambda e: F.struct(F.concat(path, F.lit("[]")).alias("path"), e.alias("value"))))


def _json_type(value: Column) -> Column:
    """JSON's name for the type of a value, without reading what is inside it."""
    is_array = F.try_variant_get(value, "$", "array<variant>").isNotNull()
    scalar = J.kind(value)
    return (F.when(J.is_object(value), "object").when(is_array, "array").when(scalar == "VOID", "null")
            .when(scalar == "BOOLEAN", "boolean").when(J.is_number_kind(scalar), "number").otherwise("string"))


def json_values(docs: DataFrame, keep: list[str], levels: int = LEVELS) -> DataFrame:
    """A row for every value below each ``doc``: ``keep``, ``path``, ``json_type``.

    A path joins the keys that lead to a value by ``.``, unchanged, with ``[]``
    for the elements of an array.  One pass goes down ``levels`` levels; values
    that hold more are written and taken further, until none is left.
    """
    spark, found = docs.sparkSession, None
    top = docs.select(*keep, F.lit("").alias("path"), F.col("doc").alias("value"))
    while True:
        open_rows = top.select(*keep, "path", "value", F.lit(True).alias("open"))
        for level in range(levels):
            entry = lambda path, value, is_open: F.struct(path.alias("path"), value.alias("value"), F.lit(is_open).alias("open"))
            below = F.transform(F.when(F.col("open"), _children(F.col("path"), F.col("value"))), lambda c: entry(c["path"], c["value"], True))
            own = F.array(entry(F.col("path"), F.col("value"), False))
            # The value a pass starts from was counted by the pass before.
            rows = F.coalesce(below, F.array().cast("array<struct<path:string,value:variant,open:boolean>>"))
            rows = rows if level == 0 else F.concat(own, rows)
            open_rows = open_rows.select(*keep, F.inline(rows))
        kind = open_rows.select(*keep, "path", "value", "open", _json_type(F.col("value")).alias("json_type"))
        values = kind.select(*keep, "path", "json_type")
        found = values if found is None else found.unionByName(values)
        deeper = kind.where("open AND json_type IN ('object', 'array')").select(*keep, "path", "value")
        top = materialize(spark, deeper, "deeper-values")
        if top.isEmpty():
            return found


def field_profile(docs: DataFrame) -> DataFrame:
    """Per system, feed, path and JSON type: in how many files, how often and when.

    ``docs`` has ``system_code, feed, fetched_at`` and the parsed ``doc``, one
    row for each file.  Values are first counted within their file.
    """
    docs = docs.select("system_code", "feed", "fetched_at", F.monotonically_increasing_id().alias("file"), "doc")
    of_file = json_values(docs, ["system_code", "feed", "fetched_at", "file"]).groupBy(
        "system_code", "feed", "path", "json_type", "file").agg(F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("fetched_at"))
    return of_file.groupBy("system_code", "feed", "path", "json_type").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").alias("occurrences"),
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
