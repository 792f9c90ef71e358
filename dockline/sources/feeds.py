"""Landed feed documents.

Feed files are landed one file per fetch under
``landing/feed=<feed>/system=<system>/<time>.json``.  They reach the jobs either
as a table with one row per landed file (``doc_id, file_path, feed,
system_code, fetched_at, body``) or as the landed folder itself, read whole-file
so that a pretty-printed document stays one row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions import json as J
from dockline.operators.rows import keep_if


def read_feed_table(spark: SparkSession, path: str,
                    feeds: Iterable[str] | None = None) -> DataFrame:
    """Read the landed-feed table, keeping only ``feeds`` (pushed to the scan)."""
    df = spark.read.parquet(path)
    if feeds is not None:
        df = df.where(F.col("feed").isin(list(feeds)))
    return df


def read_landed_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every landed ``.json`` file under ``landing_dir`` as one row.

    Returns ``file_path`` (relative to ``landing_dir``, as landed), ``feed``
    and ``system_code`` (from the folder names) and ``body``, the whole file.
    """
    root = landing_dir.rstrip("/")
    df = (spark.read.format("text").option("wholetext", "true")
          .option("recursiveFileLookup", "true")
          .option("pathGlobFilter", "*.json")
          .load(root))
    return with_landed_path(df.select(F.col("_metadata.file_path").alias("abs_path"),
                                      F.col("value").alias("body")), root)


def with_landed_path(df: DataFrame, root: str) -> DataFrame:
    """Derive ``file_path``, ``feed`` and ``system_code`` from an absolute path."""
    rel = F.regexp_extract("abs_path", r"(landing/feed=[^/]+/system=[^/]+/[^/]+)\z", 1)
    return (df.withColumn("file_path", rel)
              .withColumn("feed", F.regexp_extract("file_path", r"feed=([^/]+)", 1))
              .withColumn("system_code", F.regexp_extract("file_path", r"system=([^/]+)", 1))
              .drop("abs_path"))


def with_document(docs: DataFrame, keep_body: bool = False, spelled: bool = False) -> DataFrame:
    """Parse each body once.

    Adds ``doc`` (the JSON value as VARIANT), ``is_json`` (exactly one JSON
    value after one leading byte-order mark) and ``usable`` (that value is an
    object).  The body is dropped unless ``keep_body``.  With ``spelled``, numbers
    that are read as text keep how the file writes them.
    """
    out = docs.withColumn("_wrapped", J.wrapped_document(J.keep_spelling("body") if spelled else "body"))
    out = (out.withColumn("is_json", J.is_single(F.col("_wrapped")))
              .withColumn("doc", F.when(F.col("is_json"),
                                        F.try_variant_get("_wrapped", "$[0]", "variant")))
              .withColumn("usable", F.col("is_json") & J.is_object_text("body"))
              .drop("_wrapped"))
    return out if keep_body else out.drop("body")


def usable_documents(docs: DataFrame, feeds: Iterable[str] | None = None,
                     columns: tuple[str, ...] = ("file_path", "feed", "system_code", "doc"),
                     spelled: bool = True) -> DataFrame:
    """Documents that parse as one JSON object, optionally of some feeds.

    Only ``columns`` are kept, so the scan reads nothing else.
    """
    if feeds is not None:
        docs = docs.where(F.col("feed").isin(list(feeds)))
    docs = docs.select(*[c for c in docs.columns if c in columns or c == "body"])
    return keep_if(with_document(docs, spelled=spelled), "usable", list(columns))
