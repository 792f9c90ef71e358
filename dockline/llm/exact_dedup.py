"""Exact deduplication by a tree merge of sorted digest runs.

Every input partition is a run.  Its rows are reduced to one entry per text
digest, and runs are then merged ``fan_in`` at a time until one is left.  An
entry holds the best document of its copies so far and how many there are, so
a text with millions of copies moves as one entry per run and never gathers in
one task.  The entries carry a struct as their best document, which Spark
aggregates by sorting: each step is a merge of sorted runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.staging import staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the digest and length of the text without white space, and
    the code points of the text as it is.  A NULL text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.char_length(text).cast("long").alias("n_chars"),
                       F.regexp_replace(text, WHITE_SPACE, "").alias("bare")).select(
        "doc_id", "n_chars", F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.octet_length("bare").alias("digest_bytes"))


def merge_runs(digests: DataFrame, runs: int = 256, fan_in: int = 16) -> DataFrame:
    """One row per text: ``digest, digest_bytes, keep_id, group_size``.

    Texts are the same when digest and length agree.  The document with the
    most code points is kept, then the one with the smallest id; a document
    without an id only when no copy has one and ties in length.
    """
    # ~id falls as the id rises, for every long, so one max() settles both.
    entries = digests.select("digest", "digest_bytes", F.lit(1).cast("long").alias("copies"),
                             F.struct("n_chars", F.bitwise_not("doc_id").alias("rank")).alias("best"),
                             F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"))
    merged = False
    while not merged:
        runs = -(-runs // fan_in)
        merged = runs == 1
        entries = (entries.groupBy("digest", "digest_bytes", F.floor(F.col("run") / fan_in).cast("int").alias("run"))
                   .agg(F.sum("copies").alias("copies"), F.max("best").alias("best")))
    return entries.select("digest", "digest_bytes", F.bitwise_not("best.rank").alias("keep_id"),
                          F.col("copies").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Say for each document which copy of its text stays.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``.  Texts are equal when they differ in white space only; NULL
    and blank texts are equal to each other.  Rows that repeat an id and its
    text share one answer.  An empty table gives no rows.
    """
    digests = staged(text_digests(docs), "digests")
    copied = staged(merge_runs(digests).where("group_size > 1"), "copied-texts")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(copied, ["digest", "digest_bytes"], "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text.

    Rows are told apart by id and text: of rows that share an id, only those
    with a copied text go.  Of several rows with the id and text that are kept,
    the one with the most code points stays.  Rows without an id stay.
    """
    fates = staged(exact_duplicates(docs).where("doc_id IS NOT NULL AND group_size > 1").groupBy(F.col("doc_id").alias("id"), "text_sha256")
                   .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n")).where("n > 1 OR NOT kept"), "fates")
    text = F.coalesce("row.text", F.lit(""))
    # Kept whole as one column, a document's other columns clash with none here.
    rows = docs.select(F.struct("*").alias("row")).select(
        "row", F.col("row.doc_id").alias("id"), F.sha2(F.regexp_replace(text, WHITE_SPACE, ""), 256).alias("text_sha256"))
    single = rows.join(fates, ["id", "text_sha256"], "left_anti").select("row.*")
    repeated = fates.where("kept")
    if repeated.isEmpty():
        return single
    best = rows.join(repeated, ["id", "text_sha256"]).groupBy("id", "text_sha256").agg(
        F.max_by("row", F.struct(F.char_length(text), text)).alias("row"))
    return single.union(best.select("row.*"))
