"""Corpus jobs over a folder that holds the tables as ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.llm import bpe, exact_dedup, language, licenses, line_dedup, mixing, near_dedup, quality, token_counts, warc, whitening
from dockline.llm.sampling import id_remainder
from dockline.llm.staging import limit_batches
from dockline.session import new_run_dir, table_path


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_batches(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every document's text stays."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document in a mix of 1.5 times the corpus, its sources
    weighted 3, 1, 2 in turn and repeated at most twice."""
    return mixing.mix_sources(documents(spark, data_dir), weights=(3, 1, 2), budget_share=1.5, max_epochs=2).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_dedup.near_duplicates(documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document.  A quarter of the labels is held out of
    training, to measure the scores on."""
    docs, held_out = documents(spark, data_dir), id_remainder(4) == 2
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = quality.train(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), quality.quality_score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(documents(spark, data_dir), tokenizer_path())
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document.  A third of them is held out of training."""
    docs, held_out = documents(spark, data_dir), id_remainder(3) == 1
    model = language.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", model).alias("of")).select(
        "doc_id", "held_out", "of.lang_pred", "of.score")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_path(), limit=512)


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back."""
    path = f"{new_run_dir(spark, 'archive')}/warc"
    warc.register(spark)
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    warc.page_records(pages).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path).where(F.col("record_type").isin("response", "revisit"))
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))


def line_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of the documents stay, and which earlier line the others repeat."""
    return line_dedup.repeated_lines(documents(spark, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, up to one edited character; lines count from 1."""
    docs = documents(spark, data_dir)
    repeats = line_dedup.repeated_lines(docs).where("not kept").groupBy("doc_id").agg(
        F.collect_set(F.struct("line_no", "keep_doc_id", "keep_line_no")).alias("repeats"))
    found = docs.select("doc_id", F.split("text", "\n").alias("lines")).join(repeats, "doc_id")
    number = lambda name: (F.col(name) + 1).cast("long")
    return found.select("doc_id", "lines", F.inline("repeats")).select(
        "doc_id", number("line_no").alias("line_no"), F.get("lines", "line_no").alias("line"),
        F.col("keep_doc_id").alias("first_doc_id"), number("keep_line_no").alias("first_line_no"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses every document names, as written or with a few typos."""
    found = licenses.find_notices(documents(spark, data_dir))
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(*licenses.LICENSE_NAMES))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    starts = F.transform(exact, lambda n: n["first_word"])
    likeness = F.array_max(F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"])))
    return found.select("doc_id", "n_words", F.size(exact).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(exact).alias("base_labels"), labels("notices").alias("labels"),
                        F.coalesce(likeness, F.lit(0.0)).alias("score"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 leading components of all, one row for each."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", whitening.whole_numbers("embedding", scale=64, shift=1_000_000).alias("x"))
    rows, fit = whitening.whiten(vectors, "x", most_components=16)
    count, sums = (fit.rows, fit.sums) if fit else (0, [])
    shares = (fit.eigenvalues / fit.total_variance).tolist() if fit and fit.total_variance else []
    apart = F.zip_with("x", F.array(*map(F.lit, sums)).cast("array<long>"), lambda x, total: count * x - total)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    rows = rows.select("vec_id", deviation.alias("deviation"), "whitened")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.array(*map(F.lit, shares)).cast("array<double>"), "place").alias("explained"),
        F.lit(fit.identity_error if fit else 0.0).alias("identity_error"))
