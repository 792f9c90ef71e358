"""Turn raw documents into token ids to train on, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  The stages
pass on rows of the ``documents`` table; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.llm import bpe, exact_dedup, mixing, near_dedup, quality
from dockline.llm.jobs import documents, tokenizer_path
from dockline.llm.staging import staged
from dockline.session import table_path

#: A document stays unless it is more likely of low quality than not.
LEAST_QUALITY = 0.5


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out what the quality classifier, fitted on ``labels``, rejects."""
    model = quality.train(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return quality.drop_low_quality(docs, model, LEAST_QUALITY)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents, so that sources have their target weights."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, n_tokens, tokens, decoded`` for each document of the mix."""
    return bpe.encode_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), "pipeline")
    return docs
