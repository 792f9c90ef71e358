"""Bounded, repeatable samples to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_class_sample(rows: DataFrame, label: str, most: int, seed: int = 11) -> DataFrame:
    """``doc_id`` and ``label`` of at most ``most`` documents of each class.

    Ids are dealt to ``most`` slots by hash and each slot keeps its smallest,
    so a class of any size is reduced before it is shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(most))
    return (rows.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
            .groupBy(label, slot.alias("slot")).agg(F.min("doc_id").alias("doc_id")).select("doc_id", label))


def id_remainder(modulus: int) -> Column:
    """CRC-32 of the id as text, modulo ``modulus``: a fixed fold of the documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % modulus
