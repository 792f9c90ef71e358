"""Near-duplicate documents by MinHash, confirmed on full shingle sets.

1. Documents with equal shingle sets are one class, whatever its size.
2. Bands of the MinHash signature put alike classes into shared buckets.
3. Each bucket's members are compared with one of them, its centre.  That takes
   a row per member, and joins most of a large group at once.
4. Where a bucket still holds several groups, members of different groups are
   compared as well, so no link is lost to step 3.

Comparing reads the signatures batch by batch.  After each batch, the posterior
of the similarity says how likely the pair still is a link, and the pair goes
once that is below the chosen miss probability.  Only survivors are verified on
their full sets, and only verified pairs link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.components import connected_components
from dockline.llm.shingles import mix, shingle_set
from dockline.llm.staging import limit_batches, staged

HASHES, BAND_ROWS = 512, 7
BANDS = HASHES // BAND_ROWS
#: Two bits of every MinHash value, 32 values to a long, compared in batches.
LONGS, BATCH = HASHES // 32, 4
_RNG = np.random.default_rng(99)
_FACTORS = (_RNG.integers(0, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _RNG.integers(0, 2**32, HASHES, dtype=np.uint32)[:, None]
_BAND_FACTORS = _RNG.integers(0, 2**63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    short, low = (shingles >> np.uint64(32)).astype(np.uint32), np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(short), 1024):
        low = np.minimum(low, (short[start:start + 1024] * _FACTORS + _SHIFTS).min(1))
    return low


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of all bands, and the packed bits to compare."""
    low = minhash(shingles)
    rows = low[:BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS).astype(np.uint64)
    keys = mix((rows * _BAND_FACTORS).sum(1, dtype=np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64))
    # Low bits of a value depend on few bits of its shingle, so they are mixed first.
    two = (mix(low.astype(np.uint64)) >> np.uint64(62)).reshape(LONGS, 32)
    bits = (two << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(1, dtype=np.uint64)
    return keys.view(np.int64), bits.view(np.int64)


def most_differences(compared: int, similarity: float, miss: float) -> int:
    """Most differing values among ``compared`` with which a pair stays.

    With a uniform prior, the posterior of the similarity after that many
    differences has at least ``miss`` of its weight at ``similarity`` or above.
    """
    s = (np.arange(2000) + 0.5) / 2000
    differ = 0.75 * (1 - s)  # two bits of unequal values agree in one case of four
    for n in range(compared, -1, -1):
        weight = n * np.log(differ) + (compared - n) * np.log(1 - differ)
        weight = np.exp(weight - weight.max())
        if weight[s >= similarity].sum() >= miss * weight.sum():
            return n
    return 0


def may_link(a: str, b: str, similarity: float, miss: float) -> Column:
    """Whether the signatures ``a`` and ``b`` (prefixes of their columns) leave
    a link possible, batch by batch."""
    def differing(i: int) -> Column:
        x = F.col(f"{a}{i}").bitwiseXOR(F.col(f"{b}{i}"))
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    checks = []
    for upto in range(BATCH, LONGS + 1, BATCH):
        total = reduce(Column.__add__, map(differing, range(upto)))
        checks.append(total <= most_differences(32 * upto, similarity, miss))
    return reduce(Column.__and__, checks)


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text)
            keys, bits = signature(shingles) if len(shingles) else (None, None)
            out.append((doc_id, len(shingles), blake2b(shingles.tobytes(), digest_size=16).digest(), keys, bits))
        yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "set_id", "keys", "bits"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(t).tobytes() for t in batch["text"]]})


def _shared(a: pd.Series, b: pd.Series) -> pd.Series:
    """How many shingles two sets have in common."""
    def common(x: bytes, y: bytes) -> int:
        both = np.sort(np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)]), kind="stable")
        return int((both[1:] == both[:-1]).sum())

    return pd.Series([common(x, y) for x, y in zip(a, b)], dtype="int64")


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose sets are at least ``percent`` alike."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = staged(texts.join(wanted, "doc_id", "left_semi").mapInPandas(_sets, "doc_id long, shingles binary"), "sets")
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"of_{x}"))
    shared = F.pandas_udf(_shared, "long")("of_a", "of_b")
    total = (F.octet_length("of_a") + F.octet_length("of_b")) / 8
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", shared.alias("shared"), total.alias("total"))
            .where(F.col("shared") * 100 >= (F.col("total") - F.col("shared")) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, percent: int = 75, miss: float = 1e-3) -> DataFrame:
    """Group documents whose sets of five-word shingles are alike.

    Returns one row per row of ``docs``: ``doc_id, n_shingles, component_id,
    kept``.  Two documents link when their sets have at least ``percent`` of
    their union in common; a component is all that links reach, named by its
    smallest id, which is the document that is kept.  A text with fewer than
    five words is one shingle.  A text that is NULL or has no words links with
    nothing, and neither does a row without an id: both are kept.  Rows that
    repeat an id must repeat its text.
    """
    limit_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    described = staged(texts.mapInPandas(
        _describe, "doc_id long, n_shingles long, set_id binary, keys array<long>, bits array<long>"), "signatures")
    linkable = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = staged(linkable.groupBy("set_id").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "classes")
    copied = classes.where("copies > 1")
    # Only the copies need their class; every other set stands for itself.
    extra = staged(linkable.select("doc_id", "set_id").join(copied, "set_id").select("doc_id", "id"), "copies")
    single = linkable.join(extra.where("doc_id <> id").select("doc_id").distinct(), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    firsts = staged(single.select(F.col("doc_id").alias("id"), "n_shingles", "keys", "bits"), "representatives")

    members = firsts.select("id", F.explode("keys").alias("key"))
    buckets = staged(members.groupBy("key").agg(F.count("*").alias("size"), F.min("id").alias("centre"),
                                                F.max("id").alias("last")).where("size > 1"), "buckets")
    large = staged(members.join(buckets.where("size > 2").select("key", "centre"), "key"), "members")
    signed = lambda x: firsts.select(F.col("id").alias(x), *(F.col("bits")[i].alias(f"{x}{i}") for i in range(LONGS)))
    similarity = percent / 100
    stars = (buckets.where("size = 2").select(F.col("centre").alias("a"), F.col("last").alias("b"))
             .union(large.where("id <> centre").select("centre", "id")).distinct())
    likely = staged(stars.join(signed("a"), "a").join(signed("b"), "b")
                    .where(may_link("a", "b", similarity, miss)).select("a", "b"), "likely")
    # One centre for each member is enough to begin with.
    first = staged(likely.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), "first")
    links = staged(verified(first, texts, percent), "links")
    groups = connected_components(links)

    # Members of different groups in a bucket, but for pairs already tried.
    label = F.coalesce("component_id", "id")
    grouped = staged(large.select("key", "id").join(groups, "id", "left").select("key", "id", label.alias("label")), "grouped")
    mixed = grouped.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high").select("key")
    rest = staged(grouped.join(staged(mixed, "open"), "key").join(firsts, "id")
                  .select("key", "id", "label", "n_shingles", "bits", "keys"), "open-members")
    side = lambda x: rest.select("key", F.col("id").alias(x), F.col("label").alias(f"{x}_label"), F.col("n_shingles").alias(f"{x}_size"),
                                 F.col("keys").alias(f"{x}_keys"),
                                 *(F.col("bits")[i].alias(f"{x}{i}") for i in range(LONGS)))
    sizes = (F.col("a_size") * 100 >= F.col("b_size") * percent) & (F.col("b_size") * 100 >= F.col("a_size") * percent)
    l, r = side("a"), side("b")
    # A pair that shares several buckets comes from one of them.
    once = F.array_min(F.array_intersect("a_keys", "b_keys")) == l["key"]
    across = (l.join(r, (l["key"] == r["key"]) & (F.col("a") < F.col("b")) & (F.col("a_label") != F.col("b_label"))
                     & sizes & may_link("a", "b", similarity, miss) & once).select("a", "b")
              .union(likely.select("a", "b")).distinct().join(first, ["a", "b"], "left_anti"))
    later = staged(verified(staged(across, "across"), texts, percent), "links")
    groups = connected_components(links.union(later))

    own = described.select("doc_id", "n_shingles").join(extra.distinct(), "doc_id", "left").withColumn("id", F.coalesce("id", "doc_id"))
    component = F.coalesce("component_id", "id")
    return own.join(groups, "id", "left").select("doc_id", "n_shingles", component.alias("component_id"),
                                                 F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The rows of ``docs`` whose document is kept."""
    dropped = near_duplicates(docs, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
