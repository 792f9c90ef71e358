"""Mix sources to target weights by capped water-filling.

Every source gets words in proportion to its weight, but at most
``max_epochs`` times what it has; what capped sources leave is shared among
the others, again by weight, until no source is above its cap.  Documents are
then repeated whole: as often as the source's epochs have whole passes, and
once more for a seeded part of them that makes up the rest.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
#: A document with over this share of its source's words is placed one by one.
LARGE_SHARE = 0.01
BINS = 4096


def word_count(text) -> F.Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Deal ``weights`` out to the sources in code point order, NULL last."""
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                     (order % len(weights) + 1).cast("int")))


def fill_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` to ``source, source_size, weight``.

    A target is ``least(cap, level * weight)``.  The sources stay in Spark;
    only the level comes back from each pass, and it rises until the capped
    sources no longer change.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        now = sources.select(F.count_if(full).alias("n"), F.sum(F.when(full, cap)).alias("taken"),
                             F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if now.n == capped or not now.open:
            break
        level, capped = (budget - (now.taken or 0.0)) / now.open, now.n
    # With every source full, the level no longer matters.
    return sources.withColumn("target", F.least(cap, F.lit(level) * F.col("weight"))
                              if now.open else cap.cast("double"))


def _place_large(rows: pd.DataFrame) -> pd.DataFrame:
    """Choose among a source's few large documents, largest first.

    Each adds its share to what is owed, and is taken when enough is owed; a
    seeded threshold decides how much is enough.
    """
    rows = rows.sort_values(["size", "draw", "doc_id"], ascending=[False, True, True])
    owed, extra = 0.0, []
    for size, part, draw in zip(rows["size"], rows["part"], rows["draw"]):
        owed += size * part
        extra.append(int(part > 0 and owed >= size * (0.25 + draw / 2)))
        owed -= size * extra[-1]
    return rows.assign(extra=extra)[["doc_id", "source", "size", "draw", "extra"]]


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5,
                max_epochs: float = 2, seed: int = 17) -> DataFrame:
    """How often each document goes into the mix.

    Returns one row per row of ``docs``: ``doc_id, source, size, source_size,
    target, copies, taken``.  ``size`` counts words; ``copies * size`` is
    ``taken``.  A NULL source is a source of its own, and a NULL text has no
    words; a document without words is never repeated.  A row that repeats an
    id counts as a document of its own.  An empty table gives no rows.  The choice depends on
    ids, sizes and ``seed`` only, so reruns agree.
    """
    # The seeded draw in [0, 1) takes 52 bits of the hash, which a double holds.
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) / F.lit(float(1 << 52))
    sizes = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw.alias("draw")),
                   "sizes")
    totals = staged(cyclic_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights),
                    "source-sizes")
    budget = budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    sources = staged(fill_targets(totals, budget, max_epochs).withColumn("epochs", epochs)
                     .withColumn("passes", F.floor("epochs").cast("int"))
                     .withColumn("part", F.col("epochs") - F.col("passes")), "targets")

    rows = sizes.withColumnRenamed("source", "of").join(
        sources, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    large = F.col("size") > F.col("source_size") * LARGE_SHARE
    # At most 1 / LARGE_SHARE documents of a source are large.
    placed = staged(rows.where(large).select("doc_id", "source", "size", "part", "draw")
                    .groupBy("source").applyInPandas(
                        _place_large, "doc_id long, source string, size long, draw double, extra int"), "large")
    taken_large = placed.groupBy("source").agg(F.sum(F.col("size") * F.col("extra")).alias("taken"),
                                               F.sum("size").alias("large_size"))

    # Of the rest, those below a draw are taken: whole bins, and part of one.
    bins = (rows.where(~large).groupBy("source", F.floor(F.col("draw") * BINS).cast("int").alias("bin"))
            .agg(F.sum("size").alias("size")))
    upto = Window.partitionBy("source").orderBy("bin")
    owed = F.col("part") * F.col("source_size") - F.coalesce("taken", F.lit(0))
    cuts = (_with(_with(bins.withColumn("upto", F.sum("size").over(upto)), sources.select("source", "source_size", "part")),
                  taken_large)
            .withColumn("owed", owed).where("upto - size < owed and size > 0")
            .groupBy("source").agg(F.max((F.col("bin") + F.least(F.lit(1.0), (F.col("owed") - F.col("upto") + F.col("size")) / F.col("size"))) / BINS).alias("below")))
    below = staged(cuts, "cuts")

    small = _with(rows.where(~large), below).withColumn(
        "extra", (F.col("draw") < F.coalesce("below", F.lit(0.0))).cast("int"))
    chosen = placed.withColumnRenamed("source", "of").join(
        sources, F.col("of").eqNullSafe(F.col("source"))).select(_COLUMNS)
    copies = F.when(F.col("size") > 0, F.col("passes") + F.col("extra")).otherwise(F.least(F.lit(1), F.col("passes")))
    return small.select(_COLUMNS).unionByName(chosen).withColumn("copies", copies.cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("size") * F.col("copies")).alias("taken"))


_COLUMNS = ["doc_id", "source", "size", "source_size", "target", "passes", "extra"]


def _with(rows: DataFrame, by_source: DataFrame) -> DataFrame:
    """Left join on the source, where NULL is a source too."""
    other = by_source.withColumnRenamed("source", "of")
    return rows.join(other, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` in the mix, each as often as :func:`mix_sources` says."""
    times = (mix_sources(docs, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
             .where("copies > 0"))
    # Kept whole as one column, a document's other columns clash with none here.
    rows = docs.select(F.col("doc_id").alias("of"), F.struct("*").alias("row"))
    repeated = rows.join(times, F.col("of").eqNullSafe(F.col("doc_id")))
    return repeated.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
