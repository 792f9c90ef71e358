"""Fingerprints of a text's paragraphs that tell how two versions differ.

A fingerprint is an invertible Bloom lookup sketch: every paragraph's digest is
added, by exclusive or, to one cell in each of two tables.  Subtracting the
cells of two versions cancels what they share.  A cell that then holds a single
digest gives it away; taking it out of its other cell uncovers more, until all
digests that differ are known.  If some stay entangled, the pair is compared
again with larger tables, made from the digests of both texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.staging import staged

#: A line is a paragraph, and a long one counts in stretches of sixteen words.
PARAGRAPH = r"\S++(?:[^\S\n]++\S++){0,15}"
CHECK_BITS = 24
TABLES = 2
#: Cells of each table in a stored fingerprint, as a power of two.
STORED_BITS = 3
#: What a comparison finds: a digest, and 1 if the first text has it or -1 if the other has.
DIFFERING = "array<struct<digest:bigint,sign:bigint>>"
#: Cells that a table has at least.  Empty ones take no space, so there is room
#: enough that pairs hardly ever need larger tables.
ROOM = 1 << 20


def _check(key: Column) -> Column:
    """The low bits that belong to the high bits of a digest."""
    return F.xxhash64(F.shiftrightunsigned(key, CHECK_BITS)).bitwiseAND(F.lit((1 << CHECK_BITS) - 1))


def paragraph_digests(text: Column) -> Column:
    """Distinct digests of a text's paragraphs; none for a NULL or blank text.

    A digest ends in a checksum of itself, which tells it from a sum of several.
    """
    def digest(paragraph: Column) -> Column:
        high = F.xxhash64(paragraph).bitwiseAND(F.lit(-1 << CHECK_BITS))
        return high.bitwiseOR(_check(high))

    return F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(PARAGRAPH), F.lit(0)), digest))


def _alone(count: Column, total: Column) -> Column:
    """Whether a cell holds a single digest, which is then its sum."""
    return (F.abs(count) == 1) & (total.bitwiseAND(F.lit((1 << CHECK_BITS) - 1)) == _check(total))


def _stored_place(digest: Column, table: int) -> Column:
    return F.shiftrightunsigned(digest, 40 + STORED_BITS * table).bitwiseAND(F.lit((1 << STORED_BITS) - 1))


def fingerprint(digests: Column) -> Column:
    """The sketch at its smallest size, as text: count and sum of each cell."""
    size = 1 << STORED_BITS

    def cell(table: int, place: int) -> Column:
        own = F.filter(digests, lambda d: _stored_place(d, table) == place)
        return F.concat(F.hex(F.size(own)), F.lit(":"), F.hex(F.aggregate(own, F.lit(0).cast("long"), lambda a, d: a.bitwiseXOR(d))))

    return F.concat_ws(" ", *(cell(t, i) for t in range(TABLES) for i in range(size)))


def _stored_cells(sketch: Column) -> Column:
    return F.transform(F.split(sketch, " "), lambda cell: F.struct(
        F.conv(F.substring_index(cell, ":", 1), 16, 10).cast("long").alias("count"),
        F.conv(F.substring_index(cell, ":", -1), 16, -10).cast("long").alias("sum")))


def stored_size(sketch: Column) -> Column:
    """How many digests a stored fingerprint holds."""
    return F.aggregate(F.slice(_stored_cells(sketch), 1, 1 << STORED_BITS), F.lit(0).cast("long"), lambda n, cell: n + cell["count"])


def stored_differences(a: Column, b: Column) -> Column:
    """The digests that only one of two stored fingerprints holds, as ``DIFFERING``.

    NULL if more differ than their few cells can tell apart.
    """
    size = 1 << STORED_BITS
    minus = lambda x, y: F.struct((x["count"] - y["count"]).alias("count"), x["sum"].bitwiseXOR(y["sum"]).alias("sum"))
    holds = lambda i, d: reduce(Column.__or__, (i == _stored_place(d, t) + t * size for t in range(TABLES)))

    def peel(state: Column, _: Column) -> Column:
        alone = F.array_distinct(F.filter(state["cells"], lambda cell: _alone(cell["count"], cell["sum"])))
        # An array of one, so that what is alone is looked for once.
        return F.transform(F.array(alone), lambda taken: F.struct(
            F.transform(state["cells"], lambda cell, i: F.aggregate(
                taken, cell, lambda left, d: F.when(holds(i, d["sum"]), minus(left, d)).otherwise(left))).alias("cells"),
            F.concat(state["found"], taken).alias("found")))[0]

    def result(state: Column) -> Column:
        entangled = F.exists(state["cells"], lambda cell: (cell["count"] != 0) | (cell["sum"] != 0))
        return F.when(~entangled, F.sort_array(F.transform(
            state["found"], lambda d: F.struct(d["sum"].alias("digest"), d["count"].alias("sign")))))

    # Digests in a chain of cells are taken from both ends, so half as many
    # rounds as there are cells take them all.
    cells = F.zip_with(_stored_cells(a), _stored_cells(b), minus)
    start = F.struct(cells.alias("cells"), F.array().cast("array<struct<count:bigint,sum:bigint>>").alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(TABLES * size // 2)), start, peel, result)


def _place(key: Column, table: int) -> Column:
    """Remainders by neighbouring numbers: digests that meet in one table are
    apart in the other."""
    return F.pmod(key, F.col("cells") + table) * TABLES + table


def _peel(cells: DataFrame, keys: list[str], table: int) -> DataFrame:
    """Take digests that are alone in their cell of ``table`` out of other tables.

    They stay in that cell, which tells them.
    """
    found = _alone(F.col("count"), F.col("sum")) & (F.col("place") % TABLES == table)
    entry = lambda place, count: F.struct(place.cast("long").alias("place"), count.cast("long").alias("count"), F.col("sum"))
    here = entry(F.col("place"), F.col("count"))
    out = F.array(here, *(entry(_place(F.col("sum"), t), -F.col("count")) for t in range(TABLES) if t != table))
    return _summed(cells.select(*keys, F.explode(F.when(found, out).otherwise(F.array(here))).alias("cell")).select(*keys, "cell.*"), keys)


def _summed(cells: DataFrame, keys: list[str]) -> DataFrame:
    return (cells.groupBy(*keys, "place").agg(F.sum("count").alias("count"), F.bit_xor("sum").alias("sum"))
            .where("place < 0 OR count <> 0 OR sum <> 0"))


def _differences(pairs: DataFrame, keys: list[str], others: int, room: int) -> DataFrame:
    """Compare the digests ``a`` and ``b`` of each pair, numbered by ``other``.

    Returns ``keys, about, entangled``, and for each number ``found<n>`` as
    ``DIFFERING`` and ``both<n>``, how many digests the two have.  ``about`` is
    what the first pair of ``keys`` carries; it needs no join to come back.
    """
    both = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.size("a") + F.size("b"))
    named = [*keys, "other", "both", "cells", "about"]
    # A last entry without a digest keeps pairs whose digests all cancel, or that have none.
    held = lambda name: F.coalesce(name, F.array().cast("array<bigint>"))
    side = lambda sign, name: F.struct(F.lit(sign).alias("sign"), F.array_append(held(name), F.lit(None).cast("long")).alias("digests"))
    each = (pairs.select(*keys, "about", "other", both.alias("both"), (F.lit(room | 1).cast("long") + 4 * both).alias("cells"), F.explode(F.array(side(1, "a"), side(-1, "b"))).alias("side"))
            .select(*named, "side.sign", F.explode("side.digests").alias("digest")))
    held = F.col("digest").isNotNull()
    each = each.withColumn("about", F.when(~held & (F.col("sign") == 1), F.col("about")))
    places = F.when(held, F.array(*(_place(F.col("digest"), t) for t in range(TABLES)))).otherwise(F.array(F.lit(-1).cast("long")))
    entries = each.select(*named, F.explode(places).alias("place"), F.when(held, F.col("sign")).otherwise(0).cast("long").alias("count"),
                          F.coalesce("digest", F.lit(0).cast("long")).alias("sum"))
    cells = reduce(lambda left, table: _peel(left, named, table), range(TABLES), _summed(entries, named))
    alone, digest = _alone(F.col("count"), F.col("sum")), F.struct(F.col("sum").alias("digest"), F.col("count").alias("sign"))
    return cells.groupBy(*keys).agg(
        F.first("about", ignorenulls=True).alias("about"),
        F.count_if((F.col("place") >= 0) & ~alone).alias("entangled"),
        *(F.sort_array(F.collect_list(F.when((F.col("other") == i) & alone, digest))).alias(f"found{i}") for i in range(others)),
        *(F.max(F.when(F.col("other") == i, F.col("both"))).alias(f"both{i}") for i in range(others)))


def with_likeness(rows: DataFrame, keys: list[str], own: str, others: list[str], room: int = ROOM,
                  stored: dict[str, str] | None = None) -> DataFrame:
    """Replace digests by what differs, and by how alike they are.

    ``differing_<other>`` lists the digests that only one of the two texts has,
    as ``DIFFERING``; ``inline`` makes rows of them.  ``near_<other>``, from 0 to
    1, is the paragraphs which ``own`` and the other have in common, relative to
    all of both; two texts without paragraphs are alike.

    ``stored`` names the column with the stored fingerprint of each column of
    digests.  Where two fingerprints tell what differs, the digests are not used.

    ``keys`` tell rows apart and hold no NULL.  Where ``rows`` is partitioned by
    one of them, cells are summed in place and only results are shuffled.
    """
    kept = [c for c in rows.columns if c not in (own, *others)]
    told, sizes = [f"told{i}" for i in range(len(others))], [f"size{i}" for i in range(len(others))]
    if stored:
        sketch = lambda name: F.col(stored[name])
        rows = rows.select("*", *(stored_differences(sketch(own), sketch(name)).alias(t) for t, name in zip(told, others)),
                           *((stored_size(sketch(own)) + stored_size(sketch(name))).alias(n) for n, name in zip(sizes, others)))
    else:
        rows = rows.select("*", *(F.lit(None).cast(DIFFERING).alias(t) for t in told), *(F.lit(None).cast("long").alias(n) for n in sizes))
    done, todo = None, rows
    while True:
        # A pair that its fingerprints have told brings no digests.
        unsolved = lambda i, name: F.when(F.col(told[i]).isNull(), F.col(name))
        about = F.struct(*kept, *told, *sizes)
        pairs = todo.select(*keys, F.explode(F.array(*(
            F.struct(F.lit(i).alias("other"), unsolved(i, own).alias("a"), unsolved(i, name).alias("b"), (F.lit(None) if i else about).alias("about"))
            for i, name in enumerate(others)))).alias("pair"))
        found = _differences(pairs.select(*keys, "pair.*"), keys, len(others), room).select("about.*", *(
            c for i in range(len(others)) for c in (f"found{i}", f"both{i}")), "entangled")
        differing = [F.coalesce(told[i], f"found{i}") for i in range(len(others))]
        both = [F.coalesce(f"both{i}", sizes[i]) for i in range(len(others))]
        near = [F.when(n == 0, 1.0).otherwise((n - F.size(d)) / (n + F.size(d))) for n, d in zip(both, differing)]
        tried = staged(found.select(
            *kept, "entangled", *(x.alias(f"near_{name}") for x, name in zip(near, others)),
            *(d.alias(f"differing_{name}") for d, name in zip(differing, others))), "likeness")
        good = tried.where("entangled = 0").drop("entangled")
        done = good if done is None else done.union(good)
        failed = tried.where("entangled > 0").select(keys)
        if failed.isEmpty():
            return done
        todo, room = rows.join(failed, keys, "left_semi"), 4 * room + 1
