"""Find lines that repeat an earlier line, up to one edited character.

Two texts are one edit apart exactly when deleting a character at the same place
of both, or of the longer one, makes them equal.  So each line emits its deletion
variants as hashed keys, and lines that meet in a key are joined.  Within a key
the earliest line is enough, so no pairs are listed.

A line of n characters has n variants.  To emit few, the edit is first confined:
it lies in one half of the line, and the other half is the same in both.  Lines
that share neither half with another are done.  For the others, the half with the
edit is halved again, until it is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.staging import staged

SHORT = 64


def _halves(context: Column, text: Column, extra: Column) -> Column:
    """Where the edit may lie: a hash of all that is equal, and the part with it.

    ``extra`` is 1 if the line stands for the longer one of a pair, else 0.
    """
    size = F.char_length(text) - extra
    half = F.floor(size / 2).cast("int")
    first, last = F.substring(text, F.lit(1), half), F.substring(text, half + 1 + extra, size)
    return F.array(
        F.struct(F.xxhash64(context, F.lit(0), size, last).alias("context"), F.substring(text, F.lit(1), half + extra).alias("part")),
        F.struct(F.xxhash64(context, F.lit(1), size, first).alias("context"), F.substring(text, half + 1, size + 1).alias("part")))


def _shared(parts: DataFrame) -> DataFrame:
    """Contexts in which a pair can meet: two lines of a length, or of two."""
    return parts.groupBy("context").agg(F.count("*").alias("n"), F.min("extra").alias("least")).where("n > 1 AND least = 0").select("context")


def _neighbours(lines: DataFrame) -> DataFrame:
    """``line_id`` and the first place of the earliest line one edit away.

    ``lines`` are distinct: ``line_id, line, first``.
    """
    sides = lines.select("line_id", "first", "line", F.explode(F.array(F.lit(0), F.lit(1))).alias("extra"))
    parts = staged(sides.select("line_id", "first", "extra", F.explode(_halves(F.lit(0), F.col("line"), F.col("extra"))).alias("at"))
                   .select("line_id", "first", "extra", "at.*"), "parts")
    while True:
        parts = staged(parts.join(staged(_shared(parts), "contexts"), "context"), "parts")
        long = F.char_length("part") > SHORT
        if parts.where(long).isEmpty():
            break
        deeper = F.when(long, _halves(F.col("context"), F.col("part"), F.col("extra"))).otherwise(F.array(F.struct("context", "part")))
        parts = staged(parts.select("line_id", "first", "extra", F.explode(deeper).alias("at")).select("line_id", "first", "extra", "at.*"), "parts")

    # A variant's place is 0 where lengths differ: the longer line without any
    # one character is to be the shorter line as it is.
    variant = lambda place, text: F.struct(place.cast("int").alias("place"), F.xxhash64("context", text).alias("variant"))
    without = lambda i: F.concat(F.substring("part", F.lit(1), i - 1), F.substring("part", i + 1, F.char_length("part")))
    places = F.filter(F.sequence(F.lit(0), F.char_length("part")), lambda i: i > 0)
    emitted = F.when(F.col("extra") == 1, F.transform(places, lambda i: variant(F.lit(0), without(i)))).otherwise(
        F.array_append(F.transform(places, lambda i: variant(i, without(i))), variant(F.lit(0), F.col("part"))))
    variants = staged(parts.select("line_id", "first", "extra", F.explode(emitted).alias("at"))
                      .select("line_id", "first", "extra", "at.*").distinct(), "variants")
    earliest = lambda side: F.min(F.when(F.col("extra") == side, F.col("first")))
    met = staged(variants.groupBy("variant", "place").agg(earliest(0).alias("plain"), earliest(1).alias("longer"), F.count("*").alias("n"))
                 .where("n > 1").drop("n"), "met")
    other = F.when((F.col("place") == 0) & (F.col("extra") == 0), F.col("longer")).otherwise(F.col("plain"))
    return (variants.join(met, ["variant", "place"]).select("line_id", "first", other.alias("other"))
            .where("other < first").groupBy("line_id").agg(F.min("other").alias("other")))


def repeated_lines(docs: DataFrame, least_chars: int = 1) -> DataFrame:
    """Say for each line which one stays.

    Returns ``doc_id, line_no, keep_doc_id, keep_line_no, kept``; lines count
    from 0.  A line goes when an earlier one, by id and then place, is equal or
    one inserted, deleted or replaced character away, whether that one stays or
    not.  Where one character can be all that matters, as in numbered headings,
    ``least_chars`` lets shorter lines go only when equal; blank lines of that
    length, which part paragraphs, then have no rows.  Empty lines never have,
    nor have documents without an id or text.  Rows that repeat an id count as
    one document.
    """
    long = F.char_length("line") >= least_chars
    text_lines = (docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
                  .where(long | F.col("line").rlike(r"\S")))
    line_id = F.unhex(F.md5("line"))
    places = F.struct("doc_id", "line_no")
    # Keys of both halves, for a partner of the same length or one shorter.
    keys = F.array(*(_halves(F.lit(0), F.col("line"), F.lit(extra))[half]["context"] for extra in (0, 1) for half in (0, 1)))
    found = staged(text_lines.select("doc_id", "line_no", line_id.alias("line_id"), F.when(long, keys).alias("keys")), "lines")
    firsts = staged(found.groupBy("line_id").agg(F.min(places).alias("first"), F.min("keys").alias("keys")), "firsts")
    halves = firsts.select("first", F.posexplode("keys").alias("n", "context")).select("first", F.floor(F.col("n") / 2).alias("extra"), "context")
    close = staged(halves.join(staged(_shared(halves), "contexts"), "context").select("first.*").distinct(), "close")
    lines = staged(text_lines.where(long).join(close, ["doc_id", "line_no"]).select(line_id.alias("line_id"), "line", places.alias("first")).distinct(), "close-lines")
    near = _neighbours(lines)
    side = lambda name: lines.select(F.col("first").alias(name), F.col("line").alias(f"{name}_line"))
    # Hashes brought the two together; their edit distance decides.
    linked = near.join(lines.select("line_id", F.col("line")), "line_id").join(side("other"), "other").where(
        F.levenshtein("line", "other_line", 1) >= 0).select("line_id", "other")
    groups = staged(firsts.join(linked, "line_id", "left").select("line_id", F.least("first", "other").alias("keep")), "kept")
    return found.drop("keys").join(groups, "line_id").select(
        "doc_id", "line_no", F.col("keep.doc_id").alias("keep_doc_id"), F.col("keep.line_no").alias("keep_line_no"),
        (F.col("keep") == places).alias("kept"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 1) -> DataFrame:
    """``docs`` with the lines that repeat an earlier one taken out of ``text``."""
    gone = (repeated_lines(docs, least_chars).where("not kept").groupBy(F.col("doc_id").alias("of"))
            .agg(F.collect_set("line_no").alias("gone")))
    # Kept whole as one column, a document's other columns clash with none here.
    rows = docs.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("of"), "left")
    lines = F.filter(F.split("row.text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
