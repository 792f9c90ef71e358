"""Trip messages: parsing, quarantine, samples and replay audit.

A trip message carries one CSV line
``start_date,start_station_code,end_date,end_station_code,duration_sec,is_member``.
A line is valid when it has at least six comma-separated fields and fields 2,
4, 5 and 6 are each an optional sign and ASCII digits within 32-bit range;
extra fields are ignored and dates stay text.  Parsing is a projection and a
filter on each message, so it never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.text import exact_int, int_key, int_key_col, utc_millis, utf8
from dockline.operators.rows import drop_if, keep_if, require

TRIP_COLUMNS = ["start_date", "start_station_code", "end_date", "end_station_code",
                "duration_sec", "is_member"]


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def trip_validity(line: Column) -> tuple[Column, Column]:
    """``(fields, valid)`` of a trip line."""
    f = _fields(line)
    ints = [exact_int(F.get(f, i)) for i in (1, 3, 4, 5)]
    valid = F.size(f) >= 6
    for c in ints:
        valid = valid & c.isNotNull()
    return f, F.coalesce(valid, F.lit(False))


def with_trip_fields(messages: DataFrame) -> DataFrame:
    """Add ``line``, ``valid`` and the six typed trip fields (NULL when invalid).

    Each field is split and typed once; validity is then a check for NULLs.
    """
    df = messages.withColumn("line", utf8("value"))
    df = df.withColumn("_f", _fields(F.col("line")))
    typed = {
        "start_date": F.get("_f", 0), "start_station_code": exact_int(F.get("_f", 1)),
        "end_date": F.get("_f", 2), "end_station_code": exact_int(F.get("_f", 3)),
        "duration_sec": exact_int(F.get("_f", 4)), "is_member": exact_int(F.get("_f", 5)),
    }
    df = df.select("*", *[e.alias(f"_{n}") for n, e in typed.items()])
    valid = (F.size("_f") >= 6) & F.is_valid_utf8(F.col("value").cast("string"))
    for n in ("start_station_code", "end_station_code", "duration_sec", "is_member"):
        valid = valid & F.col(f"_{n}").isNotNull()
    df = df.withColumn("valid", F.coalesce(valid, F.lit(False)))
    df = df.select(*[c for c in messages.columns], "line", "valid",
                   *[F.when(F.col("valid"), F.col(f"_{n}")).alias(n) for n in typed])
    return df


def parse_trips(messages: DataFrame, on_error: str = "fail"):
    """Typed trips with their message position.

    ``on_error``: ``"fail"`` stops the job at the first invalid line,
    ``"drop"`` leaves invalid lines out, ``"quarantine"`` returns
    ``(trips, rejects)`` where rejects are :func:`quarantine_trips` rows.
    """
    df = with_trip_fields(messages)
    cols = ["partition", "offset"] + TRIP_COLUMNS
    if on_error == "fail":
        where = F.concat(F.lit("invalid trip line at partition "), F.col("partition").cast("string"),
                         F.lit(" offset "), F.col("offset").cast("string"))
        return require(df, "valid", where, cols)
    rows = keep_if(df, "valid", cols)
    if on_error == "drop":
        return rows
    if on_error == "quarantine":
        return rows, _rejects(df)
    raise ValueError(f"unknown on_error: {on_error}")


def _rejects(df: DataFrame) -> DataFrame:
    n = F.size(_fields(F.coalesce(F.col("line"), F.lit(""))))
    reason = F.when(n < 6, F.lit("fields")).otherwise(F.lit("number"))
    return drop_if(df.withColumn("reason", reason), "valid",
                   ["partition", "offset", "line", "reason"])


def quarantine_trips(messages: DataFrame) -> DataFrame:
    """Invalid trip lines with position, the line as text and a reason."""
    return _rejects(with_trip_fields(messages))


def distinct_rides(messages: DataFrame) -> DataFrame:
    """Each valid trip once, however often it was published.

    ``day`` is the UTC date of its start, NULL where ``start_date`` is no exact
    time; ``first_seen`` is the least timestamp of its messages.
    """
    day = F.when(utc_millis("start_date").isNotNull(), F.substring("start_date", 1, 10).try_cast("date"))
    return (keep_if(with_trip_fields(messages), "valid", [*TRIP_COLUMNS, "timestamp"])
            .groupBy(*TRIP_COLUMNS).agg(F.min("timestamp").alias("first_seen")).withColumn("day", day))


def head_lines(messages: DataFrame, n: int, skip: int = 0) -> DataFrame:
    """The first ``n`` lines after ``skip`` in (partition, offset) order.

    A global top-k: each task keeps its own first ``skip + n`` rows before the
    single final merge, so only ``tasks x (skip + n)`` rows meet in one place.
    """
    ordered = messages.orderBy("partition", "offset").limit(skip + n)
    if skip:
        ordered = ordered.offset(skip)
    return ordered.select("partition", "offset", utf8("value").alias("line"), "value")


def sequence_keys(sample: DataFrame) -> DataFrame:
    """Number a bounded, ordered sample from 1 and key each message by its number.

    The window has no partition key, so it must only ever see a bounded
    sample such as :func:`head_lines` output.
    """
    w = Window.orderBy("partition", "offset")
    seq = sample.withColumn("seq", F.row_number().over(w).cast("int"))
    return seq.select("seq", int_key_col("seq").alias("key"), "value")


def publish_with_key(messages: DataFrame, key: int) -> DataFrame:
    """Every message re-published under a constant 4-byte integer key."""
    return messages.select(F.col("partition").alias("source_partition"),
                           F.col("offset").alias("source_offset"),
                           int_key(key).alias("key"), "value")


def replay_audit(messages: DataFrame) -> DataFrame:
    """Lines published more than once, with copy counts and first/last time.

    Most lines are unique, so grouping the raw bytes would shuffle the whole
    topic.  Instead a first pass groups an 8-byte hash of each line (with its
    partial per-task counts) to find the hashes seen more than once; only the
    messages with such a hash are then grouped by their exact bytes.  A hash
    collision only adds a candidate, which the exact grouping discards, so the
    result is exact.
    """
    present = messages.where(F.col("value").isNotNull()).select(
        "value", "timestamp", F.xxhash64("value").alias("h"))
    repeated = (present.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
                       .where(F.col("n") > 1).select("h"))
    candidates = present.join(repeated, "h", "left_semi")
    g = (candidates.groupBy("value")
                   .agg(F.count(F.lit(1)).alias("copies"),
                        F.min("timestamp").alias("first_seen"),
                        F.max("timestamp").alias("last_seen"))
                   .where(F.col("copies") > 1))
    return g.select(utf8("value").alias("line"), "copies", "first_seen", "last_seen")
