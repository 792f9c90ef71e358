"""Aggregate views over trips and station status.

Both are hash aggregations whose map-side step combines rows per task before
the shuffle, so a hot start station or a system with most of the snapshots
sends one partial row per task and key, not all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_occupancy_hourly(status: DataFrame) -> DataFrame:
    """Per system, station and UTC hour of the snapshot: how many snapshots,
    and the mean, least and greatest bikes and docks available.

    ``status`` has station status rows with ``system_code`` and the snapshot's
    ``last_updated`` (epoch seconds); rows without a time or station id are
    left out.
    """
    rows = status.where(F.col("last_updated").isNotNull() & F.col("station_id").isNotNull())
    # Whole UTC hours, independent of the session time zone.
    hour = F.timestamp_seconds(F.col("last_updated") - F.pmod(F.col("last_updated"), F.lit(3600)))
    return (rows.groupBy("system_code", "station_id", hour.alias("hour"))
                .agg(F.count(F.lit(1)).alias("snapshots"),
                     F.avg("num_bikes_available").alias("avg_bikes_available"),
                     F.min("num_bikes_available").alias("min_bikes_available"),
                     F.max("num_bikes_available").alias("max_bikes_available"),
                     F.avg("num_docks_available").alias("avg_docks_available"),
                     F.min("num_docks_available").alias("min_docks_available"),
                     F.max("num_docks_available").alias("max_docks_available")))


def trip_flows_daily(trips: DataFrame) -> DataFrame:
    """Trips per day (of the start date text) and start/end station code pair,
    with mean duration and the share ridden by members."""
    day = F.substring("start_date", 1, 10)
    return (trips.groupBy(day.alias("day"), "start_station_code", "end_station_code")
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.avg("duration_sec").alias("avg_duration_sec"),
                      F.avg((F.col("is_member") == 1).cast("int")).alias("member_share")))


def station_balance_daily(trips: DataFrame) -> DataFrame:
    """Per start-date day and station code: departures, arrivals and their
    difference (positive: the station empties and needs bikes brought in).

    Each trip yields two rows (its start with -1, its end with +1); one
    aggregation with map-side combine then counts both directions, so a hot
    station costs one partial row per task.
    """
    day = F.substring("start_date", 1, 10)
    legs = trips.select(day.alias("day"), F.explode(F.array(
        F.struct(F.col("start_station_code").alias("station_code"), F.lit(1).alias("out"),
                 F.lit(0).alias("in")),
        F.struct(F.col("end_station_code").alias("station_code"), F.lit(0).alias("out"),
                 F.lit(1).alias("in")))).alias("leg"))
    return (legs.groupBy("day", F.col("leg.station_code").alias("station_code"))
                .agg(F.sum("leg.out").cast("bigint").alias("departures"),
                     F.sum("leg.in").cast("bigint").alias("arrivals"))
                .withColumn("net_outflow", F.col("departures") - F.col("arrivals")))


def fetch_rows(docs: DataFrame) -> DataFrame:
    """One row per fetched document: ``system_code, feed, doc_id``, fetch time
    ``ts`` (epoch seconds), its UTC ``day``, document time ``lu`` and ``ttl``.

    ``docs`` has ``system_code, feed, fetched_at, doc_id`` and the parsed
    ``doc`` (NULL when unusable).
    """
    from dockline.functions import json as J

    return docs.select(
        "system_code", "feed", "doc_id", (F.unix_micros("fetched_at") / 1e6).alias("ts"),
        F.date_from_unix_date(F.floor(F.unix_micros("fetched_at") / 86_400_000_000).cast("int"))
         .alias("day"),
        J.epoch_value("doc").alias("lu"), J.json_int("doc", "$.ttl").alias("ttl"))


def feed_freshness_daily(rows: DataFrame) -> DataFrame:
    """Per system, feed and UTC day of fetching: how many fetches, the newest
    document time, the largest lag of a fetch behind its document time, the
    largest gap between consecutive fetches, and how many gaps exceeded the
    previous document's ttl.

    ``rows`` are :func:`fetch_rows`.  Consecutive fetches are paired by
    :func:`with_previous`, whose windows hold at most one day of one feed's
    fetches even for the busiest system; the first fetch of a day is paired
    with the previous day's last.
    """
    paired = with_previous(rows, ["system_code", "feed"], ["ts", "doc_id"], "day", ["ts", "ttl"])
    gap = F.col("ts") - F.col("prev_ts")
    return (paired.groupBy("system_code", "feed", "day")
                  .agg(F.count(F.lit(1)).alias("fetches"),
                       F.max("lu").alias("newest_last_updated"),
                       F.max(F.col("ts") - F.col("lu")).alias("max_lag_sec"),
                       F.max(gap).alias("max_gap_sec"),
                       F.coalesce(F.sum((gap > F.col("prev_ttl")).cast("int")), F.lit(0))
                        .cast("bigint").alias("ttl_breaches")))


def station_status_gaps(rows: DataFrame) -> DataFrame:
    """Silences in a station's status reporting: consecutive status documents
    holding the station whose document times lie further apart than the
    earlier document's ttl.

    ``rows`` are status rows with ``system_code, station_id, last_updated``
    (document time), ``ttl``, ``fetched_at``, ``doc_id`` and ``position``.
    Consecutive appearances are paired by :func:`with_previous`, whose windows
    hold at most one day of one station's snapshots.
    """
    rows = (rows.where(F.col("last_updated").isNotNull() & F.col("station_id").isNotNull())
                .withColumn("day", F.floor(F.col("last_updated") / 86400)))
    paired = with_previous(rows, ["system_code", "station_id"],
                           ["last_updated", "fetched_at", "doc_id", "position"], "day",
                           ["last_updated", "ttl"])
    gap = F.col("last_updated") - F.col("prev_last_updated")
    return paired.where(gap > F.col("prev_ttl")).select(
        "system_code", "station_id", F.col("prev_last_updated").alias("gap_start"),
        F.col("last_updated").alias("gap_end"), gap.alias("gap_sec"),
        F.col("prev_ttl").alias("ttl"))


def with_previous(rows: DataFrame, keys: list[str], order: list[str], day: str,
                  carry: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the previous row
    of the same key, in ``order``.

    The ordering window is partitioned by key and ``day`` so no group holds
    more than a day of one key's rows; the first row of a day takes the
    previous day's last row, found by a second window over one row per key
    and day.  ``rows`` is read twice (once per window), so callers pass a
    stored table rather than an expensive derivation.
    """
    from pyspark.sql import Window

    within = Window.partitionBy(*keys, day).orderBy(*order)
    out = rows.withColumn("_first", F.row_number().over(within) == 1)
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(within))
    fields = list(order) + [c for c in carry if c not in order]
    days = rows.groupBy(*keys, day).agg(F.max(F.struct(*fields)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(day)
    days = days.select(*keys, day, F.lag("_last").over(across).alias("_prev_last"))
    out = out.join(days, [*keys, day], "left")
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col("_prev_last")[c])
                             .otherwise(F.col(f"prev_{c}")))
    return out.drop("_first", "_prev_last")


def station_attribute_changes(rows: DataFrame) -> DataFrame:
    """Each change of a station's name, short name or capacity between its
    consecutive appearances in information documents.

    ``rows`` are station snapshot rows (``system_code, station_id,
    last_updated, fetched_at, doc_id, position, name, short_name,
    capacity``).  A NULL and a value count as different; the first
    appearance of a station is not a change.
    """
    attrs = ["name", "short_name", "capacity"]
    rows = rows.withColumn("day", F.floor(F.col("last_updated") / 86400))
    paired = with_previous(rows, ["system_code", "station_id"],
                           ["last_updated", "fetched_at", "doc_id", "position"], "day",
                           attrs + ["last_updated"])
    changed = None
    for a in attrs:
        diff = ~F.col(a).eqNullSafe(F.col(f"prev_{a}"))
        changed = diff if changed is None else changed | diff
    return (paired.where(F.col("prev_last_updated").isNotNull() & changed)
                  .select("system_code", "station_id", F.col("last_updated").alias("changed_at"),
                          "prev_name", "name", "prev_short_name", "short_name",
                          "prev_capacity", "capacity"))


def trip_durations_by_station(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per start station code and rider kind (member or not): trips, mean,
    median, 90th percentile and longest duration in seconds.

    Percentiles are ``percentile_approx`` sketches: mergeable partial
    aggregates, so the hot start station is summarised per task before the
    shuffle; with ``accuracy`` a the rank error is at most 1/a of the group size.
    """
    return (trips.groupBy("start_station_code", (F.col("is_member") == 1).alias("member"))
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.avg("duration_sec").alias("avg_duration_sec"),
                      F.percentile_approx("duration_sec", 0.5, accuracy).alias("p50_duration_sec"),
                      F.percentile_approx("duration_sec", 0.9, accuracy).alias("p90_duration_sec"),
                      F.max("duration_sec").alias("max_duration_sec")))


def dock_availability_hourly(docks: DataFrame) -> DataFrame:
    """Per system, station, vehicle type and UTC hour of the snapshot: how many
    reports, and the mean and least number of docks available for that type.

    ``docks`` are per-type dock rows with ``system_code`` and the snapshot's
    ``last_updated``; rows without a time, station or type are left out.
    """
    rows = docks.where(F.col("last_updated").isNotNull() & F.col("station_id").isNotNull()
                       & F.col("vehicle_type_id").isNotNull())
    hour = F.timestamp_seconds(F.col("last_updated") - F.pmod(F.col("last_updated"), F.lit(3600)))
    return (rows.groupBy("system_code", "station_id", "vehicle_type_id", hour.alias("hour"))
                .agg(F.count(F.lit(1)).alias("reports"),
                     F.avg("count").alias("avg_docks_available"),
                     F.min("count").alias("min_docks_available")))
