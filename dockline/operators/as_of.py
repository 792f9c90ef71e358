"""Join trips to stations as they were described when the trip began."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.text import trimmed_int, utc_millis
from dockline.operators.trips import TRIP_COLUMNS
from dockline.storage import materialize

HOUR = 3600
VERSION = ["system_code", "last_updated", "fetched_at", "doc_id"]


def timed_trips(trips: DataFrame) -> DataFrame:
    """Trips that start at an exact UTC time, with that time as ``started`` (milliseconds)."""
    return trips.withColumn("started", utc_millis("start_date")).where(F.col("started").isNotNull())


def versions_by_hour(files: DataFrame, hours: DataFrame) -> DataFrame:
    """The files that can be in force in each hour: ``system_code, hour, versions``.

    ``files`` has ``system_code, last_updated``, and ``hours`` has ``system_code,
    hour`` (a number of hours since the epoch).  ``versions`` holds the time of
    the last file before the hour and of those that appear in it.
    """
    events = (files.select("system_code", F.floor(F.col("last_updated") / HOUR).alias("hour"), F.col("last_updated").alias("version"))
              .groupBy("system_code", "hour").agg(F.sort_array(F.collect_set("version")).alias("own"))
              .join(hours.select("system_code", "hour", F.lit(True).alias("wanted")), ["system_code", "hour"], "full"))
    earlier = Window.partitionBy("system_code").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = F.last(F.element_at("own", -1), ignorenulls=True).over(earlier)
    versions = F.array_compact(F.concat(F.array(before), F.coalesce("own", F.array().cast("array<bigint>"))))
    return events.select("system_code", "hour", versions.alias("versions"), "wanted").where("wanted AND size(versions) > 0").drop("wanted")


def enrich_as_of(trips: DataFrame, station_rows: DataFrame) -> DataFrame:
    """Each trip with its start station, from the file in force when it began.

    ``station_rows`` are those of every file
    (:func:`dockline.operators.stations.station_snapshot_rows`).  A trip meets
    only the files of its own hour, and then the stations of one of them that
    bear its code, however many versions there are.  Files that appear later never matter.
    """
    spark = trips.sparkSession
    rows = materialize(spark, station_rows.withColumn("code", trimmed_int("short_name")), "station-versions")
    # Of files with one time, the one fetched last, and of its repeated rows one.
    files = rows.groupBy("system_code", "last_updated").agg(F.max(F.struct("fetched_at", "doc_id")).alias("v")).select(
        "system_code", "last_updated", "v.*")
    files = materialize(spark, files, "station-files")
    named = rows.where("station_id IS NOT NULL AND code IS NOT NULL")
    same = F.lit(True)
    for name in VERSION:
        same = same & named[name].eqNullSafe(files[name])
    stations = named.join(files, same, "left_semi").dropDuplicates(["system_code", "last_updated", "position"])
    stations = materialize(spark, stations.select("system_code", F.col("last_updated").alias("as_of"), "code", "station_id", "name", "capacity"),
                           "stations-as-of")
    systems = materialize(spark, stations.select("system_code", "code").distinct(), "station-codes")

    timed = timed_trips(trips).withColumn("hour", F.floor(F.col("started") / (1000 * HOUR)))
    hours = timed.select(F.col("start_station_code").alias("code"), "hour").distinct().join(systems, "code").select("system_code", "hour").distinct()
    in_force = materialize(spark, versions_by_hour(files, hours), "versions-by-hour")
    dated = (timed.join(systems, timed["start_station_code"] == systems["code"]).drop("code").join(in_force, ["system_code", "hour"])
             .withColumn("as_of", F.array_max(F.filter("versions", lambda v: v * 1000 <= F.col("started")))))
    found = dated.join(stations, (dated["system_code"] == stations["system_code"]) & (dated["as_of"] == stations["as_of"])
                       & (dated["start_station_code"] == stations["code"]))
    return found.select("partition", "offset", *TRIP_COLUMNS, dated["system_code"], "station_id", "name", "capacity", dated["as_of"])
