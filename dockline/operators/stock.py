"""A station's bike count against the trips that start and end there."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.text import trimmed_int, utc_millis


def trip_ends(rides: DataFrame) -> DataFrame:
    """``code, at, departures, arrivals``: trips per station code and second.

    Reports carry whole seconds, so a time counts as the second that it falls in
    or ends.  Trips without an exact start and end are left out.  The busiest
    station has one row a second at most, however many trips it has.
    """
    second = lambda name: F.ceil(utc_millis(name) / 1000)
    timed = rides.select("start_station_code", "end_station_code", second("start_date").alias("start"), second("end_date").alias("end")).where(
        "start IS NOT NULL AND end IS NOT NULL")
    one = lambda code, at, departures: F.struct(F.col(code).alias("code"), F.col(at).alias("at"), F.lit(departures).alias("departures"),
                                                F.lit(1 - departures).alias("arrivals"))
    ends = timed.select(F.inline(F.array(one("start_station_code", "start", 1), one("end_station_code", "end", 0))))
    return ends.groupBy("code", "at").agg(F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals"))


def reconcile_stock(reports: DataFrame, snapshot: DataFrame, rides: DataFrame) -> DataFrame:
    """What trips do not explain of the change between a station's successive reports.

    ``unexplained`` is above 0 where bikes were brought, and below 0 where they
    were taken or went missing.  Reports without a number of available bikes are
    passed over.  Stations are found by the number in their short name; those
    without one, or that share it within their system, are left out.
    """
    station = ["system_code", "station_id"]
    codes = (snapshot.select("system_code", "station_id", trimmed_int("short_name").alias("code")).where("code IS NOT NULL")
             .groupBy("system_code", "code").agg(F.min("station_id").alias("station_id"), F.count("*").alias("n")).where("n = 1").drop("n"))
    none = F.lit(0).cast("long")
    counts = reports.where("no_bikes IS NOT NULL").join(codes, station).select(
        *station, "at", (F.col("no_bikes") + F.coalesce("disabled", none)).alias("bikes"), none.alias("departures"), none.alias("arrivals"))
    moved = trip_ends(rides).join(codes, "code").select(*station, "at", F.lit(None).cast("long").alias("bikes"), "departures", "arrivals")
    # Totals up to a report include the trips of its own second.
    in_time = Window.partitionBy(*station).orderBy("at")
    totals = counts.unionByName(moved).select(*station, "at", "bikes", *(F.sum(c).over(in_time).alias(c) for c in ("departures", "arrivals"))).where(
        "bikes IS NOT NULL")
    before = lambda name: F.lag(name).over(in_time)
    steps = totals.select(*station, before("at").alias("from"), "at", before("bikes").alias("bikes_before"), F.col("bikes").alias("bikes_after"),
                          *((F.col(c) - before(c)).alias(c) for c in ("departures", "arrivals"))).where("from IS NOT NULL")
    return steps.select(*station, F.timestamp_seconds("from").alias("from_time"), F.timestamp_seconds("at").alias("to_time"), "bikes_before", "bikes_after",
                        "departures", "arrivals", F.expr("bikes_after - bikes_before + departures - arrivals").alias("unexplained"))
