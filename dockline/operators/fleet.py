"""How a fleet is used: vehicle range, stations without bikes or docks, bikes out.

Status documents come with ``system_code`` and the parsed ``doc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions import json as J
from dockline.functions.text import utc_millis

HOUR_MS = 3_600_000


def _station_elements(docs: DataFrame) -> DataFrame:
    """``system_code, at`` (document time in epoch seconds) and each station ``e``.

    Documents whose time is not one to ten digits are left out.
    """
    is_time = J.text("doc", "$.last_updated").rlike(r"\A[0-9]{1,10}\z")
    return (docs.select("system_code", F.when(is_time, J.epoch_value("doc")).alias("at"),
                        F.explode(J.variant_array("doc", "$.data.stations")).alias("e"))
                .where(F.col("at").isNotNull()))


def vehicle_range_by_type_hourly(docs: DataFrame) -> DataFrame:
    """Docked vehicles per system, vehicle type and UTC hour, with their mean and
    least remaining range.

    Reports that agree in everything count once, so documents fetched again
    change nothing.  Reports are summed up per vehicle before they are summed up
    per type, so a large fleet is spread over many tasks.
    """
    reports = (_station_elements(docs)
               .select("system_code", "at", F.explode(J.variant_array("e", "$.vehicles")).alias("v"))
               .select("system_code", "at", J.text("v", "$.bike_id").alias("bike_id"),
                       J.text("v", "$.vehicle_type_id").alias("vehicle_type_id"),
                       J.json_number("v", "$.current_range_meters").alias("range"))
               .where(F.col("bike_id").isNotNull()).distinct())
    hour = F.timestamp_seconds(F.col("at") - F.col("at") % 3600)
    keys = ["system_code", "vehicle_type_id", "hour"]
    vehicles = reports.groupBy("system_code", "vehicle_type_id", hour.alias("hour"), "bike_id").agg(
        F.sum("range").alias("total"), F.count("range").alias("ranges"), F.min("range").alias("least"))
    return vehicles.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("vehicles"), F.try_divide(F.sum("total"), F.sum("ranges")).alias("mean_range"),
        F.min("least").alias("min_range"))


def station_reports(docs: DataFrame) -> DataFrame:
    """``system_code, station_id, at, no_bikes, no_docks, disabled``: the bikes and
    docks each station had left at each document time, and its bikes out of order.
    Documents fetched again change nothing."""
    count = lambda name: F.max(J.json_int("e", f"$.{name}", "bigint"))
    return (_station_elements(docs).groupBy("system_code", J.text("e", "$.station_id").alias("station_id"), "at")
            .agg(count("num_bikes_available").alias("no_bikes"), count("num_docks_available").alias("no_docks"),
                 count("num_bikes_disabled").alias("disabled"))
            .where(F.col("station_id").isNotNull()))


def station_outages(docs: DataFrame) -> DataFrame:
    """Spells in which a station had no bikes to rent or no free docks.

    A spell is an unbroken run of reports with a count of 0.  It ends with the
    station's next report; silence does not end it.  Reports whose count is not
    a JSON integer say nothing about that count.
    """
    reports = (station_reports(docs)
               .unpivot(["system_code", "station_id", "at"], ["no_bikes", "no_docks"], "kind", "left")
               .where(F.col("left").isNotNull()))
    # A station has one report for each document time; the window keeps none of them.
    in_time = Window.partitionBy("system_code", "station_id", "kind").orderBy("at")
    runs = reports.select("system_code", "station_id", "kind", "at", "left", F.lead("at").over(in_time).alias("next"),
                          F.count_if(F.col("left") != 0).over(in_time).alias("run")).where("left = 0")
    spells = runs.groupBy("system_code", "station_id", "kind", "run").agg(
        F.min("at").alias("started"), F.max_by("next", "at").alias("ended"), F.count(F.lit(1)).alias("reports"))
    return spells.select("system_code", "station_id", "kind", F.timestamp_seconds("started").alias("started"),
                         F.timestamp_seconds("ended").alias("ended"), (F.col("ended") - F.col("started")).alias("seconds"),
                         "reports")


def trip_count_changes(trips: DataFrame) -> DataFrame:
    """``at, change``: by how much the trips underway change at each millisecond."""
    times = trips.select(utc_millis("start_date").alias("start"), utc_millis("end_date").alias("end")).where("end > start")
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("change"))
    return times.select(F.inline(F.array(change("start", 1), change("end", -1)))).groupBy("at").agg(F.sum("change").alias("change"))


def bikes_in_use_hourly(changes: DataFrame) -> DataFrame:
    """Most and mean trips underway in each UTC hour that has any.

    ``changes`` are :func:`trip_count_changes`, stored, since they are read twice.
    Only one row per hour is put in order across all time; within an hour, the
    changes are added up from the level at which it began.
    """
    changes = changes.withColumn("hour", F.floor(F.col("at") / HOUR_MS))
    by_hour = Window.orderBy("hour")
    hours = changes.groupBy("hour").agg(F.sum("change").alias("net")).select(
        "hour", (F.sum("net").over(by_hour) - F.col("net")).alias("before"), F.sum("net").over(by_hour).alias("after"),
        F.lead("hour").over(by_hour).alias("next"))
    # Hours without a change lie between two that have one.
    last = F.when(F.col("after") > 0, F.col("next") - 1).otherwise(F.col("hour"))
    began = hours.select(F.col("hour").alias("first"), "before", "after", F.explode(F.sequence("hour", last)).alias("hour")).select(
        (F.col("hour") * HOUR_MS).alias("at"), F.when(F.col("hour") == F.col("first"), F.col("before")).otherwise(F.col("after")).alias("change"), "hour")
    in_hour = Window.partitionBy("hour").orderBy("at")
    until = F.coalesce(F.lead("at").over(in_hour), (F.col("hour") + 1) * HOUR_MS)
    levels = changes.unionByName(began).select("hour", F.sum("change").over(in_hour).alias("level"), (until - F.col("at")).alias("ms"))
    return levels.groupBy("hour").agg(F.max("level").alias("peak"), (F.sum(F.col("level") * F.col("ms")) / HOUR_MS).alias("mean_in_use")).where(
        "peak > 0").select(F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "peak", "mean_in_use")


def vehicle_moves(docs: DataFrame) -> DataFrame:
    """Every ride that shows in where vehicles are docked from document to document.

    A vehicle listed at several stations at one time counts at the smallest
    station id.  Documents fetched again, and their order, change nothing; rides
    back to the same station don't show.
    """
    seen = (_station_elements(docs)
            .select("system_code", "at", J.text("e", "$.station_id").alias("station_id"), F.explode(J.variant_array("e", "$.vehicles")).alias("v"))
            .select("system_code", "at", "station_id", J.text("v", "$.bike_id").alias("bike_id"))
            .where("station_id IS NOT NULL AND bike_id IS NOT NULL")
            .groupBy("system_code", "bike_id", "at").agg(F.min("station_id").alias("station_id")))
    track = Window.partitionBy("system_code", "bike_id").orderBy("at")
    steps = seen.select("system_code", "bike_id", F.lag("station_id").over(track).alias("from_station_id"),
                        F.timestamp_seconds(F.lag("at").over(track)).alias("last_seen"),
                        F.col("station_id").alias("to_station_id"), F.timestamp_seconds("at").alias("arrived_by"))
    return steps.where("from_station_id <> to_station_id")
