"""The daily scorecard of systems: trips, empty stations and alerts in force."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.text import trimmed_int
from dockline.operators.as_of import timed_trips
from dockline.storage import materialize

DAY = 86_400
COUNTS = ["departures", "member_departures", "reports", "empty_reports"]
DIGITS = r"\A[0-9]+\z"
#: Stands for epoch seconds that no long can hold.
FAR_FUTURE = 1 << 62


def departures_daily(trips: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Departures per system and day, by the codes of its current stations.

    Trips are counted per code before systems come in, so a busy station is one
    row a day.  Stations that share a code count once.
    """
    by_code = timed_trips(trips).groupBy(F.col("start_station_code").alias("code"), F.floor(F.col("started") / (1000 * DAY)).alias("day")).agg(
        F.count(F.lit(1)).alias("departures"), F.count_if(F.col("is_member") == 1).alias("member_departures"))
    codes = snapshot.select("system_code", trimmed_int("short_name").alias("code")).where("code IS NOT NULL").distinct()
    return by_code.join(codes, "code").groupBy("system_code", "day").agg(
        F.sum("departures").alias("departures"), F.sum("member_departures").alias("member_departures"))


def reports_daily(reports: DataFrame) -> DataFrame:
    """Reports of bikes per system and day, and those that say there are none."""
    return reports.where("no_bikes IS NOT NULL").groupBy("system_code", F.floor(F.col("at") / DAY).alias("day")).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if(F.col("no_bikes") == 0).alias("empty_reports"))


def alerts_daily(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct alerts in force per system and day.

    ``periods`` has ``system_code, alert_id, start, end`` with epoch seconds as
    digits; without an end an alert stays in force.  Each period is spread over
    the days between the system's first and last of ``days`` only.
    """
    span = days.groupBy("system_code").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    seconds = lambda c: F.when(F.col(c).rlike(DIGITS), F.coalesce(F.col(c).try_cast("long"), F.lit(FAR_FUTURE)))
    timed = (periods.where("alert_id IS NOT NULL").select("system_code", "alert_id", seconds("start").alias("s"), seconds("end").alias("e"),
                                                          F.col("end").isNull().alias("lasting"))
             .where("s IS NOT NULL AND (lasting OR e IS NOT NULL)").distinct().join(span, "system_code"))
    # In force on a day when it starts before the day's end and ends after the day's start.
    first = F.greatest(F.col("first"), F.floor(F.col("s") / DAY))
    last = F.when(F.col("lasting"), F.col("last")).otherwise(F.least(F.col("last"), F.ceil(F.col("e") / DAY) - 1))
    ranged = timed.select("system_code", "alert_id", first.alias("a"), last.alias("b")).where("a <= b")
    spread = ranged.select("system_code", "alert_id", F.explode(F.sequence("a", "b")).alias("day"))
    return spread.distinct().groupBy("system_code", "day").agg(F.count(F.lit(1)).alias("alerts"))


def daily_report(trips: DataFrame, snapshot: DataFrame, reports: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per system and UTC day with a departure or a station report."""
    none = F.lit(0).cast("long")
    parts = [departures_daily(trips, snapshot), reports_daily(reports)]
    parts = [p.select("system_code", "day", *[F.col(c) if c in p.columns else none.alias(c) for c in COUNTS]) for p in parts]
    days = reduce(DataFrame.unionByName, parts).groupBy("system_code", "day").agg(*[F.sum(c).alias(c) for c in COUNTS])
    days = materialize(trips.sparkSession, days, "system-days")
    return days.join(alerts_daily(periods, days), ["system_code", "day"], "left").select(
        "system_code", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), *COUNTS, F.coalesce("alerts", none).alias("alerts"))
