"""Forecast hourly departures per station from past trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.operators.as_of import timed_trips
from dockline.storage import materialize

DAY_MS, HOUR_MS, TEST_DAYS = 86_400_000, 3_600_000, 7


def station_profile(history: DataFrame, days: int) -> DataFrame:
    """Expected departures of every station in each hour of day: ``code, of_day, forecast``.

    ``history`` has ``code, of_day, trips``, summed over ``days`` days.  At
    first every station is taken to follow the common daily curve, at its own
    level.  How far stations really stray from it, beyond chance, says how much
    a station's own hours count: each hour's factor has a gamma prior around 1,
    and trips are Poisson counts.  Where stations do not stray, nothing changes.
    """
    codes = history.groupBy("code").agg(F.sum("trips").alias("of_code"))
    hours = history.groupBy("of_day").agg(F.sum("trips").alias("of_hour"))
    total = history.agg(F.sum("trips")).first()[0] or 1
    every = codes.select("code", "of_code", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))
    cells = (every.join(F.broadcast(hours), "of_day", "left").join(history, ["code", "of_day"], "left")
             .select("code", "of_day", F.coalesce("trips", F.lit(0)).alias("trips"),
                     (F.col("of_code") * F.coalesce("of_hour", F.lit(0)) / total).alias("usual")))
    beyond, scale = cells.agg(F.sum(F.pow(F.col("trips") - F.col("usual"), 2) - F.col("usual")), F.sum(F.pow("usual", 2))).first()
    spread = max((beyond or 0.0) / (scale or 1.0), 0.0)
    factor = (1 + spread * F.col("trips")) / (1 + spread * F.col("usual"))
    return cells.select("code", "of_day", (F.col("usual") * factor / days).alias("forecast"))


def forecast_last_week(trips: DataFrame) -> DataFrame:
    """Departures in each hour of the last seven days, beside their forecast.

    One row for each station with earlier trips and each hour.  The forecast is
    learned from the trips before that week only.  Trips without an exact start
    time are left out.
    """
    hourly = timed_trips(trips).groupBy(F.col("start_station_code").alias("code"), F.floor(F.col("started") / HOUR_MS).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    hourly = materialize(trips.sparkSession, hourly, "hourly-departures")
    first, last = (h and h // 24 for h in hourly.agg(F.min("hour"), F.max("hour")).first())
    begin = (last or 0) - TEST_DAYS + 1
    history = hourly.where(F.col("hour") < begin * 24).groupBy("code", F.pmod("hour", F.lit(24)).cast("int").alias("of_day")).agg(
        F.sum("trips").alias("trips"))
    profile = station_profile(history, max(begin - (first or 0), 1))
    days = F.explode(F.sequence(F.lit(begin), F.lit(begin + TEST_DAYS - 1)))
    week = profile.select("code", "of_day", "forecast", days.alias("day")).withColumn("hour", F.col("day") * 24 + F.col("of_day"))
    return week.join(hourly, ["code", "hour"], "left").select(
        F.col("code").alias("start_station_code"), F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        F.coalesce("trips", F.lit(0)).cast("long").alias("actual"), "forecast")
