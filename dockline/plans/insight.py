"""Jobs that bring trips, stations and status reports together.

Each job takes the session and the folder that holds the input tables as
``<name>.parquet``, and returns the result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import as_of, daily, enrich, fleet, flatten, forecast, profile, reconcile, stations, stock
from dockline.operators.nearest import nearest
from dockline.operators.rows import keep_if
from dockline.operators.trips import TRIP_COLUMNS, distinct_rides, with_trip_fields
from dockline.plans.feeds import feed_docs, station_current_status, station_latest_snapshot
from dockline.plans.fleet import status_documents
from dockline.plans.trips import stored_dimension, trip_enrichment_batch, trip_lines_parse, trip_messages
from dockline.session import table_path
from dockline.sources.feeds import read_feed_table, usable_documents, with_document
from dockline.storage import materialize
from dockline.streaming.trips import enriched_trip_consume


def trip_enrichment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with its start station as the feed described it when the trip began."""
    rows = stations.station_snapshot_rows(feed_docs(spark, data_dir, ["station_information"]), every_file=True)
    return as_of.enrich_as_of(trip_lines_parse(spark, data_dir), rows)


def nearest_available_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station that can't rent out a bike now, the nearest of its system that can."""
    places = station_latest_snapshot(spark, data_dir).where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180")
    status = station_current_status(spark, data_dir).select("system_code", "station_id", "is_renting", F.col("num_bikes_available").alias("bikes"))
    can = F.coalesce(F.col("is_renting") & (F.col("bikes") > 0), F.lit(False))
    now = materialize(spark, places.select("system_code", "station_id", "lat", "lon").join(status, ["system_code", "station_id"])
                      .withColumn("can", can), "stations-now")
    found = nearest(now.where("not can"), now.where("can"), "system_code", "station_id")
    there = now.where("can").select("system_code", F.col("station_id").alias("nearest"), F.col("bikes").alias("bikes_available"))
    return found.join(there, ["system_code", "nearest"]).select(
        "system_code", "station_id", F.col("nearest").alias("nearest_station_id"), "distance_m", "bikes_available")


def trip_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly departures of the last week per station, beside a forecast from earlier trips."""
    return forecast.forecast_last_week(trip_lines_parse(spark, data_dir))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that landed feed files hold, with its JSON types, counts and dates."""
    columns = ("system_code", "feed", "fetched_at", "body")
    docs = [read_feed_table(spark, table_path(data_dir, name)).select(*columns) for name in ("feed_docs", "vehicle_status_docs")]
    return profile.field_profile(keep_if(with_document(docs[0].unionByName(docs[1])), "usable", ["system_code", "feed", "fetched_at", "doc"]))


def enriched_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips that never arrived at their topic, and those that arrived too often."""
    identity = [*TRIP_COLUMNS, "system_id", "station_id"]
    return reconcile.reconcile(trip_enrichment_batch(spark, data_dir), enriched_trip_consume(spark, data_dir), identity,
                               {"start_day": F.substring("start_date", 1, 10), "start_station_code": F.col("start_station_code")})


def system_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, members, empty stations and alerts in force, per system and day."""
    alerts = usable_documents(feed_docs(spark, data_dir, ["system_alerts"]), columns=("system_code", "doc"))
    return daily.daily_report(trip_lines_parse(spark, data_dir), station_latest_snapshot(spark, data_dir),
                              fleet.station_reports(status_documents(spark, data_dir)), flatten.alert_periods(alerts, keep=["system_code"]))


def vehicle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides of fleets that publish no trips, from where their vehicles are docked."""
    return fleet.vehicle_moves(status_documents(spark, data_dir))


def trip_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start codes whose trips enrichment loses or multiplies, and whether they were ever known."""
    trips = keep_if(with_trip_fields(trip_messages(spark, data_dir)), "valid", ["start_station_code", "timestamp"])
    ever = stations.station_snapshot_rows(feed_docs(spark, data_dir, ["station_information"]), every_file=True)
    return enrich.match_audit(trips, stored_dimension(spark, data_dir), ever)


def bike_stock_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each station's bike count changed between reports, beside the trips that explain it."""
    docs = read_feed_table(spark, table_path(data_dir, "feed_docs"), ["station_status"]).select("system_code", "body")
    reports = fleet.station_reports(keep_if(with_document(docs, spelled=True), "usable"))
    return stock.reconcile_stock(reports, station_latest_snapshot(spark, data_dir), distinct_rides(trip_messages(spark, data_dir)))
