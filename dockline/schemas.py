"""Table layouts shared by the jobs.

Field lists are given in the order the records are written; readers, writers
and Avro contracts all take their order from here so that a writer and a
reader never disagree on a position.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

# Message topic layout (the Kafka record columns the jobs read and write).
MESSAGE_DDL = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
               "key BINARY, value BINARY")
MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("partition", IntegerType()),
    StructField("offset", LongType()), StructField("timestamp", TimestampType()),
    StructField("key", BinaryType()), StructField("value", BinaryType()),
])

# Landed feed documents: one row per landed JSON file.
FEED_DOC_DDL = ("doc_id BIGINT, file_path STRING, feed STRING, system_code STRING, "
                "fetched_at TIMESTAMP, body STRING")
FEED_DOC_SCHEMA = StructType([
    StructField("doc_id", LongType()), StructField("file_path", StringType()),
    StructField("feed", StringType()), StructField("system_code", StringType()),
    StructField("fetched_at", TimestampType()), StructField("body", StringType()),
])

FEEDS = ("gbfs", "system_information", "station_information", "station_status",
         "system_alerts")

# One parsed trip: the six fields of a trip CSV line.
TRIP_FIELDS = [
    ("start_date", "string"), ("start_station_code", "int"), ("end_date", "string"),
    ("end_station_code", "int"), ("duration_sec", "int"), ("is_member", "int"),
]

# The station dimension: system stamp plus the station attributes trips need.
STATION_DIM_FIELDS = [
    ("system_id", "string"), ("timezone", "string"), ("station_id", "int"),
    ("name", "string"), ("short_name", "string"), ("lat", "double"),
    ("lon", "double"), ("capacity", "int"),
]
STATION_DIM_DDL = ", ".join(f"{n} {t.upper()}" for n, t in STATION_DIM_FIELDS)

# Enriched trip, contract A: trip fields then station fields.
CONTRACT_A_FIELDS = TRIP_FIELDS + STATION_DIM_FIELDS
CONTRACT_A = [n for n, _ in CONTRACT_A_FIELDS]

# Contract B: the same order, with short_name as int and capacity as text.
CONTRACT_B_FIELDS = [(n, {"short_name": "int", "capacity": "string"}.get(n, t))
                     for n, t in CONTRACT_A_FIELDS]

# Header of the hub system's station export.
EXPORT_COLUMNS = [
    "system_id", "timezone", "station_short_name", "station_station_id", "station_name",
    "station_lat", "station_lon", "station_capacity", "station_has_kiosk",
]

# Transit timetable trips file, as typed by its declared schema.
TRANSIT_TRIP_FIELDS = [
    ("route_id", "string"), ("service_id", "string"), ("trip_id", "string"),
    ("trip_headsign", "string"), ("direction_id", "int"), ("shape_id", "int"),
    ("wheelchair_accessible", "int"), ("note_fr", "string"), ("note_en", "string"),
]

# Declared nested layouts of the five feeds, as the feed tables are declared.
FEED_TABLE_DDL = {
    "gbfs": (
        "last_updated STRING, ttl INT, data STRUCT<"
        "en: STRUCT<feeds: ARRAY<STRUCT<name: STRING, url: STRING>>>, "
        "fr: STRUCT<feeds: ARRAY<STRUCT<name: STRING, url: STRING>>>, "
        "es: STRUCT<feeds: ARRAY<STRUCT<name: STRING, url: STRING>>>>"),
    "system_information": (
        "last_updated STRING, ttl INT, data STRUCT<"
        "system_id: STRING, language: STRING, name: STRING, short_name: STRING, "
        "operator: STRING, url: STRING, purchase_url: STRING, start_date: STRING, "
        "phone_number: STRING, email: STRING, feed_contact_email: STRING, timezone: STRING, "
        "license_id: STRING, license_url: STRING, attribution_organization_name: STRING, "
        "attribution_url: STRING, rental_apps: STRUCT<"
        "android: STRUCT<store_uri: STRING, discovery_uri: STRING>, "
        "ios: STRUCT<store_uri: STRING, discovery_uri: STRING>>>"),
    "station_information": (
        "last_updated STRING, ttl INT, data STRUCT<stations: ARRAY<STRUCT<"
        "station_id: STRING, name: STRING, short_name: STRING, lat: DOUBLE, lon: DOUBLE, "
        "address: STRING, cross_street: STRING, region_id: STRING, post_code: STRING, "
        "rental_methods: ARRAY<STRING>, is_virtual_station: BOOLEAN, station_area: STRING, "
        "capacity: INT, vehicle_capacity: STRING, is_valet_station: BOOLEAN, "
        "rental_uris: STRUCT<android: STRING, ios: STRING, web: STRING>, "
        "vehicle_type_capacity: STRING>>>"),
    "station_status": (
        "last_updated STRING, ttl INT, data STRUCT<stations: ARRAY<STRUCT<"
        "station_id: STRING, num_bikes_available: INT, num_bikes_disabled: INT, "
        "num_docks_available: INT, num_docks_disabled: INT, is_installed: BOOLEAN, "
        "is_renting: BOOLEAN, is_returning: BOOLEAN, last_reported: BIGINT, "
        "vehicle_docks_available: ARRAY<STRUCT<vehicle_type_ids: ARRAY<STRING>, count: INT>>, "
        "vehicles: ARRAY<STRUCT<bike_id: STRING, is_reserved: BOOLEAN, is_disabled: BOOLEAN, "
        "vehicle_type_id: STRING, current_range_meters: DOUBLE>>>>>"),
    "system_alerts": (
        "last_updated STRING, ttl INT, data STRUCT<alerts: ARRAY<STRUCT<"
        "alert_id: STRING, type: STRING, times: ARRAY<STRUCT<start: STRING, end: STRING>>, "
        "station_ids: ARRAY<STRING>, region_ids: ARRAY<STRING>, url: STRING, summary: STRING, "
        "description: STRING, last_updated: STRING>>>"),
}


def ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"{n} {t.upper()}" for n, t in fields)
