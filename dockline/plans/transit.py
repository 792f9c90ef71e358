"""Batch jobs over the transit timetable (``transit_trips``, ``transit_routes``,
``service_dates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.operators import transit
from dockline.session import new_run_dir, table_path
from dockline.storage import accepted


def _read(spark, data_dir, name) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def transit_trip_scan(spark: SparkSession, data_dir: str, with_rejects: bool = False):
    """Transit trips typed by the declared schema; rows without trip id or wheelchair code are rejected."""
    rows, rejects = transit.type_transit_trips(_read(spark, data_dir, "transit_trips"))
    return accepted(rows, rejects, "rejected-transit-trips", with_rejects)


def wheelchair_flag_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wheelchair code of every transit trip reduced to a 0/1 flag."""
    return transit.normalize_wheelchair(_read(spark, data_dir, "transit_trips"))


def transit_trip_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transit trips joined to their route and the calendar dates of their service."""
    return transit.enrich_transit_trips(_read(spark, data_dir, "transit_trips"),
                                        _read(spark, data_dir, "transit_routes"),
                                        _read(spark, data_dir, "service_dates"))


LOAD_COLUMNS = ("trip_id STRING, service_id STRING, route_id STRING, trip_headsign STRING, "
                "date STRING, exception_type INT, route_long_name STRING, route_color STRING, "
                "wheelchair_accessible INT")

TRANSIT_LOAD_SQL = """
INSERT INTO {table}
SELECT t.trip_id, t.service_id, t.route_id, t.trip_headsign, d.date, d.exception_type,
       r.route_long_name, r.route_color,
       CASE WHEN t.wheelchair_accessible RLIKE '\\\\A[+-]?[0-9]+\\\\z'
                 AND TRY_CAST(t.wheelchair_accessible AS INT) = 1 THEN 1 ELSE 0 END
FROM {trips} t
JOIN {routes} r ON t.route_id = r.route_id
JOIN {dates} d ON t.service_id = d.service_id
WHERE t.route_id <> '' AND t.service_id <> ''
"""


def transit_trip_load(spark: SparkSession, data_dir: str, table: str = "transit_trip_load",
                      location: str | None = None, loads: int = 1) -> DataFrame:
    """Load the joined timetable into a table partitioned by the wheelchair flag.

    The three inputs are declared as named tables over their files; each load
    appends (a second load repeats the rows).
    """
    names = {}
    for name in ("transit_trips", "transit_routes", "service_dates"):
        view = f"{table}_{name}"
        spark.read.parquet(table_path(data_dir, name)).createOrReplaceTempView(view)
        names[name] = view
    location = location or new_run_dir(spark, "transit-load")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({LOAD_COLUMNS}) USING parquet "
              f"PARTITIONED BY (wheelchair_accessible) LOCATION '{location}'")
    for _ in range(loads):
        spark.sql(TRANSIT_LOAD_SQL.format(table=table, trips=names["transit_trips"],
                                          routes=names["transit_routes"],
                                          dates=names["service_dates"]))
    return spark.table(table)


# DuckDB statements of what the transit jobs return, used to check them.

TYPED_TRANSIT_TRIPS_SQL = r"""
WITH t AS (
  SELECT nullif(route_id, '') AS route_id, nullif(service_id, '') AS service_id,
         nullif(trip_id, '') AS trip_id, nullif(trip_headsign, '') AS trip_headsign,
         CASE WHEN regexp_full_match(direction_id, '[+-]?[0-9]+') THEN TRY_CAST(direction_id AS INTEGER) END AS direction_id,
         CASE WHEN regexp_full_match(shape_id, '[+-]?[0-9]+') THEN TRY_CAST(shape_id AS INTEGER) END AS shape_id,
         CASE WHEN regexp_full_match(wheelchair_accessible, '[+-]?[0-9]+')
              THEN TRY_CAST(wheelchair_accessible AS INTEGER) END AS wheelchair_accessible,
         nullif(note_fr, '') AS note_fr, nullif(note_en, '') AS note_en
  FROM transit_trips
)
SELECT * FROM t WHERE trip_id IS NOT NULL AND wheelchair_accessible IS NOT NULL
"""

WHEELCHAIR_FLAGS_SQL = r"""
SELECT trip_id,
       CASE WHEN regexp_full_match(wheelchair_accessible, '[+-]?[0-9]+')
                 AND TRY_CAST(wheelchair_accessible AS INTEGER) = 1 THEN 1 ELSE 0 END
         AS wheelchair_accessible
FROM transit_trips
"""

TRANSIT_TRIP_ROUTE_DATES_SQL = r"""
SELECT t.trip_id, t.service_id, t.route_id, t.trip_headsign, d.date, d.exception_type,
       r.route_long_name, r.route_color,
       CASE WHEN regexp_full_match(t.wheelchair_accessible, '[+-]?[0-9]+')
                 AND TRY_CAST(t.wheelchair_accessible AS INTEGER) = 1 THEN 1 ELSE 0 END
         AS wheelchair_accessible
FROM transit_trips t
JOIN transit_routes r ON t.route_id = r.route_id
JOIN service_dates d ON t.service_id = d.service_id
WHERE t.route_id <> '' AND t.service_id <> ''
"""
