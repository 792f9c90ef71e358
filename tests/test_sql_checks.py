"""Jobs whose result is stated in DuckDB SQL agree with that statement."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from dockline.plans import export, feeds, fleet, tables, transit, trips
from dockline.streaming import trips as streams

CASES = [
    (trips.trip_lines_parse, trips.VALID_TRIP_LINES_SQL),
    (trips.trip_lines_quarantine, trips.INVALID_TRIP_LINES_SQL),
    (trips.trip_replay_audit, trips.REPEATED_TRIP_LINES_SQL),
    (trips.trip_head_rows, trips.FIRST_TRIP_LINES_SQL),
    (export.station_lines_parse, export.SPLIT_EXPORT_LINES_SQL),
    (export.staged_station_delimited_scan, export.DELIMITED_EXPORT_SQL),
    (transit.transit_trip_scan, transit.TYPED_TRANSIT_TRIPS_SQL),
    (transit.wheelchair_flag_normalize, transit.WHEELCHAIR_FLAGS_SQL),
    (transit.transit_trip_enrich, transit.TRANSIT_TRIP_ROUTE_DATES_SQL),
    (transit.transit_trip_load, transit.TRANSIT_TRIP_ROUTE_DATES_SQL),
    (trips.trip_flows_daily, trips.TRIP_FLOWS_DAILY_SQL),
    (feeds.station_status_flat, feeds.STATUS_ROWS_SQL),
    (feeds.feed_reject_report, feeds.UNUSABLE_DOCS_SQL),
    (feeds.system_decode_strict, feeds.STRICT_SYSTEMS_SQL),
    (feeds.station_dimension_rows, feeds.STATION_DIMENSION_SQL),
    (trips.trip_station_coerced, trips.COERCED_TRIPS_SQL),
    (trips.trip_station_station_first, trips.STATION_FIRST_TRIPS_SQL),
    (trips.trip_enrichment_batch, trips.ENRICHED_CONTRACT_A_SQL),
    (trips.contract_b_conform, trips.ENRICHED_CONTRACT_B_SQL),
    (tables.station_dimension_staged, tables.INTEGER_SHORT_NAME_DIMENSION_SQL),
    (tables.dimension_append, feeds.STATION_DIMENSION_TWICE_SQL),
    (trips.trip_lines_publish, trips.REKEYED_TRIP_LINES_SQL),
    (streams.trip_stream_lines, trips.TRIP_LINES_SQL),
    (streams.trip_enrichment_stream_keyed, trips.ENRICHED_CONTRACT_B_SQL),
    (feeds.feed_discovery_flat, feeds.DISCOVERY_FEEDS_SQL),
    (feeds.alert_periods_flat, feeds.ALERT_PERIODS_SQL),
    (feeds.station_vehicle_docks_flat, feeds.DOCK_TYPES_SQL),
    (feeds.station_current_status, feeds.CURRENT_STATUS_SQL),
    (feeds.station_latest_snapshot, feeds.LATEST_SNAPSHOT_SQL),
    (feeds.station_fields_lenient, feeds.LENIENT_STATIONS_SQL),
    (feeds.rental_methods_spread, feeds.SPREAD_METHODS_SQL),
    (tables.csv_stage, feeds.STAGED_STATION_ROWS_SQL),
    (feeds.station_system_cross, feeds.STATIONS_WITH_SYSTEMS_SQL),
    (feeds.station_system_sql, feeds.STATIONS_WITH_SYSTEMS_SQL),
    (feeds.station_vehicles_flat, feeds.VEHICLES_SQL),
    (feeds.system_information_flat, feeds.SYSTEM_ATTRIBUTES_SQL),
    (feeds.system_alerts_flat, feeds.SYSTEM_ALERTS_SQL),
    (feeds.alert_station_impact, feeds.ALERT_STATIONS_SQL),
    (feeds.station_availability, feeds.AVAILABILITY_SQL),
    (feeds.station_decode_strict, feeds.STRICT_STATIONS_SQL),
    (trips.trip_replay_publish, trips.REPLAY_SAMPLE_SQL),
    (feeds.station_occupancy_hourly, feeds.OCCUPANCY_HOURLY_SQL),
    (trips.station_balance_daily, trips.STATION_BALANCE_DAILY_SQL),
    (trips.trip_endpoints, trips.TRIP_ENDPOINTS_SQL),
    (feeds.feed_freshness_daily, feeds.FEED_FRESHNESS_DAILY_SQL),
    (streams.trip_enrichment_sql_csv_sink, trips.TRIPS_WITH_EXPORT_LINES_SQL),
    (export.station_export_drop_malformed, export.EXPORT_ROWS_SQL),
    (export.station_export_headerless, export.HEADERLESS_EXPORT_SQL),
    (export.station_export_dimension, export.EXPORT_DIMENSION_SQL),
    (trips.trip_station_shared_key, trips.SHARED_KEY_TRIPS_SQL),
    (trips.contract_a_conform, trips.EXPORT_CONTRACT_A_SQL),
    (streams.trip_enrichment_stream, trips.EXPORT_CONTRACT_A_SQL),
    (feeds.station_status_gaps, feeds.STATUS_GAPS_SQL),
    (feeds.station_attribute_changes, feeds.ATTRIBUTE_CHANGES_SQL),
    (feeds.dock_availability_hourly, feeds.DOCK_AVAILABILITY_HOURLY_SQL),
    (fleet.vehicle_range_by_type_hourly, fleet.VEHICLE_RANGES_SQL),
    (fleet.station_outages, fleet.STATION_OUTAGES_SQL),
    (fleet.bikes_in_use_hourly, fleet.BIKES_IN_USE_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _duck(data_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return sorted((tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, job, sql):
    got = sorted((tuple(_norm(v) for v in r) for r in job(spark, data_dir).collect()), key=repr)
    assert got == _duck(data_dir, sql)
