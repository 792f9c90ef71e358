"""Jobs on how a fleet is used, from status documents and trip messages.

Status documents lie in two tables: ``feed_docs``, and ``vehicle_status_docs``
for fleets that list their vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.operators import fleet
from dockline.operators.rows import keep_if
from dockline.storage import materialize
from dockline.plans.trips import VALID_TRIP_LINES_SQL, trip_lines_parse
from dockline.session import table_path
from dockline.sources.feeds import read_feed_table, with_document


def status_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable station status documents of both tables: ``system_code, doc``."""
    feeds, vehicles = (read_feed_table(spark, table_path(data_dir, name), ["station_status"]).select("system_code", "body")
                       for name in ("feed_docs", "vehicle_status_docs"))
    return keep_if(with_document(feeds.unionByName(vehicles), spelled=True), "usable")


def vehicle_range_by_type_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Docked vehicles and their remaining range per system, type and hour."""
    return fleet.vehicle_range_by_type_hourly(status_documents(spark, data_dir))


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which a station had no bikes or no free docks."""
    return fleet.station_outages(status_documents(spark, data_dir))


def bikes_in_use_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bikes were out at once in each hour, at most and on average."""
    changes = fleet.trip_count_changes(trip_lines_parse(spark, data_dir))
    return fleet.bikes_in_use_hourly(materialize(spark, changes, "trip-count-changes"))


# DuckDB statements of what these jobs return, used to check them.

_STATION_REPORTS_SQL = r"""
WITH d AS (
  SELECT system_code, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
  FROM (SELECT system_code, feed, body FROM feed_docs
        UNION ALL SELECT system_code, feed, body FROM vehicle_status_docs)
  WHERE feed = 'station_status'
), u AS (
  SELECT system_code, b::JSON AS j FROM d WHERE json_valid(b) AND json_type(b::JSON) = 'OBJECT'
), s AS (
  SELECT system_code, CAST(j->>'$.last_updated' AS BIGINT) AS ts,
         unnest(CASE WHEN json_type(j, '$.data.stations') = 'ARRAY'
                     THEN from_json(j->'$.data.stations', '["JSON"]') ELSE [] END) AS e
  FROM u
  WHERE json_type(j, '$.last_updated') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
    AND regexp_full_match(j->>'$.last_updated', '[0-9]{1,10}')
)"""

VEHICLE_RANGES_SQL = _STATION_REPORTS_SQL + r""", v AS (
  SELECT system_code, ts,
         unnest(CASE WHEN json_type(e, '$.vehicles') = 'ARRAY'
                     THEN from_json(e->'$.vehicles', '["JSON"]') ELSE [] END) AS v
  FROM s
), r AS (
  SELECT DISTINCT system_code, ts,
         CASE WHEN json_type(v, '$.bike_id') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN v->>'$.bike_id' END AS bike_id,
         CASE WHEN json_type(v, '$.vehicle_type_id') NOT IN ('NULL', 'OBJECT', 'ARRAY')
              THEN v->>'$.vehicle_type_id' END AS vehicle_type_id,
         CASE WHEN json_type(v, '$.current_range_meters') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(v->>'$.current_range_meters' AS DOUBLE) END AS meters
  FROM v
)
SELECT system_code, vehicle_type_id, to_timestamp(ts - ts % 3600) AS hour, count(DISTINCT bike_id) AS vehicles,
       avg(meters) AS mean_range, min(meters) AS min_range
FROM r
WHERE bike_id IS NOT NULL
GROUP BY ALL
"""

STATION_OUTAGES_SQL = _STATION_REPORTS_SQL + r""", c AS (
  SELECT system_code, ts,
         CASE WHEN json_type(e, '$.station_id') NOT IN ('NULL', 'OBJECT', 'ARRAY') THEN e->>'$.station_id' END AS station_id,
         CASE WHEN json_type(e, '$.num_bikes_available') IN ('UBIGINT', 'BIGINT')
              THEN CAST(e->>'$.num_bikes_available' AS BIGINT) END AS bikes,
         CASE WHEN json_type(e, '$.num_docks_available') IN ('UBIGINT', 'BIGINT')
              THEN CAST(e->>'$.num_docks_available' AS BIGINT) END AS docks
  FROM s
), m AS (
  SELECT system_code, station_id, ts, max(bikes) AS bikes, max(docks) AS docks
  FROM c WHERE station_id IS NOT NULL GROUP BY ALL
), k AS (
  SELECT system_code, station_id, ts, 'no_bikes' AS kind, bikes AS n FROM m WHERE bikes IS NOT NULL
  UNION ALL
  SELECT system_code, station_id, ts, 'no_docks', docks FROM m WHERE docks IS NOT NULL
), o AS (
  SELECT a.*, (SELECT min(b.ts) FROM k b WHERE b.system_code = a.system_code AND b.station_id = a.station_id
                 AND b.kind = a.kind AND b.ts > a.ts AND b.n <> 0) AS ended
  FROM k a WHERE a.n = 0
)
SELECT system_code, station_id, kind, to_timestamp(min(ts)) AS started, to_timestamp(ended) AS ended,
       ended - min(ts) AS seconds, count(*) AS reports
FROM o
GROUP BY system_code, station_id, kind, o.ended
"""

_TIME_SQL = r"""CASE WHEN regexp_full_match({0}, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{{3}}')
              THEN epoch_ms(TRY_CAST({0} AS TIMESTAMP)) END"""

BIKES_IN_USE_SQL = f"""
WITH trips AS ({VALID_TRIP_LINES_SQL}), t AS (
  SELECT {_TIME_SQL.format("start_date")} AS s, {_TIME_SQL.format("end_date")} AS e FROM trips
), ok AS (
  SELECT * FROM t WHERE e > s
), c AS (
  SELECT s AS ts, 1 AS change FROM ok
  UNION ALL SELECT e, -1 FROM ok
  UNION ALL SELECT unnest(range(min(s) // 3600000, max(e) // 3600000 + 2)) * 3600000, 0 FROM ok
), l AS (
  SELECT ts, sum(sum(change)) OVER (ORDER BY ts) AS level, lead(ts) OVER (ORDER BY ts) - ts AS ms
  FROM c GROUP BY ts
)
SELECT to_timestamp(ts // 3600000 * 3600) AS hour, max(level)::BIGINT AS peak, sum(level * ms) / 3600000 AS mean_in_use
FROM l GROUP BY ALL HAVING max(level) > 0
"""
