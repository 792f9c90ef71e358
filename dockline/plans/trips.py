"""Batch jobs over trip messages, the station export and the dimension.

Each job takes the session and the folder holding the input tables
(``trip_messages``, ``station_export``, ``feed_docs``, ``schema_versions``,
``enriched_messages`` as ``<name>.parquet``) and returns the result DataFrame.
Jobs that publish write to the folder ``topic_dir``, or to Kafka when
``kafka_options`` names the servers and the ``topic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline import storage
from dockline.functions.avro import AvroField
from dockline.operators import contracts, enrich, messages, trips
from dockline.plans import export as export_jobs
from dockline.plans import feeds as feeds_module
from dockline.plans.feeds import station_dimension_rows
from dockline.schemas import CONTRACT_A_FIELDS, CONTRACT_B_FIELDS
from dockline.session import table_path
from dockline.sources.messages import read_messages
from dockline.sources.registry import contract, read_registry

CONTRACT_A_ID = 1
CONTRACT_B_ID = 2
REPLAY_KEY = 10


def trip_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "trip_messages"))


def trip_lines_parse(spark: SparkSession, data_dir: str, on_error: str = "drop"):
    """Typed trips with their message position (invalid lines left out)."""
    return trips.parse_trips(trip_messages(spark, data_dir), on_error=on_error)


def trip_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lines that cannot be parsed, with their position and a reason."""
    return trips.quarantine_trips(trip_messages(spark, data_dir))


def trip_head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 101 lines of the trip log, header included."""
    return trips.head_lines(trip_messages(spark, data_dir), 101).drop("value")


def trip_replay_publish(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                        kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Skip one line, keep ten, key them 1..10 and publish them."""
    sample = trips.head_lines(trip_messages(spark, data_dir), 10, skip=1)
    return storage.published(trips.sequence_keys(sample).select("seq", "key", "value"),
                             "replay-topic", topic_dir, kafka_options)


def trip_lines_publish(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                       kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Every trip line re-published under the constant integer key 10."""
    out = trips.publish_with_key(trip_messages(spark, data_dir), REPLAY_KEY)
    return storage.published(out, "trip-topic", topic_dir, kafka_options)


def trip_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lines published more than once, with copy counts and first and last time."""
    return trips.replay_audit(trip_messages(spark, data_dir))


# ------------------------------------------------------------ dimension side

def stored_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed-built station dimension, written as gzip Parquet and read back."""
    return storage.materialize(spark, station_dimension_rows(spark, data_dir),
                               "station-dimension", compression="gzip")


# ------------------------------------------------------------------- joins

def _trips(spark, data_dir) -> DataFrame:
    return trip_lines_parse(spark, data_dir)


def trip_station_coerced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips joined to the feed-built dimension on the numeric short name."""
    return enrich.enrich_trips(_trips(spark, data_dir), stored_dimension(spark, data_dir))


def trip_station_station_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coerced trip-station join with the station columns first."""
    return enrich.enrich_trips_station_first(_trips(spark, data_dir),
                                             stored_dimension(spark, data_dir))


def trip_station_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coerced trip-station join written in SQL over two temporary views."""
    return enrich.enrich_trips_sql(spark, _trips(spark, data_dir),
                                   stored_dimension(spark, data_dir))


def trip_station_shared_key(spark: SparkSession, data_dir: str,
                            keep: tuple[str, ...] = ()) -> DataFrame:
    """Trips joined to the export dimension on the shared integer code.

    The dimension has at most one row per export line, so the line count
    bounds it for the broadcast check.
    """
    dim = export_jobs.station_export_dimension(spark, data_dir)
    return enrich.enrich_trips_shared_key(_trips(spark, data_dir), dim, keep=keep,
                                          bound=export_jobs.export_lines(spark, data_dir))


def trip_enrichment_batch(spark: SparkSession, data_dir: str, with_rejects: bool = False):
    """Every valid trip joined to the feed-built dimension, as contract-A rows.

    Invalid lines and joined rows with a NULL are set aside; ``with_rejects``
    returns them instead.
    """
    parsed, bad_lines = trips.parse_trips(trip_messages(spark, data_dir), on_error="quarantine")
    joined = enrich.enrich_trips(parsed, stored_dimension(spark, data_dir))
    rows, bad_rows = contracts.conform(joined, CONTRACT_A_FIELDS, on_error="reject")
    if with_rejects:
        return rows, bad_lines, bad_rows
    storage.set_aside(bad_lines, "invalid-trip-lines")
    storage.set_aside(bad_rows, "incomplete-trips")
    return rows


def contract_a_conform(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()):
    """Shared-key enriched trips arranged by name as contract A; rows with a NULL are left out."""
    joined = trip_station_shared_key(spark, data_dir, keep=keep)
    rows, _ = contracts.conform(joined, CONTRACT_A_FIELDS, on_error="reject", keep=keep)
    return rows


def contract_b_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced enriched trips as contract B (integer short name, text capacity); rows with a NULL are left out."""
    rows, _ = contracts.conform(trip_station_coerced(spark, data_dir), CONTRACT_B_FIELDS,
                                on_error="reject")
    return rows


# --------------------------------------------------------------- messages

def _contract(spark, data_dir, schema_id) -> list[AvroField]:
    return contract(spark, table_path(data_dir, "schema_versions"), schema_id)


def avro_encode_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract-A rows as framed Avro values with their trip message position."""
    rows = contract_a_conform(spark, data_dir, keep=("partition", "offset"))
    fields = _contract(spark, data_dir, CONTRACT_A_ID)
    return messages.encode_messages(rows, CONTRACT_A_ID, fields, keep=("partition", "offset")
                                    ).drop("key")


def enriched_publish_unkeyed(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                             kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Contract-A enriched trips published as framed Avro values without keys."""
    out = avro_encode_a(spark, data_dir).select(F.lit(None).cast("binary").alias("key"), "value")
    return storage.published(out, "enriched-topic", topic_dir, kafka_options)


def enriched_publish_keyed(spark: SparkSession, data_dir: str, topic_dir: str | None = None,
                           kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Contract-B enriched trips published as framed Avro keyed by the station id's text."""
    rows = contract_b_conform(spark, data_dir)
    fields = _contract(spark, data_dir, CONTRACT_B_ID)
    out = messages.encode_messages(rows, CONTRACT_B_ID, fields,
                                   key=messages.text_key("station_id"))
    return storage.published(out, "enriched-keyed-topic", topic_dir, kafka_options)


def avro_decode(spark: SparkSession, data_dir: str, on_error: str = "drop"):
    """Every valid enriched message decoded by its writer schema, as contract A."""
    registry = read_registry(spark, table_path(data_dir, "schema_versions"))
    msgs = read_messages(spark, table_path(data_dir, "enriched_messages"))
    return messages.decode_messages(msgs, registry, CONTRACT_A_FIELDS, on_error=on_error)


# DuckDB statements of what the trip jobs return, used to check them.

VALID_TRIP_LINES_SQL = r"""
WITH s AS (
  SELECT partition, "offset", string_split(decode(value), ',') AS f
  FROM trip_messages
  WHERE value IS NOT NULL
), t AS (
  SELECT partition, "offset", f,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS c2,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS c4,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS c5,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS c6
  FROM s
  WHERE len(f) >= 6
)
SELECT partition, "offset", f[1] AS start_date, c2 AS start_station_code, f[3] AS end_date,
       c4 AS end_station_code, c5 AS duration_sec, c6 AS is_member
FROM t
WHERE c2 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c6 IS NOT NULL
"""

INVALID_TRIP_LINES_SQL = r"""
WITH s AS (
  SELECT partition, "offset", decode(value) AS line,
         string_split(coalesce(decode(value), ''), ',') AS f
  FROM trip_messages
), t AS (
  SELECT *, len(f) >= 6
            AND regexp_full_match(coalesce(f[2], ''), '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
            AND regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
            AND regexp_full_match(coalesce(f[5], ''), '[+-]?[0-9]+') AND TRY_CAST(f[5] AS INTEGER) IS NOT NULL
            AND regexp_full_match(coalesce(f[6], ''), '[+-]?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL
            AS valid
  FROM s
)
SELECT partition, "offset", line, CASE WHEN len(f) < 6 THEN 'fields' ELSE 'number' END AS reason
FROM t
WHERE NOT valid
"""

REPEATED_TRIP_LINES_SQL = r"""
SELECT decode(value) AS line, count(*) AS copies, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM trip_messages
WHERE value IS NOT NULL
GROUP BY value
HAVING count(*) > 1
"""

FIRST_TRIP_LINES_SQL = r"""
SELECT partition, "offset", decode(value) AS line
FROM trip_messages
ORDER BY partition, "offset"
LIMIT 101
"""


def trip_flows_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day and start/end station code pair, from every valid trip message."""
    from dockline.operators.analytics import trip_flows_daily as flows
    return flows(trip_lines_parse(spark, data_dir))


TRIP_FLOWS_DAILY_SQL = "WITH trips AS (" + VALID_TRIP_LINES_SQL + r""")
SELECT substr(start_date, 1, 10) AS day, start_station_code, end_station_code,
       count(*) AS trips, avg(duration_sec) AS avg_duration_sec,
       avg(CASE WHEN is_member = 1 THEN 1 ELSE 0 END) AS member_share
FROM trips
GROUP BY 1, 2, 3
"""


# Trips joined to the feed-built dimension on the numeric short name, in DuckDB.
_COERCED_CTES = ("WITH " + feeds_module.DIMENSION_CTES + ", trips AS (" + VALID_TRIP_LINES_SQL
                 + r"""), coerced AS (
  SELECT t.start_date, t.start_station_code, t.end_date, t.end_station_code, t.duration_sec,
         t.is_member, s.system_id, s.timezone, s.station_id, s.name, s.short_name, s.lat,
         s.lon, s.capacity
  FROM trips t
  JOIN dimension s
    ON t.start_station_code = CASE WHEN regexp_full_match(trim(s.short_name, ' '), '[+-]?[0-9]+')
                                   THEN TRY_CAST(trim(s.short_name, ' ') AS INTEGER) END
)
""")

COERCED_TRIPS_SQL = _COERCED_CTES + "SELECT * FROM coerced"

STATION_FIRST_TRIPS_SQL = _COERCED_CTES + r"""
SELECT system_id, timezone, station_id, name, short_name, lat, lon, capacity,
       start_date, start_station_code, end_date, end_station_code, duration_sec, is_member
FROM coerced
"""

ENRICHED_CONTRACT_A_SQL = _COERCED_CTES + r"""
SELECT * FROM coerced
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND system_id IS NOT NULL
  AND timezone IS NOT NULL AND station_id IS NOT NULL AND name IS NOT NULL
  AND short_name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND capacity IS NOT NULL
"""

ENRICHED_CONTRACT_B_SQL = _COERCED_CTES + r"""
, b AS (
  SELECT start_date, start_station_code, end_date, end_station_code, duration_sec, is_member,
         system_id, timezone, station_id, name,
         CASE WHEN regexp_full_match(trim(short_name, ' '), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(short_name, ' ') AS INTEGER) END AS short_name,
         lat, lon, CAST(capacity AS VARCHAR) AS capacity
  FROM coerced
)
SELECT * FROM b
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND system_id IS NOT NULL
  AND timezone IS NOT NULL AND station_id IS NOT NULL AND name IS NOT NULL
  AND short_name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND capacity IS NOT NULL
"""

TRIP_LINES_SQL = r"""
SELECT partition, "offset", decode(value) AS line FROM trip_messages
"""

REKEYED_TRIP_LINES_SQL = r"""
SELECT partition AS source_partition, "offset" AS source_offset,
       from_hex('0000000A') AS key, value
FROM trip_messages
"""

REPLAY_SAMPLE_SQL = r"""
WITH o AS (SELECT value, row_number() OVER (ORDER BY partition, "offset") AS rn FROM trip_messages)
SELECT CAST(rn - 1 AS INTEGER) AS seq, from_hex(lpad(printf('%X', rn - 1), 8, '0')) AS key, value
FROM o
WHERE rn BETWEEN 2 AND 11
"""


def station_balance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net outflow per day and station code, from every valid trip."""
    from dockline.operators.analytics import station_balance_daily as balance
    return balance(trip_lines_parse(spark, data_dir))


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid trip with its start station and, when it matches, its end station."""
    return enrich.enrich_trip_endpoints(_trips(spark, data_dir), stored_dimension(spark, data_dir))


STATION_BALANCE_DAILY_SQL = "WITH trips AS (" + VALID_TRIP_LINES_SQL + r"""), legs AS (
  SELECT substr(start_date, 1, 10) AS day, start_station_code AS station_code, 1 AS out, 0 AS "in"
  FROM trips
  UNION ALL
  SELECT substr(start_date, 1, 10), end_station_code, 0, 1 FROM trips
)
SELECT day, station_code, sum(out)::BIGINT AS departures, sum("in")::BIGINT AS arrivals,
       sum(out)::BIGINT - sum("in")::BIGINT AS net_outflow
FROM legs
GROUP BY 1, 2
"""

TRIP_ENDPOINTS_SQL = ("WITH " + feeds_module.DIMENSION_CTES + ", trips AS (" + VALID_TRIP_LINES_SQL
                      + r"""), coded AS (
  SELECT *, CASE WHEN regexp_full_match(trim(short_name, ' '), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(short_name, ' ') AS INTEGER) END AS code
  FROM dimension
)
SELECT t.start_date, t.start_station_code, t.end_date, t.end_station_code, t.duration_sec,
       t.is_member, s.system_id AS start_system_id, s.station_id AS start_station_id,
       s.name AS start_name, s.lat AS start_lat, s.lon AS start_lon,
       e.system_id AS end_system_id, e.station_id AS end_station_id, e.name AS end_name,
       e.lat AS end_lat, e.lon AS end_lon
FROM trips t
JOIN coded s ON t.start_station_code = s.code
LEFT JOIN coded e ON t.end_station_code = e.code
""")

TRIPS_WITH_EXPORT_LINES_SQL = ("WITH lines AS (" + export_jobs.SPLIT_EXPORT_LINES_SQL
                               + "), trips AS (" + VALID_TRIP_LINES_SQL + r""")
SELECT t.start_date, t.start_station_code, t.end_date, t.end_station_code, t.duration_sec,
       t.is_member, s.system_id, s.timezone, s.station_id, s.station_name AS name,
       s.station_short_name AS short_name, s.lat, s.lon, s.capacity
FROM trips t
JOIN lines s
  ON t.start_station_code = CASE WHEN regexp_full_match(trim(s.station_short_name, ' '), '[+-]?[0-9]+')
                                 THEN TRY_CAST(trim(s.station_short_name, ' ') AS INTEGER) END
""")

_SHARED_KEY_CTES = (export_jobs.EXPORT_DIMENSION_CTES.rstrip() + ", trips AS (" + VALID_TRIP_LINES_SQL
                    + r"""), shared AS (
  SELECT t.start_station_code, t.start_date, t.end_date, t.end_station_code, t.duration_sec,
         t.is_member, d.system_id, d.timezone, d.station_id, d.name, d.short_name, d.lat,
         d.lon, d.capacity
  FROM trips t JOIN export_dimension d ON t.start_station_code = d.start_station_code
)
""")

SHARED_KEY_TRIPS_SQL = _SHARED_KEY_CTES + "SELECT * FROM shared"

EXPORT_CONTRACT_A_SQL = _SHARED_KEY_CTES + r"""
SELECT start_date, start_station_code, end_date, end_station_code, duration_sec, is_member,
       system_id, timezone, station_id, name, short_name, lat, lon, capacity
FROM shared
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND system_id IS NOT NULL
  AND timezone IS NOT NULL AND station_id IS NOT NULL AND name IS NOT NULL
  AND short_name IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND capacity IS NOT NULL
"""


def trip_durations_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts and duration mean, median, 90th percentile and maximum per start
    station code and rider kind, from every valid trip message."""
    from dockline.operators.analytics import trip_durations_by_station as durations
    return durations(trip_lines_parse(spark, data_dir))
