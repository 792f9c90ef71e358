"""Batch jobs over the landed-feed table.

Each job takes the session and the folder holding the input tables
(``<data_dir>/feed_docs.parquet``) and returns the result DataFrame.  Jobs read
only the feeds they need; the ``feed`` filter reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions import json as J
from dockline.operators import decode, flatten, stations
from dockline.operators.rows import keep_if
from dockline import storage
from dockline.session import table_path
from dockline.sources.feeds import read_feed_table, usable_documents, with_document


def feed_docs(spark: SparkSession, data_dir: str, feeds=None, columns=None) -> DataFrame:
    df = read_feed_table(spark, table_path(data_dir, "feed_docs"), feeds)
    return df.select(*columns) if columns else df


PATH_BODY = ("file_path", "feed", "body")


def _usable(spark, data_dir, *feeds, spelled: bool = True) -> DataFrame:
    return usable_documents(feed_docs(spark, data_dir, feeds), spelled=spelled)


def system_decode_strict(spark: SparkSession, data_dir: str, with_rejects: bool = False):
    """Strictly decoded system documents; rejected ones are set aside with their reason."""
    rows, rejects = decode.decode_system_strict(
        with_document(feed_docs(spark, data_dir, ["system_information"], PATH_BODY)))
    return storage.accepted(rows, rejects, "rejected-systems", with_rejects)


def station_decode_strict(spark: SparkSession, data_dir: str, with_rejects: bool = False):
    """Strictly decoded station documents, one row per station; rejected ones are set aside."""
    rows, rejects = decode.decode_stations_strict(
        with_document(feed_docs(spark, data_dir, ["station_information"], PATH_BODY)))
    return storage.accepted(rows, rejects, "rejected-stations", with_rejects)


def station_fields_lenient(spark: SparkSession, data_dir: str, with_rejects: bool = False):
    """Typed station fields read leniently, one row per station element; unusable documents are set aside."""
    docs = with_document(feed_docs(spark, data_dir, ["station_information"], PATH_BODY))
    rows = flatten.station_fields(keep_if(docs, "usable"))
    rejects = (decode.reject_reason(docs).where(F.col("reason").isNotNull())
               .select("file_path", "reason"))
    return storage.accepted(rows, rejects, "unusable-stations", with_rejects)


def rental_methods_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first two rental methods of each station as two columns."""
    rows = flatten.station_fields(_usable(spark, data_dir, "station_information", spelled=False))
    return flatten.spread_array(rows.select("file_path", "position", "rental_methods"),
                                "rental_methods", 2)


def stations_explode(spark: SparkSession, data_dir: str, rejects: str | None = None) -> DataFrame:
    """Every station element of information and status documents, kept whole.

    Documents without stations are written to the folder ``rejects``, or to a
    new one in the work folder.
    """
    docs = _usable(spark, data_dir, "station_information", "station_status")
    storage.set_aside(flatten.without_stations(docs), "without-stations", rejects)
    return flatten.stations_explode(docs)


def feed_json_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and compact form of every landed document."""
    return decode.normalize_json(with_document(feed_docs(spark, data_dir,
                                                         columns=("file_path", "body"))))


def feed_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed document the lenient jobs cannot use, with the reason."""
    judged = decode.reject_reason(with_document(
        feed_docs(spark, data_dir, columns=("file_path", "feed", "system_code", "body"))))
    return (judged.where(F.col("reason").isNotNull())
                  .select("file_path", "feed", "system_code", "reason"))


def feed_discovery_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per advertised feed per language (en, fr, es) of every discovery document."""
    return flatten.feed_discovery(_usable(spark, data_dir, "gbfs"))


def system_information_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per system document with every attribute and app link."""
    return flatten.system_information(_usable(spark, data_dir, "system_information"))


def station_information_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station of every information document, with the declared types."""
    return flatten.station_information(_usable(spark, data_dir, "station_information"))


def station_status_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station of every status snapshot: counts, flags and last report."""
    return flatten.station_status(_usable(spark, data_dir, "station_status"))


def station_vehicles_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle listed at a station in a status snapshot."""
    return flatten.station_vehicles(_usable(spark, data_dir, "station_status"))


def station_vehicle_docks_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Available docks per vehicle type at each station of every status snapshot."""
    return flatten.station_vehicle_docks(_usable(spark, data_dir, "station_status"))


def system_alerts_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per alert of every alerts document, with its station and region lists."""
    return flatten.system_alerts(_usable(spark, data_dir, "system_alerts"))


def alert_periods_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active periods of every alert, one row per period."""
    return flatten.alert_periods(_usable(spark, data_dir, "system_alerts"))


def station_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station dimension's rows, computed from the landed feeds (not stored)."""
    return stations.station_dimension(
        feed_docs(spark, data_dir, ["system_information", "station_information"]))


def _systems_by_code(spark, data_dir) -> DataFrame:
    docs = keep_if(with_document(feed_docs(spark, data_dir, ["system_information"],
                                           ("file_path", "feed", "system_code", "body"))),
                   F.col("usable") & F.try_variant_get("doc", "$.data", "struct<>").isNotNull())
    return flatten.system_information(docs, keep=["file_path", "system_code"])


def _station_rows(spark, data_dir) -> DataFrame:
    return flatten.station_fields(_usable(spark, data_dir, "station_information", spelled=False),
                                  keep=["file_path", "system_code"])


def station_system_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station row paired with every system row of the same system folder."""
    systems = _systems_by_code(spark, data_dir).select("system_code", "system_id", "timezone")
    return stations.stamp_stations(_station_rows(spark, data_dir), systems)


STATION_SYSTEM_SQL = """
SELECT y.system_id, y.timezone, s.station_id, s.name, s.short_name, s.lat, s.lon, s.capacity
FROM station_rows s
INNER JOIN system_rows y ON s.system_code = y.system_code
"""


def station_system_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station and system pairing written in SQL over two named views."""
    _station_rows(spark, data_dir).createOrReplaceTempView("station_rows")
    (_systems_by_code(spark, data_dir).select("system_code", "system_id", "timezone")
        .createOrReplaceTempView("system_rows"))
    return spark.sql(STATION_SYSTEM_SQL)


def station_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per station and system from all information documents."""
    docs = feed_docs(spark, data_dir, ["station_information"])
    return stations.latest_station_snapshot(stations.station_snapshot_rows(docs)).select(
        "system_code", "station_id", "name", "short_name", "lat", "lon", "capacity",
        "last_updated")


def station_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current status row per station and system from all status documents."""
    rows = stations.status_rows(feed_docs(spark, data_dir, ["station_status"]))
    return stations.current_station_status(rows).select(
        "system_code", "station_id", *stations.STATUS_VALUES)


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every status report paired with the station's current attributes."""
    status = stations.status_rows(feed_docs(spark, data_dir, ["station_status"]))
    # Written, the snapshot has a size that Spark knows: it is the side to broadcast.
    snapshot = storage.materialize(spark, station_latest_snapshot(spark, data_dir), "latest-snapshot")
    return stations.station_availability(status, snapshot)


def alert_station_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stations each alert names, with their current names."""
    alerts = flatten.system_alerts(_usable(spark, data_dir, "system_alerts"),
                                   keep=["file_path", "system_code"])
    return stations.alert_station_impact(alerts, station_latest_snapshot(spark, data_dir))


# ------------------------------------------------------ landed feed folders

def feed_document_scan(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every landed file read whole: ``file_path, body, is_json``."""
    from dockline.sources.feeds import read_landed_files
    from dockline.functions.json import parse_document
    files = read_landed_files(spark, landing_dir)
    return files.select("file_path", "body", parse_document("body")[1].alias("is_json"))


MAIN_ARRAY = {
    "gbfs": "data.en.feeds",
    "station_information": "data.stations",
    "station_status": "data.stations",
    "system_alerts": "data.alerts",
}


def declare_feed_tables(spark: SparkSession, landing_dir: str, prefix: str = "feed_",
                        multi_line: bool = True) -> dict:
    """One named table per feed over its landed folder, with the declared nested schema.

    With ``multi_line`` (the default) files are read whole, so a pretty-printed
    document is one row; without it each line is one document, as in folders
    of JSON lines.  Re-declaring a table keeps its files: the tables are
    external.
    """
    from dockline.schemas import FEED_TABLE_DDL
    names = {}
    for feed, ddl in FEED_TABLE_DDL.items():
        name = f"{prefix}{feed}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING json OPTIONS "
                  f"(multiLine '{str(multi_line).lower()}', "
                  f"recursiveFileLookup 'true', pathGlobFilter '*.json', mode 'PERMISSIVE') "
                  f"LOCATION '{landing_dir.rstrip('/')}/landing/feed={feed}'")
        names[feed] = name
    return names


def feed_external_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summaries of the declared feed tables: one row per usable landed file."""
    from dockline.sources.feeds import read_landed_files
    tables = declare_feed_tables(spark, landing_dir)
    parts = []
    for feed, name in tables.items():
        t = spark.table(name)
        arr = MAIN_ARRAY.get(feed)
        items = (F.when(F.col(arr).isNotNull(), F.size(F.col(arr))) if arr
                 else F.lit(None)).cast("int")
        parts.append(t.select(F.lit(feed).alias("feed"),
                              F.col("_metadata.file_path").alias("abs_path"),
                              "last_updated", "ttl", items.alias("items")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    rows = rows.withColumn("file_path", F.regexp_extract(
        "abs_path", r"(landing/feed=[^/]+/system=[^/]+/[^/]+)\z", 1)).drop("abs_path")
    usable = keep_if(with_document(read_landed_files(spark, landing_dir)), "usable").select(
        "file_path", F.lit(True).alias("usable"))
    return rows.join(usable, "file_path").select("feed", "file_path", "last_updated", "ttl",
                                                 "items")


def station_occupancy_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly bikes and docks available per station, from every status snapshot."""
    from dockline.operators.analytics import station_occupancy_hourly as rollup
    return rollup(stations.status_rows(feed_docs(spark, data_dir, ["station_status"])))


# DuckDB statements of what some feed jobs return, used to check them.

_USABLE_DOCS_SQL = r"""
WITH d AS (
  SELECT *, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
  FROM feed_docs
), u AS (
  SELECT *, b::JSON AS j FROM d WHERE json_valid(b) AND json_type(b::JSON) = 'OBJECT'
)
"""

STATUS_ROWS_SQL = _USABLE_DOCS_SQL + r"""
, s AS (
  SELECT file_path, i, json_extract(j, '$.data.stations[' || i || ']') AS e
  FROM (SELECT file_path, j,
               unnest(range(CAST(json_array_length(j, '$.data.stations') AS BIGINT))) AS i
        FROM u
        WHERE feed = 'station_status' AND json_type(j, '$.data.stations') = 'ARRAY')
)
SELECT file_path, CAST(i AS INTEGER) AS position,
       CASE WHEN json_type(e, '$.station_id') = 'VARCHAR' THEN e->>'$.station_id'
            WHEN json_type(e, '$.station_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
            THEN json_extract(e, '$.station_id')::VARCHAR END AS station_id,
       CASE WHEN json_type(e, '$.num_bikes_available') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(e->>'$.num_bikes_available' AS INTEGER) END AS num_bikes_available,
       CASE WHEN json_type(e, '$.num_bikes_disabled') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(e->>'$.num_bikes_disabled' AS INTEGER) END AS num_bikes_disabled,
       CASE WHEN json_type(e, '$.num_docks_available') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(e->>'$.num_docks_available' AS INTEGER) END AS num_docks_available,
       CASE WHEN json_type(e, '$.num_docks_disabled') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(e->>'$.num_docks_disabled' AS INTEGER) END AS num_docks_disabled,
       CASE WHEN json_type(e, '$.is_installed') = 'BOOLEAN' THEN e->>'$.is_installed' = 'true'
            WHEN json_type(e, '$.is_installed') IN ('BIGINT', 'UBIGINT')
                 AND e->>'$.is_installed' IN ('0', '1') THEN e->>'$.is_installed' = '1'
       END AS is_installed,
       CASE WHEN json_type(e, '$.is_renting') = 'BOOLEAN' THEN e->>'$.is_renting' = 'true'
            WHEN json_type(e, '$.is_renting') IN ('BIGINT', 'UBIGINT')
                 AND e->>'$.is_renting' IN ('0', '1') THEN e->>'$.is_renting' = '1'
       END AS is_renting,
       CASE WHEN json_type(e, '$.is_returning') = 'BOOLEAN' THEN e->>'$.is_returning' = 'true'
            WHEN json_type(e, '$.is_returning') IN ('BIGINT', 'UBIGINT')
                 AND e->>'$.is_returning' IN ('0', '1') THEN e->>'$.is_returning' = '1'
       END AS is_returning,
       CASE WHEN json_type(e, '$.last_reported') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(e->>'$.last_reported' AS BIGINT) END AS last_reported
FROM s
"""

UNUSABLE_DOCS_SQL = r"""
WITH d AS (
  SELECT *, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
  FROM feed_docs
), r AS (
  SELECT file_path, feed, system_code,
         CASE WHEN NOT json_valid(b) OR json_type(b::JSON) <> 'OBJECT' THEN 'not_json'
              WHEN coalesce(json_type(b::JSON, '$.data'), '') <> 'OBJECT' THEN 'no_data'
              WHEN feed IN ('station_information', 'station_status')
                   AND coalesce(json_type(b::JSON, '$.data.stations'), '') <> 'ARRAY'
              THEN 'no_stations' END AS reason
  FROM d
)
SELECT * FROM r WHERE reason IS NOT NULL
"""

STRICT_SYSTEMS_SQL = _USABLE_DOCS_SQL + r"""
, s AS (
  SELECT file_path, j FROM u
  WHERE feed = 'system_information'
    AND json_type(j, '$.last_updated') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(j->>'$.last_updated' AS INTEGER) IS NOT NULL
    AND json_type(j, '$.ttl') IN ('BIGINT', 'UBIGINT')
    AND TRY_CAST(j->>'$.ttl' AS INTEGER) IS NOT NULL
    AND json_type(j, '$.data') = 'OBJECT'
    AND json_type(j, '$.data.system_id') = 'VARCHAR' AND json_type(j, '$.data.language') = 'VARCHAR'
    AND json_type(j, '$.data.name') = 'VARCHAR' AND json_type(j, '$.data.short_name') = 'VARCHAR'
    AND json_type(j, '$.data.operator') = 'VARCHAR' AND json_type(j, '$.data.url') = 'VARCHAR'
    AND json_type(j, '$.data.purchase_url') = 'VARCHAR'
    AND json_type(j, '$.data.start_date') = 'VARCHAR'
    AND json_type(j, '$.data.phone_number') = 'VARCHAR' AND json_type(j, '$.data.email') = 'VARCHAR'
    AND json_type(j, '$.data.license_url') = 'VARCHAR'
    AND json_type(j, '$.data.timezone') = 'VARCHAR'
)
SELECT file_path, CAST(j->>'$.last_updated' AS INTEGER) AS last_updated,
       CAST(j->>'$.ttl' AS INTEGER) AS ttl,
       j->>'$.data.system_id' AS system_id, j->>'$.data.language' AS language,
       j->>'$.data.name' AS name, j->>'$.data.short_name' AS short_name,
       j->>'$.data.operator' AS operator, j->>'$.data.url' AS url,
       j->>'$.data.purchase_url' AS purchase_url, j->>'$.data.start_date' AS start_date,
       j->>'$.data.phone_number' AS phone_number, j->>'$.data.email' AS email,
       j->>'$.data.license_url' AS license_url, j->>'$.data.timezone' AS timezone
FROM s
"""


def _loose_int_sql(src: str, path: str) -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST({src}->>'{path}' AS INTEGER) "
            f"WHEN json_type({src}, '{path}') = 'VARCHAR' "
            f"AND regexp_full_match({src}->>'{path}', '[+-]?[0-9]+') "
            f"THEN TRY_CAST({src}->>'{path}' AS INTEGER) END")


def _string_sql(src: str, path: str) -> str:
    return f"CASE WHEN json_type({src}, '{path}') = 'VARCHAR' THEN {src}->>'{path}' END"


def _number_sql(src: str, path: str) -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST({src}->>'{path}' AS DOUBLE) END")


# Common table expressions ending in ``dimension``: the station dimension's rows.
DIMENSION_CTES = r"""
d AS (
  SELECT *, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
  FROM feed_docs WHERE feed IN ('system_information', 'station_information')
), u AS (
  SELECT *, b::JSON AS j FROM d WHERE json_valid(b) AND json_type(b::JSON) = 'OBJECT'
), cand AS (
  SELECT feed, system_code, fetched_at, doc_id, j,
         CASE WHEN json_type(j, '$.last_updated') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.last_updated' AS BIGINT)
              WHEN json_type(j, '$.last_updated') = 'VARCHAR'
                   AND regexp_full_match(j->>'$.last_updated', '[0-9]+')
              THEN TRY_CAST(j->>'$.last_updated' AS BIGINT) END AS lu
  FROM u
), ok AS (
  SELECT * FROM cand
  WHERE lu IS NOT NULL
    AND ((feed = 'system_information' AND json_type(j, '$.data') = 'OBJECT')
      OR (feed = 'station_information' AND json_type(j, '$.data.stations') = 'ARRAY'))
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, system_code
                                 ORDER BY lu DESC, fetched_at DESC, doc_id DESC) AS rn
    FROM ok) WHERE rn = 1
), st AS (
  SELECT system_code, json_extract(j, '$.data.stations[' || i || ']') AS e
  FROM (SELECT system_code, j,
               unnest(range(CAST(json_array_length(j, '$.data.stations') AS BIGINT))) AS i
        FROM best WHERE feed = 'station_information')
), sy AS (
  SELECT system_code, """ + _string_sql("j", "$.data.system_id") + r""" AS system_id,
         """ + _string_sql("j", "$.data.timezone") + r""" AS timezone
  FROM best WHERE feed = 'system_information'
), dimension AS (
  SELECT sy.system_id, sy.timezone,
         """ + _loose_int_sql("e", "$.station_id") + r""" AS station_id,
         """ + _string_sql("e", "$.name") + r""" AS name,
         """ + _string_sql("e", "$.short_name") + r""" AS short_name,
         """ + _number_sql("e", "$.lat") + r""" AS lat,
         """ + _number_sql("e", "$.lon") + r""" AS lon,
         """ + _loose_int_sql("e", "$.capacity") + r""" AS capacity
  FROM st JOIN sy ON st.system_code = sy.system_code
)
"""

STATION_DIMENSION_SQL = "WITH " + DIMENSION_CTES + "SELECT * FROM dimension"

STATION_DIMENSION_TWICE_SQL = ("WITH " + DIMENSION_CTES
                               + "SELECT * FROM dimension UNION ALL SELECT * FROM dimension")


def _text_sql(src: str, path: str) -> str:
    return (f"CASE WHEN json_type({src}, '{path}') = 'VARCHAR' THEN {src}->>'{path}' "
            f"WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
            f"THEN json_extract({src}, '{path}')::VARCHAR END")


def _json_int_sql(src: str, path: str, sql_type: str = "INTEGER") -> str:
    return (f"CASE WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST({src}->>'{path}' AS {sql_type}) END")


def _elements_sql(source: str, keep: str, doc: str, path: str, index: str, elem: str) -> str:
    """Rows of ``source`` times the elements of the JSON array at ``path``."""
    return (f"SELECT {keep}, {index}, json_extract({doc}, '{path}[' || {index} || ']') AS {elem} "
            f"FROM (SELECT {keep}, {doc}, unnest(range(CAST(json_array_length({doc}, '{path}') "
            f"AS BIGINT))) AS {index} FROM {source} "
            f"WHERE json_type({doc}, '{path}') = 'ARRAY')")


_EPOCH_SQL = ("CASE WHEN json_type(j, '$.last_updated') IN ('BIGINT', 'UBIGINT') "
              "THEN TRY_CAST(j->>'$.last_updated' AS BIGINT) "
              "WHEN json_type(j, '$.last_updated') = 'VARCHAR' "
              "AND regexp_full_match(j->>'$.last_updated', '[0-9]+') "
              "THEN TRY_CAST(j->>'$.last_updated' AS BIGINT) END")

DISCOVERY_FEEDS_SQL = _USABLE_DOCS_SQL + ", g AS (SELECT * FROM u WHERE feed = 'gbfs')" + "".join(
    f", l_{lang} AS ({_elements_sql('g', 'file_path, j', 'j', f'$.data.{lang}.feeds', 'i', 'e')})"
    for lang in ("en", "fr", "es")) + "\n" + "\nUNION ALL\n".join(
    f"SELECT file_path, {_text_sql('j', '$.last_updated')} AS last_updated, "
    f"{_json_int_sql('j', '$.ttl')} AS ttl, '{lang}' AS language, CAST(i AS INTEGER) AS position, "
    f"{_text_sql('e', '$.name')} AS name, {_text_sql('e', '$.url')} AS url FROM l_{lang}"
    for lang in ("en", "fr", "es"))

ALERT_PERIODS_SQL = (
    _USABLE_DOCS_SQL
    + ", a AS (" + _elements_sql("(SELECT * FROM u WHERE feed = 'system_alerts')", "file_path",
                                 "j", "$.data.alerts", "ai", "al") + ")"
    + ", t AS (" + _elements_sql("a", "file_path, ai, al", "al", "$.times", "ti", "tm") + ")"
    + f"\nSELECT file_path, CAST(ai AS INTEGER) AS alert_position, "
      f"CAST(ti AS INTEGER) AS time_position, {_text_sql('al', '$.alert_id')} AS alert_id, "
      f"{_text_sql('tm', '$.start')} AS start, {_text_sql('tm', '$.end')} AS \"end\" FROM t")

DOCK_TYPES_SQL = (
    _USABLE_DOCS_SQL
    + ", s AS (" + _elements_sql("(SELECT * FROM u WHERE feed = 'station_status')", "file_path",
                                 "j", "$.data.stations", "si", "st") + ")"
    + ", k AS (" + _elements_sql("s", "file_path, si, st", "st", "$.vehicle_docks_available",
                                 "di", "dk") + ")"
    + ", v AS (" + _elements_sql("k", "file_path, si, st, di, dk", "dk", "$.vehicle_type_ids",
                                 "ti", "tp") + ")"
    + f"\nSELECT file_path, CAST(si AS INTEGER) AS station_position, "
      f"CAST(di AS INTEGER) AS dock_position, CAST(ti AS INTEGER) AS type_position, "
      f"{_text_sql('st', '$.station_id')} AS station_id, {_text_sql('tp', '$')} AS vehicle_type_id, "
      f"{_json_int_sql('dk', '$.count')} AS count FROM v")

CURRENT_STATUS_SQL = (
    _USABLE_DOCS_SQL
    + ", f AS (SELECT *, " + _EPOCH_SQL + " AS lu FROM u WHERE feed = 'station_status')"
    + ", s AS (" + _elements_sql("f", "system_code, fetched_at, doc_id, lu", "j",
                                 "$.data.stations", "i", "e") + ")"
    + ", r AS (SELECT system_code, " + _text_sql("e", "$.station_id") + " AS station_id, lu, "
      "fetched_at, doc_id, i, e FROM s WHERE lu IS NOT NULL)"
    + r"""
, b AS (
  SELECT *, row_number() OVER (PARTITION BY system_code, station_id
                               ORDER BY lu DESC, fetched_at DESC, doc_id DESC, i DESC) AS rn
  FROM r WHERE station_id IS NOT NULL
)
SELECT system_code, station_id, lu AS last_updated, """
    + _json_int_sql("e", "$.num_bikes_available") + " AS num_bikes_available, "
    + _json_int_sql("e", "$.num_docks_available") + " AS num_docks_available, "
    + ", ".join(
        f"CASE WHEN json_type(e, '$.{c}') = 'BOOLEAN' THEN e->>'$.{c}' = 'true' "
        f"WHEN json_type(e, '$.{c}') IN ('BIGINT', 'UBIGINT') AND e->>'$.{c}' IN ('0', '1') "
        f"THEN e->>'$.{c}' = '1' END AS {c}" for c in ("is_installed", "is_renting",
                                                       "is_returning"))
    + ", " + _json_int_sql("e", "$.last_reported", "BIGINT") + " AS last_reported FROM b WHERE rn = 1")

LATEST_SNAPSHOT_SQL = (
    _USABLE_DOCS_SQL
    + ", f AS (SELECT *, " + _EPOCH_SQL + " AS lu FROM u WHERE feed = 'station_information')"
    + ", s AS (" + _elements_sql("f", "system_code, fetched_at, doc_id, lu", "j",
                                 "$.data.stations", "i", "e") + ")"
    + ", r AS (SELECT system_code, CASE WHEN json_type(e, '$.station_id') = 'VARCHAR' "
      "THEN e->>'$.station_id' WHEN json_type(e, '$.station_id') IN ('BIGINT', 'UBIGINT') "
      "THEN e->>'$.station_id' END AS station_id, lu, fetched_at, doc_id, i, e "
      "FROM s WHERE lu IS NOT NULL)"
    + r"""
, b AS (
  SELECT *, row_number() OVER (PARTITION BY system_code, station_id
                               ORDER BY lu DESC, fetched_at DESC, doc_id DESC, i DESC) AS rn
  FROM r WHERE station_id IS NOT NULL
)
SELECT system_code, station_id, """
    + _string_sql("e", "$.name") + " AS name, " + _string_sql("e", "$.short_name")
    + " AS short_name, " + _number_sql("e", "$.lat") + " AS lat, " + _number_sql("e", "$.lon")
    + " AS lon, " + _loose_int_sql("e", "$.capacity") + " AS capacity, lu AS last_updated "
    "FROM b WHERE rn = 1")

_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _loose_number_sql(src: str, path: str) -> str:
    t = f"trim({src}->>'{path}', ' ')"
    return (f"CASE WHEN json_type({src}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"THEN TRY_CAST({src}->>'{path}' AS DOUBLE) "
            f"WHEN json_type({src}, '{path}') = 'VARCHAR' AND regexp_full_match({t}, '{_DECIMAL_RE}') "
            f"THEN TRY_CAST({t} AS DOUBLE) END")


def _string_list_sql(src: str, path: str) -> str:
    return (f"CASE WHEN json_type({src}, '{path}') = 'ARRAY' AND list_bool_and(list_transform("
            f"json_extract({src}, '{path}[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))) "
            f"IS NOT FALSE THEN json_extract_string({src}, '{path}[*]') END")


_LENIENT_STATIONS_CTES = (
    _USABLE_DOCS_SQL
    + ", s AS (" + _elements_sql("(SELECT * FROM u WHERE feed = 'station_information')",
                                 "file_path, system_code", "j", "$.data.stations", "i", "e") + ")"
    + ", lenient AS (SELECT file_path, system_code, CAST(i AS INTEGER) AS position, "
    + _loose_int_sql("e", "$.station_id") + " AS station_id, "
    + _string_sql("e", "$.external_id") + " AS external_id, "
    + _string_sql("e", "$.name") + " AS name, " + _string_sql("e", "$.short_name")
    + " AS short_name, " + _loose_number_sql("e", "$.lat") + " AS lat, "
    + _loose_number_sql("e", "$.lon") + " AS lon, "
    + _string_list_sql("e", "$.rental_methods") + " AS rental_methods, "
    + _loose_int_sql("e", "$.capacity") + " AS capacity, "
    + "CASE WHEN json_type(e, '$.has_kiosk') = 'BOOLEAN' THEN e->>'$.has_kiosk' = 'true' END"
    + " AS has_kiosk FROM s)\n")

LENIENT_STATIONS_SQL = (_LENIENT_STATIONS_CTES
                        + "SELECT * EXCLUDE (system_code) FROM lenient")

SPREAD_METHODS_SQL = (_LENIENT_STATIONS_CTES
                      + "SELECT file_path, position, rental_methods[1] AS rental_methods0, "
                        "rental_methods[2] AS rental_methods1 FROM lenient")

STAGED_STATION_ROWS_SQL = (_LENIENT_STATIONS_CTES
                           + "SELECT file_path, position, station_id, external_id, name, "
                             "short_name, lat, lon, rental_methods[1] AS rental_methods0, "
                             "rental_methods[2] AS rental_methods1, capacity, has_kiosk "
                             "FROM lenient")

STATIONS_WITH_SYSTEMS_SQL = (
    _LENIENT_STATIONS_CTES
    + ", y AS (SELECT system_code, " + _text_sql("j", "$.data.system_id") + " AS system_id, "
    + _text_sql("j", "$.data.timezone") + " AS timezone FROM u "
      "WHERE feed = 'system_information' AND json_type(j, '$.data') = 'OBJECT')\n"
      "SELECT y.system_id, y.timezone, s.station_id, s.name, s.short_name, s.lat, s.lon, "
      "s.capacity FROM lenient s JOIN y ON s.system_code = y.system_code")

VEHICLES_SQL = (
    _USABLE_DOCS_SQL
    + ", s AS (" + _elements_sql("(SELECT * FROM u WHERE feed = 'station_status')", "file_path",
                                 "j", "$.data.stations", "si", "st") + ")"
    + ", v AS (" + _elements_sql("s", "file_path, si, st", "st", "$.vehicles", "vi", "ve") + ")"
    + f"\nSELECT file_path, CAST(si AS INTEGER) AS station_position, "
      f"CAST(vi AS INTEGER) AS vehicle_position, {_text_sql('st', '$.station_id')} AS station_id, "
      f"{_text_sql('ve', '$.bike_id')} AS bike_id, "
      f"{_text_sql('ve', '$.vehicle_type_id')} AS vehicle_type_id, "
      f"CASE WHEN json_type(ve, '$.is_reserved') = 'BOOLEAN' THEN ve->>'$.is_reserved' = 'true' END "
      f"AS is_reserved, "
      f"CASE WHEN json_type(ve, '$.is_disabled') = 'BOOLEAN' THEN ve->>'$.is_disabled' = 'true' END "
      f"AS is_disabled, {_number_sql('ve', '$.current_range_meters')} AS current_range_meters FROM v")

SYSTEM_ATTRIBUTES_SQL = (
    _USABLE_DOCS_SQL
    + "SELECT file_path, " + _text_sql("j", "$.last_updated") + " AS last_updated, "
    + _json_int_sql("j", "$.ttl") + " AS ttl, "
    + ", ".join(f"{_text_sql('j', '$.data.' + n)} AS {n}" for n in flatten.SYSTEM_TEXT_FIELDS)
    + ", " + ", ".join(f"{_text_sql('j', f'$.data.rental_apps.{os}.{k}')} AS {os}_{k}"
                       for os in ("android", "ios") for k in ("store_uri", "discovery_uri"))
    + " FROM u WHERE feed = 'system_information'")

ALERTS_SQL = (
    _USABLE_DOCS_SQL
    + ", a AS (" + _elements_sql("(SELECT * FROM u WHERE feed = 'system_alerts')",
                                 "file_path, system_code", "j", "$.data.alerts", "i", "al") + ")"
    + ", flat AS (SELECT file_path, system_code, CAST(i AS INTEGER) AS position, "
    + ", ".join(f"{_text_sql('al', '$.' + c)} AS {c}"
                for c in ("alert_id", "type", "url", "summary", "description", "last_updated"))
    + ", CASE WHEN json_type(al, '$.station_ids') = 'ARRAY' THEN list_transform("
      "json_extract(al, '$.station_ids[*]'), lambda x: CASE WHEN json_type(x) = 'VARCHAR' "
      "THEN json_extract_string(x, '$') WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', "
      "'BOOLEAN') THEN x::VARCHAR END) END AS station_ids"
    + ", CASE WHEN json_type(al, '$.region_ids') = 'ARRAY' THEN list_transform("
      "json_extract(al, '$.region_ids[*]'), lambda x: CASE WHEN json_type(x) = 'VARCHAR' "
      "THEN json_extract_string(x, '$') WHEN json_type(x) IN ('BIGINT', 'UBIGINT', 'DOUBLE', "
      "'BOOLEAN') THEN x::VARCHAR END) END AS region_ids FROM a)\n")

SYSTEM_ALERTS_SQL = ALERTS_SQL + "SELECT * EXCLUDE (system_code) FROM flat"

ALERT_STATIONS_SQL = (
    ALERTS_SQL
    + ", pairs AS (SELECT DISTINCT system_code, alert_id, type, unnest(station_ids) AS station_id "
      "FROM flat)"
    + ", snap AS (" + LATEST_SNAPSHOT_SQL.replace("WITH d AS", "SELECT * FROM (WITH d AS", 1)
    + ") AS latest)\n"
    + "SELECT p.system_code, p.alert_id, p.type, p.station_id, s.name, s.short_name "
      "FROM (SELECT * FROM pairs WHERE station_id IS NOT NULL) p "
      "LEFT JOIN snap s ON p.system_code = s.system_code AND p.station_id = s.station_id")

AVAILABILITY_SQL = (
    _USABLE_DOCS_SQL
    + ", f AS (SELECT *, " + _EPOCH_SQL + " AS lu FROM u WHERE feed = 'station_status')"
    + ", s AS (" + _elements_sql("f", "file_path, system_code, lu", "j", "$.data.stations",
                                 "i", "e") + ")"
    + ", snap AS (" + LATEST_SNAPSHOT_SQL.replace("WITH d AS", "SELECT * FROM (WITH d AS", 1)
    + ") AS latest)\n"
    + "SELECT s.file_path, CAST(s.i AS INTEGER) AS position, s.system_code, "
    + _text_sql("s.e", "$.station_id") + " AS station_id, s.lu AS last_updated, "
    + _json_int_sql("s.e", "$.num_bikes_available") + " AS num_bikes_available, "
    + _json_int_sql("s.e", "$.num_docks_available") + " AS num_docks_available, "
    + "CASE WHEN json_type(s.e, '$.is_renting') = 'BOOLEAN' THEN s.e->>'$.is_renting' = 'true' "
      "WHEN json_type(s.e, '$.is_renting') IN ('BIGINT', 'UBIGINT') "
      "AND s.e->>'$.is_renting' IN ('0', '1') THEN s.e->>'$.is_renting' = '1' END AS is_renting, "
    + "n.capacity, n.short_name, n.name FROM s JOIN snap n ON s.system_code = n.system_code "
    + "AND " + _text_sql("s.e", "$.station_id") + " = n.station_id")

_STRICT_STATION_OK = (
    "json_type(x, '$.station_id') = 'VARCHAR' AND json_type(x, '$.external_id') = 'VARCHAR' "
    "AND json_type(x, '$.name') = 'VARCHAR' AND json_type(x, '$.short_name') = 'VARCHAR' "
    "AND json_type(x, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "AND json_type(x, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "AND json_type(x, '$.rental_methods') = 'ARRAY' "
    "AND coalesce(list_bool_and(list_transform(json_extract(x, '$.rental_methods[*]'), "
    "lambda m: json_type(m) = 'VARCHAR')), true) "
    "AND json_type(x, '$.capacity') IN ('BIGINT', 'UBIGINT') "
    "AND TRY_CAST(x->>'$.capacity' AS INTEGER) IS NOT NULL "
    "AND json_type(x, '$.electric_bike_surcharge_waiver') = 'BOOLEAN' "
    "AND json_type(x, '$.is_charging') = 'BOOLEAN' "
    "AND json_type(x, '$.eightd_has_key_dispenser') = 'BOOLEAN' "
    "AND json_type(x, '$.has_kiosk') = 'BOOLEAN'")

STRICT_STATIONS_SQL = (
    _USABLE_DOCS_SQL
    + ", ok AS (SELECT * FROM u WHERE feed = 'station_information' "
      "AND json_type(j, '$.last_updated') IN ('BIGINT', 'UBIGINT') "
      "AND TRY_CAST(j->>'$.last_updated' AS INTEGER) IS NOT NULL "
      "AND json_type(j, '$.ttl') IN ('BIGINT', 'UBIGINT') "
      "AND TRY_CAST(j->>'$.ttl' AS INTEGER) IS NOT NULL "
      "AND json_type(j, '$.data.stations') = 'ARRAY' "
      "AND coalesce(list_bool_and(list_transform(json_extract(j, '$.data.stations[*]'), "
      "lambda x: coalesce(" + _STRICT_STATION_OK + ", false))), true))"
    + ", s AS (" + _elements_sql("ok", "file_path", "j", "$.data.stations", "i", "e") + ")\n"
    + "SELECT file_path, CAST(i AS INTEGER) AS position, e->>'$.station_id' AS station_id, "
      "e->>'$.external_id' AS external_id, e->>'$.name' AS name, "
      "e->>'$.short_name' AS short_name, CAST(e->>'$.lat' AS DOUBLE) AS lat, "
      "CAST(e->>'$.lon' AS DOUBLE) AS lon, "
      "json_extract_string(e, '$.rental_methods[*]') AS rental_methods, "
      "CAST(e->>'$.capacity' AS INTEGER) AS capacity, "
      "e->>'$.electric_bike_surcharge_waiver' = 'true' AS electric_bike_surcharge_waiver, "
      "e->>'$.is_charging' = 'true' AS is_charging, "
      "e->>'$.eightd_has_key_dispenser' = 'true' AS eightd_has_key_dispenser, "
      "e->>'$.has_kiosk' = 'true' AS has_kiosk FROM s")

OCCUPANCY_HOURLY_SQL = (
    _USABLE_DOCS_SQL
    + ", f AS (SELECT *, " + _EPOCH_SQL + " AS lu FROM u WHERE feed = 'station_status')"
    + ", s AS (" + _elements_sql("f", "system_code, lu", "j", "$.data.stations", "i", "e") + ")"
    + ", r AS (SELECT system_code, " + _text_sql("e", "$.station_id") + " AS station_id, lu, "
    + _json_int_sql("e", "$.num_bikes_available") + " AS bikes, "
    + _json_int_sql("e", "$.num_docks_available") + " AS docks FROM s)\n"
    + "SELECT system_code, station_id, make_timestamp((lu - lu % 3600) * 1000000) AS hour, "
      "count(*) AS snapshots, avg(bikes) AS avg_bikes_available, "
      "min(bikes) AS min_bikes_available, max(bikes) AS max_bikes_available, "
      "avg(docks) AS avg_docks_available, min(docks) AS min_docks_available, "
      "max(docks) AS max_docks_available "
      "FROM r WHERE lu IS NOT NULL AND station_id IS NOT NULL GROUP BY 1, 2, 3")


def feed_freshness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch counts, freshness lag, fetch gaps and ttl breaches per system, feed and day."""
    from dockline.operators.analytics import feed_freshness_daily as freshness
    from dockline.operators.analytics import fetch_rows
    docs = with_document(feed_docs(spark, data_dir, columns=(
        "doc_id", "system_code", "feed", "fetched_at", "body")))
    docs = docs.withColumn("doc", F.when(F.col("usable"), F.col("doc")))
    # Stored once: the pairing reads the rows twice, and parsing is the expensive part.
    return freshness(storage.materialize(spark, fetch_rows(docs), "fetch-rows"))


FEED_FRESHNESS_DAILY_SQL = r"""
WITH d AS (
  SELECT *, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS b
  FROM feed_docs
), p AS (
  SELECT system_code, feed, doc_id, fetched_at,
         epoch_us(fetched_at) / 1e6 AS ts,
         CAST(to_timestamp(floor(epoch_us(fetched_at) / 86400000000) * 86400) AS DATE) AS day,
         CASE WHEN json_valid(b) AND json_type(b::JSON) = 'OBJECT' THEN b::JSON END AS j
  FROM d
), r AS (
  SELECT *,
         CASE WHEN json_type(j, '$.last_updated') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.last_updated' AS BIGINT)
              WHEN json_type(j, '$.last_updated') = 'VARCHAR'
                   AND regexp_full_match(j->>'$.last_updated', '[0-9]+')
              THEN TRY_CAST(j->>'$.last_updated' AS BIGINT) END AS lu,
         CASE WHEN json_type(j, '$.ttl') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.ttl' AS INTEGER) END AS ttl
  FROM p
), g AS (
  SELECT *, ts - lag(ts) OVER w AS gap, lag(ttl) OVER w AS prev_ttl
  FROM r
  WINDOW w AS (PARTITION BY system_code, feed ORDER BY ts, doc_id)
)
SELECT system_code, feed, day, count(*) AS fetches, max(lu) AS newest_last_updated,
       max(ts - lu) AS max_lag_sec, max(gap) AS max_gap_sec,
       CAST(coalesce(sum(CASE WHEN gap > prev_ttl THEN 1 ELSE 0 END), 0) AS BIGINT) AS ttl_breaches
FROM g
GROUP BY 1, 2, 3
"""

DOCUMENT_SCAN_SQL = r"""
SELECT file_path, body,
       json_valid(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END)
         AND length(trim(body, chr(65279) || ' ' || chr(9) || chr(10) || chr(13))) > 0 AS is_json
FROM feed_docs
"""

FEED_TABLE_SUMMARY_SQL = _USABLE_DOCS_SQL + r"""
SELECT feed, file_path, """ + _text_sql("j", "$.last_updated") + r""" AS last_updated,
       """ + _json_int_sql("j", "$.ttl") + r""" AS ttl,
       CAST(CASE feed
              WHEN 'gbfs' THEN CASE WHEN json_type(j, '$.data.en.feeds') = 'ARRAY'
                                    THEN json_array_length(j, '$.data.en.feeds') END
              WHEN 'system_alerts' THEN CASE WHEN json_type(j, '$.data.alerts') = 'ARRAY'
                                             THEN json_array_length(j, '$.data.alerts') END
              WHEN 'system_information' THEN NULL
              ELSE CASE WHEN json_type(j, '$.data.stations') = 'ARRAY'
                        THEN json_array_length(j, '$.data.stations') END
            END AS INTEGER) AS items
FROM u
"""


def station_status_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences longer than the feed's ttl between a station's consecutive status reports."""
    from dockline.operators.analytics import station_status_gaps as gaps
    docs = feed_docs(spark, data_dir, ["station_status"])
    parsed = keep_if(with_document(docs).withColumn("last_updated", J.epoch_value("doc"))
                     .withColumn("ttl", J.json_int("doc", "$.ttl")), "usable")
    rows = flatten.station_status(parsed, keep=["system_code", "last_updated", "ttl",
                                                "fetched_at", "doc_id"])
    # Stored once: the pairing reads the rows twice, and parsing is the expensive part.
    rows = storage.materialize(spark, rows.select(
        "system_code", "station_id", "last_updated", "ttl", "fetched_at", "doc_id", "position"),
        "status-rows")
    return gaps(rows)


STATUS_GAPS_SQL = (
    _USABLE_DOCS_SQL
    + ", f AS (SELECT *, " + _EPOCH_SQL + " AS lu, " + _json_int_sql("j", "$.ttl")
    + " AS ttl FROM u WHERE feed = 'station_status')"
    + ", s AS (" + _elements_sql("f", "system_code, fetched_at, doc_id, lu, ttl", "j",
                                 "$.data.stations", "i", "e") + ")"
    + ", r AS (SELECT system_code, " + _text_sql("e", "$.station_id")
    + " AS station_id, lu, ttl, fetched_at, doc_id, i FROM s)"
    + r"""
, p AS (
  SELECT system_code, station_id, lu, lag(lu) OVER w AS prev_lu, lag(ttl) OVER w AS prev_ttl
  FROM r WHERE lu IS NOT NULL AND station_id IS NOT NULL
  WINDOW w AS (PARTITION BY system_code, station_id ORDER BY lu, fetched_at, doc_id, i)
)
SELECT system_code, station_id, prev_lu AS gap_start, lu AS gap_end, lu - prev_lu AS gap_sec,
       prev_ttl AS ttl
FROM p
WHERE lu - prev_lu > prev_ttl
""")


def station_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a station's name, short name or capacity between information snapshots."""
    from dockline.operators.analytics import station_attribute_changes as changes
    docs = feed_docs(spark, data_dir, ["station_information"])
    rows = storage.materialize(spark, stations.station_snapshot_rows(docs), "snapshot-rows")
    return changes(rows)


ATTRIBUTE_CHANGES_SQL = (
    _USABLE_DOCS_SQL
    + ", f AS (SELECT *, " + _EPOCH_SQL + " AS lu FROM u WHERE feed = 'station_information')"
    + ", s AS (" + _elements_sql("f", "system_code, fetched_at, doc_id, lu", "j",
                                 "$.data.stations", "i", "e") + ")"
    + ", r AS (SELECT system_code, CASE WHEN json_type(e, '$.station_id') = 'VARCHAR' "
      "THEN e->>'$.station_id' WHEN json_type(e, '$.station_id') IN ('BIGINT', 'UBIGINT') "
      "THEN e->>'$.station_id' END AS station_id, lu, fetched_at, doc_id, i, "
    + _string_sql("e", "$.name") + " AS name, " + _string_sql("e", "$.short_name")
    + " AS short_name, " + _loose_int_sql("e", "$.capacity") + " AS capacity "
      "FROM s WHERE lu IS NOT NULL)"
    + r"""
, p AS (
  SELECT *, lag(name) OVER w AS prev_name, lag(short_name) OVER w AS prev_short_name,
         lag(capacity) OVER w AS prev_capacity, lag(lu) OVER w AS prev_lu
  FROM r WHERE station_id IS NOT NULL
  WINDOW w AS (PARTITION BY system_code, station_id ORDER BY lu, fetched_at, doc_id, i)
)
SELECT system_code, station_id, lu AS changed_at, prev_name, name, prev_short_name, short_name,
       prev_capacity, capacity
FROM p
WHERE prev_lu IS NOT NULL
  AND (name IS DISTINCT FROM prev_name OR short_name IS DISTINCT FROM prev_short_name
       OR capacity IS DISTINCT FROM prev_capacity)
""")


def dock_availability_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly docks available per station and vehicle type, from every status snapshot."""
    from dockline.operators.analytics import dock_availability_hourly as hourly
    docs = feed_docs(spark, data_dir, ["station_status"],
                     ("file_path", "feed", "system_code", "body"))
    parsed = keep_if(with_document(docs).withColumn("last_updated", J.epoch_value("doc")),
                     "usable")
    return hourly(flatten.station_vehicle_docks(parsed, keep=["system_code", "last_updated"]))


DOCK_AVAILABILITY_HOURLY_SQL = (
    _USABLE_DOCS_SQL
    + ", f AS (SELECT *, " + _EPOCH_SQL + " AS lu FROM u WHERE feed = 'station_status')"
    + ", s AS (" + _elements_sql("f", "system_code, lu", "j", "$.data.stations", "si", "st") + ")"
    + ", k AS (" + _elements_sql("s", "system_code, lu, st", "st", "$.vehicle_docks_available",
                                 "di", "dk") + ")"
    + ", v AS (" + _elements_sql("k", "system_code, lu, st, dk", "dk", "$.vehicle_type_ids",
                                 "ti", "tp") + ")"
    + ", r AS (SELECT system_code, lu, " + _text_sql("st", "$.station_id") + " AS station_id, "
    + _text_sql("tp", "$") + " AS vehicle_type_id, " + _json_int_sql("dk", "$.count")
    + " AS n FROM v)\n"
    + "SELECT system_code, station_id, vehicle_type_id, "
      "make_timestamp((lu - lu % 3600) * 1000000) AS hour, count(*) AS reports, "
      "avg(n) AS avg_docks_available, min(n) AS min_docks_available FROM r "
      "WHERE lu IS NOT NULL AND station_id IS NOT NULL AND vehicle_type_id IS NOT NULL "
      "GROUP BY 1, 2, 3, 4")
