"""Station dimension and station state operators.

The dimension pairs each station of a system's latest station-information
document with that system's latest system-information document.  Which document
is the latest is found from a few numbers per document, and only then are the
bodies of those documents fetched: no other body is sorted or shuffled.

The "current" tables (latest values per station) are also ``max_by``
aggregations, over a total order of (document time, fetch time, document id,
position).  Because that order is total, the result does not depend on the
order or grouping in which documents arrive, which is what lets the same
operator run as a streaming upsert (see :mod:`dockline.streaming.feeds`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions import json as J
from dockline.sources.feeds import with_document
from dockline.operators import flatten
from dockline.operators.rows import keep_if
from dockline.storage import materialize


def latest_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per system code, the newest usable station document with a stations array,
    and the newest usable system document whose data is an object."""
    docs = docs.where(F.col("feed").isin("station_information", "system_information")).select(
        "feed", "system_code", "fetched_at", "doc_id", "file_path", "body",
        F.xxhash64("feed", "system_code", "fetched_at", "doc_id", "file_path", "body").alias("row"))
    holds_data = (F.when(F.col("feed") == "system_information", J.is_object("doc", "$.data"))
                   .otherwise(J.variant_array("doc", "$.data.stations").isNotNull()))
    order = ["last_updated", "fetched_at", "doc_id", "row"]
    dated = keep_if(with_document(docs).withColumn("last_updated", J.epoch_value("doc")),
                    F.col("usable") & F.col("last_updated").isNotNull() & holds_data,
                    ["feed", "system_code", *order])
    newest = dated.groupBy("feed", "system_code").agg(F.max(F.struct(*order)).alias("newest"))
    # Written, it has a size that Spark knows when it picks the join with the bodies.
    newest = materialize(docs.sparkSession, newest.select("newest.row"), "latest-documents")
    # A set holds one of several rows that are the same throughout.
    found = (docs.join(newest, "row").groupBy("feed", "system_code")
             .agg(F.element_at(F.collect_set(F.struct("doc_id", "file_path", "body")), 1).alias("found")))
    found = materialize(docs.sparkSession, found.select("feed", "system_code", "found.*"), "latest-documents")
    return tuple(with_document(found.where(F.col("feed") == feed).drop("feed"))
                 for feed in ("station_information", "system_information"))


def dimension_stations(station_docs: DataFrame) -> DataFrame:
    """Station attributes of the dimension, one row per array element."""
    rows = station_docs.select(
        "system_code",
        F.posexplode(J.variant_array("doc", "$.data.stations")).alias("position", "e"))
    return rows.select(
        "system_code",
        J.loose_int("e", "$.station_id").alias("station_id"),
        J.json_string("e", "$.name").alias("name"),
        J.json_string("e", "$.short_name").alias("short_name"),
        J.json_number("e", "$.lat").alias("lat"),
        J.json_number("e", "$.lon").alias("lon"),
        J.loose_int("e", "$.capacity").alias("capacity"))


def dimension_systems(system_docs: DataFrame) -> DataFrame:
    """System stamp of the dimension: system id and time zone per system code."""
    return system_docs.select(
        "system_code",
        J.json_string("doc", "$.data.system_id").alias("system_id"),
        J.json_string("doc", "$.data.timezone").alias("timezone"))


def station_dimension(docs: DataFrame) -> DataFrame:
    """The station dimension from landed feed documents (``doc_id, file_path,
    feed, system_code, fetched_at, body``): eight columns, one row per station
    of each system's latest station document."""
    station_docs, system_docs = latest_documents(docs)
    return dimension_stations(station_docs).join(dimension_systems(system_docs), "system_code").select(
        "system_id", "timezone", "station_id", "name", "short_name", "lat", "lon", "capacity")


def stamp_stations(stations: DataFrame, systems: DataFrame) -> DataFrame:
    """Pair every station row with every system row of the same system code."""
    return stations.join(systems, "system_code").select(
        "system_id", "timezone", "station_id", "name", "short_name", "lat", "lon", "capacity")


def _current(rows: DataFrame, keys: list[str], order_cols: list[str], values: list[str]
             ) -> DataFrame:
    order = F.struct(*order_cols)
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), order).alias("v"))
    return best.select(*keys, "v.*")


def station_snapshot_rows(docs: DataFrame, every_file: bool = False) -> DataFrame:
    """Station rows of usable information documents, keyed and ordered for upserts.

    With ``every_file``, a document that lists no station has a row too, and so
    have elements without a usable id; their ``station_id`` is NULL.
    """
    parsed = with_document(docs.where(F.col("feed") == "station_information"))
    parsed = keep_if(parsed.withColumn("last_updated", J.epoch_value("doc")),
                     F.col("usable") & F.col("last_updated").isNotNull())
    listed = J.variant_array("doc", "$.data.stations")
    if every_file:
        listed = F.when(F.size(listed) > 0, listed).when(listed.isNotNull(), F.array(F.lit(None).cast("variant")))
    rows = parsed.select("system_code", "last_updated", "fetched_at", "doc_id",
                         F.posexplode(listed).alias("position", "e"))
    sid = J.field("e", "$.station_id")
    kind = J.kind(sid)
    station_id = (F.when(kind == "STRING", F.try_variant_get(sid, "$", "string"))
                   .when(kind == "BIGINT", F.try_variant_get(sid, "$", "string")))
    rows = rows.select(
        "system_code", station_id.alias("station_id"), "last_updated", "fetched_at", "doc_id",
        "position",
        J.json_string("e", "$.name").alias("name"),
        J.json_string("e", "$.short_name").alias("short_name"),
        J.json_number("e", "$.lat").alias("lat"),
        J.json_number("e", "$.lon").alias("lon"),
        J.loose_int("e", "$.capacity").alias("capacity"),
    )
    return rows if every_file else rows.where(F.col("station_id").isNotNull())


SNAPSHOT_ORDER = ["last_updated", "fetched_at", "doc_id", "position"]
SNAPSHOT_VALUES = ["name", "short_name", "lat", "lon", "capacity", "last_updated"]


def latest_station_snapshot(snapshot_rows: DataFrame) -> DataFrame:
    """One current row per (system_code, station_id) from station snapshot rows."""
    return _current(snapshot_rows, ["system_code", "station_id"], SNAPSHOT_ORDER,
                    SNAPSHOT_VALUES)


def status_rows(docs: DataFrame) -> DataFrame:
    """Station status rows with the system code and document time of their file."""
    parsed = keep_if(with_document(docs.where(F.col("feed") == "station_status"), spelled=True), "usable")
    parsed = parsed.withColumn("last_updated", J.epoch_value("doc"))
    return flatten.station_status(
        parsed, keep=["file_path", "system_code", "last_updated", "fetched_at", "doc_id"])


STATUS_VALUES = ["last_updated", "num_bikes_available", "num_docks_available",
                 "is_installed", "is_renting", "is_returning", "last_reported"]


def current_station_status(rows: DataFrame) -> DataFrame:
    """One current status row per (system_code, station_id)."""
    rows = rows.where(F.col("last_updated").isNotNull() & F.col("station_id").isNotNull())
    return _current(rows, ["system_code", "station_id"], SNAPSHOT_ORDER, STATUS_VALUES)


def station_availability(status: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each status report with the station's current name, short name and capacity."""
    snap = snapshot.select("system_code", "station_id", "capacity", "short_name", "name")
    return status.join(snap, ["system_code", "station_id"]).select(
        "file_path", "position", "system_code", "station_id", "last_updated",
        "num_bikes_available", "num_docks_available", "is_renting", "capacity",
        "short_name", "name")


def alert_station_impact(alerts: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Distinct (system, alert, type, station) over alert station lists, named."""
    pairs = (alerts.select("system_code", "alert_id", "type",
                           F.explode("station_ids").alias("station_id"))
                   .where(F.col("station_id").isNotNull())
                   .distinct())
    snap = snapshot.select("system_code", "station_id", "name", "short_name")
    return pairs.join(snap, ["system_code", "station_id"], "left").select(
        "system_code", "alert_id", "type", "station_id", "name", "short_name")
