"""Flatten parsed feed documents into typed rows.

Every operator takes documents with ``file_path``, ``feed`` and a parsed
``doc`` (see :func:`dockline.sources.feeds.usable_documents`) and returns one
row per element of the feed's array, with the element's 0-based position.
Arrays are exploded with ``posexplode`` on the VARIANT array, which is a narrow
transformation: no shuffle, and the work splits with the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions import json as J

LANGUAGES = ("en", "fr", "es")


def _explode(df: DataFrame, keep: list[str], array, pos: str, elem: str) -> DataFrame:
    return df.select(*keep, F.posexplode(array).alias(pos, elem))


def _envelope(doc: str = "doc"):
    return [J.text(doc, "$.last_updated").alias("last_updated"),
            J.json_int(doc, "$.ttl").alias("ttl")]


def feed_discovery(docs: DataFrame) -> DataFrame:
    """One row per advertised feed per language of each discovery document."""
    langs = F.array(*[F.struct(F.lit(lang).alias("language"),
                               J.variant_array("doc", f"$.data.{lang}.feeds").alias("feeds"))
                      for lang in LANGUAGES])
    per_lang = docs.select("file_path", *_envelope(), F.inline(langs))
    rows = _explode(per_lang, ["file_path", "last_updated", "ttl", "language"],
                    "feeds", "position", "e")
    return rows.select("file_path", "last_updated", "ttl", "language",
                       F.col("position").cast("int").alias("position"),
                       J.text("e", "$.name").alias("name"), J.text("e", "$.url").alias("url"))


SYSTEM_TEXT_FIELDS = [
    "system_id", "language", "name", "short_name", "operator", "url", "purchase_url",
    "start_date", "phone_number", "email", "feed_contact_email", "timezone", "license_id",
    "license_url", "attribution_organization_name", "attribution_url",
]


def system_information(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per system document with every attribute and app link."""
    keep = keep or ["file_path"]
    apps = [J.text("doc", f"$.data.rental_apps.{os}.{k}").alias(f"{os}_{k}")
            for os in ("android", "ios") for k in ("store_uri", "discovery_uri")]
    return docs.select(*keep, *_envelope(),
                       *[J.text("doc", f"$.data.{n}").alias(n) for n in SYSTEM_TEXT_FIELDS],
                       *apps)


def _stations(docs: DataFrame, keep: list[str]) -> DataFrame:
    rows = _explode(docs, keep, J.variant_array("doc", "$.data.stations"), "position", "e")
    return rows.withColumn("position", F.col("position").cast("int"))


def station_information(docs: DataFrame) -> DataFrame:
    """One row per station per information document, with declared types."""
    e = "e"
    rows = _stations(docs, ["file_path"])
    return rows.select(
        "file_path", "position",
        J.text(e, "$.station_id").alias("station_id"),
        J.text(e, "$.name").alias("name"),
        J.text(e, "$.short_name").alias("short_name"),
        J.json_number(e, "$.lat").alias("lat"),
        J.json_number(e, "$.lon").alias("lon"),
        J.text(e, "$.address").alias("address"),
        J.text(e, "$.cross_street").alias("cross_street"),
        J.text(e, "$.region_id").alias("region_id"),
        J.text(e, "$.post_code").alias("post_code"),
        J.string_array(e, "$.rental_methods").alias("rental_methods"),
        J.json_bool(e, "$.is_virtual_station").alias("is_virtual_station"),
        J.json_text(e, "$.station_area").alias("station_area"),
        J.json_int(e, "$.capacity").alias("capacity"),
        J.json_text(e, "$.vehicle_capacity").alias("vehicle_capacity"),
        J.json_bool(e, "$.is_valet_station").alias("is_valet_station"),
        J.text(e, "$.rental_uris.android").alias("rental_uri_android"),
        J.text(e, "$.rental_uris.ios").alias("rental_uri_ios"),
        J.text(e, "$.rental_uris.web").alias("rental_uri_web"),
        J.json_text(e, "$.vehicle_type_capacity").alias("vehicle_type_capacity"),
    )


STATUS_COUNTS = ["num_bikes_available", "num_bikes_disabled", "num_docks_available",
                 "num_docks_disabled"]
STATUS_FLAGS = ["is_installed", "is_renting", "is_returning"]


def station_status(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per station per status snapshot: counts, flags, last report."""
    keep = keep or ["file_path"]
    e = "e"
    rows = _stations(docs, keep)
    return rows.select(
        *keep, "position",
        J.text(e, "$.station_id").alias("station_id"),
        *[J.json_int(e, f"$.{c}").alias(c) for c in STATUS_COUNTS],
        *[J.flag_bool(e, f"$.{c}").alias(c) for c in STATUS_FLAGS],
        J.json_int(e, "$.last_reported", "bigint").alias("last_reported"),
    )


def station_vehicles(docs: DataFrame) -> DataFrame:
    """One row per vehicle listed at a station in a status snapshot."""
    st = _stations(docs, ["file_path"]).select(
        "file_path", F.col("position").alias("station_position"),
        J.text("e", "$.station_id").alias("station_id"),
        J.variant_array("e", "$.vehicles").alias("vehicles"))
    v = _explode(st, ["file_path", "station_position", "station_id"], "vehicles",
                 "vehicle_position", "x")
    return v.select(
        "file_path", "station_position",
        F.col("vehicle_position").cast("int").alias("vehicle_position"), "station_id",
        J.text("x", "$.bike_id").alias("bike_id"),
        J.text("x", "$.vehicle_type_id").alias("vehicle_type_id"),
        J.json_bool("x", "$.is_reserved").alias("is_reserved"),
        J.json_bool("x", "$.is_disabled").alias("is_disabled"),
        J.json_number("x", "$.current_range_meters").alias("current_range_meters"),
    )


def station_vehicle_docks(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Available docks per vehicle type at each station per status snapshot."""
    keep = keep or ["file_path"]
    st = _stations(docs, keep).select(
        *keep, F.col("position").alias("station_position"),
        J.text("e", "$.station_id").alias("station_id"),
        J.variant_array("e", "$.vehicle_docks_available").alias("docks"))
    d = _explode(st, [*keep, "station_position", "station_id"], "docks", "dock_position", "d")
    d = d.select(*keep, "station_position",
                 F.col("dock_position").cast("int").alias("dock_position"), "station_id",
                 J.json_int("d", "$.count").alias("count"),
                 J.variant_array("d", "$.vehicle_type_ids").alias("types"))
    t = _explode(d, [*keep, "station_position", "dock_position", "station_id", "count"],
                 "types", "type_position", "t")
    return t.select(*keep, "station_position", "dock_position",
                    F.col("type_position").cast("int").alias("type_position"), "station_id",
                    J.json_string("t").alias("vehicle_type_id"), "count").where("vehicle_type_id IS NOT NULL")


def _alerts(docs: DataFrame, keep: list[str]) -> DataFrame:
    rows = _explode(docs, keep, J.variant_array("doc", "$.data.alerts"), "position", "a")
    return rows.withColumn("position", F.col("position").cast("int"))


def system_alerts(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per alert per alerts document, with its station and region lists."""
    keep = keep or ["file_path"]
    a = "a"
    return _alerts(docs, keep).select(
        *keep, "position",
        *[J.text(a, f"$.{c}").alias(c)
          for c in ("alert_id", "type", "url", "summary", "description", "last_updated")],
        F.try_variant_get(F.col(a), "$.station_ids", "array<string>").alias("station_ids"),
        F.try_variant_get(F.col(a), "$.region_ids", "array<string>").alias("region_ids"),
    )


def alert_periods(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per active period per alert."""
    keep = keep or ["file_path"]
    al = _alerts(docs, keep).select(
        *keep, F.col("position").alias("alert_position"),
        J.text("a", "$.alert_id").alias("alert_id"),
        J.variant_array("a", "$.times").alias("times"))
    t = _explode(al, [*keep, "alert_position", "alert_id"], "times", "time_position", "t")
    return t.select(*keep, "alert_position",
                    F.col("time_position").cast("int").alias("time_position"), "alert_id",
                    J.text("t", "$.start").alias("start"), J.text("t", "$.end").alias("end"))


def stations_explode(docs: DataFrame) -> DataFrame:
    """Each station element of information and status documents, kept whole as JSON."""
    rows = _stations(docs, ["file_path", "feed"])
    return rows.select("file_path", "feed", "position",
                       J.text("e", "$.station_id").alias("station_id"),
                       F.coalesce(J.json_text("e"), F.lit("null")).alias("element"))


def without_stations(docs: DataFrame) -> DataFrame:
    """Documents whose ``data.stations`` is missing or no array: path and feed."""
    return docs.where(J.variant_array("doc", "$.data.stations").isNull()).select(
        "file_path", "feed", F.lit("no data.stations").alias("reason"))


def station_fields(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed station fields read leniently: a missing or mistyped value is NULL."""
    keep = keep or ["file_path"]
    e = "e"
    return _stations(docs, keep).select(
        *keep, "position",
        J.loose_int(e, "$.station_id").alias("station_id"),
        J.json_string(e, "$.external_id").alias("external_id"),
        J.json_string(e, "$.name").alias("name"),
        J.json_string(e, "$.short_name").alias("short_name"),
        J.loose_number(e, "$.lat").alias("lat"),
        J.loose_number(e, "$.lon").alias("lon"),
        J.string_array(e, "$.rental_methods").alias("rental_methods"),
        J.loose_int(e, "$.capacity").alias("capacity"),
        J.json_bool(e, "$.has_kiosk").alias("has_kiosk"),
    )


def spread_array(df: DataFrame, column: str, n: int) -> DataFrame:
    """Lay the first ``n`` elements of an array column out as ``column0..n-1``."""
    cols = [F.get(F.col(column), i).alias(f"{column}{i}") for i in range(n)]
    idx = df.columns.index(column)
    out = [F.col(c) for c in df.columns[:idx]] + cols + [F.col(c) for c in df.columns[idx + 1:]]
    return df.select(*out)
