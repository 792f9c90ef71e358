"""Strict decoding of feed documents, and document-level checks.

A strict decoder accepts a document only when every required field is present
with its exact JSON type; otherwise the whole document goes to a reject output
with a reason.  One bad station rejects its whole station document.  Unknown
keys are ignored.  Decoders return ``(rows, rejects)``; both are lazy
DataFrames over the same parsed input, so callers that need both should cache
or write the parsed documents once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.functions import json as J
from dockline.operators.rows import keep_if

SYSTEM_REQUIRED = [
    "system_id", "language", "name", "short_name", "operator", "url", "purchase_url",
    "start_date", "phone_number", "email", "license_url", "timezone",
]

STATION_STRINGS = ["station_id", "external_id", "name", "short_name"]
STATION_NUMBERS = ["lat", "lon"]
STATION_FLAGS = ["electric_bike_surcharge_waiver", "is_charging",
                 "eightd_has_key_dispenser", "has_kiosk"]
STATION_FIELDS = (STATION_STRINGS + STATION_NUMBERS + ["rental_methods", "capacity"]
                  + STATION_FLAGS)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for ok, reason in checks:
        expr = F.when(~ok, F.lit(reason)) if expr is None else expr.when(~ok, F.lit(reason))
    return expr


def _envelope_checks() -> list[tuple[Column, str]]:
    return [(F.col("usable"), "not_json_object"),
            (J.int_ok("doc", "$.last_updated"), "last_updated"),
            (J.int_ok("doc", "$.ttl"), "ttl"),
            (J.is_object("doc", "$.data"), "data")]


def decode_system_strict(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strictly decode system documents (``docs`` from ``with_document``)."""
    checks = _envelope_checks() + [(J.string_ok("doc", f"$.data.{n}"), f"data.{n}")
                                   for n in SYSTEM_REQUIRED]
    judged = docs.withColumn("reason", _first_failure(checks))
    rows = keep_if(judged, F.col("reason").isNull()).select(
        "file_path",
        J.json_int("doc", "$.last_updated").alias("last_updated"),
        J.json_int("doc", "$.ttl").alias("ttl"),
        *[J.json_string("doc", f"$.data.{n}").alias(n) for n in SYSTEM_REQUIRED])
    rejects = judged.where(F.col("reason").isNotNull()).select("file_path", "reason")
    return rows, rejects


def _station_element_ok(e: Column) -> Column:
    ok = [J.string_ok(e, f"$.{n}") for n in STATION_STRINGS]
    ok += [J.number_ok(e, f"$.{n}") for n in STATION_NUMBERS]
    ok += [J.strict_string_array(e, "$.rental_methods")[1], J.int_ok(e, "$.capacity")]
    ok += [J.bool_ok(e, f"$.{n}") for n in STATION_FLAGS]
    out = ok[0]
    for c in ok[1:]:
        out = out & c
    return out


def decode_stations_strict(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strictly decode station documents: one row per station of accepted files."""
    stations = J.variant_array("doc", "$.data.stations")
    all_ok = F.coalesce(F.forall(stations, _station_element_ok), F.lit(False))
    checks = _envelope_checks() + [(stations.isNotNull(), "data.stations"),
                                   (all_ok, "station")]
    judged = docs.withColumn("reason", _first_failure(checks))
    accepted = keep_if(judged, F.col("reason").isNull()).select(
        "file_path", F.posexplode(J.variant_array("doc", "$.data.stations")).alias("position", "e"))
    e = "e"
    rows = accepted.select(
        "file_path", F.col("position").cast("int").alias("position"),
        *[J.json_string(e, f"$.{n}").alias(n) for n in STATION_STRINGS],
        *[J.json_number(e, f"$.{n}").alias(n) for n in STATION_NUMBERS],
        J.strict_string_array(e, "$.rental_methods")[0].alias("rental_methods"),
        J.json_int(e, "$.capacity").alias("capacity"),
        *[J.json_bool(e, f"$.{n}").alias(n) for n in STATION_FLAGS])
    rejects = judged.where(F.col("reason").isNotNull()).select("file_path", "reason")
    return rows, rejects


def reject_reason(docs: DataFrame) -> DataFrame:
    """Why the lenient jobs cannot use a document, or NULL when they can.

    The first that applies: ``not_json`` (not one JSON object), ``no_data``
    (data missing or not an object), ``no_stations`` (a station feed whose
    data.stations is not an array).
    """
    station_feed = F.col("feed").isin("station_information", "station_status")
    reason = (F.when(~F.col("usable"), F.lit("not_json"))
               .when(~J.is_object("doc", "$.data"), F.lit("no_data"))
               .when(station_feed & J.variant_array("doc", "$.data.stations").isNull(),
                     F.lit("no_stations")))
    return docs.withColumn("reason", reason)


def normalize_json(docs: DataFrame) -> DataFrame:
    """``file_path, valid, compact``: validity and compact JSON text of each body."""
    return docs.select("file_path", F.col("is_json").alias("valid"),
                       F.when(F.col("is_json"), F.to_json("doc")).alias("compact"))
