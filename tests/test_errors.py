"""Bad input: failing by default, or dropping and rejecting on request."""

from __future__ import annotations

import pytest

from dockline.operators import contracts, decode, trips
from dockline.operators.rows import keep_if
from dockline.schemas import CONTRACT_A_FIELDS
from dockline.sources.feeds import with_document

# Made-up trip lines for the test: one good, a header, a short line, a padded
# code, an overflowing duration, a trailing carriage return and a 7-field line.
LINES = [
    b"2026-05-01 00:00:00.000,1042,2026-05-01 00:10:00.000,1043,600,1",
    b"start_date,start_station_code,end_date,end_station_code,duration_sec,is_member",
    b"2026-05-01 00:00:00.000,1042,2026-05-01 00:10:00.000,1043,600",
    b"2026-05-01 00:00:00.000, 1042,2026-05-01 00:10:00.000,1043,600,1",
    b"2026-05-01 00:00:00.000,1042,2026-05-01 00:10:00.000,1043,2147483648,1",
    b"2026-05-01 00:00:00.000,1042,2026-05-01 00:10:00.000,1043,600,1\r",
    b",01042,2026-05-01 00:10:00.000,1043,600,0,extra",
    None,
]


@pytest.fixture
def messages(spark):
    return spark.createDataFrame([(i, i, v) for i, v in enumerate(LINES)],
                                 "partition INT, offset BIGINT, value BINARY")


def test_trip_parse_modes(messages):
    rows = trips.parse_trips(messages, on_error="drop").collect()
    assert [(r["offset"], r["start_station_code"], r["start_date"]) for r in rows] == [
        (0, 1042, "2026-05-01 00:00:00.000"), (6, 1042, "")]
    good, bad = trips.parse_trips(messages, on_error="quarantine")
    reasons = {r["offset"]: r["reason"] for r in bad.collect()}
    assert reasons == {1: "number", 2: "fields", 3: "number", 4: "number", 5: "number",
                       7: "fields"}
    with pytest.raises(Exception, match="invalid trip line"):
        trips.parse_trips(messages).collect()


def test_conform_modes(spark):
    ddl = ", ".join(f"{n} {t}" for n, t in CONTRACT_A_FIELDS)
    full = ("d", 1, "e", 2, 3, 1, "s", "UTC", 4, "n", "7", 1.0, 2.0, 5)
    hole = full[:13] + (None,)
    # Columns shuffled: the contract takes them by name.
    df = spark.createDataFrame([full, hole], ddl)
    df = df.select(*reversed(df.columns))
    rows, rejects = contracts.conform(df, CONTRACT_A_FIELDS, on_error="reject")
    assert [tuple(r) for r in rows.collect()] == [full]
    assert [r["reason"] for r in rejects.collect()] == ["null:capacity"]
    with pytest.raises(Exception, match="NULL in contract field"):
        contracts.conform(df, CONTRACT_A_FIELDS).collect()


def test_strict_decoders_reject_whole_documents(spark):
    station = ('{"station_id":"1","external_id":"x","name":"A","short_name":"1","lat":1,'
               '"lon":2.5,"rental_methods":["KEY"],"capacity":3,'
               '"electric_bike_surcharge_waiver":false,"is_charging":true,'
               '"eightd_has_key_dispenser":false,"has_kiosk":true%s}')
    # Made-up feed documents: a good one, one with a 0/1 flag, one with an
    # unknown key, one truncated, one whose stations array is missing.
    bodies = [
        '{"last_updated":1,"ttl":2,"data":{"stations":[%s]}}' % (station % ""),
        '{"last_updated":1,"ttl":2,"data":{"stations":[%s,%s]}}' % (
            station % "", (station % "").replace('"has_kiosk":true', '"has_kiosk":1')),
        '﻿{"last_updated":1,"ttl":2,"extra":0,"data":{"stations":[%s]}}' % (
            station % ',"more":1'),
        '{"last_updated":1,"ttl":2,"data":{"stations":[',
        '{"last_updated":1,"ttl":2,"data":{}}',
    ]
    docs = spark.createDataFrame([(f"f{i}", "station_information", b) for i, b in enumerate(bodies)],
                                 "file_path STRING, feed STRING, body STRING")
    rows, rejects = decode.decode_stations_strict(with_document(docs))
    assert sorted({r["file_path"] for r in rows.collect()}) == ["f0", "f2"]
    assert {r["file_path"]: r["reason"] for r in rejects.collect()} == {
        "f1": "station", "f3": "not_json_object", "f4": "data.stations"}


def test_keep_if_drops_null_flags(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, None)], "k INT, f BOOLEAN")
    assert [r["k"] for r in keep_if(df, "f").collect()] == [1]


def test_with_previous_crosses_day_boundaries(spark):
    from dockline.operators.analytics import with_previous
    rows = spark.createDataFrame(
        [("a", 10, "x"), ("a", 20, "y"), ("a", 86_410, "z"), ("a", 3 * 86_400, "w"),
         ("b", 86_405, "q")], "k STRING, t BIGINT, v STRING")
    rows = rows.selectExpr("*", "floor(t / 86400) AS day")
    got = {(r["k"], r["t"]): (r["prev_t"], r["prev_v"])
           for r in with_previous(rows, ["k"], ["t"], "day", ["t", "v"]).collect()}
    assert got == {("a", 10): (None, None), ("a", 20): (10, "x"), ("a", 86_410): (20, "y"),
                   ("a", 3 * 86_400): (86_410, "z"), ("b", 86_405): (None, None)}
