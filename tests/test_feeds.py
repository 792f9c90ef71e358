"""Feed jobs agree with plain-Python statements of their rules."""

from __future__ import annotations

import json
from decimal import Decimal

import duckdb
import pytest

from comparing import rows_of
from dockline.plans import feeds as P
import feed_rules as O


@pytest.fixture(scope="module")
def feed_rows(data_dir):
    con = duckdb.connect()
    rel = con.sql(f"SELECT * FROM '{data_dir}/feed_docs.parquet'")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def _cmp(df, expected):
    assert rows_of(df) == sorted(expected, key=repr)


@pytest.mark.parametrize("name", [
    "station_status_flat", "feed_discovery_flat", "station_fields_lenient",
    "system_decode_strict", "station_decode_strict", "feed_reject_report",
    "station_latest_snapshot",
])
def test_feed_job_matches_rules(spark, data_dir, feed_rows, name):
    _cmp(getattr(P, name)(spark, data_dir), getattr(O, name)(feed_rows))


def test_station_dimension(spark, data_dir, feed_rows):
    _cmp(P.station_dimension_rows(spark, data_dir), O.station_dimension(feed_rows))


@pytest.mark.parametrize("name", [
    "station_vehicle_docks_flat", "system_alerts_flat", "alert_periods_flat",
    "system_information_flat",
])
def test_more_feed_jobs_match_rules(spark, data_dir, feed_rows, name):
    _cmp(getattr(P, name)(spark, data_dir), getattr(O, name)(feed_rows))


def test_stations_explode_keeps_elements_whole(spark, data_dir, feed_rows):
    got = rows_of(P.stations_explode(spark, data_dir))
    got = sorted(((f, feed, i, sid, json.loads(e, parse_float=Decimal)) for f, feed, i, sid, e in got),
                 key=repr)
    assert got == sorted(O.stations_explode(feed_rows), key=repr)


def test_station_information_flat(spark, data_dir, feed_rows):
    got = []
    for r in rows_of(P.station_information_flat(spark, data_dir)):
        r = list(r)
        for i in (13, 15, 20):
            r[i] = None if r[i] is None else "json"
        got.append(tuple(r))
    assert sorted(got, key=repr) == sorted(O.station_information_flat(feed_rows), key=repr)


def test_current_status_batch_and_stream_agree(spark, data_dir, feed_rows):
    from dockline.streaming import feeds as S
    expected = sorted(O.station_current_status(feed_rows), key=repr)
    assert rows_of(P.station_current_status(spark, data_dir)) == expected
    assert rows_of(S.station_current_status(spark, data_dir)) == expected


def test_feed_json_normalize_compacts_valid_bodies(spark, data_dir, feed_rows):
    by_path = {r["file_path"]: r["body"] for r in feed_rows}
    for path, valid, compact in P.feed_json_normalize(spark, data_dir).collect():
        ok, value = O.parse(by_path[path])
        assert valid == ok
        if ok:
            assert json.loads(compact, parse_float=Decimal) == value
            assert "\n" not in compact


def test_station_occupancy_hourly(spark, data_dir, feed_rows):
    import datetime as dt
    groups = {}
    for r, v in O.usable(feed_rows, "station_status"):
        lu = O._epoch(v)
        st = O.get(v, "data", "stations")
        if lu is None or not isinstance(st, list):
            continue
        hour = dt.datetime.fromtimestamp(lu - lu % 3600, dt.timezone.utc).replace(tzinfo=None)
        for e in st:
            e = e if isinstance(e, dict) else {}
            sid = O.text(e.get("station_id"))
            if sid is None:
                continue
            groups.setdefault((r["system_code"], sid, hour), []).append(
                (O.int32(e.get("num_bikes_available")), O.int32(e.get("num_docks_available"))))
    expected = []
    for k, vals in groups.items():
        stats = []
        for i in (0, 1):
            xs = [x[i] for x in vals if x[i] is not None]
            stats.append((round(sum(xs) / len(xs), 9) if xs else None, min(xs, default=None),
                          max(xs, default=None)))
        expected.append(k + (len(vals), *stats[0], *stats[1]))
    got = [r[:4] + (None if r[4] is None else round(r[4], 9),) + r[5:7]
           + (None if r[7] is None else round(r[7], 9),) + r[8:]
           for r in rows_of(P.station_occupancy_hourly(spark, data_dir))]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_status_stream_equals_batch(spark, data_dir):
    from dockline.streaming import feeds as S
    assert rows_of(S.status_stream_flatten(spark, data_dir)) == rows_of(
        P.station_status_flat(spark, data_dir))
    assert rows_of(S.station_latest_snapshot(spark, data_dir)) == rows_of(
        P.station_latest_snapshot(spark, data_dir))


def test_availability_and_alert_impact(spark, data_dir, feed_rows):
    snap = {(r[0], r[1]): r for r in O.station_latest_snapshot(feed_rows)}
    expected = []
    for r, v in O.usable(feed_rows, "station_status"):
        st = O.get(v, "data", "stations")
        if not isinstance(st, list):
            continue
        for i, e in enumerate(st):
            e = e if isinstance(e, dict) else {}
            key = (r["system_code"], O.text(e.get("station_id")))
            if key in snap:
                s = snap[key]

                def flag(x):
                    if isinstance(x, bool):
                        return x
                    return (x == 1) if O.is_int(x) and x in (0, 1) else None
                expected.append((r["file_path"], i, key[0], key[1], O._epoch(v),
                                 O.int32(e.get("num_bikes_available")),
                                 O.int32(e.get("num_docks_available")),
                                 flag(e.get("is_renting")), s[6], s[3], s[2]))
    _cmp(P.station_availability(spark, data_dir), expected)
    pairs = set()
    for r, v in O.usable(feed_rows, "system_alerts"):
        al = O.get(v, "data", "alerts")
        for a in al if isinstance(al, list) else []:
            a = a if isinstance(a, dict) else {}
            ids = a.get("station_ids")
            for sid in ids if isinstance(ids, list) else []:
                if O.text(sid) is not None:
                    pairs.add((r["system_code"], O.text(a.get("alert_id")), O.text(a.get("type")),
                               O.text(sid)))
    expected = [p + ((snap[(p[0], p[3])][2], snap[(p[0], p[3])][3]) if (p[0], p[3]) in snap
                     else (None, None)) for p in pairs]
    _cmp(P.alert_station_impact(spark, data_dir), expected)


def _plan(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_flattening_is_narrow_and_prunes_the_scan(spark, data_dir):
    plan = _plan(P.station_status_flat(spark, data_dir))
    assert "Exchange" not in plan
    assert "EqualTo(feed,station_status)" in plan
    assert "doc_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_current_status_aggregates_before_the_shuffle(spark, data_dir):
    plan = _plan(P.station_current_status(spark, data_dir))
    assert plan.count("Aggregate") >= 2
