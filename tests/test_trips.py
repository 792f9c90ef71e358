"""Trip joins, record contracts and the station export agree with plain statements."""

from __future__ import annotations

import csv
import glob
import os
import re

import duckdb
import pytest

import feed_rules as O
from comparing import rows_of
from dockline.plans import export as E
from dockline.plans import trips as P


def _duck(data_dir):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        con.sql(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM '{path}'")
    return con


def _code(short):
    if short is None:
        return None
    t = short.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -2**31 <= int(t) < 2**31:
        return int(t)
    return None


@pytest.fixture(scope="module")
def parsed_trips(data_dir):
    return _duck(data_dir).sql(P.VALID_TRIP_LINES_SQL).fetchall()


@pytest.fixture(scope="module")
def dimension(data_dir):
    con = _duck(data_dir)
    rel = con.sql("SELECT * FROM feed_docs")
    rows = [dict(zip(rel.columns, r)) for r in rel.fetchall()]
    return O.station_dimension(rows)


def _coerced(parsed_trips, dimension):
    by_code = {}
    for d in dimension:
        c = _code(d[4])
        if c is not None:
            by_code.setdefault(c, []).append(d)
    out = []
    for t in parsed_trips:
        for d in by_code.get(t[3], []):
            out.append(tuple(t[2:]) + tuple(d))
    return out


def test_trip_station_coerced(spark, data_dir, parsed_trips, dimension):
    expected = sorted(_coerced(parsed_trips, dimension), key=repr)
    assert rows_of(P.trip_station_coerced(spark, data_dir)) == expected
    assert rows_of(P.trip_station_sql(spark, data_dir)) == expected
    first = sorted((r[6:] + r[:6] for r in expected), key=repr)
    assert rows_of(P.trip_station_station_first(spark, data_dir)) == first


def test_batch_enrichment_refuses_nulls(spark, data_dir, parsed_trips, dimension):
    expected = [r for r in _coerced(parsed_trips, dimension) if None not in r]
    assert rows_of(P.trip_enrichment_batch(spark, data_dir)) == sorted(expected, key=repr)


def test_contract_b(spark, data_dir, parsed_trips, dimension):
    expected = []
    for r in _coerced(parsed_trips, dimension):
        r = list(r)
        r[10] = _code(r[10])
        r[13] = None if r[13] is None else str(r[13])
        if None not in r:
            expected.append(tuple(r))
    assert rows_of(P.contract_b_conform(spark, data_dir)) == sorted(expected, key=repr)


def _export_rows(data_dir):
    lines = _duck(data_dir).sql("SELECT line_no, line FROM station_export ORDER BY line_no").fetchall()
    header = next(csv.reader([lines[0][1]]))
    out = []
    for n, line in lines[1:]:
        if not line.strip():
            continue
        fields = next(csv.reader([line]))
        if len(fields) != len(header):
            continue
        out.append(tuple(f if f != "" else None for f in fields))
    return out


def test_export_drop_malformed_ignores_pruning(spark, data_dir):
    expected = sorted(_export_rows(data_dir), key=repr)
    df = E.station_export_drop_malformed(spark, data_dir)
    assert rows_of(df) == expected
    assert df.select("system_id").count() == len(expected)
    assert df.count() == len(expected)


def test_export_dimension_and_shared_key(spark, data_dir, parsed_trips):
    def dbl(s):
        if s is None:
            return None
        t = s.strip(" ")
        return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None
    dims = [(r[0], r[1], _code(r[2]), _code(r[3]), r[4], r[2], dbl(r[5]), dbl(r[6]), _code(r[7]))
            for r in _export_rows(data_dir)]
    assert rows_of(E.station_export_dimension(spark, data_dir)) == sorted(dims, key=repr)
    expected = []
    for t in parsed_trips:
        for d in dims:
            if d[2] is not None and d[2] == t[3]:
                expected.append((t[3], t[2], t[4], t[5], t[6], t[7], d[0], d[1], d[3], d[4],
                                 d[5], d[6], d[7], d[8]))
    assert rows_of(P.trip_station_shared_key(spark, data_dir)) == sorted(expected, key=repr)
    conformed = [(r[1], r[0]) + r[2:] for r in expected if None not in r]
    assert rows_of(P.contract_a_conform(spark, data_dir)) == sorted(conformed, key=repr)


def test_export_headerless(spark, data_dir):
    lines = _duck(data_dir).sql("SELECT line FROM station_export ORDER BY line_no").fetchall()
    expected = []
    for (line,) in lines:
        if not line.strip():
            continue
        f = next(csv.reader([line]))[:9]
        f += [None] * (9 - len(f))
        expected.append(tuple(x if x != "" else None for x in f))
    assert rows_of(E.station_export_headerless(spark, data_dir)) == sorted(expected, key=repr)


def _plan(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_enrichment_plans_broadcast_then_fall_back(spark, data_dir):
    from dockline.operators import enrich, trips as T
    msgs = P.trip_messages(spark, data_dir)
    parsed = T.parse_trips(msgs, on_error="drop")
    dim = P.stored_dimension(spark, data_dir)
    small = enrich.enrich_trips(parsed, dim)
    assert "BroadcastHashJoin" in _plan(small)
    key = "spark.sql.autoBroadcastJoinThreshold"
    old = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        side = enrich.with_code(dim)
        big = parsed.join(enrich.dimension_side(side, max_rows=0),
                          parsed["start_station_code"] == side["code"])
        assert "BroadcastHashJoin" not in _plan(big)
        assert big.count() == small.count()
    finally:
        spark.conf.set(key, old)


def test_trip_durations_by_station(spark, data_dir, parsed_trips):
    groups = {}
    for t in parsed_trips:
        groups.setdefault((t[3], t[7] == 1), []).append(t[6])
    got = P.trip_durations_by_station(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        xs = sorted(groups[(r["start_station_code"], r["member"])])
        assert r["trips"] == len(xs) and r["max_duration_sec"] == xs[-1]
        assert abs(r["avg_duration_sec"] - sum(xs) / len(xs)) < 1e-6
        for q, v in ((0.5, r["p50_duration_sec"]), (0.9, r["p90_duration_sec"])):
            # The sketch returns a value of the group whose rank is within 1/10000 of q.
            lo = sum(1 for x in xs if x < v) / len(xs)
            hi = sum(1 for x in xs if x <= v) / len(xs)
            assert lo - 1e-4 <= q <= hi + 1e-4 + 1 / len(xs)


def test_trip_plans_stay_narrow(spark, data_dir):
    parse = _plan(P.trip_lines_parse(spark, data_dir))
    assert "hashpartitioning" not in parse
    assert "PythonUDF" not in parse and "ArrowEvalPython" not in parse
    audit = _plan(P.trip_replay_audit(spark, data_dir))
    assert "xxhash64" in audit
