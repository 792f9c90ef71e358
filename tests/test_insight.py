"""Jobs that bring sources together agree with plain-Python statements of them."""

from __future__ import annotations

import datetime as dt
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict

import duckdb
import pytest

import feed_rules as O
from comparing import rows_of
from dockline.operators.nearest import nearest
from dockline.operators.reconcile import reconcile
from dockline.operators.stations import station_snapshot_rows
from dockline.operators.stock import reconcile_stock
from dockline.operators.trips import distinct_rides
from dockline.operators import as_of, daily, fleet, forecast, profile
from dockline.plans import insight
from dockline.plans.trips import trip_enrichment_batch
from dockline.sources.feeds import with_document
from dockline.streaming.history import trip_history_store
from dockline.streaming.trips import enriched_trip_consume

UTC = dt.timezone.utc
TRIP = "partition int, offset long, start_date string, start_station_code int, end_date string, end_station_code int, duration_sec int, is_member int"
DOC = "doc_id long, file_path string, feed string, system_code string, fetched_at timestamp, body string"


def table(data_dir, *names):
    rows = []
    for name in names:
        found = duckdb.sql(f"SELECT * FROM '{data_dir}/{name}.parquet'")
        rows += [dict(zip(found.columns, r)) for r in found.fetchall()]
    return rows


def whole(text):
    return int(text) if text is not None and re.fullmatch(r"[+-]?[0-9]+", text) and -2**31 <= int(text) < 2**31 else None


def millis(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}", text):
        return None
    try:
        at = dt.datetime.strptime(text + "000", "%Y-%m-%d %H:%M:%S.%f").replace(tzinfo=UTC)
    except ValueError:
        return None
    return round((at - dt.datetime(1970, 1, 1, tzinfo=UTC)) / dt.timedelta(milliseconds=1))


def trips(data_dir):
    """Valid trips with their position, and the start in milliseconds."""
    found = []
    for m in table(data_dir, "trip_messages"):
        try:
            fields = (m["value"] or b"").decode().split(",")
        except UnicodeDecodeError:
            continue
        numbers = [whole(f) for f in (fields[1:2] + fields[3:6])]
        if len(fields) >= 6 and None not in numbers:
            code, end, seconds, member = numbers
            found.append((m["partition"], m["offset"], fields[0], code, fields[2], end, seconds, member, millis(fields[0])))
    return found


def information_files(data_dir):
    """Usable station files by system, in the order in which they count."""
    files = defaultdict(dict)
    for r, doc in O.usable(table(data_dir, "feed_docs"), "station_information"):
        at, listed = O._epoch(doc), O.get(doc, "data", "stations")
        if at is not None and isinstance(listed, list):
            order = (r["fetched_at"], r["doc_id"])
            if at not in files[r["system_code"]] or order > files[r["system_code"]][at][0]:
                files[r["system_code"]][at] = order, listed
    return files


def test_trips_as_of_their_start(spark, data_dir):
    expected, files = [], information_files(data_dir)
    times = {system: sorted(by_time) for system, by_time in files.items()}
    for *trip, started in trips(data_dir):
        for system, by_time in files.items() if started is not None else ():
            place = bisect_right(times[system], started / 1000) - 1
            at = times[system][place] if place >= 0 else None
            for e in by_time[at][1] if place >= 0 else ():
                e = e if isinstance(e, dict) else {}
                sid, short = e.get("station_id"), e.get("short_name")
                if isinstance(short, str) and whole(short.strip(" ")) == trip[3] and (isinstance(sid, str) or O.is_int(sid)):
                    name = e.get("name")
                    expected.append((*trip, system, str(sid), name if isinstance(name, str) else None, O.loose_int(e.get("capacity")), at))
    assert expected and rows_of(insight.trip_enrichment_as_of(spark, data_dir)) == sorted(expected, key=repr)


def test_later_files_never_change_a_trip(spark):
    at = lambda second: dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=second)
    body = lambda second, *names: '{"last_updated": %d, "data": {"stations": [%s]}}' % (at(second).timestamp(), ", ".join(
        f'{{"station_id": "{n}", "short_name": " 07", "name": "{n}"}}' for n in names))
    # Made-up files: a tie in time, a file without the station, then one far later.
    docs = [(1, "a", "station_information", "s", at(0), body(10, "first")), (2, "b", "station_information", "s", at(1), body(10, "second")),
            (3, "c", "station_information", "s", at(2), body(7200)), (4, "d", "station_information", "s", at(3), body(90000, "x", "x"))]
    starts = {1: "2026-01-01 00:00:09.999", 2: "2026-01-01 00:00:10.000", 3: "2026-01-01 01:59:59.999", 4: "2026-01-01 02:00:00.000",
              5: "2026-01-01 23:00:00.000", 6: "2026-01-03 00:00:00.000", 7: "2026-01-03 00:00:00"}
    rows = spark.createDataFrame([(0, i, s, 7, "", 7, 1, 1) for i, s in starts.items()], TRIP)
    found = lambda some: sorted((r.offset, r.station_id) for r in as_of.enrich_as_of(
        rows, station_snapshot_rows(spark.createDataFrame(some, DOC), every_file=True)).collect())
    assert found(docs) == [(2, "second"), (3, "second"), (6, "x"), (6, "x")]
    assert found(docs[:3]) == [(2, "second"), (3, "second")]


def metres(a, b):
    (lat1, lon1), (lat2, lon2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def closest(place, others):
    return min((round(metres(place, p), 6), key) for key, p in others.items())


def test_nearest_available_station(spark, data_dir):
    status = {r[:2]: r for r in rows_of(insight.station_current_status(spark, data_dir))}
    places = {r[:2]: r[4:6] for r in rows_of(insight.station_latest_snapshot(spark, data_dir))
              if r[:2] in status and None not in r[4:6] and abs(r[4]) <= 90 and abs(r[5]) <= 180}
    can = {k for k in places if status[k][6] and (status[k][3] or 0) > 0}
    expected = []
    for system, sid in set(places) - can:
        others = {k[1]: places[k] for k in can if k[0] == system}
        if others:
            distance, key = closest(places[system, sid], others)
            expected.append((system, sid, key, distance, status[system, key][3]))
    found = [(*r[:3], round(r[3], 6), r[4]) for r in rows_of(insight.nearest_available_station(spark, data_dir))]
    assert expected and found == sorted(expected, key=repr)


def test_nearest_across_the_date_line_at_the_poles_and_for_ties(spark):
    places = {"fiji": (-17.0, 179.99), "samoa": (-17.0, -179.98), "inland": (-17.0, 179.0), "north": (90.0, 10.0), "near north": (89.9, -170.0),
              "alone": (0.0, 0.0), "same b": (1.0, 1.0), "same a": (1.0, 1.0), "same c": (1.0, 1.001), "left": (40.0, 9.99), "right": (40.0, 10.01)}
    seekers = {"seek line": (-17.0, -179.999), "seek pole": (89.99, 100.0), "seek far": (-60.0, 60.0), "seek tie": (1.0, 0.999), "seek same": (1.0, 1.0),
               "seek between": (40.0, 10.0)}
    frame = lambda group, some: spark.createDataFrame([(group, k, *p) for k, p in some.items()], "system_code string, station_id string, lat double, lon double")
    found = nearest(frame("s", seekers).union(frame("none here", {"lost": (1.0, 1.0)})), frame("s", places), "system_code", "station_id")
    assert {r.station_id: (round(r.distance_m, 6), r.nearest) for r in found.collect()} == {k: closest(p, places) for k, p in seekers.items()}


def test_forecast_beats_the_daily_curve(spark, data_dir):
    started = [(t[3], t[8] // 3_600_000) for t in trips(data_dir) if t[8] is not None]
    begin = max(h for _, h in started) // 24 - 6
    history = [(c, h) for c, h in started if h < begin * 24]
    days = begin - min(h for _, h in started) // 24
    codes, of_day, actual = Counter(c for c, _ in history), Counter(h % 24 for _, h in history), Counter(started)
    found = insight.trip_demand_forecast(spark, data_dir).collect()
    assert len(found) == 168 * len(codes)
    error = rule = 0
    for code, hour, count, expected in found:
        h = round(hour.replace(tzinfo=UTC).timestamp()) // 3600
        assert begin <= h // 24 < begin + 7 and count == actual[code, h] and expected >= 0 and math.isfinite(expected)
        error += (count - expected) ** 2
        rule += (count - codes[code] / days * of_day[h % 24] / len(history)) ** 2
    assert error <= 1.1 * rule


def test_forecast_learns_station_hours_and_ignores_the_week(spark):
    def start(day, hour):
        return f"2026-03-{day:02} {hour:02}:30:00.000"

    # Made-up trips: one station is busy at 8 only, another at 18 only.
    past = [(1, start(day, 8)) for day in range(1, 22) for _ in range(6)] + [(2, start(day, 18)) for day in range(1, 22) for _ in range(6)]
    weeks = [[(1, start(28, 23))], [(3, start(day, 3)) for day in range(22, 29) for _ in range(9)]]
    found = []
    for week in weeks:
        rows = [(0, i, s, c, "", 1, 1, 1) for i, (c, s) in enumerate(past + week)]
        found.append({(r.start_station_code, r.hour): round(r.forecast, 9) for r in forecast.forecast_last_week(spark.createDataFrame(rows, TRIP)).collect()})
    assert found[0] == found[1] and len(found[0]) == 2 * 168
    at = {(code, hour.hour): f for (code, hour), f in found[0].items()}
    assert at[1, 8] > 5.5 and at[1, 18] < 0.5 and at[2, 18] > 5.5 and at[1, 3] == 0


def walk(value, path=""):
    if isinstance(value, dict):
        inside = [(f"{path}.{k}" if path else k, v) for k, v in value.items()]
    else:
        inside = [(f"{path}[]", v) for v in value] if isinstance(value, list) else []
    for below, v in inside:
        kind = ("object" if isinstance(v, dict) else "array" if isinstance(v, list) else "string" if isinstance(v, str)
                else "null" if v is None else "boolean" if isinstance(v, bool) else "number")
        yield below, kind
        yield from walk(v, below)


def field_rows(rows):
    found = defaultdict(list)
    for r in rows:
        ok, doc = O.parse(r["body"] or "")
        if ok and isinstance(doc, dict):
            for (path, kind), n in Counter(walk(doc)).items():
                found[r["system_code"], r["feed"], path, kind].append((n, r["fetched_at"].replace(tzinfo=None)))
    return [(*key, len(seen), sum(n for n, _ in seen), min(t for _, t in seen), max(t for _, t in seen)) for key, seen in found.items()]


def test_field_profile(spark, data_dir):
    assert rows_of(insight.feed_field_profile(spark, data_dir)) == sorted(field_rows(table(data_dir, "feed_docs", "vehicle_status_docs")), key=repr)


def test_fields_of_any_name_at_any_depth(spark):
    deep = '{"a": ' * 21 + "[[1.50, null], [true]]" + "}" * 21
    at = dt.datetime(2026, 1, 1)
    bodies = ['{"Name": 1, "name": "x", "a.b": {"c": []}, "a": {"b": {"": -0.0}}, "VOID": {}}', deep, '{"name": null}', "[1]", "{", None]
    rows = [(i, "p", "f", "s", at, body) for i, body in enumerate(bodies)]
    docs = with_document(spark.createDataFrame(rows, DOC)).where("usable")
    expected = field_rows([{"system_code": "s", "feed": "f", "fetched_at": at, "body": body} for body in bodies])
    assert rows_of(profile.field_profile(docs)) == sorted(expected, key=repr)


def test_delivery_audit(spark, data_dir):
    key = lambda r: (r.start_date, r.start_station_code, r.end_date, r.end_station_code, r.duration_sec, r.is_member, r.system_id, r.station_id)
    sides = [Counter(map(key, job(spark, data_dir).collect())) for job in (trip_enrichment_batch, enriched_trip_consume)]
    groups = defaultdict(lambda: [0] * 4)
    for k in sides[0] | sides[1]:
        n, m = sides[0][k], sides[1][k]
        for i, value in enumerate((n, m, max(n - m, 0), max(m - n, 0))):
            groups[k[0][:10], k[1]][i] += value
    found = rows_of(insight.enriched_delivery_audit(spark, data_dir))
    assert found == sorted(((*k, *v) for k, v in groups.items()), key=repr)
    assert all(expected - missing == published - surplus for *_, expected, published, missing, surplus in found)


def test_copies_count_when_reconciling(spark):
    frame = lambda rows: spark.createDataFrame(rows, "a string, b int, more int")
    left, right = frame([("x", 1, 0)] * 5 + [("y", None, 1), ("y", 2, 1)]), frame([("x", 1, 9)] * 3 + [("y", None, 0)] * 2 + [("z", 1, 0)])
    found = reconcile(left, right, ["a", "b"], {"a": left["a"]})
    assert rows_of(found) == [("x", 5, 3, 2, 0), ("y", 2, 2, 1, 1), ("z", 0, 1, 0, 1)]


def status_stations(data_dir, *names):
    """System, time and element of every station in usable status files."""
    for r, doc in O.usable(table(data_dir, *(names or ("feed_docs", "vehicle_status_docs"))), "station_status"):
        at, listed = doc.get("last_updated"), O.get(doc, "data", "stations")
        if (O.is_int(at) or isinstance(at, str)) and re.fullmatch("[0-9]{1,10}", str(at)) and isinstance(listed, list):
            for e in listed:
                yield r["system_code"], int(at), e if isinstance(e, dict) else {}


def test_vehicle_moves(spark, data_dir):
    seen = defaultdict(dict)
    for system, at, e in status_stations(data_dir):
        station, vehicles = O.text(e.get("station_id")), e.get("vehicles")
        for v in vehicles if isinstance(vehicles, list) and station is not None else ():
            bike = O.text(v.get("bike_id")) if isinstance(v, dict) else None
            if bike is not None:
                track = seen[system, bike]
                track[at] = min(track.get(at, station), station)
    time = lambda at: dt.datetime.fromtimestamp(at, UTC).replace(tzinfo=None)
    expected = [(*key, track[a], time(a), track[b], time(b)) for key, track in seen.items()
                for a, b in zip(sorted(track), sorted(track)[1:]) if track[a] != track[b]]
    assert expected and rows_of(insight.vehicle_moves(spark, data_dir)) == sorted(expected, key=repr)


def test_daily_report(spark, data_dir):
    day = lambda seconds: dt.date(1970, 1, 1) + dt.timedelta(days=seconds // 86400)
    counts, codes = defaultdict(lambda: [0] * 4), defaultdict(set)
    for system, _, _, short, *_ in O.station_latest_snapshot(table(data_dir, "feed_docs")):
        if whole((short or "").strip(" ")) is not None:
            codes[whole(short.strip(" "))].add(system)
    for *_, code, _, _, _, member, started in trips(data_dir):
        for system in codes[code] if started is not None else ():
            counts[system, day(started // 1000)][0] += 1
            counts[system, day(started // 1000)][1] += member == 1
    left = defaultdict(list)
    for system, at, e in status_stations(data_dir):
        if O.text(e.get("station_id")) is not None and O.is_int(e.get("num_bikes_available")):
            left[system, O.text(e["station_id"]), at].append(e["num_bikes_available"])
    for (system, _, at), bikes in left.items():
        counts[system, day(at)][2] += 1
        counts[system, day(at)][3] += max(bikes) == 0
    system_of = {r["file_path"]: r["system_code"] for r in table(data_dir, "feed_docs")}
    periods = [(system_of[path], *rest) for path, _, _, *rest in O.alert_periods_flat(table(data_dir, "feed_docs"))]
    expected = []
    for (system, on), found in counts.items():
        begin = (on - dt.date(1970, 1, 1)).days * 86400
        alerts = {a for s, a, start, end in periods if s == system and a is not None and (start or "").isdigit() and int(start) < begin + 86400
                  and (end is None or end.isdigit() and int(end) > begin)}
        expected.append((system, on, *found, len(alerts)))
    assert expected and rows_of(insight.system_daily_report(spark, data_dir)) == sorted(expected, key=repr)


def test_alerts_count_on_each_day_in_force(spark):
    day = 86_400
    periods = [("s", "a", "0", str(2 * day)), ("s", "a", "5", "9"), ("s", "b", str(2 * day - 1), None), ("s", "c", "x", None), ("s", None, "0", None),
               ("s", "d", "0", "never"), ("t", "e", "0", None), ("s", "f", "9" * 30, None)]
    days = spark.createDataFrame([("s", d) for d in (0, 1, 2, 5)], "system_code string, day long")
    found = daily.alerts_daily(spark.createDataFrame(periods, "system_code string, alert_id string, start string, end string"), days)
    assert {r.day: r.alerts for r in found.collect()} == {0: 1, 1: 2, 2: 1, 3: 1, 4: 1, 5: 1}


def rides(data_dir):
    """Each ride once, with the times of its messages."""
    sent = {(m["partition"], m["offset"], m["value"]): m["timestamp"] for m in table(data_dir, "trip_messages")}
    by_place = defaultdict(set)
    for (partition, offset, _), at in sent.items():
        by_place[partition, offset].add(at)
    found = defaultdict(list)
    for partition, offset, *ride, _ in trips(data_dir):
        found[tuple(ride)] += by_place[partition, offset]
    return found


def test_match_audit(spark, data_dir):
    found = {r.start_station_code: r for r in insight.trip_match_audit(spark, data_dir).collect()}
    dim = O.station_dimension(table(data_dir, "feed_docs"))
    short = lambda row: whole((row[4] or "").strip(" "))
    ever = {whole(e["short_name"].strip(" ")) for by_time in every_information_file(data_dir) for e in by_time
            if isinstance(e, dict) and isinstance(e.get("short_name"), str)}
    codes = Counter(t[3] for t in trips(data_dir))
    matches, complete = Counter(map(short, dim)), Counter(short(r) for r in dim if None not in r)
    assert {c: (r.trips, r.matches, r.complete, r.once_known) for c, r in found.items()} == {
        c: (n, matches[c], complete[c], c in ever) for c, n in codes.items() if complete[c] != 1}
    seen = defaultdict(list)
    for ride, times in rides(data_dir).items():
        seen[ride[1]] += times
    assert all((r.first_seen, r.last_seen) == (naive(min(seen[c])), naive(max(seen[c]))) for c, r in found.items())
    assert sum(n * complete[c] for c, n in codes.items()) == trip_enrichment_batch(spark, data_dir).count()


def naive(at):
    return at.astimezone(UTC).replace(tzinfo=None) if at.tzinfo else at


def every_information_file(data_dir):
    for _, doc in O.usable(table(data_dir, "feed_docs"), "station_information"):
        if O._epoch(doc) is not None and isinstance(O.get(doc, "data", "stations"), list):
            yield O.get(doc, "data", "stations")


def test_ride_history(spark, data_dir):
    day = lambda start: None if millis(start) is None else dt.date.fromisoformat(start[:10])
    expected = [(*ride, day(ride[0]), naive(min(times))) for ride, times in rides(data_dir).items()]
    assert expected and rows_of(trip_history_store(spark, data_dir)) == sorted(expected, key=repr)


MESSAGE = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def test_ride_history_in_any_order_and_after_restarts(spark, tmp_path):
    at = lambda second: dt.datetime(2026, 1, 9) + dt.timedelta(seconds=second)
    # Made-up messages: replays, a late trip, a start that is no time, a bad line.
    lines = ["2026-01-08 10:00:00.000,1,2026-01-08 10:09:00.000,2,540,1", "2026-01-01 10:00:00.000,1,x,2,540,1", "soon,1,later,2,540,0",
             "2026-01-08 10:00:00.000,1,2026-01-08 10:09:00.000,2,540,1", "no trip", "soon,1,later,2,540,0", "2026-02-30 10:00:00.000,1,x,2,5,1"]
    messages = [("t", 0, i, at(i), None, line.encode()) for i, line in enumerate(lines)]

    def arrive(name, some):
        spark.createDataFrame(some, MESSAGE).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def merged(name, checkpoint):
        return rows_of(trip_history_store(spark, "", str(tmp_path / f"{name}-rides"), str(tmp_path / checkpoint), topic_dir=str(tmp_path / name), files_per_batch=1))

    day = dt.date(2026, 1, 8)
    expected = sorted([("2026-01-08 10:00:00.000", 1, "2026-01-08 10:09:00.000", 2, 540, 1, day, at(0)),
                       ("2026-01-01 10:00:00.000", 1, "x", 2, 540, 1, dt.date(2026, 1, 1), at(1)),
                       ("soon", 1, "later", 2, 540, 0, None, at(2)), ("2026-02-30 10:00:00.000", 1, "x", 2, 5, 1, None, at(6))], key=repr)
    for name, order in (("forward", messages), ("backward", messages[::-1])):
        arrive(name, order[:3])
        merged(name, f"{name}-first")
        arrive(name, order[3:5])
        arrive(name, order[5:])
        assert merged(name, f"{name}-first") == expected
        assert merged(name, f"{name}-again") == expected
        stored = spark.read.parquet(str(tmp_path / f"{name}-rides" / "rides"))
        assert stored.count() == 4 and (tmp_path / f"{name}-rides" / "rides" / "day=2026-01-08").exists()
        assert {r.reason for r in spark.read.parquet(str(tmp_path / f"{name}-rides" / "rejects")).collect()} == {"fields"}


def test_bike_stock(spark, data_dir):
    names = defaultdict(list)
    for system, sid, _, short, *_ in O.station_latest_snapshot(table(data_dir, "feed_docs")):
        if whole((short or "").strip(" ")) is not None:
            names[system, whole(short.strip(" "))].append(sid)
    codes = {(system, sids[0]): code for (system, code), sids in names.items() if len(sids) == 1}
    departed, arrived = defaultdict(list), defaultdict(list)
    for start, code, end, end_code, *_ in rides(data_dir):
        if None not in (millis(start), millis(end)):
            departed[code].append(millis(start))
            arrived[end_code].append(millis(end))
    reports = defaultdict(lambda: ([], []))
    for system, at, e in status_stations(data_dir, "feed_docs"):
        if O.text(e.get("station_id")) is not None:
            for counts, name in zip(reports[system, O.text(e["station_id"]), at], ("num_bikes_available", "num_bikes_disabled")):
                counts += [e[name]] if O.is_int(e.get(name)) else []
    series = defaultdict(dict)
    for (system, sid, at), (bikes, disabled) in reports.items():
        if bikes and (system, sid) in codes:
            series[system, sid][at] = max(bikes) + max(disabled, default=0)
    expected, time = [], lambda at: dt.datetime.fromtimestamp(at, UTC).replace(tzinfo=None)
    for key, bikes in series.items():
        for a, b in zip(sorted(bikes), sorted(bikes)[1:]):
            out, back = (sum(a * 1000 < t <= b * 1000 for t in times[codes[key]]) for times in (departed, arrived))
            expected.append((*key, time(a), time(b), bikes[a], bikes[b], out, back, bikes[b] - bikes[a] + out - back))
    assert expected and rows_of(insight.bike_stock_reconciliation(spark, data_dir)) == sorted(expected, key=repr)


def test_trips_count_between_the_reports_around_them(spark):
    at = lambda ms: (dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)).isoformat(" ", "milliseconds")
    # Made-up trips from station 7 to station 7: on a report's second, just after it, and before any.
    lines = [f"{at(a)},7,{at(b)},+7,1,1" for a, b in ((100_000, 100_001), (200_000, 200_001), (5, 300_000), (150_000, 400_000), (150_000, 400_000))]
    messages = spark.createDataFrame([("t", 0, i, dt.datetime(2026, 1, 1), None, line.encode()) for i, line in enumerate(lines)], MESSAGE)
    reports = spark.createDataFrame([("s", "a", 100, 5, 1), ("s", "a", 200, 4, None), ("s", "a", 250, None, 3), ("s", "a", 300, 9, 0), ("s", "b", 1, 1, 1), ("s", "b", 2, 1, 1)],
                                    "system_code string, station_id string, at long, no_bikes long, disabled long")
    snapshot = spark.createDataFrame([("s", "a", " 007"), ("s", "b", "8"), ("s", "c", "8"), ("s", "d", None)], "system_code string, station_id string, short_name string")
    found = [tuple(r)[4:] for r in reconcile_stock(reports, snapshot, distinct_rides(messages)).orderBy("from_time").collect()]
    assert found == [(6, 4, 2, 1, -1), (4, 9, 0, 2, 3)]
