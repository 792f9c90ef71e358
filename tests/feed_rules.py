"""Plain-Python statements of the feed rules, used to check the Spark jobs.

Each function takes the rows of the landed-feed table (as dicts) and returns
the expected output rows as tuples.  They read every document with the
standard ``json`` module, one at a time, which is only practical on test-sized
tables; the Spark jobs must agree with them row for row.
"""

from __future__ import annotations

import json
from decimal import Decimal

BOM = "﻿"


class Spelled(Decimal):
    """A number that remembers how it was written."""

    def __new__(cls, spelling):
        number = super().__new__(cls, spelling)
        number.spelling = spelling
        return number


def parse(body):
    """(ok, value) for a body after dropping one byte-order mark."""
    b = body[1:] if body.startswith(BOM) else body
    try:
        return True, json.loads(b, parse_float=Spelled)
    except ValueError:
        return False, None


def is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def is_num(v):
    return (isinstance(v, (int, Decimal))) and not isinstance(v, bool)


def int32(v):
    return v if is_int(v) and -2**31 <= v < 2**31 else None


def text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if is_int(v):
        return str(v)
    if isinstance(v, Decimal):
        return v.spelling
    return None


def num(v):
    return float(v) if is_num(v) else None


def boolean(v):
    return v if isinstance(v, bool) else None


def loose_int(v):
    if is_int(v):
        return int32(v)
    if isinstance(v, str):
        import re
        if re.fullmatch(r"[+-]?[0-9]+", v):
            n = int(v)
            return n if -2**31 <= n < 2**31 else None
    return None


def get(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d


def usable(rows, feed=None):
    for r in rows:
        if feed and r["feed"] not in (feed if isinstance(feed, tuple) else (feed,)):
            continue
        ok, v = parse(r["body"])
        if ok and isinstance(v, dict):
            yield r, v


def station_status_flat(rows):
    out = []
    for r, v in usable(rows, "station_status"):
        st = get(v, "data", "stations")
        if not isinstance(st, list):
            continue
        for i, e in enumerate(st):
            e = e if isinstance(e, dict) else {}

            def flag(x):
                if isinstance(x, bool):
                    return x
                if is_int(x) and x in (0, 1):
                    return x == 1
                return None
            out.append((r["file_path"], i, text(e.get("station_id")),
                        *[int32(e.get(c)) for c in ("num_bikes_available", "num_bikes_disabled",
                                                    "num_docks_available", "num_docks_disabled")],
                        *[flag(e.get(c)) for c in ("is_installed", "is_renting", "is_returning")],
                        e.get("last_reported") if is_int(e.get("last_reported")) else None))
    return out


def feed_discovery_flat(rows):
    out = []
    for r, v in usable(rows, "gbfs"):
        for lang in ("en", "fr", "es"):
            feeds = get(v, "data", lang, "feeds")
            if not isinstance(feeds, list):
                continue
            for i, e in enumerate(feeds):
                e = e if isinstance(e, dict) else {}
                out.append((r["file_path"], text(v.get("last_updated")), int32(v.get("ttl")),
                            lang, i, text(e.get("name")), text(e.get("url"))))
    return out


def station_fields_lenient(rows):
    out = []
    for r, v in usable(rows, "station_information"):
        st = get(v, "data", "stations")
        if not isinstance(st, list):
            continue
        for i, e in enumerate(st):
            e = e if isinstance(e, dict) else {}

            def s(x):
                return x if isinstance(x, str) else None

            def loose_num(x):
                if is_num(x):
                    return float(x)
                if isinstance(x, str):
                    try:
                        return float(x.strip(" "))
                    except ValueError:
                        return None
                return None
            rm = e.get("rental_methods")
            rm = rm if isinstance(rm, list) and all(isinstance(m, str) for m in rm) else None
            out.append((r["file_path"], i, loose_int(e.get("station_id")), s(e.get("external_id")),
                        s(e.get("name")), s(e.get("short_name")), loose_num(e.get("lat")),
                        loose_num(e.get("lon")), tuple(rm) if rm is not None else None,
                        loose_int(e.get("capacity")), boolean(e.get("has_kiosk"))))
    return out


def system_decode_strict(rows):
    names = ["system_id", "language", "name", "short_name", "operator", "url", "purchase_url",
             "start_date", "phone_number", "email", "license_url", "timezone"]
    out = []
    for r in rows:
        if r["feed"] != "system_information":
            continue
        ok, v = parse(r["body"])
        if not (ok and isinstance(v, dict)):
            continue
        lu, ttl, d = int32(v.get("last_updated")), int32(v.get("ttl")), v.get("data")
        if lu is None or ttl is None or not isinstance(d, dict):
            continue
        if not all(isinstance(d.get(n), str) for n in names):
            continue
        out.append((r["file_path"], lu, ttl, *[d[n] for n in names]))
    return out


def station_decode_strict(rows):
    out = []
    for r in rows:
        if r["feed"] != "station_information":
            continue
        ok, v = parse(r["body"])
        if not (ok and isinstance(v, dict)):
            continue
        lu, ttl, st = int32(v.get("last_updated")), int32(v.get("ttl")), get(v, "data", "stations")
        if lu is None or ttl is None or not isinstance(st, list):
            continue

        def good(e):
            return (isinstance(e, dict)
                    and all(isinstance(e.get(n), str)
                            for n in ("station_id", "external_id", "name", "short_name"))
                    and all(is_num(e.get(n)) for n in ("lat", "lon"))
                    and isinstance(e.get("rental_methods"), list)
                    and all(isinstance(m, str) for m in e["rental_methods"])
                    and int32(e.get("capacity")) is not None
                    and all(isinstance(e.get(n), bool)
                            for n in ("electric_bike_surcharge_waiver", "is_charging",
                                      "eightd_has_key_dispenser", "has_kiosk")))
        if not all(good(e) for e in st):
            continue
        for i, e in enumerate(st):
            out.append((r["file_path"], i, e["station_id"], e["external_id"], e["name"],
                        e["short_name"], float(e["lat"]), float(e["lon"]),
                        tuple(e["rental_methods"]), e["capacity"],
                        e["electric_bike_surcharge_waiver"], e["is_charging"],
                        e["eightd_has_key_dispenser"], e["has_kiosk"]))
    return out


def feed_reject_report(rows):
    out = []
    for r in rows:
        ok, v = parse(r["body"])
        if not (ok and isinstance(v, dict)):
            reason = "not_json"
        elif not isinstance(v.get("data"), dict):
            reason = "no_data"
        elif (r["feed"] in ("station_information", "station_status")
              and not isinstance(v["data"].get("stations"), list)):
            reason = "no_stations"
        else:
            continue
        out.append((r["file_path"], r["feed"], r["system_code"], reason))
    return out


def _epoch(v):
    lu = v.get("last_updated")
    if is_int(lu):
        return lu
    if isinstance(lu, str) and lu.isdigit() and lu.isascii():
        return int(lu)
    return None


def station_dimension(rows):
    best = {}
    for r, v in usable(rows, ("system_information", "station_information")):
        lu = _epoch(v)
        if lu is None:
            continue
        if r["feed"] == "system_information" and not isinstance(v.get("data"), dict):
            continue
        if r["feed"] == "station_information" and not isinstance(get(v, "data", "stations"), list):
            continue
        key = (r["feed"], r["system_code"])
        order = (lu, r["fetched_at"], r["doc_id"])
        if key not in best or best[key][0] < order:
            best[key] = (order, v)
    out = []
    for (feed, code), (_, v) in best.items():
        if feed != "station_information" or ("system_information", code) not in best:
            continue
        sysd = best[("system_information", code)][1]["data"]
        sid = sysd.get("system_id") if isinstance(sysd.get("system_id"), str) else None
        tz = sysd.get("timezone") if isinstance(sysd.get("timezone"), str) else None
        for e in v["data"]["stations"]:
            e = e if isinstance(e, dict) else {}
            s = (lambda x: x if isinstance(x, str) else None)
            out.append((sid, tz, loose_int(e.get("station_id")), s(e.get("name")),
                        s(e.get("short_name")), num(e.get("lat")), num(e.get("lon")),
                        loose_int(e.get("capacity"))))
    return out


def station_latest_snapshot(rows):
    best = {}
    for r, v in usable(rows, "station_information"):
        lu = _epoch(v)
        st = get(v, "data", "stations")
        if lu is None or not isinstance(st, list):
            continue
        for i, e in enumerate(st):
            if not isinstance(e, dict):
                continue
            sid = e.get("station_id")
            if isinstance(sid, str):
                pass
            elif is_int(sid):
                sid = str(sid)
            else:
                continue
            order = (lu, r["fetched_at"], r["doc_id"], i)
            key = (r["system_code"], sid)
            s = (lambda x: x if isinstance(x, str) else None)
            val = (s(e.get("name")), s(e.get("short_name")), num(e.get("lat")),
                   num(e.get("lon")), loose_int(e.get("capacity")), lu)
            if key not in best or best[key][0] < order:
                best[key] = (order, val)
    return [(k[0], k[1], *v[1]) for k, v in best.items()]


def _text_or_null(v):
    return text(v)


def stations_explode(rows):
    out = []
    for r, v in usable(rows, ("station_information", "station_status")):
        st = get(v, "data", "stations")
        if not isinstance(st, list):
            continue
        for i, e in enumerate(st):
            sid = e.get("station_id") if isinstance(e, dict) else None
            out.append((r["file_path"], r["feed"], i, text(sid), e))
    return out


def station_information_flat(rows):
    out = []
    for r, v in usable(rows, "station_information"):
        st = get(v, "data", "stations")
        if not isinstance(st, list):
            continue
        for i, e in enumerate(st):
            e = e if isinstance(e, dict) else {}
            rm = e.get("rental_methods")
            rm = tuple(rm) if isinstance(rm, list) and all(isinstance(m, str) or m is None for m in rm) else None
            uris = e.get("rental_uris") if isinstance(e.get("rental_uris"), dict) else {}
            out.append((r["file_path"], i, text(e.get("station_id")), text(e.get("name")),
                        text(e.get("short_name")), num(e.get("lat")), num(e.get("lon")),
                        text(e.get("address")), text(e.get("cross_street")),
                        text(e.get("region_id")), text(e.get("post_code")), rm,
                        boolean(e.get("is_virtual_station")),
                        None if e.get("station_area") is None else "json",
                        int32(e.get("capacity")),
                        None if e.get("vehicle_capacity") is None else "json",
                        boolean(e.get("is_valet_station")), text(uris.get("android")),
                        text(uris.get("ios")), text(uris.get("web")),
                        None if e.get("vehicle_type_capacity") is None else "json"))
    return out


def system_information_flat(rows):
    names = ["system_id", "language", "name", "short_name", "operator", "url", "purchase_url",
             "start_date", "phone_number", "email", "feed_contact_email", "timezone",
             "license_id", "license_url", "attribution_organization_name", "attribution_url"]
    out = []
    for r, v in usable(rows, "system_information"):
        d = v.get("data") if isinstance(v.get("data"), dict) else {}
        apps = [text(get(d, "rental_apps", os, k)) for os in ("android", "ios")
                for k in ("store_uri", "discovery_uri")]
        out.append((r["file_path"], text(v.get("last_updated")), int32(v.get("ttl")),
                    *[text(d.get(n)) for n in names], *apps))
    return out


def station_vehicle_docks_flat(rows):
    out = []
    for r, v in usable(rows, "station_status"):
        st = get(v, "data", "stations")
        if not isinstance(st, list):
            continue
        for i, e in enumerate(st):
            e = e if isinstance(e, dict) else {}
            docks = e.get("vehicle_docks_available")
            if not isinstance(docks, list):
                continue
            for j, dk in enumerate(docks):
                dk = dk if isinstance(dk, dict) else {}
                types = dk.get("vehicle_type_ids")
                if not isinstance(types, list):
                    continue
                for k, t in enumerate(types):
                    out.append((r["file_path"], i, j, k, text(e.get("station_id")), text(t),
                                int32(dk.get("count"))))
    return out


def system_alerts_flat(rows):
    out = []
    for r, v in usable(rows, "system_alerts"):
        al = get(v, "data", "alerts")
        if not isinstance(al, list):
            continue
        for i, a in enumerate(al):
            a = a if isinstance(a, dict) else {}

            def arr(x):
                return tuple(text(y) for y in x) if isinstance(x, list) else None
            out.append((r["file_path"], i, *[text(a.get(c)) for c in
                                             ("alert_id", "type", "url", "summary",
                                              "description", "last_updated")],
                        arr(a.get("station_ids")), arr(a.get("region_ids"))))
    return out


def alert_periods_flat(rows):
    out = []
    for r, v in usable(rows, "system_alerts"):
        al = get(v, "data", "alerts")
        if not isinstance(al, list):
            continue
        for i, a in enumerate(al):
            a = a if isinstance(a, dict) else {}
            times = a.get("times")
            if not isinstance(times, list):
                continue
            for j, t in enumerate(times):
                t = t if isinstance(t, dict) else {}
                out.append((r["file_path"], i, j, text(a.get("alert_id")), text(t.get("start")),
                            text(t.get("end"))))
    return out


def station_current_status(rows):
    best = {}
    for r, v in usable(rows, "station_status"):
        lu = _epoch(v)
        st = get(v, "data", "stations")
        if lu is None or not isinstance(st, list):
            continue
        for i, e in enumerate(st):
            e = e if isinstance(e, dict) else {}
            sid = text(e.get("station_id"))
            if sid is None:
                continue

            def flag(x):
                if isinstance(x, bool):
                    return x
                if is_int(x) and x in (0, 1):
                    return x == 1
                return None
            order = (lu, r["fetched_at"], r["doc_id"], i)
            val = (lu, int32(e.get("num_bikes_available")), int32(e.get("num_docks_available")),
                   flag(e.get("is_installed")), flag(e.get("is_renting")),
                   flag(e.get("is_returning")),
                   e.get("last_reported") if is_int(e.get("last_reported")) else None)
            key = (r["system_code"], sid)
            if key not in best or best[key][0] < order:
                best[key] = (order, val)
    return [(k[0], k[1], *v[1]) for k, v in best.items()]
