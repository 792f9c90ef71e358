"""Avro framing: golden bytes, round trips and topic decoding."""

from __future__ import annotations

import os
import struct

import duckdb

from comparing import rows_of
from dockline.functions import avro
from dockline.operators import messages
from dockline.schemas import CONTRACT_A_FIELDS, CONTRACT_B_FIELDS

# The registered record contracts: A keeps short_name text / capacity int,
# B has short_name int / capacity text.
CONTRACT_JSON = {
    1: CONTRACT_A_FIELDS,
    2: CONTRACT_B_FIELDS,
}


def _fields(schema_id):
    return [avro.AvroField(n, t) for n, t in CONTRACT_JSON[schema_id]]


# Trip 1 of the small sample joined to station 1 (system demo, UTC).
TRIP1 = ("2021-04-09 07:54:26.237", 262, "2021-04-09 08:09:55.273", 410, 929, 1,
         "demo", "UTC", 1, "Métro", "262", 45.5, -73.5, 31)
GOLDEN_A = ("2e323032312d30342d30392030373a35343a32362e3233378c042e323032312d30342d30392030383a"
            "30393a35352e323733b406c20e020864656d6f06555443020c4dc3a974726f063236320000000000"
            "c0464000000000006052c03e")
GOLDEN_B = ("2e323032312d30342d30392030373a35343a32362e3233378c042e323032312d30342d30392030383a"
            "30393a35352e323733b406c20e020864656d6f06555443020c4dc3a974726f8c040000000000c046"
            "4000000000006052c0043331")


def _row_df(spark, fields, values):
    ddl = ", ".join(f"{n} {t}" for n, t in fields)
    return spark.createDataFrame([values], ddl)


def test_golden_bodies(spark):
    a = _row_df(spark, CONTRACT_A_FIELDS, TRIP1)
    got = a.select(avro.encode_record(_fields(1)).alias("b")).first()["b"]
    assert bytes(got).hex() == GOLDEN_A
    b_values = TRIP1[:10] + (262,) + TRIP1[11:13] + ("31",)
    b = _row_df(spark, CONTRACT_B_FIELDS, b_values)
    got = b.select(avro.encode_record(_fields(2)).alias("b")).first()["b"]
    assert bytes(got).hex() == GOLDEN_B


def test_frame_header_and_round_trip(spark):
    rows = [TRIP1, TRIP1[:9] + ("Park, north gate", "0171", -0.0, 1e-300, -2147483648)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in CONTRACT_A_FIELDS))
    df = df.selectExpr("*", "cast(7 as int) as partition", "cast(1 as bigint) as offset")
    framed = messages.encode_messages(df, 1, _fields(1), keep=("partition", "offset"))
    first = bytes(framed.first()["value"])
    assert first[:5] == b"\x00\x00\x00\x00\x01"
    back = messages.decode_messages(framed, {1: _fields(1)}, CONTRACT_A_FIELDS, on_error="fail")
    assert rows_of(back.drop("partition", "offset")) == sorted(rows, key=repr)


def test_bad_frames_rejected(spark):
    good = bytes.fromhex("0000000001" + GOLDEN_A)
    # Made-up damaged frames: wrong magic byte, unknown id, cut body, extra byte.
    values = [good, b"\x01" + good[1:], bytes.fromhex("0000000009") + good[5:], good[:-3],
              good + b"\x00", b""]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(values)],
                               "partition int, offset bigint, value binary")
    rows, rejects = messages.decode_messages(df, {1: _fields(1)}, CONTRACT_A_FIELDS,
                                             on_error="reject")
    assert [r["partition"] for r in rows.collect()] == [0]
    reasons = dict((r["partition"], r["reason"]) for r in rejects.collect())
    assert reasons == {1: "magic_byte", 2: "unknown_schema", 3: "body", 4: "body",
                       5: "magic_byte"}


def _python_decode(value, schemas):
    """Independent reader of one framed contract A/B message."""
    if value is None or len(value) < 5 or value[0] != 0:
        return None
    sid = int.from_bytes(value[1:5], "big")
    if sid not in schemas:
        return None
    buf, i, out = value[5:], 0, []

    def varint(i):
        v = s = 0
        for _ in range(10):
            if i >= len(buf):
                return None, i
            b = buf[i]
            i += 1
            v |= (b & 0x7F) << s
            s += 7
            if b < 0x80:
                return (v >> 1) ^ -(v & 1), i
        return None, i
    for _, t in schemas[sid]:
        if t == "int":
            v, i = varint(i)
            if v is None or not -2**31 <= v < 2**31:
                return None
            out.append(v)
        elif t == "string":
            n, i = varint(i)
            if n is None or n < 0 or i + n > len(buf):
                return None
            try:
                out.append(buf[i:i + n].decode("utf-8"))
            except UnicodeDecodeError:
                return None
            i += n
        else:
            if i + 8 > len(buf):
                return None
            out.append(struct.unpack("<d", buf[i:i + 8])[0])
            i += 8
    if i != len(buf):
        return None
    if sid == 2:
        out[10] = str(out[10])
        cap = out[13]
        import re
        if not re.fullmatch(r"[+-]?[0-9]+", cap) or not -2**31 <= int(cap) < 2**31:
            return None
        out[13] = int(cap)
    return tuple(out)


def test_topic_decode_matches_independent_reader(spark, data_dir):
    from dockline.plans.trips import avro_decode
    con = duckdb.connect()
    msgs = con.sql(f"SELECT partition, \"offset\", value FROM "
                   f"'{os.path.join(data_dir, 'enriched_messages.parquet')}'").fetchall()
    expected = []
    for p, o, v in msgs:
        rec = _python_decode(bytes(v) if v is not None else None, CONTRACT_JSON)
        if rec is not None:
            expected.append((p, o) + rec)
    assert rows_of(avro_decode(spark, data_dir)) == sorted(expected, key=repr)


def test_published_topics_decode_to_their_rows(spark, data_dir):
    from dockline.plans import trips as P
    keyed = P.enriched_publish_keyed(spark, data_dir)
    back = messages.decode_messages(keyed, {2: _fields(2)}, CONTRACT_B_FIELDS, keep=("key",),
                                    on_error="fail")
    got = back.collect()
    assert all(bytes(r["key"]).decode() == str(r["station_id"]) for r in got)
    assert rows_of(back.drop("key")) == rows_of(P.contract_b_conform(spark, data_dir))
    unkeyed = P.enriched_publish_unkeyed(spark, data_dir)
    assert unkeyed.where("key IS NOT NULL").count() == 0
    back = messages.decode_messages(unkeyed, {1: _fields(1)}, CONTRACT_A_FIELDS, keep=("key",),
                                    on_error="fail")
    assert rows_of(back.drop("key")) == rows_of(P.contract_a_conform(spark, data_dir))
    encoded = P.avro_encode_a(spark, data_dir)
    positions = rows_of(encoded.select("partition", "offset"))
    expected = rows_of(P.contract_a_conform(spark, data_dir, keep=("partition", "offset"))
                       .select("partition", "offset"))
    assert positions == expected


def test_encoding_runs_in_the_jvm(spark, data_dir):
    import contextlib
    import io
    from dockline.plans import trips as P
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        P.avro_encode_a(spark, data_dir).explain()
    plan = buf.getvalue()
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
