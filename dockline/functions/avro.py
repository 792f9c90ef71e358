"""Avro binary encoding and decoding of flat records as column expressions.

Enriched trips are published as schema-registry framed Avro values: one zero
byte, the writer schema id as 4 big-endian bytes, then the record body.  The
body follows the Avro binary specification for flat records:

* ``int`` / ``long`` - zig-zag, then base-128 varint, low group first;
* ``string``         - varint byte length, then the UTF-8 bytes;
* ``double``         - 8 bytes, IEEE 754, little-endian (``float``: 4 bytes);
* ``boolean``        - one byte 0 or 1;
* ``["null", T]``    - varint branch index (0 null, 1 value), then the value.

Encoding is built from built-in SQL expressions over hexadecimal text
(``hex``/``unhex``/``lpad``) plus ``reflect`` for the IEEE bit patterns, so it
runs inside the JVM and also works in streaming plans.  Decoding walks each
body field by field, which column expressions express poorly, so it runs as
an Arrow-batched pandas UDF on the executors.  The ``spark-avro`` module is
not needed.
"""

from __future__ import annotations

import functools
import json
from dataclasses import dataclass

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class AvroField:
    name: str
    type: str           # int, long, string, double, float, boolean
    nullable: bool = False


def record_fields(schema_json: str) -> list[AvroField]:
    """The fields of a flat Avro record schema, in order."""
    schema = json.loads(schema_json)
    if schema.get("type") != "record":
        raise ValueError("only record schemas are supported")
    out = []
    for f in schema["fields"]:
        t = f["type"]
        nullable = False
        if isinstance(t, list):
            branches = [b for b in t if b != "null"]
            if len(branches) != 1 or t[0] != "null":
                raise ValueError(f"unsupported union for field {f['name']}: {t}")
            nullable, t = True, branches[0]
        if isinstance(t, dict):
            t = t.get("type")
        if t not in ("int", "long", "string", "double", "float", "boolean"):
            raise ValueError(f"unsupported type for field {f['name']}: {t}")
        out.append(AvroField(f["name"], t, nullable))
    return out


SPARK_TYPES = {"int": "int", "long": "bigint", "string": "string", "double": "double",
               "float": "float", "boolean": "boolean"}


# ---------------------------------------------------------------- encoding

def _hex_byte(b: Column) -> Column:
    return F.lpad(F.hex(b), 2, "0")


def _varint_hex(z: Column, max_bytes: int) -> Column:
    """Hex text of the unsigned varint of a non-negative-as-unsigned long ``z``."""
    parts = []
    for i in range(max_bytes):
        rest = F.shiftrightunsigned(z, 7 * i)
        # Shifts of 64 or more wrap around in the JVM, so the group after bit 63 is 0.
        nxt = F.shiftrightunsigned(z, 7 * (i + 1)) if 7 * (i + 1) < 64 else F.lit(0).cast("bigint")
        low = rest.bitwiseAND(F.lit(0x7F).cast("bigint"))
        byte = F.when(nxt != 0, low.bitwiseOR(F.lit(0x80).cast("bigint"))).otherwise(low)
        parts.append(_hex_byte(byte) if i == 0 else F.when(rest != 0, _hex_byte(byte))
                     .otherwise(F.lit("")))
    return F.concat(*parts)


def _zigzag(n: Column) -> Column:
    n = n.cast("bigint")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _le_hex(h: Column, n_bytes: int) -> Column:
    """Reverse the byte order of ``n_bytes`` bytes written as hex text."""
    return F.concat(*[F.substring(h, 2 * i + 1, 2) for i in reversed(range(n_bytes))])


def _value_hex(c: Column, t: str) -> Column:
    if t in ("int", "long"):
        return _varint_hex(_zigzag(c), 5 if t == "int" else 10)
    if t == "string":
        data = F.encode(c, "UTF-8")
        # Spark strings are shorter than 2^31 bytes, so the length takes at most 5 bytes.
        return F.concat(_varint_hex(_zigzag(F.octet_length(data)), 5), F.hex(data))
    if t == "double":
        bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"),
                         c.cast("double")).cast("bigint")
        return _le_hex(F.lpad(F.hex(bits), 16, "0"), 8)
    if t == "float":
        bits = F.reflect(F.lit("java.lang.Float"), F.lit("floatToIntBits"),
                         c.cast("float")).cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF))
        return _le_hex(F.lpad(F.hex(bits), 8, "0"), 4)
    if t == "boolean":
        return F.when(c, F.lit("01")).otherwise(F.lit("00"))
    raise ValueError(t)


def encode_record(fields: list[AvroField], row: Column | None = None) -> Column:
    """Avro binary body of the named columns (or struct ``row``) as BINARY.

    A NULL in a non-nullable field makes the whole body NULL; callers reject
    such rows before encoding.
    """
    if row is None:
        return _encode_named(tuple(fields))
    return _encode(fields, row)


@functools.lru_cache(maxsize=64)
def _encode_named(fields: tuple[AvroField, ...]) -> Column:
    # The expression only names columns, so one built tree serves every plan.
    return _encode(list(fields), None)


def _encode(fields: list[AvroField], row: Column | None) -> Column:
    parts = []
    for f in fields:
        c = row.getField(f.name) if row is not None else F.col(f.name)
        v = _value_hex(c, f.type)
        if f.nullable:
            v = F.when(c.isNull(), F.lit("00")).otherwise(F.concat(F.lit("02"), v))
        parts.append(v)
    return F.unhex(F.concat(*parts))


def frame_header(schema_id: int) -> Column:
    """Byte 0 and the 4-byte big-endian schema id."""
    return F.unhex(F.lit(f"00{schema_id:08X}"))


def framed_value(schema_id: int, fields: list[AvroField], row: Column | None = None) -> Column:
    return F.concat(frame_header(schema_id), encode_record(fields, row))


# ---------------------------------------------------------------- decoding
#
# Reading a body is sequential (each field starts where the previous one
# ended), which column expressions express poorly.  Decoding therefore runs as
# a vectorised Arrow UDF on the executors: each batch of framed values is
# walked by a small reader that knows only the flat types above.


def frame_decoder(registry: dict[int, list[AvroField]]):
    """An Arrow UDF: framed value -> (schema_id, magic, known, ok, vals as text).

    The reader is defined inside this function so that it travels to the
    Python workers with the UDF itself.
    """
    plain = {sid: [(f.type, f.nullable) for f in fields] for sid, fields in registry.items()}

    def read_varint(buf, i, max_bytes):
        value = shift = 0
        for _ in range(max_bytes):
            if i >= len(buf):
                return None, i
            b = buf[i]
            i += 1
            value |= (b & 0x7F) << shift
            shift += 7
            if b < 0x80:
                return (value >> 1) ^ -(value & 1), i
        return None, i

    def read_body(buf, fields):
        import struct
        out, i = [], 0
        for ftype, nullable in fields:
            if nullable:
                idx, i = read_varint(buf, i, 10)
                if idx not in (0, 1):
                    return None
                if idx == 0:
                    out.append(None)
                    continue
            if ftype in ("int", "long"):
                v, i = read_varint(buf, i, 5 if ftype == "int" else 10)
                if v is None or (ftype == "int" and not -2 ** 31 <= v < 2 ** 31):
                    return None
                out.append(str(v))
            elif ftype == "string":
                n, i = read_varint(buf, i, 10)
                if n is None or n < 0 or i + n > len(buf):
                    return None
                try:
                    out.append(buf[i:i + n].decode("utf-8"))
                except UnicodeDecodeError:
                    return None
                i += n
            elif ftype in ("double", "float"):
                size = 8 if ftype == "double" else 4
                if i + size > len(buf):
                    return None
                out.append(repr(struct.unpack("<d" if size == 8 else "<f", buf[i:i + size])[0]))
                i += size
            else:
                if i >= len(buf) or buf[i] not in (0, 1):
                    return None
                out.append("true" if buf[i] == 1 else "false")
                i += 1
        return out if i == len(buf) else None

    @F.pandas_udf(FRAME_RESULT)
    def decode_frames(values: pd.Series) -> pd.DataFrame:
        ids, magic, known, ok, vals = [], [], [], [], []
        for v in values:
            buf = bytes(v) if v is not None else b""
            m = len(buf) >= 5 and buf[0] == 0
            sid = int.from_bytes(buf[1:5], "big") if m else None
            fields = plain.get(sid) if m else None
            rec = read_body(buf[5:], fields) if fields is not None else None
            ids.append(sid if sid is not None and sid < 2 ** 31 else None)
            magic.append(m)
            known.append(fields is not None)
            ok.append(rec is not None)
            vals.append(rec)
        return pd.DataFrame({"schema_id": pd.array(ids, dtype="Int32"), "magic": magic,
                             "known": known, "ok": ok, "vals": vals})

    return decode_frames


FRAME_RESULT = "schema_id INT, magic BOOLEAN, known BOOLEAN, ok BOOLEAN, vals ARRAY<STRING>"
