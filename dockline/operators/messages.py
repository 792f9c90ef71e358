"""Registry-framed Avro messages: encoding rows and decoding topics.

Encoding is a projection, so it adds no stage to the plan it ends.  Decoding
reads the schema id of each message and decodes it with that writer schema
(contracts A and B cannot read each other's bodies), then converts the fields
to the reader's contract.  Every registered schema is decoded in the same
pass, gated by the id, so a topic is scanned once whatever its schema mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions import avro
from dockline.functions.text import exact_int
from dockline.operators.rows import keep_if, require


def encode_messages(df: DataFrame, schema_id: int, fields: list[avro.AvroField],
                    key=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep..., key, value``: each row as a framed Avro value.

    ``key`` is a column (for instance the station id as UTF-8 text) or None
    for unkeyed messages.
    """
    key_col = F.lit(None).cast("binary") if key is None else key
    return df.select(*keep, key_col.alias("key"),
                     avro.framed_value(schema_id, fields).alias("value"))


def text_key(column: str):
    """A message key holding a column's decimal or text form as UTF-8 bytes."""
    return F.encode(F.col(column).cast("string"), "UTF-8")


def _convert(c, source: str, target: str):
    if source == target or (source, target) in (("int", "bigint"),):
        return c if source == target else c.cast(target)
    if source == "string" and target in ("int", "bigint"):
        return exact_int(c, target)
    return c.cast(target)


def decode_messages(messages: DataFrame, registry: dict[int, list[avro.AvroField]],
                    target: list[tuple[str, str]], keep: tuple[str, ...] = ("partition", "offset"),
                    on_error: str = "fail"):
    """Decode framed values by the schema id each carries, into ``target`` fields.

    A message is valid when its first byte is 0, its id is registered and the
    rest is exactly one record of that schema, and when every field converts
    to the target type.  ``on_error``: ``fail`` stops the job at an invalid
    message, ``drop`` leaves it out, ``reject`` returns ``(rows, rejects)``.
    """
    decoded = avro.frame_decoder(registry)(F.col("value"))
    df = messages.select(*keep, decoded.alias("_d"))
    valid = F.lit(False)
    outs = {name: [] for name, _ in target}
    for schema_id, fields in registry.items():
        is_this = F.coalesce(F.col("_d.schema_id") == schema_id, F.lit(False)) & F.col("_d.ok")
        ok = is_this
        for i, f in enumerate(fields):
            wtype = avro.SPARK_TYPES[f.type]
            raw = F.get(F.col("_d.vals"), i)
            for name, t in target:
                if name == f.name:
                    conv = _convert(raw.cast(wtype), wtype, t)
                    ok = ok & (raw.isNull() | conv.isNotNull())
                    outs[name].append(F.when(is_this, conv))
        valid = valid | ok
    df = df.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    outs = [(F.coalesce(*outs[n]) if outs[n] else F.lit(None)).cast(t).alias(n)
            for n, t in target]
    names = [n for n, _ in target]
    if on_error == "fail":
        return require(df.select(*keep, *outs, "_valid"), "_valid", F.lit("invalid framed Avro message"), [*keep, *names])
    rows = keep_if(df.select(*keep, *outs, "_valid"), "_valid", [*keep, *[n for n, _ in target]])
    if on_error == "drop":
        return rows
    if on_error == "reject":
        reason = (F.when(~F.col("_d.magic"), F.lit("magic_byte"))
                   .when(~F.col("_d.known"), F.lit("unknown_schema"))
                   .otherwise(F.lit("body")))
        rejects = df.where(~F.col("_valid")).select(*keep, reason.alias("reason"))
        return rows, rejects
    raise ValueError(f"unknown on_error: {on_error}")
