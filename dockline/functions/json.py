"""Exact JSON typing on top of Spark's VARIANT type.

A feed document is parsed once into a VARIANT; every field is then read by path
with an explicit rule for its JSON type.  The rules mirror how the feed
specification defines its fields and how lenient or strict a job must be:

* ``text``        - a JSON string as is; a number or boolean as its JSON text
  (as the file spells it, if the document was parsed ``spelled``);
  null, missing, an object or an array gives NULL.
* ``json_int``    - a JSON integer within the range of the target type.
* ``loose_int``   - a JSON integer, or a JSON string of an optional sign and
  digits, within range.
* ``json_number`` - any JSON number as DOUBLE.
* ``json_bool``   - JSON true or false only.
* ``flag_bool``   - JSON true/false or the integers 1/0.

Each reader has a ``*_ok`` companion used by strict decoders: true when the
value is present, not null and of the required type.

Everything here is a built-in column expression, so it runs inside the JVM and
whole-stage code generation; no Python touches a document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"
INT_TEXT = r"\A[+-]?[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(body) -> Column:
    """Drop one leading byte-order mark."""
    body = _col(body)
    return F.when(body.startswith(BOM), F.substr(body, F.lit(2))).otherwise(body)


#: Fields that are read as text, whatever JSON type a feed gives them.
TEXT_FIELDS = [
    "last_updated", "system_id", "language", "name", "short_name", "operator", "url", "purchase_url", "start_date", "phone_number",
    "email", "feed_contact_email", "timezone", "license_id", "license_url", "attribution_organization_name", "attribution_url",
    "store_uri", "discovery_uri", "station_id", "address", "cross_street", "region_id", "post_code", "android", "ios", "web",
    "bike_id", "vehicle_type_id", "alert_id", "type", "summary", "description", "start", "end",
]
#: Stands before a number that is kept as text.
SPELLED = "\uE000number "
#: A number in one of those fields that VARIANT would write in another way.  A
#: quotation mark inside a string is escaped, so no string holds such a field.
_SPELLED_NUMBER = (r'("(?:' + "|".join(TEXT_FIELDS) + r')"[ \t\r\n]*:[ \t\r\n]*)'
                   r"(-0|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=[ \t\r\n]*[,}])")


def keep_spelling(body) -> Column:
    """The body with the numbers of text fields as marked strings.

    A parsed number loses how it was written (``7.50``, ``1e3``).  :func:`text`
    and :func:`json_text` return marked numbers as they were.
    """
    return F.regexp_replace(_col(body), _SPELLED_NUMBER, f'$1"{SPELLED}$2"')


#: Follows the document in the array that is parsed.
END = "end of the landed document"


def wrapped_document(body) -> Column:
    """The body and an end mark as a VARIANT array; NULL if that is no JSON.

    The parser stops at the end of a value.  With text or another value after
    the document, the mark is not the second and last element.
    """
    return F.try_parse_json(F.concat(F.lit("["), strip_bom(body), F.lit(f',"{END}"]')))


def is_single(wrapped: Column) -> Column:
    """Whether :func:`wrapped_document` holds exactly one JSON value."""
    end = F.try_variant_get(wrapped, "$[1]", "string")
    return F.coalesce((end == END) & F.try_variant_get(wrapped, "$[2]", "variant").isNull(), F.lit(False))


def parse_document(body) -> tuple[Column, Column]:
    """Return ``(value, is_json)`` for a document body.

    ``is_json`` is true when the body, after one leading byte-order mark is
    dropped, is exactly one JSON value; ``value`` is that value as a VARIANT
    (NULL otherwise).
    """
    wrapped = wrapped_document(body)
    single = is_single(wrapped)
    return F.when(single, F.try_variant_get(wrapped, "$[0]", "variant")), single


def is_object_text(body) -> Column:
    """True when the first non-blank character of the body opens an object.

    Combined with ``is_json`` this tells an object from other JSON values
    without walking the parsed document.
    """
    return strip_bom(body).rlike(r"\A[ \t\n\r]*\{")


def field(v, path: str) -> Column:
    """The VARIANT at ``path`` (NULL when missing)."""
    return F.try_variant_get(_col(v), path, "variant")


def kind(v) -> Column:
    """JSON type name of a VARIANT: BIGINT, DECIMAL(p,s), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<...> or ARRAY<...>; NULL when missing."""
    return F.schema_of_variant(_col(v))


def is_number_kind(k: Column) -> Column:
    return (k == "BIGINT") | (k == "DOUBLE") | k.startswith("DECIMAL")


def is_object(v, path: str = "$") -> Column:
    """True when the value at ``path`` is a JSON object (cheap: reads no field)."""
    return F.coalesce(F.try_variant_get(_col(v), path, "struct<>").isNotNull(), F.lit(False))


def text(v, path: str = "$") -> Column:
    """A JSON string as is, a number or boolean as its JSON text, else NULL."""
    f = field(v, path)
    k = kind(f)
    s = F.try_variant_get(f, "$", "string")
    return F.when(~(k.startswith("OBJECT") | k.startswith("ARRAY")),
                  F.when(s.startswith(SPELLED), F.substr(s, F.lit(len(SPELLED) + 1))).otherwise(s))


def string_ok(v, path: str = "$") -> Column:
    return F.coalesce(kind(field(v, path)) == "STRING", F.lit(False))


def json_string(v, path: str = "$") -> Column:
    """A JSON string, else NULL."""
    f = field(v, path)
    return F.when(kind(f) == "STRING", F.try_variant_get(f, "$", "string"))


def json_int(v, path: str = "$", type_name: str = "int") -> Column:
    """A JSON integer that fits ``type_name``, else NULL."""
    f = field(v, path)
    return F.when(kind(f) == "BIGINT", F.try_variant_get(f, "$", type_name))


def int_ok(v, path: str = "$", type_name: str = "int") -> Column:
    return F.coalesce(json_int(v, path, type_name).isNotNull(), F.lit(False))


def loose_int(v, path: str = "$") -> Column:
    """A JSON integer, or JSON text of an optional sign and digits, in 32-bit range."""
    f = field(v, path)
    k = kind(f)
    s = F.try_variant_get(f, "$", "string")
    return (F.when(k == "BIGINT", F.try_variant_get(f, "$", "int"))
             .when((k == "STRING") & s.rlike(INT_TEXT), s.try_cast("int")))


def epoch_value(v, path: str = "$.last_updated") -> Column:
    """A JSON integer or digit text as BIGINT (envelope timestamps)."""
    f = field(v, path)
    k = kind(f)
    s = F.try_variant_get(f, "$", "string")
    return (F.when(k == "BIGINT", F.try_variant_get(f, "$", "bigint"))
             .when((k == "STRING") & s.rlike(r"\A[0-9]+\z"), s.try_cast("bigint")))


def json_number(v, path: str = "$") -> Column:
    """Any JSON number as DOUBLE, else NULL."""
    f = field(v, path)
    return F.when(is_number_kind(kind(f)), F.try_variant_get(f, "$", "double"))


def number_ok(v, path: str = "$") -> Column:
    return F.coalesce(is_number_kind(kind(field(v, path))), F.lit(False))


def loose_number(v, path: str = "$") -> Column:
    """A JSON number, or numeric text (trimmed), as DOUBLE; else NULL."""
    f = field(v, path)
    k = kind(f)
    s = F.trim(F.try_variant_get(f, "$", "string"))
    return (F.when(is_number_kind(k), F.try_variant_get(f, "$", "double"))
             .when((k == "STRING") & s.rlike(DECIMAL_TEXT), s.try_cast("double")))


def json_bool(v, path: str = "$") -> Column:
    """JSON true or false, else NULL."""
    f = field(v, path)
    return F.when(kind(f) == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))


def bool_ok(v, path: str = "$") -> Column:
    return F.coalesce(kind(field(v, path)) == "BOOLEAN", F.lit(False))


def flag_bool(v, path: str = "$") -> Column:
    """JSON true/1 as true and false/0 as false, else NULL (older feeds send 0/1)."""
    f = field(v, path)
    k = kind(f)
    n = F.try_variant_get(f, "$", "bigint")
    return (F.when(k == "BOOLEAN", F.try_variant_get(f, "$", "boolean"))
             .when((k == "BIGINT") & (n == 1), F.lit(True))
             .when((k == "BIGINT") & (n == 0), F.lit(False)))


def string_array(v, path: str = "$") -> Column:
    """An array whose elements are all JSON strings, else NULL."""
    return strict_string_array(v, path)[0]


def strict_string_array(v, path: str = "$") -> tuple[Column, Column]:
    """``(value, ok)``: an array of JSON strings with no null element."""
    f = field(v, path)
    k = kind(f)
    arr = F.try_variant_get(f, "$", "array<string>")
    ok = ((k == "ARRAY<STRING>") & ~F.exists(arr, lambda x: x.isNull())) | (k == "ARRAY<VOID>") & (F.size(arr) == 0)
    return F.when(ok, arr), F.coalesce(ok, F.lit(False))


def variant_array(v, path: str) -> Column:
    """The JSON array at ``path`` as ARRAY<VARIANT>, NULL when it is not an array."""
    return F.try_variant_get(_col(v), path, "array<variant>")


def json_text(v, path: str = "$") -> Column:
    """The JSON text of the value at ``path`` (NULL when missing or null)."""
    f = field(v, path)
    return F.when(f.isNotNull() & (kind(f) != "VOID"), F.regexp_replace(F.to_json(f), f'"{SPELLED}([^"]*)"', "$1"))
