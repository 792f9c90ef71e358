"""Strict text-to-value rules for CSV lines and message payloads.

Spark's casts trim blanks and accept forms such as ``1d`` or a trailing line
break; the feeds' consumers do not.  These helpers check the exact text first
and only then cast, so a padded, overflowing or carriage-return-terminated
number is NULL instead of silently repaired.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockline.functions.json import DECIMAL_TEXT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_int(s, type_name: str = "int") -> Column:
    """Optional sign and ASCII digits, nothing else, within range; else NULL.

    An ANSI ``try_cast`` already refuses everything but an optional sign and
    ASCII digits, except that it trims blanks and control characters; checking
    that the first character is a sign or digit and the last one a digit
    closes that gap without a regular expression.
    """
    s = _col(s)
    first = F.substring(s, 1, 1)
    last = F.substring(s, -1, 1)
    ok = ((last >= "0") & (last <= "9")
          & (((first >= "0") & (first <= "9")) | (first == "+") | (first == "-")))
    return F.when(ok, s.try_cast(type_name))


def trimmed_int(s, type_name: str = "int") -> Column:
    """``exact_int`` after trimming spaces from both ends."""
    return exact_int(F.trim(_col(s)), type_name)


def trimmed_double(s) -> Column:
    """A decimal number (optionally with exponent) after trimming spaces; else NULL."""
    t = F.trim(_col(s))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def exact_double(s) -> Column:
    """A decimal number with no surrounding blanks; else NULL."""
    s = _col(s)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def exact_bool(s) -> Column:
    """The words true or false as JSON spells them, else NULL."""
    s = _col(s)
    return F.when(s == "true", F.lit(True)).when(s == "false", F.lit(False))


def empty_to_null(s) -> Column:
    s = _col(s)
    return F.when(s != "", s)


def utf8(b) -> Column:
    """Binary payload as UTF-8 text; bytes that are none show as U+FFFD."""
    return F.make_valid_utf8(_col(b).cast("string"))


def int_key(n: int) -> Column:
    """A message key holding ``n`` as a 4-byte big-endian integer."""
    return F.unhex(F.lit(f"{n & 0xFFFFFFFF:08X}"))


def int_key_col(c) -> Column:
    """Column form of :func:`int_key`."""
    c = _col(c).cast("long")
    return F.unhex(F.lpad(F.hex(F.when(c < 0, c + F.lit(1 << 32)).otherwise(c)), 8, "0"))


def utc_millis(s) -> Column:
    """Epoch milliseconds of ``YYYY-MM-DD HH:MM:SS.mmm`` in UTC, NULL for other text."""
    s = _col(s)
    return F.when(s.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}\z"),
                  F.unix_millis(F.concat(s, F.lit("Z")).try_cast("timestamp")))
