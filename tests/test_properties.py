"""Property checks: the Avro codec round-trips and the strict number rules agree
with plain regular expressions."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dockline.functions import avro
from dockline.functions.text import exact_int, trimmed_double
from dockline.operators import messages

FIELDS = [avro.AvroField("s", "string"), avro.AvroField("i", "int"),
          avro.AvroField("l", "long"), avro.AvroField("d", "double"),
          avro.AvroField("b", "boolean"), avro.AvroField("n", "string", nullable=True)]
DDL = "s STRING, i INT, l BIGINT, d DOUBLE, b BOOLEAN, n STRING"

rows = st.lists(st.tuples(
    st.text(max_size=12),
    st.integers(-2**31, 2**31 - 1),
    st.integers(-2**63, 2**63 - 1),
    st.floats(allow_nan=False),
    st.booleans(),
    st.one_of(st.none(), st.text(max_size=5))), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_avro_round_trip(spark, values):
    df = spark.createDataFrame([(k,) + v for k, v in enumerate(values)], "k INT, " + DDL)
    df = df.selectExpr("k AS partition", "CAST(0 AS BIGINT) AS offset", "*").drop("k")
    framed = messages.encode_messages(df, 5, FIELDS, keep=("partition", "offset"))
    back = messages.decode_messages(framed, {5: FIELDS},
                                    [(f.name, avro.SPARK_TYPES[f.type]) for f in FIELDS],
                                    on_error="fail")
    got = {r[0]: tuple(r[2:]) for r in back.collect()}
    assert got == {k: v for k, v in enumerate(values)}


texts = st.lists(st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,12}", fullmatch=True),
    st.text(alphabet=" +-0123456789.eE\r\t٣x", max_size=8)), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_strict_numbers_match_regex(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    got = [tuple(r) for r in df.select("s", exact_int("s").alias("i"),
                                       trimmed_double("s").alias("d")).collect()]
    for s, i, d in got:
        want_i = int(s) if re.fullmatch(r"[+-]?[0-9]+", s) and -2**31 <= int(s) < 2**31 else None
        assert i == want_i, s
        t = s.strip(" ")
        ok = re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t)
        assert (d is None) == (ok is None), s
