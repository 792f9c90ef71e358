"""Schema-free reading, the latest documents, and jobs that name a Kafka topic.

All documents, lines and servers in this file are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from comparing import rows_of
from dockline.operators import stations
from dockline.plans import export, feeds, tables, trips
from dockline.sources import messages
from dockline.streaming import trips as streams

DOCS = [
    ("station_information", '{"last_updated":5,"ttl":60,"data":{"stations":[{"name":"A","at":{"lat":1.5},"rental_methods":["KEY","APP"]},{"name":"B"}]}}'),
    ("station_status", '{"last_updated":"6","ttl":60,"data":{"stations":[{"name":7,"is_renting":true}]}}'),
    ("system_alerts", '{"last_updated":7,"data":{"alerts":[{"alert_id":"x","station_ids":["1","2"]}]}}'),
    ("gbfs", '{"last_updated":8,"data":{"en":{"feeds":[{"name":"f"}]},"fr":{"feeds":[]}}}'),
    ("system_information", '{"last_updated":9,"data":{"name":"S","apps":{"ios":{"uri":"u"}}}}'),
    ("system_information", '{"last_updated":9,"data":'),
]


def landed(spark, rows):
    rows = [(i, f"{i}.json", feed, "s", None, body) for i, (feed, body) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, file_path string, feed string, system_code string, fetched_at timestamp, body string")


def test_every_feed_is_flattened_without_a_schema(spark, tmp_path):
    landed(spark, DOCS).write.parquet(f"{tmp_path}/feed_docs.parquet")
    rows = [{k: v for k, v in r.asDict().items() if v is not None} for r in tables.feed_flatten(spark, str(tmp_path)).collect()]
    common = lambda i, ttl=True: {"file_path": f"{i}.json", "feed": DOCS[i][0], "last_updated": str(5 + i)} | ({"ttl": 60} if ttl else {})
    station = {"station_name": "A", "station_at_lat": 1.5}
    expected = [
        common(0) | station | {"station_rental_methods": "KEY"}, common(0) | station | {"station_rental_methods": "APP"},
        common(0) | {"station_name": "B"}, common(1) | {"status_name": 7, "status_is_renting": True},
        common(2, False) | {"alert_alert_id": "x", "alert_station_ids": '["1","2"]'},
        common(3, False) | {"discovery_en_feeds": '[{"name":"f"}]', "discovery_fr_feeds": "[]"},
        common(4, False) | {"system_name": "S", "system_apps_ios_uri": "u"},
    ]
    order = lambda row: sorted((k, str(v)) for k, v in row.items())
    assert sorted(rows, key=order) == sorted(expected, key=order)


def test_export_columns_get_the_narrowest_type(spark, tmp_path):
    lines = ["n,big,part,flag,word,none", '1,3000000000,1.5,true,"a, b",', "-2,4,2,FALSE,7,"]
    spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string").write.parquet(f"{tmp_path}/station_export.parquet")
    out = export.station_export_infer(spark, str(tmp_path))
    assert dict(out.dtypes) == {"n": "int", "big": "bigint", "part": "double", "flag": "boolean", "word": "string", "none": "string"}
    assert {r[:5] for r in map(tuple, out.collect())} == {(1, 3000000000, 1.5, True, "a, b"), (-2, 4, 2.0, False, "7")}


def test_latest_documents_are_one_per_system(spark):
    body = '{"last_updated":%d,"data":{"stations":[{"name":"%s"}]}}'
    docs = landed(spark, [("station_information", body % (at, name)) for at, name in [(5, "old"), (9, "new"), (7, "late")]]
                  + [("station_information", '{"last_updated":99,"data":{"stations":4}}')])
    found, systems = stations.latest_documents(docs.union(docs))  # every row is there twice
    assert [r.doc_id for r in found.collect()] == [1]
    assert systems.count() == 0


@pytest.fixture
def kafka(spark, monkeypatch):
    """Records the options given to Kafka; a table stands for its topic."""
    seen = []
    topic = spark.range(1).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                  F.current_timestamp().alias("timestamp"), *(F.lit(None).cast("binary").alias(c) for c in ("key", "value")))

    class Reader:
        def format(self, name):
            seen.append(("read", name))
            return self

        def options(self, **options):
            seen.append(options)
            return self

        def load(self):
            return topic

    from_kafka = messages._from_kafka
    monkeypatch.setattr(messages, "_from_kafka", lambda reader, options: from_kafka(Reader(), options))
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: seen.append("written"))
    options = DataFrameWriter.options
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **given: seen.append(given) or options(self, **given))
    return seen


def test_jobs_pass_kafka_options(spark, data_root, kafka):
    target = {"kafka.bootstrap.servers": "broker.example:9092", "topic": "out"}
    out = trips.trip_lines_publish(spark, os.path.join(data_root, "sf0.001"), kafka_options=target)
    assert out.columns == ["key", "value"]
    assert kafka == [target, "written", ("read", "kafka"),
                     {"startingOffsets": "earliest", "kafka.bootstrap.servers": "broker.example:9092", "subscribe": "out"}]
    kafka.clear()
    assert streams.trip_stream(spark, "unused", from_kafka=target).columns == messages.MESSAGE_SCHEMA.names
    assert kafka[1]["subscribe"] == "out"


@pytest.fixture
def odd_spellings(spark, tmp_path):
    """Made-up files with numbers in several spellings and keys that look alike."""
    station = ('{"station_id": 7.50, "name" : 7.0, "Name": "big", "short_name": "\\"name\\": 7.0,", "lat": 45.50, "address": 1e3, '
               '"post_code": -0, "VOID_reason": null, "a b": {"OBJECT": 1}, "station_area": {"type": 1.0}}')
    body = '{"last_updated": 17e8, "data": {"stations": [%s]}}' % station
    at = dt.datetime(2026, 1, 1)
    rows = [(i, feed, feed, "s", at, body) for i, feed in enumerate(["station_information", "station_status"])]
    spark.createDataFrame(rows, "doc_id long, file_path string, feed string, system_code string, fetched_at timestamp, body string").write.parquet(
        str(tmp_path / "feed_docs.parquet"))
    return str(tmp_path)


def test_numbers_read_as_text_keep_their_spelling(spark, odd_spellings):
    row = feeds.station_information_flat(spark, odd_spellings).first()
    assert (row.station_id, row.name, row.address, row.post_code, row.short_name, row.lat, row.station_area) == (
        "7.50", "7.0", "1e3", "-0", '"name": 7.0,', 45.5, '{"type":1.0}')
    assert feeds.station_status_flat(spark, odd_spellings).first().station_id == "7.50"
    exploded = feeds.stations_explode(spark, odd_spellings).first()
    assert exploded.station_id == "7.50" and '"station_id":7.50' in exploded.element
    # A number is no name for a reader that wants text.
    assert feeds.station_fields_lenient(spark, odd_spellings).first().name is None


def test_flattening_keeps_keys_that_look_alike(spark, odd_spellings):
    row = tables.flatten_feed(spark, odd_spellings).first().asDict()
    assert row["station_Name"] == "big" and row["station_name_2"] == 7
    assert "station_VOID_reason" in row and row["station_a b_OBJECT"] == 1
    assert tables.feed_flatten(spark, odd_spellings).count() == 2
