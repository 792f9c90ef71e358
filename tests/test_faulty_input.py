"""Input that jobs must refuse, set aside or read in full.

All lines and documents in this file are made up for the tests.
"""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from comparing import rows_of
from dockline.functions.text import exact_bool
from dockline.operators import contracts, flatten, trips
from dockline.plans import feeds, tables, transit
from dockline.plans import trips as trip_jobs
from dockline.session import work_root
from dockline.sources.export import read_csv_lines
from dockline.sources.feeds import with_document
from dockline.streaming import feeds as feed_streams
from dockline.streaming import trips as trip_streams

GOOD = b"2026-05-01 10:00:00.000,7,2026-05-01 10:09:00.000,8,540,1"


def messages(spark, *values):
    rows = [("bike_trips", 0, i, None, None, bytearray(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """The small tables, each as a folder of two files."""
    root = tmp_path_factory.mktemp("folders")
    for name in ("trip_messages", "enriched_messages", "feed_docs", "station_export", "schema_versions"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(2 if name != "schema_versions" else 1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", [
    feed_streams.station_current_status, feed_streams.station_latest_snapshot, feed_streams.status_stream_flatten,
    trip_streams.trip_stream_lines, trip_streams.trip_stream_enrich, trip_streams.trip_stream_skip_empty,
    trip_streams.enriched_csv_append, trip_streams.trip_enrichment_json_sink, trip_streams.trip_enrichment_stream,
    trip_streams.trip_enrichment_stream_keyed, trip_streams.trip_enrichment_sql_csv_sink, trip_streams.enriched_trip_consume,
], ids=lambda job: job.__name__)
def test_streams_read_a_table_of_several_files(spark, data_root, folders, job):
    one, several = rows_of(job(spark, os.path.join(data_root, "sf0.001"))), rows_of(job(spark, folders))
    assert one and one == several


def test_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(Exception):
        trip_streams.trip_stream_lines(spark, str(tmp_path)).count()


def test_bad_lines_fail_whatever_is_read(spark):
    parsed = trips.parse_trips(messages(spark, GOOD, b"one,field,short"))
    for read in (parsed, parsed.select("duration_sec"), parsed.select("start_date", "end_date")):
        with pytest.raises(Exception, match="invalid trip line"):
            read.collect()
    with pytest.raises(Exception, match="invalid trip line"):
        parsed.count()
    row = spark.createDataFrame([("x", None)], "a string, b int")
    with pytest.raises(Exception, match="NULL in contract field b"):
        contracts.conform(row, [("a", "string"), ("b", "int")]).count()


def test_undecodable_bytes_are_set_aside(spark):
    rows, rejects = trips.parse_trips(messages(spark, GOOD, GOOD.replace(b"2026", b"\xff026", 1)), on_error="quarantine")
    assert [r.offset for r in rows.collect()] == [0]
    assert [r.offset for r in rejects.collect()] == [1]


def test_only_one_whole_value_is_a_document(spark):
    bodies = {'{"a":1}': True, ' {"a":1} \n': True, "": False, "  ": False, '{"a":1}] garbage': False,
              '{"a":1},{"b":2}': False, '{"a":1} x': False, '{"a":': False}
    docs = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.is_json for r in with_document(docs, keep_body=True).collect()} == bodies


def test_quoted_names_keep_their_quotes_and_commas(spark):
    lines = spark.createDataFrame([(2, 'x,"Café ""Le Coin"", nord",z'), (3, 'x,"a ""q""",z')], "line_no long, line string")
    assert [r.b for r in read_csv_lines(lines, ["a", "b", "c"]).orderBy("line_no").collect()] == ['Café "Le Coin", nord', 'a "q"']


def test_elements_of_the_wrong_type(spark):
    body = ('{"data":{"stations":[{"station_id":"s","rental_methods":["KEY",null],'
            '"vehicle_docks_available":[{"count":2,"vehicle_type_ids":["a",5,null]}]}]}}')
    docs = with_document(spark.createDataFrame([("f", "station_status", body)], "file_path string, feed string, body string"))
    assert [r.vehicle_type_id for r in flatten.station_vehicle_docks(docs).collect()] == ["a"]
    assert flatten.station_fields(docs).first().rental_methods is None
    words = spark.createDataFrame([("true",), ("TRUE",), ("false",)], "w string")
    assert [r[0] for r in words.select(exact_bool("w")).collect()] == [True, None, False]


def test_staged_feed_lines_are_csv_files(spark, data_root, tmp_path):
    for _ in range(2):  # a rerun replaces the folders
        rows = rows_of(tables.feed_json_to_csv(spark, f"{data_root}/sf0.001", str(tmp_path)))
    assert [f for f in os.listdir(tmp_path / "station") if f.startswith("part-")][0].endswith(".csv")
    expected = rows_of(tables.feed_csv_lines(spark, f"{data_root}/sf0.001"))
    assert sorted((r for r in rows if r[1] is not None), key=repr) == expected


def test_documents_without_stations_are_rejects(spark, data_root, tmp_path):
    bodies = ['{"data":{"stations":[{}]}}', '{"data":null}', '{"data":{"stations":7}}', '{}']
    docs = with_document(spark.createDataFrame([(b, "station_status", b) for b in bodies], "file_path string, feed string, body string"))
    assert [r.file_path for r in flatten.without_stations(docs).collect()] == bodies[1:]
    feeds.stations_explode(spark, f"{data_root}/sf0.001", str(tmp_path / "rejects"))
    assert spark.read.parquet(str(tmp_path / "rejects")).columns == ["file_path", "feed", "reason"]


def test_trip_parsing_shuffles_nothing(spark, data_root):
    from dockline.plans.trips import trip_lines_parse
    plan = trip_lines_parse(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


@pytest.mark.parametrize("job, purposes", [
    (feeds.system_decode_strict, ["rejected-systems"]), (feeds.station_decode_strict, ["rejected-stations"]),
    (feeds.station_fields_lenient, ["unusable-stations"]), (transit.transit_trip_scan, ["rejected-transit-trips"]),
    (trip_jobs.trip_enrichment_batch, ["invalid-trip-lines", "incomplete-trips"])])
def test_jobs_set_aside_what_they_reject(spark, data_root, job, purposes):
    folder = f"{data_root}/odd"
    before = {p: set(glob.glob(f"{work_root(spark)}/dockline/{p}-*")) for p in purposes}
    job(spark, folder)
    for purpose, rejects in zip(purposes, job(spark, folder, with_rejects=True)[1:]):
        written, = set(glob.glob(f"{work_root(spark)}/dockline/{purpose}-*")) - before[purpose]
        assert rows_of(spark.read.parquet(written)) == rows_of(rejects)
