"""Tables, staging files and streams: reruns, appends, round trips and restarts."""

from __future__ import annotations

import csv
import glob
import io
import os
import tempfile

from pyspark.sql import functions as F

from comparing import rows_of
from dockline.plans import feeds as FJ
from dockline.plans import tables as T
from dockline.plans import transit as TR
from dockline.plans import trips as P
from dockline.streaming import trips as S


def test_dimension_rebuild_never_repeats_and_append_does(spark, data_dir):
    one = rows_of(FJ.station_dimension_rows(spark, data_dir))
    assert rows_of(T.station_dimension_build(spark, data_dir, runs=2)) == one
    assert rows_of(T.dimension_rebuild(spark, data_dir, runs=2)) == one
    assert rows_of(T.dimension_append(spark, data_dir, runs=2)) == sorted(one * 2, key=repr)


def test_dimension_table_is_gzip_parquet(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="dim-")
    T.station_dimension_build(spark, data_dir, location=folder)
    parts = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    assert parts and all(".gz." in f for f in parts)


def test_staged_dimension_reads_short_names_as_integers(spark, data_dir):
    direct = rows_of(FJ.station_dimension_rows(spark, data_dir))

    def as_int_text(s):
        t = None if s is None else s.strip(" ")
        if t is None or not t.lstrip("+-").isdigit() or t[:1] in "+-" and len(t) == 1:
            return None
        n = int(t)
        return str(n) if -2**31 <= n < 2**31 else None
    expected = sorted((r[:4] + (as_int_text(r[4]),) + r[5:] for r in direct), key=repr)
    assert rows_of(T.station_dimension_staged(spark, data_dir)) == expected


def test_csv_stage_round_trip_and_replace(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="stage-")
    expected = rows_of(T.staged_station_rows(spark, data_dir))
    assert rows_of(T.csv_stage(spark, data_dir, folder=folder, runs=2)) == expected


def test_csv_stage_splits_what_one_task_writes(spark):
    folder = tempfile.mkdtemp(prefix="stage-files-")
    rows = spark.range(2 * T.CSV_FILE_ROWS + 1).coalesce(1)
    T.write_csv_stage(rows, folder)
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 3
    back = T.read_csv_stage(spark, folder, "id BIGINT")
    assert back.distinct().count() == back.count() == 2 * T.CSV_FILE_ROWS + 1


def test_feed_csv_lines_read_back(spark, data_dir):
    rows = {(r[0], r[1]): r for r in rows_of(FJ.station_decode_strict(spark, data_dir))}
    lines = T.feed_csv_lines(spark, data_dir).collect()
    assert len(lines) == len(rows)
    for path, pos, line in lines:
        fields = next(csv.reader(io.StringIO(line)))
        r = rows[(path, pos)]
        assert fields[:4] == list(r[2:6])
        assert float(fields[4]) == r[6] and float(fields[5]) == r[7]
        assert fields[6] == ";".join(r[8])
        assert int(fields[7]) == r[9]
        assert fields[8:] == [str(b).lower() for b in r[10:]]


def test_transit_load_appends(spark, data_dir):
    once = rows_of(TR.transit_trip_enrich(spark, data_dir))
    assert rows_of(TR.transit_trip_load(spark, data_dir)) == once
    assert rows_of(TR.transit_trip_load(spark, data_dir, loads=2)) == sorted(once * 2, key=repr)


def test_stream_restart_adds_only_new_messages(spark, data_dir):
    root = tempfile.mkdtemp(prefix="topic-")
    topic, sink, ckpt = (os.path.join(root, n) for n in ("topic", "sink", "ckpt"))
    msgs = P.trip_messages(spark, data_dir)
    cut = F.col("offset") % 2 == 0
    msgs.where(cut).write.parquet(f"{topic}/first")
    S.drain_parsed_trips(spark, topic, sink, ckpt)
    first = spark.read.parquet(sink).count()
    msgs.where(~cut).write.parquet(f"{topic}/second")
    S.drain_parsed_trips(spark, topic, sink, ckpt)
    S.drain_parsed_trips(spark, topic, sink, ckpt)
    everything = rows_of(P.trip_lines_parse(spark, data_dir))
    assert 0 < first < len(everything)
    assert rows_of(spark.read.parquet(sink)) == everything


def test_streams_equal_batch(spark, data_dir):
    batch = rows_of(P.trip_station_coerced(spark, data_dir))
    assert rows_of(S.trip_stream_enrich(spark, data_dir)) == batch
    assert rows_of(S.trip_stream_skip_empty(spark, data_dir)) == batch
    assert rows_of(S.enriched_csv_append(spark, data_dir, single_file=True)) == batch
    assert rows_of(S.trip_enrichment_json_sink(spark, data_dir)) == batch
    assert rows_of(S.trip_enrichment_stream(spark, data_dir)) == rows_of(
        P.contract_a_conform(spark, data_dir))


def test_enriched_csv_files_are_bounded_unless_one_is_asked_for(spark, data_dir):
    batch = rows_of(P.trip_station_coerced(spark, data_dir))

    def lines_per_file(**options):
        sink = tempfile.mkdtemp(prefix="enriched-csv-")
        assert rows_of(S.enriched_csv_append(spark, data_dir, sink=sink, **options)) == batch
        return [len(list(csv.reader(open(f, encoding="utf-8", newline="")))) - 1
                for f in glob.glob(f"{sink}/batch_id=*/*.csv")]

    few = len(batch) // 3
    split = lines_per_file(rows_per_file=few)
    assert len(split) > 2 and max(split) <= few and sum(split) == len(batch)
    assert lines_per_file(single_file=True, rows_per_file=few) == [len(batch)]


def test_enrichment_stream_restart_publishes_nothing_twice(spark, data_dir):
    root = tempfile.mkdtemp(prefix="enrich-")
    topic, quarantine, ckpt = (os.path.join(root, n) for n in ("topic", "quarantine", "ckpt"))
    first = rows_of(S.trip_enrichment_stream(spark, data_dir, topic=topic, quarantine=quarantine,
                                             checkpoint=ckpt))
    again = rows_of(S.trip_enrichment_stream(spark, data_dir, topic=topic, quarantine=quarantine,
                                             checkpoint=ckpt))
    assert again == first
    assert first == rows_of(P.contract_a_conform(spark, data_dir))


def test_streams_over_many_micro_batches(spark, data_dir):
    root = tempfile.mkdtemp(prefix="batches-")
    topic = os.path.join(root, "topic")
    P.trip_messages(spark, data_dir).repartition(4).write.parquet(topic)
    enriched = rows_of(S.trip_stream_enrich(spark, data_dir, topic_dir=topic, files_per_batch=1))
    assert enriched == rows_of(P.trip_station_coerced(spark, data_dir))
    quarantine = os.path.join(root, "quarantine")
    published = rows_of(S.trip_enrichment_stream(spark, data_dir, topic=os.path.join(root, "out"),
                                                 quarantine=quarantine, topic_dir=topic,
                                                 files_per_batch=1))
    assert published == rows_of(P.contract_a_conform(spark, data_dir))
    batches = [d for d in os.listdir(os.path.join(quarantine, "lines")) if d.startswith("batch_id=")]
    assert len(batches) == 4


def test_service_mode_returns_the_running_query(spark, data_dir):
    from dockline.streaming.runner import drain
    root = tempfile.mkdtemp(prefix="service-")
    sink = os.path.join(root, "sink")
    query = S.trip_stream_skip_empty(spark, data_dir, sink=sink,
                                     checkpoint=os.path.join(root, "ckpt"), keep_running=True)
    assert query.isActive
    drain(query)
    assert not query.isActive
    got = rows_of(spark.read.option("recursiveFileLookup", "true").parquet(sink))
    assert got == rows_of(P.trip_station_coerced(spark, data_dir))


def test_upsert_over_no_documents_is_an_empty_table(spark, data_dir):
    from dockline.streaming import feeds as SF
    root = tempfile.mkdtemp(prefix="empty-")
    spark.read.parquet(os.path.join(data_dir, "feed_docs.parquet")).where("false") \
        .write.parquet(os.path.join(root, "feed_docs.parquet"))
    out = SF.station_current_status(spark, root)
    assert out.count() == 0
    assert out.columns[:2] == ["system_code", "station_id"]
