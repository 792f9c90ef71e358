"""Streaming trip enrichment.

The trip topic is read from its earliest offset; every micro-batch is parsed
with the same column expressions as the batch jobs, joined to a static station
dimension that is read (and size-checked for broadcast) once before the stream
starts, and written out.  Joins against a static side keep the stream
stateless, so no state store grows with the topic.

The registered jobs run bounded (process the backlog, stop) on a fresh
checkpoint and return what their sink holds afterwards; ``bounded=False``
(``keep_running=True`` for the per-batch job) starts the same plan as a
service on its processing-time trigger and returns the running
``StreamingQuery`` instead, for the caller to monitor and stop.

``from_kafka`` and ``to_kafka`` name the servers and the ``topic`` to read and to
publish to; without them, topics are tables and folders of Parquet files.  A batch
that is retried replaces its folder, but Kafka gets its messages again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.functions.text import utf8
from dockline.operators import contracts, enrich, messages, trips
from dockline.plans import trips as trip_jobs
from dockline.plans import export as export_jobs
from dockline.plans.export import station_lines_parse
from dockline.plans.tables import CSV_FILE_ROWS, read_csv_stage, write_csv_stage
from dockline.schemas import CONTRACT_A_FIELDS, CONTRACT_B_FIELDS
from dockline.session import new_run_dir, table_glob, table_path
from dockline.sources.messages import MAX_FILES, read_message_stream, read_messages
from dockline.sources.registry import contract, read_registry
from dockline.storage import materialize, publish
from dockline.streaming.runner import batch_folder, drain, run_batches, run_to_files

ENRICHED_DDL = ", ".join(f"{n} {t}" for n, t in CONTRACT_A_FIELDS)


Kafka = dict[str, str] | None


def trip_stream(spark: SparkSession, data_dir: str, from_kafka: Kafka = None) -> DataFrame:
    """The trip topic: of Kafka, or under ``data_dir`` as one file or a folder of them."""
    return read_message_stream(spark, table_glob(data_dir, "trip_messages"), kafka_options=from_kafka)


def _arrivals(spark, data_dir, topic_dir=None, files_per_batch=None, from_kafka=None) -> DataFrame:
    """The trip topic, or a folder of message files."""
    if topic_dir:
        return read_message_stream(spark, topic_dir, files_per_batch or MAX_FILES)
    return trip_stream(spark, data_dir, from_kafka)


def stream_lines(stream: DataFrame) -> DataFrame:
    """Position and text of each message; keys are dropped."""
    return stream.select("partition", "offset", utf8("value").alias("line"))


def trip_stream_lines(spark: SparkSession, data_dir: str, sink: str | None = None,
                      checkpoint: str | None = None, from_kafka: Kafka = None) -> DataFrame:
    """Subscribe from the earliest offset and keep each message's text."""
    sink = sink or new_run_dir(spark, "trip-lines")
    checkpoint = checkpoint or new_run_dir(spark, "trip-lines-checkpoint")
    run_to_files(stream_lines(trip_stream(spark, data_dir, from_kafka)), sink, checkpoint)
    return spark.read.parquet(sink)


def drain_parsed_trips(spark: SparkSession, topic_dir: str, sink: str, checkpoint: str) -> None:
    """Process the topic's backlog into parsed trip rows and stop.

    Restarting on the same checkpoint adds only messages that arrived since.
    """
    parsed = trips.parse_trips(read_message_stream(spark, topic_dir), on_error="drop")
    run_to_files(parsed, sink, checkpoint)


def _feed_dimension(spark, data_dir) -> DataFrame:
    dim = trip_jobs.stored_dimension(spark, data_dir)
    return enrich.dimension_side(enrich.with_code(dim))


def enrich_stream(stream: DataFrame, dim_side: DataFrame) -> DataFrame:
    """Parsed trips joined to a static, already size-checked dimension."""
    parsed = trips.parse_trips(stream, on_error="drop")
    joined = parsed.join(dim_side, parsed["start_station_code"] == dim_side["code"])
    return joined.select(*[parsed[c] for c in trips.TRIP_COLUMNS],
                         *[dim_side[c] for c in enrich.DIMENSION_COLUMNS])


def trip_stream_enrich(spark: SparkSession, data_dir: str, sink: str | None = None,
                       checkpoint: str | None = None, topic_dir: str | None = None,
                       files_per_batch: int | None = None, from_kafka: Kafka = None) -> DataFrame:
    """Arriving trips joined to the feed-built dimension, appended to a table."""
    sink = sink or new_run_dir(spark, "trip-enrich")
    checkpoint = checkpoint or new_run_dir(spark, "trip-enrich-checkpoint")
    out = enrich_stream(_arrivals(spark, data_dir, topic_dir, files_per_batch, from_kafka),
                        _feed_dimension(spark, data_dir))
    run_to_files(out, sink, checkpoint)
    return spark.read.parquet(sink)


def trip_enrichment_json_sink(spark: SparkSession, data_dir: str, sink: str | None = None,
                              checkpoint: str | None = None, from_kafka: Kafka = None) -> DataFrame:
    """Enriched trips appended as JSON lines files; restartable."""
    sink = sink or new_run_dir(spark, "trip-enrich-json")
    checkpoint = checkpoint or new_run_dir(spark, "trip-enrich-json-checkpoint")
    out = enrich_stream(trip_stream(spark, data_dir, from_kafka), _feed_dimension(spark, data_dir))
    run_to_files(out, sink, checkpoint, fmt="json")
    return spark.read.schema(ENRICHED_DDL).json(sink)


def trip_stream_skip_empty(spark: SparkSession, data_dir: str, sink: str | None = None,
                           checkpoint: str | None = None, interval: str = "10 seconds",
                           keep_running: bool = False, from_kafka: Kafka = None) -> DataFrame:
    """Per-batch enrichment on a fixed processing-time trigger that runs no join and
    writes nothing for an empty batch.

    Unless ``keep_running``, the query processes what has arrived and stops.
    """
    sink = sink or new_run_dir(spark, "trip-skip-empty")
    checkpoint = checkpoint or new_run_dir(spark, "trip-skip-empty-checkpoint")
    dim_side = _feed_dimension(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        enrich_stream(batch, dim_side).write.mode("overwrite").parquet(
            batch_folder(sink, batch_id))

    query = run_batches(trip_stream(spark, data_dir, from_kafka), handle, checkpoint, bounded=False,
                        interval=interval)
    if keep_running:
        return query
    drain(query)
    return _read_batches(spark, sink, "parquet")


def _read_batches(spark, sink, fmt, ddl: str = ENRICHED_DDL, **options) -> DataFrame:
    if fmt == "csv":
        return read_csv_stage(spark, sink, ddl, recursive=True)
    reader = spark.read.schema(ddl).option("recursiveFileLookup", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.format(fmt).load(sink)


def enriched_csv_append(spark: SparkSession, data_dir: str, sink: str | None = None,
                        checkpoint: str | None = None, single_file: bool = False,
                        from_kafka: Kafka = None, rows_per_file: int = CSV_FILE_ROWS) -> DataFrame:
    """Each enriched micro-batch appended as headed CSV, in files of at most ``rows_per_file``
    rows (or one file per batch on request, which one task then writes and reads)."""
    sink = sink or new_run_dir(spark, "trip-enrich-csv")
    checkpoint = checkpoint or new_run_dir(spark, "trip-enrich-csv-checkpoint")
    dim_side = _feed_dimension(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        out = enrich_stream(batch, dim_side)
        if single_file:
            write_csv_stage(out.coalesce(1), batch_folder(sink, batch_id), rows_per_file=0)
        else:
            write_csv_stage(out, batch_folder(sink, batch_id), rows_per_file=rows_per_file)

    run_batches(trip_stream(spark, data_dir, from_kafka), handle, checkpoint)
    return _read_batches(spark, sink, "csv", header="true", quote='"', escape='"',
                         multiLine="true")


# ------------------------------------------------------------- publishing

def _publish_batch(rows: DataFrame, schema_id: int, fields, topic: str, batch_id: int,
                   key=None, to_kafka: Kafka = None) -> None:
    out = messages.encode_messages(rows, schema_id, fields, key=key)
    if to_kafka:
        publish(out, topic, to_kafka)
    else:
        out.write.mode("overwrite").parquet(batch_folder(topic, batch_id))


def published_rows(spark: SparkSession, topic: str, registry, target=CONTRACT_A_FIELDS,
                   from_kafka: Kafka = None) -> DataFrame:
    """Decode what a topic of published trips holds back into ``target`` rows."""
    msgs = (read_messages(spark, kafka_options=from_kafka) if from_kafka
            else _read_batches(spark, topic, "parquet", ddl="key BINARY, value BINARY"))
    return messages.decode_messages(msgs, registry, target, keep=(), on_error="fail")


def trip_enrichment_stream(spark: SparkSession, data_dir: str, topic: str | None = None,
                           quarantine: str | None = None, checkpoint: str | None = None,
                           bounded: bool = True, interval: str = "5 seconds",
                           topic_dir: str | None = None, files_per_batch: int | None = None,
                           from_kafka: Kafka = None, to_kafka: Kafka = None) -> DataFrame:
    """Trips enriched from the station export and published as contract-A Avro.

    Invalid lines and rows with a NULL go to the quarantine folder.  Returns
    the published messages decoded back into rows.
    """
    topic = topic or new_run_dir(spark, "enriched-topic")
    quarantine = quarantine or new_run_dir(spark, "enriched-quarantine")
    checkpoint = checkpoint or new_run_dir(spark, "enriched-checkpoint")
    fields = contract(spark, table_path(data_dir, "schema_versions"), 1)
    dim = materialize(spark, export_jobs.station_export_dimension(spark, data_dir), "export-dim")
    dim_side = enrich.dimension_side(dim, bound=export_jobs.export_lines(spark, data_dir))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed, bad_lines = trips.parse_trips(batch, on_error="quarantine")
        joined = enrich.enrich_trips_shared_key(parsed, dim_side)
        rows, bad_rows = contracts.conform(joined, CONTRACT_A_FIELDS, on_error="reject")
        _publish_batch(rows, 1, fields, topic, batch_id, to_kafka=to_kafka)
        bad_lines.write.mode("overwrite").parquet(batch_folder(f"{quarantine}/lines", batch_id))
        bad_rows.write.mode("overwrite").parquet(batch_folder(f"{quarantine}/rows", batch_id))

    query = run_batches(_arrivals(spark, data_dir, topic_dir, files_per_batch, from_kafka), handle, checkpoint,
                        bounded=bounded, interval=interval, cached=True)
    if not bounded:
        return query
    return published_rows(spark, topic, {1: fields}, from_kafka=to_kafka)


def trip_enrichment_stream_keyed(spark: SparkSession, data_dir: str, topic: str | None = None,
                                 quarantine: str | None = None, checkpoint: str | None = None,
                                 bounded: bool = True, interval: str = "10 seconds",
                                 from_kafka: Kafka = None, to_kafka: Kafka = None) -> DataFrame:
    """Trips enriched from the stored feed dimension, published as contract-B Avro
    keyed by station id.  Returns the published rows in contract-B types."""
    topic = topic or new_run_dir(spark, "enriched-keyed-topic")
    quarantine = quarantine or new_run_dir(spark, "enriched-keyed-quarantine")
    checkpoint = checkpoint or new_run_dir(spark, "enriched-keyed-checkpoint")
    fields = contract(spark, table_path(data_dir, "schema_versions"), 2)
    dim_side = _feed_dimension(spark, data_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        parsed, bad_lines = trips.parse_trips(batch, on_error="quarantine")
        joined = parsed.join(dim_side, parsed["start_station_code"] == dim_side["code"]).select(
            *[parsed[c] for c in trips.TRIP_COLUMNS],
            *[dim_side[c] for c in enrich.DIMENSION_COLUMNS])
        rows, bad_rows = contracts.conform(joined, CONTRACT_B_FIELDS, on_error="reject")
        _publish_batch(rows, 2, fields, topic, batch_id,
                       key=messages.text_key("station_id"), to_kafka=to_kafka)
        bad_lines.write.mode("overwrite").parquet(batch_folder(f"{quarantine}/lines", batch_id))
        bad_rows.write.mode("overwrite").parquet(batch_folder(f"{quarantine}/rows", batch_id))

    query = run_batches(trip_stream(spark, data_dir, from_kafka), handle, checkpoint, bounded=bounded,
                        interval=interval, cached=True)
    if not bounded:
        return query
    return published_rows(spark, topic, {2: fields}, CONTRACT_B_FIELDS, from_kafka=to_kafka)


SQL_JOIN_TRIPS_STATIONS = r"""
SELECT t.start_date, t.start_station_code, t.end_date, t.end_station_code, t.duration_sec,
       t.is_member, s.system_id, s.timezone, s.station_id, s.station_name AS name,
       s.station_short_name AS short_name, s.lat, s.lon, s.capacity
FROM batch_trips t
JOIN export_stations s
  ON t.start_station_code = CASE WHEN trim(s.station_short_name) RLIKE '\\A[+-]?[0-9]+\\z'
                                 THEN TRY_CAST(trim(s.station_short_name) AS INT) END
"""


def trip_enrichment_sql_csv_sink(spark: SparkSession, data_dir: str, folder: str | None = None,
                                 topic: str | None = None, checkpoint: str | None = None,
                                 bounded: bool = True, interval: str = "10 seconds",
                                 from_kafka: Kafka = None, to_kafka: Kafka = None) -> DataFrame:
    """Trips joined in SQL to station lines parsed from the export text; every row is
    appended to a CSV folder and rows without NULLs are published as contract-A Avro."""
    folder = folder or new_run_dir(spark, "enriched-csv")
    topic = topic or new_run_dir(spark, "enriched-sql-topic")
    checkpoint = checkpoint or new_run_dir(spark, "enriched-sql-checkpoint")
    fields = contract(spark, table_path(data_dir, "schema_versions"), 1)
    stations = materialize(spark, station_lines_parse(spark, data_dir), "export-lines")
    enrich.dimension_side(stations).createOrReplaceTempView("export_stations")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        trips.parse_trips(batch, on_error="drop").createOrReplaceTempView("batch_trips")
        joined = batch.sparkSession.sql(SQL_JOIN_TRIPS_STATIONS).persist()
        write_csv_stage(joined, batch_folder(folder, batch_id))
        rows = contracts.conform(joined, CONTRACT_A_FIELDS, on_error="drop")
        _publish_batch(rows, 1, fields, topic, batch_id, to_kafka=to_kafka)
        joined.unpersist()

    query = run_batches(trip_stream(spark, data_dir, from_kafka), handle, checkpoint, bounded=bounded,
                        interval=interval)
    if not bounded:
        return query
    return _read_batches(spark, folder, "csv", header="true", quote='"', escape='"',
                         multiLine="true")


# --------------------------------------------------------------- consuming

def enriched_trip_consume(spark: SparkSession, data_dir: str, sink: str | None = None,
                          rejects: str | None = None, checkpoint: str | None = None,
                          from_kafka: Kafka = None) -> DataFrame:
    """Read the enriched topic from the start and decode each message by its schema id."""
    sink = sink or new_run_dir(spark, "enriched-consume")
    rejects = rejects or new_run_dir(spark, "enriched-consume-rejects")
    checkpoint = checkpoint or new_run_dir(spark, "enriched-consume-checkpoint")
    registry = read_registry(spark, table_path(data_dir, "schema_versions"))
    stream = read_message_stream(spark, table_glob(data_dir, "enriched_messages"), kafka_options=from_kafka)
    keyed = stream.withColumn("key", utf8("key"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        rows, bad = messages.decode_messages(batch, registry, CONTRACT_A_FIELDS,
                                             keep=("partition", "offset", "key"),
                                             on_error="reject")
        rows.write.mode("overwrite").parquet(batch_folder(sink, batch_id))
        bad.write.mode("overwrite").parquet(batch_folder(rejects, batch_id))

    run_batches(keyed, handle, checkpoint, cached=True)
    ddl = "partition INT, offset BIGINT, key STRING, " + ENRICHED_DDL
    return _read_batches(spark, sink, "parquet", ddl=ddl)
