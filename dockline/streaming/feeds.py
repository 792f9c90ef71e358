"""Streaming over landed feed documents.

Documents arrive either as landed JSON files (one per fetch, read whole) or as
new Parquet files of the landed-document table.  Each arriving file is read
once; the checkpoint remembers which files were processed, so a restart skips
them.

The "current" tables are streaming aggregations: ``max_by`` over a total order
of (document time, fetch time, document id, position) per station key.  The
state store keeps one row per key, so an older document can never overwrite a
newer value and a station missing from later documents keeps its last row.
Each micro-batch writes the aggregate's complete state as a new version of
the table; readers take the newest finished version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import flatten, stations
from dockline.operators.rows import keep_if
from dockline.schemas import FEED_DOC_SCHEMA
from dockline.session import new_run_dir, table_glob
from dockline.sources.feeds import with_document, with_landed_path
from dockline.sources.messages import MAX_FILES
from dockline.streaming.runner import run_batches, run_to_files

def landed_file_stream(spark: SparkSession, landing_dir: str, feed: str) -> DataFrame:
    """New landed files of one feed, each read whole: ``file_path, feed,
    system_code, body``."""
    root = landing_dir.rstrip("/")
    stream = (spark.readStream.format("text").option("wholetext", "true")
              .load(f"{root}/landing/feed={feed}/system=*/*.json"))
    return with_landed_path(stream.select(F.col("_metadata.file_path").alias("abs_path"),
                                          F.col("value").alias("body")), root)


def document_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New files of the landed-document table, one file or a folder, as rows."""
    return (spark.readStream.schema(FEED_DOC_SCHEMA).format("parquet").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", str(MAX_FILES)).load(table_glob(data_dir, "feed_docs")))


def status_stream_flatten(spark: SparkSession, data_dir: str, sink: str | None = None,
                          checkpoint: str | None = None, landing_dir: str | None = None
                          ) -> DataFrame:
    """Flatten each arriving station status document into station rows.

    Reads landed files when ``landing_dir`` is given, else the document table
    under ``data_dir``.
    """
    sink = sink or new_run_dir(spark, "status-flat")
    checkpoint = checkpoint or new_run_dir(spark, "status-flat-checkpoint")
    if landing_dir:
        docs = landed_file_stream(spark, landing_dir, "station_status")
    else:
        docs = document_table_stream(spark, data_dir).where(F.col("feed") == "station_status")
    rows = flatten.station_status(keep_if(with_document(docs, spelled=True), "usable"))
    run_to_files(rows, sink, checkpoint)
    return spark.read.parquet(sink)


def _upsert_table(spark, current: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Write each batch's complete state as a new version of the table.

    A version counts once it is listed under ``finished``, after its last file
    is written, so readers never see half a table; a retried batch rewrites
    only its own version.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/version={batch_id:012d}")
        (batch.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("version"))
         .write.mode("overwrite").parquet(f"{table_dir}/finished/{batch_id:012d}"))

    run_batches(current, handle, checkpoint, output_mode="complete")
    return read_latest_version(spark, table_dir, current.schema)


def read_latest_version(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """The newest finished version of a table written by a streaming upsert
    (empty, with ``schema``, when no batch has run yet)."""
    latest = (spark.read.schema("version long").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
              .parquet(f"{table_dir}/finished*").agg(F.max("version")).first()[0])
    if latest is None:
        if schema is None:
            raise ValueError(f"no version of the table under {table_dir} has been written")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{table_dir}/version={latest:012d}")


def station_current_status(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """Keep one current status row per station, upserted as status documents arrive."""
    table_dir = table_dir or new_run_dir(spark, "current-status")
    checkpoint = checkpoint or new_run_dir(spark, "current-status-checkpoint")
    docs = document_table_stream(spark, data_dir)
    current = stations.current_station_status(stations.status_rows(docs)).select(
        "system_code", "station_id", *stations.STATUS_VALUES)
    return _upsert_table(spark, current, table_dir, checkpoint)


def station_latest_snapshot(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Keep one current row per station, upserted as information documents arrive."""
    table_dir = table_dir or new_run_dir(spark, "latest-snapshot")
    checkpoint = checkpoint or new_run_dir(spark, "latest-snapshot-checkpoint")
    docs = document_table_stream(spark, data_dir)
    current = stations.latest_station_snapshot(stations.station_snapshot_rows(docs)).select(
        "system_code", "station_id", "name", "short_name", "lat", "lon", "capacity",
        "last_updated")
    return _upsert_table(spark, current, table_dir, checkpoint)
