"""A lasting table of rides, kept up from the trip topic.

The topic repeats itself: restarts publish lines again, and trips arrive days
late.  Each batch is therefore merged: it is reduced to its distinct rides, and
only those that the table lacks are appended, each to the partition of its day.
The lookup reads just the days that occur in the batch.

A table's folder holds ``rides``, partitioned by ``day``; ``earlier``, times of
stored rides whose copy with a lower timestamp came later, so that no stored file
is ever rewritten; and ``rejects``, the invalid lines of each batch.  Merging a
batch twice changes nothing, which makes retries after a failure safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import trips
from dockline.operators.trips import TRIP_COLUMNS
from dockline.session import new_run_dir, table_glob
from dockline.sources.messages import MAX_FILES, read_message_stream
from dockline.storage import materialize
from dockline.streaming.runner import batch_folder, run_batches

RIDES_DDL = ("start_date string, start_station_code int, end_date string, end_station_code int, "
             "duration_sec int, is_member int, first_seen timestamp, day date")
#: Days that a lookup names one by one; a batch with more reads the whole table.
MOST_DAYS = 2000


def _stored(spark: SparkSession, table_dir: str, part: str) -> DataFrame:
    return spark.read.schema(RIDES_DDL).parquet(f"{table_dir}/{part}")


def _append(rides: DataFrame, table_dir: str, part: str) -> None:
    # Rebalanced, a usual day is one file and a busy one is split.
    (rides.select(*TRIP_COLUMNS, "first_seen", "day").hint("rebalance", "day")
     .write.mode("append").partitionBy("day").parquet(f"{table_dir}/{part}"))


def merge_rides(messages: DataFrame, table_dir: str) -> None:
    """Add the rides of ``messages`` that the table does not hold yet."""
    spark = messages.sparkSession
    rides = materialize(spark, trips.distinct_rides(messages), "arrived-rides")
    days = [r.day for r in rides.select("day").distinct().limit(MOST_DAYS + 1).collect()]
    stored = _stored(spark, table_dir, "rides")
    if len(days) <= MOST_DAYS:
        stored = stored.where(F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False)))
    found = rides.join(stored.select(*TRIP_COLUMNS, F.col("first_seen").alias("stored")), TRIP_COLUMNS, "left")
    _append(found.where("first_seen < stored"), table_dir, "earlier")
    _append(found.where("stored IS NULL"), table_dir, "rides")


def read_rides(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every ride once: the trip fields, ``day`` and ``first_seen``."""
    earlier = _stored(spark, table_dir, "earlier").groupBy(*TRIP_COLUMNS).agg(F.min("first_seen").alias("earlier"))
    return _stored(spark, table_dir, "rides").join(earlier, TRIP_COLUMNS, "left").select(
        *TRIP_COLUMNS, "day", F.least("first_seen", "earlier").alias("first_seen"))


def trip_history_store(spark: SparkSession, data_dir: str, table_dir: str | None = None, checkpoint: str | None = None,
                       topic_dir: str | None = None, files_per_batch: int = MAX_FILES,
                       from_kafka: dict[str, str] | None = None) -> DataFrame:
    """Merge what has arrived in the trip topic into a table of rides, and return it.

    A restart on the same ``table_dir`` and ``checkpoint`` skips the messages
    that were processed; one on a new checkpoint reads them again and adds none.
    """
    table_dir = table_dir or new_run_dir(spark, "trip-history")
    checkpoint = checkpoint or new_run_dir(spark, "trip-history-checkpoint")
    for part in ("rides", "earlier"):
        _append(spark.createDataFrame([], RIDES_DDL), table_dir, part)

    def handle(batch: DataFrame, batch_id: int) -> None:
        trips.quarantine_trips(batch).write.mode("overwrite").parquet(batch_folder(f"{table_dir}/rejects", batch_id))
        merge_rides(batch, table_dir)

    arrivals = read_message_stream(spark, topic_dir or table_glob(data_dir, "trip_messages"), files_per_batch, from_kafka)
    run_batches(arrivals, handle, checkpoint)
    return read_rides(spark, table_dir)
