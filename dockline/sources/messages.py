"""Message topics.

A topic is read as a table of message records with the Kafka record columns
(``topic, partition, offset, timestamp, key, value``).  With the Kafka
connector on the classpath the same functions read a live topic; otherwise a
folder of Parquet files with those columns stands for the topic, and new files
in the folder are new messages for a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.schemas import MESSAGE_SCHEMA

MAX_FILES = 1000


def _from_kafka(reader, options: dict[str, str]):
    options = {"startingOffsets": "earliest", **options}
    if "topic" in options:  # the name that the writer's option has
        options["subscribe"] = options.pop("topic")
    return reader.format("kafka").options(**options).load().select(MESSAGE_SCHEMA.names)


def read_messages(spark: SparkSession, path: str | None = None,
                  kafka_options: dict[str, str] | None = None) -> DataFrame:
    """All messages of a topic: of Kafka, or stored as Parquet (a file or a folder)."""
    if kafka_options:
        return _from_kafka(spark.read, kafka_options)
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int = MAX_FILES,
                        kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic from its earliest offset.

    ``kafka_options`` (``kafka.bootstrap.servers`` and ``topic``) select the
    Kafka source, which bounds a micro-batch by ``maxOffsetsPerTrigger``; otherwise ``path`` is a folder of Parquet message files, sub-folders
    included, or a pattern for one.  A micro-batch takes at most
    ``max_files_per_trigger`` new files, so a backlog is worked off in steps.
    """
    if kafka_options:
        return _from_kafka(spark.readStream, kafka_options)
    return (spark.readStream.schema(MESSAGE_SCHEMA).format("parquet").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).load(path))
