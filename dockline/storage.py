"""Written tables in the shared work folder.

Jobs store intermediate results that later steps must size or re-read (the
station dimension before it is broadcast, topics written by a publish step)
as Parquet under :func:`dockline.session.new_run_dir`.  Reading a written
table back cuts the lineage and gives the planner its real size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.session import new_run_dir
from dockline.sources.messages import read_messages


def materialize(spark: SparkSession, df: DataFrame, purpose: str,
                compression: str | None = None) -> DataFrame:
    path = new_run_dir(spark, purpose)
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return spark.read.parquet(path)


def set_aside(rejects: DataFrame, purpose: str, folder: str | None = None) -> None:
    """Write what a job could not use to ``folder``, or to a new one in the work folder."""
    rejects.write.mode("overwrite").parquet(folder or new_run_dir(rejects.sparkSession, purpose))


def accepted(rows: DataFrame, rejects: DataFrame, purpose: str, with_rejects: bool):
    """``rows``, with the rejects set aside; or both, if they are asked for."""
    if with_rejects:
        return rows, rejects
    set_aside(rejects, purpose)
    return rows


def replace_table(spark: SparkSession, df: DataFrame, name: str, path: str,
                  compression: str = "gzip") -> DataFrame:
    """Full refresh: drop the table if it exists, create it over ``path``, load ``df``.

    The table is external (it has a location), so dropping it keeps nothing
    stale: the load overwrites the folder.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (df.write.mode("overwrite").format("parquet").option("compression", compression)
       .option("path", path).saveAsTable(name))
    return spark.table(name)


def publish(df: DataFrame, topic_dir: str, kafka_options: dict[str, str] | None = None) -> None:
    """Write message records (``key``, ``value`` and any extra columns) to a topic.

    With ``kafka_options`` the records go to Kafka; otherwise they are appended
    as Parquet files to ``topic_dir``.
    """
    if kafka_options:
        df.select("key", "value").write.format("kafka").options(**kafka_options).save()
    else:
        df.write.mode("append").parquet(topic_dir)


def published(df: DataFrame, purpose: str, topic_dir: str | None = None,
              kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Publish message records and return what the topic then holds."""
    spark = df.sparkSession
    if kafka_options:
        publish(df, "", kafka_options)
        return read_messages(spark, kafka_options=kafka_options).select("key", "value")
    topic_dir = topic_dir or new_run_dir(spark, purpose)
    publish(df, topic_dir)
    return spark.read.parquet(topic_dir)
