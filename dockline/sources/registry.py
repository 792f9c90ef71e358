"""The schema registry: Avro record contracts by id.

The registry is a small table (``schema_id, subject, version, schema_json``);
a job reads it on the driver, as a registry client does.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from dockline.functions.avro import AvroField, record_fields


def read_registry(spark: SparkSession, path: str) -> dict[int, list[AvroField]]:
    """The flat record schemas by id.  Messages of any other schema are unknown
    to the decoder, which refuses them one by one."""
    found = {}
    for row in spark.read.parquet(path).select("schema_id", "schema_json").toLocalIterator():
        try:
            found[int(row["schema_id"])] = record_fields(row["schema_json"])
        except ValueError:
            continue
    return found


def contract(spark: SparkSession, path: str, schema_id: int) -> list[AvroField]:
    row = (spark.read.parquet(path).where(F.col("schema_id") == schema_id)
           .select("schema_json").first())
    if row is None:
        raise KeyError(f"schema id {schema_id} is not registered")
    return record_fields(row[0])
