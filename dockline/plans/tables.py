"""Staging files and tables: the batch dimension loads and feed conversions.

The station dimension is stored as a gzip-compressed Parquet table.  Two load
styles exist side by side:

* a full refresh (drop, create, load) that never repeats rows, and
* an append by column position that repeats rows on every run.

The staged build goes through headed CSV staging folders and declared tables,
then a SQL pairing of stations and systems, as a warehouse load would.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.operators import decode, flatten, reshape, stations
from dockline.plans.feeds import DIMENSION_CTES, PATH_BODY, feed_docs, station_dimension_rows
from dockline.operators.rows import keep_if
from dockline.schemas import STATION_DIM_DDL, STATION_DIM_FIELDS
from dockline.session import new_run_dir, work_root
from dockline.sources.feeds import with_document
from dockline.storage import replace_table

# Text may hold line breaks, so Spark cannot split a CSV file: one task reads all of it.
# Enriched trips have about 150 bytes a row, which makes files of some 40 MB.
CSV_FILE_ROWS = 250_000


def write_csv_stage(df: DataFrame, folder: str, header: bool = True,
                    rows_per_file: int = CSV_FILE_ROWS) -> None:
    """Replace a staging folder's files with ``df`` as CSV.

    NULL is written as an empty field and empty text as ``""``, so both survive
    a read with ``nullValue`` unset; text with commas, quotes or line breaks is
    quoted, and spaces are kept.  A task begins a new file after
    ``rows_per_file`` rows (0: never).
    """
    (df.write.mode("overwrite").options(**reshape.CSV_WRITE_OPTIONS)
       .option("header", str(header).lower()).option("maxRecordsPerFile", rows_per_file).csv(folder))


EMPTY_MARK = "\u0001"


def read_csv_stage(spark: SparkSession, folder: str, ddl: str, header: bool = True,
                   recursive: bool = False) -> DataFrame:
    """Read a staging folder back: an empty field is NULL, a quoted empty field ``""``."""
    df = (spark.read.schema(ddl).option("header", str(header).lower())
          .option("recursiveFileLookup", str(recursive).lower())
          .option("quote", '"').option("escape", '"').option("multiLine", "true")
          .option("emptyValue", EMPTY_MARK).csv(folder))
    return df.select(*[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                       if t == "string" else F.col(c) for c, t in df.dtypes])


def staged_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient station rows with rental methods spread over two columns."""
    rows = flatten.station_fields(
        keep_if(with_document(feed_docs(spark, data_dir, ["station_information"], PATH_BODY)),
                "usable"))
    return flatten.spread_array(rows, "rental_methods", 2)


CSV_STAGE_DDL = ("file_path STRING, position INT, station_id INT, external_id STRING, "
                 "name STRING, short_name STRING, lat DOUBLE, lon DOUBLE, "
                 "rental_methods0 STRING, rental_methods1 STRING, capacity INT, "
                 "has_kiosk BOOLEAN")


def csv_stage(spark: SparkSession, data_dir: str, folder: str | None = None,
              runs: int = 1) -> DataFrame:
    """Write the flattened station rows to a headed CSV staging folder and read it back.

    Each run replaces the folder's files.
    """
    folder = folder or new_run_dir(spark, "csv-stage")
    for _ in range(runs):
        write_csv_stage(staged_station_rows(spark, data_dir), folder)
    return read_csv_stage(spark, folder, CSV_STAGE_DDL)


def station_dimension_build(spark: SparkSession, data_dir: str, table: str = "station_dimension",
                            location: str | None = None, runs: int = 1) -> DataFrame:
    """Build the dimension from the landed feeds and store it, replacing the table."""
    location = location or new_run_dir(spark, "station-dimension")
    out = None
    for _ in range(runs):
        out = replace_table(spark, station_dimension_rows(spark, data_dir), table, location)
    return out


def dimension_rebuild(spark: SparkSession, data_dir: str, database: str = "bikeshare",
                      table: str = "station_dimension", location: str | None = None,
                      runs: int = 2) -> DataFrame:
    """Full refresh, run twice: create the database, drop, create gzip, load."""
    location = location or new_run_dir(spark, "dimension-rebuild")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} "
              f"LOCATION '{work_root(spark)}/warehouse/{database}.db'")
    name = f"{database}.{table}"
    for _ in range(runs):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({STATION_DIM_DDL}) USING parquet "
                  f"OPTIONS (compression 'gzip') LOCATION '{location}'")
        station_dimension_rows(spark, data_dir).write.insertInto(name, overwrite=True)
    return spark.table(name)


def insert_by_position(df: DataFrame, table: str, ddl_fields: list[tuple[str, str]]) -> None:
    """Append ``df`` to ``table`` by column position, casting each to its column type."""
    cols = [F.col(f"`{c}`").cast(t) for c, (_, t) in zip(df.columns, ddl_fields)]
    df.select(*cols).write.insertInto(table)


def dimension_append(spark: SparkSession, data_dir: str, table: str = "station_dimension_log",
                     location: str | None = None, runs: int = 2) -> DataFrame:
    """Append the dimension to an existing table by position, twice."""
    location = location or new_run_dir(spark, "dimension-append")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({STATION_DIM_DDL}) USING parquet "
              f"OPTIONS (compression 'gzip') LOCATION '{location}'")
    rows = station_dimension_rows(spark, data_dir)
    for _ in range(runs):
        insert_by_position(rows, table, STATION_DIM_FIELDS)
    return spark.table(table)


STAGED_STATION_DDL = ("system_code STRING, station_id INT, external_id STRING, name STRING, "
                      "short_name INT, lat DOUBLE, lon DOUBLE, rental_methods0 STRING, "
                      "rental_methods1 STRING, capacity INT")
STAGED_SYSTEM_DDL = "system_code STRING, system_id STRING, timezone STRING"

STAGED_DIMENSION_SQL = """
INSERT INTO {target}
SELECT y.system_id, y.timezone, s.station_id, s.name, CAST(s.short_name AS STRING),
       s.lat, s.lon, s.capacity
FROM {stations} s
INNER JOIN {systems} y ON s.system_code = y.system_code
"""


def station_dimension_staged(spark: SparkSession, data_dir: str, prefix: str = "staged",
                             root: str | None = None) -> DataFrame:
    """Dimension built through CSV staging folders, declared tables and a SQL insert."""
    root = root or new_run_dir(spark, "dimension-staged")
    docs = feed_docs(spark, data_dir, ["system_information", "station_information"])
    station_docs, system_docs = stations.latest_documents(docs)
    J = flatten.J
    elems = station_docs.select(
        "system_code", F.explode(J.variant_array("doc", "$.data.stations")).alias("e"))
    methods = J.string_array("e", "$.rental_methods")
    short = F.trim(J.json_string("e", "$.short_name"))
    st = elems.select(
        "system_code", J.loose_int("e", "$.station_id").alias("station_id"),
        J.json_string("e", "$.external_id").alias("external_id"),
        J.json_string("e", "$.name").alias("name"),
        F.when(short.rlike(J.INT_TEXT), short.try_cast("int")).alias("short_name"),
        J.json_number("e", "$.lat").alias("lat"), J.json_number("e", "$.lon").alias("lon"),
        F.get(methods, 0).alias("rental_methods0"), F.get(methods, 1).alias("rental_methods1"),
        J.loose_int("e", "$.capacity").alias("capacity"))
    sy = stations.dimension_systems(system_docs)
    write_csv_stage(st, f"{root}/stations")
    write_csv_stage(sy, f"{root}/systems")
    st_table, sy_table, target = f"{prefix}_stations", f"{prefix}_systems", f"{prefix}_dimension"
    for name, folder, ddl in ((st_table, "stations", STAGED_STATION_DDL),
                              (sy_table, "systems", STAGED_SYSTEM_DDL)):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING csv OPTIONS (header 'true', "
                  f"quote '\"', escape '\"', multiLine 'true') LOCATION '{root}/{folder}'")
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"CREATE TABLE {target} ({STATION_DIM_DDL}) USING parquet "
              f"OPTIONS (compression 'gzip') LOCATION '{root}/dimension'")
    spark.sql(STAGED_DIMENSION_SQL.format(target=target, stations=st_table, systems=sy_table))
    return spark.table(target)


def feed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly decoded stations rendered as CSV lines in field order."""
    rows, _ = decode.decode_stations_strict(
        with_document(feed_docs(spark, data_dir, ["station_information"], PATH_BODY)))
    fields = ["station_id", "external_id", "name", "short_name", "lat", "lon", "rental_methods",
              "capacity", "electric_bike_surcharge_waiver", "is_charging",
              "eightd_has_key_dispenser", "has_kiosk"]
    return rows.select("file_path", "position", reshape.csv_line(rows, fields).alias("line"))


SYSTEM_LINE_FIELDS = decode.SYSTEM_REQUIRED


def feed_json_to_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Strictly decode system and station documents into two CSV staging folders.

    Rejected documents are written with their path and reason beside them.
    Returns the staged lines: ``file_path, position, line``.
    """
    root = root or new_run_dir(spark, "feed-csv")
    docs = with_document(feed_docs(spark, data_dir, ["system_information",
                                                      "station_information"], PATH_BODY))
    sys_rows, sys_rej = decode.decode_system_strict(docs.where(F.col("feed") == "system_information"))
    st_rows, st_rej = decode.decode_stations_strict(docs.where(F.col("feed") == "station_information"))
    sys_lines = sys_rows.select("file_path", F.lit(None).cast("int").alias("position"),
                                reshape.csv_line(sys_rows, SYSTEM_LINE_FIELDS).alias("line"))
    fields = ["station_id", "external_id", "name", "short_name", "lat", "lon", "rental_methods",
              "capacity", "electric_bike_surcharge_waiver", "is_charging",
              "eightd_has_key_dispenser", "has_kiosk"]
    st_lines = st_rows.select("file_path", "position",
                              reshape.csv_line(st_rows, fields).alias("line"))
    write_csv_stage(sys_lines, f"{root}/system")
    write_csv_stage(st_lines, f"{root}/station")
    sys_rej.unionByName(st_rej).write.mode("overwrite").parquet(f"{root}/rejected")
    ddl = "file_path STRING, position INT, line STRING"
    return read_csv_stage(spark, f"{root}/system", ddl).unionByName(read_csv_stage(spark, f"{root}/station", ddl))


FLATTEN_TARGETS = {
    # feed: (path of the repeated element, or of the single object, and its column prefix)
    "station_information": ("$.data.stations", "station"),
    "station_status": ("$.data.stations", "status"),
    "system_alerts": ("$.data.alerts", "alert"),
    "gbfs": ("$.data", "discovery"),
    "system_information": ("$.data", "system"),
}


def flatten_feed(spark: SparkSession, data_dir: str, feed: str = "station_information",
                 explode: list[str] | None = None) -> DataFrame:
    """A feed flattened with no declared schema.

    The element schema is inferred from the documents (``schema_of_variant_agg``,
    one aggregation pass), then every leaf becomes a column named by its path,
    in path order, with the envelope fields on each row.  Arrays named in
    ``explode`` (by flattened name) give one row per element; other arrays
    stay as JSON text.
    """
    path, prefix = FLATTEN_TARGETS[feed]
    docs = keep_if(with_document(feed_docs(spark, data_dir, [feed], PATH_BODY)), "usable")
    if path == "$.data":
        rows = docs.select("file_path", "doc", flatten.J.field("doc", path).alias("e"))
        rows = rows.where(F.col("e").isNotNull())
    else:
        rows = docs.select("file_path", "doc",
                           F.explode(flatten.J.variant_array("doc", path)).alias("e"))
    schema = rows.agg(F.schema_of_variant_agg("e")).first()[0]
    if not schema or not schema.startswith("OBJECT<"):
        schema = "OBJECT<id: STRING>"
    typed = rows.select(
        "file_path",
        flatten.J.text("doc", "$.last_updated").alias("last_updated"),
        flatten.J.json_int("doc", "$.ttl").alias("ttl"),
        F.try_variant_get("e", "$", reshape.variant_schema(schema)).alias(prefix))
    return reshape.flatten_schema(typed, explode=explode)


def feed_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """All five feeds flattened with no declared schema.

    One row per station and rental method, station status, alert, discovery
    document and system document.  Columns are named by their path after a word
    for the feed; a row has NULL in those of the other feeds.
    """
    flat = [flatten_feed(spark, data_dir, feed, ["station_rental_methods"]).withColumn("feed", F.lit(feed))
            for feed in FLATTEN_TARGETS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), flat)


# DuckDB statement of the staged dimension: short names read as integers.
INTEGER_SHORT_NAME_DIMENSION_SQL = "WITH " + DIMENSION_CTES + r"""
SELECT system_id, timezone, station_id, name,
       CAST(CASE WHEN regexp_full_match(trim(short_name, ' '), '[+-]?[0-9]+')
                 THEN TRY_CAST(trim(short_name, ' ') AS INTEGER) END AS VARCHAR) AS short_name,
       lat, lon, capacity
FROM dimension
"""
