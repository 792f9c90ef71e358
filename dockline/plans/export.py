"""Batch jobs over the hub system's station export (``station_export`` lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.functions.text import exact_bool, exact_double, exact_int, trimmed_double, trimmed_int
from dockline.operators.reshape import infer_column_types
from dockline.session import table_path
from dockline.schemas import EXPORT_COLUMNS
from dockline.sources import export


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.read_export_lines(spark, table_path(data_dir, "station_export"))


def station_export_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export read by its header, all text, without rows of the wrong field count."""
    lines = export_lines(spark, data_dir)
    return export.read_csv_lines(lines, export.header_columns(lines)).drop("line_no")


def export_dimension(rows: DataFrame) -> DataFrame:
    """Cast the export's station columns into the join-ready dimension."""
    return rows.select(
        "system_id", "timezone",
        trimmed_int("station_short_name").alias("start_station_code"),
        trimmed_int("station_station_id").alias("station_id"),
        F.col("station_name").alias("name"),
        F.col("station_short_name").alias("short_name"),
        trimmed_double("station_lat").alias("lat"),
        trimmed_double("station_lon").alias("lon"),
        trimmed_int("station_capacity").alias("capacity"))


def station_export_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's station columns cast into the join-ready dimension."""
    return export_dimension(station_export_drop_malformed(spark, data_dir))


def station_export_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-blank line (header included) as CSV, fields named by position."""
    rows = export.read_csv_lines(export_lines(spark, data_dir), EXPORT_COLUMNS, header=False,
                                 drop_malformed=False)
    return rows.drop("line_no")


def station_export_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export read by its header with each column's type inferred from the data."""
    lines = export_lines(spark, data_dir)
    rows = export.read_csv_lines(lines, export.header_columns(lines)).drop("line_no")
    return infer_column_types(rows)


def staged_station_delimited_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-delimited text by position with a declared schema and no quoting."""
    parts = export.split_lines(export_lines(spark, data_dir), 9, skip_header=True,
                               empty_as_null=True)
    f = [F.col(f"f{i}") for i in range(9)]
    return parts.select(
        f[0].alias("system_id"), f[1].alias("timezone"),
        exact_int(f[2]).alias("station_short_name"), exact_int(f[3]).alias("station_station_id"),
        f[4].alias("station_name"), exact_double(f[5]).alias("station_lat"),
        exact_double(f[6]).alias("station_lon"), exact_int(f[7]).alias("station_capacity"),
        exact_bool(f[8]).alias("station_has_kiosk"))


def station_lines_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line after the header split on commas into typed station fields."""
    parts = export.split_lines(export_lines(spark, data_dir), 9, skip_header=True,
                               skip_blank=False)
    f = [F.col(f"f{i}") for i in range(9)]
    return parts.select(
        "line_no", f[0].alias("system_id"), f[1].alias("timezone"),
        trimmed_int(f[3]).alias("station_id"), f[4].alias("station_name"),
        f[2].alias("station_short_name"), trimmed_double(f[5]).alias("lat"),
        trimmed_double(f[6]).alias("lon"), trimmed_int(f[7]).alias("capacity"))


# DuckDB statements of what the export jobs return, used to check them.

SPLIT_EXPORT_LINES_SQL = r"""
WITH s AS (SELECT line_no, string_split(line, ',') AS f FROM station_export WHERE line_no <> 1)
SELECT line_no, f[1] AS system_id, f[2] AS timezone,
       CASE WHEN regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(f[4], ' ') AS INTEGER) END AS station_id,
       f[5] AS station_name, f[3] AS station_short_name,
       CASE WHEN regexp_full_match(trim(f[6], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(f[6], ' ') AS DOUBLE) END AS lat,
       CASE WHEN regexp_full_match(trim(f[7], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trim(f[7], ' ') AS DOUBLE) END AS lon,
       CASE WHEN regexp_full_match(trim(f[8], ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(f[8], ' ') AS INTEGER) END AS capacity
FROM s
"""

DELIMITED_EXPORT_SQL = r"""
WITH s AS (
  SELECT line_no, list_transform(string_split(line, ','), lambda x: nullif(x, '')) AS f
  FROM station_export
  WHERE line_no <> 1 AND NOT regexp_full_match(line, '\s*')
)
SELECT f[1] AS system_id, f[2] AS timezone,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS station_short_name,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS station_station_id,
       f[5] AS station_name,
       CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(f[6] AS DOUBLE) END AS station_lat,
       CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(f[7] AS DOUBLE) END AS station_lon,
       CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS station_capacity,
       CASE lower(f[9]) WHEN 'true' THEN true WHEN 'false' THEN false END AS station_has_kiosk
FROM s
"""

# Fields of one CSV line with double-quote quoting, in DuckDB: each field is a
# quoted run (inner quotes doubled) or a run without commas or quotes; ``whole``
# tells whether those fields rebuild the line exactly.
_CSV_FIELD = r'("(?:[^"]|"")*"|[^,"]*),'
_CSV_FIELDS_CTE = r"""
csv AS (
  SELECT line_no, line,
         list_transform(regexp_extract_all(line || ',', '""" + _CSV_FIELD + r"""', 1),
           lambda f: nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"')
                                 ELSE f END, '')) AS f,
         array_to_string(regexp_extract_all(line || ',', '""" + _CSV_FIELD + r"""', 0), '')
           = line || ',' AS whole
  FROM station_export
  WHERE NOT regexp_full_match(line, '\s*')
)
"""
_EXPORT_FIELDS = ", ".join(f"f[{i + 1}] AS {c}" for i, c in enumerate(EXPORT_COLUMNS))

EXPORT_ROWS_SQL = ("WITH " + _CSV_FIELDS_CTE + "SELECT " + _EXPORT_FIELDS
                   + " FROM csv WHERE line_no <> 1 AND whole AND len(f) = "
                   + str(len(EXPORT_COLUMNS)))

HEADERLESS_EXPORT_SQL = ("WITH " + _CSV_FIELDS_CTE + "SELECT " + _EXPORT_FIELDS + " FROM csv")


def _trimmed_int_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END")


def _trimmed_double_sql(c: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({c}, ' '), "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({c}, ' ') AS DOUBLE) END")


EXPORT_DIMENSION_CTES = ("WITH rows AS (" + EXPORT_ROWS_SQL + "), export_dimension AS ("
                         "SELECT system_id, timezone, "
                         + _trimmed_int_sql("station_short_name") + " AS start_station_code, "
                         + _trimmed_int_sql("station_station_id") + " AS station_id, "
                         "station_name AS name, station_short_name AS short_name, "
                         + _trimmed_double_sql("station_lat") + " AS lat, "
                         + _trimmed_double_sql("station_lon") + " AS lon, "
                         + _trimmed_int_sql("station_capacity") + " AS capacity FROM rows)\n")

EXPORT_DIMENSION_SQL = EXPORT_DIMENSION_CTES + "SELECT * FROM export_dimension"
