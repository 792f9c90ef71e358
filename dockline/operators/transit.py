"""Transit timetable trips, routes and calendar dates.

The trips file grows with the timetable; routes and calendar dates are small
lookup tables, joined through :func:`dockline.operators.enrich.dimension_side`
so they are broadcast only after their size is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.text import empty_to_null, exact_int
from dockline.operators.enrich import dimension_side
from dockline.operators.rows import keep_if, require
from dockline.schemas import TRANSIT_TRIP_FIELDS

REQUIRED = ("trip_id", "wheelchair_accessible")


def type_transit_trips(raw: DataFrame, on_error: str = "reject"):
    """Apply the declared schema: empty text is NULL, integers must be exact.

    Rows with a NULL ``trip_id`` or ``wheelchair_accessible`` after typing are
    refused: ``reject`` returns ``(rows, rejects)``, ``drop`` only rows and
    ``fail`` stops the job.
    """
    cols = []
    for name, t in TRANSIT_TRIP_FIELDS:
        c = empty_to_null(F.col(name))
        cols.append((exact_int(c) if t == "int" else c).alias(name))
    typed = raw.select(*cols)
    missing = F.coalesce(*[F.when(F.col(n).isNull(), F.lit(n)) for n in REQUIRED])
    typed = typed.withColumn("_missing", missing)
    names = [n for n, _ in TRANSIT_TRIP_FIELDS]
    if on_error == "fail":
        return require(typed, F.col("_missing").isNull(), F.concat(F.lit("missing required "), F.col("_missing")), names)
    rows = keep_if(typed, F.col("_missing").isNull(), names)
    if on_error == "drop":
        return rows
    rejects = typed.where(F.col("_missing").isNotNull()).select(
        *names, F.concat(F.lit("missing:"), F.col("_missing")).alias("reason"))
    return rows, rejects


def wheelchair_flag(c) -> F.Column:
    """1 when the text is an integer equal to 1, else 0 (NULL included)."""
    return F.coalesce((exact_int(c) == 1).cast("int"), F.lit(0))


def normalize_wheelchair(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id", wheelchair_flag(F.col("wheelchair_accessible"))
                        .alias("wheelchair_accessible"))


def enrich_transit_trips(trips: DataFrame, routes: DataFrame, dates: DataFrame) -> DataFrame:
    """Trips joined to their route and to every calendar date of their service."""
    r = dimension_side(routes.select("route_id", "route_long_name", "route_color"))
    d = dimension_side(dates.select("service_id", "date", "exception_type"))
    # Empty ids match nothing, even a route or service listed with an empty id.
    trips = trips.where((F.col("route_id") != "") & (F.col("service_id") != ""))
    joined = trips.join(r, "route_id").join(d, "service_id")
    return joined.select("trip_id", "service_id", "route_id", "trip_headsign", "date",
                         "exception_type", "route_long_name", "route_color",
                         wheelchair_flag(F.col("wheelchair_accessible"))
                         .alias("wheelchair_accessible"))
