"""Joining trips to the station dimension.

Trips are the large, growing side; the dimension holds one row per station and
is small.  :func:`dimension_side` broadcasts it only after checking its row
count against a bound, so trips are never shuffled while the dimension fits;
beyond the bound the join falls back to a shuffled hash or sort-merge join, in
which adaptive execution splits the hot start station (about a tenth of all
trips) across tasks.

Trips match stations through the station's short name read as an integer
(spaces trimmed, optional sign and digits, 32-bit), never through the station
id.  Unmatched trips and NULL codes drop out; a short name shared by two
stations repeats the trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.text import trimmed_int
from dockline.schemas import STATION_DIM_FIELDS
from dockline.operators.trips import TRIP_COLUMNS

DIMENSION_COLUMNS = [n for n, _ in STATION_DIM_FIELDS]
# About 100 bytes a row: a quarter of a million rows is a broadcast of some 25 MB.
BROADCAST_MAX_ROWS = 250_000


def dimension_side(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                   bound: DataFrame | None = None) -> DataFrame:
    """``dim`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is taken on ``bound`` when given: a table known to have at
    least as many rows as ``dim`` (for instance the lines a dimension was
    parsed from), which is cheaper to count than ``dim`` itself.  Otherwise
    ``dim`` is counted, which is cheap when it is a stored table.
    """
    n = (bound if bound is not None else dim).limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def with_code(dim: DataFrame, source: str = "short_name") -> DataFrame:
    """Add ``code``, the station's short name read as an integer."""
    return dim.withColumn("code", trimmed_int(source))


def enrich_trips(trips: DataFrame, dim: DataFrame, broadcast_checked: bool = True,
                 ) -> DataFrame:
    """Trip fields then the dimension's eight, joined on the numeric short name."""
    side = with_code(dim)
    if broadcast_checked:
        side = dimension_side(side)
    joined = trips.join(side, trips["start_station_code"] == side["code"])
    return joined.select(*[trips[c] for c in TRIP_COLUMNS], *[side[c] for c in DIMENSION_COLUMNS])


def enrich_trips_station_first(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """The same pairs with the station columns first."""
    side = dimension_side(with_code(dim))
    joined = side.join(trips, side["code"] == trips["start_station_code"])
    return joined.select(*[side[c] for c in DIMENSION_COLUMNS], *[trips[c] for c in TRIP_COLUMNS])


ENRICH_TRIPS_SQL = """
SELECT t.*, s.system_id, s.timezone, s.station_id, s.name, s.short_name, s.lat, s.lon,
       s.capacity
FROM trips t
JOIN stations s
  ON t.start_station_code = CASE WHEN trim(s.short_name) RLIKE '\\\\A[+-]?[0-9]+\\\\z'
                                 THEN TRY_CAST(trim(s.short_name) AS INT) END
"""


def enrich_trips_sql(spark, trips: DataFrame, dim: DataFrame) -> DataFrame:
    """The coerced join in SQL over two temporary views."""
    trips.select(*TRIP_COLUMNS).createOrReplaceTempView("trips")
    dimension_side(dim).createOrReplaceTempView("stations")
    return spark.sql(ENRICH_TRIPS_SQL)


def enrich_trips_shared_key(trips: DataFrame, dim: DataFrame, keep: tuple[str, ...] = (),
                            bound: DataFrame | None = None) -> DataFrame:
    """Join on the integer ``start_station_code`` both sides carry; it appears once, first.

    ``keep`` names extra trip columns (such as the message position) to carry;
    ``bound`` is passed to :func:`dimension_side`.
    """
    side = dimension_side(dim, bound=bound)
    joined = trips.join(side, "start_station_code")
    return joined.select(*keep, "start_station_code",
                         *[c for c in TRIP_COLUMNS if c != "start_station_code"],
                         *DIMENSION_COLUMNS)


def enrich_trip_endpoints(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Trips with their start station and, when one matches, their end station.

    Both lookups use the numeric short name against the same size-checked
    dimension side.  A trip whose start matches no station drops out (as in
    the start-only join); an end code matching no station leaves the
    ``end_*`` columns NULL.  Codes are not unique across systems, so a caller
    that wants trips within one system compares the two system ids.
    """
    side = dimension_side(with_code(dim))
    about = ("system_id", "station_id", "name", "lat", "lon")
    start = side.select("code", *[F.col(c).alias(f"start_{c}") for c in about])
    end = side.select(F.col("code").alias("end_code"), *[F.col(c).alias(f"end_{c}") for c in about])
    joined = (trips.join(start, trips["start_station_code"] == start["code"])
                   .join(end, trips["end_station_code"] == end["end_code"], "left"))
    return joined.select(*TRIP_COLUMNS, *[f"start_{c}" for c in about], *[f"end_{c}" for c in about])


def match_audit(trips: DataFrame, dim: DataFrame, ever: DataFrame) -> DataFrame:
    """Start codes that do not match exactly one complete station.

    Enrichment loses trips whose code matches no station without a NULL, and
    multiplies those whose code matches several.  Per code: ``trips``, ``matches``
    in the dimension, how many of them are ``complete``, whether any station in
    ``ever`` (``short_name`` of all files) matched, and when the trips were seen.
    Trips and stations are counted per code before they meet, so a busy code is
    one row in the join.
    """
    codes = trips.groupBy("start_station_code").agg(
        F.count("*").alias("trips"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    nulls = F.array(*(F.col(c).isNull() for c in DIMENSION_COLUMNS))
    now = with_code(dim).groupBy(F.col("code").alias("start_station_code")).agg(
        F.count("*").alias("matches"), F.count_if(~F.array_contains(nulls, True)).alias("complete"))
    known = ever.select(trimmed_int("short_name").alias("start_station_code"), F.lit(True).alias("known")).distinct()
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return codes.join(now, "start_station_code", "left").join(known, "start_station_code", "left").select(
        "start_station_code", "trips", count("matches"), count("complete"),
        F.coalesce("known", F.lit(False)).alias("once_known"), "first_seen", "last_seen").where("complete <> 1")
