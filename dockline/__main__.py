"""Run one job from the command line and write its result.

    spark-submit --py-files dockline.zip dockline/__main__.py JOB --data DIR --out PATH
    python -m dockline --list

``JOB`` is the name of a batch or streaming job; ``DIR`` holds the input
tables as ``<name>.parquet``.  The result is written to ``PATH`` (overwrite).
"""

from __future__ import annotations

import argparse
import sys

from dockline.plans import export, feeds, tables, transit, trips
from dockline.session import build_session
from dockline.streaming import feeds as feed_streams
from dockline.streaming import trips as trip_streams

MODULES = (feeds, trips, export, tables, transit, trip_streams, feed_streams)
SKIP = {"feed_docs", "trip_messages", "export_lines", "stored_dimension", "export_dimension",
        "declare_feed_tables", "feed_document_scan", "feed_external_tables",
        "drain_parsed_trips", "trip_stream", "stream_lines",
        "enrich_stream", "published_rows", "landed_file_stream", "document_table_stream",
        "write_csv_stage", "read_csv_stage", "staged_station_rows", "insert_by_position"}


def jobs() -> dict:
    """Job name -> function of (spark, data_dir)."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_") and name not in SKIP
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                out.setdefault(name, fn)
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dockline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder holding the input tables")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data or not args.out:
        parser.error("give a known job, --data and --out")
    spark = build_session(app_name=f"dockline-{args.job}")
    result = available[args.job](spark, args.data)
    result.write.mode("overwrite").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
