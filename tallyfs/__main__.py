"""Run one job from the command line and store its result as Parquet.

    python -m tallyfs <job> <tables_dir> <output_dir>
    spark-submit --py-files tallyfs.zip tallyfs/__main__.py <job> <tables_dir> <output_dir>

``job`` is any job of ``tallyfs.plans`` that takes (spark, tables_dir), such
as ``traffic_route_totals`` or ``directory_usage``; ``python -m tallyfs
--list`` prints them. The session comes from the environment (spark-submit
settings or a local master), with this library's defaults added.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallyfs.plans import archives, blobs, copies, daily_usage, lookup, models, packed, storage, traffic, upserts

MODULES = (traffic, packed, storage, copies, blobs, archives, daily_usage, lookup, upserts, models)
# readers of input tables, not jobs
TABLE_READERS = {"flows", "entries", "roots", "requests", "blobs", "archives", "archived_lines"}


def jobs() -> dict:
    """Every public plan function whose first parameters are (spark, tables_dir)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in TABLE_READERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="tallyfs", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="print the available jobs")
    parser.add_argument("--master", default=None, help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name}: {doc}")
        return 0
    if args.job not in registry or not (args.tables_dir and args.output_dir):
        parser.error("give a job from --list, the tables folder and an output folder")
    from tallyfs.session import build_session
    spark = build_session(args.master, app_name=f"tallyfs-{args.job}")
    registry[args.job](spark, args.tables_dir).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
