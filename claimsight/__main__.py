"""Command line: run one job over a folder of source tables and show or save its result.

    python -m claimsight list
    python -m claimsight run fraud_signals --tables /data/claims [--master local[8]] [--out PATH]

    python -m claimsight ingest --source FILES --target BRONZE
    python -m claimsight stream --source TOPIC --target BRONZE --checkpoint FOLDER [--once]
    python -m claimsight daily --source FILES --namespace NAME --location FOLDER

``ingest`` appends JSON-lines claim files to a Bronze table, ``stream`` follows a topic stored as message files, and
``daily`` adds a day's files to the standing tables; it fails if a check does. ``run`` prints the first rows (``--show N``) or, with ``--out``, writes the whole result as Parquet
to a new folder. Any job of ``claimsight.plans`` that takes (spark, tables_dir) can be named.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from claimsight.operators.quality import all_passed
from claimsight.operators.standing import StandingTables
from claimsight.plans import analytics, history, ingest, lakehouse, modeling, pipeline, review
from claimsight.session import build_session, ensure_utc
from claimsight.sources.jsonl import read_claims
from claimsight.streaming.ingest import read_message_stream, stream_to_bronze

MODULES = [lakehouse, analytics, ingest, history, pipeline, modeling, review]


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def load(args: argparse.Namespace) -> int:
    """Run one of the commands that bring claims from a source into tables."""
    existing = SparkSession.getActiveSession()
    spark = ensure_utc(build_session(app_name=f"claimsight-{args.command}", master=args.master))
    passed = True
    if args.command == "ingest":
        print(f"{ingest.batch_ingest(spark, args.source, args.target)} rows ingested")
    elif args.command == "stream":
        stream = read_message_stream(spark, path=args.source)
        stream_to_bronze(stream, args.target, args.checkpoint, available_now=args.once).awaitTermination()
    else:
        report = StandingTables(spark, args.namespace, args.location).refresh(read_claims(spark, args.source))
        report.show(truncate=False)
        passed = all_passed(report)
    if existing is None:
        spark.stop()
    return 0 if passed else 1


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimsight", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    run.add_argument("--show", type=int, default=20, help="rows to print")
    run.add_argument("--out", default=None, help="write the result as Parquet to this new folder")
    places = {"ingest": ["source", "target"], "stream": ["source", "target", "checkpoint"], "daily": ["source", "namespace", "location"]}
    for name, needed in places.items():
        command = sub.add_parser(name)
        for option in needed:
            command.add_argument(f"--{option}", required=True)
        command.add_argument("--master", default=None)
    sub.choices["stream"].add_argument("--once", action="store_true", help="take what the topic holds now, then stop")
    args = parser.parse_args(argv)
    if args.command in places:
        return load(args)
    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; try 'python -m claimsight list'", file=sys.stderr)
        return 2
    existing = SparkSession.getActiveSession()
    spark = build_session(app_name=f"claimsight-{args.job}", master=args.master)
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
