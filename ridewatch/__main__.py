"""Run one query or job from the command line.

    python -m ridewatch --list
    python -m ridewatch daily_city_metrics /data/tables --explain
    python -m ridewatch daily_city_metrics /data/tables --show 20
    python -m ridewatch refresh_alerts_and_metrics /data/tables --cluster
    python -m ridewatch detect_fraud_alerts /data/tables --output /data/out/alerts
    python -m ridewatch backfill_metrics_date_range /data/tables \
        --param date_from=2026-04-01 --param date_to=2026-04-07
    python -m ridewatch latest_day_kpis jdbc:postgresql://db/rides
    python -m ridewatch refresh_database jdbc:postgresql://db/rides --param user=etl
    python -m ridewatch ingest_topic jdbc:postgresql://db/rides \
        --param records=kafka://broker:9092/trips --param checkpoint=/data/ingest --param interval="10 seconds"

The data folder holds the named input tables as Parquet; a JDBC URL reads them from a
database, and streams also take ``kafka://brokers/topic``. ``--output`` writes
the result as Parquet to a folder that must not exist yet; otherwise rows
are shown.
Scheduling (for example a refresh every five minutes) is left to the
platform's scheduler, which runs this command.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ridewatch.plans import batch, live, models, streams


def available() -> dict:
    """Every runnable query and job, by name."""
    found = {}
    for module in (batch, live, models, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] in (["spark", "data_dir"], ["spark", "url"]):
                found[name] = fn
    return found


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def _params(pairs: list[str]) -> dict:
    out = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param expects name=value, got {pair!r}")
        out[name] = _value(value)
    return out


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run one query or job and show, explain or save it."""
    jobs = available()
    parser = argparse.ArgumentParser(prog="python -m ridewatch", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?", choices=sorted(jobs), metavar="query")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--cluster", action="store_true", help="use the large-cluster settings")
    parser.add_argument("--explain", action="store_true",
                        help="print the formatted physical plan of the result instead of its rows")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter, e.g. date_from=2026-04-01 or k=20 (repeatable)")
    args = parser.parse_args(argv)
    if args.list:
        for name, fn in sorted(jobs.items()):
            extra = [p for p in inspect.signature(fn).parameters if p not in ("spark", "data_dir", "url")]
            options = f" [{', '.join(extra)}]" if extra else ""
            summary = " ".join((inspect.getdoc(fn) or "").split("\n\n")[0].split())
            print(f"{name}{options}: {summary}")
        return 0
    if not args.query or not args.data_dir:
        parser.error("a query and a data folder or URL are required")
    from ridewatch.session import build_session
    spark = build_session(f"ridewatch-{args.query}", args.master, cluster=args.cluster)
    result = jobs[args.query](spark, args.data_dir, **_params(args.param))
    if args.explain:
        result.explain("formatted")
    elif args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
