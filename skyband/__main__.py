"""Command line: run one analysis, report or the delivery stream.

    python -m skyband query band_aircraft_monthly /data/airports /out/band_aircraft_monthly
    python -m skyband query banded_airport_years /data/airports /out/banded --list-name default
    python -m skyband report presence_report /data/airports /out/presence
    python -m skyband stream /landing /state/traffic
    python -m skyband query constant_use /data/airports /out/use --monthly-fact /state/traffic/fact

A query writes its result as Parquet to the output folder; a report writes
its main table and side tables under the output folder; the stream merges
every delivery available in the landing folder into the store and stops.
"""

from __future__ import annotations

import argparse
import inspect

from skyband.plans import queries, reports
from skyband.plans.pipeline import use_monthly_fact
from skyband.session import build_session
from skyband.streaming.deliveries import run_deliveries


def _kwargs(fn, args) -> dict:
    params = inspect.signature(fn).parameters
    out = {}
    if args.list_name is not None and "list_name" in params:
        out["list_name"] = args.list_name
    if args.limits and "limits" in params:
        out["limits"] = tuple(float(x) for x in args.limits.split(","))
    if args.n is not None and "n" in params:
        out["n"] = args.n
    if args.years and "years" in params:
        out["years"] = [int(y) for y in args.years.split(",")]
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="skyband")
    parser.add_argument("--master", default=None, help="Spark master; default: the session's own")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("query", "report"):
        p = sub.add_parser(name)
        p.add_argument("name")
        p.add_argument("data_dir")
        p.add_argument("output")
        p.add_argument("--list-name", dest="list_name", default=None)
        p.add_argument("--limits", default=None, help="comma-separated band limits")
        p.add_argument("--n", type=int, default=None)
        p.add_argument("--monthly-fact", default=None, help="stored monthly fact to read instead of the raw reports")
        p.add_argument("--years", default=None, help="comma-separated years")
    s = sub.add_parser("stream")
    s.add_argument("landing")
    s.add_argument("state")
    s.add_argument("--max-files", dest="max_files", type=int, default=None)
    args = parser.parse_args(argv)

    spark = build_session(args.master or "local[*]")
    if getattr(args, "monthly_fact", None):
        use_monthly_fact(spark, args.data_dir, args.monthly_fact)
    if args.command == "query":
        fn = getattr(queries, args.name)
        fn(spark, args.data_dir, **_kwargs(fn, args)).write.mode("overwrite").parquet(args.output)
    elif args.command == "report":
        fn = getattr(reports, args.name)
        fn(spark, args.data_dir, args.output, **_kwargs(fn, args))
    else:
        run_deliveries(spark, args.landing, args.state, args.max_files)


if __name__ == "__main__":
    main()
