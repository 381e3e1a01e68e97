"""Command line: run the hourly job, or any named job over a folder of stored tables.

    python -m costlens hourly --landing s3a://bucket/inbound --root s3a://bucket/lake \
        --database serving --date 2025-07-31
    python -m costlens job resource_group_totals --data /data/costs --out /reports/groups
    python -m costlens list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from costlens.plans import jobs, queries
from costlens.session import build_session
from costlens.sources import files, landing


def named_jobs() -> dict:
    """Public functions of ``costlens.plans.queries`` that take (spark, data_dir)."""
    out = {}
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != queries.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="costlens", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default="local[*]")
    sub = parser.add_subparsers(dest="command", required=True)

    hourly = sub.add_parser("hourly", help="landing folder -> bronze, silver, gold -> serving tables and views")
    hourly.add_argument("--landing", required=True)
    hourly.add_argument("--root", required=True, help="folder holding bronze, silver, gold and quarantine")
    hourly.add_argument("--database", required=True)
    hourly.add_argument("--date", default=dt.date.today().isoformat(), help="ingest date yyyy-MM-dd")
    hourly.add_argument("--now", default=None, help="clock of the cleanup listing, UTC")

    job = sub.add_parser("job", help="run one named job over a folder of stored tables")
    job.add_argument("name")
    job.add_argument("--data", required=True)
    job.add_argument("--out", default=None, help="write the result as Parquet to this new folder instead of showing it")

    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(named_jobs()):
            print(name)
        return

    spark = build_session(args.master)
    if args.command == "hourly":
        now = args.now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        landed = landing.read_inbound(spark, args.landing)
        objects = files.list_files(spark, args.landing)
        jobs.hourly_batch_run(spark, landed, args.root, args.database, args.date, objects, now).show(truncate=False)
    else:
        result = named_jobs()[args.name](spark, args.data)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
