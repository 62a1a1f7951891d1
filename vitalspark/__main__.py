"""Run one named job and write its result.

    python -m vitalspark JOB TABLES_DIR OUTPUT [--format parquet|json|csv] [--master URL]
    python -m vitalspark --list

Under spark-submit the master comes from spark-submit; ``--master`` is for
local runs. The output path must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from vitalspark.plans import jobs, upkeep


def available_jobs() -> dict:
    return {
        name: fn
        for module in (jobs, upkeep)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m vitalspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("JOB, TABLES_DIR and OUTPUT are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")
    from vitalspark.session import build_session

    spark = build_session(args.master, shuffle_partitions=None, app_name=f"vitalspark-{args.job}")
    df = found[args.job](spark, args.tables_dir)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
