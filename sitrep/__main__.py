"""Command line: run one job over a folder of input tables.

    python -m sitrep seven_day_summary /data/reports --as-of 2022-12-31 --show 20
    python -m sitrep daily_brief_run /data/reports
    python -m sitrep deaths_table /data/reports --exports /data/exports
    python -m sitrep weekly_summary /data/reports --out /data/out/weekly --format csv

Without ``--out`` the result is shown; with it the result is written as a table.
"""

from __future__ import annotations

import argparse
import inspect

from sitrep import jobs
from sitrep.session import build_session
from sitrep.sources.sinks import write_report


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and "tables_dir" in inspect.signature(fn).parameters
        and inspect.signature(fn).return_annotation == "DataFrame"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sitrep", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--as-of", help="run date (yyyy-MM-dd) for jobs that take one")
    parser.add_argument("--out", help="write the result to this path instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master; by default the one that spark-submit gives")
    parser.add_argument("--exports", help="first fill tables_dir from the CSV exports in this folder")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    if args.exports:
        jobs.import_exports(spark, args.exports, args.tables_dir)
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    if args.out:
        write_report(result, args.out, args.format)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
