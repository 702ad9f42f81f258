"""Run one job from the command line.

    python -m shoplytics JOB TABLES_DIR [--warehouse PATH] [--until DAY] [--output PATH] [--show N]

``TABLES_DIR`` holds the input tables as ``<name>.parquet``. With ``--output``
the result is written there as Parquet; otherwise its first rows are shown.
Jobs that write tables put them under the folder named by
``spark.checkpoint.dir``, which the session must set. With ``--warehouse`` they keep
them there, and the next run goes on from its tables and cursors.
"""

from __future__ import annotations

import argparse
import inspect

from shoplytics import jobs
from shoplytics.session import build_session


def job_names() -> list[str]:
    """Every job of :mod:`shoplytics.jobs`, by name."""
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shoplytics",
        description="Run one retail analytics job. Jobs: " + ", ".join(job_names()),
    )
    parser.add_argument("job", choices=job_names(), metavar="JOB")
    parser.add_argument("tables_dir")
    parser.add_argument("--warehouse", help="folder whose tables the job keeps between runs")
    parser.add_argument("--until", help="last day to run, such as 2026-01-31")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {name: value for name in ("warehouse", "until") if (value := getattr(args, name))}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")
    spark = build_session(app_name=f"shoplytics-{args.job}")
    result = job(spark, args.tables_dir, **options)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
