"""Run one named job from the command line and print its result.

    python -m zonecast <job> <data_dir> [--rows N] [--master URL] [--out PATH]

<job> is the name of a job function in zonecast.plans (for example
band_coverage, match_summary, compare_models); <data_dir> holds the Parquet
tables. With --out the result is written as Parquet instead of printed.
"""

from __future__ import annotations

import argparse

from zonecast.plans import certainty, effects, explore, ingest, profile, ridge, scoring, standings, trees, updates
from zonecast.session import build_session

JOB_MODULES = [certainty, effects, explore, ingest, profile, ridge, scoring, standings, trees, updates]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="zonecast", description="Run one zonecast job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this folder")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
