"""Command line: run the refresh or any named job over a folder of tables.

    python -m blotter.cli refresh --tables /data/incidents --out /data/refresh
    python -m blotter.cli run weekly_means --tables /data/incidents --show 20

On a cluster submit it with ``spark-submit --py-files blotter.zip -m`` style
packaging (or install the package on the executors), so the Python workers
that run the per-series kernels can import it.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from blotter.plans import areas, cities, maintenance, modelling, panel, profiles, refresh
from blotter.streaming import jobs as streaming

MODULES = (areas, cities, panel, profiles, maintenance, modelling, refresh, streaming)


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_") and not name.startswith("build_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="blotter")
    sub = parser.add_subparsers(dest="command", required=True)
    ref = sub.add_parser("refresh", help="clean, merge, count, build features and retrain")
    ref.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    ref.add_argument("--out", required=True, help="output folder of the refresh")
    run = sub.add_parser("run", help="run one named job and show or count its rows")
    run.add_argument("job")
    run.add_argument("--tables", required=True)
    run.add_argument("--show", type=int, default=0, help="rows to print (0: only count)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"blotter-{args.command}").getOrCreate()
    if args.command == "refresh":
        result = refresh.incident_refresh_run(spark, args.tables, out_dir=args.out)
        print(f"feature table rows: {result.count()}")
        print("completed stages: " + ", ".join(refresh.completed_stages(spark, args.tables, args.out)))
        return 0
    df = find_job(args.job)(spark, args.tables)
    if args.show:
        df.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
