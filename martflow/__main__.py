"""Run one job from the command line.

    python -m martflow corporate_payments /data/warehouse --show 20
    spark-submit --py-files martflow.zip -m martflow top_destinations_per_group /data/warehouse --out /data/out/top

The session comes from ``spark-submit`` when there is one; otherwise a local
session is started.  ``--out`` writes the job's result as Parquet to a
folder that must not exist yet; ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from martflow.plans import (
    approx,
    graphs,
    ingest,
    ledger_positions,
    ledger_quality,
    ledger_reports,
    marts,
    marts_sql,
    masks,
    models,
    rates,
    restate,
    trip_quality,
    trip_reports,
    trip_review,
    trips,
)

MODULES = [
    rates, masks, marts, marts_sql, restate, ledger_reports, ledger_positions, ledger_quality,
    ingest, approx, trips, trip_reports, trip_review, trip_quality, graphs, models,
]


def available_jobs() -> dict:
    """Every public job function of the plan modules (first two parameters: spark, root)."""
    jobs = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="martflow", description="Run one martflow job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder of <table>.parquet source tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession()
    if spark is None:
        from martflow.session import local_session

        spark = local_session()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
