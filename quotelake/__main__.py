"""Run one job from the command line and store its result as Parquet.

    python -m quotelake portfolio_valuation --data /data/market --out /data/out/valuations

The session's ``spark.checkpoint.dir`` (for example from ``spark-submit --conf``) names the
shared folder for side tables and stream checkpoints.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from quotelake.session import build_session

# Functions that open a stream for other jobs rather than produce a result.
NOT_JOBS = {"feed_stream"}
JOB_MODULES = ["quotelake.jobs.feed", "quotelake.jobs.portfolio", "quotelake.jobs.markets",
               "quotelake.jobs.investors", "quotelake.jobs.streams",
               "quotelake.jobs.history", "quotelake.jobs.trades"]


def available_jobs() -> dict:
    jobs = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(name)
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == name and not fname.startswith("_") and fname not in NOT_JOBS
                    and params[:2] == ["spark", "data_dir"]):
                jobs[fname] = fn
    return jobs


def main() -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="quotelake", description="Run a quotelake job over a data folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="where to write the result as Parquet")
    parser.add_argument("--mode", default="errorifexists", help="write mode for the result")
    args = parser.parse_args()
    spark = build_session(f"quotelake-{args.job}")
    jobs[args.job](spark, args.data).write.mode(args.mode).parquet(args.out)


if __name__ == "__main__":
    main()
