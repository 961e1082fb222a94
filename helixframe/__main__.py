"""Command line: list the jobs, or run one over a data folder and store its result.

    python -m helixframe list
    python -m helixframe run dictionary_sort /data/run42 --out /results/run42/sorted

On a cluster submit it with ``spark-submit -m helixframe ...`` and set
``spark.checkpoint.dir`` to a shared folder. Results are stored as Parquet;
an existing output fails the job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from helixframe.plans import (
    alignment_analysis,
    alignment_files,
    alignment_search,
    expression_files,
    genome_files,
    read_files,
    spliced_pipeline,
    spliced_search,
)

PLAN_MODULES = (
    alignment_files, alignment_analysis, expression_files, genome_files,
    read_files, alignment_search, spliced_search, spliced_pipeline,
)
HELPERS = {"kept_reads", "genome"}


def jobs() -> dict[str, object]:
    """Public ``(spark, data_dir)`` functions of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in HELPERS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="helixframe")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and store its result as Parquet")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", required=True)
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}")
    from helixframe.session import build_session

    spark = build_session(args.master)
    registry[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
