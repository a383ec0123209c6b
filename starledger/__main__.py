"""Run one job from the command line.

    python -m starledger JOB DATA_DIR [--target PATH] [--published] [--out PATH] [--show N] [--master URL]

JOB is the name of any job in ``starledger.plans`` or ``starledger.streaming``
(for instance ``sales_by_region_category`` or ``load_warehouse``); DATA_DIR
holds its input tables as ``<table>.parquet``. The result is printed, or
written as Parquet to ``--out``.

Jobs that write (loads, cleaning, report tables, streams) keep what they write
under ``--target``: a second load adds a version to the same warehouse, and a
stream that runs again goes on where it stopped. With ``--published``, DATA_DIR is
such a warehouse or report set, and the job reads its newest published version.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = [
    "starledger.plans.extract_jobs",
    "starledger.plans.star_jobs",
    "starledger.plans.load_jobs",
    "starledger.plans.append_jobs",
    "starledger.streaming.extract_stream",
    "starledger.streaming.star_stream",
]


def available_jobs() -> dict:
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module_name and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m starledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir")
    parser.add_argument("--target", help="lasting place for what the job writes")
    parser.add_argument("--published", action="store_true", help="DATA_DIR is a warehouse; read its newest published version")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=50, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    options = {"target": args.target} if args.target else {}
    if options and "target" not in inspect.signature(jobs[args.job]).parameters:
        parser.error(f"{args.job} writes nothing, so it takes no --target")

    from starledger.session import build_session
    from starledger.sources.warehouse import Warehouse
    from starledger.sources.workdir import remove_intermediate_tables

    spark = build_session(args.master, app_name=f"starledger-{args.job}")
    data_dir = Warehouse(spark, args.data_dir).published_dir() if args.published else args.data_dir
    result = jobs[args.job](spark, data_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    remove_intermediate_tables(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
