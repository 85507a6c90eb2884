"""Run one job from the command line.

    python -m procurelake JOB DATA_DIR [--out PATH] [--show N]

DATA_DIR holds the input tables as ``<name>.parquet``. With ``--out`` the
result is written there as Parquet; otherwise the first rows are shown.
``python -m procurelake --list`` names the jobs.

    python -m procurelake load DATA_DIR --state FOLDER [--rows N]

loads the next N changed rows of every domain to silver. FOLDER keeps the
cursors, landing files and silver tables, so the next run goes on from there.
The gold views are published in database ``gold``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs
from .plans.sync import sync
from .sources.domains import DOMAINS, read_source


def job_names() -> list[str]:
    """Public functions of :mod:`procurelake.jobs` that take (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if [p.name for p in params[:2]] == ["spark", "data_dir"] and rest_defaulted:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m procurelake", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--state", help="folder that keeps the state of loads between runs")
    parser.add_argument("--rows", type=int, default=5000, help="rows a load takes of each domain")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in [*names, "load"] or not args.data_dir:
        parser.error(f"give load or a job ({', '.join(names)}) and the folder of its tables")
    if args.job == "load" and not args.state:
        parser.error("load needs --state, the folder that keeps its cursors and tables")

    from pyspark.sql import SparkSession

    from .session import configure

    spark = configure(SparkSession.builder.appName(f"procurelake-{args.job}").getOrCreate())
    if args.job == "load":
        sources = {name: read_source(spark, name, args.data_dir) for name in DOMAINS}
        result = sync(spark, args.state, sources, args.rows)
    else:
        result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
