"""Run one job from the command line and store its result.

    spark-submit --py-files shelfscope.zip shelfscope/cli.py \\
        plans.views.tag_year_dashboard /data/catalog /data/out/tag_year

The job is named by its module path below ``shelfscope`` and called with the
session and the folder of the catalog's tables; its result is written as
Parquet to the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from shelfscope.session import build_session


def resolve(name: str):
    module, _, func = name.rpartition(".")
    return getattr(importlib.import_module(f"shelfscope.{module}"), func)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module path of the job, e.g. plans.views.tag_year_dashboard")
    parser.add_argument("tables", help="folder holding <table>.parquet for each catalog table")
    parser.add_argument("output", help="new folder for the job's result (Parquet)")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"shelfscope {args.job}")
    resolve(args.job)(spark, args.tables).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
