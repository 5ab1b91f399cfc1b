"""Run one job from the command line.

    python -m storylake reports.top_stories /data/tables --out /data/out/top_stories --format parquet
    python -m storylake ingest.fetch_failures /data/tables --show 20

The job is ``storylake.plans.<module>.<function>``, called as ``function(spark, tables_dir)``. The
result is written to ``--out`` (overwriting that folder) or shown; use ``spark-submit`` with the
cluster's settings for real runs.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.rpartition(".")
    if not module or not function:
        raise SystemExit(f"expected <module>.<job>, got {name!r}")
    job = getattr(importlib.import_module(f"storylake.plans.{module}"), function, None)
    if job is None or not callable(job):
        raise SystemExit(f"no job {function!r} in storylake.plans.{module}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m storylake", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<job>, e.g. reports.top_stories")
    parser.add_argument("tables_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", dest="settings",
                        help="a parameter of the job, e.g. --set date=2024-01-20 --set base=/data/lake")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = (SparkSession.builder.appName(f"storylake {args.job}")
             .config("spark.ui.enabled", "false").getOrCreate())
    settings = dict(one.split("=", 1) for one in args.settings)
    result = job(spark, args.tables_dir, **{k: int(v) if v.isdigit() else v for k, v in settings.items()})
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
