"""Run one postlake job from the command line.

    python -m postlake plans.gold:publish_hashtag_rank /data/feeds --output /data/out/ranks

The job is named as ``<module under postlake>:<function>``; the function takes
``(spark, folder)``.  The result is written as Parquet to ``--output`` when
given, otherwise its first rows are printed.  Spark settings come from the
usual places (``spark-submit --conf``, ``spark-defaults.conf``).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(name: str):
    module, _, function = name.partition(":")
    if not function:
        raise SystemExit("job must be given as <module>:<function>, e.g. plans.silver:build_silver_posts")
    return getattr(importlib.import_module(f"postlake.{module}"), function)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>:<function>, e.g. plans.gold:publish_hashtag_rank")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet (replacing it)")
    parser.add_argument("--lake-root", help="lake root for jobs that write (postlake.lake.root)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"postlake {args.job}")
    if args.lake_root:
        builder = builder.config("postlake.lake.root", args.lake_root)
    spark = builder.getOrCreate()
    result = resolve(args.job)(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
