"""Run one named job: ``python -m meterline JOB DATA_DIR [--show N]``.

Under ``spark-submit`` the cluster's settings apply; the job's published
tables go under ``spark.meterline.output.dir`` (or the warehouse folder)."""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from meterline.jobs import registry
from meterline.session import apply_scale_settings


def main(argv: list[str] | None = None) -> int:
    jobs = registry()
    p = argparse.ArgumentParser(prog="meterline", description="Run a meterline job.")
    p.add_argument("job", choices=sorted(jobs))
    p.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    p.add_argument("--show", type=int, default=20, help="rows to print (0: only count)")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"meterline-{args.job}").getOrCreate()
    apply_scale_settings(spark)
    df = jobs[args.job](spark, args.data_dir)
    if args.show > 0:
        df.show(args.show, truncate=False)
    else:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
