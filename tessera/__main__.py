"""Command line: run one text-to-text job over a folder of raw input files.

    python -m tessera JOB INPUT OUTPUT [K] [--quarantine DIR] [--fail]

JOB is one of the names in ``tessera.plans.text_jobs.TEXT_JOBS``; K is the
number of results of a top-k job. The session comes from the usual Spark
configuration (``spark-submit`` or ``SPARK_HOME`` settings).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tessera.plans.text_jobs import TEXT_JOBS, run_text_job
from tessera.session import ensure_checkpoint_dir


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(TEXT_JOBS))
    parser.add_argument("input", help="folder of raw text files, read recursively")
    parser.add_argument("output", help="output folder for the text result")
    parser.add_argument("k", nargs="?", type=int, default=None, help="result count of a top-k job")
    parser.add_argument("--quarantine", default=None, help="Parquet folder for the bad input lines")
    parser.add_argument("--fail", action="store_true", help="fail on the first bad input line instead")
    args = parser.parse_args(argv)
    if args.k is not None and args.k < 1:
        parser.error("k must be at least 1")
    spark = SparkSession.builder.appName(f"tessera-{args.job}").getOrCreate()
    ensure_checkpoint_dir(spark)
    run_text_job(
        spark, args.job, args.input, args.output, k=args.k, quarantine_dir=args.quarantine,
        on_bad="fail" if args.fail else "drop",
    )
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
