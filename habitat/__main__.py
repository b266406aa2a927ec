"""Run one job from the command line, for example with spark-submit.

    spark-submit --py-files habitat.zip -m habitat department_overview hdfs:///raw hdfs:///reports/overview

The result is written to the output path (Parquet by default); jobs that
publish their own outputs (refresh, landing, streams) also return a summary.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from habitat import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="habitat", description="Run a housing-market job over a folder of raw tables.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding one table per raw dataset")
    parser.add_argument("output", help="where to write the result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"habitat-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.folder)
    result.write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
