"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files enrollment_lake.zip enrollment_lake/__main__.py JOB BASE_DIR OUTPUT
    python -m enrollment_lake top_cities_ninth_grade /lake/stage /lake/reports/top_cities

``JOB`` is any job of :mod:`enrollment_lake.jobs`; ``BASE_DIR`` is the lake
folder with the staged tables; ``OUTPUT`` is replaced by the job's result.
Session options (``spark.checkpoint.dir``, warehouse options) come from the
submitting command.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from enrollment_lake import jobs

# Helpers of the jobs module that read inputs rather than run a job.
_NOT_JOBS = {"staged_rows", "extract_lines", "geo_sheet", "stage_sheet", "curated_rows", "staged_extract_rows"}


def available_jobs() -> dict[str, object]:
    """Job name to function, for every public ``(spark, base_dir)`` function of the jobs module."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in _NOT_JOBS or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "base_dir"]:
            out[name] = fn
    return out


def run_job(spark: SparkSession, job: str, base_dir: str, output: str) -> None:
    """Run ``job`` over ``base_dir`` and replace ``output`` with its result."""
    known = available_jobs()
    if job not in known:
        raise SystemExit(f"unknown job {job!r}; known jobs: {', '.join(sorted(known))}")
    known[job](spark, base_dir).write.mode("overwrite").parquet(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="enrollment_lake", description="Run one enrollment lake job.")
    parser.add_argument("job")
    parser.add_argument("base_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"enrollment_lake:{args.job}").getOrCreate()
    run_job(spark, args.job, args.base_dir, args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
