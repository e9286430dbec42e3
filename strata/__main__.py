"""Run one job from the command line.

    python -m strata <job> <landing_dir> [--show N] [--output PATH]

``--show`` prints the first N rows; ``--output`` writes the result as
Parquet to a new folder (an existing folder is an error).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from strata.plans import jobs


def job_names() -> list[str]:
    """Functions of ``strata.plans.jobs`` that take (spark, landing_dir)."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and list(inspect.signature(fn).parameters) == ["spark", "landing_dir"])


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("landing_dir")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"strata {args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.landing_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
