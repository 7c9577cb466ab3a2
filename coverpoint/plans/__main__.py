"""Run a single job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from coverpoint.plans.catalog import JOBS
from coverpoint.sources.store import JobOutputs


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="coverpoint.plans",
        description=__doc__,
        epilog="\n".join(["jobs:", *summaries]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument(
        "out_dir", help="the folder for 'result' and the job's other tables"
    )
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(args.job).getOrCreate()
    job = JOBS[args.job]
    options = (
        {"out_dir": args.out_dir}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(spark, args.data_dir, **options)
    JobOutputs(spark, args.out_dir, args.job).replace("result", result).show(
        truncate=False
    )


if __name__ == "__main__":
    main()
