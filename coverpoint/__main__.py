"""Cluster the comma-separated points in a text file or folder, and print a report."""

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from coverpoint.parameters import FitParameters
from coverpoint.sources.store import Table
from coverpoint.sources.text import MalformedPoints
from coverpoint.text_run import cluster_text_folder


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="coverpoint", description=__doc__)
    parser.add_argument(
        "path", help="a headerless text file, or a folder or glob of them"
    )
    parser.add_argument("k", type=int, help="the most centers allowed")
    parser.add_argument("z", type=int, help="the number of outliers to ignore")
    parser.add_argument(
        "L", type=int, help="the number of buckets that are summarized separately"
    )
    parser.add_argument(
        "--alpha", type=float, default=2.0, help="the slack in the ball radii"
    )
    parser.add_argument(
        "--seed", type=int, help="draw buckets and first points from this seed"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="commit the centers to a table there"
    )
    args = parser.parse_args(argv)
    try:
        parameters = FitParameters(args.k, args.z, args.L, args.alpha, args.seed)
    except ValueError as error:
        parser.error(str(error))

    spark = SparkSession.builder.appName("coverpoint").getOrCreate()
    try:
        report = cluster_text_folder(spark, args.path, parameters)
    except (MalformedPoints, AnalysisException) as error:
        print(f"coverpoint: {error}", file=sys.stderr)
        return 1
    if args.save:
        Table(spark, args.save).write(report.centers)
    print(report)
    return 0


if __name__ == "__main__":
    sys.exit(main())
