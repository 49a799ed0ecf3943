"""Command-line entry for ``spark-submit``: the training job and the copy job.

    spark-submit --conf spark.linearregression.bucketName=<bucket> \\
        -m tidewater.plans.submit train-files <folder of LIBSVM text files>
    spark-submit --conf spark.linearregression.bucketName=<bucket> \\
        -m tidewater.plans.submit train <lines table>
    spark-submit --conf spark.copydata.frompath=... --conf spark.copydata.topath=... \\
        --conf spark.copydata.containerpath=... --conf spark.copydata.storageaccount=... \\
        --conf spark.hadoop.hadoop.security.credential.provider.path=<credential store> \\
        -m tidewater.plans.submit copy

Settings come from the Spark configuration (or, for the training bucket,
the ``INPUT_BUCKET`` environment variable); both jobs fail before writing
anything when a required one is missing.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidewater.plans.jobs import train_from_files, training_job
from tidewater.sources import avro


def main(argv: list[str] | None = None, report=print) -> str:
    parser = argparse.ArgumentParser(prog="tidewater.plans.submit")
    jobs = parser.add_subparsers(dest="job", required=True)
    files = jobs.add_parser("train-files", help="train, report, save the model, export predictions")
    files.add_argument("files", help="folder of LIBSVM text files, or one file")
    train = jobs.add_parser("train", help="the same from a table of raw lines")
    train.add_argument("lines", help="Parquet table of raw LIBSVM lines "
                                     "(file_path, line_no, line, landed_at)")
    jobs.add_parser("copy", help="copy an Avro dataset, replacing the destination")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    if args.job == "train-files":
        predictions = train_from_files(spark, args.files, report=report)
        report(f"predictions: {predictions.count()} rows")
        return "train-files"
    if args.job == "train":
        raw = spark.read.parquet(args.lines)
        predictions = training_job(spark, raw, input_location=args.lines, report=report)
        report(f"predictions: {predictions.count()} rows")
        return "train"
    destination = avro.copy_dataset(spark)
    report(f"copied to {destination}")
    return destination


if __name__ == "__main__":
    main()
