"""Command line: run the main jobs with explicit input and output locations.

    python -m tripcast ingest  --lines <trip_lines table> --out <folder>
    python -m tripcast ingest  --files <folder of raw CSV files> --out <folder>
    python -m tripcast prepare --data <tables folder> --out <folder>
    python -m tripcast train   --data <tables folder> --out <folder>
    python -m tripcast score   --data <tables folder> --model <folder> --out <folder>
    python -m tripcast evaluate --data <tables folder> --model <folder> --out <folder>

``--master`` picks the Spark master (default: the one the environment
configures, else local[*]).  Outputs follow the library's rules: ingestion and
models are written as new committed versions, other outputs into new folders.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripcast.operators import cleaning, models
from tripcast.plans import model_jobs, trip_jobs
from tripcast.session import RECOMMENDED_CONF, ensure_shared_dir
from tripcast.sources import csv_lines, raw_files, tables, versioned


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("tripcast")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_shared_dir(spark)
    return spark


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tripcast")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)
    ingest = sub.add_parser("ingest", help="parse raw trip lines into typed trips + quarantine")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="table of (source_file, line_no, line)")
    source.add_argument("--files", help="folder of raw trip CSV files")
    ingest.add_argument("--out", required=True)
    prepare = sub.add_parser("prepare", help="final cleaning into train and holdout tables")
    prepare.add_argument("--data", required=True)
    prepare.add_argument("--out", required=True)
    train = sub.add_parser("train", help="fit and save the two duration models")
    train.add_argument("--data", required=True)
    train.add_argument("--out", required=True)
    score = sub.add_parser("score", help="score unlabelled trips with the saved full model")
    score.add_argument("--data", required=True)
    score.add_argument("--model", required=True)
    score.add_argument("--out", required=True)
    evaluate = sub.add_parser("evaluate", help="holdout error of both saved duration models")
    evaluate.add_argument("--data", required=True)
    evaluate.add_argument("--model", required=True)
    evaluate.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = _session(args.master)
    if args.command == "ingest" and args.lines:
        csv_lines.ingest_lines(spark, args.lines, args.out)
    elif args.command == "ingest":
        csv_lines.ingest_line_frame(spark, raw_files.read_numbered_lines(spark, args.files), args.out)
    elif args.command == "prepare":
        trip_jobs.write_full_sides(cleaning.prepare_full(tables.trip_records(spark, args.data)), args.out)
    elif args.command == "train":
        sides = model_jobs.full_sides(spark, args.data)
        model_jobs.train_and_save(spark, args.data, sides, model_dir=args.out)
    elif args.command == "score":
        model = model_jobs.load_saved_model(spark, args.model, model_jobs.FULL)
        prepared = cleaning.prepare_unlabelled(tables.unlabelled_trips(spark, args.data))
        models.predict(model, prepared, keep=["id"]).write.mode("errorifexists").parquet(args.out)
    elif args.command == "evaluate":
        for name in model_jobs.MODEL_NAMES:
            versioned.current_path(spark, f"{args.model.rstrip('/')}/{name}")   # fails unless it is there
        errors = model_jobs.training_set_comparison(spark, args.data, args.model)
        errors.write.mode("errorifexists").parquet(args.out)
        spark.read.parquet(args.out).show(truncate=False)


if __name__ == "__main__":
    main()
