"""Command line: run an ingest job or any read-only job against a folder of tables.

    python -m exemeta ingest   --tables DIR --ledger DIR [-n 10]
    python -m exemeta manifest --tables DIR --ledger DIR --manifest-id ID
    python -m exemeta backfill --tables DIR --ledger DIR
    python -m exemeta bucket   --bucket URI (--ledger DIR | --jdbc URL --table NAME) [-n 1000]
                               [--path-files FILES] [--region R] [--anonymous] [--timeout SECONDS]
    python -m exemeta job NAME --tables DIR [--out NEW_FOLDER]

``bucket`` lists a bucket's class folders and reads the files it takes, or those that text files
name. Access keys come from the environment of each machine.
``--ledger`` is the Parquet ledger's folder; a ledger that does not exist yet starts empty.
Run it where PySpark is installed, or ship the package and submit it with ``spark-submit``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from exemeta import jobs
from exemeta.plans import ingest
from exemeta.session import tune
from exemeta.sources.jdbc import SqlLedger
from exemeta.sources.ledger import ParquetLedger
from exemeta.sources.objectstore import Bucket, fetch_objects
from exemeta.sources.tables import Collection


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="exemeta")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "manifest", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--ledger", required=True)
        if name == "ingest":
            p.add_argument("-n", type=int, default=10)
        if name == "manifest":
            p.add_argument("--manifest-id", type=int, required=True)
    bucket = sub.add_parser("bucket")
    bucket.add_argument("--bucket", required=True)
    target = bucket.add_mutually_exclusive_group(required=True)
    target.add_argument("--ledger")
    target.add_argument("--jdbc")
    bucket.add_argument("--table", default="file_metadata")
    bucket.add_argument("-n", type=int, default=1000)
    bucket.add_argument("--path-files")
    bucket.add_argument("--region")
    bucket.add_argument("--anonymous", action="store_true")
    bucket.add_argument("--timeout", type=float)
    job = sub.add_parser("job")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out")
    args = parser.parse_args(argv)

    spark = tune(SparkSession.builder.appName(f"exemeta-{args.command}").getOrCreate())
    if args.command == "job":
        df = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return
    if args.command == "bucket":
        place = Bucket(args.bucket, region=args.region, anonymous=args.anonymous,
                       connect_timeout=args.timeout, request_timeout=args.timeout)
        ledger = SqlLedger(spark, args.jdbc, args.table) if args.jdbc else ParquetLedger(spark, args.ledger)
        if args.path_files:
            result, _ = ingest.ingest_path_files(spark, args.path_files, lambda p: fetch_objects(p, place), ledger)
        else:
            result = ingest.ingest_bucket(spark, place, ledger, args.n)
        result.counts().show(truncate=False)
        return
    tables = Collection(spark, args.tables)
    ledger = ParquetLedger(spark, args.ledger)
    if args.command == "ingest":
        result = ingest.ingest_next_batch(tables.listing(), tables.store(), ledger, args.n)
    elif args.command == "manifest":
        result = ingest.ingest_manifest(tables.manifests(), tables.store(), ledger, args.manifest_id)
    else:
        ingest.backfill_ledger(tables.listing(), tables.store(), ledger)
        print(f"ledger rows: {ledger.read().count()}")
        return
    if result.rows.isEmpty():
        print("nothing to process")
        return
    result.report().show(truncate=False)


if __name__ == "__main__":
    main()
