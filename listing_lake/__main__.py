"""Command line: run a job over a data folder, the daily transform, or page ingest.

    python -m listing_lake job district_price_summary /data/listings [--output /out/summary]
    python -m listing_lake transform --raw /lake/raw --table lake.listings --table-root /lake/tables/listings
    python -m listing_lake ingest --pages /lake/pages --raw /lake/raw

Under ``spark-submit`` the session comes from the submit options; under plain
``python`` a default session is created.
"""

from __future__ import annotations

import argparse
import inspect
import logging

from pyspark.sql import SparkSession

from listing_lake.plans import jobs
from listing_lake.plans.ingest import ingest_daily_snapshots
from listing_lake.plans.transform import transform_run
from listing_lake.schemas import PAGE_SCHEMA
from listing_lake.sources.pages import SITE_ORIGIN

JOBS = {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="listing_lake", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    job = commands.add_parser("job", help="run a named job over a data folder")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("data_dir")
    job.add_argument("--output", help="write the result here as Parquet instead of showing it")
    transform = commands.add_parser("transform", help="curate the raw zone and publish the merge")
    transform.add_argument("--raw", required=True)
    transform.add_argument("--table", required=True)
    transform.add_argument("--table-root", required=True)
    ingest = commands.add_parser("ingest", help="extract stored pages into the raw zone")
    ingest.add_argument("--pages", required=True)
    ingest.add_argument("--raw", required=True)
    ingest.add_argument("--origin", default=SITE_ORIGIN)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    spark = SparkSession.builder.appName(f"listing_lake {args.command}").getOrCreate()
    if args.command == "job":
        result = JOBS[args.name](spark, args.data_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(50, truncate=False)
    elif args.command == "transform":
        transform_run(spark, args.raw, args.table, args.table_root)   # logs its report
    else:
        pages = spark.read.schema(PAGE_SCHEMA).parquet(args.pages)
        ingest_daily_snapshots(pages, args.raw, args.origin)


if __name__ == "__main__":
    main()
