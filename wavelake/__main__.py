"""Command-line entry for the scheduled jobs.

Run with ``spark-submit --py-files wavelake.zip wavelake/__main__.py <job> ...`` or
``python -m wavelake <job> ...`` next to a Spark installation. The session
comes from the submit configuration; ``spark.checkpoint.dir`` should name a
folder shared by the cluster.

Jobs:

* ``daily-kpi``: staging feeds to the KPI table for one reporting day.
* ``backfill``: the daily KPI for several days into one table.
* ``party-bootstrap``: the customer CSV to a new party base.
* ``party-stream``: subscription events applied to the party table; runs
  until stopped (or once over available data with ``--once``).
* ``fold-party``: compact the party base and its changes.
* ``erase-customers``: take customers out of the party table for good.
* ``land-feeds``: copy newly arrived files of the four feeds into staging.
* ``publish-events``: publish newly arrived subscription files to the topic.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from wavelake.plans.kpi_job import Staging, backfill_kpi, run_daily_kpi
from wavelake.plans.party_table import erase_customers, fold_party, run_party_bootstrap
from wavelake.sources.events import read_event_stream
from wavelake.streaming.landing import FEEDS, land_feeds, publish_files
from wavelake.streaming.party_stream import TRIGGER_INTERVAL, run_party_stream


def _staging(spark: SparkSession, args: argparse.Namespace) -> Staging:
    if args.text_folders:
        return Staging.from_text(spark, json.loads(args.text_folders), args.landed)
    return Staging.from_parquet(spark, args.staging)


def _options(args: argparse.Namespace) -> dict[str, str]:
    return dict(o.split("=", 1) for o in args.option)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wavelake", description=__doc__.split("\n\n")[0])
    jobs = parser.add_subparsers(dest="job", required=True)

    kpi = jobs.add_parser("daily-kpi", help="compute and upsert one reporting day")
    backfill = jobs.add_parser("backfill", help="compute and upsert several reporting days")
    for p in (kpi, backfill):
        p.add_argument("--staging", help="folder of <table>.parquet staging tables")
        p.add_argument("--text-folders", help='JSON object of landed text folders, e.g. {"stg_egsn": "..."}')
        p.add_argument("--landed", action="store_true", help="the text was written by land-feeds")
        p.add_argument("--table", required=True, help="KPI table location")
        p.add_argument("--table-name", help="catalog name to register, e.g. silver.kpi_daily_subscriber")
    kpi.add_argument("--run-date", required=True)
    backfill.add_argument("--run-dates", required=True, help="comma-separated reporting days, in order")

    boot = jobs.add_parser("party-bootstrap", help="load the customer CSV into a new party base")
    boot.add_argument("--csv", required=True)
    boot.add_argument("--root", required=True, help="party table root folder")
    boot.add_argument("--table-name")

    stream = jobs.add_parser("party-stream", help="apply subscription events to the party table")
    stream.add_argument("--root", required=True)
    stream.add_argument("--format", default="kafka", help="kafka, or a file format with the topic's columns")
    stream.add_argument("--path", help="topic files folder, for a file source")
    stream.add_argument("--option", action="append", default=[], help="source option key=value, repeatable")
    stream.add_argument("--interval", default=TRIGGER_INTERVAL)
    stream.add_argument("--once", action="store_true", help="apply what is available, then stop")

    fold = jobs.add_parser("fold-party", help="compact the party base and its changes")
    fold.add_argument("--root", required=True)
    fold.add_argument("--table-name")

    erase = jobs.add_parser("erase-customers", help="take customers out of the party table for good")
    erase.add_argument("--root", required=True)
    erase.add_argument("--ids", required=True, help="text file or folder with one customer id per line")
    erase.add_argument("--table-name")

    land = jobs.add_parser("land-feeds", help="copy newly arrived files of the four feeds into staging")
    land.add_argument("--source", required=True, help="folder with one folder per feed: " + ", ".join(FEEDS))
    land.add_argument("--staging", required=True)
    land.add_argument("--checkpoint", required=True, help="folder that remembers which files are landed")

    publish = jobs.add_parser("publish-events", help="publish newly arrived subscription files to the topic")
    publish.add_argument("--source", required=True)
    publish.add_argument("--checkpoint", required=True, help="folder that remembers which files are published")
    publish.add_argument("--format", default="kafka", help="kafka, or a file format")
    publish.add_argument("--path", help="folder of topic files, for a file sink")
    publish.add_argument("--option", action="append", default=[], help="sink option key=value, repeatable")

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"wavelake-{args.job}").getOrCreate()
    if args.job == "daily-kpi":
        run_daily_kpi(spark, _staging(spark, args), args.table, args.run_date, args.table_name)
    elif args.job == "backfill":
        backfill_kpi(spark, _staging(spark, args), args.table, args.run_dates.split(","), args.table_name)
    elif args.job == "party-bootstrap":
        run_party_bootstrap(spark, args.csv, args.root, args.table_name)
    elif args.job == "party-stream":
        events = read_event_stream(spark, args.format, args.path, _options(args))
        run_party_stream(spark, events, args.root, available_now=args.once, interval=args.interval)
    elif args.job == "fold-party":
        fold_party(spark, args.root, args.table_name)
    elif args.job == "erase-customers":
        erase_customers(spark, args.root, spark.read.text(args.ids).toDF("Id"), args.table_name)
    elif args.job == "land-feeds":
        land_feeds(spark, args.source, args.staging, args.checkpoint)
    elif args.job == "publish-events":
        publish_files(spark, args.source, args.checkpoint, args.format, args.path, _options(args))


if __name__ == "__main__":
    main()
