"""Command line: run the feed ingest, or any named job, with ``spark-submit`` or ``python -m``.

    python -m fleetlake ingest --bootstrap-servers broker:9092 --lake s3a://bucket/lake \\
        --trigger "30 seconds" --s3-endpoint s3.amazonaws.com --s3-region eu-west-2
    python -m fleetlake ingest --folder /exports/messages --lake /data/lake        # until drained
    python -m fleetlake curate --bootstrap-servers broker:9092 --lake s3a://bucket/lake --trigger "1 minute"
    python -m fleetlake run plans.reports.avg_speed_by_device /data/tables /data/out/avg_speed

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster settings (master,
``spark.checkpoint.dir``, memory) are given to ``spark-submit`` as usual.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from fleetlake.feeds import FEEDS, feed
from fleetlake.session import prepare_session
from fleetlake.sinks.lake import ObjectStore, lake_location
from fleetlake.sources.messages import MessageSource
from fleetlake.streaming.curate import start_curation
from fleetlake.streaming.ingest import await_all, ingest_all


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="fleetlake", description="Run the feed ingest, curation or a named job.")
    sub = p.add_subparsers(dest="command", required=True)
    ing = sub.add_parser("ingest", help="land the feeds in the raw lake")
    cur = sub.add_parser("curate", help="keep the validated (curated and quarantined) table up to date")
    for cmd in (ing, cur):
        _source_args(cmd)
    run = sub.add_parser("run", help="run a named job and write its result as Parquet")
    run.add_argument("job", help="module path and function under fleetlake, e.g. plans.reports.avg_speed_by_device")
    run.add_argument("tables", help="folder of <table>.parquet inputs")
    run.add_argument("output", help="folder to write the result to")
    return p


def _source_args(ing: argparse.ArgumentParser) -> None:
    src = ing.add_mutually_exclusive_group(required=True)
    src.add_argument("--bootstrap-servers", help="Kafka brokers to subscribe to")
    src.add_argument("--folder", help="a folder of envelope Parquet files")
    ing.add_argument("--glob", default="*.parquet", help="file name pattern in --folder")
    ing.add_argument("--lake", required=True, help="lake root (any Hadoop URI)")
    ing.add_argument("--feeds", default=",".join(f.name for f in FEEDS), help="comma-separated feeds")
    ing.add_argument("--trigger", help="processing-time interval; default: drain what is there and stop")
    ing.add_argument("--max-per-trigger", type=int, help="cap a micro-batch (offsets or files)")
    ing.add_argument("--timeout", type=float, help="stop after this many seconds")
    ing.add_argument("--s3-endpoint")
    ing.add_argument("--s3-region", default="us-east-1")
    ing.add_argument("--s3-path-style", action="store_true")
    ing.add_argument("--s3-no-tls", action="store_true")


def resolve_job(path: str):
    """The job function named by ``<module>.<function>`` under the fleetlake package."""
    module, _, name = path.rpartition(".")
    if not module.startswith("plans."):
        raise SystemExit(f"jobs live under plans.: {path}")
    return getattr(importlib.import_module(f"fleetlake.{module}"), name)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = prepare_session(spark or SparkSession.builder.appName("fleetlake").getOrCreate())
    if args.command in ("ingest", "curate"):
        store = None
        if args.s3_endpoint:
            store = ObjectStore(endpoint=args.s3_endpoint, region=args.s3_region,
                                path_style=args.s3_path_style, tls=not args.s3_no_tls)
        lake = lake_location(spark, args.lake, store)
        source = (MessageSource(bootstrap_servers=args.bootstrap_servers, max_per_trigger=args.max_per_trigger)
                  if args.bootstrap_servers else
                  MessageSource(folder=args.folder, file_glob=args.glob, max_per_trigger=args.max_per_trigger))
        trigger = {"processingTime": args.trigger} if args.trigger else {"availableNow": True}
        feeds = tuple(feed(n) for n in args.feeds.split(","))
        if args.command == "curate":
            await_all(spark, [start_curation(spark, source, lake, feeds, trigger)], args.timeout)
            return 0
        counts = ingest_all(spark, source, lake, feeds, trigger, args.timeout)
        for row in counts.collect():
            print(f"{row['feed']}\t{row['rows']}")
        return 0
    job = resolve_job(args.job)
    job(spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
