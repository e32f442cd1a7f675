"""Command-line entry points for spark-submit.

    spark-submit --py-files clicklens.zip clicklens/cli.py token-frequency INPUT OUTPUT
    spark-submit ... clicklens/cli.py traffic INPUT --jdbc-url URL [--table upflow] [--upsert]
    spark-submit ... clicklens/cli.py click-stream --bootstrap-servers HOSTS --topic TOPIC --store DIR --work DIR
    spark-submit ... clicklens/cli.py click-backfill TABLES_DIR --store DIR

(``python -m clicklens.cli ...`` works the same for a local session.)

Database credentials are read from the environment variables named by
``--user-env`` and ``--password-env`` so that they never appear on a command
line.  The session comes from ``SparkSession.builder.getOrCreate()``, so the
master, memory and ``spark.checkpoint.dir`` are whatever spark-submit sets.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Sequence

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("clicklens").getOrCreate()


def _jdbc_properties(args: argparse.Namespace) -> dict[str, str]:
    props = {}
    if args.user_env and os.environ.get(args.user_env):
        props["user"] = os.environ[args.user_env]
    if args.password_env and os.environ.get(args.password_env):
        props["password"] = os.environ[args.password_env]
    if args.driver:
        props["driver"] = args.driver
    return props


def token_frequency(args: argparse.Namespace) -> None:
    from clicklens.plans.jobs import token_frequency_files

    token_frequency_files(_session(), args.input, args.output)


def traffic(args: argparse.Namespace) -> None:
    from clicklens.plans.jobs import UPFLOW_COLUMN_TYPES, traffic_files
    from clicklens.sources import sinks

    spark = _session()
    totals = traffic_files(spark, args.input)
    props = _jdbc_properties(args)
    if args.upsert:
        create = f"CREATE TABLE {args.table} (ip VARCHAR(64) NOT NULL PRIMARY KEY, sum DOUBLE PRECISION)"
        sinks.jdbc_upsert(spark, totals, args.jdbc_url, args.table, "ip", props, create_sql=create)
    else:
        sinks.jdbc_append(totals, args.jdbc_url, args.table, props, UPFLOW_COLUMN_TYPES)


def click_stream(args: argparse.Namespace) -> None:
    from clicklens.streaming import clicks as stream_clicks

    spark = _session()
    if args.bootstrap_servers:
        messages = stream_clicks.click_topic_stream(spark, args.bootstrap_servers, args.topic)
    else:
        messages = stream_clicks.landed_topic_stream(spark, args.landing)
    outputs = [stream_clicks.ClickCounters(spark, args.store, args.writer_id)]
    query = stream_clicks.run_click_stream(
        messages, outputs, args.work, os.path.join(args.work, "checkpoint"), available_now=args.available_now,
        store_dir=args.store,
    )
    query.awaitTermination()


def click_backfill(args: argparse.Namespace) -> None:
    from clicklens.plans.jobs import click_backfill_job

    click_backfill_job(_session(), args.tables, args.store)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clicklens", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("token-frequency", help="count comma-separated tokens and write (token,count) lines")
    p.add_argument("input")
    p.add_argument("output")
    p.set_defaults(run=token_frequency)

    p = sub.add_parser("traffic", help="sum response bytes per client IP into a relational table")
    p.add_argument("input")
    p.add_argument("--jdbc-url", required=True)
    p.add_argument("--table", default="upflow")
    p.add_argument("--upsert", action="store_true", help="merge by ip instead of appending")
    p.add_argument("--user-env", default="CLICKLENS_DB_USER")
    p.add_argument("--password-env", default="CLICKLENS_DB_PASSWORD")
    p.add_argument("--driver")
    p.set_defaults(run=traffic)

    p = sub.add_parser("click-stream", help="keep the category and referrer counter tables from the click topic")
    source = p.add_mutually_exclusive_group(required=True)
    source.add_argument("--bootstrap-servers")
    source.add_argument("--landing", help="folder of landed topic Parquet files")
    p.add_argument("--topic", default="clicks")
    p.add_argument("--store", required=True)
    p.add_argument("--work", required=True)
    p.add_argument("--writer-id", default="clickstream-01")
    p.add_argument("--available-now", action="store_true", help="process what is there and stop")
    p.set_defaults(run=click_stream)

    p = sub.add_parser("click-backfill", help="recount both click counters over the landed topic")
    p.add_argument("tables")
    p.add_argument("--store", required=True)
    p.set_defaults(run=click_backfill)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
