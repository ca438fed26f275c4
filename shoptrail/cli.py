"""Clickstream and ad-click analytics for an online shop."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics.abuse import BAN_THRESHOLD, BATCH_INTERVAL_S
from shoptrail.condition import Condition, InvalidCondition
from shoptrail.models.abuse import score_users
from shoptrail.models.payment import score_sessions
from shoptrail.plans.erasure import erase_users
from shoptrail.plans.imports import ImportedLog
from shoptrail.plans.reports import Destination, ReportRun
from shoptrail.plans.warehouse import WAREHOUSE_TABLES, load_warehouse
from shoptrail.queries.catalog import all_queries
from shoptrail.session import open_session, temporary_defaults
from shoptrail.sinks.console import print_report
from shoptrail.sinks.jdbc import Database
from shoptrail.sinks.parquet import ReportFolder
from shoptrail.sources import streams
from shoptrail.sources.schemas import SCHEMAS, SchemaMismatch
from shoptrail.sources.tables import CatalogTables, ParquetTables
from shoptrail.streaming.audit import AuditedAdClickJob
from shoptrail.streaming.blacklist import AdClickJob
from shoptrail.workspace import STORE_SETTING, freeing_scratch

log = logging.getLogger(__name__)

# Read database credentials from environment variables to keep them out of process listings.
CREDENTIAL_ENV_VARS = {"user": "SHOPTRAIL_DB_USER", "password": "SHOPTRAIL_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        with freeing_scratch():
            args.run(args)
    except (InvalidCondition, SchemaMismatch) as exc:
        log.error("nothing was written: %s", exc)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    reports_parser = add_command("reports", _publish_reports)
    source_group = reports_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--input", help="folder of Parquet tables")
    source_group.add_argument(
        "--database", help="catalog database filled by the load command"
    )
    reports_parser.add_argument(
        "--output", required=True, help="folder or JDBC URL for the four report tables"
    )
    reports_parser.add_argument(
        "--task",
        help="task id; without --condition, the stored task to run (default: a new UUID)",
    )
    reports_parser.add_argument("--condition", help="the condition as JSON text")

    ads_parser = add_command("ads", _run_ad_job)
    source_group = ads_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    source_group.add_argument(
        "--folder", help="folder in which Parquet files of ad messages arrive"
    )
    source_group.add_argument(
        "--text", metavar="FOLDER", help="folder in which text files of ad lines arrive"
    )
    ads_parser.add_argument(
        "--topic", default="ads_log", help="Kafka topic (default: %(default)s)"
    )
    ads_parser.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Kafka source setting",
    )
    start_positions = (streams.LATEST, streams.EARLIEST)
    ads_parser.add_argument(
        "--start",
        choices=start_positions,
        help="first position (default: latest on Kafka, earliest on files)",
    )
    ads_parser.add_argument(
        "--max-batch",
        type=int,
        metavar="SIZE",
        help="most messages (Kafka) or bytes (files) per batch",
    )
    ads_parser.add_argument(
        "--store",
        required=True,
        help="shared folder for the checkpoint and all results",
    )
    ads_parser.add_argument(
        "--threshold",
        type=int,
        default=BAN_THRESHOLD,
        help="clicks to a ban (default: %(default)s)",
    )
    ads_parser.add_argument(
        "--interval",
        type=float,
        default=BATCH_INTERVAL_S,
        help="batch seconds (default: %(default)s)",
    )
    ads_parser.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    ads_parser.add_argument(
        "--audit", action="store_true", help="also write one ledger row per batch"
    )
    ads_parser.add_argument(
        "--feed",
        action="store_true",
        help="also store the key-value entries that each batch changes",
    )
    ads_parser.add_argument(
        "--take-over",
        metavar="FOLDER",
        help="tables with an earlier blacklist and user counters",
    )

    load_parser = add_command("load", _load_warehouse)
    load_parser.add_argument("--input", required=True, help="folder of Parquet tables")
    load_parser.add_argument(
        "--database", required=True, help="catalog database to fill"
    )
    load_parser.add_argument(
        "--location", help="folder for the tables' data (default: the catalog's own)"
    )
    load_parser.add_argument(
        "--tables",
        nargs="+",
        choices=SCHEMAS,
        default=WAREHOUSE_TABLES,
        help="default: %(default)s",
    )

    import_parser = add_command("import", _import_delivery)
    import_parser.add_argument(
        "delivery", help="Parquet data with actions; its path names it in the ledger"
    )
    import_parser.add_argument(
        "--input", required=True, help="folder of Parquet tables with the users"
    )
    import_parser.add_argument(
        "--store", required=True, help="shared folder for the imported log"
    )
    import_parser.add_argument(
        "--output", required=True, help="folder or JDBC URL for the two report tables"
    )
    import_parser.add_argument(
        "--condition", default="{}", help="the condition as JSON text"
    )

    erase_parser = add_command("erase", _erase_users)
    erase_parser.add_argument(
        "--users",
        required=True,
        help="Parquet data with the user_id of everyone to erase",
    )
    erase_parser.add_argument(
        "--tables",
        required=True,
        help="folder of Parquet tables, which are rewritten in place",
    )
    erase_parser.add_argument(
        "--journal",
        required=True,
        help="folder for this request's receipt; name it again to resume",
    )

    score_parser = add_command("score", _score)
    score_parser.add_argument("kind", choices=("payment", "abuse"))
    score_parser.add_argument(
        "--model",
        required=True,
        help="the folder in which a model query has stored its model",
    )
    score_parser.add_argument("--input", required=True, help="folder of Parquet tables")
    score_parser.add_argument(
        "--output", help="folder to store the scores in (default: print them)"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name",
        choices=all_queries(),
        metavar="NAME",
        help="a name from the list command",
    )
    query_parser.add_argument("--input", required=True, help="folder of Parquet tables")
    query_parser.add_argument(
        "--output",
        help="folder to store the result in, under the query's name (default: print it)",
    )
    query_parser.add_argument(
        "--store",
        help="shared folder that keeps the query's models and state; name it again to resume",
    )
    query_parser.add_argument("--limit", type=int, help="return only so many rows")

    add_command("list", _list_queries)
    return parser


def _publish_reports(args: argparse.Namespace) -> None:
    """Publish the four reports of one task."""
    spark = open_session("shoptrail reports", hive=bool(args.database))
    tables = (
        CatalogTables(spark, args.database)
        if args.database
        else ParquetTables(spark, args.input)
    )
    destination = _create_destination(spark, args.output)
    if args.task and args.condition is None:
        run = ReportRun.for_stored_task(tables, destination, args.task)
    else:
        condition = "{}" if args.condition is None else args.condition
        run = ReportRun.for_condition(tables, destination, condition, args.task)
    log.info("published %s for task %s", ", ".join(run.publish_all()), run.task_id)


def _create_destination(spark: SparkSession, output: str) -> Destination:
    if not output.startswith("jdbc:"):
        return ReportFolder(spark, output)
    credentials = {
        option: os.environ[name]
        for option, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, output, credentials)


def _run_ad_job(args: argparse.Namespace) -> None:
    """Keep the blacklist, daily ad totals and area rankings current."""
    spark = open_session("shoptrail ads")
    job = (AuditedAdClickJob if args.audit else AdClickJob)(
        spark, args.store, args.threshold, args.feed
    )
    if args.take_over:
        previous_state = ParquetTables(spark, args.take_over)
        job.take_over(previous_state.banned_users, previous_state.user_counters)
    job.start(
        _read_ad_stream(spark, args), interval_s=None if args.once else args.interval
    ).awaitTermination()


def _read_ad_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.kafka:
        options = dict(option.split("=", 1) for option in args.option)
        limit = args.max_batch or streams.BACKLOG_MESSAGES_PER_BATCH
        return streams.kafka_messages(
            spark, args.kafka, args.topic, args.start or streams.LATEST, limit, options
        )
    position = streams.StartPosition(
        spark, args.store, args.text or args.folder, args.start or streams.EARLIEST
    )
    limit = args.max_batch or streams.BACKLOG_BYTES_PER_BATCH
    if args.text:
        return position.apply(streams.text_messages(spark, args.text, limit))
    return position.apply(
        streams.file_stream(spark, args.folder, SCHEMAS["ads_log"], limit)
    )


def _load_warehouse(args: argparse.Namespace) -> None:
    """Load the action log and the master tables into a catalog database."""
    spark = open_session("shoptrail load", hive=True)
    load_warehouse(
        ParquetTables(spark, args.input), args.database, args.location, args.tables
    )


def _import_delivery(args: argparse.Namespace) -> None:
    """Import a delivery of the action log, then publish and print the category and conversion reports."""
    spark = open_session("shoptrail import")
    imported_log = ImportedLog(ParquetTables(spark, args.input), args.store)
    imported_log.check("user_info")
    Condition.from_json(args.condition)
    if not imported_log.add(
        args.delivery.rstrip("/"), spark.read.parquet(args.delivery)
    ):
        log.info("%s was imported before", args.delivery)
    imported_log.publish_reports(
        _create_destination(spark, args.output), args.condition
    )


def _erase_users(args: argparse.Namespace) -> None:
    """Erase users from the master data, both logs, the blacklist and the user counters."""
    spark = open_session("shoptrail erase")
    print_report(
        "Receipt",
        erase_users(spark.read.parquet(args.users), args.tables, args.journal),
    )


def _score(args: argparse.Namespace) -> None:
    """Score new sessions or ad users with a saved model."""
    tables = ParquetTables(open_session("shoptrail score"), args.input)
    if args.kind == "payment":
        scores = score_sessions(tables.actions, tables.users, args.model)
    else:
        scores = score_users(tables.ad_clicks, args.model)
    _output_report(f"{args.kind}_scores", scores, args.output)


def _run_query(args: argparse.Namespace) -> None:
    """Run a built-in query."""
    spark = open_session(f"shoptrail {args.name}")
    with temporary_defaults(
        spark, {STORE_SETTING: f"{args.store}/{args.name}"} if args.store else {}
    ):
        result = all_queries()[args.name](spark, args.input)
    _output_report(
        args.name,
        result if args.limit is None else result.limit(args.limit),
        args.output,
    )


def _output_report(name: str, df: DataFrame, output: str | None) -> None:
    if output:
        ReportFolder(df.sparkSession, output).refresh(name, df)
    else:
        print_report(name, df)


def _list_queries(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30}{query.__doc__.splitlines()[0]}")
