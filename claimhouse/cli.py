"""Command-line interface for the batch pipeline, layer maintenance, streaming jobs and named queries.

Settings are Spark options under ``spark.claimhouse.``, passed to spark-submit or with ``--conf``. Keep the salt and the
database password in a properties file, because command lines are visible to other users of the machine.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimhouse.models import queries as models
from claimhouse.operators import queries as layers
from claimhouse.operators.bronze import build_bronze
from claimhouse.plans import queries as jobs
from claimhouse.plans.erasure import erase, exclude_erased
from claimhouse.plans.etl import run_etl
from claimhouse.plans.file_ledger import IncrementalBronze
from claimhouse.plans.layers import run_bronze
from claimhouse.plans.loads import load_feed, load_summary
from claimhouse.plans.upsert import IncrementalClaimKpis, RecordStore, merge_feed
from claimhouse.quality import queries as quality
from claimhouse.reports import queries as reports
from claimhouse.session import start_session
from claimhouse.settings import PREFIX, Settings
from claimhouse.sinks.partitioned import MonthlyBronze, sale_month
from claimhouse.sources.inbound import InboundFolder
from claimhouse.sources.streams import read_table_stream
from claimhouse.sources.tables import (
    read_feed,
    read_records,
    read_records_and_feed,
    read_erasure_requests,
)
from claimhouse.streaming import queries as streams
from claimhouse.streaming.alerts import ClaimAlertStream
from claimhouse.streaming.figures import (
    ClaimKpiStream,
    CustomerDistributionStream,
    DailyRevenueStream,
)
from claimhouse.streaming.job import StreamJob
from claimhouse.streaming.layers import BronzeStream, SilverStream

MAX_DISPLAY_ROWS = 50
STREAMS = (
    "bronze",
    "silver",
    "claim_kpis",
    "daily_revenue",
    "claim_alerts",
    "customer_distributions",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("claimhouse").setLevel(logging.INFO)
    options = dict(args.conf) | ({f"{PREFIX}root": args.root} if args.root else {})
    args.command(start_session(args.master, options), args)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (jobs, layers, quality, reports, streams, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the full batch pipeline, from the inbound files to the CSV exports and database tables."""
    etl_run = run_etl(spark, Settings.from_session(spark), args.resume)
    _show(etl_run.key_figures)
    if args.check:
        _show(etl_run.control_totals())


def _bronze(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build, save and export only the bronze layer; 'run --resume' finishes the batch from there."""
    run_bronze(spark, Settings.from_session(spark))


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest files that have landed since the last run into the incremental bronze layer."""
    settings = Settings.from_session(spark)
    store = IncrementalBronze(spark, settings.incremental_bronze, settings.salt)
    store.ingest(InboundFolder(spark, settings.inbound))
    _show(store.ledger().groupBy("status").count())


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one or all monthly bronze partitions from the records and feed, excluding erased data subjects."""
    settings = Settings.from_session(spark)
    layer = MonthlyBronze(spark, settings.monthly_bronze)
    bronze_df = build_bronze(
        read_records_and_feed(spark, args.data_dir), salt=settings.salt
    )
    requests_df = read_erasure_requests(spark, args.data_dir)
    if args.month:
        month_df = bronze_df.filter(sale_month() == args.month)
        layer.rebuild_month(
            exclude_erased(month_df, requests_df, settings.salt),
            args.month,
            args.run_number,
        )
    else:
        layer.store(
            exclude_erased(bronze_df, requests_df, settings.salt), args.run_number
        )
    _show(layer.summary().orderBy("sale_month"))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply erasure requests to the month-partitioned bronze layer and write the receipts."""
    settings = Settings.from_session(spark)
    receipts_df = erase(
        MonthlyBronze(spark, settings.monthly_bronze),
        read_erasure_requests(spark, args.data_dir),
        settings.salt,
    )
    receipts_df.write.parquet(
        f"{settings.root}/reports/erasure_receipts/run_date={settings.run_date}",
        mode="append",
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert each completed month of the feed into the record store and the per-policy claim KPIs."""
    settings = Settings.from_session(spark)
    records_df = read_records(spark, args.data_dir)
    feed_df = _filter_completed_months(read_feed(spark, args.data_dir), settings)
    merge_feed(
        RecordStore(spark, settings.record_store, settings.salt), records_df, feed_df
    )
    merge_feed(IncrementalClaimKpis(spark, settings.claim_figures), records_df, feed_df)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each completed month of the feed into the database, skipping months that are already loaded."""
    settings = Settings.from_session(spark)
    if not settings.database:
        raise ValueError(f"Set {PREFIX}jdbc.url to the database that is to be loaded.")
    load_feed(
        settings.database,
        _filter_completed_months(read_feed(spark, args.data_dir), settings),
        settings.salt,
    )
    _show(load_summary(settings.database).orderBy("load_id"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream new files from a table's directory, resuming from the last checkpoint."""
    _create_stream_job(spark, args.name, args.data_dir).start(
        args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a directory of tables, and write the result or show the first rows."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


def _create_stream_job(spark: SparkSession, name: str, data_dir: str) -> StreamJob:
    settings = Settings.from_session(spark)
    source = read_table_stream(
        spark, data_dir, "policy_lines" if name == "bronze" else "policy_feed"
    )
    stream_dir = f"{settings.root}/streams/{name}"
    match name:
        case "bronze":
            return BronzeStream(source, stream_dir, settings.salt)
        case "silver":
            return SilverStream(source, stream_dir, salt=settings.salt)
        case "claim_kpis":
            return ClaimKpiStream(source, stream_dir)
        case "daily_revenue":
            return DailyRevenueStream(source, stream_dir)
        case "claim_alerts":
            return ClaimAlertStream(source, read_records(spark, data_dir), stream_dir)
        case _:
            return CustomerDistributionStream(source, stream_dir)


def _filter_completed_months(feed_df: DataFrame, settings: Settings) -> DataFrame:
    return feed_df.filter(feed_df["received_at"] < settings.run_date.replace(day=1))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=40)


def _option(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _month(text: str) -> str:
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, reads_tables: bool = True, **parser_kwargs: object
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **parser_kwargs
        )
        subparser.set_defaults(command=handler)
        if reads_tables:
            subparser.add_argument(
                "--data-dir", required=True, help="folder that holds the Parquet tables"
            )
        subparser.add_argument(
            "--root", help="folder that holds inbound, outbound and the stored layers"
        )
        subparser.add_argument(
            "--master", help="Spark master, if spark-submit does not give one"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_option,
            metavar="KEY=VALUE",
            help="a setting",
        )
        return subparser

    run_parser = add_command("run", _run, reads_tables=False)
    run_parser.add_argument(
        "--resume",
        action="store_true",
        help="start from the saved bronze, if it is complete",
    )
    run_parser.add_argument(
        "--check",
        action="store_true",
        help="read all outputs back and show their control totals",
    )
    add_command("bronze", _bronze, reads_tables=False)
    add_command("ingest", _ingest, reads_tables=False)

    backfill_parser = add_command("backfill", _backfill)
    backfill_parser.add_argument(
        "--month",
        type=_month,
        metavar="YYYY-MM",
        help="the month to replace (default: all)",
    )
    backfill_parser.add_argument(
        "--run-number", type=int, default=1, help="stamped on the rows that are written"
    )
    add_command("erase", _erase)
    add_command("merge", _merge)
    add_command("load", _load)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute' (default: stop when caught up)",
    )

    queries = discover_queries()
    query_help = "\n".join(
        f"  {name:33}{function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    query_parser = add_command(
        "query",
        _query,
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries listed below"
    )
    query_parser.add_argument(
        "--output", help="new folder for the whole result as Parquet"
    )
    return parser
