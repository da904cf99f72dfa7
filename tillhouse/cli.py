"""The command line: one subcommand per job, for cron or any other scheduler to call."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.catalog import discover_queries
from tillhouse.plans.changes import commit_sql_inserts
from tillhouse.plans.corrections import correct_transactions
from tillhouse.plans.daily import run_daily
from tillhouse.plans.database import copy_warehouse, database_options, publish_new
from tillhouse.plans.erasure import erase_users
from tillhouse.plans.inferred import TEXT_COLUMNS, load_inferred
from tillhouse.plans.landing import LandingZone
from tillhouse.plans.late import file_differences, load_new_files, unrecorded_files
from tillhouse.plans.loading import LoadResult, load_days
from tillhouse.plans.lookups import refresh_lookups, initialize_warehouse
from tillhouse.plans.maintenance import compact, link_vouchers, normalise_voucher_codes
from tillhouse.plans.repairs import replay_repairs
from tillhouse.plans.staging import stage_feed, stage_inferred
from tillhouse.plans.strict import load_batches_atomically
from tillhouse.quality.deliveries import get_delivery_calendar
from tillhouse.schema import FEED_REPAIRS, FEEDS, TABLES, TRANS_FEED, Feed
from tillhouse.session import start_session
from tillhouse.sources.jdbc import SETTINGS_PREFIX, Database, open_database
from tillhouse.sources.lake import Lake
from tillhouse.streaming.ingest import FileIngest, NoticeIngest

_FEEDS = {feed.name: feed for feed in FEEDS}
_TABLES = {table.name: table for table in TABLES}
_DEFAULT_NAMESPACE = "wallet"


def _resolve_feeds(args: argparse.Namespace) -> dict[str, Feed]:
    feeds = dict(_FEEDS)
    for name, header, column in args.alias:
        feeds[name] = feeds[name].with_aliases(**{header: column})
    return feeds


def _get_days_by_feed(args: argparse.Namespace) -> dict[Feed, list[date]]:
    return {
        feed: getattr(args, name)
        for name, feed in _resolve_feeds(args).items()
        if getattr(args, name)
    }


def _print_outcome(outcome: LoadResult) -> None:
    for feed, days in outcome.items():
        for day, (read, valid, written) in sorted(days.items()):
            print(f"{feed.name} {day}: {read} read, {valid} valid, {written} written")
    if not any(outcome.values()):
        print("Nothing to load")


def _print_report(report: DataFrame) -> None:
    """Every row of a report that is bounded by the calendar, tab-separated."""
    print(*report.columns, sep="\t")
    for row in report.toLocalIterator():
        print(*row, sep="\t")


def _open_configured_database(lake: Lake) -> AbstractContextManager[Database]:
    if not lake.spark.conf.get(f"{SETTINGS_PREFIX}url", None):
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to the database to write to")
    return open_database(lake.spark)


def _setup(lake: Lake, args: argparse.Namespace) -> None:
    """Create missing tables and insert what is new in the lookup files."""
    initialize_warehouse(lake.warehouse)
    for table, inserted in refresh_lookups(lake).items():
        print(f"{table}: {inserted} inserted")


def _daily(lake: Lake, args: argparse.Namespace) -> None:
    """Stage and load the late and changed files of recorded days, and then each feed's next batch."""
    feeds = list(_resolve_feeds(args).values())
    with (
        _open_configured_database(lake) if args.database else nullcontext()
    ) as database:
        options = database_options(database) if database else {}
        late = load_new_files(lake, feeds, only_late=True, **options)
        due = run_daily(lake, feeds, catch_up=args.catch_up, **options)
    _print_outcome({feed: late.get(feed, {}) | due.get(feed, {}) for feed in feeds})


def _replay(lake: Lake, args: argparse.Namespace) -> None:
    """Load mended quarantine rows as corrections to their batches."""
    repairs = lake.spark.read.schema(FEED_REPAIRS.ddl).parquet(args.repairs)
    with (
        _open_configured_database(lake) if args.database else nullcontext()
    ) as database:
        _print_outcome(
            replay_repairs(
                lake, repairs, **database_options(database) if database else {}
            )
        )


def _correct(lake: Lake, args: argparse.Namespace) -> None:
    """Apply staged days of transactions as corrections, keeping the earlier versions."""
    with (
        _open_configured_database(lake) if args.database else nullcontext()
    ) as database:
        options = database_options(database, correcting=True) if database else {}
        _print_outcome(
            {
                TRANS_FEED: correct_transactions(
                    lake, lake.staging(TRANS_FEED).read(args.days), **options
                )
            }
        )


def _pending(lake: Lake, args: argparse.Namespace) -> None:
    """List the data files that are new, or were extended, replaced or renamed since they were loaded."""
    files = file_differences(lake) if args.missing else unrecorded_files(lake)
    _print_report(files.select("file_path", "file_state", "size").orderBy("file_path"))


def _erase(lake: Lake, args: argparse.Namespace) -> None:
    """Erase users from the tables, their earlier versions and the staged batches."""
    print(
        f"{erase_users(lake, lake.spark.read.parquet(args.requests).select('userid'))} rows erased"
    )


def _sql(lake: Lake, args: argparse.Namespace) -> None:
    """Run a statement on the named tables. What it inserts is then held to their constraints."""
    lake = Lake(
        lake.spark, lake.root, args.source, args.namespace or _DEFAULT_NAMESPACE
    )
    lake.sql_tables.follow(lake.warehouse.snapshot())
    session = lake.spark.newSession()
    session.catalog.setCurrentDatabase(lake.sql_tables.namespace)
    session.sql(args.statement).show(truncate=False)
    commit_sql_inserts(lake)


def _stage(lake: Lake, args: argparse.Namespace) -> None:
    """Convert the given days of each feed to Parquet, or all days of all feeds."""
    days = _get_days_by_feed(args) or dict.fromkeys(_resolve_feeds(args).values())
    if args.infer:
        _print_report(
            stage_inferred(lake, days, TEXT_COLUMNS).orderBy(
                "feed", "batch_date", "column_name"
            )
        )
        return
    for feed, asked in days.items():
        for day, staged in stage_feed(lake, feed, asked).items():
            print(
                f"{feed.name} {day}: {staged.rows} staged, {staged.rejected} rejected"
            )


def _load(lake: Lake, args: argparse.Namespace) -> None:
    """Load the given staged days of each feed into the warehouse."""
    if args.strict:
        batches = {
            feed: lake.staging(feed).read(days)
            for feed, days in _get_days_by_feed(args).items()
        }
        _print_report(load_batches_atomically(lake, batches))
    else:
        _print_outcome(
            (load_inferred if args.infer else load_days)(lake, _get_days_by_feed(args))
        )


def _land(lake: Lake, args: argparse.Namespace) -> None:
    """Copy the staged batches that an archive lacks into it, unchecked."""
    _print_outcome(
        LandingZone(lake.spark, args.archive).land(
            {feed: lake.feed(feed) for feed in FEEDS}
        )
    )


def _calendar(lake: Lake, args: argparse.Namespace) -> None:
    """Show what each feed delivered on each day, latest first."""
    _print_report(
        get_delivery_calendar(lake.source).orderBy(
            "batch_date", "feed", ascending=[False, True]
        )
    )


def _ingest(lake: Lake, args: argparse.Namespace) -> None:
    """Stage and load one feed's new files as a stream."""
    FileIngest(
        lake, _resolve_feeds(args)[args.feed], by_name=args.by_name, load=True
    ).run(every=args.every)


def _notices(lake: Lake, args: argparse.Namespace) -> None:
    """Stage and load the files that arrival notices name, listing no source folder."""
    NoticeIngest(lake, list(_resolve_feeds(args).values()), load=True).run(
        every=args.every
    )


def _tidy(lake: Lake, args: argparse.Namespace) -> None:
    """Normalise voucher codes, link vouchers to users or compact tables."""
    if args.normalise_vouchers:
        normalise_voucher_codes(lake.warehouse)
    if args.link_vouchers:
        link_vouchers(lake.warehouse)
    for name in args.compact:
        compact(lake.warehouse, _TABLES[name])


def _publish(lake: Lake, args: argparse.Namespace) -> None:
    """Copy the warehouse with all its constraints, or one table on its own, to the database that the settings name."""
    with _open_configured_database(lake) as database:
        if table := _TABLES.get(args.table):
            print(
                f"{publish_new(database, table, lake.table(table)).count()} rows held back for an over-long key"
            )
        else:
            _print_report(
                copy_warehouse(database, lake).groupBy("table_name", "outcome").count()
            )


def _query(lake: Lake, args: argparse.Namespace) -> None:
    """Run a report, model, stream or trial run on a lake or an export."""
    query = discover_queries()[args.name]
    resumable = (
        "state" in inspect.signature(query).parameters and lake.warehouse.version() > 0
    )
    result = query(
        lake.spark,
        lake.root,
        **({"state": lake.stream_path(args.name)} if resumable else {}),
    )
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    commands = parser.add_subparsers(required=True)

    def command(job, *, dated: bool = False) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        sub.set_defaults(job=job)
        sub.add_argument("root", help="the data folder")
        sub.add_argument(
            "--source", help="the folder of delivered files, if it is not ROOT/source"
        )
        sub.add_argument(
            "--namespace",
            help="keep the tables under SQL names in this database of Spark's catalog",
        )
        sub.add_argument(
            "--alias",
            nargs=3,
            action="append",
            default=[],
            metavar=("FEED", "HEADER", "COLUMN"),
            help="accept another header name for a column",
        )
        for name in _FEEDS if dated else ():
            sub.add_argument(
                f"--{name}", nargs="+", type=date.fromisoformat, metavar="DATE"
            )
        return sub

    command(_setup)
    command(_calendar)
    command(_land).add_argument(
        "archive", help="the folder that keeps every batch as it came"
    )
    command(_stage, dated=True).add_argument(
        "--infer", action="store_true", help="infer each day's column types"
    )
    command(_publish).add_argument("table", nargs="?", choices=_TABLES)
    command(_pending).add_argument(
        "--missing", action="store_true", help="also list loaded files that are gone"
    )
    command(_erase).add_argument("requests", help="Parquet with a userid column")
    command(_sql).add_argument("statement")

    daily = command(_daily)
    replay = command(_replay)
    correct = command(_correct)
    daily.add_argument(
        "--catch-up", action="store_true", help="make all runs that are due at once"
    )
    replay.add_argument(
        "repairs", help="Parquet with feed, batch_date and the feeds' staged columns"
    )
    correct.add_argument("days", nargs="+", type=date.fromisoformat, metavar="DATE")
    for sub in (daily, replay, correct):
        sub.add_argument(
            "--database",
            action="store_true",
            help="write the loaded rows to the database too",
        )

    load = command(_load, dated=True).add_mutually_exclusive_group()
    load.add_argument(
        "--strict", action="store_true", help="reject a batch for one bad row"
    )
    load.add_argument(
        "--infer", action="store_true", help="load what was staged with inferred types"
    )

    ingest = command(_ingest)
    ingest.add_argument("feed", choices=_FEEDS)
    ingest.add_argument(
        "--by-name",
        action="store_true",
        help="match columns by header name, not by position",
    )
    for sub in (ingest, command(_notices)):
        sub.add_argument(
            "--every", help="keep watching at this interval, such as '2 minutes'"
        )

    tidy = command(_tidy)
    tidy.add_argument("--normalise-vouchers", action="store_true")
    tidy.add_argument("--link-vouchers", action="store_true")
    tidy.add_argument(
        "--compact", nargs="+", default=[], choices=_TABLES, metavar="TABLE"
    )

    query = command(_query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--out",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    args.job(
        Lake(spark or start_session(), args.root, args.source, args.namespace), args
    )
