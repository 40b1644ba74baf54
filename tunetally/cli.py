"""Artist leaderboards from social posts: the three live programs, table upkeep, and ready-made jobs."""

import importlib
import inspect
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tunetally import plans, schemas, settings
from tunetally.functions.window import TrailingWindow
from tunetally.operators import maintenance
from tunetally.operators.catalog import get_latest_metadata
from tunetally.operators.leaderboard import leaderboard, summary
from tunetally.session import build_session
from tunetally.sources.catalog import LiveCatalog, read_catalog
from tunetally.sources.keyed_table import KeyedTable
from tunetally.sources.share_table import ShareTable, ensure_share_table
from tunetally.sources.topics import EARLIEST, LATEST, Topic, read_posts, resolve_topic
from tunetally.streaming.dashboard import (
    SNAPSHOTS_LAYOUT,
    start_refreshing,
    create_tick_stream,
)
from tunetally.streaming.feed import start_publishing
from tunetally.streaming.ingest import start_ingest
from tunetally.streaming.queries import CATCH_UP_TRIGGER, Trigger, every

_MAX_DISPLAY_ROWS = 50


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the links of matching posts from the feed to a topic."""
    lines = read_posts(spark, _build_source_topic(args.feed, args), streaming=True)
    topic = resolve_topic(args.topic)
    start_publishing(
        lines,
        topic,
        args.checkpoint,
        args.phrases,
        args.languages,
        _build_trigger(args),
    ).awaitTermination()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Store the shares of a topic in the share table, and keep its files compact."""
    table = ensure_share_table(spark, args.database, args.table, args.shares)
    topic = _build_source_topic(args.topic, args)
    catalog = LiveCatalog(spark, args.catalog, args.catalog_format)
    start_ingest(
        topic, catalog, table, args.checkpoint, _build_trigger(args), args.batch_log
    ).awaitTermination()


def update_catalog(spark: SparkSession, args: Namespace) -> None:
    """Merge metadata responses into the published catalog. A running ingest sees them from its next batch on."""
    catalog = LiveCatalog(spark, args.catalog, args.catalog_format)
    if args.initial:
        catalog.start_from(read_catalog(spark, args.initial, args.catalog_format))
    catalog.update(
        get_latest_metadata(
            spark.read.schema(schemas.TRACK_RESPONSES).parquet(args.responses)
        )
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Write a snapshot of chart and total every few seconds, also before the first share is stored."""
    table = ShareTable(spark, args.shares)
    snapshots = KeyedTable(spark, args.snapshots, SNAPSHOTS_LAYOUT)
    ticks = create_tick_stream(spark, args.every)
    trigger = every(args.every)
    start_refreshing(
        ticks,
        table.read,
        snapshots,
        args.checkpoint,
        _build_window(args),
        args.top,
        trigger,
    ).awaitTermination()


def chart(spark: SparkSession, args: Namespace) -> None:
    """Print the total and the chart at one query time."""
    as_of = args.as_of or datetime.now(UTC)
    window = _build_window(args)
    shares = _open_table_for_read(spark, args).read_for(as_of, window)
    summary(shares, as_of, window).show(truncate=False)
    leaderboard(shares, as_of, window, args.top).show(args.top, truncate=False)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Merge the shares of archived posts into the share table."""
    table = ensure_share_table(spark, args.database, args.table, args.shares)
    posts = spark.read.schema(schemas.POSTS).parquet(args.posts)
    catalog = read_catalog(spark, args.catalog, args.catalog_format)
    _show(
        maintenance.backfill(
            table, posts, catalog, args.phrases, args.languages
        ).orderBy("hour_start")
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the share table's small files as large ones."""
    _show(maintenance.compact(_open_table_for_write(spark, args)).orderBy("hour_start"))


def roll_up(spark: SparkSession, args: Namespace) -> None:
    """Move the share table's old rows into hourly totals."""
    maintenance.roll_up(_open_table_for_write(spark, args), args.hourly, args.before)


def retired(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that the share table no longer uses, for a retention job to delete."""
    for path in _open_table_for_read(spark, args).retired_folders():
        print(path)


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the share table as JSON lines by day, in place of the last export."""
    maintenance.export_json(_open_table_for_read(spark, args).read(), args.target)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job over a folder of tables."""
    job = discover_jobs()[args.job]
    options = {
        name: value
        for name in ("output", "as_of", "cut_off")
        if (value := getattr(args, name))
    }
    if unknown := sorted(options.keys() - inspect.signature(job).parameters.keys()):
        raise SystemExit(f"{args.job} does not take {', '.join(unknown)}")
    result = job(spark, args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        _show(result)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs in ``tunetally.plans`` by name."""
    modules = (
        importlib.import_module(f"{plans.__name__}.{name}")
        for name in plans.JOB_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    args = _parser().parse_args(arguments)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tunetally").setLevel(logging.INFO)
    args.action(spark or build_session(), args)


def _show(rows: DataFrame) -> None:
    rows.show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_trigger(args: Namespace) -> Trigger:
    return CATCH_UP_TRIGGER if args.once else every(args.every)


def _build_source_topic(address: str, args: Namespace) -> Topic:
    return resolve_topic(address).consumed_with(
        dict(args.option), args.start, args.batch_limit
    )


def _position(text: str) -> str | datetime:
    return text if text in (EARLIEST, LATEST) else datetime.fromisoformat(text)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_window(args: Namespace) -> TrailingWindow:
    return TrailingWindow(args.minutes, args.lag)


def _open_table_for_read(spark: SparkSession, args: Namespace) -> ShareTable:
    table = ShareTable(spark, args.shares)
    if not table.root.exists():
        raise SystemExit(f"There is no share table at {args.shares}")
    return table


def _open_table_for_write(spark: SparkSession, args: Namespace) -> ShareTable:
    return ensure_share_table(
        spark, args.database, args.table, _open_table_for_read(spark, args).root.path
    )


def _parser() -> ArgumentParser:
    location, name, catalog, filters, window, checkpoint, once = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    location.add_argument("--shares", required=True, help="folder of the share table")
    name.add_argument(
        "--database", default="tunetally", help="database of the share table"
    )
    name.add_argument("--table", default="shares", help="name of the share table")
    catalog.add_argument("--catalog", required=True, help="path of the track catalog")
    catalog.add_argument(
        "--catalog-format",
        default="parquet",
        choices=["parquet", "json"],
        help="its format",
    )
    filters.add_argument(
        "--phrases",
        nargs="+",
        default=settings.PHRASES,
        help="a post needs all words of one",
    )
    filters.add_argument(
        "--languages", nargs="*", default=settings.LANGUAGES, help="none allows all"
    )
    window.add_argument(
        "--minutes",
        type=int,
        default=settings.WINDOW_MINUTES,
        help="length of the window",
    )
    window.add_argument(
        "--lag",
        type=int,
        default=settings.BATCH_SECONDS,
        help="seconds that the window lags",
    )
    window.add_argument(
        "--top", type=int, default=settings.CHART_LENGTH, help="length of the chart"
    )
    checkpoint.add_argument(
        "--checkpoint", required=True, help="folder for this job's progress"
    )
    once.add_argument(
        "--once", action="store_true", help="catch up with the input, then stop"
    )
    consumer = ArgumentParser(add_help=False)
    consumer.add_argument(
        "--start",
        type=_position,
        default=EARLIEST,
        help="earliest, latest, or an ISO arrival time",
    )
    consumer.add_argument(
        "--batch-limit",
        type=int,
        help="most Kafka messages, or files of a folder, per batch",
    )
    consumer.add_argument(
        "--option",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="setting of the source",
    )

    parser = ArgumentParser(prog="tunetally", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(
        action: Callable[[SparkSession, Namespace], None], *groups: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            parents=groups,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        added.set_defaults(action=action)
        return added

    address = "kafka://host:port/name, a folder of JSON lines, or a *.parquet capture"
    time = {"type": datetime.fromisoformat, "help": "ISO time; UTC if it has no zone"}

    options = command(publish, filters, checkpoint, once, consumer)
    options.add_argument("feed", help=address)
    options.add_argument("topic", help="kafka://host:port/name, or a folder")
    options.add_argument("--every", type=int, default=1, help="seconds between batches")

    options = command(ingest, location, name, catalog, checkpoint, once, consumer)
    options.add_argument("topic", help=address)
    options.add_argument(
        "--batch-log", help="folder for each batch's size and file counts"
    )
    options.add_argument(
        "--every",
        type=int,
        default=settings.BATCH_SECONDS,
        help="seconds between batches",
    )

    options = command(update_catalog, catalog)
    options.add_argument(
        "responses",
        help="path of the Parquet responses, all newer than those merged before",
    )
    options.add_argument(
        "--initial", help="plain catalog to start from if none has been published yet"
    )

    options = command(refresh, location, window, checkpoint)
    options.add_argument(
        "--snapshots", required=True, help="folder of the snapshot table"
    )
    options.add_argument(
        "--every",
        type=int,
        default=settings.REFRESH_SECONDS,
        help="seconds between snapshots",
    )

    command(chart, location, window).add_argument("--as-of", **time)
    command(backfill, location, name, catalog, filters).add_argument(
        "posts", help="path of the Parquet posts"
    )
    command(compact, location, name)

    options = command(roll_up, location, name)
    options.add_argument(
        "--hourly", required=True, help="folder of this share table's hourly totals"
    )
    options.add_argument("--before", required=True, **time)

    command(retired, location)
    command(export, location).add_argument("target", help="folder of the export")

    commands.add_parser("jobs", help="List the ready-made jobs.")
    options = command(run)
    options.add_argument(
        "job", choices=discover_jobs(), metavar="job", help="see the jobs command"
    )
    options.add_argument("data_dir", help="folder of the input tables")
    options.add_argument("--output", help="folder for the tables that the job keeps")
    options.add_argument("--as-of", **time)
    options.add_argument("--cut-off", **time)
    options.add_argument(
        "--save",
        help="new folder to write the result to as Parquet, instead of printing it",
    )
    return parser
