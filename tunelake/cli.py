"""CLI for running jobs manually or from a scheduler. Locations come from TUNELAKE_* environment variables."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from tunelake import schemas, workspace
from tunelake.config import Settings, SettingsError
from tunelake.functions.clock import HOUR, utc_now
from tunelake.maintenance import upkeep
from tunelake.maintenance.erasure import cancelled_users, erase_users
from tunelake.maintenance.lake import compact_lake
from tunelake.maintenance.leftovers import GRACE_PERIOD, find_unused_files
from tunelake.plans import incremental, reseed, star
from tunelake.quality.messages import start_quarantine, audit_topic_offsets
from tunelake.quality.replay import start_replay
from tunelake.session import get_session
from tunelake.sources import catalog, files, rides, seeds, sinks, staging, topics
from tunelake.sources.day_table import read_time_range
from tunelake.sources.journal import exclusive_run
from tunelake.streaming import ingest, jobs
from tunelake.streaming.listens import ENRICHED_LISTENS, start_enrichment

_QUERY_PACKAGES = (
    "sources",
    "streaming",
    "plans",
    "maintenance",
    "quality",
    "analytics",
    "learning",
)
_MAX_DISPLAY_ROWS = 100
_CANCELLED = "cancelled"

Job = Callable[[SparkSession, Settings, argparse.Namespace], DataFrame | None]
Argument = tuple[str, dict]


@dataclass(frozen=True)
class Command:
    """A job with its required settings and CLI arguments."""

    job: Job
    needs: Sequence[str]
    arguments: Sequence[Argument]


COMMANDS: dict[str, Command] = {}


def _register_command(
    name: str, required_settings: str, *arguments: Argument
) -> Callable[[Job], Job]:
    """Register a job with its required settings. Any DataFrame it returns is shown, or saved with ``--output``."""

    def register(job: Job) -> Job:
        COMMANDS[name] = Command(job, required_settings.split(), arguments)
        return job

    return register


def _arg(flag: str, **options: object) -> Argument:
    return flag, options


def _trigger_args(default: str) -> tuple[Argument, Argument]:
    return (
        _arg("--every", default=default, help=f"trigger interval (default: {default})"),
        _arg(
            "--once",
            dest="every",
            action="store_const",
            const=None,
            help="catch up, then end",
        ),
    )


_STRICT_ARG = _arg(
    "--strict", action="store_true", help="fail on song text that can't be repaired"
)
_STATE_CODES_ARG = _arg("state_codes", help="CSV file of state codes")
_RUN_DATE_ARG = _arg(
    "--run-date",
    type=date.fromisoformat,
    help="last day of the calendar (default: today)",
)
_NOW_ARG = _arg(
    "--now", type=datetime.fromisoformat, help="UTC time to act as of (default: now)"
)
_LIVE_TABLE_ARG = _arg(
    "table", choices=[*jobs.LAKE_LIVE_TABLES, jobs.LATE_MESSAGES_TABLE]
)
_OUTPUT_ARG = _arg(
    "--output",
    help=f"a new folder for the whole result as Parquet (default: show {_MAX_DISPLAY_ROWS} rows)",
)


def _save_or_show(rows: DataFrame, output_path: str | None) -> None:
    if output_path:
        rows.write.parquet(output_path)
    else:
        rows.show(_MAX_DISPLAY_ROWS, truncate=False)


def _parse_hours(text: str) -> timedelta:
    return float(text) * HOUR


@_register_command(
    "ingest-lake",
    "broker lake checkpoints",
    *_trigger_args(ingest.LAKE_TRIGGER),
    _arg("--output-mode", default="append"),
    _arg(
        "--gather-hours",
        action="store_true",
        help="shuffle each batch by event time to write far fewer files",
    ),
    _STRICT_ARG,
)
def _ingest_lake(spark, settings, args):
    """Stream the three event topics into hourly partitions in the lake."""
    broker = settings.open_broker()
    lake = settings.open_lake(spark)
    ingest.ingest_to_lake(
        broker,
        lake,
        schemas.EVENT_SCHEMAS,
        args.every,
        args.output_mode,
        args.strict,
        args.gather_hours,
    )


@_register_command(
    "ingest-table",
    "broker checkpoints table",
    *_trigger_args(ingest.TABLE_TRIGGER),
    _STRICT_ARG,
)
def _ingest_table(spark, settings, args):
    """Stream the listens topic into the table partitioned by day."""
    table = settings.open_table(spark)
    ingest.ingest_to_table(
        settings.open_broker(),
        table,
        settings.table_checkpoint,
        args.every,
        args.strict,
    )


@_register_command(
    "quarantine",
    "broker checkpoints",
    _arg("output"),
    *_trigger_args(ingest.LAKE_TRIGGER),
)
def _quarantine(spark, settings, args):
    """Validate event messages and route them to the accepted or quarantined output."""
    messages = settings.open_broker().stream(spark, list(schemas.EVENT_SCHEMAS))
    sinks.await_streams(
        [
            start_quarantine(
                messages, args.output, f"{settings.checkpoints}/quarantine", args.every
            )
        ]
    )


@_register_command(
    "replay",
    "checkpoints",
    _arg("quarantine", help="the folder that the quarantine command writes to"),
)
def _replay(spark, settings, args):
    """Replay quarantined messages with repairable numeric fields into the accepted output."""
    sinks.await_streams(
        [start_replay(spark, args.quarantine, f"{settings.checkpoints}/replay")]
    )


@_register_command(
    "preview-topic",
    "broker",
    _arg("--topic", default=schemas.RIDES_TOPIC),
    _arg(
        "--schema",
        default=catalog.schema_to_ddl(schemas.RIDE_SCHEMA),
        help="fields as 'name type, ...'",
    ),
    _arg("--start", choices=[topics.EARLIEST, topics.LATEST], default=topics.LATEST),
    *_trigger_args("5 seconds"),
)
def _preview_topic(spark, settings, args):
    """Stream records from any JSON topic to the console."""
    df = ingest.stream_json(
        spark,
        settings.open_broker(),
        args.topic,
        StructType.fromDDL(args.schema),
        args.start,
    )
    sinks.await_streams(
        [sinks.write_console(df, workspace.new_folder(spark, "preview"), args.every)]
    )


@_register_command(
    "follow",
    "lake warehouse",
    _arg("tables", nargs="+", choices=list(jobs.LAKE_LIVE_TABLES)),
    *_trigger_args(ingest.LAKE_TRIGGER),
)
def _stream_live_tables(spark, settings, args):
    """Keep live tables up to date with the lake."""
    warehouse = settings.open_warehouse(spark)
    lake = settings.open_lake(spark)
    streams = (
        jobs.start_live_table_stream(warehouse, lake, name, args.every)
        for name in args.tables
    )
    sinks.await_streams(streams, until=any if args.every else all)


@_register_command(
    "watch-lateness", "broker warehouse", *_trigger_args(ingest.LAKE_TRIGGER)
)
def _monitor_late_messages(spark, settings, args):
    """Maintain the live table of messages that reach the broker out of order."""
    sinks.await_streams(
        [
            jobs.watch_lateness(
                settings.open_warehouse(spark), settings.open_broker(), args.every
            )
        ]
    )


@_register_command("show-live", "warehouse", _LIVE_TABLE_ARG, _OUTPUT_ARG)
def _show_live(spark, settings, args):
    """Show a live table as of its last completed micro-batch."""
    return jobs.open_live_table(settings.open_warehouse(spark), args.table).read()


@_register_command("compact-live", "warehouse", _LIVE_TABLE_ARG)
def _compact_live(spark, settings, args):
    """Compact the changes written by a live table's micro-batches."""
    warehouse = settings.open_warehouse(spark)
    table = jobs.open_live_table(warehouse, args.table)
    table.compact()
    table.publish(warehouse.name(args.table))


@_register_command("enrich", "lake warehouse", *_trigger_args(ingest.LAKE_TRIGGER))
def _enrich(spark, settings, args):
    """Enrich the lake's listens with catalog IDs and state names from the seeds, and append them to a table."""
    warehouse = settings.open_warehouse(spark)
    listens = settings.open_lake(spark).stream(
        schemas.LISTENS, warehouse.checkpoint(ENRICHED_LISTENS)
    )
    lookups = map(warehouse.read, (seeds.SONGS, seeds.STATE_CODES))
    sinks.await_streams([start_enrichment(warehouse, listens, *lookups, args.every)])


@_register_command("publish-rides", "broker warehouse", _arg("csv"), _NOW_ARG)
def _publish_rides(spark, settings, args):
    """Publish CSV ride records as keyed JSON messages."""
    lines = seeds.read_lines(spark, args.csv)
    rides.publish_rides(
        lines, settings.open_broker(), settings.open_warehouse(spark), args.now
    )


@_register_command(
    "check-topics",
    "broker",
    _arg("topics", nargs="*", help="default: all"),
    _OUTPUT_ARG,
)
def _check_topics(spark, settings, args):
    """Read topics from their earliest to their latest offset and report lost offsets."""
    messages = settings.open_broker().read(spark, args.topics)
    messages.select(*topics.PARTITION, "offset").show(1, truncate=False)
    _save_or_show(
        audit_topic_offsets(messages).orderBy(desc("lost_offsets"), *topics.PARTITION),
        args.output,
    )
    print(f"The topics on {settings.broker} are readable.")


@_register_command("check-table", "table", _OUTPUT_ARG)
def _check_table(spark, settings, args):
    """Check that jobs can create, write and read a table in the catalog. The check is idempotent."""
    namespace = settings.table_name.rpartition(".")[0]
    table_name = f"{namespace}.write_check"
    test_df = spark.sql("SELECT 1L AS id, 'writable' AS message")
    location = settings.raw_location("write_check")
    catalog.ensure_namespace(spark, namespace, settings.raw_location(""))
    spark.sql(
        catalog.build_create_table_ddl(
            table_name, test_df.schema, location, (), settings.table_format
        )
    )
    catalog.insert_if_absent(test_df, table_name, ["id"])
    return spark.table(table_name).orderBy("id")


@_register_command(
    "load-songs",
    "warehouse",
    _arg("csv"),
    _arg("--merge", action="store_true", help="keep other songs"),
)
def _load_songs(spark, settings, args):
    """Overwrite or upsert the song catalog from CSV files."""
    load = seeds.upsert_songs if args.merge else seeds.load_songs
    with (warehouse := settings.open_warehouse(spark)).exclusive():
        load(warehouse, seeds.read_lines(spark, args.csv))


@_register_command(
    "reseed",
    "warehouse",
    _arg("seed", choices=list(reseed.DEPENDENT_DIMENSIONS)),
    _arg("csv"),
    _arg(
        "--seed-only",
        action="store_true",
        help="leave the models to the next hourly run or refresh",
    ),
    _OUTPUT_ARG,
)
def _reseed(spark, settings, args):
    """Reload one seed and its downstream models, and show what changed."""
    warehouse = settings.open_warehouse(spark)
    if args.seed == seeds.SONGS:
        seed_df = seeds.validate_song_lines(
            warehouse, seeds.read_lines(spark, args.csv)
        )
    else:
        seed_df = seeds.read_state_codes(spark, args.csv)
    return reseed.reload_seed(
        warehouse, args.seed, seed_df, with_models=not args.seed_only
    )


@_register_command("load-staging", "lake warehouse")
def _load_staging(spark, settings, args):
    """Load the lake's new files into the three staging tables."""
    with (warehouse := settings.open_warehouse(spark)).exclusive():
        staging.load_events(warehouse, settings.open_lake(spark).folders())


@_register_command(
    "hourly",
    "lake warehouse",
    _STATE_CODES_ARG,
    _RUN_DATE_ARG,
    _arg(
        "--exact-facts",
        action="store_true",
        help="also build the fact tables with one row per event",
    ),
)
def _run_hourly(spark, settings, args):
    """Load the lake's new files, refresh the state lookup and rebuild the star schema."""
    state_codes = seeds.read_state_codes(spark, args.state_codes)
    lake_folders = settings.open_lake(spark).folders()
    star.run_hourly(
        settings.open_warehouse(spark),
        lake_folders,
        state_codes,
        args.run_date,
        args.exact_facts,
    )


@_register_command("refresh", "lake warehouse", _STATE_CODES_ARG, _RUN_DATE_ARG)
def _refresh(spark, settings, args):
    """Incrementally update the star schema with new listens from the lake."""
    state_codes = seeds.read_state_codes(spark, args.state_codes)
    listens_folder = settings.open_lake(spark).folder(schemas.LISTENS)
    incremental.refresh_from_lake(
        settings.open_warehouse(spark), listens_folder, state_codes, args.run_date
    )


@_register_command(
    "erase",
    "lake warehouse",
    _arg(
        "users",
        help=f"Parquet files with a column userid, or '{_CANCELLED}' for all who have cancelled",
    ),
    _OUTPUT_ARG,
)
def _erase(spark, settings, args):
    """Erase users from the lake, staging and the star schema, and list the files pending deletion."""
    lake = settings.open_lake(spark)
    if args.users == _CANCELLED:
        users = cancelled_users(lake.read(schemas.PAGE_VIEWS))
    else:
        users = spark.read.parquet(args.users)
    return erase_users(settings.open_warehouse(spark), lake, users)


@_register_command(
    "maintain",
    "table checkpoints",
    _arg("action", choices=list(upkeep.ACTIONS)),
    _NOW_ARG,
)
def _maintain(spark, settings, args):
    """Compact the listens table's small files, or expire its old snapshots."""
    with exclusive_run(spark, settings.upkeep_lease):
        upkeep.maintain(settings.open_table(spark), args.action, args.now)


@_register_command("nightly", "table checkpoints", _NOW_ARG)
def _run_nightly(spark, settings, args):
    """Compact the listens table, then expire its old snapshots."""
    with exclusive_run(spark, settings.upkeep_lease):
        upkeep.run_daily(settings.open_table(spark), args.now)


@_register_command("snapshots", "table", _OUTPUT_ARG)
def _show_snapshots(spark, settings, args):
    """Show the latest snapshots of the listens table."""
    return upkeep.list_snapshots(settings.open_table(spark)).orderBy(
        "committed_at", ascending=False
    )


@_register_command(
    "backfill",
    "table",
    _arg("first", type=date.fromisoformat),
    _arg("last", type=date.fromisoformat),
)
def _backfill(spark, settings, args):
    """Deduplicate and rewrite the listens table's partitions for a date range."""
    upkeep.backfill_days(settings.open_table(spark), args.first, args.last)


@_register_command(
    "read-range",
    "table",
    _arg("start", type=datetime.fromisoformat),
    _arg("end", type=datetime.fromisoformat),
    _arg("--limit", type=int),
    _OUTPUT_ARG,
)
def _read_range(spark, settings, args):
    """Read listens within a UTC time range."""
    return read_time_range(
        spark, settings.open_table(spark).name, args.start, args.end, args.limit
    )


@_register_command(
    "list-files",
    "",
    _arg("prefix"),
    _arg("--pattern", default="*.parquet"),
    _OUTPUT_ARG,
)
def _list_files(spark, settings, args):
    """Show the path, size and modification time of files under a prefix."""
    return files.list_files(spark, args.prefix, pattern=args.pattern).orderBy("path")


@_register_command(
    "list-unused",
    "",
    _arg(
        "tables",
        help="a folder of stored tables, or a pattern such as 'warehouse/live/*'",
    ),
    _arg(
        "--grace-hours",
        type=_parse_hours,
        default=GRACE_PERIOD,
        help=f"the longest a query takes (default: {GRACE_PERIOD // HOUR})",
    ),
    _NOW_ARG,
    _OUTPUT_ARG,
)
def _list_orphan_files(spark, settings, args):
    """List orphan data files that are no longer referenced by any stored table."""
    return find_unused_files(
        spark, args.tables, args.now or utc_now(), args.grace_hours
    )


@_register_command("compact-lake", "lake", _arg("target"))
def _compact_lake(spark, settings, args):
    """Write a compacted copy of the lake, with the year included in the partition layout."""
    print(compact_lake(settings.open_lake(spark), args.target).root)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Find the public ``(spark, data_dir) -> DataFrame`` functions in the ``queries`` modules."""
    modules = (
        importlib.import_module(f"tunelake.{package}.queries")
        for package in _QUERY_PACKAGES
    )
    expected_annotations = {
        "spark": "SparkSession",
        "data_dir": "str",
        "return": "DataFrame",
    }
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__annotations__ == expected_annotations and not name.startswith("_")
    }


@_register_command(
    "query",
    "",
    _arg("name", choices=sorted(discover_queries()), metavar="name"),
    _arg("data_dir"),
    _OUTPUT_ARG,
)
def _run_query(spark, settings, args):
    """Run a report, check or model on a directory of exported tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _describe_queries() -> None:
    print(
        "\n".join(
            f"{name:36}{query.__doc__}" for name, query in discover_queries().items()
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunelake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.job.__doc__, description=command.job.__doc__
        )
        for flag, options in command.arguments:
            subparser.add_argument(flag, **options)
    subparsers.add_parser(
        "queries", help="List the names that the query command takes."
    )
    return parser


def main(
    argv: Sequence[str] | None = None, env: Mapping[str, str] = os.environ
) -> None:
    """Run the requested command, validating arguments and settings before starting Spark."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        return _describe_queries()
    command = COMMANDS[args.command]
    try:
        settings = Settings.from_env(env)
        settings.require(*command.needs)
    except SettingsError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tunelake").setLevel(logging.INFO)
    spark = get_session(f"tunelake {args.command}", settings=settings.spark_settings())
    if (result := command.job(spark, settings, args)) is not None:
        _save_or_show(result, args.output)
