"""Command-line interface: one subcommand per job, with all paths supplied by the caller."""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from corkboard.operators import sampling
from corkboard.operators.cleaning import STANDARD_RULES, CleaningRules, curate
from corkboard.plans import (
    archiving,
    compaction,
    curation,
    incremental,
    ingest,
    pin_state,
    recovery,
    reprocessing,
    takedown,
)
from corkboard.queries.catalog import all_queries
from corkboard.schema import PIN_FIELDS, REQUEST_SCHEMA, SOURCE_ORDER
from corkboard.session import build_session
from corkboard.sources import dataset
from corkboard.sources.archive import (
    DOCUMENT_PATTERN,
    Archive,
    ListedArchive,
    LooseArchive,
    PackedArchive,
    key_matches,
    write_loose_objects,
)
from corkboard.sources.csv_files import read_pins_csv
from corkboard.sources.database import DatabaseTable
from corkboard.sources.files import FileSource
from corkboard.sources.topic import DEFAULT_NAME, FolderTopic, KafkaTopic, Topic
from corkboard.streaming import aggregates, feed, matching
from corkboard.workspace import materialize

# A command may return a DataFrame, which is previewed and, if --save-to is set, written out.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _load_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except OSError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load_cleaning_rules(path: str) -> CleaningRules:
    return CleaningRules(**_load_json_file(path))


_TOPIC_STREAMS = {
    "archive": feed.start_archiving,
    "watch": feed.start_watching,
    "distinct": feed.start_deduplicating,
    "category-counts": aggregates.start_category_counts,
    "tag-windows": aggregates.start_tag_windows,
    "quality": aggregates.start_quality_monitor,
    "latest": aggregates.start_latest_pins,
    "bursts": aggregates.start_burst_detection,
}

_KEY_VALUE_ARG_SPEC = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "--master": {"help": "Spark master; by default the one Spark is configured with"},
    "--conf": {**_KEY_VALUE_ARG_SPEC, "help": "a Spark setting"},
    "--option": {
        **_KEY_VALUE_ARG_SPEC,
        "help": "a store or connector setting for the inputs",
    },
    "--requests": {"required": True, "help": "Parquet log of posted bodies"},
    "--topic": {
        "required": True,
        "help": "a folder, or kafka://HOST:PORT[,HOST:PORT]/NAME",
    },
    "--archive": {"required": True, "help": "folder or bucket of the archive"},
    "--loose": {
        "action": "store_true",
        "help": "the archive has one file per document",
    },
    "--inventory": {
        "help": "Parquet list of a loose archive's keys, to fetch it without listing"
    },
    "--source": {
        "required": True,
        "help": "the source table: Parquet files or a jdbc: URL",
    },
    "--table": {"default": "pin_source", "help": "table name in the database"},
    "--split-column": {
        "default": dataset.SOURCE_INDEX,
        "help": "integer column to read by",
    },
    "--connection": {
        "type": _load_json_file,
        "default": {},
        "help": "JSON file of JDBC properties",
    },
    "--readers": {"type": int, "default": 8, "help": "parallel database connections"},
    "--csv": {"required": True, "help": "folder of CSV files with a header"},
    "--ids": {
        "required": True,
        "help": "Parquet table with the unique_id of each pin to erase",
    },
    "--rejects": {
        "required": True,
        "help": "table for the records that are not published",
    },
    "--quarantine": {
        "required": True,
        "help": "table for the objects that cannot be read",
    },
    "--output": {"required": True, "help": "folder that the job writes to"},
    "--save-to": {"help": "also write the result as Parquet to this new folder"},
    "--delivery": {
        "help": "name of this run; repeating a name publishes nothing twice"
    },
    "--draws": {"type": int, "help": "publish this many rows, drawn with replacement"},
    "--seed": {
        "type": int,
        "default": sampling.DEFAULT_SEED,
        "help": "seed of the draws",
    },
    "--positions": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "zero-based positions",
    },
    "--pattern": {
        "default": DOCUMENT_PATTERN,
        "help": "glob that object keys must match",
    },
    "--infer-schema": {
        "action": "store_true",
        "help": "take field types from the documents",
    },
    "--rules": {
        "type": _load_cleaning_rules,
        "default": STANDARD_RULES,
        "help": "JSON file of rules",
    },
    "--day": {"type": date.fromisoformat, "help": "reprocess only this day"},
    "--start": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "UTC time to rewind to",
    },
    "--follow": {
        "action": "store_true",
        "help": "run until stopped, not just until caught up",
    },
    "--data-dir": {"required": True, "help": "folder with the four pin tables"},
    "job": {"choices": list(_TOPIC_STREAMS)},
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}
_ARCHIVE_OPTIONS = ("--archive", "--loose", "--inventory")
_SOURCE_OPTIONS = ("--source", "--table", "--split-column", "--connection", "--readers")
_STREAM_OPTIONS = ("--topic", "--output", "--follow", "--save-to")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return register


def _build_request_source(args: Namespace) -> FileSource:
    return FileSource(args.requests, REQUEST_SCHEMA, dict(args.option))


def _build_topic(args: Namespace) -> Topic:
    if not args.topic.startswith("kafka://"):
        return FolderTopic(args.topic, options=dict(args.option))
    servers, _, name = args.topic.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name or DEFAULT_NAME, dict(args.option))


def _build_archive(args: Namespace) -> Archive:
    if args.inventory:
        return ListedArchive(args.archive, args.inventory, dict(args.option))
    return (LooseArchive if args.loose else PackedArchive)(
        args.archive, dict(args.option)
    )


def _objects(spark: SparkSession, args: Namespace, pattern: str = "**") -> DataFrame:
    archive = _build_archive(args)
    if isinstance(archive, PackedArchive):
        return archive.read(spark)
    # Materialize so that a multi-pass job fetches each object only once.
    return materialize(archive.read(spark).filter(key_matches(pattern)))


def _read_source(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.source.startswith("jdbc:"):
        table = DatabaseTable(
            args.source, args.table, args.split_column, args.connection
        )
        # Materialize so that a multi-pass job reads the database once and reuses that snapshot.
        return dataset.as_pins(materialize(table.read(spark, args.readers)))
    file_source = FileSource(args.source, dataset.SOURCE_SCHEMA, dict(args.option))
    return dataset.as_pins(file_source.read(spark))


@_register_command("ingest", "--requests", "--topic", "--rejects", "--delivery")
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate posted bodies and publish the valid ones."""
    ingest.ingest(
        _build_request_source(args).read(spark),
        _build_topic(args),
        args.rejects,
        args.delivery,
    )


@_register_command("redrive", "--requests", "--topic", "--rejects", "--delivery")
def _redrive(spark: SparkSession, args: Namespace) -> None:
    """Repair rejected requests and publish those that now pass."""
    ingest.redrive(
        _build_request_source(args).read(spark),
        _build_topic(args),
        args.rejects,
        args.delivery,
    )


@_register_command(
    "publish",
    *_SOURCE_OPTIONS,
    "--topic",
    "--rejects",
    "--delivery",
    "--draws",
    "--seed"
)
def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the source table, or a random sample of it."""
    pins = _read_source(spark, args)
    if args.draws is not None:
        pins = sampling.random_sample_with_replacement(
            pins, SOURCE_ORDER, args.draws, args.seed
        )
    ingest.publish_rows(
        pins.select(*PIN_FIELDS), _build_topic(args), args.rejects, args.delivery
    )


@_register_command("fetch", *_SOURCE_OPTIONS, "--positions", "--save-to")
def _fetch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch the source rows at given positions."""
    return sampling.get_rows_at_positions(
        _read_source(spark, args), SOURCE_ORDER, args.positions
    )


@_register_command("archive", "--topic", "--archive")
def _archive_topic(spark: SparkSession, args: Namespace) -> None:
    """Store the topic's messages as numbered JSON documents."""
    archiving.archive_from_topic(
        spark, _build_topic(args), args.archive, dict(args.option)
    )


@_register_command("backfill", "--topic", *_ARCHIVE_OPTIONS, "--output")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Store the messages whose pins the archive lacks."""
    archiving.backfill(
        _build_topic(args).read(spark), _build_archive(args).read(spark), args.output
    )


@_register_command("unpack", "--archive", "--output")
def _unpack(spark: SparkSession, args: Namespace) -> None:
    """Copy a packed archive to one file per document."""
    options = dict(args.option)
    write_loose_objects(
        PackedArchive(args.archive, options).read(spark), args.output, options
    )


@_register_command("inventory", *_ARCHIVE_OPTIONS, "--output")
def _inventory(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the archive's objects with size, checksum and readability."""
    return recovery.build_inventory(
        _build_archive(args).read(spark), args.output, dict(args.option)
    )


@_register_command("erase", *_ARCHIVE_OPTIONS, "--ids", "--output", "--save-to")
def _erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the archive without the listed pins, and report what became of each object."""
    options = dict(args.option)
    working_copy = takedown.WorkingCopy(_build_archive(args).read(spark))
    report = working_copy.erase(spark.read.options(**options).parquet(args.ids))
    working_copy.read().write.options(**options).parquet(args.output)
    return report


@_register_command("restore", *_ARCHIVE_OPTIONS, "--topic", "--quarantine", "--pattern")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Publish the archived documents to a new topic."""
    objects = _objects(spark, args, args.pattern)
    recovery.restore_topic(objects, _build_topic(args), args.quarantine, args.pattern)


@_register_command("compact", *_ARCHIVE_OPTIONS, "--output", "--quarantine")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Pack the archive's records into large JSON Lines files."""
    compaction.compact(_objects(spark, args), args.output, args.quarantine)


@_register_command(
    "curate",
    *_ARCHIVE_OPTIONS,
    "--quarantine",
    "--pattern",
    "--infer-schema",
    "--rules",
    "--save-to"
)
def _curate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the archive's documents."""
    objects = _objects(spark, args, args.pattern)
    return curation.curate_objects(
        objects, args.quarantine, args.pattern, args.infer_schema, args.rules
    )


@_register_command("curate-csv", "--csv", "--rules", "--save-to")
def _curate_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean a folder of CSV files."""
    return curate(read_pins_csv(spark, args.csv, dict(args.option)), rules=args.rules)


@_register_command("curate-new", *_ARCHIVE_OPTIONS, "--output", "--pattern")
def _curate_new(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the archive objects that no earlier run has processed."""
    return incremental.curate_new_objects(
        spark, _build_archive(args), args.output, args.pattern
    )


@_register_command("follower-counts", *_ARCHIVE_OPTIONS, "--quarantine", "--save-to")
def _follower_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse the follower count of every object in the archive."""
    return curation.extract_follower_counts(_objects(spark, args), args.quarantine)


@_register_command("route", "--requests", "--output")
def _route(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest, archive and curate in one run."""
    return incremental.run_batch_route(spark, _build_request_source(args), args.output)


@_register_command("rebuild", "--topic", "--output", "--day")
def _rebuild(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the curated table from the topic, whole or for one day."""
    messages = _build_topic(args).read(
        spark, args.day and datetime.combine(args.day, time())
    )
    return reprocessing.rebuild(messages, args.output, args.day).read(args.day)


@_register_command("replay", "--topic", "--start", "--save-to")
def _replay(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the topic from a point in time on."""
    return reprocessing.replay_from(
        _build_topic(args).read(spark, args.start), args.start
    )


@_register_command("upsert", *_SOURCE_OPTIONS, "--topic", "--output")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge the topic's newest records into the table of current pins."""
    table = pin_state.current_pins_table(spark, args.output)
    pin_state.initialize_from_source(table, _read_source(spark, args))
    pin_state.upsert_latest_records(table, _build_topic(args).read(spark))


@_register_command("stream-ingest", "--requests", *_STREAM_OPTIONS)
def _stream_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate and publish requests as they come."""
    requests = _build_request_source(args).stream(spark)
    return feed.start_ingest(
        requests, _build_topic(args), args.output, args.follow
    ).result()


@_register_command("stream-clean", *_STREAM_OPTIONS, "--rules")
def _stream_clean(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean the topic's records as they come."""
    messages = _build_topic(args).stream(spark)
    return feed.start_cleaning(messages, args.output, args.follow, args.rules).result()


@_register_command("stream-changes", *_STREAM_OPTIONS, *_SOURCE_OPTIONS)
def _stream_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the streamed records that the source table lacks."""
    messages = _build_topic(args).stream(spark)
    source = _read_source(spark, args)
    return matching.start_change_detection(
        messages, source, args.output, args.follow
    ).result()


@_register_command("stream-unpublished", "--requests", *_STREAM_OPTIONS)
def _stream_unpublished(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the accepted requests that did not reach the topic in time."""
    requests = _build_request_source(args).stream(spark)
    messages = _build_topic(args).stream(spark)
    return matching.start_delivery_check(
        requests, messages, args.output, args.follow
    ).result()


@_register_command("stream", "job", *_STREAM_OPTIONS)
def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one of the other jobs that follow the topic."""
    return _TOPIC_STREAMS[args.job](
        _build_topic(args).stream(spark), args.output, args.follow
    ).result()


@_register_command("query", "name", "--data-dir", "--save-to")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any job, report or model on a data folder."""
    return all_queries()[args.name](spark, args.data_dir)


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    parser = argparse.ArgumentParser(
        prog="corkboard", description="Process a feed of pins."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, save_to=None)
        for option in (*options, "--option", "--master", "--conf"):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser.parse_args(argv)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command. If it returns a DataFrame, optionally save it, then show a preview."""
    result = args.command(spark, args)
    if result is None:
        return
    if args.save_to:
        result.write.parquet(args.save_to)
        result = spark.read.parquet(args.save_to)
    result.show(sampling.PREVIEW_ROWS)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    with build_session(args.master, dict(args.conf)) as spark:
        run(spark, args)
