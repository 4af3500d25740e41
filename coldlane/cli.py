"""Command-line interface: `python -m coldlane <job> ...`."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from coldlane.functions.readings import ALERT_THRESHOLD_C
from coldlane.operators import consolidation
from coldlane.operators.arbitrage import HEADLINE_COLUMNS
from coldlane.plans import jobs
from coldlane.plans.catalog import all_queries
from coldlane.schemas import COMMODITY_PRICES, READINGS
from coldlane.session import build_session
from coldlane.sources import exports, files
from coldlane.sources.dataset import Dataset, read_readings, read_table, stream_table
from coldlane.sources.price_lists import load_price_lists
from coldlane.sources.tables import raw_table, replace_table
from coldlane.sources.topic import Topic, read_topic, write_topic
from coldlane.sources.warehouse import WarehouseTable
from coldlane.streaming import alerts, containers, ingest, summaries
from coldlane.streaming.job import StreamJob

Arguments = argparse.Namespace

OPTIONS = {
    "data": {
        "required": True,
        "help": "folder of input tables, each named <table>.parquet",
    },
    "raw": {
        "required": True,
        "help": "Parquet table of readings, or table:<name> in the catalog",
    },
    "live": {
        "required": True,
        "help": "Parquet table of the second consumer's readings",
    },
    "history": {"help": "Parquet table of readings that a new raw table starts with"},
    "prices": {
        "required": True,
        "help": "commodity prices, as a .csv file or a Parquet table",
    },
    "files": {"required": True, "help": "folder of CSV or JSON files"},
    "target": {"required": True, "help": "folder to write to"},
    "topic": {
        "required": True,
        "help": "kafka://servers/topic, or a path that stands in for it",
    },
    "source": {
        "required": True,
        "help": "the topic, or the Parquet table of readings, to follow",
    },
    "connection": {"help": "file of key=value connector options, such as credentials"},
    "checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its position",
    },
    "table": {"default": "raw_sensor_data", "help": "name of the raw table"},
    "url": {"required": True, "help": "JDBC URL of the database"},
    "also-into": {"help": "JDBC URL of a database whose table gets what lands, too"},
    "jdbc-options": {"help": "file of key=value options for that database"},
    "database": {"help": "catalog database in which the results get lasting names"},
    "compact-every": {
        "type": int,
        "help": "compact the raw table after so many batches",
    },
    "json-lines": {
        "action": "store_true",
        "help": ".json files hold lines, as `export` writes",
    },
    "zone": {
        "default": "UTC",
        "help": "time zone of devices that send their local time",
    },
    "every": {"help": "interval such as '10 seconds'; without it, catch up and stop"},
    "files-per-batch": {
        "type": int,
        "help": "most files of a streamed table in one batch",
    },
    "cadence": {"default": "2 seconds", "help": "interval; empty to catch up and stop"},
    "threshold": {
        "type": float,
        "default": ALERT_THRESHOLD_C,
        "help": "alert above this, in C",
    },
    "format": {"choices": ["csv", "json"], "default": "csv"},
    "mode": {"choices": ["resume", "replay", "deduplicate"], "default": "resume"},
    "output": {
        "help": "Parquet table to replace with the result; without it, print some rows"
    },
}


def read_options_file(path: str | None) -> dict[str, str]:
    """Read key=value options from a file, keeping secrets out of `ps` output and shell history."""
    lines = Path(path).read_text(encoding="utf-8").splitlines() if path else []
    pairs = (
        line.partition("=")
        for line in lines
        if "=" in line and not line.startswith("#")
    )
    return {key.strip(): value.strip() for key, _, value in pairs}


def resolve_topic(address: str, options_path: str | None) -> Topic | str:
    """Parse `kafka://servers/name` into a Topic; return other addresses as file-backed paths."""
    if not address.startswith("kafka://"):
        return address
    servers, _, name = address.removeprefix("kafka://").partition("/")
    return Topic(servers, name or Topic.name, read_options_file(options_path))


def _read_messages(spark: SparkSession, address: str, args: Arguments) -> DataFrame:
    return read_topic(
        spark, resolve_topic(address, args.connection), args.files_per_batch
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest readings from the topic into a raw table."""
    modes = {
        "resume": ingest.Ingest,
        "replay": ingest.Replay,
        "deduplicate": ingest.Deduplicate,
    }
    warehouse = None
    if args.also_into:
        warehouse = WarehouseTable(
            args.also_into, args.table, read_options_file(args.jdbc_options)
        )
    job = modes[args.mode](
        spark, args.target, args.table, args.zone, warehouse, args.compact_every
    )
    if args.history:
        job.readings.load_history(read_readings(spark, args.history))
    messages = _read_messages(spark, args.topic, args)
    job.start(messages, args.every).awaitTermination()


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Stream readings from a table to the topic as they are appended."""
    readings = stream_table(spark, args.raw, READINGS)
    topic = resolve_topic(args.topic, args.connection)
    ingest.publish_stream(
        readings, topic, args.checkpoint, args.cadence
    ).awaitTermination()


def _send(spark: SparkSession, args: Arguments) -> None:
    """Publish all readings in a table to the topic as a single batch."""
    write_topic(
        read_readings(spark, args.raw), resolve_topic(args.topic, args.connection)
    )


def _load_prices(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the three price tables from their CSV files."""
    load_price_lists(
        files.read_records(spark, args.files, subfolders=False), args.target
    )


def _build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the three marts."""
    if args.prices.endswith(".csv"):
        rejected_path = (
            f"{args.target}/rejected_price_lines/price_list=commodity_prices"
        )
        prices = files.read_dimension(
            spark, args.prices, COMMODITY_PRICES, rejected_path
        )
    else:
        prices = read_table(spark, args.prices, COMMODITY_PRICES)
    raw = read_readings(spark, args.raw)
    jobs.build_models(raw, prices, args.target, args.threshold, args.database)
    if args.database:
        jobs.publish_persistent_views(spark, args.raw, args.database, args.threshold)


def _test(spark: SparkSession, args: Arguments) -> int:
    """Run the data tests; the exit status is 1 if any fails."""
    result = jobs.run_data_tests(read_readings(spark, args.raw), args.target)
    result.report.show()
    return 0 if result.passed else 1


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write valid and invalid readings separately."""
    jobs.quarantine(read_readings(spark, args.raw), args.target)


def _recommend(spark: SparkSession, args: Arguments) -> None:
    """Rebuild spoilage and market recommendations, and print those with the greatest gain."""
    data = Dataset(spark, args.data)
    destination = (args.target, args.database)
    spoilage = jobs.build_spoilage(data.readings, data.profiles, *destination)
    recommendations = jobs.build_recommendations(
        spoilage, data.metadata, data.markets, *destination
    )
    recommendations.select(*HEADLINE_COLUMNS).show()


def _flow(spark: SparkSession, args: Arguments) -> None:
    """Ingest new messages, run the data tests, and rebuild the marts and recommendations."""
    messages = _read_messages(spark, args.topic, args)
    jobs.run_flow(messages, Dataset(spark, args.data), args.target, args.zone)


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export readings as CSV or JSON Lines, overwriting any previous export."""
    write = (
        exports.write_readings_csv
        if args.format == "csv"
        else exports.write_readings_json
    )
    write(read_readings(spark, args.raw), args.target)


def _read_logger_files(spark: SparkSession, args: Arguments) -> files.ImportResult:
    return files.import_readings(
        files.read_records(spark, args.files, args.json_lines), args.zone
    )


def _import(spark: SparkSession, args: Arguments) -> None:
    """Load logger files into a typed table and quarantine malformed records."""
    imported = _read_logger_files(spark, args)
    replace_table(imported.rejected, f"{args.target}/rejected_records.parquet")
    replace_table(imported.rows, f"{args.target}/imported_readings.parquet")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the raw table with missing readings from logger files."""
    imported = _read_logger_files(spark, args)
    table = raw_table(spark, f"{args.target}/{args.table}.parquet")
    inserted = consolidation.backfill(
        imported, table, f"{args.target}/rejected_records.parquet"
    )
    print(f"Inserted {inserted.count()} readings")


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge two consumers' tables into one deduplicated table of readings."""
    merged = consolidation.merged_table(spark, f"{args.target}/merged_readings.parquet")
    raw = read_readings(spark, args.raw)
    live = read_readings(spark, args.live)
    consolidation.merge_raw_tables(raw, live, merged)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Write a compacted copy of a raw table, sorted by container for faster reads."""
    readings = read_readings(spark, args.raw)
    consolidation.compact(readings, f"{args.target}/compacted_readings.parquet")


def _compact_days(spark: SparkSession, args: Arguments) -> None:
    """Compact each day's batches of a raw table in place. Not safe with concurrent writers."""
    raw_table(spark, f"{args.target}/{args.table}.parquet").compact(
        "container_id", "timestamp"
    )


def _warehouse(spark: SparkSession, args: Arguments) -> None:
    """Append readings to a table in a SQL database."""
    table = WarehouseTable(args.url, args.table, read_options_file(args.connection))
    table.append(read_readings(spark, args.raw))


LIVE_JOBS: dict[str, Callable[[Dataset, Arguments], StreamJob]] = {
    "alerts": lambda data, args: alerts.TemperatureAlerts(
        data.spark, args.target, data.prices, data.profiles, args.threshold, args.zone
    ),
    "silent": lambda data, args: alerts.SilentContainers(
        data.spark, args.target, sender_zone=args.zone
    ),
    "daily-mart": lambda data, args: summaries.DailyMart(
        data.spark, args.target, data.readings, args.zone
    ),
    "state": lambda data, args: containers.ContainerStates(
        data.spark, args.target, data.history, args.zone
    ),
    "recommendations": lambda data, args: containers.Recommendations(
        data.spark,
        args.target,
        data.history,
        data.profiles,
        data.metadata,
        data.markets,
        args.zone,
    ),
    "windows": lambda data, args: summaries.CommodityWindows(
        data.spark, args.target, threshold=args.threshold
    ),
    "risk": lambda data, args: containers.SpoilageRisk(
        data.spark, args.target, data.profiles
    ),
    "sessions": lambda data, args: alerts.ExcursionSessions(
        data.spark, args.target, data.profiles
    ),
    "recovery": lambda data, args: alerts.AnomalyRecovery(
        data.spark, args.target, data.profiles
    ),
}


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        replace_table(result, args.output)
    else:
        result.show()


def _run_live_job(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job; windows, risk, sessions and recovery stream from a readings table."""
    job = LIVE_JOBS[args.name](Dataset(spark, args.data), args)
    if job.reads_messages:
        stream = _read_messages(spark, args.source, args)
    else:
        stream = stream_table(spark, args.source, READINGS, args.files_per_batch)
    job.start(stream, args.every).awaitTermination()
    _write_or_show(job.read(), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a folder of tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


COMMANDS = {
    "ingest": (
        _ingest,
        "topic target table history mode zone every files-per-batch connection"
        " compact-every also-into jdbc-options",
    ),
    "publish": (_publish, "raw topic checkpoint cadence connection"),
    "send": (_send, "raw topic connection"),
    "load-prices": (_load_prices, "files target"),
    "build": (_build, "raw prices target threshold database"),
    "test": (_test, "raw target"),
    "quarantine": (_quarantine, "raw target"),
    "recommend": (_recommend, "data target database"),
    "flow": (_flow, "topic data target zone files-per-batch connection"),
    "export": (_export, "raw target format"),
    "import": (_import, "files target zone json-lines"),
    "backfill": (_backfill, "files target table zone json-lines"),
    "merge": (_merge, "raw live target"),
    "compact": (_compact, "raw target"),
    "compact-days": (_compact_days, "target table"),
    "warehouse": (_warehouse, "raw url table connection"),
    "follow": (
        _run_live_job,
        "source data target every files-per-batch zone threshold connection output",
    ),
    "query": (_query, "data output"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        "coldlane", description="Cold-chain telemetry jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the named queries.")
    parsers = {}
    for name, (handler, options) in COMMANDS.items():
        parsers[name] = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parsers[name].set_defaults(run=handler)
        for option in options.split():
            parsers[name].add_argument(f"--{option}", **OPTIONS[option])
    parsers["follow"].add_argument("name", choices=LIVE_JOBS)
    parsers["query"].add_argument("name", choices=all_queries(), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except FileExistsError as exc:
        parser.error(str(exc))
