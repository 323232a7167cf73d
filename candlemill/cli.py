"""Command-line interface for running lake jobs, reports, streaming consumers and named queries."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from candlemill import schemas
from candlemill.analytics.series import RETURN_LIMIT
from candlemill.jobs import (
    bronze,
    export,
    fetch,
    gate,
    layers,
    loads,
    publish,
    reports,
    retire,
)
from candlemill.lake import Lake
from candlemill.operators.messages import decode_prices
from candlemill.plans.catalog import named_queries
from candlemill.session import build_session
from candlemill.sources.csv import read_csv, stream_csv_files
from candlemill.sources.database import Database, ServingTable
from candlemill.sources.provider import QuoteProvider
from candlemill.streaming import live_tables, monitors, publishing, recovery, traffic
from candlemill.streaming.consumer import Consumer

# Read secrets from environment variables to keep them out of process listings.
PASSWORD_ENV_VAR = "CANDLEMILL_DB_PASSWORD"
QUOTE_URL_ENV_VAR = "CANDLEMILL_QUOTE_URL"


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


_KEY_VALUE_ARG_SPEC = {
    "action": "append",
    "default": [],
    "type": _setting,
    "metavar": "KEY=VALUE",
}
_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--kafka": {
        "help": "Kafka bootstrap servers; without them the topics are folders in the lake"
    },
    "--kafka-option": {
        **_KEY_VALUE_ARG_SPEC,
        "help": "option of Spark's Kafka connector",
    },
    "--topic": {"default": schemas.PRICE_TOPIC, "help": "name of the price topic"},
    "--dead-letter-topic": {
        "default": schemas.DEAD_LETTER_TOPIC,
        "help": "name of the topic for rejected rows",
    },
    "--bronze-archive": {
        "action": "append",
        "default": [],
        "help": "Parquet path with earlier bronze rows",
    },
    "watchlist": {"help": "Parquet table or .csv file with a symbol column"},
    "--watchlist": {
        "help": "Parquet table or .csv file with a symbol column, for the reports on coverage"
    },
    "--cutoff": {
        "type": date.fromisoformat,
        "help": "forecasts learn from the days before this one",
    },
    "--per-minute": {
        "type": float,
        "default": QuoteProvider.requests_per_minute,
        "help": "requests allowed",
    },
    "--connections": {
        "type": int,
        "default": QuoteProvider.connections,
        "help": "tasks that ask at the same time",
    },
    "--payloads": {
        "help": "Parquet table of quote documents, instead of those that the lake has fetched"
    },
    "--messages": {"required": True, "help": "Parquet table of new price messages"},
    "--files": {
        "required": True,
        "help": "folder into which .csv files are dropped, each with its own header",
    },
    "--csv": {"required": True, "help": "CSV file or folder with a header"},
    "--multiline": {
        "action": "store_true",
        "help": "quoted cells may hold line breaks",
    },
    "--by-month": {
        "action": "store_true",
        "help": "write a folder per trade month, at the cost of a shuffle",
    },
    "--jdbc-url": {"required": True, "help": "address of the reporting database"},
    "--jdbc-option": {
        **_KEY_VALUE_ARG_SPEC,
        "help": "connection property or option of Spark's JDBC source",
    },
    "--user": {"help": f"database login; the password is read from {PASSWORD_ENV_VAR}"},
    "--table": {
        "default": schemas.SERVING_TABLE,
        "help": "name of the reporting table",
    },
    "--text-type": {
        "default": "STRING",
        "help": "type of a new table's text columns: STRING or VARCHAR(n)",
    },
    "--months": {
        "required": True,
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "range of months, as yyyy-MM",
    },
    "--silver-path": {
        "required": True,
        "help": "folder at which other readers find silver",
    },
    "--gold-path": {
        "required": True,
        "help": "folder at which other readers find gold",
    },
    "--max-move": {
        "type": float,
        "default": RETURN_LIMIT,
        "help": "largest credible change of a close, as a share",
    },
    "--hold-cut-lines": {
        "action": "store_true",
        "help": "keep back the letters of lines that had surplus cells",
    },
    "--interval": {
        "help": "keep following at this interval, such as '1 minute', instead of stopping"
    },
    "--tables": {"required": True, "help": "folder of input tables"},
    "--out": {"help": "new Parquet folder for the result, which is otherwise shown"},
}
_LAKE_OPTIONS = (
    "--lake",
    "--kafka",
    "--kafka-option",
    "--topic",
    "--dead-letter-topic",
    "--bronze-archive",
)
_DATABASE_OPTIONS = ("--jdbc-url", "--jdbc-option", "--user", "--table", "--text-type")

_STREAMS: dict[str, Callable[[Lake, Consumer], DataFrame]] = {
    "prices": lambda lake, consumer: monitors.monitor_prices(
        lake.prices.stream(), consumer
    ),
    "dead-letters": lambda lake, consumer: monitors.monitor_dead_letters(
        lake.dead_letters.stream(), consumer
    ),
    "alerts": lambda lake, consumer: monitors.alert_on_moves(
        lake.prices.stream(), consumer
    ),
    "silver": lambda lake, consumer: live_tables.maintain_silver(
        lake.prices.stream(), consumer
    ),
    "gold": lambda lake, consumer: live_tables.maintain_gold(
        lake.prices.stream(), consumer
    ),
    "quotes": lambda lake, consumer: live_tables.maintain_quote_board(
        lake.prices.stream(), consumer
    ),
    "partition-load": lambda lake, consumer: traffic.track_partition_load(
        lake.prices.stream(), consumer
    ),
    "publish-runs": lambda lake, consumer: traffic.track_publish_runs(
        lake.prices.stream(), consumer
    ),
    "reject-rate": lambda lake, consumer: traffic.track_reject_rate(
        *_read_topic_streams(lake), consumer
    ),
    "recoveries": lambda lake, consumer: recovery.track_recoveries(
        *_read_topic_streams(lake), consumer
    ),
}


class _Run:
    """The Spark session, parsed arguments and derived resources for one CLI invocation."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark = spark
        self.args = args

    @cached_property
    def lake(self) -> Lake:
        args = self.args
        topics = schemas.TopicNames(self.args.topic, self.args.dead_letter_topic)
        return Lake(
            self.spark,
            args.lake,
            args.kafka,
            dict(args.kafka_option),
            topics,
            args.bronze_archive,
        )

    @property
    def table(self) -> ServingTable:
        credentials = {
            "user": self.args.user,
            "password": os.environ.get(PASSWORD_ENV_VAR),
        }
        properties = dict(self.args.jdbc_option) | {
            key: value for key, value in credentials.items() if value
        }
        return ServingTable(
            self.spark,
            Database(self.args.jdbc_url, properties),
            self.args.table,
            self.args.text_type,
        )

    @property
    def provider(self) -> QuoteProvider:
        if QUOTE_URL_ENV_VAR not in os.environ:
            raise ValueError(f"set {QUOTE_URL_ENV_VAR} to the quote provider's address")
        return QuoteProvider(
            os.environ[QUOTE_URL_ENV_VAR], self.args.per_minute, self.args.connections
        )

    @property
    def watchlist(self) -> DataFrame | None:
        if not (path := self.args.watchlist):
            return None
        return (
            read_csv(self.spark, path)
            if path.endswith(".csv")
            else self.spark.read.parquet(path)
        )

    @property
    def payloads(self) -> DataFrame:
        if not self.args.payloads:
            return self.lake.payloads.read()
        return self.spark.read.schema(schemas.QUOTE_PAYLOADS).parquet(
            self.args.payloads
        )

    @property
    def messages(self) -> DataFrame:
        return self.spark.read.schema(schemas.MESSAGES).parquet(self.args.messages)

    def consumer(self, name: str) -> Consumer:
        return self.lake.consumer(name, self.args.interval)


_COMMANDS: list[tuple[Callable[[_Run], object], Sequence[str]]] = []


def _command(*options: str) -> Callable:
    """Register a function as a subcommand, using its name as the command name and its docstring as help text."""

    def register(handler: Callable[[_Run], object]) -> Callable[[_Run], object]:
        _COMMANDS.append((handler, options))
        return handler

    return register


@_command(*_LAKE_OPTIONS, "--payloads", *_DATABASE_OPTIONS)
def full_load(run: _Run) -> dict[str, int]:
    """Run every stage, from quote payloads to the reporting table."""
    return loads.full_load(run.lake, run.table, run.payloads)


@_command(*_LAKE_OPTIONS, *_DATABASE_OPTIONS)
def daily_load(run: _Run) -> dict[str, int]:
    """Ingest pending messages, rebuild silver and gold, and refresh the reporting table."""
    return loads.daily_load(run.lake, run.table)


@_command(*_LAKE_OPTIONS, *_DATABASE_OPTIONS)
def incremental_load(run: _Run) -> dict[str, int]:
    """Ingest pending messages, merge them incrementally into silver and gold, and refresh the reporting table."""
    return loads.incremental_load(run.lake, run.table)


@_command("watchlist", *_LAKE_OPTIONS, "--per-minute", "--connections")
def fetch_quotes(run: _Run) -> int:
    """Fetch quotes for each watchlist symbol from CANDLEMILL_QUOTE_URL and store the responses in the lake."""
    return fetch.fetch_quotes(run.lake, run.provider, run.watchlist).count()


@_command(*_LAKE_OPTIONS, "--csv", "--multiline")
def import_history(run: _Run) -> int:
    """Import an existing CSV file as the lake's history."""
    return fetch.import_history(run.lake, run.args.csv, run.args.multiline)


@_command(*_LAKE_OPTIONS, "--payloads")
def update_history(run: _Run) -> fetch.FetchReport:
    """Merge quote payloads into the CSV history."""
    return fetch.update_history(run.lake, run.payloads)


@_command(*_LAKE_OPTIONS)
def publish_history(run: _Run) -> publish.PublishReport:
    """Validate the history and send its rows to the price or the dead-letter topic."""
    return publish.publish_history(run.lake)


@_command(*_LAKE_OPTIONS)
def publish_missing(run: _Run) -> publish.PublishReport:
    """Publish only the history rows that have no matching bar in silver."""
    return publish.publish_missing(run.lake)


@_command(*_LAKE_OPTIONS, "--csv", "--multiline")
def publish_csv(run: _Run) -> publish.PublishReport:
    """Validate any CSV file and send its rows to the price or the dead-letter topic."""
    return publish.publish_csv(run.lake, run.args.csv, run.args.multiline)


@_command(*_LAKE_OPTIONS, "--files", "--interval")
def publish_files(run: _Run) -> None:
    """Publish unprocessed CSV files from a drop folder."""
    files_df = stream_csv_files(run.spark, run.args.files)
    publishing.publish_arriving_files(files_df, run.lake, run.consumer("publish-files"))


@_command(*_LAKE_OPTIONS, "--interval")
def land(run: _Run) -> int:
    """Append the price topic's new messages to bronze."""
    bronze.land_messages(run.lake, interval=run.args.interval)
    return bronze.bronze_size(run.lake)


@_command(*_LAKE_OPTIONS, "--by-month")
def silver(run: _Run) -> int:
    """Rebuild the clean daily bars from bronze."""
    return layers.rebuild_silver(run.lake, by_month=run.args.by_month).rows


@_command(*_LAKE_OPTIONS)
def gold(run: _Run) -> int:
    """Rebuild the monthly metrics from silver."""
    return layers.rebuild_gold(run.lake).rows


@_command(*_LAKE_OPTIONS, *_DATABASE_OPTIONS)
def serve(run: _Run) -> int:
    """Atomically overwrite the reporting table with the gold rows."""
    return layers.refresh_serving(run.lake, run.table)


@_command(*_LAKE_OPTIONS, "--messages", "--out")
def merge(run: _Run) -> DataFrame:
    """Upsert new price messages into silver and gold, and return the changed gold rows."""
    return layers.update_gold(run.lake, decode_prices(run.messages))


@_command(*_LAKE_OPTIONS, "--messages", "--max-move", "--out")
def gated_merge(run: _Run) -> DataFrame:
    """Like merge, but hold the changes for any symbol-month that would get an invalid bar or a price jump."""
    return gate.merge_with_quality_gate(
        run.lake, decode_prices(run.messages), run.args.max_move
    ).months


@_command(*_LAKE_OPTIONS)
def compact_layers(run: _Run) -> None:
    """Compact silver and gold by applying the patches written by earlier merges."""
    layers.compact_layers(run.lake)


@_command(*_LAKE_OPTIONS, "--silver-path", "--gold-path")
def export_layers(run: _Run) -> Mapping[str, int]:
    """Export the current silver and gold tables to fixed paths as plain Parquet."""
    return export.export_layers(run.lake, run.args.silver_path, run.args.gold_path)


@_command("watchlist", *_DATABASE_OPTIONS, "--months", "--out")
def look_up(run: _Run) -> DataFrame:
    """Query the reporting table for the watchlist symbols' metrics over a range of months."""
    return run.table.look_up(run.watchlist, *run.args.months)


@_command("watchlist", *_LAKE_OPTIONS)
def retire_symbols(run: _Run) -> Mapping[str, retire.Retirement]:
    """Archive symbols that are not on the watchlist, removing them from the history and all layers."""
    return retire.retire_symbols(run.lake, run.watchlist)


@_command(*_LAKE_OPTIONS, "--hold-cut-lines", "--interval", "--out")
def replay(run: _Run) -> DataFrame:
    """Revalidate new dead letters, republish the valid ones, and return the rest."""
    dead_letters_df = run.lake.dead_letters.stream()
    return publishing.replay_dead_letters(
        dead_letters_df,
        run.lake.topics,
        run.consumer("replay"),
        run.args.hold_cut_lines,
    )


@_command(*_LAKE_OPTIONS)
def quarantine(run: _Run) -> int:
    """Store the bronze messages excluded from silver, with their rejection reasons."""
    return layers.rebuild_quarantine(run.lake)


@_command(*_LAKE_OPTIONS, "--out")
def compact(run: _Run) -> DataFrame:
    """Write a deduplicated copy of bronze, compacted into a few files per ingestion month."""
    return bronze.compact_bronze(run.lake)


@_command(*_LAKE_OPTIONS)
def folders(run: _Run) -> str:
    """List each table's active folders. Rows in later folders override earlier rows with the same key."""
    return "\n".join(
        f"{table}\t{path}"
        for table, paths in run.lake.folders().items()
        for path in paths
    )


@_command(*_LAKE_OPTIONS)
def expired(run: _Run) -> str:
    """List the folders of superseded table versions, which can be deleted once no job reads them."""
    return "\n".join(run.lake.expired())


@_command("stream", *_LAKE_OPTIONS, "--interval", "--out")
def follow(run: _Run) -> DataFrame:
    """Run a streaming query on the lake's topics, resuming from its checkpoint."""
    return _STREAMS[run.args.stream](run.lake, run.consumer(run.args.stream))


@_command("report", *_LAKE_OPTIONS, "--watchlist", "--cutoff", "--out")
def report(run: _Run) -> DataFrame:
    """Run an audit, an analysis or a model on the lake."""
    return reports.run_report(run.lake, run.args.report, run.watchlist, run.args.cutoff)


@_command("name", "--tables", "--out")
def query(run: _Run) -> DataFrame:
    """Run a named query on a folder of input tables."""
    return named_queries()[run.args.name](run.spark, run.args.tables)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print or store its result."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query_fn in named_queries().items():
            print(f"{name:26} {inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        result = args.action(_Run(build_session(), args))
    except (FileNotFoundError, ValueError) as exc:
        raise SystemExit(f"candlemill: {exc}") from exc
    if not isinstance(result, DataFrame):
        print("done" if result is None else result)
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = _OPTIONS | {
        "stream": {"choices": list(_STREAMS)},
        "report": {
            "choices": sorted(reports.REPORTS),
            "metavar": "report",
            "help": "one of %(choices)s",
        },
        "name": {
            "choices": list(named_queries()),
            "metavar": "name",
            "help": "one of those that `queries` lists",
        },
    }
    parser = argparse.ArgumentParser(prog="candlemill", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, options in _COMMANDS:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **arg_specs[option])
    subparsers.add_parser("queries", help="List the named queries.")
    return parser


def _read_topic_streams(lake: Lake) -> tuple[DataFrame, DataFrame]:
    return lake.prices.stream(), lake.dead_letters.stream()
