"""The command line: `python -m synthledger <command>`, or the same module under spark-submit."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from synthledger.cli import commands
from synthledger.functions.draws import DEFAULT_SEED
from synthledger.functions.times import as_utc, utc_now
from synthledger.jobs import all_jobs
from synthledger.operators import analytics
from synthledger.operators.batched_fill import BATCH_ROWS
from synthledger.operators.ledger_fill import MASS_BATCH_ROWS
from synthledger.operators.query_suite import DEFAULT_RUNS
from synthledger.operators.relayout import DEFAULT_PAGES
from synthledger.plans import presets
from synthledger.schemas import LEDGER
from synthledger.session import build_session
from synthledger.streaming.drain import DEFAULT_BATCH_SIZE, DEFAULT_INTERVAL_SECONDS

MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def _build_parent_parsers() -> tuple[ArgumentParser, ...]:
    stored, drawn, filled, streamed = (ArgumentParser(add_help=False) for _ in range(4))
    stored.add_argument("--store", required=True, help="the store's folder")
    drawn.add_argument("--seed", type=int, default=DEFAULT_SEED)
    drawn.add_argument(
        "--as-of", default=utc_now().date(), help='the time that counts as "now"'
    )
    drawn.add_argument(
        "--lists", help="a Parquet table of list_name, entry_no and entry"
    )
    filled.add_argument("--rows", type=int, default=1000)
    filled.add_argument(
        "--truncate", action="store_true", help="empty the tables first"
    )
    filled.add_argument("--run-id", help="repeat it to resume a stopped run")
    streamed.add_argument(
        "--max-files", type=int, help="per trigger; by default one per core"
    )
    streamed.add_argument("--interval", type=float, default=DEFAULT_INTERVAL_SECONDS)
    streamed.add_argument(
        "--once",
        dest="interval",
        action="store_const",
        help="stop when the backlog is done",
    )
    return stored, drawn, filled, streamed


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="synthledger")
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    parser.add_argument("--output", help="write the result to this new Parquet folder")
    subparsers = parser.add_subparsers(required=True)
    stored, drawn, filled, streamed = _build_parent_parsers()

    def command(run: Command, *parents: ArgumentParser) -> Callable[..., object]:
        name = run.__name__.replace("_", "-")
        own = subparsers.add_parser(name, help=run.__doc__, parents=parents)
        own.set_defaults(run=run)
        return own.add_argument

    option = command(commands.job)
    option(
        "name", choices=sorted(all_jobs()), metavar="name", help="one of %(choices)s"
    )
    option("--data", required=True, help="the folder of input tables")
    option("--store", help="where to keep the tables that the job writes")
    option(
        "--batch-size",
        type=int,
        help="the most rows in a micro-batch of a streaming job",
    )

    option = command(commands.generate, stored, drawn, filled)
    option("--scenario", choices=presets.SCENARIOS, default="simple")
    option("--spec", help="a JSON file that declares the scenario")
    option("--batch-size", type=int)
    option("--drop", action="store_true", help="drop the tables first")
    option("--jdbc-url", help="also copy the tables to this database")
    option(
        "--jdbc-mode",
        choices=("error", "append", "truncate", "overwrite"),
        default="error",
    )

    option = command(commands.fill_ledger, stored, drawn, filled)
    option("--batch-size", type=int, default=MASS_BATCH_ROWS)
    option(
        "--realistic",
        action="store_true",
        help="lifelike values instead of sparse ones",
    )

    option = command(commands.fill, stored, drawn, filled)
    option("kind", choices=("dual_write", "with_checks", "positional"))
    option("--batch-size", type=int, default=BATCH_ROWS)
    option("--drop", action="store_true", help="drop the tables first")
    option("--staged", help="the Parquet table of staged rows for a positional fill")

    option = command(commands.update, stored)
    option("--where", required=True, help="an SQL condition")
    option(
        "--set",
        required=True,
        action="append",
        metavar="COLUMN=SQL",
        dest="assignments",
    )
    option("--table", default=LEDGER.name)

    option = command(commands.clear, stored)
    option("what", choices=("checks", "ledger", "both"))
    option("--drop", action="store_true")

    option = command(commands.write, stored, drawn)
    option("requests", help="a Parquet table of write requests")
    option("--to", choices=("ledger", "outbox", "broker"), default="ledger")
    option("--grouped", action="store_true", help="a duplicate fails its whole batch")
    option(
        "--reuse-profiles",
        type=float,
        help="the chance that a write takes a known profile",
    )
    option(
        "--run-id", help="a run is done once; by default it is named after the table"
    )

    option = command(commands.report, stored)
    option("kind", choices=analytics.REPORTS)
    option("--limit", type=int, default=analytics.DEFAULT_LIMIT)
    option("--table", default=LEDGER.name)
    option("--date-from", type=as_utc)
    option("--date-to", type=as_utc)

    option = command(commands.page, stored)
    option("--offset", type=int, default=0)
    option("--limit", type=int, default=MAX_DISPLAY_ROWS)
    option("--sort-by", default="date")
    option("--ascending", action="store_true")

    option = command(commands.sql, stored)
    option("text")
    option(
        "--parameters",
        type=json.loads,
        default={},
        help="a JSON object or array of values",
    )

    option = command(commands.measure, stored)
    option("--table", default=LEDGER.name)
    option("--runs", type=int, default=DEFAULT_RUNS)
    option(
        "--patch",
        action="store_true",
        help="update an entry if a query would find nothing",
    )

    option = command(commands.load, stored, drawn)
    option("staged", help="a Parquet table of staged rows")
    option("--run-id", help="repeat it to continue with repaired rows")

    option = command(commands.rebucket, stored)
    option("buckets", type=int)
    option("--run-id", required=True, help="repeat it to resume a stopped copy")
    option("--pages", type=int, default=DEFAULT_PAGES)

    command(commands.drain, stored, streamed)(
        "--batch-size", type=int, default=DEFAULT_BATCH_SIZE
    )
    command(commands.consume, stored, streamed, drawn)
    command(commands.watch, stored, streamed, drawn)(
        "requests", help="the folder to watch"
    )
    command(commands.get, stored)("id")
    command(commands.delete, stored)("id")
    command(commands.optimize, stored)("table")
    command(commands.unused_files, stored)("table")
    command(commands.check, stored)
    command(commands.roll_back, stored)
    command(commands.recover, stored)
    command(commands.setup, stored)
    command(commands.stats, stored)
    return parser


def run(spark: SparkSession, args: Namespace) -> None:
    """Carry out a parsed command, and show or save its result."""
    result = args.run(spark, args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
