"""The CLI. Each function in ``COMMANDS`` becomes a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from ledgerloom.commands import COMMANDS, STREAMS
from ledgerloom.session import build_session

log = logging.getLogger(__name__)

_OPTIONS = {
    "store": {"help": "location of the fact store"},
    "tables": {"help": "folder of input tables, each as <name>.parquet"},
    "landing": {"help": "location of the landed responses, as JSON lines"},
    "watchlist": {"help": "Parquet table of the tickers to load"},
    "expected_fields": {
        "help": "Parquet table of the metrics that each statement should have"
    },
    "staged": {"help": "Parquet table of staged facts"},
    "csv": {"help": "location of the long CSV"},
    "destination": {"help": "new folder for the copy of the export"},
    "decisions": {"help": "Parquet table of all reviews of quarantined reports so far"},
    "quarantined": {
        "help": "Parquet table of reports to add to those that wait for review"
    },
    "table": {"help": "name of the table's folder in the store; the facts by default"},
    "output": {
        "help": "new location for the result as Parquet; without it, rows are printed"
    },
    "ticker": {"help": "the one company to report on"},
    "commits": {"help": "number of commits to spread the new facts over", "type": int},
    "budget": {"help": "API calls allowed for the day", "type": int},
    "run_time": {
        "help": "time of the run in UTC; now by default",
        "type": datetime.fromisoformat,
    },
    "keep": {"help": "periods that stay live per company and statement", "type": int},
    "old_name": {"help": "the metric name that is to go"},
    "new_name": {"help": "the metric name that takes its place"},
    "url": {"help": "JDBC URL of a database that the executors can reach"},
    "login": {"help": "local JSON file of JDBC connection properties"},
    "job": {"help": "the streaming job", "choices": list(STREAMS)},
    "arrivals": {
        "help": "location where files arrive: JSON responses or Parquet staged facts"
    },
    "interval": {
        "help": "keep running, with batches this far apart, such as '1 minute'"
    },
    "files_per_batch": {"help": "most files to take in one batch", "type": int},
    "name": {"help": "name of the query"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per command function."""
    parser = argparse.ArgumentParser(prog="ledgerloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _spark, *params = inspect.signature(command).parameters.values()
        for param in params:
            subparser.add_argument(
                "--" + param.name.replace("_", "-"),
                required=param.default is param.empty,
                default=argparse.SUPPRESS,
                **_OPTIONS[param.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return an exit code for the scheduler: 0 on success, 1 on failure."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ledgerloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"ledgerloom {command.__name__}"
    )
    try:
        command(spark, **options)
    except Exception:
        log.exception("The job failed")
        return 1
    return 0
