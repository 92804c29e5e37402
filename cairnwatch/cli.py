"""Command-line interface. Run ``cairnwatch COMMAND --help`` for details on each job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

import cairnwatch
from cairnwatch import commands
from cairnwatch.queries import QUERIES
from cairnwatch.session import get_session

COMMANDS = (
    commands.build_catalog,
    commands.import_catalog,
    commands.refresh_catalog,
    commands.plan_requests,
    commands.collect,
    commands.ship,
    commands.train,
    commands.retrain,
    commands.score,
    commands.score_newest,
    commands.relay,
    commands.advise,
    commands.backfill,
    commands.retain,
    commands.list_superseded,
    commands.upsert,
    commands.track,
    commands.deduplicate,
    commands.watch_storms,
    commands.replay,
    commands.query,
)


def hours(text: str) -> timedelta:
    """Parse a number of hours into a timedelta."""
    return timedelta(hours=float(text))


OPTIONS = {
    "map_responses": {"help": "the map service's stored answers"},
    "extract": {"help": "a table of map nodes"},
    "boxes": {"help": "a table of region boxes; by default Italy's twenty regions"},
    "catalog": {"help": "the hut catalog"},
    "blocklist": {
        "help": "skip huts whose name contains one of these words",
        "nargs": "*",
    },
    "batch_size": {"help": "huts per request (default: %(default)s)", "type": int},
    "weather_responses": {"help": "the weather service's stored answers"},
    "polled": {"help": "the output of plan-requests that the answers belong to"},
    "events": {"help": "the archive of weather events"},
    "weather_lines": {"help": "a folder or pattern in which files of events appear"},
    "catalog_lines": {
        "help": "a published catalog whose versions are to be shipped too"
    },
    "broker": {"help": "kafka://HOST:PORT[?OPTION=VALUE&...], or a folder of topics"},
    "store": {
        "help": "elasticsearch://HOST[/INDEX][?OPTION=VALUE&...], or a Parquet folder"
    },
    "progress": {"help": "the folder in which the stream keeps its place"},
    "samples": {"help": "a table of labelled samples; by default they are synthesised"},
    "synthetic_samples": {
        "help": "how many to synthesise (default: %(default)s)",
        "type": int,
    },
    "models": {
        "help": "the folder of saved models; where optional, the risk rule stands in"
    },
    "clock": {"help": "an ISO 8601 time to use as now", "type": datetime.fromisoformat},
    "test_from": {
        "help": "hold out readings from this time on",
        "type": datetime.fromisoformat,
    },
    "period": {
        "help": "hours in each of the table's partitions (default: 1)",
        "type": hours,
    },
    "interval": {
        "help": "the least seconds from one micro-batch to the next",
        "type": int,
    },
    "history": {"help": "the output of backfill"},
    "days_kept": {
        "help": "days for which records stay (default: %(default)s)",
        "type": int,
    },
    "versions_kept": {
        "help": "versions that stay readable (default: %(default)s)",
        "type": int,
    },
    "table": {"help": "the live table to keep", "choices": commands.LIVE_TABLES},
    "season_from_clock": {
        "help": "use today's sunset, not the reading's",
        "action": "store_true",
    },
    "once": {
        "help": "catch up with what has arrived, then stop",
        "action": "store_true",
    },
    "name": {"help": "one of the queries below", "choices": QUERIES, "metavar": "NAME"},
    "data": {"help": "a folder with one TABLE.parquet per table"},
    "output": {"help": "the folder to write to"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="cairnwatch", description=cairnwatch.__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    for command in COMMANDS:
        name = _to_kebab_case(command.__name__)
        summary = command.__doc__
        _add_options(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    _add_query_help(subparsers.choices["query"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(cairnwatch.__name__).setLevel(logging.INFO)
    command = options.pop("command")
    spark_conf = dict(options.pop("conf"))
    command(get_session(spark_conf), **options)


def _add_options(parser: argparse.ArgumentParser, command: Callable[..., None]) -> None:
    _, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        required = parameter.default is parameter.empty
        kwargs = {"required": True} if required else {"default": parameter.default}
        parser.add_argument(
            f"--{_to_kebab_case(parameter.name)}", **kwargs, **OPTIONS[parameter.name]
        )
    parser.add_argument(
        "--conf",
        help="a Spark setting, as KEY=VALUE",
        type=_setting,
        action="append",
        default=[],
    )
    parser.set_defaults(command=command)


def _add_query_help(parser: argparse.ArgumentParser) -> None:
    lines = (
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(["queries:", *lines])


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
