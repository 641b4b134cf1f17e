"""Run a streaming job on live inputs, or a query on stored tables."""

import inspect
import signal
import threading
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from hashpulse.operators.windows import SlidingWindows
from hashpulse.plans import all_jobs, all_queries
from hashpulse.session import build_session
from hashpulse.sources.lines import stream_lines, stream_invalid_lines
from hashpulse.sources.tables import SCHEMAS, stream_files
from hashpulse.sources.topics import Subscription, open_log
from hashpulse.storage.logs import HourlyLog
from hashpulse.streaming.job import JobSetup

# DataFrame parameters, mapped to the table whose schema they use.
STREAM_INPUTS = {"posts": "posts", "events": "flume_events", "notices": "feed_notices"}
TABLE_INPUTS = {"rules": "track_rules", "commits": "consumer_offsets"}
FILE_FORMATS = ["parquet", "orc", "json", "lines"]
LOG_ADDRESS = {
    "metavar": "ADDRESS",
    "help": "kafka://host:port[,...] or a folder of topics",
}


def _windows(text: str) -> SlidingWindows:
    try:
        lengths, slide = text.split("/")
        return SlidingWindows(tuple(map(int, lengths.split(","))), int(slide))
    except ValueError as error:
        raise ArgumentTypeError(
            f"expected lengths and a slide, like 60,10/2: {error}"
        ) from error


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


# ``add_argument`` overrides for options that can't be inferred from the parameter's default value.
OPTIONS = {
    **{
        name: {"metavar": "DIR", "help": f"landing folder of {name}"}
        for name in STREAM_INPUTS
    },
    **{
        name: {"metavar": "PATH", "help": f"a {table} table"}
        for name, table in TABLE_INPUTS.items()
    },
    "log": LOG_ADDRESS,
    "messages": LOG_ADDRESS,
    "topics": {"metavar": "A,B", "help": "topics to read as one input"},
    "keywords": {
        "nargs": "+",
        "metavar": "PHRASE",
        "help": "a post needs all words of one",
    },
    "parallelism": {"type": int, "help": "least number of tasks that read"},
    "windows": {
        "type": _windows,
        "metavar": "60,10/2",
        "help": "lengths and slide in seconds",
    },
    "hours": {
        "nargs": 2,
        "metavar": ("FIRST", "LAST"),
        "help": "UTC hours like 2024-03-14T22",
    },
}


def _command_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the parameters specific to a job or query, excluding the common ones."""
    parameters = inspect.signature(function).parameters.values()
    return [
        param
        for param in parameters
        if param.name not in ("setup", "spark", "data_dir")
    ]


def _add_option(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    if default is parameter.empty:
        kwargs = {"required": True}
    elif default is False:
        kwargs = {"action": "store_true"}
    elif isinstance(default, int | float | str):
        kwargs = {
            "default": default,
            "type": type(default),
            "help": "default: %(default)s",
        }
    else:
        kwargs = {"default": default}
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(flag, **{**kwargs, **OPTIONS.get(parameter.name, {})})


def _add_commands(
    parser: ArgumentParser, functions: Mapping[str, Callable], parent: ArgumentParser
) -> None:
    """Add a subcommand per function, using its docstring as help and its parameters as options."""
    parent.add_argument("--master", help="Spark master, unless spark-submit names one")
    parent.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in sorted(functions.items()):
        docstring = inspect.getdoc(function).replace("``", "")
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, parents=[parent], help=summary, description=docstring
        )
        command.set_defaults(function=function, refuse=command.error)
        for parameter in _command_parameters(function):
            _add_option(command, parameter)


def _build_job_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument
    add("--output", required=True, metavar="DIR", help="where the job's tables go")
    add(
        "--checkpoint",
        required=True,
        metavar="DIR",
        help="the job resumes from it if it exists",
    )
    add(
        "--lateness",
        type=int,
        default=JobSetup.lateness,
        help="seconds that a report waits",
    )
    add("--state-partitions", type=int, help="fixed at the first start")
    add(
        "--forget-after",
        type=int,
        metavar="SECONDS",
        help="stop looking out for a redelivery",
    )
    add("--format", choices=FILE_FORMATS, default="parquet", help="of landing files")
    add(
        "--files-per-batch",
        type=int,
        help="spread a backlog of files over micro-batches",
    )
    add(
        "--records-per-batch",
        type=int,
        help="spread a Kafka backlog over micro-batches",
    )
    add(
        "--echo",
        action="store_true",
        help="also print every report, or the producer's log",
    )
    add("--catch-up", action="store_true", help="process what is there, then stop")
    add(
        "--no-tick",
        action="store_true",
        help="don't report by the wall clock during silence",
    )
    parser.set_defaults(run=_run_job)
    return parser


def _build_query_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("data_dir", help="folder that holds the tables as NAME.parquet")
    parser.add_argument(
        "--save", metavar="DIR", help="write the whole result to a new folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print otherwise"
    )
    parser.set_defaults(run=_run_query)
    return parser


def _resolve_argument(spark: SparkSession, options: Namespace, name: str):
    """Return the data source an input option refers to, or the value of any other option."""
    value = getattr(options, name)
    if value is None:
        return None
    if name in STREAM_INPUTS and options.format == "lines":
        return stream_lines(spark, value, STREAM_INPUTS[name], options.files_per_batch)
    if name in STREAM_INPUTS:
        schema = SCHEMAS[STREAM_INPUTS[name]]
        return stream_files(
            spark, value, schema, options.format, options.files_per_batch
        )
    if name in TABLE_INPUTS:
        return spark.read.schema(SCHEMAS[TABLE_INPUTS[name]]).parquet(value)
    if name in ("log", "messages"):
        log = open_log(spark, value, options.files_per_batch, options.records_per_batch)
        return log if name == "log" else log.from_beginning(Subscription())
    return value


def _resolve_arguments(spark: SparkSession, options: Namespace) -> dict:
    names = [parameter.name for parameter in _command_parameters(options.function)]
    return {name: _resolve_argument(spark, options, name) for name in names}


def _create_shutdown_event() -> threading.Event:
    """Return an event that is set on SIGINT or SIGTERM, so a job can shut down gracefully."""
    shutdown_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: shutdown_event.set())
    return shutdown_event


def _run_job(spark: SparkSession, options: Namespace) -> None:
    try:
        setup = JobSetup(
            options.output,
            options.checkpoint,
            lateness=options.lateness,
            ticking=not options.no_tick,
            state_partitions=options.state_partitions,
            forget_after=options.forget_after,
            echo=options.echo,
        )
        job = options.function(setup, **_resolve_arguments(spark, options))
    except ValueError as error:
        options.refuse(str(error))
    if options.format == "lines" and "posts" in options:
        invalid_lines = stream_invalid_lines(
            spark, options.posts, options.files_per_batch
        )
        quarantine = job.output(
            "quarantine", invalid_lines.schema, HourlyLog, time="ts"
        )
        job.step("quarantine", invalid_lines, quarantine.write)
    if options.catch_up:
        job.catch_up()
    else:
        job.run(until=_create_shutdown_event())


def _run_query(spark: SparkSession, options: Namespace) -> None:
    result = options.function(
        spark, options.data_dir, **_resolve_arguments(spark, options)
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.show, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("hashpulse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    stream_parser = subparsers.add_parser(
        "stream", help="run a job until it is stopped"
    )
    query_parser = subparsers.add_parser("query", help="run a query on stored tables")
    _add_commands(stream_parser, all_jobs(), _build_job_parser())
    _add_commands(query_parser, all_queries(), _build_query_parser())
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the command, creating a SparkSession if none is given."""
    options = build_parser().parse_args(argv)
    options.run(
        spark or build_session(master=options.master, settings=dict(options.conf)),
        options,
    )
