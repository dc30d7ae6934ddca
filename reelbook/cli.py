"""The command line: export the standard reports, users' SQL reports or any one job, or follow a stream."""

import inspect
import json
import logging
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import SparkSession

from reelbook.exporting.batch import export_sql_reports, export_standard_reports
from reelbook.exporting.folders import find_stale_folders
from reelbook.exporting.formats import FORMATS
from reelbook.exporting.results import export_result
from reelbook.jobs import BATCH_JOBS, STREAM_JOBS, MAINTENANCE_JOBS
from reelbook.plans.custom import read_reports
from reelbook.session import build_session
from reelbook.sources.database import Database
from reelbook.sources.tables import SourceError, Tables, catalog_tables, parquet_tables

log = logging.getLogger("reelbook")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command. Return 1 on a source error, otherwise 0, even if individual reports in a batch fail."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for command, jobs in (("run", BATCH_JOBS), ("stream", STREAM_JOBS)):
            for name, job in jobs.items():
                print(f"{command} {name}\n    {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if arguments.command == "reclaimable":
        for folder in find_stale_folders(spark or build_session(), arguments.output):
            print(folder)
        return 0
    _configure_logging(arguments.log_file)
    spark = spark or build_session(settings=dict(arguments.conf))
    try:
        arguments.action(spark, _open_source(spark, arguments), arguments)
    except SourceError as error:
        log.critical("%s", error)
        return 1
    return 0


def _export(spark: SparkSession, tables: Tables, arguments: Namespace) -> None:
    export_standard_reports(spark, tables, arguments.output, arguments.format)


def _export_sql(spark: SparkSession, tables: Tables, arguments: Namespace) -> None:
    reports = {
        label: report
        for path in arguments.files
        for label, report in read_reports(path).items()
    }
    parameters = {name: _parse_sql_parameter(text) for name, text in arguments.set}
    export_sql_reports(
        spark, tables, reports, arguments.output, arguments.format, parameters
    )


def _run(spark: SparkSession, tables: Tables, arguments: Namespace) -> None:
    job = BATCH_JOBS[arguments.job]
    path_params = {"output", "store"} & inspect.signature(job).parameters.keys()
    options = dict.fromkeys(path_params, f"{arguments.output}/stored/{arguments.job}")
    if "store" in options:
        options["store"] = f"{arguments.output}/stored"
    options |= {
        name: _parse_job_parameter(job, name, text) for name, text in arguments.set
    }
    result = job(spark, tables, **options)
    if job in MAINTENANCE_JOBS and not arguments.export:
        log.info("%s: the table at %s is up to date", arguments.job, options["output"])
    else:
        folder = export_result(
            result, arguments.output, arguments.job, arguments.format
        )
        log.info("%s: written to %s", arguments.job, folder)


def _stream(spark: SparkSession, tables: Tables, arguments: Namespace) -> None:
    job = STREAM_JOBS[arguments.job](spark, tables, arguments.output, arguments.period)
    job.start(
        arguments.landing, arguments.every, arguments.files_per_batch
    ).awaitTermination()


def _open_source(spark: SparkSession, arguments: Namespace) -> Tables:
    if arguments.database:
        tables = Database.from_settings(spark.conf.getAll).tables(spark)
    elif arguments.catalog:
        tables = catalog_tables(spark, arguments.catalog)
    else:
        tables = parquet_tables(spark, arguments.source)
    return tables.renamed(dict(arguments.table))


def _parse_job_parameter(job: Callable, name: str, text: str) -> object:
    """Parse a job parameter based on the type of its default value."""
    parameter = inspect.signature(job).parameters.get(name)
    if parameter is None or parameter.default is parameter.empty:
        raise SystemExit(f"{job.__name__} has no parameter {name}")
    if isinstance(parameter.default, date):
        return type(parameter.default).fromisoformat(text)
    return text if isinstance(parameter.default, str | None) else json.loads(text)


def _parse_sql_parameter(text: str) -> object:
    """Parse plain numeric literals as numbers and anything else as a string. Single quotes force a string."""
    if numeric_match := re.fullmatch(r"-?(?:0|[1-9][0-9]*)(\.[0-9]+)?", text):
        return Decimal(text) if numeric_match[1] else int(text)
    return text[1:-1] if re.fullmatch(r"'.*'", text, re.DOTALL) else text


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _configure_logging(log_file: str | None) -> None:
    """Log progress to the console. The optional log file also records full tracebacks for failed reports."""
    console_handler = logging.StreamHandler()
    console_handler.setLevel(logging.INFO)
    file_handlers = (
        [logging.FileHandler(log_file, encoding="utf-8")] if log_file else []
    )
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s",
        handlers=[console_handler, *file_handlers],
    )
    log.setLevel(logging.DEBUG)


def _build_parser() -> ArgumentParser:
    kv_opts = {
        "action": "append",
        "type": _pair,
        "default": [],
        "metavar": "NAME=VALUE",
    }

    common = ArgumentParser(add_help=False)
    source = common.add_mutually_exclusive_group(required=True)
    source.add_argument("--source", help="folder that holds each table as NAME.parquet")
    source.add_argument(
        "--catalog", metavar="DATABASE", help="read the tables of this catalog database"
    )
    source.add_argument(
        "--database",
        action="store_true",
        help="read over JDBC, as set in spark.reelbook.database.*",
    )
    common.add_argument("--output", required=True, help="folder for the results")
    common.add_argument(
        "--table",
        **kv_opts,
        help="a table's name in the source, as in rental_customer=customer",
    )
    common.add_argument("--conf", **kv_opts, help="a Spark setting")
    common.add_argument(
        "--log-file", help="also write the log, with tracebacks, to this local file"
    )

    export_common = ArgumentParser(add_help=False, parents=[common])
    export_common.add_argument("--format", choices=FORMATS, default="parquet")

    parser = ArgumentParser(prog="reelbook", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    commands.add_parser(
        "reclaimable", help="list what later runs replaced in a folder"
    ).add_argument("output")
    commands.add_parser(
        "export", parents=[export_common], help="export the standard reports"
    ).set_defaults(action=_export)

    sql = commands.add_parser(
        "sql", parents=[export_common], help="export your own SQL reports as one batch"
    )
    sql.add_argument(
        "files",
        nargs="+",
        type=Path,
        help="a file with one query, or a TOML file of reports",
    )
    sql.add_argument(
        "--set",
        **kv_opts,
        help="the number or text for a :NAME marker; quote it as '5' to force text",
    )
    sql.set_defaults(action=_export_sql)

    run = commands.add_parser(
        "run", parents=[export_common], help="run one job and export its result"
    )
    run.add_argument("job", choices=BATCH_JOBS, metavar="JOB")
    run.add_argument("--set", **kv_opts, help="a parameter of the job")
    run.add_argument(
        "--export",
        action="store_true",
        help="after an upkeep job, also export its whole table",
    )
    run.set_defaults(action=_run)

    stream = commands.add_parser(
        "stream", parents=[common], help="keep a result current as files arrive"
    )
    stream.add_argument("job", choices=STREAM_JOBS, metavar="JOB")
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of arriving files per table",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else end when caught up",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most files to take in one micro-batch"
    )
    stream.add_argument(
        "--period",
        choices=("day", "week", "month"),
        default="month",
        help="how state is divided",
    )
    stream.set_defaults(action=_stream)
    return parser
