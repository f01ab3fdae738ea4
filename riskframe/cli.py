"""Command-line interface for listing jobs, running a job or starting a stream."""

from __future__ import annotations

import argparse
import dataclasses
import datetime
import functools
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from riskframe import catalog
from riskframe.plans.reports.ad_hoc import sql_over_stages
from riskframe.plans.run import ALL_SETTINGS, Run, SettingError, Settings
from riskframe.session import get_spark
from riskframe.sources import files
from riskframe.sources.parquet import scratch_tables, write_table
from riskframe.sources.schemas import RAW_TABLE_SCHEMAS, SchemaError


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input",
        required=True,
        help="folder that holds the raw tables as <table>.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for stages and reports; complete stages are reused",
    )
    parser.add_argument("--master", help="Spark master, unless given to spark-submit")
    parser.add_argument(
        "--save-to", help="also write the whole result to this new folder, as Parquet"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="rows of the result to print (default: %(default)s)",
    )
    for field in dataclasses.fields(Settings):
        if isinstance(field.default, bool):
            argument_options: dict[str, Any] = {"action": "store_true"}
        else:
            argument_options = {
                "type": (
                    datetime.date.fromisoformat
                    if isinstance(field.default, datetime.date)
                    else int
                )
            }
        flag = "--" + field.name.replace("_", "-")
        parser.add_argument(
            flag, default=field.default, help="default: %(default)s", **argument_options
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskframe", description="Predict flight delays with Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_list_command
    )

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the first rows of its result"
    )
    run_parser.add_argument("job", choices=catalog.jobs(), metavar="job")
    _add_run_arguments(run_parser)
    run_parser.set_defaults(command=_run_command)

    sql_parser = subparsers.add_parser(
        "sql", help="answer an SQL query over the stored stages"
    )
    sql_parser.add_argument("statement")
    _add_run_arguments(sql_parser)
    sql_parser.set_defaults(command=_sql_command)

    stream_parser = subparsers.add_parser("stream", help="process newly arrived files")
    stream_parser.add_argument("job", choices=catalog.stream_jobs())
    _add_run_arguments(stream_parser)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder in whose <table>.parquet/ folders new files arrive",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; else catch up and stop",
    )
    stream_parser.set_defaults(command=_stream_command)
    return parser


def _build_validated_run(arguments: argparse.Namespace) -> Run:
    spark = get_spark(arguments.master)
    run = Run(
        spark,
        arguments.input,
        arguments.output,
        **{name: getattr(arguments, name) for name in ALL_SETTINGS},
    )
    existing_tables = [
        table for table in RAW_TABLE_SCHEMAS if files.exists(spark, run.raw_path(table))
    ]
    if not existing_tables:
        raise FileNotFoundError(
            f"{run.input_dir} holds none of the tables {', '.join(RAW_TABLE_SCHEMAS)}"
        )
    run.check_inputs(*existing_tables)
    return run


def _output_result(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save_to:
        result_df = write_table(result_df, arguments.save_to, replace=False)
    result_df.show(arguments.show, truncate=False)


def _list_command(_: argparse.Namespace) -> None:
    for name, job in catalog.jobs().items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(job: Callable[..., DataFrame], arguments: argparse.Namespace) -> None:
    run = _build_validated_run(arguments)
    with scratch_tables(run.spark):
        result_df = job(
            run.spark,
            run.input_dir,
            output_dir=run.output_dir,
            **dataclasses.asdict(run.settings),
        )
        _output_result(result_df, arguments)


def _run_command(arguments: argparse.Namespace) -> None:
    _run_job(catalog.jobs()[arguments.job], arguments)


def _sql_command(arguments: argparse.Namespace) -> None:
    _run_job(
        functools.partial(sql_over_stages, statement=arguments.statement), arguments
    )


def _stream_command(arguments: argparse.Namespace) -> None:
    job = catalog.stream_jobs()[arguments.job](_build_validated_run(arguments))
    trigger = {"processingTime": arguments.every} if arguments.every else {}
    job.start(arguments.inbox, **trigger).awaitTermination()
    _output_result(job.result(), arguments)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (SchemaError, SettingError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"riskframe: error: {error}") from error
    except AnalysisException as error:
        raise SystemExit(
            f"riskframe: error: {str(error).strip().splitlines()[0]}"
        ) from error
