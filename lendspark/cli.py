"""The command line: ``python -m lendspark <job> --data-dir ... --output-dir ...``.

A job's options are its function's keyword arguments, with the fields of its settings objects spelled out.
"""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendspark.plans.catalog import CHAINED_JOBS, JOBS
from lendspark.session import build_session
from lendspark.sources.store import Store

SHOW_COMMAND = "show"
COMMANDS = JOBS | CHAINED_JOBS


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job (none for ``show``) and print the paths of the current output tables and files."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lendspark").setLevel(logging.INFO)
    spark = build_session(options["master"])
    if options["job"] != SHOW_COMMAND:
        run_job(spark, COMMANDS[options["job"]], options)
    store = Store(spark, options["output_dir"])
    outputs = {
        name: [path for paths in store.folders(name).values() for path in paths]
        for name in store
    }
    print(
        json.dumps(
            {"outputs": outputs, "reports": store.notes.get("reports", {})}, indent=2
        )
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--output-dir", required=True, help="the folder that holds this job's output"
    )
    common_parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    parser = argparse.ArgumentParser(
        prog="lendspark",
        description="Borrow-rate forecasting and inventory allocation.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    subparsers.add_parser(
        SHOW_COMMAND,
        parents=[common_parser],
        help="Print the current outputs and reports of an output folder.",
    )
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=summary, description=inspect.getdoc(job)
        )
        if name in JOBS:
            subparser.add_argument(
                "--data-dir", default=".", help="the folder that holds the input tables"
            )
        for option, default in _get_keyword_defaults(job).items():
            fields = (
                dataclasses.asdict(default)
                if dataclasses.is_dataclass(default)
                else {option: default}
            )
            for field, value in fields.items():
                subparser.add_argument(
                    f"--{field.replace('_', '-')}", **_infer_option_kwargs(value)
                )
    return parser


def run_job(
    spark: SparkSession, job: Callable[..., DataFrame], options: dict[str, Any]
) -> None:
    """Run a job and store the returned DataFrame as ``result``, unless the job writes its own output."""
    kwargs = {
        name: _resolve_argument(name, default, options)
        for name, default in _get_keyword_defaults(job).items()
    }
    if "output_dir" in inspect.signature(job).parameters:
        job(
            spark,
            *(options[key] for key in ("data_dir", "output_dir") if key in options),
            **kwargs,
        )
    else:
        result_df = job(spark, options["data_dir"], **kwargs)
        with Store(spark, options["output_dir"]).transaction() as store:
            store.write("result", result_df)


def _get_keyword_defaults(job: Callable[..., DataFrame]) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _infer_option_kwargs(default: Any) -> dict[str, Any]:
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, "default": default}
    if default is None or default is inspect.Parameter.empty:
        return {"metavar": "PATH", "required": default is not None}
    return {"type": type(default), "default": default, "help": "default: %(default)s"}


def _resolve_argument(name: str, default: Any, options: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(default):
        return type(default)(
            **{field: options[field] for field in dataclasses.asdict(default)}
        )
    return options[name]
