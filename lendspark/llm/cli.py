"""The command line of the corpus jobs: ``python -m lendspark.llm <job> --data-dir ... --output-dir ...``."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from lendspark.session import build_session
from lendspark.sources.store import Store


def main(
    jobs: Sequence[Callable[..., DataFrame]], argv: Sequence[str] | None = None
) -> None:
    """Run the selected job, commit its ``result`` table and any ``files`` in one transaction, and print their paths."""
    parser = argparse.ArgumentParser(
        description="Prepare a text corpus for training language models."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument(
            "--data-dir", default=".", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output-dir",
            required=True,
            help="the folder that holds this job's output",
        )
        subparser.add_argument(
            "--master",
            help="a Spark master such as local[8]; leave it out under spark-submit",
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    spark = build_session(options.master)
    store = Store(spark, options.output_dir)

    def run_job(*files_dir: str) -> None:
        store.write("result", options.job(spark, options.data_dir, *files_dir))

    with store.transaction():
        if "files_dir" in inspect.signature(options.job).parameters:
            store.write_files("files", run_job)
        else:
            run_job()
    print(json.dumps({name: store.path(name) for name in store}, indent=2))
