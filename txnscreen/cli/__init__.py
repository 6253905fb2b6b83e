"""Command-line interface with one subcommand per job."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txnscreen.cli import options
from txnscreen.cli.commands import COMMANDS
from txnscreen.session import build_session


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="txnscreen", description="Screen bank transfers for money laundering."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job, option_groups in COMMANDS.items():
        name = job.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in (*option_groups, options.output):
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand. By default, read arguments from `sys.argv` and build a SparkSession."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("txnscreen").setLevel(logging.INFO)
    result_df = args.job(spark or build_session(), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)
