"""Reusable CLI option groups. Each function adds one group to a subcommand's parser."""

from argparse import ArgumentParser

from txnscreen import settings
from txnscreen.operators.models import REQUESTS_PER_MINUTE
from txnscreen.queries.index import discover_queries
from txnscreen.sources.feed import FeedFormat

TYPED_FORMAT = "parquet"

_FEED_FORMATS = [feed_format.value for feed_format in FeedFormat]


def output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing its start",
    )


def store(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, help="root folder of the screening store"
    )


def files(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder with the transfer files")
    parser.add_argument("--format", choices=_FEED_FORMATS, default=FeedFormat.CSV.value)


def files_or_ingested(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", help="folder with the transfer files; by default what ingest stored"
    )
    parser.add_argument("--format", choices=_FEED_FORMATS, default=FeedFormat.CSV.value)


def arrivals(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="folder in which files of transfers land"
    )
    parser.add_argument(
        "--format", choices=[TYPED_FORMAT, *_FEED_FORMATS], default=TYPED_FORMAT
    )
    parser.add_argument(
        "--run-id",
        type=int,
        required=True,
        help="the run to feed; keep it across restarts",
    )
    parser.add_argument(
        "--interval", help="keep running with this trigger interval, such as '1 minute'"
    )


def catalogue(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--typologies",
        help="Parquet table of typologies; by default the built-in catalogue",
    )


def encoder(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--sentence-model",
        help="folder of an ONNX sentence encoder, else words are counted",
    )


def model(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--replay",
        metavar="CALL_LOG",
        help="answer from this Parquet log of model calls",
    )
    source_group.add_argument(
        "--model",
        nargs=2,
        metavar=("URL", "NAME"),
        help="call a chat completions endpoint",
    )
    parser.add_argument(
        "--fallback-model",
        metavar="NAME",
        help="ask this one when the quota is used up",
    )
    parser.add_argument("--requests-per-minute", type=int, default=REQUESTS_PER_MINUTE)
    parser.add_argument(
        "--connections", type=int, default=1, help="tasks that call at the same time"
    )


def threshold(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=float,
        default=settings.MATCH_THRESHOLD,
        help="least similarity",
    )


def cascade(parser: ArgumentParser) -> None:
    threshold(parser)
    parser.add_argument("--call-limit", type=int, default=settings.CALL_LIMIT)
    parser.add_argument("--batch-size", type=int, default=settings.BATCH_SIZE)
    modes = [mode.value for mode in settings.LearningMode]
    parser.add_argument(
        "--learning", choices=modes, default=settings.LearningMode.PER_TRANSFER.value
    )


def extent(parser: ArgumentParser) -> None:
    batch_group = parser.add_mutually_exclusive_group()
    batch_group.add_argument("--batch-limit", type=int, help="stop after this batch")
    batch_group.add_argument("--batch", type=int, help="screen only this batch")
    batch_group.add_argument(
        "--next-batch",
        action="store_true",
        help="screen only the batch after those logged",
    )
    run_group = parser.add_mutually_exclusive_group()
    run_group.add_argument(
        "--resume",
        action="store_true",
        help="continue the latest run that stored anything",
    )
    run_group.add_argument(
        "--run-id",
        type=int,
        help="begin or continue this run, which makes retries safe",
    )


def call_log(parser: ArgumentParser) -> None:
    parser.add_argument("--calls", required=True, help="Parquet log of model calls")


def transfers(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--transfers", help="Parquet table of transfers; by default those ingested"
    )


def report(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--report-dir", required=True, help="folder for the report's tables"
    )


def pricing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--price",
        type=float,
        default=settings.PRICE_PER_CALL_USD,
        help="USD per model call",
    )
    parser.add_argument(
        "--model-only",
        action="store_true",
        help="display the cost of sending everything",
    )


def selection(parser: ArgumentParser) -> None:
    for flag in ("--risk-levels", "--statuses", "--typology-names"):
        parser.add_argument(flag, nargs="*", default=[])
    parser.add_argument(
        "--llm-only", action="store_true", help="only escalated decisions"
    )
    parser.add_argument("--result-id", type=int, help="only this decision")
    view_group = parser.add_mutually_exclusive_group()
    view_group.add_argument(
        "--reasoning", action="store_true", help="show the model's reasoning"
    )
    view_group.add_argument(
        "--evidence", action="store_true", help="show the texts compared, and the reply"
    )


def query(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
