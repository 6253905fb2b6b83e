"""CLI entry point for `python -m txnscreen` and spark-submit."""

from txnscreen.cli import main

main()
