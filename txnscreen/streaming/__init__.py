"""Streaming jobs that keep a store up to date as files arrive in a folder.

Each job checkpoints to the store and can be stopped and restarted at any time. Micro-batches that Spark
replays after a restart are processed idempotently, and late rows are never dropped.
"""
