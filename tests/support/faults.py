"""Fault injection for simulating a job crash at a specific write."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from txnscreen.filesystem import HadoopFolder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def killed_at(table: str, writes_before: int = 0):
    """Inject a crash after files are written to `table` but before the commit, and assert the block fails."""
    original_write = HadoopFolder.write
    commit_attempts = []

    def write_or_crash(folder, name, content):
        is_data_commit = any(
            operation in name for operation in ("append", "upsert", "replace")
        )
        if (
            folder.path.endswith(f"/{table}")
            and name.endswith(".draft")
            and is_data_commit
        ):
            commit_attempts.append(name)
            if len(commit_attempts) > writes_before:
                raise SimulatedCrash("killed by the test")
        original_write(folder, name, content)

    expect_crash = pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="killed by the test"
    )
    with mock.patch.object(HadoopFolder, "write", write_or_crash), expect_crash:
        yield
