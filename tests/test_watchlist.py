"""Tests for resuming typology detection after a crash."""

import pytest

from tests.support.rows import frame, transfer, typology, values
from txnscreen.plans import watchlist


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def stop(transfers):
    raise SimulatedCrash


def test_restart_runs_only_unfinished_detectors(spark, store, monkeypatch):
    fan_out_rows = [
        transfer(txn_id, "1/FAN", f"{2 + txn_id % 2}/R{txn_id}") for txn_id in range(5)
    ]
    input_dfs = frame(spark, "transfers", fan_out_rows), frame(
        spark, "typologies", [typology()]
    )

    def run_watchlist(version, failing_detector):
        with monkeypatch.context() as patch:
            patch.setitem(watchlist._SINGLE_DETECTORS, failing_detector, stop)
            return watchlist.build_watchlist(store, *input_dfs, version)

    with pytest.raises(SimulatedCrash):
        run_watchlist("monday", failing_detector="fan_in_peaks")
    watchlist_df = run_watchlist("monday", failing_detector="fan_out_days")
    assert values(watchlist_df, "account", "typology_names") == [("FAN", ["Fan-Out"])]

    for other_version in ("tuesday", None):
        with pytest.raises(SimulatedCrash):
            run_watchlist(other_version, failing_detector="fan_out_days")
    store.findings("fan_out_days").clear()
    with pytest.raises(SimulatedCrash):
        run_watchlist("monday", failing_detector="fan_out_days")
