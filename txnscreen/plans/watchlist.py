"""Watchlist job: run the detectors for all eight typologies on the transfers and merge their findings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnscreen.patterns import chains, fans, loops, pooling, structuring
from txnscreen.patterns.watchlist import (
    ACCOUNT_DETECTORS,
    FIRST_SENDER_DETECTORS,
    watchlist,
)
from txnscreen.scratch import scratch_scope
from txnscreen.sources.store import Store

logger = logging.getLogger(__name__)

_SINGLE_DETECTORS = {
    "fan_out_days": fans.fan_out_days,
    "structuring_bursts": structuring.structuring_bursts,
    "fan_in_peaks": fans.fan_in_peaks,
    "slow_aggregation": fans.slow_aggregation,
    "scatter_gather": pooling.scatter_gather,
    "rapid_cycles": loops.rapid_cycles,
}
_CHAIN_DETECTORS = ("stack_chains", "money_cycles")


def build_watchlist(
    store: Store,
    transfers: DataFrame,
    typologies: DataFrame,
    input_version: str | None = None,
) -> DataFrame:
    """Overwrite the store's findings and watchlist, and return the stored watchlist.

    Findings are retained so that analysts can look up why an account is listed. Each detector's
    intermediate tables are cleaned up before the next detector starts.

    `input_version` is an identifier that must change whenever `transfers` changes. If it is given, detectors
    with stored findings for that version are skipped. This lets an interrupted job resume and avoids
    rerunning the detectors when only the catalogue changes.
    """
    up_to_date = _get_up_to_date_detectors(store, input_version)
    for name, detect in _SINGLE_DETECTORS.items():
        if name not in up_to_date:
            with scratch_scope(store.spark):
                _store_findings(store, name, detect(transfers), input_version)
    if not up_to_date.issuperset(_CHAIN_DETECTORS):
        with scratch_scope(store.spark):
            for name, chain_findings in zip(
                _CHAIN_DETECTORS, chains.find_stacks_and_cycles(transfers)
            ):
                _store_findings(store, name, chain_findings, input_version)

    findings = {
        name: store.findings(name).read()
        for name in (*ACCOUNT_DETECTORS, *FIRST_SENDER_DETECTORS)
    }
    with scratch_scope(store.spark):
        store.watchlist.replace(watchlist(findings, transfers, typologies))
    return store.watchlist.read()


def _get_up_to_date_detectors(store: Store, input_version: str | None) -> set[str]:
    """Return the detectors whose findings were computed from `input_version` and not modified since."""
    if input_version is None:
        return set()
    findings_versions = [
        store.findings(name).version for name in (*_SINGLE_DETECTORS, *_CHAIN_DETECTORS)
    ]
    is_current = (col("input_version") == input_version) & col("findings_version").isin(
        findings_versions
    )
    return {row.detector for row in store.searches.read().filter(is_current).collect()}


def _store_findings(
    store: Store, detector: str, findings: DataFrame, input_version: str | None
) -> None:
    table = store.findings(detector)
    table.replace(findings)
    if input_version is not None:
        search_record = {
            "detector": detector,
            "input_version": input_version,
            "findings_version": table.version,
        }
        columns = [lit(value).alias(name) for name, value in search_record.items()]
        store.searches.append(store.spark.range(1, numPartitions=1).select(columns))
    logger.info("The findings of %s are stored", detector)
