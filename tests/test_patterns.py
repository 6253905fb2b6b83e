"""Test the pattern detectors on graphs that exercise their handling of hub accounts and long paths."""

import random
from collections import defaultdict

import pytest

from tests.support import by_hand
from tests.support.duck import query_duckdb_rows
from tests.support.rows import (
    assert_same_rows,
    frame,
    stored_rows,
    transfer,
    values,
    write_data_dir,
)
from txnscreen.operators.components import connected_components
from txnscreen.patterns import chains, fans, loops, networks, onward, pooling
from txnscreen.patterns.payments import (
    ACCOUNT_COLUMNS,
    account_columns,
    prepare_payments,
)
from txnscreen.queries import patterns
from txnscreen.sources.tables import read_table


def make_random_transfers(seed, count, accounts, hours, amounts):
    """Generate random transfers, skewed so that the first few accounts are hubs."""
    rng = random.Random(seed)
    account_ids = [f"{i % 3}/N{i}" for i in range(accounts)]
    weights = [1 / (1 + rank) for rank in range(accounts)]
    return [
        transfer(
            txn_id,
            *rng.choices(account_ids, weights, k=2),
            rng.choice(amounts),
            hours=rng.randrange(hours),
        )
        for txn_id in rng.sample(range(10 * count), count)
    ]


def assert_matches_sql(spark, directory, rows, detector, **options):
    data_dir = write_data_dir(directory, transfers=rows)
    expected = query_duckdb_rows(detector.__name__, data_dir)
    assert len(expected) > 5
    assert_same_rows(
        detector(read_table(spark, data_dir, "transfers"), **options), expected
    )
    return expected


def test_account_keys_are_unique_and_round_trip_arbitrary_text(spark):
    accounts = [
        ("", ""),
        ("1", "23"),
        ("12", "3"),
        ("3", "12"),
        (":1", "a:"),
        ("振", "\U0001f4b8 "),
    ]
    rows = [
        transfer(txn_id, from_bank=bank, from_account=account)
        for txn_id, (bank, account) in enumerate(accounts)
    ]
    senders = (
        prepare_payments(frame(spark, "transfers", rows)).select("sender").distinct()
    )
    assert values(
        senders.select(*account_columns("sender")), "bank", "account"
    ) == sorted(accounts)


def test_onward_payment_tree_search_matches_naive_join(spark, tmp_path):
    boundary_amounts = [100 * 0.9**step for step in range(4)]
    amounts = [*boundary_amounts, *map(float, range(60, 140)), 5e-324, 1.7e308]
    rows = make_random_transfers(1, count=3000, accounts=12, hours=900, amounts=amounts)
    search = onward.OnwardSearch(max_joined=15, fan_out=4)
    assert_matches_sql(spark, tmp_path, rows, onward.onward_transfers, search=search)


@pytest.mark.parametrize("busy_from_legs", [1, 4, 8, 25])
def test_isolating_high_degree_intermediaries_preserves_all_pairs(
    spark, tmp_path, busy_from_legs
):
    rows = make_random_transfers(2, count=1200, accounts=80, hours=500, amounts=[100.0])
    assert_matches_sql(
        spark, tmp_path, rows, pooling.scatter_gather, busy_from_legs=busy_from_legs
    )


@pytest.mark.parametrize(
    "detector", [fans.fan_in_peaks, onward.onward_transfers, pooling.scatter_gather]
)
def test_prefiltering_keeps_payments_at_time_and_amount_boundaries(
    spark, tmp_path, detector
):
    amounts = [100 * 0.9**step for step in range(12)]
    rows = make_random_transfers(
        5, count=6000, accounts=150, hours=3000, amounts=amounts
    )
    assert_matches_sql(spark, tmp_path, rows, detector)


@pytest.mark.parametrize(("accounts", "hours"), [(60, 150), (200, 40)])
def test_rapid_cycles_match_exhaustive_path_search(spark, tmp_path, accounts, hours):
    rows = make_random_transfers(
        3, count=900, accounts=accounts, hours=hours, amounts=[100.0]
    )
    expected = assert_matches_sql(spark, tmp_path, rows, loops.rapid_cycles)
    assert {row["hops"] for row in expected} == {2, 3, 4}


@pytest.mark.parametrize("detector", [chains.money_cycles, chains.stack_chains])
def test_long_chains_with_many_merges_are_fully_traversed(spark, tmp_path, detector):
    rng = random.Random(4)
    main_chain = [
        transfer(hop, f"1/T{hop % 130}", f"1/T{(hop + 1) % 130}", hours=hop)
        for hop in range(300)
    ]
    branches = []
    for hop in range(0, 300, 2):
        origin = rng.choice([f"1/T{rng.randrange(130)}", f"3/S{hop}"])
        branches.append(
            transfer(1000 + hop, origin, f"2/B{hop}", 110.0, hours=hop - 0.4)
        )
        branches.append(
            transfer(2000 + hop, f"2/B{hop}", f"1/T{hop % 130}", 105.0, hours=hop - 0.2)
        )
    expected = assert_matches_sql(spark, tmp_path, main_chain + branches, detector)
    assert max(row["hops"] for row in expected) > 128


def find_networks_bfs(transfers):
    neighbours = defaultdict(set)
    for row in transfers:
        endpoints = {
            (row["from_bank"], row["from_account"]),
            (row["to_bank"], row["to_account"]),
        }
        is_flagged = (by_hand.rule_decision(row) or {}).get(
            "detection_status"
        ) == "RAG_MATCH"
        if (
            is_flagged
            and len(endpoints) == 2
            and all(row[name] is not None for name in ACCOUNT_COLUMNS)
        ):
            for node in endpoints:
                neighbours[node] |= endpoints
    while neighbours:
        network, frontier = set(), {next(iter(neighbours))}
        while frontier:
            network |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours.pop(node)
            } - network
        columns = ("bank", "account", "network_bank", "network_account", "network_size")
        min_node = min(network)
        yield from (
            dict(zip(columns, (*node, *min_node, len(network)))) for node in network
        )


def test_flagged_networks(spark, data_dir):
    actual = patterns.flagged_networks(spark, data_dir)
    assert_same_rows(actual, find_networks_bfs(stored_rows(data_dir, "transfers")))


def test_finds_networks_using_only_graph_contraction(spark, sample_dir):
    actual = networks.flagged_networks(
        read_table(spark, sample_dir, "transfers"), max_edges_in_task=0
    )
    assert_same_rows(actual, find_networks_bfs(stored_rows(sample_dir, "transfers")))


def test_long_path_is_one_component(spark):
    edges = spark.range(3000).selectExpr("id AS a", "id + 1 AS b")
    components = connected_components(edges, max_edges_in_task=500)
    assert values(components.groupBy("component").count(), "count") == [3001]
