import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallystar.plans import network
from tests import tables
from tests.compare import assert_rows, bag, query, records
from tests.tables import ledger_entry

TRANSFERS_SQL = """
    SELECT orig_id, dest_id, amount, is_fraud FROM (SELECT DISTINCT * FROM ledger)
    WHERE type_code = 'TRANSFER' AND orig_id <> dest_id AND amount >= 0
"""


def ledger_from_edges(edges, **overrides) -> list[dict]:
    return [
        ledger_entry(key, orig_id=a, dest_id=b, **overrides)
        for key, (a, b) in enumerate(edges)
    ]


def chain_edges(length: int) -> list[tuple[str, str]]:
    accounts = [f"C{n:03}" for n in range(length + 1)]
    return list(zip(accounts, accounts[1:]))


def test_long_shuffled_chain_forms_single_fraud_ring(spark, source):
    accounts = random.Random(1).sample([f"C{n:03}" for n in range(200)], 200)
    ledger = ledger_from_edges(zip(accounts, accounts[1:]), is_fraud=True)
    rings = network.fraud_rings(spark, tables.write_tables(source, ledger=ledger))
    assert bag(rings, "ring_id", "ring_size", "ring_transfers") == {
        ("C000", 200, 199): 200
    }


def test_fraud_proximity_has_no_depth_limit(spark, source):
    ledger = ledger_from_edges(chain_edges(40))
    ledger[0]["is_fraud"] = True
    hops = network.fraud_proximity(spark, tables.write_tables(source, ledger=ledger))
    assert_rows(hops, "account_id hops", [(f"C{n:03}", abs(n - 1)) for n in range(41)])


def test_k_core_pruning_handles_long_removal_cascade(spark, source):
    clique = [
        ("C000", "C001"),
        *((a, b) for a in ("C000", "C001", "D") for b in "DE" if a != b),
    ]
    # Pruning the last account in the tail drops the previous one below degree 3, and so on.
    tail = [
        (f"C{n:03}", f"C{n - offset:03}") for n in range(2, 30) for offset in (1, 2)
    ]
    folder = tables.write_tables(source, ledger=ledger_from_edges(clique + tail))
    assert_rows(
        network.dense_transfer_core(spark, folder),
        "account_id core_partners all_partners",
        [("C000", 3, 4), ("C001", 3, 5), ("D", 3, 3), ("E", 3, 3)],
    )


def test_stolen_funds_trace_respects_time_and_amount_bounds(spark, source):
    ledger = [
        ledger_entry(1, 1, amount=100, orig_id="V", dest_id="A", is_fraud=True),
        ledger_entry(2, 25, amount=90, orig_id="A", dest_id="B"),
        ledger_entry(3, 26, amount=90, orig_id="A", dest_id="late"),
        ledger_entry(4, 2, amount="89.99", orig_id="A", dest_id="small"),
        ledger_entry(5, 2, amount="100.01", orig_id="A", dest_id="large"),
        ledger_entry(0, 1, amount=100, orig_id="A", dest_id="early"),
        ledger_entry(6, 25, "CASH_OUT", 81, orig_id="B", dest_id="agent"),
        ledger_entry(7, 26, amount=81, orig_id="agent", dest_id="beyond"),
    ]
    trace = network.stolen_funds_trace(
        spark, tables.write_tables(source, ledger=ledger)
    )
    assert sorted(trace.collect()) == [
        (1, 2, 1, "B", 90, False),
        (1, 6, 2, "agent", 81, True),
    ]


def test_round_trip_detection_avoids_join_explosion_at_hub(spark, source):
    spokes = range(30_000)
    edges = (
        [(f"A{n}", "hub") for n in spokes]
        + [("hub", f"B{n}") for n in spokes]
        + [("B7", "A3")]
    )
    folder = tables.write_tables(source, ledger=ledger_from_edges(edges))
    round_trips = network.round_trip_transfers(spark, folder)
    assert round_trips.collect() == [(3, 30_007, 60_000, "A3", 0, 10)]


def reference_pagerank(folder: str) -> dict[str, float]:
    transfers = [row for row in records(query(folder, TRANSFERS_SQL)) if row["amount"]]
    accounts = sorted(
        {row[column] for row in transfers for column in ("orig_id", "dest_id")}
    )
    index = {account: n for n, account in enumerate(accounts)}
    size = len(accounts)
    weights = np.zeros((size, size))
    for row in transfers:
        weights[index[row["orig_id"]], index[row["dest_id"]]] += float(row["amount"])
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    ranks = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix.T, np.full(size, 0.15 / size)
    )
    return dict(zip(accounts, ranks))


@pytest.fixture
def slow_to_converge(source) -> str:
    """Write a transfer graph in which a long chain connects a hub to a closed cycle."""
    edges = (
        [(f"A{n}", "C000") for n in range(500)] + chain_edges(25) + [("C025", "C021")]
    )
    return tables.write_tables(source, ledger=ledger_from_edges(edges))


@pytest.mark.parametrize("data", ["sample", "awkward", "slow_to_converge"])
def test_flow_ranks_match_reference_pagerank_within_one_percent(request, spark, data):
    folder = request.getfixturevalue(data)
    ranks = dict(network.account_flow_rank(spark, folder).collect())
    assert ranks == pytest.approx(reference_pagerank(folder), rel=0.01)
    assert sum(ranks.values()) == pytest.approx(1)


def test_detects_planted_communities_despite_shared_hub(spark, source):
    groups = [[f"C{group}{member}" for member in range(6)] for group in range(5)]
    internal_edges = [
        (a, b) for group in groups for a in group for b in group if a != b
    ]
    hub_edges = [("payroll", account) for group in groups for account in group]
    folder = tables.write_tables(
        source, ledger=ledger_from_edges(internal_edges + hub_edges)
    )
    communities = defaultdict(list)
    for row in sorted(network.transfer_communities(spark, folder).collect()):
        if row.account_id != "payroll":
            communities[row.community_id].append(row.account_id)
    assert communities == {group[0]: group for group in groups}


@pytest.mark.parametrize(
    ("data", "least_modularity"), [("sample", 0.7), ("awkward", 0)]
)
def test_community_metrics_match_reference_counts(
    request, spark, data, least_modularity
):
    folder = request.getfixturevalue(data)
    rows = network.transfer_communities(spark, folder).collect()
    membership = {row.account_id: row.community_id for row in rows}
    incident = Counter()
    internal = Counter()
    frauds = Counter()
    transfers = records(query(folder, TRANSFERS_SQL))
    for transfer in transfers:
        community_ids = {
            membership[transfer["orig_id"]],
            membership[transfer["dest_id"]],
        }
        incident.update(community_ids)
        internal.update(community_ids if len(community_ids) == 1 else ())
        frauds.update(community_ids if transfer["is_fraud"] else ())

    sizes = Counter(membership.values())
    assert len(membership) == len(rows)
    for row in rows:
        metrics = row.community_size, row.community_transfers, row.internal_transfers
        assert metrics == tuple(
            counts[row.community_id] for counts in (sizes, incident, internal)
        )
        assert row.fraud_transfers == frauds[row.community_id]
    volumes = [(incident[c] + internal[c]) / (2 * len(transfers)) for c in sizes]
    assert (
        internal.total() / len(transfers) - sum(v**2 for v in volumes)
        > least_modularity
    )
