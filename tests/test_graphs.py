"""Tests for hierarchies, clustering and flow tracing against naive reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest

from tallybook.operators import flows, payees
from tallybook.operators.consolidation import consolidate
from tallybook.operators.graphs import connected_components
from tallybook.plans.insights import expense_funding_sources
from tallybook.plans.sql import load_query
from tallybook.sources.tables import LEDGERS
from tests.builders import books, entry, make_df
from tests.comparing import assert_same_rows, run_sql

FLOW_SCHEMA = "ledger_id bigint, from_code string, to_code string, flow double"


def test_consolidate_handles_deep_chains_and_long_cycles_with_subtrees(spark):
    rng = random.Random(2)
    ids = rng.sample(range(1000), 220)
    parents = dict(zip(ids[:70], [None, *ids[:69]]))
    for cycle in (ids[70:107], ids[107:115], ids[115:117], ids[117:118]):
        parents.update(zip(cycle, [*cycle[1:], cycle[0]]))
    for ledger in ids[118:]:
        parents[ledger] = rng.choice([5000, *parents])

    distances = defaultdict(dict)
    for member in ids:
        ledger, distance = member, 0
        while ledger in parents and member not in distances[ledger]:
            distances[ledger][member] = distance
            ledger, distance = parents[ledger], distance + 1

    postings = books(
        spark,
        *(
            entry(1, "2030-01-01", ("100", ledger), ledger=ledger)
            for ledger in [*ids, 5000]
        ),
    )
    result = consolidate(make_df(spark, LEDGERS.schema, parents.items()), postings)
    assert_same_rows(
        result.select("ledger_id", "member_count", "depth", "total_assets"),
        [
            (ledger, len(group), max(group.values()), sum(group))
            for ledger, group in distances.items()
        ],
    )


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = random.Random(4).sample(range(300), 300)
    edges_df = make_df(
        spark, "one int, other int", [*zip(chain, chain[1:]), (501, 500), (600, 600)]
    )
    assert_same_rows(
        connected_components(edges_df),
        [*((node, 0) for node in range(1, 300)), (501, 500)],
    )


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_payee_clusters_match_brute_force_pairwise_comparison(spark):
    # Synthetic names near both length limits, drawn from a small alphabet so that many are one edit apart.
    rng = random.Random(6)
    names = [
        "x" * rng.choice([3, 55]) + "".join(rng.choices("abé🎈", k=rng.randint(4, 6)))
        for _ in range(500)
    ]
    counts = Counter(names)
    clusters = {name: {name} for name in counts}
    eligible_names = [name for name in counts if 8 <= len(name) <= 60]
    for left in eligible_names:
        for right in eligible_names:
            if is_one_edit_apart(left, right):
                merged = clusters[left] | clusters[right]
                clusters.update(dict.fromkeys(merged, merged))

    postings = books(
        spark,
        *(
            entry(i, "2030-01-01", ("500", 1), remarks=name)
            for i, name in enumerate(names)
        ),
    )
    expected = [
        (
            name,
            min(cluster, key=lambda member: (-counts[member], member)),
            len(cluster),
            counts[name],
        )
        for name, cluster in clusters.items()
    ]
    assert_same_rows(payees.cluster_payees(postings), expected)


def test_earliest_and_shortest_paths_can_differ(spark):
    edges = [
        ("2030-01-02", "400", "101"),
        ("2030-01-02", "101", "102"),
        ("2030-01-03", "102", "500"),
        ("2030-01-09", "400", "500"),
        ("2030-01-01", "102", "523"),
        ("2030-01-04", "102", "400"),
    ]
    postings = books(
        spark,
        *(
            entry(i, day, (source, -1), (target, 1))
            for i, (day, source, target) in enumerate(edges)
        ),
    )
    assert_same_rows(
        flows.trace_funds(postings).drop("ledger_id", "source_code"),
        [
            ("101", date(2030, 1, 2), 1),
            ("102", date(2030, 1, 2), 2),
            ("500", date(2030, 1, 3), 1),
        ],
    )


def solve_funding(all_flows: list[tuple]) -> list[tuple]:
    """Solve each ledger's funding shares as a linear system over the accounts reachable from each origin."""
    expected = []
    for ledger in {row[0] for row in all_flows}:
        edge_flows = {
            (source, target): flow
            for ledger_id, source, target, flow in all_flows
            if ledger_id == ledger and source != target
        }
        pass_through_accounts = {
            target for _, target in edge_flows if target.startswith("1")
        }
        for origin in {source for source, _ in edge_flows} - pass_through_accounts:
            reachable = [origin]
            for code in reachable:
                reachable += [
                    target
                    for source, target in edge_flows
                    if source == code
                    and target in pass_through_accounts
                    and target not in reachable
                ]
            inflow_shares = np.zeros((len(reachable), len(reachable)))
            for row, target in enumerate(reachable[1:], 1):
                inflow = sum(
                    flow
                    for (_, receiver), flow in edge_flows.items()
                    if receiver == target
                )
                inflow_shares[row] = [
                    edge_flows.get((source, target), 0) / inflow for source in reachable
                ]
            identity = np.eye(len(reachable))
            origin_shares = dict(
                zip(reachable, np.linalg.solve(identity - inflow_shares, identity[0]))
            )
            funded = Counter()
            for (source, target), flow in edge_flows.items():
                if target.startswith("5") and source in origin_shares:
                    funded[target] += flow * origin_shares[source]
            expected += [
                (ledger, code, origin, float(amount)) for code, amount in funded.items()
            ]
    return expected


def test_funding_handles_slowly_converging_cycles_unfunded_cycles_and_refunds(spark):
    edges = [
        ("400", "101", 1.0),
        ("200", "102", 3.0),
        ("101", "102", 50_000.0),
        ("102", "101", 50_000.0),
        ("101", "101", 9.0),
        ("101", "500", 4.0),
        ("111", "112", 5.0),
        ("112", "113", 5.0),
        ("113", "111", 5.0),
        ("113", "105", 6.0),
        ("523", "105", 2.0),
        ("105", "523", 8.0),
        ("109", "523", 7.0),
    ]
    rows = [(1, *edge) for edge in edges]
    result = flows.attribute_funding_sources(
        make_df(spark, FLOW_SCHEMA, rows)
    ).collect()
    assert_same_rows(result, solve_funding(rows))
    assert (1, "523", "523", 2.0) in [tuple(row) for row in result]


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_funding_matches_reference_solver_on_full_datasets(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    all_flows = [
        tuple(row.values())[:4]
        for row in run_sql(load_query("account_flows"), data_dir).to_pylist()
    ]
    assert_same_rows(expense_funding_sources(spark, data_dir), solve_funding(all_flows))
