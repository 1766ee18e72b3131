"""Connected components and sums over hierarchies against brute force."""

import random
from decimal import Decimal

import pytest

from sluice.operators.graph import components
from sluice.operators.rollup import subtree_totals
from sluice.plans.workspace import new_run_dir


def test_components_of_chains_stars_and_empty_links(spark):
    chain = [(i, i + 1) for i in range(1, 30)]
    edges = spark.createDataFrame([*chain, (100, 90), (100, 95), (7, 7), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(edges, new_run_dir(spark, "graph")).collect()}
    assert found == {**dict.fromkeys(range(1, 31), 1), 90: 90, 95: 90, 100: 90}
    assert components(edges.where("a > 1000"), new_run_dir(spark, "graph")).count() == 0


def _parents(kind: str) -> dict[int, int | None]:
    rng = random.Random(kind)
    if kind == "line":
        return {i: i - 1 if i else None for i in range(70)}
    if kind == "star":
        return {i: 0 if i else None for i in range(70)}
    if kind == "lone cycle":
        return {i: (i + 1) % 21 for i in range(21)}
    tree = {i: rng.choice([None, 999, *range(i)]) for i in range(60)}
    if kind == "cycles":
        # a pair, a node that is its own parent, a long cycle, and nodes that hang off them
        tree |= {100: 101, 101: 100, 102: 102, 103: 100, 104: 103, 105: 102}
        tree |= {200 + i: 200 + (i + 1) % 9 for i in range(9)} | {300 + i: 299 + i if i else 204 for i in range(20)}
    return tree


@pytest.mark.parametrize("kind", ["line", "star", "tree", "cycles", "lone cycle"])
def test_subtree_totals_match_walking_up(spark, kind):
    parents = _parents(kind)
    values = {n: (None if n % 7 == 0 else n, Decimal(n) / 100) for n in parents}
    expected = {n: [0, Decimal(0)] for n in parents}
    for node, (count, amount) in values.items():
        seen, at = set(), node
        while at in parents and at not in seen:
            seen.add(at)
            at = parents[at]
        for unit in seen:
            expected[unit] = [expected[unit][0] + (count or 0), expected[unit][1] + amount]
    nodes = spark.createDataFrame([(n, p, *values[n]) for n, p in parents.items()],
                                  "node_id bigint, parent_id bigint, orders bigint, amount decimal(22,2)")
    found = subtree_totals(nodes, ["orders", "amount"], new_run_dir(spark, "totals"))
    assert {r[0]: [r[1], r[2]] for r in found.collect()} == expected


def test_subtree_totals_of_no_nodes(spark):
    nodes = spark.createDataFrame([], "node_id bigint, parent_id bigint, orders bigint")
    assert subtree_totals(nodes, ["orders"], new_run_dir(spark, "totals")).count() == 0
