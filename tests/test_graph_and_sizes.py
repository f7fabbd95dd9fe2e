"""Queries without a SQL statement: checked against brute force or laws."""

import duckdb
import pytest

from sunset.billing import readings, units
from sunset.operators import graph
from tests.conftest import data_dir


def _levels_by_hand(nodes, edges):
    remaining, level, out = set(nodes), 0, {}
    while True:
        level += 1
        referenced = {p for c, p in edges if c in remaining}
        free = {n for n in remaining if n not in referenced}
        if not free:
            break
        for n in free:
            out[n] = level
        remaining -= free
    return {n: out.get(n) for n in nodes}


def test_deletion_levels_flag_cycles(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "table_name string")
    # b and c reference each other, d references itself, a references b, e references nothing.
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "b"), ("d", "d")], "child string, parent string")
    got = {r.table_name: (r.level, r.in_cycle) for r in graph.deletion_levels(nodes, edges).collect()}
    assert got == {"a": (1, False), "e": (1, False), "b": (None, True), "c": (None, True), "d": (None, True)}
    pairs = {(r.table_a, r.table_b) for r in graph.mutual_references(edges).collect()}
    assert pairs == {("b", "c"), ("c", "b"), ("d", "d")}


def test_descendants_follow_every_branch(spark):
    edges = spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 2), (5, 4), (6, None), (7, 6)], "id long, parent_id long")
    roots = spark.createDataFrame([(1,)], "id long")
    got = {(r.node, r.root, r.depth) for r in graph.descendants(edges, roots).collect()}
    assert got == {(1, 1, 0), (2, 1, 1), (3, 1, 1), (4, 1, 2), (5, 1, 3)}


def test_descendants_reach_the_end_of_a_long_chain_and_leave_cycles(spark):
    edges = spark.createDataFrame([(n, n - 1) for n in range(1, 40)] + [(50, 51), (51, 50)], "id long, parent_id long")
    roots = spark.createDataFrame([(0,), (50,)], "id long")
    got = {(r.node, r.root, r.depth) for r in graph.descendants(edges, roots).collect()}
    assert got == {(n, 0, n) for n in range(40)} | {(50, 50, 0), (51, 50, 1)}


def _order_by_hand(parents):
    """Levels and loops of a ``{node: parent}`` graph, by walking from every node."""
    def above(n):
        up = parents[n]
        return up if up in parents else None

    loop = {}
    for n in parents:
        seen, at = [], n
        while at is not None and at not in seen:
            seen.append(at)
            at = above(at)
        if at == n:
            loop[n] = min(seen)
    level = {loop.get(n, n): 0 for n in parents}
    for n in parents:
        if n not in loop:
            far, at = 0, n
            while at is not None:
                level[loop.get(at, at)] = max(level[loop.get(at, at)], far)
                if at in loop:
                    break
                far, at = far + 1, above(at)
    return {(n, level[loop.get(n, n)], loop.get(n)) for n in parents}


def test_levels_and_loops_of_units_match_walking_from_every_node(spark, base):
    graph_of = [(n, n - 1) for n in range(1, 301)]  # a chain below a node that has no row
    graph_of += [(500, 506), *((n, n - 1) for n in range(501, 507)), (510, 503), (511, 510), (512, 504)]  # a loop of seven with a branch
    graph_of += [(600, 600), (601, 600), (700, 701), (701, 700), (800, None), (801, 12345), *((n, 800) for n in range(810, 900)), (901, 899)]
    edges = spark.createDataFrame(graph_of, "id long, parent_id long")
    assert {tuple(r) for r in graph.heights(edges).collect()} == _order_by_hand(dict(graph_of))
    assert graph.heights(edges.limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unit_deletion_order_covers_every_unit(spark, scale):
    rows = spark.read.parquet(f"{data_dir(scale)}/community_logical_unit.parquet").select("logical_unit_id", "logical_unit_parent_id").collect()
    got = units.unit_deletion_order(spark, data_dir(scale)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == _order_by_hand(dict(map(tuple, rows)))


def test_usage_coverage_estimates_within_five_percent(spark, base):
    exact = {r.relationship_type: r for r in readings.usage_coverage(spark, base).collect()}["reading_to_sm_usage"]
    est = readings.usage_coverage_approx(spark, base).first()
    assert abs(est.readings_est - exact.readings) <= 0.05 * exact.readings
    assert abs(est.usage_est - exact.usage_records) <= 0.05 * exact.usage_records
    assert (est.min_reading_id, est.max_reading_id) == (exact.min_reading_id, exact.max_reading_id)
