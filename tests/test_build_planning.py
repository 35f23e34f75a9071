"""Which models a build must run and what bounds it, against plain searches of the graph."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from conftest import ODD, SMALL

from modelwright.operators.graph import longest_paths, nearest_steps
from modelwright.plans.manifest_reports import build_critical_path, changed_models_to_build


MICROSECOND = timedelta(microseconds=1)


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def dependencies(nodes):
    ids = {}
    for node in nodes:
        ids.setdefault(node["unique_id"], set()).add(node["node_id"])
    return {n["node_id"]: {i for name in n["depends_on"] or () for i in ids.get(name, ())} for n in nodes}


def plain_steps(needs, targets):
    steps, frontier = {}, set(targets)
    while frontier:
        steps |= {node: max(steps.values(), default=-1) + 1 for node in frontier}
        frontier = {node for node, deps in needs.items() if node not in steps and deps & frontier}
    return steps


def plain_paths(needs, weights):
    total, via = {}, {}
    while True:
        ready = [n for n, deps in needs.items() if n not in total and deps <= total.keys()]
        if not ready:
            return {n: (total.get(n), via.get(n)) for n in needs}
        for n in ready:
            via[n] = min(needs[n], key=lambda d: (-total[d], d), default=None)
            total[n] = weights[n] + (total[via[n]] if needs[n] else 0)


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_manifest_reports(spark, data_dir):
    nodes, runs = read(data_dir, "model_nodes"), read(data_dir, "model_runs")
    needs = dependencies(nodes)
    good = [r for r in runs if (r["status"] or "").strip().lower() == "success"]
    last = {}
    for r in good:
        last[r["node_id"]] = max(last.get(r["node_id"], r["started_at"]), r["started_at"])
    changed = [n["node_id"] for n in nodes if n["node_id"] not in last or n["updated_at"] > last[n["node_id"]]]
    found = changed_models_to_build(spark, data_dir).collect()
    names = {n["node_id"]: n["unique_id"] for n in nodes}
    assert sorted(map(tuple, found)) == sorted((n, names[n], s) for n, s in plain_steps(needs, changed).items())

    weights = dict.fromkeys(needs, 0)
    for r in sorted((r for r in good if r["completed_at"]), key=lambda r: (r["started_at"], r["run_id"])):
        weights[r["node_id"]] = (r["completed_at"] - r["started_at"]) // MICROSECOND
    found = build_critical_path(spark, data_dir).collect()
    assert {r.node_id: (r.ready_us, r.waits_for) for r in found} == plain_paths(needs, weights)
    assert len(found) == len(nodes)


def test_paths_on_a_small_graph(spark):
    edges = spark.createDataFrame([(3, 1), (3, 2), (4, 3), (4, 1), (6, 5), (5, 6), (7, 6), (7, 1)], "src long, dst long")
    nodes = spark.createDataFrame([(1, 5), (2, 5), (3, 1), (4, 0), (5, 1), (6, 1), (7, 1), (8, 2)], "node_id long, weight long")
    assert sorted(map(tuple, longest_paths(nodes, edges).collect())) == [
        (1, 5, None), (2, 5, None), (3, 6, 1), (4, 6, 3), (5, None, None), (6, None, None), (7, None, None), (8, 2, None)]
    reached = nearest_steps(edges, nodes.filter("node_id IN (2, 5)"))
    assert sorted(map(tuple, reached.collect())) == [(2, 0), (3, 1), (4, 2), (5, 0), (6, 1), (7, 2)]
    assert nearest_steps(edges, nodes.limit(0)).count() == 0
    assert longest_paths(nodes.limit(0), edges).count() == 0
