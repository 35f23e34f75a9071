"""Dependency-graph reports, checked against breadth-first search in plain Python."""

import re
from collections import deque

import pyarrow.parquet as pq
import pytest
from conftest import ODD, SMALL

from modelwright.plans import manifest_reports


def load_graph(data_dir):
    nodes = pq.read_table(f"{data_dir}/model_nodes.parquet").to_pylist()
    by_uid = {n["unique_id"]: n["node_id"] for n in nodes}
    edges = {n["node_id"]: {by_uid[d] for d in n["depends_on"] if d in by_uid} for n in nodes}
    return nodes, edges


def shortest_paths(edges, start):
    dist, queue = {}, deque([(start, 0)])
    while queue:
        node, d = queue.popleft()
        for nxt in edges[node]:
            if nxt not in dist:
                dist[nxt] = d + 1
                queue.append((nxt, d + 1))
    return dist


def closure(edges):
    return {(n, a): s for n in edges for a, s in shortest_paths(edges, n).items()}


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_graph_reports_match_search(spark, data_dir):
    nodes, edges = load_graph(data_dir)
    reach = closure(edges)
    got = {(r.node_id, r.ancestor_id): r.steps for r in manifest_reports.model_lineage_closure(spark, data_dir).collect()}
    assert got == reach

    on_cycle = {n for n in edges if (n, n) in reach}
    groups = {n: sum(1 for m in edges if (n, m) in reach and (m, n) in reach) for n in on_cycle}
    got = {r.node_id: r.group_size for r in manifest_reports.model_dependency_cycles(spark, data_dir).collect()}
    assert got == groups

    blocked = {n for n in edges if n in on_cycle or any(a in on_cycle for (x, a) in reach if x == n)}
    levels = {}

    def level(n):
        if n in blocked:
            return None
        if n not in levels:
            levels[n] = 0 if not edges[n] else 1 + max(level(d) for d in edges[n])
        return levels[n]

    got = {r.node_id: r.level for r in manifest_reports.model_build_levels(spark, data_dir).collect()}
    assert got == {n: level(n) for n in edges}

    got = {r.node_id: (r.direct, r.total) for r in manifest_reports.downstream_counts(spark, data_dir).collect()}
    expected = {y: (sum(1 for x in edges if y in edges[x]), sum(1 for (x, a) in reach if a == y and x != y))
                for y in edges}
    assert got == expected

    refs = {}
    for n in nodes:
        for d in set(n["depends_on"]):
            if d.startswith("source."):
                refs.setdefault(d, set()).add(n["node_id"])
    got = {r.source_ref: (r.direct, r.total) for r in manifest_reports.source_usage(spark, data_dir).collect()}
    expected = {}
    for ref, readers in refs.items():
        total = set(readers) | {x for (x, a) in reach if a in readers}
        expected[ref] = (len(readers), len(total))
    assert got == expected


def test_invented_graph_with_cycles(spark, tmp_path):
    # Made-up manifest: a chain, a two-node cycle with a dependent, a self loop, unknown refs.
    rows = [
        (1, "model.p.a", [], ),
        (2, "model.p.b", ["model.p.a", "model.p.a", "source.p.raw.t"]),
        (3, "model.p.c", ["model.p.b", "model.p.missing"]),
        (4, "model.p.d", ["model.p.e"]),
        (5, "model.p.e", ["model.p.d"]),
        (6, "model.p.f", ["model.p.e", "model.p.c"]),
        (7, "model.p.g", ["model.p.g"]),
    ]
    df = spark.createDataFrame(rows, "node_id bigint, unique_id string, depends_on array<string>")
    df.write.parquet(str(tmp_path / "model_nodes.parquet"))
    levels = {r.node_id: r.level for r in manifest_reports.model_build_levels(spark, str(tmp_path)).collect()}
    assert levels == {1: 0, 2: 1, 3: 2, 4: None, 5: None, 6: None, 7: None}
    cycles = {r.node_id: r.group_size for r in manifest_reports.model_dependency_cycles(spark, str(tmp_path)).collect()}
    assert cycles == {4: 2, 5: 2, 7: 1}
    usage = {r.source_ref: (r.direct, r.total) for r in manifest_reports.source_usage(spark, str(tmp_path)).collect()}
    assert usage == {"source.p.raw.t": (1, 3)}


IMPORT = re.compile(r"^([ \t]*)(?:import ([A-Za-z0-9_.]+)|from ([A-Za-z0-9_.]+) import )")


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_python_helper_imports_match_line_scan(spark, data_dir):
    nodes = pq.read_table(f"{data_dir}/model_nodes.parquet").to_pylist()
    expected = set()
    for n in nodes:
        if n["language"].strip().lower() != "python":
            continue
        for line in re.split(r"\r\n|\r|\n", n["raw_code"]):
            m = IMPORT.match(line)
            if m:
                expected.add((n["node_id"], m.group(2) or m.group(3), "module" if m.group(1) == "" else "function"))
    got = {tuple(r) for r in manifest_reports.python_helper_imports(spark, data_dir).collect()}
    assert got == expected
