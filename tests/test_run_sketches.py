"""Sketch-based run reports stay within their stated error against exact computations."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import ODD, SMALL

from modelwright.plans import run_reports


def distinct_runs(data_dir):
    rows = pq.read_table(f"{data_dir}/model_runs.parquet").to_pylist()
    return list({r["run_id"]: r for r in rows}.values())


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_duration_quantiles_within_rank_error(spark, data_dir):
    durations = defaultdict(list)
    for r in distinct_runs(data_dir):
        if r["status"].strip().lower() == "success" and r["completed_at"] is not None:
            durations[r["node_id"]].append((r["completed_at"] - r["started_at"]).total_seconds())
    got = {r.node_id: (r.n, r.p50, r.p95) for r in run_reports.run_duration_quantiles(spark, data_dir).collect()}
    assert set(got) == set(durations)
    for node, (n, p50, p95) in got.items():
        values = sorted(durations[node])
        assert n == len(values)
        for q, v in ((0.5, p50), (0.95, p95)):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-6)]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_daily_distinct_invocations_within_two_percent(spark, data_dir):
    exact = defaultdict(set)
    for r in pq.read_table(f"{data_dir}/model_runs.parquet").to_pylist():
        exact[r["started_at"].date()].add(r["invocation_id"])
    got = {r.run_date: r.invocations for r in run_reports.approx_distinct_invocations_daily(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, est in got.items():
        assert abs(est - len(exact[day])) <= 0.02 * len(exact[day])
