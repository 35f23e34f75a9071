"""Interval joins against all pairs, and distinct counts from stored daily summaries."""

import os
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from conftest import ODD, SMALL

from modelwright.operators.daily_sketches import distinct_in_ranges, update_daily_sketches
from modelwright.operators.intervals import within_intervals
from modelwright.plans.run_reports import distinct_builds_by_range


def test_interval_join_matches_all_pairs(spark):
    rng = random.Random(4)
    start = datetime(1969, 12, 31, 23, 59)
    moment = lambda: start + timedelta(microseconds=rng.randint(0, 200) * 10 ** rng.randint(0, 6))
    points = [(k, rng.choice("ab"), moment()) for k in range(200)] + [(900, "a", None), (901, None, start)]
    intervals = [(k, rng.choice("ab"), *sorted((moment(), moment()))) for k in range(150)]
    intervals += [(900, "a", start, None), (901, "b", points[0][2], points[0][2]), (902, "a", datetime(2020, 1, 1), start),
                  (903, "a", start, datetime(2300, 1, 1))]
    found = within_intervals(
        spark.createDataFrame(points, "p long, k string, at timestamp_ntz"), "at",
        spark.createDataFrame(intervals, "i long, k string, s timestamp_ntz, e timestamp_ntz"), "s", "e", ["k"])
    expected = [(p, i) for p, k, at in points for i, j, s, e in intervals if k == j and at and e and s <= at <= e]
    assert sorted(map(tuple, found.select("p", "i").collect())) == sorted(expected)
    empty = spark.createDataFrame([], "i long, k string, s timestamp_ntz, e timestamp_ntz")
    assert within_intervals(spark.createDataFrame(points, "p long, k string, at timestamp_ntz"), "at", empty, "s", "e",
                            ["k"]).count() == 0


@pytest.mark.parametrize("data_dir", [SMALL, ODD], ids=["small", "odd"])
def test_builds_in_ranges_of_days(spark, data_dir):
    days = {}
    for run in pq.read_table(f"{data_dir}/model_runs.parquet", columns=["started_at", "invocation_id"]).to_pylist():
        if run["started_at"] and run["invocation_id"] is not None:
            days.setdefault(run["started_at"].date(), set()).add(run["invocation_id"])
    found = {(r.last_day, r.days): r.builds for r in distinct_builds_by_range(spark, data_dir).collect()}
    assert found.keys() == {(day, n) for day in days for n in (7, 28, 90)}
    for (last, n), builds in found.items():
        exact = set().union(*(days.get(last - timedelta(k), ()) for k in range(n)))
        assert builds == pytest.approx(len(exact), rel=0.02)


def test_late_records_change_only_their_day(spark, tmp_path):
    path = str(tmp_path / "sketches")
    rows = lambda *own: spark.createDataFrame([(date(2026, 1, d), v) for d, v in own], "day date, v string")
    update_daily_sketches(rows((1, "a"), (1, "b"), (2, "b"), (9, "c"), (9, None)), path, "day", "v")
    files = {day: sorted(os.listdir(tmp_path / "sketches" / day)) for day in os.listdir(path) if day.startswith("day=")}
    for _ in range(2):
        update_daily_sketches(rows((2, "late"), (2, "b")), path, "day", "v")
    after = {day: sorted(os.listdir(tmp_path / "sketches" / day)) for day in os.listdir(path) if day.startswith("day=")}
    assert [day for day in sorted(files) if files[day] != after[day]] == ["day=2026-01-02"]
    counts = {(r.last_day.day, r.days): round(r.n) for r in distinct_in_ranges(spark, path, [1, 2, 30]).collect()}
    assert counts == {(1, 1): 2, (1, 2): 2, (1, 30): 2, (2, 1): 2, (2, 2): 3, (2, 30): 3, (9, 1): 1, (9, 2): 1, (9, 30): 4}
