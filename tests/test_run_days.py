"""Daily run totals that are refreshed after each delivery of records."""

import datetime
import os

from modelwright.plans.run_reports import refresh_run_days, stored_run_days

SCHEMA = "run_id long, status string, started_at timestamp_ntz, rows_written long, delivery int"


def _at(day):
    return None if day is None else datetime.datetime(2026, 1, day, 23, 59)


def _files(path):
    return {f for folder, _, names in os.walk(path) for f in names if "run_date=2026-01-01" in folder and f.endswith(".parquet")}


def test_only_days_with_new_records_are_written_again(spark, tmp_path):
    rows = [(1, "success", _at(1), 5, 1), (2, " Error", _at(2), None, 1), (2, " Error", _at(2), None, 1),
            (3, "error", _at(2), 7, 2), (4, None, _at(3), None, 2), (5, "success", _at(None), 9, 2)]
    records = spark.createDataFrame(rows, SCHEMA)
    path = str(tmp_path / "days")
    refresh_run_days(records.filter("delivery = 1"), records.filter("delivery = 1"), path)
    first_day = _files(path)
    for _ in range(2):
        refresh_run_days(records, records.filter("delivery = 2"), path)
        assert sorted(map(tuple, stored_run_days(spark, path).collect())) == [
            (_at(1).date(), 1, 0, 5, 1), (_at(2).date(), 2, 2, 7, 2), (_at(3).date(), 1, 0, None, 1)]
    assert first_day and _files(path) == first_day
