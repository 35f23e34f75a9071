"""History of a table kept from its delivered versions."""

import datetime

import pytest

from modelwright.operators.history import next_history

SCHEMA = "id long, name string, value long"


def _day(k):
    return datetime.date(2026, 1, k)


def _rows(frame):
    return sorted(map(tuple, frame.select("id", "name", "value", "valid_from", "valid_to").collect()), key=repr)


def test_periods_begin_and_end_with_changes(spark):
    versions = [
        [(1, "a", 1), (2, None, None), (3, "c", 3), (None, "no id", 0)],
        [(1, "a", None), (2, None, None), (4, "d", 4), (None, "no id", 0)],
        [(1, "a", 1), (2, None, None), (3, "c", 3)],
    ]
    history = None
    for k, rows in enumerate(versions, 1):
        history = next_history(history, spark.createDataFrame(rows, SCHEMA), ["id"], f"2026-01-0{k}")
    expected = sorted([
        (1, "a", 1, _day(1), _day(2)), (1, "a", None, _day(2), _day(3)), (1, "a", 1, _day(3), None),
        (2, None, None, _day(1), None), (3, "c", 3, _day(1), _day(2)), (3, "c", 3, _day(3), None),
        (4, "d", 4, _day(2), _day(3)), (None, "no id", 0, _day(1), _day(3)),
    ], key=repr)
    assert _rows(history) == expected
    again = next_history(history, spark.createDataFrame(versions[-1], SCHEMA), ["id"], "2026-01-03")
    assert _rows(again) == expected


def test_a_corrected_version_replaces_the_first_of_its_day(spark):
    first = next_history(None, spark.createDataFrame([(1, "a", 1)], SCHEMA), ["id"], "2026-01-01")
    wrong = next_history(first, spark.createDataFrame([(1, "a", 7)], SCHEMA), ["id"], "2026-01-02")
    right = next_history(wrong, spark.createDataFrame([(1, "a", 2)], SCHEMA), ["id"], "2026-01-02")
    assert _rows(right) == [(1, "a", 1, _day(1), _day(2)), (1, "a", 2, _day(2), None)]


def test_a_version_with_a_repeated_key_is_refused(spark):
    twice = spark.createDataFrame([(1, "a", 1), (1, "b", 1)], SCHEMA)
    with pytest.raises(Exception, match="key is not unique"):
        next_history(None, twice, ["id"], "2026-01-01").collect()
