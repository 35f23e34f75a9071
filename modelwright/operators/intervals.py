"""Joining moments to the intervals that hold them, without comparing all of one side with all of the other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bins of one level are 2^_STEP times as wide as those of the level before.
_STEP = 4


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def within_intervals(points: DataFrame, at: str, intervals: DataFrame, start: str, end: str, on: list[str]) -> DataFrame:
    """Every pair of a point and an interval with equal ``on`` columns and ``start`` <= ``at`` <= ``end``.

    Time is cut into bins of several widths. An interval is listed in the one or two bins that cover it
    at the first width greater than its length, a point in its bin of each width in use, and equal
    bins are joined. So short and long intervals are both met in few bins, and adaptive execution can
    split a crowded one. Rows without a time match nothing. Returns the columns of both sides.
    """
    length = _micros(end) - _micros(start)
    level = (F.ceil(F.length(F.bin(length)) / _STEP) * _STEP).cast("int")
    listed = intervals.filter(length >= 0).withColumn("__level", level).withColumn("__bin", F.explode(F.sequence(
        F.call_function("shiftright", _micros(start), F.col("__level")),
        F.call_function("shiftright", _micros(end), F.col("__level")))))
    levels = sorted(row[0] for row in listed.select("__level").distinct().collect())
    placed = points.filter(F.col(at).isNotNull()).withColumn(
        "__level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>"))).withColumn(
        "__bin", F.call_function("shiftright", _micros(at), F.col("__level")))
    return placed.join(listed, [*on, "__level", "__bin"]).filter(F.col(at).between(F.col(start), F.col(end))).drop(
        "__level", "__bin")
