"""History of a table that is only ever delivered in its current state."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwright.operators.align import unique_on


def _same_rows(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, (left[c].eqNullSafe(right[f"__other_{c}"]) for c in columns))


def next_history(history: DataFrame | None, version: DataFrame, keys: list[str], day: str) -> DataFrame:
    """``history`` extended by the ``version`` of the table delivered on ``day`` (an ISO date); None starts one.

    The history has the table's columns, ``valid_from`` and ``valid_to``: one row for each unbroken period
    in which a row was delivered with the same values. Nulls equal nulls. ``valid_to`` is the day of the
    version that changed or dropped the row, and null while it is current. A row that returns begins a new
    period. Versions come in order of their days. Delivering the latest one again changes nothing, and a
    corrected one for the same day replaces what the first one began. Keys that occur twice in the version
    fail the job.

    Both joins are on all columns of the current rows, whose keys are unique, so no key is crowded.
    """
    day = F.lit(day).cast("date")
    columns = version.columns
    version = unique_on(version, keys, "delivered version").select(*columns)
    began = version.withColumns({"valid_from": day, "valid_to": F.lit(None).cast("date")})
    if history is None:
        return began
    current = history.filter("valid_to IS NULL")
    delivered = version.select(*[F.col(c).alias(f"__other_{c}") for c in columns], F.lit(True).alias("__delivered"))
    kept = current.join(delivered, _same_rows(current, delivered, columns), "left").select(
        *columns, "valid_from", F.when(F.col("__delivered").isNull(), day).alias("valid_to"))
    held = current.select(*[F.col(c).alias(f"__other_{c}") for c in columns])
    return history.filter("valid_to IS NOT NULL").select(*columns, "valid_from", "valid_to").unionByName(
        kept.filter("valid_to IS NULL OR valid_to > valid_from")).unionByName(
        began.join(held, _same_rows(began, held, columns), "left_anti"))
