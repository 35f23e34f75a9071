"""Bringing a stored table up to date with rows that replace or extend it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelwright.operators.align import unique_on


def _same_keys(left: DataFrame, right: DataFrame, names: dict[str, str]) -> Column:
    return reduce(Column.__and__, (left[key].eqNullSafe(right[name]) for key, name in names.items()))


def merge_rows(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` with the values of ``incoming`` rows of equal keys, and the incoming rows with new keys.

    Every stored row with such keys takes the incoming values, nulls included; none is dropped or merged,
    and rows with other keys stay as they are. Null keys are equal to each other. Keys that occur twice
    among the incoming rows fail the job. Columns that ``incoming`` lacks keep their values, or are null in
    new rows. Merging the same rows again changes nothing.

    Two joins do the work of a full outer one, because adaptive execution can then split the rows
    of a key that holds a large part of the stored table.
    """
    incoming = unique_on(incoming.select(*[c for c in stored.columns if c in incoming.columns]), keys, "incoming side")
    names = {c: f"__incoming_{c}" for c in incoming.columns}
    updates = incoming.select(*[F.col(c).alias(name) for c, name in names.items()], F.lit(True).alias("__updated"))
    updated = stored.join(updates, _same_keys(stored, updates, {k: names[k] for k in keys}), "left").select(*[
        F.when(F.col("__updated"), F.col(names[c])).otherwise(stored[c]).alias(c) if c in names else stored[c]
        for c in stored.columns])
    held = stored.select(*[F.col(k).alias(f"__held_{k}") for k in keys]).distinct()
    added = incoming.join(held, _same_keys(incoming, held, {k: f"__held_{k}" for k in keys}), "left_anti")
    return updated.unionByName(added, allowMissingColumns=True)
